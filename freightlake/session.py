"""Session settings and the shared working folder of lake jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for timestamp arithmetic, adaptive execution for
# runtime join selection, partition coalescing and skew splitting, zstd Parquet.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "freightlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config("spark.ui.showConsoleProgress", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on, on an existing session."""
    for k, v in SESSION_DEFAULTS.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job state.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or the one set on
    the context); jobs never fall back to a machine-local folder.
    """
    jsc = spark.sparkContext._jsc
    chosen = jsc.getCheckpointDir()
    if chosen.isPresent():
        return chosen.get()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext._jsc.getCheckpointDir().get()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
