"""The Parquet lake: versioned layer runs, publication log, fact partitions, manifests.

Every run of a layer writes into a fresh folder ``<root>/<layer>/runs/<run_id>/<table>``
and is made current by appending one row to the layer's publication log. Readers
resolve the latest published run, so a layer switches atomically, a failed run is never
seen, and a rerun never duplicates rows. Nothing is deleted: retention of old runs is
left to the storage's lifecycle rules.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = "layer string, run_id string, published_at timestamp, tables string, schemas string"


def new_run_id() -> str:
    now = datetime.now(timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def run_path(root: str, layer: str, run_id: str, table: str | None = None) -> str:
    base = f"{root.rstrip('/')}/{layer}/runs/{run_id}"
    return f"{base}/{table}" if table else base


def _log_path(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{layer}/published"


def publish(spark: SparkSession, root: str, layer: str, run_id: str, tables: list[str],
            schemas: dict[str, T.StructType] | None = None) -> None:
    """Make ``run_id`` the current run of ``layer`` (one appended log row).

    ``schemas`` are kept for tables whose files may not tell theirs: an empty partitioned
    table has no files."""
    kept = json.dumps({t: s.jsonValue() for t, s in (schemas or {}).items()})
    row = [(layer, run_id, datetime.now(timezone.utc), json.dumps(tables), kept)]
    (spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1)
     .write.mode("append").json(_log_path(root, layer)))


def _last_published(spark: SparkSession, root: str, layer: str):
    path = _log_path(root, layer)
    if not path_exists(spark, path):
        return None
    return (spark.read.schema(_LOG_SCHEMA).json(path)
            .orderBy(F.desc("published_at"), F.desc("run_id")).first())


def current_run(spark: SparkSession, root: str, layer: str) -> tuple[str, list[str]] | None:
    """Latest published run of a layer and its tables, or None."""
    last = _last_published(spark, root, layer)
    return (last["run_id"], json.loads(last["tables"])) if last else None


def published_schemas(spark: SparkSession, root: str, layer: str) -> dict[str, T.StructType]:
    """Schemas kept with the latest published run of a layer."""
    last = _last_published(spark, root, layer)
    return {t: T.StructType.fromJson(s) for t, s in json.loads(last["schemas"] or "{}").items()} if last else {}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str) -> int:
    """Write an unpartitioned table as zstd Parquet into a new folder; count it back.

    The count reads the written files (Parquet footers), not the input plan. An empty
    input still leaves a schema-bearing file.
    """
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def write_fact(df: DataFrame, path: str, partition_col: str = "year") -> tuple[int, int]:
    """Write a fact partitioned by ``partition_col`` into a new folder.

    A ``rebalance`` on the partition column lets adaptive execution cut each year into
    advisory-sized tasks, so a large year does not land in one file and a small year
    does not spread over hundreds. Returns (rows, partitions) read back from the files.
    """
    (df.hint("rebalance", partition_col).write.mode("errorifexists")
     .option("compression", "zstd").partitionBy(partition_col).parquet(path))
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    r = back.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.col(partition_col)).alias("parts"),
                 F.max(F.col(partition_col).isNull().cast("int")).alias("null_part")).first()
    return int(r["rows"]), int(r["parts"] or 0) + int(r["null_part"] or 0)


def read_run(spark: SparkSession, root: str, layer: str, run_id: str, table: str,
             schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(run_path(root, layer, run_id, table))


def append_manifest(spark: SparkSession, root: str, stage: str, record: dict) -> None:
    """Append one run record (counts, duration, verdict) to ``<root>/manifests/<stage>``."""
    payload = json.dumps(record, default=str, sort_keys=True)
    (spark.createDataFrame([(stage, payload)], "stage string, record string").coalesce(1)
     .write.mode("append").json(f"{root.rstrip('/')}/manifests/{stage}"))


def read_manifests(spark: SparkSession, root: str, stage: str) -> DataFrame:
    return spark.read.schema("stage string, record string").json(
        f"{root.rstrip('/')}/manifests/{stage}")


def stamp_lineage(df: DataFrame, origin: str, instant: datetime) -> DataFrame:
    """Add the run's extraction instant (UTC) and the origin table to every row."""
    return df.withColumns({
        "_extracted_at": F.lit(instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)),
        "_origin": F.lit(origin)})


def register_lake(spark: SparkSession, root: str, layers: tuple[str, ...] = ("raw", "clean", "gold")
                  ) -> list[str]:
    """One temporary view ``<layer>_<table>`` per table of each layer's current run;
    returns the view names. Partitioned facts are read with their year column."""
    names = []
    for layer in layers:
        cur = current_run(spark, root, layer)
        if cur is None:
            continue
        run_id, tables = cur
        schemas = published_schemas(spark, root, layer)
        for table in tables:
            view = f"{layer}_{table}"
            read_run(spark, root, layer, run_id, table, schemas.get(table)).createOrReplaceTempView(view)
            names.append(view)
    return sorted(names)


def write_observed(df: DataFrame, path: str, metrics: dict | None = None,
                   partition_col: str | None = None) -> dict:
    """Write a table into a new folder and return metrics observed on the write itself.

    ``rows`` is always observed; ``metrics`` adds named aggregate columns (row-level
    aggregates only, such as ``count_if``). The metrics come from the same job that
    writes the files, so no second pass over the data is needed. With
    ``partition_col`` the table is partitioned (rebalanced first, as in
    :func:`write_fact`) and ``partitions`` is counted from the folder listing.
    """
    from pyspark.sql import Observation

    obs = Observation(f"write-{uuid.uuid4().hex}")
    wanted = {"rows": F.count(F.lit(1)), **(metrics or {})}
    # Observed after the shuffle: the plan below an empty shuffle is dropped, metrics included.
    dealt = df.hint("rebalance", partition_col) if partition_col else df
    observed = dealt.observe(obs, *[c.alias(k) for k, c in wanted.items()])
    writer = observed.write.mode("errorifexists").option("compression", "zstd")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
    result = dict(obs.get)
    if partition_col:
        spark = df.sparkSession
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        result["partitions"] = sum(1 for st in fs.listStatus(p)
                                   if st.isDirectory() and st.getPath().getName()
                                   .startswith(f"{partition_col}="))
    return result
