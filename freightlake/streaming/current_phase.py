"""Current phase per order, kept by a Structured Streaming aggregation.

The per-order state is made only of duplicate-insensitive aggregates: the greatest
(rank, entry, phase) triple, a bit mask of the phases seen and the latest record time.
A repeated event therefore leaves the state unchanged, late events are never dropped,
and no deduplication state is needed. Each micro-batch's updated rows are appended to a
changes folder; the final table is the same aggregate over those changes, so a replayed
batch after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlake.functions.columns import phase_rank
from freightlake.sources.schemas import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def phase_state(events: DataFrame) -> DataFrame:
    """Per order: top (rank, entered_at, phase), mask of ranks seen, last recorded_at."""
    ranked = events.withColumn("_rank", phase_rank("phase"))
    return ranked.groupBy("order_id").agg(
        F.max(F.struct(F.col("_rank").alias("rank"), "entered_at", "phase")).alias("top"),
        F.bit_or(F.expr("shiftleft(1, _rank)")).alias("mask"),
        F.max("recorded_at").alias("last_recorded_at"))


def merge_states(changes: DataFrame) -> DataFrame:
    """Combine state rows of any number of batches (the aggregates are idempotent)."""
    return changes.groupBy("order_id").agg(
        F.max("top").alias("top"), F.bit_or("mask").alias("mask"),
        F.max("last_recorded_at").alias("last_recorded_at"))


def present(state: DataFrame) -> DataFrame:
    return state.select("order_id", F.col("top.phase").alias("current_phase"),
                        F.col("top.entered_at").alias("phase_entered_at"),
                        F.bit_count("mask").cast("int").alias("phases"), "last_recorded_at")


def run_current_phase_stream(spark: SparkSession, events_path: str, state_dir: str,
                             max_files_per_trigger: int | None = 1) -> DataFrame:
    """Process every event file available under ``events_path`` and return the table."""
    return present(merge_states(append_changes(
        spark, events_path, SCHEMAS["order_phase"], phase_state, state_dir, max_files_per_trigger)))


def append_changes(spark: SparkSession, events_path: str, schema: T.StructType,
                   state: Callable[[DataFrame], DataFrame], state_dir: str,
                   max_files_per_trigger: int | None) -> DataFrame:
    """Stream the files not read yet through the aggregation ``state`` and return all rows
    that it ever changed, with the number of their micro-batch as ``batch_id``.

    ``state_dir`` holds the stream's checkpoint and the appended changes; running again
    after new files arrive (or after a stop) resumes from the checkpoint.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(events_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    changed = state(spark.createDataFrame([], schema)).withColumn("batch_id", F.lit(0).cast("long")).schema
    if not fs.exists(path):  # nothing has arrived yet
        return spark.createDataFrame([], changed)
    if fs.isFile(path):
        # A table stored as a single file streams from its folder, filtered by name.
        reader = reader.option("pathGlobFilter", path.getName())
        events_path = path.getParent().toString()
    events = reader.parquet(events_path)
    changes_path = f"{state_dir.rstrip('/')}/changes"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append")
         .partitionBy("batch_id").parquet(changes_path))

    query = (state(events).writeStream.outputMode("update")
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
             .foreachBatch(write_changes).trigger(availableNow=True).start())
    query.awaitTermination()
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(changes_path)):
        return spark.createDataFrame([], changed)
    return spark.read.schema(changed).parquet(changes_path)
