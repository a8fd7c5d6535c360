"""Current stock per item and warehouse, kept by a Structured Streaming aggregation.

Each micro-batch appends the balances that it changed, under its number. The table is each
balance's latest row, so a batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.sources.schemas import SCHEMAS
from freightlake.streaming.current_phase import append_changes


def stock_balances(moves: DataFrame) -> DataFrame:
    """Balance, units received and issued, and the last movement per item and warehouse."""
    of_type = lambda kind: F.coalesce(F.sum(F.when(F.col("move_type") == kind, F.col("quantity"))), F.lit(0))
    return moves.groupBy("sku_id", "warehouse_id").agg(
        F.sum("quantity").alias("balance"), of_type("IN").alias("received"), (-of_type("OUT")).alias("issued"),
        F.max("moved_at").alias("last_moved_at"))


def run_stock_balance_stream(spark: SparkSession, moves_path: str, state_dir: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Process every file of movements not read yet and return the balances, those below zero marked."""
    changes = append_changes(spark, moves_path, SCHEMAS["stock_move"], stock_balances, state_dir, max_files_per_trigger)
    measures = ["balance", "received", "issued", "last_moved_at"]
    latest = changes.groupBy("sku_id", "warehouse_id").agg(F.max_by(F.struct(*measures), "batch_id").alias("now"))
    return latest.select("sku_id", "warehouse_id", "now.*").withColumn("below_zero", F.col("balance") < 0)
