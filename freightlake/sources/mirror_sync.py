"""Mirrors of tables that carry no change timestamps, brought up to date from full extracts.

A new extract is joined with the mirror by key, once. The result, with what changed in each row, is
written as the mirror's next version and made current by one entry of its commit log, so a run that
stops leaves the mirror as it was and the next run starts over. Deleted rows stay in their version
as a record; readers of the mirror skip them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlake.sources.commits import CommitLog
from freightlake.sources.lake import new_run_id

_RECORD = "_loaded_at timestamp, _origin string, changed_columns array<string>, change string"


class SyncedMirror:
    """The mirror of one table. Rows are matched by ``schema``'s first column, which is unique and never null."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType):
        self.spark, self.name, self.schema = spark, name, schema
        self.root = f"{root.rstrip('/')}/{name}"
        self.log = CommitLog(spark, f"{self.root}/commits")

    def _read(self, folders: list[str]) -> DataFrame:
        stored = T.StructType([*self.schema.fields, *T.StructType.fromDDL(_RECORD).fields])
        rows = self.spark.createDataFrame([], stored)
        for folder in folders:
            rows = rows.unionByName(self.spark.read.schema(stored).parquet(folder))
        return rows

    def rows(self) -> DataFrame:
        """The mirrored rows with the instant and origin of their last change."""
        return self._read(self.log.latest()[1].get("runs", [])[-1:]).filter("change is null or change <> 'DELETE'").drop("change", "changed_columns")

    def changes(self, last: int | None = None) -> DataFrame:
        """All changes ever applied, or those of the ``last`` runs that had any: row_key, change, changed_columns and when."""
        runs = self.log.latest()[1].get("runs", [])
        found = self._read(runs if last is None else runs[len(runs) - last:]).filter("change is not null")
        return found.select(F.col(self.schema[0].name).cast("bigint").alias("row_key"), "change", "changed_columns", "_loaded_at")

    def sync(self, extract: DataFrame) -> int:
        """Give the mirror the extract's rows; returns the number of changes."""
        names, key = self.schema.names, self.schema[0].name
        while True:
            number, state = self.log.latest()
            old = self.rows().select(F.struct(*names).alias("old"), F.col(key).alias("old_key"), "_loaded_at", "_origin")
            new = extract.select(F.struct(*names).alias("new"), F.col(key).alias("new_key"))
            differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in names]))
            change = F.when(F.col("old_key").isNull(), "INSERT").when(F.col("new_key").isNull(), "DELETE").when(F.size("differing") > 0, "UPDATE")
            now = F.lit(datetime.now(timezone.utc)).cast("timestamp")
            merged = old.join(new, F.col("old_key") == F.col("new_key"), "full").withColumn("differing", differing).withColumn("change", change).select(
                F.coalesce("new", "old").alias("row"), F.when(F.col("change").isNull(), F.col("_loaded_at")).otherwise(now).alias("_loaded_at"),
                F.coalesce("_origin", F.lit(self.name)).alias("_origin"), F.when(F.col("change") == "UPDATE", F.col("differing")).alias("changed_columns"), "change")
            folder = f"{self.root}/versions/{new_run_id()}"
            merged.select("row.*", "_loaded_at", "_origin", "changed_columns", "change").write.option("compression", "zstd").partitionBy("change").parquet(folder)
            counts = {r["change"]: r["count"] for r in self._read([folder]).groupBy("change").count().collect()}
            found, expected = sum(n for c, n in counts.items() if c != "DELETE"), extract.count()
            if found != expected:
                raise RuntimeError(f"mirror of {self.name} would have {found} rows, its extract has {expected}")
            changed = sum(n for c, n in counts.items() if c)
            if not changed or self.log.create(number + 1, {"runs": [*state.get("runs", []), folder]}):
                return changed
