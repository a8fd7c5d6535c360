"""Incremental loads: the delivery change-feed merge and the daily mirrors of events."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlake.operators.deliveries import current_deliveries
from freightlake.sources import lake as L
from freightlake.sources.commits import CommitLog
from freightlake.sources.schemas import SCHEMAS

_LINEAGE = [T.StructField("_loaded_at", T.TimestampType()), T.StructField("_origin", T.StringType()), T.StructField("batch_month", T.StringType())]

ROWS_PER_BUCKET = 2_000_000
LOADS_KEPT_APART = 20


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


class DeliveryCurrent:
    """The current delivery table: one row per order, its latest version.

    The table is split into buckets by a hash of ``order_id``. A merge rewrites only the buckets its
    batch touches: per order it keeps the row with the greatest ``updated_at`` across the
    stored rows and the batch, writes those buckets to a new folder and makes them current with
    one entry of the commit log. An older version never replaces a newer one, batch order and
    size do not matter, a batch merged before is skipped, and a small batch costs in proportion
    to the buckets it touches. If another merge has changed one of these buckets in the meantime,
    the batch is merged again into what that one left.

    ``buckets`` is the number to start with, by default one for every two million rows;
    :meth:`compact` changes it when the table has outgrown it. ``combine`` says what is kept of the
    stored rows and a batch; ``DataFrame.distinct`` keeps every version once.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None,
                 combine: Callable[[DataFrame], DataFrame] = current_deliveries):
        self.combine = combine
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = SCHEMAS["delivery"]
        self.buckets = buckets
        self.log = CommitLog(spark, f"{self.root}/commits")

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = sorted(folders)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        return self._read(self.log.latest()[1].get("folders", {}).values())

    def _write(self, rows: DataFrame, buckets: int) -> tuple[dict[str, str], dict[str, int]]:
        """Write rows into a new folder by bucket; the folder and the rows of each bucket."""
        folder = f"{self.root}/buckets/{L.new_run_id()}"
        bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
        (rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.mode("errorifexists")
         .option("compression", "zstd").partitionBy("bucket").parquet(folder))
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(folder)
        counts = {str(r["bucket"]): r["count"] for r in written.groupBy("bucket").count().collect()}
        return {b: f"{folder}/bucket={b}" for b in counts}, counts

    def merge(self, batch: DataFrame, name: str, content: str = "") -> int:
        """Merge one batch; returns the rows of the rewritten buckets, or -1 if the batch of
        this name was last merged with the same ``content`` (resume and replay)."""
        incoming = batch.select(*[f.name for f in self.schema.fields])
        while True:
            number, state = self.log.latest()
            if state.get("batches", {}).get(name) == content:
                return -1
            buckets = state.get("buckets") or self.buckets or incoming.count() // ROWS_PER_BUCKET + 1
            found = incoming.select(F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("string").alias("bucket")).distinct().collect()
            touched = {r["bucket"]: state.get("folders", {}).get(r["bucket"]) for r in found}
            folders, counts = {}, {}
            if touched:
                stored = self._read(f for f in touched.values() if f)
                folders, counts = self._write(self.combine(stored.unionByName(incoming)), buckets)
            while state.get("buckets", buckets) == buckets and all(state.get("folders", {}).get(b) == f for b, f in touched.items()):
                merged = {"buckets": buckets, "folders": {**state.get("folders", {}), **folders}, "rows": {**state.get("rows", {}), **counts},
                          "batches": {**state.get("batches", {}), name: content}}
                if self.log.create(number + 1, merged):
                    return sum(counts.values())
                number, state = self.log.latest()

    def compact(self) -> bool:
        """Rewrite the table if it has four times too many or too few rows for its buckets.

        A merge that ends first wins, and the table stays as it is until the next call.
        """
        number, state = self.log.latest()
        fitting = sum(state.get("rows", {}).values()) // ROWS_PER_BUCKET + 1
        if not state or fitting < 4 * state["buckets"] and state["buckets"] < 4 * fitting:
            return False
        folders, counts = self._write(self._read(state["folders"].values()), fitting)
        return self.log.create(number + 1, {**state, "buckets": fitting, "folders": folders, "rows": counts})


def replay_delivery_feed(table: DeliveryCurrent, delivery: DataFrame, period: str = "year") -> DataFrame:
    """Merge a stored change feed batch by batch, one batch per ``period`` of
    ``updated_at`` in ascending order, and return the current table.

    A period is skipped only while its rows are those merged before, by their number and
    the sum of their hashes; versions that reach it later are merged on the next run."""
    fmt = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}[period]
    content = F.sum(F.xxhash64(*[f.name for f in table.schema.fields]).cast("decimal(38,0)"))
    periods = (delivery.groupBy(F.date_format("updated_at", fmt).alias("key"))
               .agg(F.min("updated_at").alias("first"), F.max("updated_at").alias("last"),
                    F.count(F.lit(1)).alias("rows"), content.alias("content"))
               .orderBy("key").collect())
    for p in periods:
        # A range on the stored column reaches the Parquet scan.
        bounds = [F.lit(p[c].isoformat(sep=" ")).cast("timestamp_ntz") for c in ("first", "last")]
        table.merge(delivery.filter(F.col("updated_at").between(*bounds)),
                    f"{period}={p['key']}", f"{p['rows']}/{p['content']}")
    table.compact()
    return table.current()


class DailyMirror:
    """Append-only lake mirror of a table of events, loaded in daily batches of record time.

    ``key`` names the column that tells events apart and ``recorded`` that of their record time.

    A run loads the pending days in groups of ``days_per_batch``: events of those days that
    are not yet mirrored, each once, with the run's load instant and origin, in a folder of
    their own; then it records each loaded day with the number and hash sum of its rows in the
    extract. A day is pending while these differ, so events that reach a loaded day later are
    added. Only the pending days' partitions of the mirror are read to skip events already there,
    so a stop between writing and recording cannot duplicate rows.

    Files are partitioned by month of the batch day: a day is too small a unit for a
    folder over years of history, while a month keeps the pruning of the duplicate
    check and of readers. After every twenty loads they are compacted: readers then open one
    rewritten copy and the loads since. The loads' own files stay for the streams that follow
    them. Only one load may run at a time; a compaction may run beside it.
    """

    def __init__(self, spark: SparkSession, root: str, origin: str = "order_phase",
                 key: str = "event_id", recorded: str = "recorded_at", days_per_batch: int = 120):
        self.key, self.recorded = key, recorded
        # The source columns and the day of the batch.
        self.schema = T.StructType([*SCHEMAS[origin].fields, T.StructField("batch_day", T.DateType(), True)])
        self.spark = spark
        self.days_per_batch = days_per_batch
        self.root = root.rstrip("/")
        self.origin = origin

        self.log = CommitLog(spark, f"{self.root}/commits")

    @property
    def data_path(self) -> str:
        """Folder that only ever gains files, for streams to follow."""
        return f"{self.root}/loads"

    def _loads(self, after: str = "") -> list[str]:
        """Names of the loads' folders, in order of time, later than the given one."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.data_path)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(n for n in found if n.startswith("load=") and n > after)

    def _rows(self, compacted: str | None, loads: list[str]) -> DataFrame:
        """Mirrored rows with their lineage columns and ``batch_month``."""
        schema = T.StructType([*self.schema.fields, *_LINEAGE])
        rows = self.spark.createDataFrame([], schema)
        if compacted:
            rows = self.spark.read.schema(schema).parquet(compacted)
        if loads:
            recent = self.spark.read.schema(schema).option("basePath", self.data_path).parquet(*[f"{self.data_path}/{n}" for n in loads])
            rows = rows.unionByName(recent.select(*schema.names)) if compacted else recent.select(*schema.names)
        return rows

    def _current(self) -> DataFrame:
        state = self.log.latest()[1]
        return self._rows(state.get("compacted"), self._loads(state.get("through", "")))

    def _mirrored(self, first: date, last: date) -> DataFrame:
        return self._current().filter(F.col("batch_month").between(f"{first:%Y-%m}", f"{last:%Y-%m}")
                                   & F.col("batch_day").between(F.lit(first), F.lit(last))).select(self.key)

    def load(self, events: DataFrame, through: date | None = None,
             max_days: int | None = None) -> list[date]:
        """Load the pending days (at most ``max_days``, none after ``through``)."""
        pending = events.withColumn("batch_day", F.to_date(self.recorded))
        if through is not None:
            pending = pending.filter(F.col("batch_day") <= F.lit(through))
        content = F.concat_ws("/", F.count(F.lit(1)).cast("string"), F.sum(
            F.xxhash64(*[f.name for f in SCHEMAS[self.origin].fields]).cast("decimal(38,0)")).cast("string"))
        loaded, instant = self.log.latest()[1].get("days", {}), _utc_now()
        found = {r["batch_day"]: r["content"] for r in pending.groupBy("batch_day")
                 .agg(content.alias("content")).orderBy("batch_day").collect()}
        days = [d for d, c in found.items() if loaded.get(str(d)) != c][:max_days]
        for at in range(0, len(days), self.days_per_batch):
            self._load_days(pending, {d: found[d] for d in days[at:at + self.days_per_batch]}, instant)
        if len(self._loads(self.log.latest()[1].get("through", ""))) >= LOADS_KEPT_APART:
            self.compact()
        return days

    def _change(self, changes: Callable[[dict], dict]) -> None:
        """Record changes on top of whatever the latest entry is."""
        while True:
            number, state = self.log.latest()
            if self.log.create(number + 1, {**state, **changes(state)}):
                return

    def _load_days(self, pending: DataFrame, contents: dict[date, str], instant: datetime) -> None:
        days = list(contents)
        batch = (pending.filter(F.col("batch_day").between(F.lit(days[0]), F.lit(days[-1]))
                                & F.col("batch_day").isin(*days))
                 .dropDuplicates([self.key])
                 .join(self._mirrored(days[0], days[-1]), self.key, "left_anti")
                 .withColumns({"_loaded_at": F.lit(instant).cast("timestamp"),
                               "_origin": F.lit(self.origin),
                               "batch_month": F.date_format("batch_day", "yyyy-MM")}))
        name = f"load={L.new_run_id()}"
        batch.hint("rebalance", "batch_month").write.partitionBy("batch_month").parquet(f"{self.data_path}/{name}")
        self._change(lambda state: {"last": name, "days": {**state.get("days", {}), **{str(d): c for d, c in contents.items()}}})

    def compact(self) -> bool:
        """Rewrite the loads since the last compaction and its copy as one; false if there is nothing to do.

        The new copy becomes current in one step; a load that ends meanwhile stays apart from it.
        """
        state = self.log.latest()[1]
        # Of loads that start one after the other, all up to the last recorded one have ended.
        recent = [n for n in self._loads(state.get("through", "")) if n <= state.get("last", "")]
        if len(recent) + bool(state.get("compacted")) < 2:
            return False
        folder = f"{self.root}/compacted/{L.new_run_id()}"
        (self._rows(state.get("compacted"), recent).hint("rebalance", "batch_month").write.option("compression", "zstd")
         .partitionBy("batch_month").parquet(folder))
        self._change(lambda now: {"compacted": folder, "through": recent[-1]} if now.get("compacted") == state.get("compacted") else {})
        return True

    def table(self) -> DataFrame:
        return self._current().select(*[f.name for f in self.schema.fields])
