"""Streaming current phase, delivery feed merge and the incremental event mirror."""

import os
import random

from pyspark.sql import functions as F

from freightlake.operators.deliveries import current_deliveries
from freightlake.operators.phases import current_phase_by_history
from freightlake.sources.commits import CommitLog
from freightlake.sources.tables import read_table
from freightlake.streaming.current_phase import run_current_phase_stream
from freightlake.streaming.incremental import DeliveryCurrent, DailyMirror
from tests.compare import assert_same, spark_rows


def _split_by_month(spark, events, folder):
    """Write the events as one file per recorded month, in recorded order."""
    months = [r[0] for r in events.select(F.date_format("recorded_at", "yyyy-MM")).distinct()
              .orderBy(1).collect()]
    for i, m in enumerate(months):
        part = events.filter(F.date_format("recorded_at", "yyyy-MM") == m)
        part.coalesce(1).write.parquet(f"{folder}/staging/{i:05d}")
    return months


def test_stream_matches_batch_and_resumes(spark, odd, scratch):
    events = read_table(spark, odd, "order_phase")
    n = len(_split_by_month(spark, events, scratch))
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)

    def deliver(lo, hi):
        for i in range(lo, hi):
            src = f"{scratch}/staging/{i:05d}"
            f = [x for x in os.listdir(src) if x.endswith(".parquet")][0]
            os.link(f"{src}/{f}", f"{inbox}/{i:05d}.parquet")

    deliver(0, n // 2)
    state = f"{scratch}/state"
    run_current_phase_stream(spark, inbox, state, max_files_per_trigger=3).count()
    deliver(n // 2, n)
    got = run_current_phase_stream(spark, inbox, state, max_files_per_trigger=3)
    expected = current_phase_by_history(events)
    cols, a = spark_rows(got.select(*expected.columns))
    _, e = spark_rows(expected)
    assert_same(a, e)


def test_delivery_merge_is_order_and_replay_independent(spark, odd, scratch):
    feed = read_table(spark, odd, "delivery").withColumn("_b", (F.rand(7) * 5).cast("int"))
    keys = list(range(5))
    random.Random(3).shuffle(keys)
    table = DeliveryCurrent(spark, f"{scratch}/current")
    for k in keys:
        table.merge(feed.filter(F.col("_b") == k).drop("_b"), f"b{k}")
    assert table.merge(feed.filter(F.col("_b") == keys[0]).drop("_b"), f"b{keys[0]}") == -1
    _, a = spark_rows(table.current())
    _, e = spark_rows(current_deliveries(read_table(spark, odd, "delivery")))
    assert_same(a, e)


def test_event_mirror_resumes_without_duplicates(spark, odd, scratch):
    events = read_table(spark, odd, "order_phase")
    mirror = DailyMirror(spark, f"{scratch}/mirror")
    mirror.load(events, max_days=5)
    mirror.load(events, max_days=40)
    mirror.load(events)
    assert mirror.load(events) == []
    table = mirror.table()
    assert table.count() == events.select("event_id").distinct().count()
    assert table.filter(F.col("batch_day") != F.to_date("recorded_at")).count() == 0
    _, a = spark_rows(table.drop("batch_day"))
    _, e = spark_rows(events.dropDuplicates(["event_id"]))
    assert_same(a, e)


def test_small_batch_rewrites_only_touched_buckets(spark, odd, scratch):
    feed = read_table(spark, odd, "delivery")
    table = DeliveryCurrent(spark, f"{scratch}/current", buckets=16)
    table.merge(feed, "all")
    one = feed.filter(F.col("order_id") == feed.select(F.min("order_id")).first()[0])
    before, folders = table.current().count(), table.log.latest()[1]["folders"]
    table.merge(one, "one")
    after = table.log.latest()[1]["folders"]
    assert sum(after[b] != folders[b] for b in after) == 1 and len(after) == 16
    assert table.current().count() == before
    assert table.compact() and len(table.log.latest()[1]["folders"]) == 1  # far too many buckets for so few rows
    assert table.current().count() == before and not table.compact()


def test_merges_at_the_same_time_lose_no_row(spark, odd, scratch):
    feed = read_table(spark, odd, "delivery")
    part = lambda n: feed.filter(F.pmod("order_id", F.lit(3)) == n)
    table, other = (DeliveryCurrent(spark, f"{scratch}/current", buckets=2) for _ in range(2))
    table.merge(part(0), "first")
    write, late = table._write, [part(2)]

    def interrupted(*args):
        written = write(*args)
        if late:  # another merge ends while this one has written its rows but not recorded them
            other.merge(late.pop(), "other")
        return written

    table._write = interrupted
    table.merge(part(1), "second")
    assert_same(spark_rows(table.current())[1], spark_rows(current_deliveries(feed))[1])
    assert set(table.log.latest()[1]["batches"]) == {"first", "second", "other"}


def test_a_number_has_one_entry(spark, scratch):
    logs = [CommitLog(spark, f"{scratch}/commits") for _ in range(2)]
    assert logs[0].latest() == (0, {})
    for n in range(1, 12):
        assert logs[n % 2].create(n, {"by": n}) and not logs[1 - n % 2].create(n, {"by": "late"})
        assert logs[0].latest() == (n, {"by": n})


def test_compacted_mirror_keeps_its_rows(spark, odd, scratch):
    events = read_table(spark, odd, "order_phase")
    mirror = DailyMirror(spark, f"{scratch}/mirror", days_per_batch=200)
    mirror.load(events, max_days=900)
    before, files = spark_rows(mirror.table())[1], len(mirror.table().inputFiles())
    assert mirror.compact() and not mirror.compact()
    assert spark_rows(mirror.table())[1] == before and len(mirror.table().inputFiles()) < files
    mirror.load(events)
    assert spark_rows(mirror.table().drop("batch_day"))[1] == spark_rows(events.dropDuplicates(["event_id"]))[1]
    assert mirror._current().filter("_loaded_at is null").count() == 0 and mirror._current().select("_loaded_at").distinct().count() == 2
