"""Jobs that keep state between runs, and odd inputs of the lake jobs. The changed rows are made up."""

import os
import subprocess
import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightlake.operators.deliveries import current_deliveries, delivery_periods
from freightlake.operators.phases import current_phase_by_history
from freightlake.operators.rating import consolidate_manifests, rate_freight
from freightlake.plans import layers as Y
from freightlake.sources.tables import read_table
from freightlake.sources.warehouse import ParquetWarehouse
from freightlake.streaming.stock_balance import stock_balances
from tests.compare import assert_same, spark_rows


def source_with(spark, source_dir, folder, **tables):
    """A copy of a source folder in which the given tables are replaced."""
    os.makedirs(folder)
    for name in os.listdir(source_dir):
        if name.removesuffix(".parquet") in tables:
            tables[name.removesuffix(".parquet")].write.parquet(f"{folder}/{name}")
        else:
            os.symlink(f"{source_dir}/{name}", f"{folder}/{name}")
    return folder


@pytest.mark.parametrize("job, table, expected", [
    (Y.merge_delivery_feed, "delivery", current_deliveries),
    (Y.mirror_phase_events_incremental, "order_phase", lambda e: e.dropDuplicates(["event_id"])),
    (Y.stream_current_phase, "order_phase", current_phase_by_history),
    (Y.stream_stock_balance, "stock_move", stock_balances),
    (Y.delivery_history, "delivery", lambda d: delivery_periods(d.distinct())),
])
def test_rows_that_arrive_later_are_not_lost(spark, odd, scratch, job, table, expected):
    """First half of the rows of every period, then all of them."""
    whole = read_table(spark, odd, table)
    split = F.coalesce("order_id", "sku_id") if "sku_id" in whole.columns else F.col("order_id")
    half = source_with(spark, odd, f"{scratch}/half", **{table: whole.filter(F.xxhash64(split) % 2 == 0)})
    want = expected(whole)
    half_rows = spark_rows(job(spark, half, f"{scratch}/lake").select(*want.columns))[1]
    got = job(spark, odd, f"{scratch}/lake").select(*want.columns)
    wanted = spark_rows(want)[1]
    assert half_rows != wanted
    assert_same(spark_rows(got)[1], wanted)


@pytest.mark.parametrize("job, table", [
    (Y.mirror_phase_events_incremental, "order_phase"), (Y.stream_current_phase, "order_phase"), (Y.stream_stock_balance, "stock_move")])
def test_event_jobs_start_with_an_empty_source(spark, sf0001, scratch, job, table):
    whole = read_table(spark, sf0001, table)
    none = source_with(spark, sf0001, f"{scratch}/none", **{table: whole.limit(0)})
    first = job(spark, none, f"{scratch}/lake")
    assert first.count() == 0
    then = job(spark, source_with(spark, sf0001, f"{scratch}/some", **{table: whole.limit(300)}), f"{scratch}/lake")
    assert then.count() > 0 and then.schema == first.schema


def test_compaction_keeps_every_table(spark, odd, scratch):
    found = {r["table"]: r for r in Y.compact_lake(spark, odd, scratch).collect()}
    for job in (Y.merge_delivery_feed, Y.delivery_history, Y.mirror_phase_events_incremental):
        assert job(spark, odd, scratch).count() == found[job.__name__]["rows"]
    again = {r["table"]: r for r in Y.compact_lake(spark, odd, scratch).collect()}
    assert all(again[t]["files_before"] == again[t]["files_after"] == found[t]["files_after"] <= found[t]["files_before"] for t in found)


def test_an_empty_fact_can_be_read_and_published(spark, sf0001, scratch):
    source = source_with(spark, sf0001, f"{scratch}/source", stock_move=read_table(spark, sf0001, "stock_move").limit(0))
    Y.build_gold(spark, source, f"{scratch}/lake")
    assert Y.gold_layer(spark, source, f"{scratch}/lake")["fact_outbound"].count() == 0
    assert Y.validate_gold(spark, source, f"{scratch}/lake").count() > 0
    assert "fact_outbound" not in {r["fact"] for r in Y.publish_warehouse(spark, source, None, f"{scratch}/lake").collect()}


def test_published_years_stay_consistent(spark, sf0001, scratch):
    lake = f"{scratch}/lake"
    Y.publish_warehouse(spark, sf0001, None, lake)
    manifests = read_table(spark, sf0001, "manifest_order")
    types = manifests.select("order_id", F.col("vehicle_type").alias("now")).groupBy("order_id").agg(F.min("now").alias("now"))
    invoices = read_table(spark, sf0001, "freight_invoice").filter(F.year("billing_month") != 2021)
    changed = source_with(
        spark, sf0001, f"{scratch}/later", freight_invoice=invoices,
        manifest_order=manifests.unionByName(manifests.limit(1).withColumns({"vehicle_type": F.lit("AAA"), "order_id": F.lit(-1).cast("long")})))
    Y.mirror_sources(spark, changed, lake)
    Y.conform_silver(spark, changed, lake)
    Y.build_gold(spark, changed, lake)
    rows = Y.publish_warehouse(spark, changed, [2021, 2024], lake).collect()
    assert ("fact_freight", 2021) not in {(r["fact"], r["year"]) for r in rows}
    store = ParquetWarehouse(spark, f"{lake}/warehouse")
    assert store.years("fact_freight") == store.years("fact_outbound") - {2021}  # named, and gone from the lake
    vehicles = store.read_dimension("dim_vehicle")
    assert vehicles.filter("vehicle_type = 'AAA'").count() == 1
    tracked = store.read_fact("fact_tracking", Y.gold_layer(spark, changed, lake)["fact_tracking"].schema)
    wrong = tracked.join(vehicles, "vehicle_key").join(types, "order_id").filter(F.col("vehicle_type") != F.col("now"))
    assert tracked.select("year").distinct().count() > 2 and wrong.count() == 0


def test_refresh_reaches_publication_or_stops_at_a_failed_check(spark, sf0001, scratch):
    wide = [(check, year, -1e18, 1e18) for check, year, *_ in Y.V.SOURCE_BANDS]
    known = {(r["check"], r["year"]) for r in Y.validate_sources(spark, sf0001, f"{scratch}/lake", wide).filter("passed").collect()}
    wide = [b for b in wide if b[:2] in known]
    otif = [(year, 0.0, 1.0) for year, *_ in Y.V.GOLD_OTIF_BANDS]
    stages = Y.refresh_all(spark, sf0001, [2024], f"{scratch}/lake", bands=wide, otif_bands=otif).collect()
    if not stages[-1]["passed"]:
        assert stages[-1]["stage"] == "validate_gold"
    missed = [r["check"] for r in Y.validate_gold(spark, sf0001, f"{scratch}/lake", otif_bands=otif).filter("not passed").collect()]
    stages = Y.refresh_all(spark, sf0001, [2024], f"{scratch}/lake", bands=wide, otif_bands=otif, accepted=tuple(missed)).collect()
    assert [s["stage"] for s in stages][-1] == "publish" and all(s["passed"] for s in stages)
    with pytest.raises(Y.StageFailed):
        Y.validate_gold(spark, sf0001, f"{scratch}/lake", otif_bands=[(2024, 2.0, 3.0)], strict=True)


def test_manifests_do_not_depend_on_shared_shuffles(spark, odd):
    orders = read_table(spark, odd, "order_head")
    for key, value in (("spark.sql.exchange.reuse", "false"), ("spark.sql.execution.rangeExchange.sampleSizePerPartition", "5")):
        spark.conf.set(key, value)
    try:
        packed = consolidate_manifests(orders, ranges=6).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
        spark.conf.unset("spark.sql.execution.rangeExchange.sampleSizePerPartition")
    whole = {r["order_id"]: r["position"] for r in consolidate_manifests(orders, ranges=1).collect()}
    assert {r["order_id"]: r["position"] for r in packed} == whole


def test_chargeable_weight_is_rounded_once(spark):
    orders = spark.createDataFrame([(1, 1, "ROAD_LTL", "DLV")], "order_id long, dest_city_id long, mode string, phase string")
    totals = spark.createDataFrame([(1, Decimal("0"), Decimal("0.000001666650"))], "order_id long, weight_kg decimal(38,6), m3 decimal(38,12)")
    city = spark.createDataFrame([(1, "SP")], "city_id long, state string")
    assert rate_freight(orders, totals, city).first()["chargeable_kg"] == 0


def test_results_do_not_depend_on_the_time_zone_of_the_machine(sf0001):
    script = (
        "import sys, tempfile, datetime as d\n"
        "from freightlake.session import build_session\n"
        "from freightlake.plans import reports\n"
        "from freightlake.sources.lake import stamp_lineage\n"
        "s = build_session('local[2]', conf={'spark.ui.enabled': 'false', 'spark.checkpoint.dir': tempfile.mkdtemp(prefix='run-', dir='/tmp')})\n"
        "at = stamp_lineage(s.range(1), 'x', d.datetime(2026, 1, 1, tzinfo=d.timezone.utc)).selectExpr('cast(_extracted_at as string)').first()[0]\n"
        "print('RESULT', at, reports.worst_customer_otif(s, sys.argv[1]).first())\n")
    found = set()
    for zone in ("UTC", "America/Sao_Paulo"):
        done = subprocess.run([sys.executable, "-c", script, sf0001], env=os.environ | {"TZ": zone}, capture_output=True, text=True, timeout=300)
        found.add(done.stdout[done.stdout.index("RESULT"):])
    assert len(found) == 1 and "2026-01-01 00:00:00" in found.pop()
