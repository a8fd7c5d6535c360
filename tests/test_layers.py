"""Lake jobs: reruns, staged publication, partition replacement and resumption."""

import pytest
from pyspark.sql import functions as F

from freightlake.plans import layers as Y
from freightlake.sources import lake as L
from freightlake.sources.warehouse import ParquetWarehouse
from freightlake.sources.tables import read_table


def test_mirror_is_complete_and_rerun_overwrites(spark, sf0001, scratch):
    first = {r["table"]: r for r in Y.mirror_sources(spark, sf0001, scratch).collect()}
    assert len(first) == 12 and all(r["matched"] for r in first.values())
    second = {r["table"]: r for r in Y.mirror_sources(spark, sf0001, scratch).collect()}
    assert {k: v["lake_rows"] for k, v in first.items()} == \
        {k: v["lake_rows"] for k, v in second.items()}
    raw = Y.raw_layer(spark, sf0001, scratch)
    phase = raw["order_phase"]
    assert phase.count() == read_table(spark, sf0001, "order_phase").count()
    assert phase.select("_extracted_at").distinct().count() == 1
    assert phase.select("_origin").distinct().first()[0] == "order_phase"
    assert dict(phase.dtypes)["_extracted_at"] == "timestamp"


def test_conform_keeps_rows_and_fails_on_wrong_expectation(spark, sf0001, scratch):
    ok = {r["rule"]: r for r in Y.conform_silver(spark, sf0001, scratch).collect()}
    assert len(ok) == 7 and all(r["passed"] and r["expected"] is None for r in ok.values())
    published = L.current_run(spark, scratch, Y.CLEAN)
    wrong = {"flag_missing_price": ok["flag_missing_price"]["measure"] + 1}
    with pytest.raises(Y.StageFailed):
        Y.conform_silver(spark, sf0001, scratch, expected=wrong)
    assert L.current_run(spark, scratch, Y.CLEAN) == published
    clean = Y.clean_layer(spark, sf0001, scratch)
    for t in ("delivery", "cost_entry", "order_head", "stock_move", "sku", "freight_invoice"):
        assert clean[t].count() == read_table(spark, sf0001, t).count()
    assert "delivered_at_original" in clean["delivery"].columns
    assert "photo_url" not in clean["sku"].columns


def test_gold_facts_are_partitioned_by_year(spark, sf0001, scratch):
    built = {r["table"]: r for r in Y.build_gold(spark, sf0001, scratch).collect()}
    assert built["fact_tracking"]["rows"] == read_table(spark, sf0001, "order_line") \
        .join(read_table(spark, sf0001, "order_head"), "order_id", "left_semi") \
        .join(read_table(spark, sf0001, "sku"), "sku_id", "left_semi").count()
    gold = Y.gold_layer(spark, sf0001, scratch)
    years = {r[0] for r in gold["fact_tracking"].select("year").distinct().collect()}
    assert built["fact_tracking"]["partitions"] == len(years)
    assert gold["dim_date"].count() == 3288


def test_publish_replaces_only_selected_years(spark, sf0001, scratch):
    first = Y.publish_warehouse(spark, sf0001, None, scratch).collect()
    assert first and all(r["matched"] for r in first)
    wh = ParquetWarehouse(spark, f"{scratch}/warehouse")
    schema = Y.gold_layer(spark, sf0001, scratch)["fact_margin"].schema
    before = {r["year"]: r["count"] for r in wh.read_fact("fact_margin", schema)
              .groupBy("year").count().collect()}
    again = Y.publish_warehouse(spark, sf0001, [2024], scratch).collect()
    assert {(r["fact"], r["year"]) for r in again} <= {(f, 2024) for f in Y.FACTS}
    after = {r["year"]: r["count"] for r in wh.read_fact("fact_margin", schema)
             .groupBy("year").count().collect()}
    assert before == after
    gold = Y.gold_layer(spark, sf0001, scratch)
    facts = {n: gold[n].filter("year <> 2022") for n in Y.FACTS}  # an extract that lacks a year
    Y.swap_in_years(spark, scratch, None, {}, facts, None, empty_missing=True)
    assert wh.read_fact("fact_margin", schema).filter("year = 2022").count() == before[2022]


def test_publish_resumes_unfinished_years(spark, sf0001, scratch):
    gold = Y.gold_layer(spark, sf0001, scratch)
    wh = ParquetWarehouse(spark, f"{scratch}/warehouse")
    load_id = L.new_run_id()
    wh.replace_years("fact_freight", gold["fact_freight"], [2020, 2021], load_id)
    rows = Y.publish_warehouse(spark, sf0001, [2020, 2021, 2022], scratch,
                               resume_load=load_id).collect()
    assert all(r["matched"] for r in rows)
    counts = {r["year"]: r["count"] for r in wh.read_fact("fact_freight", gold["fact_freight"].schema)
              .groupBy("year").count().collect()}
    lake = {r["year"]: r["count"] for r in gold["fact_freight"].filter(F.col("year") <= 2022)
            .groupBy("year").count().collect()}
    assert {y: counts[y] for y in lake} == lake


def test_refresh_reports_each_stage(spark, sf0001, scratch):
    stages = [r["stage"] for r in Y.refresh_all(spark, sf0001, [2024], scratch).collect()]
    assert stages[:4] == ["mirror", "conform", "build", "validate_sources"]


def test_discover_and_register(spark, sf0001, scratch):
    from freightlake.sources.tables import discover_tables
    from freightlake.sources.schemas import SOURCE_TABLES
    assert set(SOURCE_TABLES) <= set(discover_tables(spark, sf0001))
    Y.mirror_sources(spark, sf0001, scratch)
    views = L.register_lake(spark, scratch)
    assert "raw_order_head" in views
    assert spark.table("raw_order_head").count() == read_table(spark, sf0001, "order_head").count()
