"""Invariants: facts keep their grain, results do not depend on partitioning, and an
empty source table still mirrors to a readable, schema-bearing copy."""

import pytest
from pyspark.sql import functions as F

from freightlake.plans import layers as Y
from freightlake.plans import reports
from freightlake.sources.schemas import SOURCE_TABLES
from freightlake.sources.tables import read_table
from tests.compare import assert_same, spark_rows

GRAIN = {
    "fact_tracking": ["line_id"],
    "fact_stock_snapshot": ["snapshot_id"],
    "fact_outbound": ["move_id"],
    "fact_freight": ["invoice_id"],
    "fact_margin": ["return_cost", "source_id"],
}


@pytest.mark.parametrize("fact", sorted(GRAIN))
def test_fact_grain_is_unique(spark, odd, fact):
    df = getattr(reports, fact)(spark, odd)
    keys = GRAIN[fact]
    assert df.count() == df.select(*keys).distinct().count()


@pytest.mark.parametrize("name", ["otif_by_promise_year", "margin_breakdown", "fact_freight",
                                  "consolidate_manifests", "period_comparison"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    _, base = spark_rows(getattr(reports, name)(spark, sf001))
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                          "spark.sql.adaptive.enabled",
                                          "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        _, other = spark_rows(getattr(reports, name)(spark, sf001))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert_same(other, base)


def test_empty_table_mirrors_with_its_schema(spark, sf0001, scratch):
    src = f"{scratch}/source"
    for t in SOURCE_TABLES:
        df = read_table(spark, sf0001, t)
        if t == "stock_move":
            df = df.limit(0)
        df.write.parquet(f"{src}/{t}.parquet")
    rows = {r["table"]: r for r in Y.mirror_sources(spark, src, f"{scratch}/lake").collect()}
    assert rows["stock_move"]["source_rows"] == 0 and rows["stock_move"]["matched"]
    raw = Y.raw_layer(spark, src, f"{scratch}/lake")
    copy = spark.read.parquet(raw["stock_move"].inputFiles()[0].rsplit("/", 1)[0]) \
        if raw["stock_move"].inputFiles() else raw["stock_move"]
    assert "move_id" in copy.columns and copy.count() == 0
    assert reports.negative_balances(spark, src).first()["items"] == 0
