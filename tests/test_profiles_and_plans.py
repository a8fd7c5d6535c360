"""Approximate outputs against exact brute force, checks that must fail, and plan shape."""

import inspect
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from freightlake.operators import checks as V
from freightlake.operators import quality as Q
from freightlake.plans import reports
from freightlake.sources.schemas import SOURCE_TABLES
from freightlake.sources.tables import read_table


@pytest.mark.parametrize("table", ["order_head", "sku", "delivery", "order_phase"])
def test_profile_columns_against_exact_counts(spark, odd, table):
    df = read_table(spark, odd, table)
    rows = {r["column"]: r for r in Q.profile_columns(df).collect()}
    pdf = df.toPandas()
    n = len(pdf)
    assert list(rows) == df.columns
    for f in df.schema.fields:
        r = rows[f.name]
        assert r["data_type"] == f.dataType.simpleString()
        nulls = int(pdf[f.name].isna().sum())
        assert math.isclose(r["null_pct"], 100.0 * nulls / n)
        exact = df.select(F.count_distinct(f.name)).first()[0]
        assert abs(r["approx_distinct"] - exact) <= max(1, 0.05 * exact)
        if exact == 0:
            assert r["min_value"] is None and r["approx_distinct"] == 0
    if table == "order_head":
        lo = df.agg(F.min("requested_at")).first()[0]
        assert rows["requested_at"]["min_value"].startswith(lo.strftime("%Y-%m-%d %H:%M:%S"))
        assert rows["urgent"]["min_value"] in ("false", "true")


def test_phase_quantiles_are_within_one_percent_of_rank(spark, sf001):
    from freightlake.operators import kpis as K
    from freightlake.operators import phases as P
    from freightlake.plans.star import Star
    st = Star.from_sources(spark, sf001)
    hours = K.phase_hours(P.phase_intervals(st.c["order_phase"]), st.c.order_head)
    got = {r["phase"]: r for r in K.phase_duration_quantiles(hours).collect()}
    pdf = hours.select("phase", "hours").toPandas()
    for phase, grp in pdf.groupby("phase"):
        values = sorted(grp["hours"])
        n = len(values)
        r = got[phase]
        assert r["events"] == n and math.isclose(r["mean_hours"], sum(values) / n)
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
    # The delivered phase closes at its own entry only when it is the order's last event.
    assert got["DLV"]["p50_hours"] >= 0.0


def test_band_check_fails_null_missing_and_outside(spark):
    metrics = spark.createDataFrame(
        [("a", None, 0.5), ("b", 2020, 1.5), ("b", 2021, None), ("c", None, 0.9),
         ("d", None, 0.7)], V.METRIC_SCHEMA)
    bands = V.bands_frame(spark, [("a", None, 0.5, 0.6), ("b", 2020, 1.0, 1.4),
                                  ("b", 2021, 0.0, 9.0), ("b", 2022, 0.0, 9.0),
                                  ("c", None, 0.0, 0.9)])
    got = {(r["check"], r["year"]): r["passed"] for r in V.band_check(metrics, bands).collect()}
    assert got == {("a", None): True, ("b", 2020): False, ("b", 2021): False,
                   ("b", 2022): False, ("c", None): True}


def test_domain_checks_see_planted_defects(spark):
    from decimal import Decimal
    from freightlake.sources.schemas import SCHEMAS
    # Made-up parties for the test: a punctuated tax id, a 13-digit one, a trailing
    # newline, a contract target entered as a percentage.
    def p(i, tax, otif):
        return (i, f"C{i}", "L", "T", tax, "CUSTOMER", "MICRO", "s", True, otif,
                date(2020, 1, 1), None, True, None)

    rows = [p(1, "12345678000190", Decimal("0.95")), p(2, "12.345.678/0001-90", Decimal("95.00")),
            p(3, "1234567800019", None), p(4, "12345678000190\n", Decimal("1.00"))]
    party = spark.createDataFrame(rows, SCHEMAS["party"])
    sku = spark.createDataFrame([], SCHEMAS["sku"])
    heads = spark.createDataFrame([], SCHEMAS["order_head"])
    got = {r["check"]: r["n"] for r in Q.domain_violations(party, sku, heads).collect()}
    assert got == {"tax_id_not_14_digits": 3, "postcode_not_8_digits": 0,
                   "contract_otif_out_of_range": 1, "measure_not_positive": 0}


def _report_functions():
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == reports.__name__ and params[:2] == ["spark", "source_dir"] \
                and not name.startswith("_"):
            yield name, fn


@pytest.mark.parametrize("name", [n for n, _ in _report_functions()])
def test_plans_have_no_python_udf_or_cartesian_product(spark, sf0001, name):
    df = getattr(reports, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_source_tables_are_all_declared(spark, sf0001):
    for t in SOURCE_TABLES:
        declared = read_table(spark, sf0001, t).schema
        inferred = spark.read.parquet(f"{sf0001}/{t}.parquet").schema
        assert [(f.name, f.dataType) for f in declared] == [(f.name, f.dataType) for f in inferred]


@pytest.mark.parametrize("name,table,column", [
    ("worst_customer_otif", "order_head", "requested_at"),
    ("transport_margin_by_year", "freight_invoice", "billing_month"),
    ("transport_margin_by_year", "cost_entry", "billing_month"),
    ("current_stock_position", "stock_snapshot", "snapshot_date"),
])
def test_filters_reach_the_scan(spark, sf0001, name, table, column):
    plan = getattr(reports, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if f"{table}.parquet" in line or
             (f"{table}" in line and "FileScan" in line)]
    assert any(f"GreaterThanOrEqual({column}" in line or f"EqualTo({column}" in line
               for line in scans), scans
