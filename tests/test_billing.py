"""Storage billing: tariff versions, aging surcharge, minimum, and its billing fact."""

from datetime import date
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from freightlake.operators import billing as B
from freightlake.plans import storage


def test_tariff_versions_aging_and_minimum(spark):
    monthly = spark.createDataFrame(
        [(1, date(2024, 6, 1), Decimal("10.0000"), Decimal("1000.00")),
         (1, date(2024, 9, 1), Decimal("10.0000"), Decimal("1000.00")),
         (2, date(2024, 6, 1), Decimal("0.0100"), Decimal("1.00")),
         (3, date(2024, 6, 1), Decimal("1.0000"), Decimal("1.00"))],
        "customer_id bigint, billing_month date, mean_m3 decimal(18,4), mean_value decimal(20,2)")
    tariffs = spark.createDataFrame(
        [(1, date(2020, 1, 1), Decimal("20.00"), Decimal("0.00300"), Decimal("100.00")),
         (1, date(2024, 8, 1), Decimal("22.00"), Decimal("0.00300"), Decimal("100.00")),
         (2, date(2020, 1, 1), Decimal("20.00"), Decimal("0.00300"), Decimal("150.00"))],
        B.TARIFF_SCHEMA)
    got = {(r["customer_id"], r["billing_month"]): r["billed"]
           for r in B.bill_storage(monthly, tariffs).collect()}
    assert got[(1, date(2024, 6, 1))] == Decimal("203.00")
    # from August 2024: the new version (22/m³) and the aging multiplier 1.162
    assert got[(1, date(2024, 9, 1))] == Decimal("259.13")
    assert got[(2, date(2024, 6, 1))] == Decimal("150.00")
    assert (3, date(2024, 6, 1)) not in got
    assert B.aging_multiplier() == Decimal("1.162")


def test_bills_follow_the_agreed_tariffs(spark, sf001):
    """Most invoices of the source system are what the snapshots and the tariff in effect imply."""
    due = storage.bill_storage(spark, sf001)
    invoices = spark.read.parquet(f"{sf001}/storage_invoice.parquet").select("customer_id", "billing_month", "billed_amount")
    met = due.join(invoices, ["customer_id", "billing_month"])
    share = met.agg(F.avg((F.abs(F.col("billed") - F.col("billed_amount")) < 1).cast("double"))).first()[0]
    fact = storage.fact_storage_billing(spark, sf001)
    assert fact.count() == invoices.count()
    # One customer was billed before any tariff was agreed.
    assert met.count() == fact.filter("rate_m3 is not null").count() and share > 0.9


def test_storage_margin_matches_plain_sql(spark, sf001, scratch):
    found = storage.fact_storage_margin(spark, sf001, scratch).select("source_id", "revenue_tax", "variable_cost", "margin", "billing_month_key", "year")
    expected = duckdb.sql(f"""
        with p as (select max_by(value, effective_from) filter (key = 'revenue_tax_rate') tax, max_by(value, effective_from) filter (key = 'cost_per_m3') m3
                   from '{sf001}/setting.parquet' where kind = 'PARAMETER')
        select invoice_id, billed_amount * tax, mean_m3 * m3, billed_amount - billed_amount * tax - mean_m3 * m3,
               cast(strftime(billing_month, '%Y%m%d') as int), year(billing_month) from '{sf001}/storage_invoice.parquet', p""").fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_leakage_names_unbilled_and_short_months(spark):
    month = lambda m: date(2025, m, 1)
    due = spark.createDataFrame([(1, month(m), Decimal("100.00")) for m in (1, 2, 3, 4)], "customer_id bigint, billing_month date, billed decimal(14,2)")
    paid = spark.createDataFrame([(1, month(1), Decimal("60.00")), (1, month(1), Decimal("40.00")), (1, month(2), Decimal("99.00")),
                                  (1, month(3), Decimal("99.01"))], "customer_id bigint, billing_month date, billed_amount decimal(14,2)")
    cases = {(r["kind"], r["billing_month"]): r["amount"] for r in B.unbilled_storage(due, paid).collect()}
    assert cases == {("STORAGE_SHORT", month(2)): Decimal("1.00"), ("STORAGE_UNBILLED", month(4)): Decimal("100.00")}


def test_unbilled_freight_ignores_invoices_without_an_order(spark):
    rated = spark.createDataFrame([(1, Decimal("9.00")), (2, Decimal("5.00"))], "order_id bigint, gross decimal(18,2)")
    orders = spark.createDataFrame([(1, 7), (2, 7)], "order_id bigint, customer_id bigint")
    invoices = spark.createDataFrame([(1,), (None,)], "order_id bigint")
    assert [(r["order_id"], r["customer_id"], r["amount"]) for r in B.unbilled_freight(rated, orders, invoices).collect()] == [(2, 7, Decimal("5.00"))]


def test_leakage_report_sums_its_cases(spark, sf0001, scratch):
    rows = storage.revenue_leakage(spark, sf0001, scratch).collect()
    assert rows and all(r["cases"] > 0 and r["amount"] >= 0 for r in rows)
