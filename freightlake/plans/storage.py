"""Storage billing by the agreed tariffs, its margin, and revenue that was never billed.

Each function takes the Spark session and the folder holding the source tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.operators import billing as B
from freightlake.operators import facts as FX
from freightlake.plans import reports
from freightlake.plans.layers import published_table
from freightlake.settings import DEFAULT
from freightlake.sources.tables import read_table, table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def _tariffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "setting").filter("kind = 'STORAGE_TARIFF'").select(
        "customer_id", "effective_from", "rate_m3", "ad_valorem", "monthly_minimum")


def _parameter(spark: SparkSession, source_dir: str, key: str, default: Decimal) -> Decimal:
    found = FX.latest_parameter(_table(spark, source_dir, "setting").filter("kind = 'PARAMETER'"), key).first()[0]
    return default if found is None else found


def _invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "storage_invoice").withColumnRenamed("billed_amount", "billed")


def bill_storage(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer owes for storage a month, from the snapshots and the tariff in effect."""
    monthly = B.monthly_storage(read_table(spark, source_dir, "stock_snapshot"), read_table(spark, source_dir, "sku"))
    return B.bill_storage(monthly, _tariffs(spark, source_dir))


def fact_storage_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Storage invoices against the amount that the tariff implies."""
    return B.fact_storage_billing(_invoices(spark, source_dir), _tariffs(spark, source_dir))


def _rates(spark: SparkSession, source_dir: str) -> tuple[Decimal, Decimal]:
    """The latest tax rate on revenue and warehouse cost per cubic metre."""
    return (_parameter(spark, source_dir, "revenue_tax_rate", DEFAULT.revenue_tax_rate),
            _parameter(spark, source_dir, "cost_per_m3", DEFAULT.cost_per_m3))


def source_storage_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Storage margin ratio of all storage invoices against the cost of the volume in the snapshots."""
    return B.source_storage_margin(_invoices(spark, source_dir), read_table(spark, source_dir, "stock_snapshot"), *_rates(spark, source_dir))


def storage_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contribution margin of each storage invoice at the latest tax rate and unit cost."""
    return B.storage_margin(_table(spark, source_dir, "storage_invoice"), *_rates(spark, source_dir))


def fact_storage_margin(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Contribution margin of each storage invoice, written by year."""
    return published_table(storage_margin(spark, source_dir), source_dir, lake_dir, "fact_storage_margin", "year")


def revenue_leakage(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Revenue never billed, per customer and kind; the single cases are written to the lake, ready to be billed."""
    freight = B.unbilled_freight(
        reports.rate_freight(spark, source_dir), read_table(spark, source_dir, "order_head"), read_table(spark, source_dir, "freight_invoice"))
    storage = B.unbilled_storage(bill_storage(spark, source_dir), _table(spark, source_dir, "storage_invoice"))
    cases = published_table(freight.unionByName(storage), source_dir, lake_dir, "unbilled_revenue", "kind")
    return cases.groupBy("customer_id", "kind").agg(
        F.count("*").alias("cases"), F.sum("amount").cast("decimal(38,2)").alias("amount"))
