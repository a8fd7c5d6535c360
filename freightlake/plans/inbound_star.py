"""Receipts, appointments, lots, stock counts and storage in the star schema and the warehouse.

The facts are written by year into a layer of the lake of their own. They carry the keys of the
dimensions that the transport facts use (dates, customers, items), and those of suppliers and
warehouses, which are written with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.functions.columns import date_key
from freightlake.operators import dimensions as D
from freightlake.operators import stock as S
from freightlake.plans import inbound, storage
from freightlake.plans.layers import lake_root, stored_layer, swap_in_years
from freightlake.plans.star import Star
from freightlake.settings import DEFAULT
from freightlake.sources import lake as L
from freightlake.sources.tables import read_table, table_path

LAYER = "inbound_gold"


def stored_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each expiry date of each lot of known items, with the units of it that are still in stock."""
    lines = spark.read.parquet(table_path(source_dir, "receipt_line"))
    items = read_table(spark, source_dir, "sku").select("sku_id", F.col("owner_id").alias("customer_id"), "unit_price")
    units = S.stock_by_receipt(read_table(spark, source_dir, "stock_snapshot"), lines).select("receipt_line_id", "units")
    lots = lines.filter("lot_code is not null").join(units, "receipt_line_id", "left").groupBy("sku_id", "lot_code", "expiry_date").agg(
        F.sum("quantity").alias("received"), F.coalesce(F.sum("units"), F.lit(0)).alias("units_left"))
    return lots.join(items, "sku_id").select(
        "sku_id", "customer_id", "lot_code", "expiry_date", date_key("expiry_date").alias("expiry_key"),
        F.date_diff("expiry_date", F.lit(DEFAULT.as_of)).alias("days_to_expiry"), (F.col("expiry_date") < F.lit(DEFAULT.as_of)).alias("expired"),
        "received", "units_left", (F.col("units_left") * F.col("unit_price")).cast("decimal(33,2)").alias("value_left"), F.year("expiry_date").alias("year"))


def inbound_facts(spark: SparkSession, source_dir: str, suppliers: DataFrame) -> dict[str, DataFrame]:
    """The facts by name; ``suppliers`` is the dimension whose keys they take."""
    trucks = inbound.fact_appointment(spark, source_dir)
    keyed = trucks.join(suppliers, "supplier", "left").drop("supplier", "booked_at")
    sku = read_table(spark, source_dir, "sku").select("sku_id")
    appointments = spark.read.parquet(table_path(source_dir, "appointment")).select("appointment_id", "supplier")
    receipts = inbound.fact_receiving(spark, source_dir).join(sku, "sku_id", "left_semi").join(appointments, "appointment_id")
    return {
        "fact_receiving": receipts.join(suppliers, "supplier", "left").drop("supplier"),
        "fact_appointment": keyed,
        "fact_expiry": stored_lots(spark, source_dir),
        "fact_stocktake": inbound.fact_stocktake(spark, source_dir),
        "fact_storage_billing": storage.fact_storage_billing(spark, source_dir),
        "fact_storage_margin": storage.storage_margin(spark, source_dir),
    }


def build_inbound_facts(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> dict[str, DataFrame]:
    """Write the facts by year and their dimensions as a new run of the layer, replacing each whole.

    Suppliers keep the keys that earlier runs gave them."""
    root, run_id = lake_root(spark, source_dir, lake_dir), L.new_run_id()
    earlier, star = stored_layer(spark, root, LAYER), Star.from_sources(spark, source_dir)
    dimensions = {
        "dim_supplier": D.dim_supplier(spark.read.parquet(table_path(source_dir, "appointment")), earlier and earlier["dim_supplier"]),
        "dim_warehouse": inbound.dim_warehouse(spark, source_dir),
        "dim_date": star.dim_date, "dim_customer": star.dim_customer, "dim_item": star.dim_item,
    }
    for name, frame in dimensions.items():
        L.write_observed(frame, L.run_path(root, LAYER, run_id, name))
    facts = inbound_facts(spark, source_dir, L.read_run(spark, root, LAYER, run_id, "dim_supplier"))
    for name, frame in facts.items():
        L.write_observed(frame, L.run_path(root, LAYER, run_id, name), partition_col="year")
    tables = {**dimensions, **facts}
    L.publish(spark, root, LAYER, run_id, list(tables), {name: frame.schema for name, frame in tables.items()})
    return stored_layer(spark, root, LAYER)


def publish_inbound_facts(spark: SparkSession, source_dir: str, years: list[int] | None = None,
                          lake_dir: str | None = None, target_dir: str | None = None) -> DataFrame:
    """Store the inbound and storage facts by year and swap the selected years into the warehouse.

    Years default to all that the lake has; others stay as they are in the warehouse. Returns (fact,
    year, lake_rows, target_rows, matched) and fails on any mismatch."""
    stored = build_inbound_facts(spark, source_dir, lake_dir)
    dimensions = {n: t for n, t in stored.items() if n.startswith("dim_")}
    facts = {n: t for n, t in stored.items() if n.startswith("fact_")}
    return swap_in_years(spark, lake_root(spark, source_dir, lake_dir), target_dir, dimensions, facts, years)
