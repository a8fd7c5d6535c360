"""Reports on inbound trucks, receipts, lots, stock counts, agreed settings and dimension gaps.

Each function takes the Spark session and the folder holding the source tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.functions.columns import date_key
from freightlake.operators import conform as C
from freightlake.operators import dimensions as D
from freightlake.operators import facts as FX
from freightlake.operators import kpis as K
from freightlake.operators import phases as P
from freightlake.operators import stock as S
from freightlake.plans.star import Star
from freightlake.settings import DEFAULT
from freightlake.sources.tables import read_table, table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def _lots(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per item and lot with its earliest plausible expiry date; a code recurs under other items."""
    lines = _table(spark, source_dir, "receipt_line").filter("lot_code is not null and expiry_date is not null")
    return lines.groupBy("sku_id", "lot_code").agg(F.min("expiry_date").alias("expiry_date"))


def fact_appointment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inbound trucks: what was booked, minutes late (early is negative), what became of the booking, and the value received."""
    received = (
        _table(spark, source_dir, "receipt_line").select("appointment_id", "sku_id", "quantity")
        .join(read_table(spark, source_dir, "sku").select("sku_id", "unit_price"), "sku_id", "left")
        .groupBy("appointment_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("received_value")))
    late = (F.unix_timestamp("arrived_at") - F.unix_timestamp("expected_at")) / 60
    return (
        _table(spark, source_dir, "appointment").filter("kind = 'INBOUND'").join(received, "appointment_id", "left")
        .select("appointment_id", "customer_id", "warehouse_id", "supplier", "vehicle_type", "booked_at",
                date_key("booked_at").alias("booked_key"), date_key("expected_at").alias("expected_key"), date_key("arrived_at").alias("arrived_key"),
                late.alias("minutes_late"), F.col("arrived_at").isNotNull().alias("arrived"), (F.col("status") == "NO_SHOW").alias("no_show"),
                F.col("cancelled_at").isNotNull().alias("cancelled"), (F.coalesce(F.size("incidents"), F.lit(0)) > 0).alias("incident"),
                "web_booked", "gross_weight_kg", "cubed_weight_kg", "packages", F.col("m3").alias("booked_m3"), "received_value", F.year("booked_at").alias("year")))


def no_show_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-shows per booking year as a percentage of all inbound appointments, cancelled ones included."""
    trucks = _table(spark, source_dir, "appointment").filter("kind = 'INBOUND'")
    return trucks.groupBy(F.year("booked_at").alias("year")).agg(
        F.count("*").alias("appointments"), F.count_if(F.col("status") == "NO_SHOW").alias("no_shows")).withColumn(
        "no_show_pct", 100 * F.col("no_shows") / F.col("appointments"))


def fact_receiving(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt lines with their value at the catalogue price, volume, and days to receipt and to quota release."""
    items = read_table(spark, source_dir, "sku").select("sku_id", "owner_id", "unit_price", D.unit_m3().alias("unit_m3"))
    return _table(spark, source_dir, "receipt_line").join(items, "sku_id", "left").select(
        "receipt_line_id", "receipt_id", "appointment_id", "sku_id", F.col("owner_id").alias("customer_id"), "warehouse_id",
        date_key("transported_on").alias("transported_key"), date_key("received_on").alias("received_key"), "quantity",
        (F.col("quantity") * F.col("unit_price")).alias("value"), (F.col("quantity") * F.col("unit_m3")).alias("m3"),
        F.date_diff("received_on", "transported_on").alias("days_to_receipt"),
        F.date_diff("quota_released_on", "received_on").alias("days_to_release"), F.year("received_on").alias("year"))


def fact_stocktake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock counts of whole warehouses: start, duration in days, and if they were completed."""
    days = (F.unix_timestamp("finished_at") - F.unix_timestamp("started_at")) / 86400
    return _table(spark, source_dir, "appointment").filter("kind = 'STOCKTAKE'").select(
        "appointment_id", "warehouse_id", F.to_date("started_at").alias("started_on"), days.alias("duration_days"), "status",
        (F.col("status") == "DONE").alias("completed"), date_key("started_at").alias("started_key"), F.year("started_at").alias("year"))


def quarantine_expiry_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt lines with expiry dates beyond the ceiling set to null, the original kept beside them."""
    return C.quarantine_expiry_date(_table(spark, source_dir, "receipt_line"))


def expiry_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lots of an item that expire beyond the plausible ceiling, and lots that had expired by the as-of date."""
    expiry = F.col("expiry_date")
    return _lots(spark, source_dir).agg(
        F.count("*").alias("lots"), F.count_if(expiry > F.lit(DEFAULT.expiry_ceiling)).alias("implausible_lots"),
        F.count_if(expiry < F.lit(DEFAULT.as_of)).alias("expired_lots"))


def _lots_on_hand(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.lots_on_hand(read_table(spark, source_dir, "stock_snapshot"), _table(spark, source_dir, "receipt_line"))


def fact_expiry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lots with a plausible expiry: days left on the as-of date, units left of the lot, and the item's latest balance and its value."""
    balances = S.latest_snapshot_balance(read_table(spark, source_dir, "stock_snapshot"))
    prices = read_table(spark, source_dir, "sku").select("sku_id", "unit_price")
    left = _lots_on_hand(spark, source_dir).groupBy("sku_id", "lot_code").agg(F.sum("units").alias("units_left"))
    return (
        _lots(spark, source_dir).filter(F.col("expiry_date") <= F.lit(DEFAULT.expiry_ceiling))
        .join(balances, "sku_id", "left").join(prices, "sku_id", "left").join(left, ["sku_id", "lot_code"], "left")
        .select("sku_id", "lot_code", "expiry_date", F.date_diff("expiry_date", F.lit(DEFAULT.as_of)).alias("days_to_expiry"),
                (F.col("expiry_date") < F.lit(DEFAULT.as_of)).alias("expired"), F.col("balance").alias("item_balance"),
                (F.col("balance") * F.col("unit_price")).alias("item_value"), F.coalesce("units_left", F.lit(0)).alias("units_left")))


def expiring_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units on hand in each lot, and how many of them will expire unsold at the item's present pace."""
    return S.expiring_stock(read_table(spark, source_dir, "stock_snapshot"), _table(spark, source_dir, "receipt_line"),
                            read_table(spark, source_dir, "stock_move"), read_table(spark, source_dir, "sku"))


def expired_in_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of items that have an expired lot and are still in stock."""
    return fact_expiry(spark, source_dir).filter("expired and item_balance > 0").agg(F.count_distinct("sku_id").alias("items"))


def stock_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock on hand by the age of the receipts it came with, its value and the surcharge rate."""
    return S.stock_aging(read_table(spark, source_dir, "stock_snapshot"), _table(spark, source_dir, "receipt_line"),
                         read_table(spark, source_dir, "sku"), _table(spark, source_dir, "setting").filter("kind = 'PARAMETER'"))


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers of inbound trucks as they were typed, numbered alphabetically."""
    return D.dim_supplier(_table(spark, source_dir, "appointment"))


def dim_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every warehouse that any table names, the dates of its first and last movement, and how many items it stocks."""
    snapshots = read_table(spark, source_dir, "stock_snapshot")
    named = None
    for name in ("stock_move", "stock_snapshot", "appointment", "receipt_line"):
        own = _table(spark, source_dir, name).select(F.col("warehouse_id").cast("bigint").alias("warehouse_id")).distinct()
        named = own if named is None else named.union(own)
    moved = read_table(spark, source_dir, "stock_move").groupBy("warehouse_id").agg(
        F.to_date(F.min("moved_at")).alias("first_moved_on"), F.to_date(F.max("moved_at")).alias("last_moved_on"))
    stocked = S.latest_snapshot(snapshots).filter("balance > 0").groupBy("warehouse_id").agg(F.count_distinct("sku_id").alias("items"))
    return (named.filter("warehouse_id is not null").distinct().join(moved, "warehouse_id", "left").join(stocked, "warehouse_id", "left")
            .select("warehouse_id", "first_moved_on", "last_moved_on", F.coalesce("items", F.lit(0)).cast("bigint").alias("items_in_stock")))


def inbound_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier and month of booking: trucks, no-shows and incidents, and what they brought and how long it took."""
    received = fact_receiving(spark, source_dir).groupBy("appointment_id").agg(
        F.count_distinct("receipt_id").alias("receipts"), F.sum("m3").alias("m3"), F.count("days_to_receipt").alias("timed"),
        F.sum("days_to_receipt").alias("receipt_days"), F.count("days_to_release").alias("released"), F.sum("days_to_release").alias("release_days"))
    trucks = fact_appointment(spark, source_dir).join(received, "appointment_id", "left")
    return trucks.groupBy("supplier", F.trunc("booked_at", "month").alias("month")).agg(
        F.count("*").alias("appointments"), F.count_if("no_show").alias("no_shows"), F.count_if("incident").alias("with_incident"),
        F.coalesce(F.sum("receipts"), F.lit(0)).alias("receipts"), F.sum("m3").alias("m3"), F.sum("received_value").alias("received_value"),
        F.try_divide(F.sum("receipt_days"), F.sum("timed")).alias("mean_days_to_receipt"),
        F.try_divide(F.sum("release_days"), F.sum("released")).alias("mean_days_to_release"))


def expiry_and_stocktake_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lots on hand by days to expiry with the units left in them and their value, and stock counts by status."""
    prices = read_table(spark, source_dir, "sku").select("sku_id", "unit_price")
    days = F.date_diff("expiry_date", F.lit(DEFAULT.as_of))
    band = F.when(days < 0, "EXPIRED").when(days <= 30, "0-30").when(days <= 90, "31-90").when(days <= 180, "91-180").when(days > 180, "OVER_180").otherwise("UNKNOWN")
    lots = _lots_on_hand(spark, source_dir).join(prices, "sku_id", "left")
    counts = fact_stocktake(spark, source_dir).groupBy(F.col("status").alias("band")).agg(F.count("*").alias("n"))
    return lots.groupBy(band.alias("band")).agg(
        F.count("*").alias("n"), F.sum("units").alias("quantity"), F.sum(F.col("units") * F.col("unit_price")).alias("value"),
    ).select(F.lit("lots_by_days_to_expiry").alias("measure"), "band", "n", "quantity", "value").unionByName(
        counts.withColumn("measure", F.lit("stocktakes_by_status")), allowMissingColumns=True)


def latest_parameter(spark: SparkSession, source_dir: str, key: str = "cost_per_m3") -> DataFrame:
    """The value of a financial parameter with the latest effective date."""
    return FX.latest_parameter(_table(spark, source_dir, "setting").filter("kind = 'PARAMETER'"), key)


def phase_duration_vs_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Working hours in each phase against its agreed target and limit; a working day has 8 hours."""
    star = Star.from_sources(spark, source_dir)
    levels = _table(spark, source_dir, "setting").filter("kind = 'PHASE_SLA'").select("phase", "target_hours", "limit_hours")
    return K.phase_duration_vs_sla(P.phase_intervals(star.c["order_phase"]), star.c.order_head, levels, day_start=8.0, day_end=16.0)


def dimension_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phases, dates, billed weights and region and destination pairs that no row of the fixed dimensions covers."""
    read = lambda name: read_table(spark, source_dir, name)
    gap = lambda check, rows, value: rows.groupBy(value.cast("string").alias("value")).agg(F.count("*").alias("occurrences")).select(
        F.lit(check).alias("check"), "value", "occurrences")
    known = [r["phase"] for r in D.dim_phase(spark).collect()]
    phases = read("order_phase").filter(~F.col("phase").isin(*known))
    columns = {"order_head": "requested_at", "order_phase": "entered_at", "delivery": "delivered_at", "freight_invoice": "invoice_date",
               "cost_entry": "posted_on", "stock_snapshot": "snapshot_date"}
    dates = None
    for name, column in columns.items():
        own = read(name).select(F.to_date(column).alias("day"))
        dates = own if dates is None else dates.union(own)
    dates = dates.filter(~F.col("day").between(F.lit(DEFAULT.window_start), F.lit(DEFAULT.window_end)))
    weights = read("freight_invoice").filter(F.col("billed_weight_kg").isNotNull() & D.weight_band_key(F.col("billed_weight_kg")).isNull())
    cities = read("city").select(F.col("city_id").alias("dest_city_id"), "commercial_region")
    targets = D.dim_freight_target(spark).select("commercial_region", "dest_type")
    pairs = read("order_head").join(cities, "dest_city_id").join(F.broadcast(targets), ["commercial_region", "dest_type"], "left_anti")
    pair = F.concat(F.coalesce("commercial_region", F.lit("-")), F.lit("/"), F.coalesce("dest_type", F.lit("-")))
    return (gap("phase", phases, F.col("phase")).union(gap("date", dates, F.col("day")))
            .union(gap("weight", weights, F.col("billed_weight_kg"))).union(gap("freight_target", pairs, pair)))
