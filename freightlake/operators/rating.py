"""Deterministic business rules of order rating, costing, promising and consolidation."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.constants import DELIVERED_PHASES, PICKUP_MODE
from freightlake.operators.deliveries import current_deliveries
from freightlake.session import shared_dir
from freightlake.settings import DEFAULT


def _dec(v) -> F.Column:
    d = Decimal(str(v))
    digits = max(len(d.as_tuple().digits), 1)
    scale = max(-d.as_tuple().exponent, 0)
    return F.lit(d).cast(f"decimal({max(digits, scale + 1)},{scale})")


def rate_freight(order_head: DataFrame, totals: DataFrame, city: DataFrame,
                 tariff_per_kg=Decimal("1.5"), minimum=Decimal("18"), cubing=Decimal("300"),
                 pickup_charge=Decimal("0.01"), tax_sp=Decimal("0.12"),
                 tax_other=Decimal("0.07")) -> DataFrame:
    """Freight of each delivered order from its chargeable weight.

    chargeable kg = max(kg, m³ × cubing) rounded to 3 places; gross = pickup charge for
    pickups, else max(minimum, chargeable × tariff); state tax 12% in SP, else 7%.
    ``totals`` is :func:`order_totals`; ``city`` has a fixed size and is broadcast.
    """
    states = city.select(F.col("city_id").alias("dest_city_id"), "state")
    orders = (order_head.filter(F.col("phase").isin(*DELIVERED_PHASES))
              .select("order_id", "dest_city_id", "mode")
              .join(totals.select("order_id", "weight_kg", "m3"), "order_id", "left")
              .join(F.broadcast(states), "dest_city_id", "left"))
    kg = F.coalesce(F.col("weight_kg"), F.lit(0))
    m3 = F.coalesce(F.col("m3"), F.lit(0))
    chargeable = F.round(F.greatest(kg.cast("decimal(38,12)"), (m3.cast("decimal(30,12)") * _dec(cubing)).cast("decimal(38,12)")), 3)
    rated = orders.withColumn("chargeable_kg", chargeable.cast("decimal(38,3)"))
    gross = F.when(F.col("mode") == PICKUP_MODE, _dec(pickup_charge)).otherwise(
        F.greatest(_dec(minimum).cast("decimal(38,6)"),
                   (F.col("chargeable_kg") * _dec(tariff_per_kg)).cast("decimal(38,6)")))
    rate = F.when(F.col("state") == "SP", _dec(tax_sp)).otherwise(_dec(tax_other))
    rated = rated.withColumns({"_gross": gross.cast("decimal(38,6)"), "_rate": rate})
    net = F.round((F.col("_gross") - F.col("_gross") * F.col("_rate")).cast("decimal(38,6)"), 2)
    rated = rated.withColumns({"gross": F.round("_gross", 2).cast("decimal(18,2)"),
                               "net": net.cast("decimal(18,2)")})
    return rated.select("order_id", "chargeable_kg", "gross",
                        (F.col("gross") - F.col("net")).cast("decimal(18,2)").alias("icms"),
                        "net")


def operation_costs(rated: DataFrame, order_head: DataFrame, delivery: DataFrame,
                    freight_invoice: DataFrame, totals: DataFrame,
                    cost_factors: DataFrame | None = None, share_cap=Decimal("0.45"),
                    share=Decimal("0.33"), return_base=Decimal("30"),
                    return_per_kg=Decimal("0.9"), return_lag_days: int = 32) -> DataFrame:
    """Carrier freight cost of each rated non-pickup order and return cost of each
    returned order, dated from the order's current (uncleaned) delivery record.

    ``cost_factors`` holds (customer_id, factor); a missing factor is 1.
    """
    delivered = current_deliveries(delivery).select(
        "order_id", F.to_date("delivered_at").alias("_delivered"))
    orders = order_head.select("order_id", "customer_id", "mode")
    if cost_factors is not None:
        orders = orders.join(F.broadcast(cost_factors.select("customer_id", "factor")),
                             "customer_id", "left")
    else:
        orders = orders.withColumn("factor", F.lit(None).cast("decimal(10,4)"))
    factor = F.coalesce(F.col("factor").cast("decimal(10,4)"), _dec("1"))
    freight = (rated.join(orders, "order_id", "inner")
               .filter(F.coalesce(F.col("mode") != PICKUP_MODE, F.lit(True)))
               .join(delivered, "order_id", "left")
               .select("order_id", F.lit("FREIGHT_COST").alias("category"),
                       F.round(F.col("gross") * F.least(_dec(share_cap), _dec(share) * factor), 2)
                       .alias("amount"),
                       F.col("_delivered").alias("posted_on")))
    returned = (freight_invoice.filter(F.col("return_flag")).select("order_id").distinct()
                .join(order_head.select("order_id"), "order_id", "left_semi"))
    kg = F.coalesce(F.col("weight_kg"), F.lit(0))
    returns = (returned.join(totals.select("order_id", "weight_kg"), "order_id", "left")
               .join(delivered, "order_id", "left")
               .select("order_id", F.lit("RETURN_REDELIVERY").alias("category"),
                       F.round(_dec(return_base) + _dec(return_per_kg) * kg, 2).alias("amount"),
                       F.date_add("_delivered", return_lag_days).alias("posted_on")))
    both = freight.select("order_id", "category", F.col("amount").cast("decimal(18,2)"),
                          "posted_on").unionByName(
        returns.select("order_id", "category", F.col("amount").cast("decimal(18,2)"), "posted_on"))
    return both.withColumn("billing_month", F.trunc("posted_on", "month"))


def consolidate_manifests(order_head: DataFrame, capacity: int = 22,
                          ranges: int | None = None) -> DataFrame:
    """Pack delivered vehicle orders into manifests of ``capacity``, in request order,
    restarting each month.

    The ordering key (request time, order id) is unique, so a range partitioning on it
    splits the orders into balanced ranges however they cluster in time; each range is
    numbered locally, and the counts of each range per month (a table of ranges × months)
    give every range its offset within the month. The ranged orders are saved once, since
    ranges drawn anew for the counts could differ.
    """
    spark = order_head.sparkSession
    shared_dir(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cand = (order_head.filter(F.col("phase").isin(*DELIVERED_PHASES)
                              & F.coalesce(F.col("mode") != PICKUP_MODE, F.lit(True)))
            .select("order_id", "requested_at",
                    F.date_format("requested_at", "yyyy-MM").alias("year_month")))
    ranged = (cand.repartitionByRange(n, "requested_at", "order_id")
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_range", "year_month").orderBy("requested_at", "order_id")))
    counts = local.groupBy("year_month", "_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy("year_month").orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select(
        "year_month", "_range", "_offset")
    pos = F.col("_local") + F.col("_offset")
    return (local.join(F.broadcast(offsets), ["year_month", "_range"], "inner")
            .select("order_id", "year_month", pos.cast("int").alias("position"),
                    (F.floor((pos - 1) / capacity) + 1).cast("int").alias("manifest_seq")))


def promised_date(order_head: DataFrame, city: DataFrame, handling: DataFrame, transit: DataFrame,
                  default_days: tuple[int, int] = (1, 2), default_cutoff: int = 12,
                  default_transit_days: int = 4, buffer_days: int = 2) -> DataFrame:
    """Customer promise and internal deadline of each order.

    promise = request date + the customer's handling days, which depend on whether the request hour
    is past its cut-off, + transit days of (state, mode) + buffer; modes other than
    ROAD_FTL and AIR use the ROAD_LTL transit. The internal deadline is a day earlier.
    ``handling`` holds (customer_id, cutoff_hour, days_before_cutoff, days_after_cutoff), ``transit``
    (state, mode, transit_days). Agreed levels have a fixed size and are broadcast; of several for
    one key the greatest counts.
    """
    states = city.select(F.col("city_id").alias("dest_city_id"), "state")
    agreed = handling.groupBy("customer_id").agg(F.max(F.struct("days_after_cutoff", "days_before_cutoff", "cutoff_hour")).alias("agreed"))
    routes = transit.groupBy("state", F.col("mode").alias("_transit_mode")).agg(F.max("transit_days").alias("transit_days"))
    transit_mode = F.when(F.col("mode").isin("ROAD_FTL", "AIR"), F.col("mode")).otherwise("ROAD_LTL")
    o = (order_head.select("order_id", "customer_id", "dest_city_id", "requested_at", transit_mode.alias("_transit_mode"))
         .join(F.broadcast(states), "dest_city_id", "left").join(F.broadcast(agreed), "customer_id", "left")
         .join(F.broadcast(routes), ["state", "_transit_mode"], "left"))
    late = F.hour("requested_at") > F.coalesce("agreed.cutoff_hour", F.lit(default_cutoff))
    days = (F.when(late, F.coalesce("agreed.days_after_cutoff", F.lit(default_days[1])))
            .otherwise(F.coalesce("agreed.days_before_cutoff", F.lit(default_days[0])))
            + F.coalesce("transit_days", F.lit(default_transit_days)) + buffer_days)
    promise = F.date_add(F.to_date("requested_at"), days.cast("int"))
    return o.select("order_id", promise.alias("promised_date"),
                    F.date_sub(promise, 1).alias("internal_deadline"))


def current_stock_position(stock_snapshot: DataFrame, as_of: date = DEFAULT.as_of,
                           reserved_share=Decimal("0.06"), quota_share=Decimal("0.12")
                           ) -> DataFrame:
    """Positions on the as-of snapshot with reserved and in-quota quantities (rounded
    half away from zero)."""
    rows = stock_snapshot.filter(F.col("snapshot_date") == F.lit(as_of))
    return rows.select("sku_id", "warehouse_id", "balance",
                       F.round(F.col("balance") * _dec(reserved_share), 0).cast("int").alias("reserved"),
                       F.round(F.col("balance") * _dec(quota_share), 0).cast("int").alias("in_quota"))


def derive_stock_movements(order_line: DataFrame, order_head: DataFrame, order_phase: DataFrame,
                           stocking_items: DataFrame, receipt_line: DataFrame, appointment: DataFrame) -> DataFrame:
    """Stock ledger implied by the flows.

    One negative movement per order line of a stocked item at the order's earliest dispatch-dock
    entry, and one positive movement per receipt line when its truck arrived, or on the day of
    receipt where no arrival is known.
    """
    dispatch = (order_phase.filter(F.col("phase") == "DSP").groupBy("order_id")
                .agg(F.min("entered_at").alias("moved_at")))
    lines = (order_line.select("line_id", "order_id", "sku_id", "quantity")
             .join(stocking_items.select("sku_id"), "sku_id", "left_semi")
             .join(order_head.select("order_id"), "order_id", "left_semi")
             .join(dispatch, "order_id", "inner"))
    out = lines.select(F.lit("OUT").alias("move_type"), "sku_id",
                       (-F.col("quantity")).cast("int").alias("quantity"), "moved_at",
                       "order_id", F.lit(None).cast("bigint").alias("receipt_id"),
                       F.col("line_id").alias("source_line_id"))
    arrivals = appointment.select("appointment_id", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"))
    received = receipt_line.join(arrivals, "appointment_id", "left").select(
        F.lit("IN").alias("move_type"), "sku_id", F.col("quantity").cast("int").alias("quantity"),
        F.coalesce("arrived_at", F.col("received_on").cast("timestamp_ntz")).alias("moved_at"),
        F.lit(None).cast("bigint").alias("order_id"), "receipt_id", F.col("receipt_line_id").alias("source_line_id"))
    return out.unionByName(received)


# Commercial region of each geographic region outside São Paulo state.
REGION_BY_GEO = {"SE": "SOUTHEAST", "S": "SOUTH", "NE": "NORTHEAST", "N": "NORTH_CENTER",
                 "CO": "NORTH_CENTER"}


def commercial_region(state: F.Column, name: F.Column, geo_region: F.Column,
                      capital: str = "São Paulo") -> F.Column:
    """Commercial region by rule: São Paulo state splits into its capital and interior;
    north and centre-west merge; the other geographic regions stay."""
    by_geo = None
    for geo, region in REGION_BY_GEO.items():
        by_geo = (F.when(geo_region == geo, F.lit(region)) if by_geo is None
                  else by_geo.when(geo_region == geo, F.lit(region)))
    return (F.when(state == "SP", F.when(name == capital, F.lit("SP_CAPITAL"))
                   .otherwise(F.lit("SP_INTERIOR")))
            .otherwise(by_geo))


def commercial_region_audit(city: DataFrame) -> DataFrame:
    """Cities whose stored commercial region differs from the rule (null counts as different)."""
    derived = commercial_region(F.col("state"), F.col("name"), F.col("geo_region"))
    return (city.select("city_id", "name", "state", "geo_region",
                        F.col("commercial_region").alias("stored_region"),
                        derived.alias("derived_region"))
            .filter(~F.col("stored_region").eqNullSafe(F.col("derived_region"))))
