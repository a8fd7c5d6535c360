"""Facts of the star schema and the order-grain steps they share.

Every fact keeps a declared grain. Attributes of an order (its current delivery, its
manifests, its timeline flag) are first reduced to one row per order and joined to one
another on ``order_id``; only then are they joined to the line-, invoice- or
movement-grain rows. All those joins share the ``order_id`` partitioning, so the
order-grain side is built without extra shuffles, and a customer holding most orders
causes no skew because nothing is partitioned by customer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions.columns import date_key, days_between
from freightlake.operators.dimensions import dim_vehicle, unit_m3, weight_band_key
from freightlake.settings import DEFAULT


MOST_VEHICLE_TYPES = 10_000


def order_shipping_rollup(manifest_order: DataFrame) -> DataFrame:
    """Per order on a manifest: least carrier, least vehicle type (independent minima)
    and the number of distinct manifests that carried it."""
    return manifest_order.groupBy("order_id").agg(
        F.min("carrier_id").alias("carrier_id"),
        F.min("vehicle_type").alias("vehicle_type"),
        F.count_distinct("manifest_id").cast("bigint").alias("manifests"))


def shipping_keys(manifest_order: DataFrame, vehicles: DataFrame | None = None) -> DataFrame:
    """Per order: carrier id and vehicle key of :func:`order_shipping_rollup`."""
    vehicles = dim_vehicle(manifest_order) if vehicles is None else vehicles
    # A catalogue of a few types; only if it is one does it go to every task whole.
    vehicles = F.broadcast(vehicles) if vehicles.limit(MOST_VEHICLE_TYPES + 1).count() <= MOST_VEHICLE_TYPES else vehicles
    return (order_shipping_rollup(manifest_order)
            .join(vehicles, "vehicle_type", "left")
            .select("order_id", "carrier_id", "vehicle_key"))


def latest_parameter(parameters: DataFrame, key: str, key_col: str = "key",
                     value_col: str = "value", since_col: str = "effective_from") -> DataFrame:
    """One row: the value of ``key`` with the greatest effective date, whatever the fact date."""
    return (parameters.filter(F.col(key_col) == key)
            .agg(F.max_by(value_col, since_col).alias(value_col)))


def fact_tracking(order_line: DataFrame, orders_flagged: DataFrame, sku: DataFrame,
                  current_delivery_clean: DataFrame, shipping: DataFrame) -> DataFrame:
    """One row per order line with its delivery outcome, measures and quality flags.

    ``orders_flagged`` is ``order_head`` with ``broken_timeline``; the delivery side is
    each order's current record after the delivery-date quarantine; ``shipping`` is
    :func:`shipping_keys`. Partition column:
    year of the request. The on-time flag measures timeliness only, not completeness.
    """
    orders = orders_flagged.select("order_id", "customer_id", "dest_city_id", "mode",
                                   "requested_at", "broken_timeline")
    deliveries = current_delivery_clean.select(
        "order_id", "promised_date", "internal_deadline", "delivered_at", "delay_reason",
        "invalid_delivery_date")
    order_grain = (orders.join(deliveries, "order_id", "left")
                   .join(shipping, "order_id", "left"))
    items = sku.select("sku_id", F.col("weight_kg").alias("_item_kg"), unit_m3().alias("_unit_m3"))
    lines = order_line.select("line_id", "order_id", "sku_id", "quantity", "line_value")
    rows = lines.join(order_grain, "order_id", "inner").join(items, "sku_id", "inner")
    delivered_date = F.to_date("delivered_at")
    late_days = days_between("promised_date", "delivered_at")
    return rows.select(
        "line_id", "order_id", "customer_id", "sku_id", "dest_city_id", "mode", "delay_reason",
        date_key("requested_at").alias("request_key"),
        date_key("promised_date").alias("promise_key"),
        date_key("internal_deadline").alias("deadline_key"),
        date_key("delivered_at").alias("delivery_key"),
        "carrier_id", "vehicle_key", "quantity", "line_value",
        (F.col("quantity") * F.col("_item_kg")).cast("decimal(21,3)").alias("weight_kg"),
        (F.col("quantity") * F.col("_unit_m3")).cast("decimal(38,12)").alias("m3"),
        F.coalesce(F.greatest(F.lit(0), late_days), F.lit(0)).cast("int").alias("days_late"),
        F.col("delivered_at").isNotNull().alias("delivered"),
        (delivered_date <= F.col("promised_date")).alias("on_time"),
        F.coalesce("invalid_delivery_date", F.lit(False)).alias("invalid_delivery_date"),
        F.coalesce("broken_timeline", F.lit(False)).alias("broken_timeline"),
        F.year("requested_at").cast("int").alias("year"))


def fact_stock_snapshot(stock_snapshot: DataFrame, sku: DataFrame,
                        cost_per_m3: Decimal = DEFAULT.cost_per_m3) -> DataFrame:
    """Snapshot rows of known items with owner, price flag and storage cost.

    Storage cost uses one rate for all history (the latest one), by design.
    """
    items = sku.select("sku_id", F.col("owner_id").alias("customer_id"),
                       F.col("unit_price").isNull().alias("missing_price"))
    return stock_snapshot.join(items, "sku_id", "inner").select(
        "snapshot_id", date_key("snapshot_date").alias("snapshot_key"), "sku_id", "customer_id",
        "warehouse_id", "balance", "m3_used", "material_value", "damaged_value", "idle_days",
        "missing_price",
        (F.col("m3_used") * F.lit(cost_per_m3)).cast("decimal(20,4)").alias("storage_cost"),
        (F.col("damaged_value") > 0).alias("damaged"),
        F.year("snapshot_date").cast("int").alias("year"))


def order_phase_times(order_phase: DataFrame) -> DataFrame:
    """Per order: earliest exit from the dispatch dock and earliest entry into delivered."""
    return order_phase.groupBy("order_id").agg(
        F.min(F.when(F.col("phase") == "DSP", F.col("exited_at"))).alias("handling_end"),
        F.min(F.when(F.col("phase") == "DLV", F.col("entered_at"))).alias("delivered_entry"))


def fact_outbound(stock_move_flagged: DataFrame, orders_flagged: DataFrame,
                  order_phase: DataFrame) -> DataFrame:
    """Outbound movements of known orders with handling and pickup days of the order.

    Phase times are not cleaned, so the day counts may be negative or very large.
    """
    orders = orders_flagged.select("order_id", "customer_id", "mode", "requested_at",
                                   "broken_timeline")
    order_grain = orders.join(order_phase_times(order_phase), "order_id", "left")
    moves = stock_move_flagged.filter(F.col("move_type") == "OUT")
    return moves.join(order_grain, "order_id", "inner").select(
        "move_id", date_key("moved_at").alias("move_key"), "customer_id", "mode", "sku_id",
        "warehouse_id", "order_id", (-F.col("quantity")).cast("int").alias("quantity"),
        days_between("requested_at", "handling_end").cast("int").alias("handling_days"),
        days_between("handling_end", "delivered_entry").cast("int").alias("pickup_days"),
        "unreconciled", F.coalesce("broken_timeline", F.lit(False)).alias("broken_timeline"),
        F.year("moved_at").cast("int").alias("year"))


def order_line_quantity(order_line: DataFrame) -> DataFrame:
    return order_line.groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def fact_freight(freight_invoice: DataFrame, order_head: DataFrame, order_line: DataFrame,
                 city: DataFrame, targets: DataFrame, shipping: DataFrame,
                 threshold: Decimal = DEFAULT.token_threshold) -> DataFrame:
    """One row per freight invoice of a known order, with weight band, target and carrier.

    ``city`` and ``targets`` are fixed-size catalogues and are broadcast; the weight
    band is a CASE over the fixed bands. An order billed twice gives two rows.
    """
    orders = order_head.select("order_id", "dest_city_id", F.col("mode").alias("_mode"),
                               F.col("dest_type").alias("_dest_type"), "budget_value")
    order_grain = (orders.join(order_line_quantity(order_line), "order_id", "left")
                   .join(shipping, "order_id", "left"))
    regions = city.select(F.col("city_id").alias("dest_city_id"), "commercial_region")
    target_keys = targets.select("commercial_region", F.col("dest_type").alias("_dest_type"),
                                 "target_key")
    inv = freight_invoice.select("invoice_id", "customer_id", "order_id", "gross_freight",
                                 "net_freight", "billed_weight_kg", "return_flag",
                                 "invoice_date", "billing_month")
    rows = (inv.join(order_grain, "order_id", "inner")
            .join(F.broadcast(regions), "dest_city_id", "left")
            .join(F.broadcast(target_keys), ["commercial_region", "_dest_type"], "left"))
    return rows.select(
        "invoice_id", date_key("invoice_date").alias("invoice_key"),
        date_key("billing_month").alias("billing_month_key"), "customer_id", "dest_city_id",
        F.col("_mode").alias("mode"), F.col("_dest_type").alias("dest_type"), "budget_value",
        "carrier_id", "vehicle_key", weight_band_key(F.col("billed_weight_kg")).alias("weight_band_key"),
        "target_key", "order_id", "gross_freight", "net_freight",
        (F.col("gross_freight") - F.col("net_freight")).cast("decimal(15,2)").alias("icms"),
        "billed_weight_kg", "quantity",
        (F.col("gross_freight") <= F.lit(threshold)).alias("token_freight"), "return_flag",
        F.year("billing_month").cast("int").alias("year"))


_MARGIN_TYPES = {
    "revenue": "decimal(14,2)", "revenue_tax": "decimal(20,6)", "icms": "decimal(15,2)",
    "total_tax": "decimal(21,6)", "variable_cost": "decimal(24,2)",
    "cost_and_tax": "decimal(26,6)", "margin": "decimal(26,6)",
}


def _margin_measures(revenue, icms, variable_cost, tax_rate: Decimal) -> dict[str, F.Column]:
    revenue = revenue.cast(_MARGIN_TYPES["revenue"])
    icms = icms.cast(_MARGIN_TYPES["icms"])
    variable_cost = variable_cost.cast(_MARGIN_TYPES["variable_cost"])
    revenue_tax = (revenue * F.lit(tax_rate)).cast(_MARGIN_TYPES["revenue_tax"])
    total_tax = (revenue_tax + icms).cast(_MARGIN_TYPES["total_tax"])
    return {
        "revenue": revenue, "revenue_tax": revenue_tax, "icms": icms, "total_tax": total_tax,
        "variable_cost": variable_cost,
        "cost_and_tax": (total_tax + variable_cost).cast(_MARGIN_TYPES["cost_and_tax"]),
        "margin": (revenue - total_tax - variable_cost).cast(_MARGIN_TYPES["margin"]),
    }


MARGIN_COLUMNS = [
    "op_type", "source_id", "return_cost", "billing_month_key", "invoice_key", "customer_id",
    "mode", "dest_city_id", "vehicle_key", "order_id", "revenue", "revenue_tax", "icms",
    "total_tax", "variable_cost", "cost_and_tax", "margin", "weight_kg", "goods_value",
    "token_freight", "year",
]


def fact_margin(freight_invoice: DataFrame, cost_entry_quarantined: DataFrame,
                order_head: DataFrame, shipping: DataFrame,
                tax_rate: Decimal = DEFAULT.revenue_tax_rate,
                threshold: Decimal = DEFAULT.token_threshold) -> DataFrame:
    """Contribution margin of each billed transport operation and each return cost.

    Freight branch: one row per invoice of a known order; its variable cost is the
    order's whole freight cost, charged to each of the order's invoices. Return branch:
    one row per return cost entry of a known order, after the cost-period quarantine;
    invalid months get date key -1 and year -1.
    """
    orders = order_head.select("order_id", "mode", "dest_city_id", "budget_value")
    freight_cost = (cost_entry_quarantined.filter(F.col("category") == "FREIGHT_COST")
                    .groupBy("order_id").agg(F.sum("amount").alias("_freight_cost")))
    order_grain = (orders.join(freight_cost, "order_id", "left")
                   .join(shipping.select("order_id", "vehicle_key"), "order_id", "left"))

    inv = freight_invoice.select(
        "invoice_id", "customer_id", "order_id", "gross_freight", "net_freight",
        "billed_weight_kg", "invoice_date", "billing_month").join(order_grain, "order_id", "inner")
    freight = inv.select(
        F.lit(1).alias("op_type"), F.col("invoice_id").alias("source_id"),
        F.lit(False).alias("return_cost"),
        date_key("billing_month").alias("billing_month_key"),
        date_key("invoice_date").alias("invoice_key"), "customer_id", "mode", "dest_city_id",
        "vehicle_key", "order_id",
        *[c.alias(n) for n, c in _margin_measures(
            F.col("gross_freight"), F.col("gross_freight") - F.col("net_freight"),
            F.coalesce("_freight_cost", F.lit(0)), tax_rate).items()],
        F.col("billed_weight_kg").alias("weight_kg"), F.col("budget_value").alias("goods_value"),
        (F.col("gross_freight") <= F.lit(threshold)).alias("token_freight"),
        F.coalesce(F.year("billing_month"), F.lit(-1)).cast("int").alias("year"))

    returns = (cost_entry_quarantined.filter(F.col("category") == "RETURN_REDELIVERY")
               .select("cost_id", "customer_id", "order_id", "amount", "billing_month", "posted_on")
               .join(orders.select("order_id", "mode", "dest_city_id"), "order_id", "inner"))
    ret = returns.select(
        F.lit(1).alias("op_type"), F.col("cost_id").alias("source_id"),
        F.lit(True).alias("return_cost"),
        F.coalesce(date_key("billing_month"), F.lit(-1)).alias("billing_month_key"),
        F.coalesce(date_key("posted_on"), F.lit(-1)).alias("invoice_key"),
        "customer_id", "mode", "dest_city_id", F.lit(None).cast("int").alias("vehicle_key"),
        "order_id",
        *[c.alias(n) for n, c in _margin_measures(
            F.lit(0), F.lit(0), F.col("amount"), tax_rate).items()],
        F.lit(None).cast("decimal(12,3)").alias("weight_kg"),
        F.lit(None).cast("decimal(14,2)").alias("goods_value"),
        F.lit(False).alias("token_freight"),
        F.coalesce(F.year("billing_month"), F.lit(-1)).cast("int").alias("year"))
    return freight.select(*MARGIN_COLUMNS).unionByName(ret.select(*MARGIN_COLUMNS))


def order_totals(order_line: DataFrame, sku: DataFrame) -> DataFrame:
    """Per order with known-item lines: line count, value at catalogue price, kg and m³.

    Unpriced items count 0 in value; a null weight or measure counts 0.
    """
    items = sku.select("sku_id", "unit_price", "weight_kg", unit_m3().alias("_unit_m3"))
    rows = order_line.select("order_id", "sku_id", "quantity").join(items, "sku_id", "inner")
    return rows.groupBy("order_id").agg(
        F.count("*").cast("bigint").alias("lines"),
        F.sum(F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0)))
        .cast("decimal(30,2)").alias("order_value"),
        F.sum(F.coalesce(F.col("quantity") * F.col("weight_kg"), F.lit(0)))
        .cast("decimal(31,3)").alias("weight_kg"),
        F.sum(F.coalesce(F.col("quantity") * F.col("_unit_m3"), F.lit(0)))
        .cast("decimal(38,12)").alias("m3"))
