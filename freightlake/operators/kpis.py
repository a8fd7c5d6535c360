"""Business indicators over the star schema.

Distinct-order measures are computed by first reducing line-grain facts to one row per
order (every line of an order carries the same delivery values), which replaces the
row expansion of several ``count(DISTINCT ...)`` with two ordinary aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.constants import TRANSPORT_COST_CATEGORIES
from freightlake.functions.columns import in_window, ratio
from freightlake.settings import DEFAULT


def order_outcomes(fact_tracking: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys, order): eligible (delivered with a valid date) and on time."""
    return fact_tracking.groupBy(*keys, "order_id").agg(
        F.bool_or(F.col("delivered") & ~F.col("invalid_delivery_date")).alias("eligible"),
        F.coalesce(F.bool_or("on_time"), F.lit(False)).alias("on_time"))


def _otif_counts(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return outcomes.groupBy(*keys).agg(
        F.count_if("eligible").alias("delivered_orders"),
        F.count_if("on_time").alias("on_time_orders"))


def with_promise_year(fact_tracking: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose promise date is in the calendar, with that date's year.

    The calendar is bounded by its window (a few thousand rows), so it is broadcast.
    """
    cal = dim_date.select(F.col("date_key").alias("promise_key"), F.col("year").alias("pyear"))
    return fact_tracking.join(F.broadcast(cal), "promise_key", "inner")


def otif_by_promise_year(fact_tracking: DataFrame, dim_date: DataFrame) -> DataFrame:
    """On-time orders over delivered orders with a valid date, by year of the promise.

    Counts distinct orders. The year is the promise's, not the request's partition year.
    """
    rows = with_promise_year(fact_tracking, dim_date)
    counts = _otif_counts(order_outcomes(rows, ["pyear"]), ["pyear"])
    return counts.select(F.col("pyear").alias("year"), "delivered_orders", "on_time_orders",
                         ratio("on_time_orders", "delivered_orders").alias("otif"))


def monthly_order_volume(fact_tracking: DataFrame, dim_date: DataFrame,
                         as_of: date = DEFAULT.as_of) -> DataFrame:
    """Distinct orders per request month before the as-of month; flags the peak month."""
    cal = dim_date.select(F.col("date_key").alias("request_key"), "year_month")
    cutoff = as_of.strftime("%Y-%m")
    per_month = (fact_tracking.select("request_key", "order_id")
                 .join(F.broadcast(cal), "request_key", "inner")
                 .filter(F.col("year_month") < cutoff)
                 .select("year_month", "order_id").distinct()
                 .groupBy("year_month").agg(F.count(F.lit(1)).alias("orders")))
    # One row per calendar month: a small, bounded set for the ordered window.
    best = F.row_number().over(Window.orderBy(F.desc("orders"), "year_month"))
    return per_month.withColumn("peak", best == 1)


def otif_by_customer_size(fact_tracking: DataFrame, dim_date: DataFrame,
                          dim_customer: DataFrame, years: Sequence[int] = (2024, 2025)
                          ) -> DataFrame:
    """On-time % per size class, one column per promise year."""
    sizes = dim_customer.select("customer_id", "size_class")
    rows = (with_promise_year(fact_tracking, dim_date).filter(F.col("pyear").isin(*years))
            .join(F.broadcast(sizes), "customer_id", "inner"))
    outcomes = order_outcomes(rows, ["size_class", "pyear"])
    aggs = []
    for y in years:
        in_year = F.col("pyear") == y
        aggs.append((F.try_divide(F.count_if(in_year & F.col("on_time")).cast("double"),
                                  F.count_if(in_year & F.col("eligible")).cast("double")) * 100)
                    .alias(f"otif_{y}"))
    return outcomes.groupBy("size_class").agg(*aggs)


def freight_revenue_by_region(fact_freight: DataFrame, dim_geography: DataFrame) -> DataFrame:
    geo = dim_geography.select(F.col("city_id").alias("dest_city_id"), "commercial_region")
    rows = fact_freight.filter(~F.col("token_freight")).join(F.broadcast(geo), "dest_city_id")
    return rows.groupBy("commercial_region").agg(
        F.count(F.lit(1)).alias("invoices"),
        (F.sum("gross_freight").cast("double") / 1_000_000).alias("revenue_millions"))


def stock_volume_by_month(fact_stock: DataFrame, dim_date: DataFrame,
                          as_of: date = DEFAULT.as_of) -> DataFrame:
    cal = dim_date.select(F.col("date_key").alias("snapshot_key"), "year_month")
    rows = (fact_stock.join(F.broadcast(cal), "snapshot_key")
            .filter(F.col("year_month") < as_of.strftime("%Y-%m")))
    return rows.groupBy("year_month").agg(
        F.sum("m3_used").cast("decimal(22,4)").alias("m3"), F.count(F.lit(1)).alias("rows"))


def otif_by_region(fact_tracking: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Distinct orders and on-time % (exact, rounded half up to 1 decimal) per region."""
    geo = dim_geography.select(F.col("city_id").alias("dest_city_id"), "commercial_region")
    rows = fact_tracking.join(F.broadcast(geo), "dest_city_id", "inner")
    per = order_outcomes(rows, ["commercial_region"]).groupBy("commercial_region").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("eligible").alias("d"),
        F.count_if("on_time").alias("k"))
    pct = F.try_divide(F.col("k").cast("decimal(38,10)") * 100, F.col("d"))
    return per.select("commercial_region", "orders",
                      F.round(pct, 1).cast("decimal(5,1)").alias("otif_pct"))


def transport_margin_by_year(freight_invoice: DataFrame, cost_entry: DataFrame,
                             tax_rate: Decimal = DEFAULT.revenue_tax_rate,
                             first_year: int = 2020, last_year: int = 2026) -> DataFrame:
    """Revenue (millions) and margin ratio per billing year from the raw layer."""
    # Ranges on the raw month columns so the year filter reaches both Parquet scans.
    first, last = date(first_year, 1, 1), date(last_year, 12, 31)
    freight_invoice = freight_invoice.filter(F.col("billing_month").between(first, last))
    cost_entry = cost_entry.filter(F.col("billing_month").between(first, last))
    inv = (freight_invoice.groupBy(F.year("billing_month").alias("year"))
           .agg(F.sum("gross_freight").alias("revenue"),
                F.sum(F.col("gross_freight") - F.col("net_freight")).alias("icms")))
    cost = (cost_entry.filter(F.col("category").isin(*TRANSPORT_COST_CATEGORIES))
            .groupBy(F.year("billing_month").alias("year")).agg(F.sum("amount").alias("cost")))
    rows = inv.join(cost, "year", "inner").filter(F.col("year").between(first_year, last_year))
    r = F.col("revenue")
    margin = (r - r * F.lit(tax_rate) - F.col("icms") - F.col("cost")).cast("decimal(30,6)")
    return rows.select(
        F.col("year").cast("int"),
        F.round(r.cast("decimal(30,6)") / 1_000_000, 2).cast("decimal(20,2)").alias("revenue_millions"),
        F.round(F.try_divide(margin, F.when(r != 0, r).cast("decimal(30,6)")), 3)
        .cast("decimal(10,3)").alias("margin_ratio"))


def customer_otif_vs_contract(fact_tracking: DataFrame, dim_customer: DataFrame,
                              dim_date: DataFrame) -> DataFrame:
    contract = dim_customer.select("customer_id", "contract_otif")
    rows = with_promise_year(fact_tracking, dim_date).join(contract, "customer_id", "inner")
    per = _otif_counts(order_outcomes(rows, ["customer_id", "pyear", "contract_otif"]),
                       ["customer_id", "pyear", "contract_otif"])
    otif = ratio("on_time_orders", "delivered_orders")
    return per.select("customer_id", F.col("pyear").alias("year"), "delivered_orders",
                      "on_time_orders", otif.alias("otif"), "contract_otif",
                      (otif - F.col("contract_otif").cast("double")).alias("gap"),
                      (otif >= F.col("contract_otif").cast("double")).alias("meets"))


def fulfilment_kpis(fact_tracking: DataFrame) -> DataFrame:
    """Per customer and request year: orders, delivered and late orders, quantity, value."""
    per_order = fact_tracking.groupBy("customer_id", "year", "order_id").agg(
        F.bool_or("delivered").alias("delivered"), F.max("days_late").alias("days_late"),
        F.bool_or("broken_timeline").alias("broken"), F.sum("quantity").alias("quantity"),
        F.sum("line_value").alias("value"))
    return per_order.groupBy("customer_id", "year").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("delivered").alias("delivered_orders"),
        F.count_if(F.col("days_late") > 0).alias("late_orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("value").cast("decimal(24,2)").alias("value"),
        F.avg(F.when(F.col("delivered"), F.col("days_late")).cast("double")).alias("mean_days_late"),
        F.count_if("broken").alias("broken_orders"))


def stock_kpis(fact_stock: DataFrame, idle_days: int = 90) -> DataFrame:
    """Per customer and snapshot date: value, units, m³, cost and its running total,
    idleness, pricing coverage and damage.

    Items are first reduced per (customer, date, item) so that the distinct-item
    measures become plain counts; the running total is a window over the few snapshot
    dates of each customer.
    """
    keys = ["customer_id", "snapshot_key"]
    per_item = fact_stock.groupBy(*keys, "sku_id").agg(
        F.sum("material_value").alias("value"), F.sum("balance").alias("units"),
        F.sum("m3_used").alias("m3"), F.sum("storage_cost").alias("cost"),
        F.sum("idle_days").alias("idle_sum"), F.count("idle_days").alias("idle_n"),
        F.bool_or(F.col("idle_days") >= idle_days).alias("idle"),
        F.bool_or(~F.col("missing_price")).alias("priced"),
        F.sum("damaged_value").alias("damaged_value"))
    per = per_item.groupBy(*keys).agg(
        F.sum("value").cast("decimal(24,2)").alias("value"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("m3").cast("decimal(22,4)").alias("m3"),
        F.sum("cost").cast("decimal(30,4)").alias("cost"),
        F.try_divide(F.sum("idle_sum").cast("double"), F.sum("idle_n").cast("double"))
        .alias("mean_idle_days"),
        F.count_if("idle").alias("idle_items"),
        (F.count_if("priced").cast("double") * 100 / F.count(F.lit(1)).cast("double"))
        .alias("priced_pct"),
        F.sum("damaged_value").cast("decimal(24,2)").alias("damaged_value"))
    running = Window.partitionBy("customer_id").orderBy("snapshot_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per.select(
        "customer_id", F.to_date(F.col("snapshot_key").cast("string"), "yyyyMMdd").alias("snapshot_date"),
        "value", "units", "m3", "cost",
        F.sum("cost").over(running).cast("decimal(38,4)").alias("cumulative_cost"),
        "mean_idle_days", "idle_items", "priced_pct", "damaged_value")


def freight_vs_target(fact_freight: DataFrame, targets: DataFrame) -> DataFrame:
    rows = (fact_freight.filter(~F.col("token_freight") & (F.col("billed_weight_kg") > 0)
                                & F.col("target_key").isNotNull())
            .select("target_key", F.col("weight_band_key").alias("band_key"), "gross_freight",
                    "billed_weight_kg")
            .join(F.broadcast(targets), "target_key", "inner"))
    per = rows.groupBy("commercial_region", "dest_type", "band_key", "target_per_kg").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("gross_freight").cast("decimal(24,2)").alias("revenue"),
        F.sum("billed_weight_kg").cast("decimal(24,3)").alias("weight_kg"))
    realised = ratio("revenue", "weight_kg")
    return per.select("commercial_region", "dest_type", "band_key", "invoices", "revenue",
                      "weight_kg", realised.alias("realised_per_kg"), "target_per_kg",
                      F.try_divide(realised, F.col("target_per_kg").cast("double")).alias("ratio"))


def margin_breakdown(fact_margin: DataFrame) -> DataFrame:
    per = fact_margin.groupBy("customer_id", "year").agg(
        F.sum("revenue").cast("decimal(24,2)").alias("revenue"),
        F.sum("revenue_tax").cast("decimal(30,6)").alias("revenue_tax"),
        F.sum("icms").cast("decimal(25,2)").alias("icms"),
        F.sum("variable_cost").cast("decimal(30,2)").alias("variable_cost"),
        F.sum("margin").cast("decimal(34,6)").alias("margin"),
        F.count_if(~F.col("return_cost")).alias("operations"),
        F.count_if("return_cost").alias("returns"))
    return per.withColumns({
        "margin_pct": F.try_divide(F.col("margin").cast("double") * 100,
                                   F.when(F.col("revenue") != 0, F.col("revenue").cast("double"))),
        "ticket": ratio("revenue", "operations"),
    })


def period_comparison(fact_margin: DataFrame) -> DataFrame:
    """Monthly revenue per customer with change on the previous month and year, share of
    the month's total and dense rank within the month.

    Previous periods come from range frames over a month index, so a month without a
    row yields null; the per-month total and rank are windows over one month's
    customers.
    """
    month = F.to_date(F.col("billing_month_key").cast("string"), "yyyyMMdd")
    per = (fact_margin.filter(F.col("year") != -1)
           .groupBy("customer_id", month.alias("billing_month"))
           .agg(F.sum("revenue").cast("decimal(24,2)").alias("revenue"))
           .withColumn("_m", F.year("billing_month") * 12 + F.month("billing_month")))
    by_customer = Window.partitionBy("customer_id").orderBy("_m")
    by_month = Window.partitionBy("billing_month")
    prev_m = F.sum("revenue").over(by_customer.rangeBetween(-1, -1))
    prev_y = F.sum("revenue").over(by_customer.rangeBetween(-12, -12))
    total = F.sum("revenue").over(by_month)
    return per.select(
        "customer_id", "billing_month", "revenue",
        (F.col("revenue") - prev_m).cast("decimal(25,2)").alias("prev_month_change"),
        (F.col("revenue") - prev_y).cast("decimal(25,2)").alias("prev_year_change"),
        F.try_divide(F.col("revenue").cast("double"),
                     F.when(total != 0, total.cast("double"))).alias("share"),
        F.dense_rank().over(by_month.orderBy(F.desc("revenue"))).cast("int").alias("rank"))


def phase_hours(intervals: DataFrame, orders_flagged: DataFrame,
                start: date = DEFAULT.window_start, end: date = DEFAULT.window_end) -> DataFrame:
    """Closed phase intervals dated in the window, of orders with an unbroken timeline."""
    ok_orders = orders_flagged.filter(~F.col("broken_timeline")).select("order_id")
    rows = (intervals.filter(F.col("derived_exit").isNotNull()
                             & in_window("entered_at", start, end)
                             & in_window("derived_exit", start, end))
            .join(ok_orders, "order_id", "left_semi"))
    return rows.withColumn(
        "hours", F.expr("timestampdiff(MICROSECOND, entered_at, derived_exit)").cast("double")
        / 3.6e9)


def phase_duration_quantiles(hours: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per phase: events, exact mean and approximate median and 90th percentile of hours."""
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return hours.groupBy("phase").agg(
        F.count(F.lit(1)).alias("events"), F.avg("hours").alias("mean_hours"),
        q.alias("_q")).select("phase", "events", "mean_hours",
                              F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))



def otif_by_carrier(fact_tracking: DataFrame, dim_carrier: DataFrame,
                    dim_date: DataFrame) -> DataFrame:
    """On-time rate per carrier and promise year over distinct orders; orders without a
    manifest carrier are left out."""
    carriers = dim_carrier.select("carrier_id", "carrier_name")
    rows = with_promise_year(fact_tracking.filter(F.col("carrier_id").isNotNull()), dim_date)
    counts = _otif_counts(order_outcomes(rows, ["carrier_id", "pyear"]), ["carrier_id", "pyear"])
    return (counts.join(carriers, "carrier_id", "left")
            .select("carrier_id", "carrier_name", F.col("pyear").alias("year"),
                    "delivered_orders", "on_time_orders",
                    ratio("on_time_orders", "delivered_orders").alias("otif")))


def late_orders_by_reason(fact_tracking: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Late delivered orders per promise year and delay reason (a missing reason is its
    own group), with each reason's share of the year's late orders."""
    rows = with_promise_year(fact_tracking.filter(F.col("days_late") > 0), dim_date)
    per_order = rows.groupBy("pyear", "order_id").agg(F.max("delay_reason").alias("delay_reason"))
    per = per_order.groupBy("pyear", "delay_reason").agg(F.count(F.lit(1)).alias("late_orders"))
    # One row per year and reason: a small set for the per-year total.
    total = F.sum("late_orders").over(Window.partitionBy("pyear"))
    return per.select(F.col("pyear").alias("year"), "delay_reason", "late_orders",
                      ratio("late_orders", total).alias("share"))


def return_rate(freight_invoice: DataFrame) -> DataFrame:
    """Per customer and billing year: orders invoiced for freight, orders invoiced for a
    return, and the share returned."""
    per_order = (freight_invoice.filter(F.col("order_id").isNotNull())
                 .groupBy("customer_id", F.year("billing_month").alias("year"), "order_id")
                 .agg(F.bool_or(~F.col("return_flag")).alias("shipped"),
                      F.bool_or("return_flag").alias("returned")))
    return per_order.groupBy("customer_id", F.col("year").cast("int").alias("year")).agg(
        F.count_if("shipped").alias("shipped_orders"),
        F.count_if("returned").alias("returned_orders")).withColumn(
        "return_rate", ratio("returned_orders", "shipped_orders"))


def phase_duration_vs_sla(intervals: DataFrame, orders_flagged: DataFrame, sla: DataFrame,
                          start: date = DEFAULT.window_start, end: date = DEFAULT.window_end,
                          day_start: float = 8.0, day_end: float = 18.0) -> DataFrame:
    """Working hours per phase against each phase's target and limit.

    ``sla`` holds (phase, target_hours, limit_hours), one row per catalogue phase, and is
    broadcast. Events are closed intervals dated in the window, of orders whose timeline
    is not broken. Per phase: events, mean working hours, and the shares within target
    and within limit.
    """
    from freightlake.functions.columns import working_hours
    events = phase_hours(intervals, orders_flagged, start, end).withColumn(
        "working_hours", working_hours("entered_at", "derived_exit", day_start, day_end))
    rows = events.join(F.broadcast(sla), "phase", "inner")
    return rows.groupBy("phase", "target_hours", "limit_hours").agg(
        F.count(F.lit(1)).alias("events"), F.avg("working_hours").alias("mean_working_hours"),
        (F.avg((F.col("working_hours") <= F.col("target_hours")).cast("double")) * 100)
        .alias("within_target_pct"),
        (F.avg((F.col("working_hours") <= F.col("limit_hours")).cast("double")) * 100)
        .alias("within_limit_pct"))
