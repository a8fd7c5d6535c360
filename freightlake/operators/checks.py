"""Acceptance checks of the raw layer and of the star schema.

Metrics are computed as DataFrames of (check, year, observed) and judged against band
rows (check, year, low, high) by :func:`band_check`; only the verdict rows ever reach
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlake.constants import DELIVERED_PHASES, TRANSPORT_COST_CATEGORIES
from freightlake.functions.columns import in_window, ratio
from freightlake.operators.deliveries import current_deliveries
from freightlake.operators.frames import as_rows, count_if, side_by_side
from freightlake.settings import DEFAULT

BAND_SCHEMA = "check string, year int, low double, high double"
METRIC_SCHEMA = "check string, year int, observed double"


def band_check(metrics: DataFrame, bands: DataFrame) -> DataFrame:
    """One row per band: the matching metric (null-safe on year) and whether it fits.

    A null or missing observation fails; metrics without a band are ignored.
    """
    m = metrics.select(F.col("check").alias("_check"), F.col("year").alias("_year"), "observed")
    joined = bands.join(m, (bands["check"] == m["_check"]) & bands["year"].eqNullSafe(m["_year"]),
                        "left")
    return joined.select(
        "check", F.col("year").cast("int"), F.col("observed").cast("double"),
        F.col("low").cast("double"), F.col("high").cast("double"),
        F.coalesce(F.col("observed").between(F.col("low"), F.col("high")), F.lit(False))
        .alias("passed"))


def bands_frame(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), BAND_SCHEMA)


def scalar_metric(one_row: DataFrame, check: str, column: str) -> DataFrame:
    return one_row.select(F.lit(check).alias("check"), F.lit(None).cast("int").alias("year"),
                          F.col(column).cast("double").alias("observed"))


# ---------------------------------------------------------------- source metrics

def orders_per_month(order_head: DataFrame) -> DataFrame:
    """Per request year: orders, distinct active months and their mean."""
    return (order_head.groupBy(F.year("requested_at").alias("year"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct(F.month("requested_at")).alias("months"))
            .select(F.col("year").cast("int"), "orders", "months",
                    ratio("orders", "months").alias("mean_per_month")))


def order_line_volume(order_line: DataFrame) -> DataFrame:
    one = order_line.agg(F.count(F.lit(1)).alias("lines"),
                         F.count_distinct("order_id").alias("orders_with_lines"))
    return one.select("lines", "orders_with_lines",
                      (F.col("lines").cast("double")
                       / F.greatest(F.col("orders_with_lines"), F.lit(1)).cast("double"))
                      .alias("lines_per_order"))


def eligible_otif_orders(order_head: DataFrame, delivery: DataFrame,
                         start: date = DEFAULT.window_start,
                         end: date = DEFAULT.window_end) -> DataFrame:
    """Orders with a promise and a plausible current delivery date, with ``on_time``."""
    cur = current_deliveries(delivery).select("order_id", "promised_date", "delivered_at")
    rows = order_head.select("order_id", "customer_id", "requested_at").join(cur, "order_id")
    return (rows.filter(F.col("delivered_at").isNotNull() & F.col("promised_date").isNotNull()
                        & in_window("delivered_at", start, end))
            .withColumn("on_time", F.to_date("delivered_at") <= F.col("promised_date")))


def otif_by_request_year(order_head: DataFrame, delivery: DataFrame,
                         start: date = DEFAULT.window_start,
                         end: date = DEFAULT.window_end) -> DataFrame:
    """On-time share per request year. Only timeliness is measured, not completeness."""
    e = eligible_otif_orders(order_head, delivery, start, end)
    return (e.groupBy(F.year("requested_at").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if("on_time").alias("on_time"))
            .withColumn("otif", ratio("on_time", "orders")))


def worst_customer_otif(order_head: DataFrame, delivery: DataFrame, year: int = 2020,
                        min_orders: int = 100, start: date = DEFAULT.window_start,
                        end: date = DEFAULT.window_end) -> DataFrame:
    # A range on the raw timestamp (not year(...)) so the filter reaches the Parquet scan.
    in_year = ((F.col("requested_at") >= F.lit(f"{year}-01-01").cast("timestamp_ntz"))
               & (F.col("requested_at") < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz")))
    e = eligible_otif_orders(order_head.filter(in_year), delivery, start, end)
    per = (e.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if("on_time").alias("k"))
           .filter(F.col("n") >= min_orders))
    return per.agg(F.min(ratio("k", "n")).alias("worst_otif"),
                   F.count(F.lit(1)).alias("customers"))


def top_customer_share(order_head: DataFrame, k: int = 5) -> DataFrame:
    """Share of orders held by the ``k`` customers with most orders.

    Per-customer counts are one row per customer; the top ``k`` is a bounded
    ``TakeOrderedAndProject`` and the total a one-row aggregate.
    """
    per = order_head.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    top = per.orderBy(F.desc("n")).limit(k).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("top_orders"))
    total = order_head.agg(F.count(F.lit(1)).alias("all_orders"))
    return side_by_side(top, total).select(
        "top_orders", "all_orders",
        (F.col("top_orders").cast("double")
         / F.greatest("all_orders", F.lit(1)).cast("double")).alias("share"))


def phase_incidence(order_head: DataFrame, order_phase: DataFrame,
                    phases: Sequence[str] = ("OPN", "CRD", "EXC")) -> DataFrame:
    seen = (order_phase.filter(F.col("phase").isin(*phases)).select("phase", "order_id")
            .agg(*[F.count_distinct(F.when(F.col("phase") == p, F.col("order_id"))).alias(p)
                   for p in phases]))
    total = order_head.agg(F.count(F.lit(1)).alias("__orders"))
    both = side_by_side(seen, total)
    rows = [F.struct(F.lit(p).alias("phase"), F.col(p).cast("bigint").alias("orders"),
                     (F.col(p).cast("double") / F.greatest("__orders", F.lit(1)).cast("double"))
                     .alias("share")) for p in phases]
    return both.select(F.inline(F.array(*rows)))


def completed_with_date(order_head: DataFrame, delivery: DataFrame) -> DataFrame:
    done = order_head.filter(F.col("phase").isin(*DELIVERED_PHASES)).select("order_id")
    cur = current_deliveries(delivery).select("order_id", "delivered_at")
    rows = done.join(cur, "order_id", "left")
    return rows.agg(F.count(F.lit(1)).alias("orders"),
                    F.count_if(F.col("delivered_at").isNotNull()).alias("with_date")).withColumn(
        "share", ratio("with_date", "orders"))


def defect_rates(sku: DataFrame, delivery: DataFrame, low: date = date(1900, 1, 1),
                 high: date = date(2030, 1, 1)) -> DataFrame:
    cur = current_deliveries(delivery).filter(F.col("delivered_at").isNotNull())
    d = F.to_date("delivered_at")
    sentinel = cur.agg(F.avg(((d <= F.lit(low)) | (d >= F.lit(high))).cast("double"))
                       .alias("sentinel_delivery_date"))
    unpriced = sku.agg(F.avg(F.col("unit_price").isNull().cast("double")).alias("unpriced_items"))
    return as_rows(side_by_side(sentinel, unpriced), ["sentinel_delivery_date", "unpriced_items"],
                   value="rate", value_type="double")


def orders_without_lines(order_head: DataFrame, order_line: DataFrame) -> DataFrame:
    missing = order_head.select("order_id").join(order_line.select("order_id"), "order_id",
                                                 "left_anti")
    total = order_head.agg(F.count(F.lit(1)).alias("orders"))
    without = missing.agg(F.count(F.lit(1)).alias("without_lines"))
    return side_by_side(total, without).withColumn("share", ratio("without_lines", "orders"))


def source_transport_margin(freight_invoice: DataFrame, cost_entry: DataFrame,
                            tax_rate: Decimal = DEFAULT.revenue_tax_rate) -> DataFrame:
    inv = freight_invoice.agg(
        F.sum("gross_freight").cast("decimal(24,2)").alias("revenue"),
        F.sum(F.col("gross_freight") - F.col("net_freight")).cast("decimal(24,2)").alias("icms"))
    cost = (cost_entry.filter(F.col("category").isin(*TRANSPORT_COST_CATEGORIES))
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(24,2)").alias("cost")))
    r, i, c = (F.col(x).cast("double") for x in ("revenue", "icms", "cost"))
    margin = (r - r * float(tax_rate) - i - c) / r
    return side_by_side(inv, cost).select(
        "revenue", "cost", F.when(F.col("revenue") > 0, margin).alias("ratio"))


# Accepted ranges of the source suite: (check, year, low, high); year None for scalars.
SOURCE_BANDS: list[tuple] = [
    ("orders_per_month", 2020, 6000.0, 9500.0),
    ("orders_per_month", 2021, 8000.0, 11500.0),
    ("orders_per_month", 2022, 9000.0, 13000.0),
    ("orders_per_month", 2023, 11000.0, 15000.0),
    ("orders_per_month", 2024, 13000.0, 17500.0),
    ("orders_per_month", 2025, 15000.0, 19500.0),
    ("orders_per_month", 2026, 16000.0, 21000.0),
    ("lines_per_order", None, 3.0, 7.0),
    ("total_lines", None, 4_000_000.0, 9_000_000.0),
    ("otif", 2020, 0.75, 0.90),
    ("otif", 2021, 0.75, 0.90),
    ("otif", 2022, 0.75, 0.90),
    ("otif", 2023, 0.75, 0.90),
    ("otif", 2024, 0.80, 0.93),
    ("otif", 2025, 0.93, 0.99),
    ("otif", 2026, 0.94, 0.99),
    ("worst_customer_otif", None, 0.45, 0.62),
    ("top_customer_share", None, 0.50, 0.75),
    ("phase_incidence_OPN", None, 0.999, 1.0),
    ("phase_incidence_CRD", None, 0.60, 0.95),
    ("phase_incidence_EXC", None, 0.10, 0.90),
    ("completed_with_date", None, 0.99, 1.0),
    ("sentinel_delivery_date", None, 0.001, 0.02),
    ("unpriced_items", None, 0.005, 0.03),
    ("orders_without_lines", None, 0.0, 0.005),
    ("transport_margin", None, 0.35, 0.60),
]


def delivery_metrics(order_head: DataFrame, delivery: DataFrame, start: date = DEFAULT.window_start,
                     end: date = DEFAULT.window_end, worst_year: int = 2020, min_orders: int = 100) -> DataFrame:
    """The metrics of the suite that depend on current deliveries, from one pass over them.

    Orders are joined with their delivery once and counted per request year and customer; the
    on-time rates, the worst customer, completed orders with a date and sentinel dates follow from
    these counts.
    """
    current = current_deliveries(delivery).select("order_id", "promised_date", "delivered_at")
    orders = order_head.select("order_id", "customer_id", "requested_at", "phase", F.lit(True).alias("known")).join(current, "order_id", "full")
    day = F.to_date("delivered_at")
    eligible = F.col("known") & F.col("promised_date").isNotNull() & in_window("delivered_at", start, end)
    done = F.col("known") & F.col("phase").isin(*DELIVERED_PHASES)
    counts = {
        "eligible": eligible, "on_time": eligible & (day <= F.col("promised_date")), "done": done, "dated": done & day.isNotNull(),
        "recorded": day.isNotNull(), "sentinel": (day <= F.lit(date(1900, 1, 1))) | (day >= F.lit(date(2030, 1, 1))),
    }
    per_customer = orders.groupBy(F.year("requested_at").alias("year"), "customer_id").agg(*[count_if(c).alias(n) for n, c in counts.items()])
    rate = ratio("on_time", "eligible")
    per_year = per_customer.groupBy("year").agg(
        F.min(F.when((F.col("year") == worst_year) & (F.col("eligible") >= min_orders), rate)).alias("worst"), *[F.sum(n).alias(n) for n in counts])
    otif = F.struct(F.lit("otif").alias("check"), F.col("year").cast("int").alias("year"), rate.alias("observed"))
    scalar = lambda check, value: F.struct(F.lit(check).alias("check"), F.lit(None).cast("int").alias("year"), value.alias("observed"))
    whole = per_year.agg(  # a row for each year at most
        F.collect_list(F.when(F.col("eligible") > 0, otif)).alias("otif"), F.min("worst").alias("worst"), *[F.sum(n).alias(n) for n in counts])
    return whole.select(F.inline(F.concat("otif", F.array(
        scalar("worst_customer_otif", F.col("worst")), scalar("completed_with_date", ratio("dated", "done")),
        scalar("sentinel_delivery_date", ratio("sentinel", "recorded"))))))


def source_metrics(t: dict[str, DataFrame], settings=DEFAULT) -> DataFrame:
    """Every metric of the source suite as (check, year, observed)."""
    opm = orders_per_month(t["order_head"]).select(
        F.lit("orders_per_month").alias("check"), "year", F.col("mean_per_month").alias("observed"))
    olv = order_line_volume(t["order_line"]).select(F.expr(
        "stack(2, 'lines_per_order', lines_per_order, 'total_lines', cast(lines as double)) as (check, observed)"))
    inc = phase_incidence(t["order_head"], t["order_phase"]).select(
        F.concat(F.lit("phase_incidence_"), F.col("phase")).alias("check"), F.col("share").alias("observed"))
    unpriced = t["sku"].agg(F.avg(F.col("unit_price").isNull().cast("double")).alias("unpriced"))
    parts = [
        opm, delivery_metrics(t["order_head"], t["delivery"], settings.window_start, settings.window_end), inc, olv,
        scalar_metric(unpriced, "unpriced_items", "unpriced"),
        scalar_metric(top_customer_share(t["order_head"]), "top_customer_share", "share"),
        scalar_metric(orders_without_lines(t["order_head"], t["order_line"]),
                      "orders_without_lines", "share"),
        scalar_metric(source_transport_margin(t["freight_invoice"], t["cost_entry"],
                                              settings.revenue_tax_rate),
                      "transport_margin", "ratio"),
    ]
    out = None
    for p in parts:
        year = F.col("year") if "year" in p.columns else F.lit(None)
        rows = p.select("check", year.cast("int").alias("year"), F.col("observed").cast("double"))
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------- star-schema checks

def _half_away(c: F.Column) -> F.Column:
    """Round to whole units, halves away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(c, 0)


def conservation_checks(fact_tracking: DataFrame, fact_stock: DataFrame,
                        fact_freight: DataFrame, fact_margin: DataFrame,
                        order_line: DataFrame, order_head: DataFrame,
                        stock_snapshot: DataFrame, freight_invoice: DataFrame,
                        tolerance: float = 0.5) -> DataFrame:
    """Facts against the cleaned layer: rows, orders and revenue."""
    gold = side_by_side(
        fact_tracking.agg(F.count(F.lit(1)).alias("tracking_rows"),
                          F.count_distinct("order_id").alias("tracking_orders")),
        fact_stock.agg(F.count(F.lit(1)).alias("stock_rows")),
        fact_freight.agg(_half_away(F.sum("gross_freight")).alias("freight_revenue")),
        fact_margin.filter(F.col("op_type") == 1)
        .agg(_half_away(F.sum("revenue")).alias("margin_revenue")))
    invoice_sum = freight_invoice.agg(_half_away(F.sum("gross_freight")).alias("_inv"))
    source = side_by_side(
        order_line.agg(F.count(F.lit(1)).alias("s_tracking_rows")),
        order_head.agg(F.count(F.lit(1)).alias("s_tracking_orders")),
        stock_snapshot.agg(F.count(F.lit(1)).alias("s_stock_rows")),
        invoice_sum.select(F.col("_inv").alias("s_freight_revenue"),
                           F.col("_inv").alias("s_margin_revenue")))
    both = side_by_side(gold, source)
    names = ["tracking_rows", "tracking_orders", "stock_rows", "freight_revenue",
             "margin_revenue"]
    rows = [F.struct(F.lit(n).alias("check"), F.col(n).cast("double").alias("gold"),
                     F.col(f"s_{n}").cast("double").alias("source")) for n in names]
    return both.select(F.inline(F.array(*rows))).withColumn(
        "passed", F.coalesce(F.abs(F.col("gold") - F.col("source")) <= tolerance, F.lit(False)))


def key_resolution(checks: dict[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """(check, rate, passed) for each (fact, key, dimension, dimension key): the share of fact
    rows whose key the dimension has. A null key is missing. Each fact is read once."""
    facts: dict[int, list[str]] = {}
    for name, (fact, *_) in checks.items():
        facts.setdefault(id(fact), []).append(name)
    parts = []
    for names in facts.values():
        rows = checks[names[0]][0].select(*[F.col(checks[n][1]).alias(n) for n in names])
        for n in names:
            keys = checks[n][2].select(F.col(checks[n][3]).alias(f"found_{n}")).distinct()
            rows = rows.join(keys, F.col(n) == F.col(f"found_{n}"), "left")
        parts.append(rows.agg(*[F.avg(F.col(f"found_{n}").isNotNull().cast("double")).alias(n) for n in names]))
    rows = as_rows(side_by_side(*parts), list(checks), value="rate", value_type="double")
    return rows.withColumn("passed", F.coalesce(F.col("rate") == 1.0, F.lit(False)))


GOLD_OTIF_BANDS: list[tuple[int, float, float]] = [
    (2020, 0.75, 0.90), (2021, 0.75, 0.90), (2022, 0.75, 0.90), (2023, 0.75, 0.90),
    (2024, 0.80, 0.93), (2025, 0.93, 0.99), (2026, 0.94, 0.99),
]


def gold_otif_check(otif: DataFrame, bands: DataFrame) -> DataFrame:
    metrics = otif.select(F.lit("otif").alias("check"), "year", F.col("otif").alias("observed"))
    b = bands.select(F.lit("otif").alias("check"), "year", "low", "high")
    return band_check(metrics, b).select("year", "observed", "low", "high", "passed")


def gold_margin_check(fact_margin: DataFrame, low: float = 0.35, high: float = 0.60) -> DataFrame:
    m = fact_margin.filter(F.col("op_type") == 1).agg(
        F.sum("margin").cast("double").alias("m"), F.sum("revenue").cast("double").alias("r"))
    return m.select(F.lit(1).alias("op_type"),
                    F.try_divide(F.col("m"), F.when(F.col("r") != 0, F.col("r"))).alias("observed"),
                    F.lit(low).alias("low"), F.lit(high).alias("high")).withColumn(
        "passed", F.coalesce(F.col("observed").between(F.col("low"), F.col("high")), F.lit(False)))


def partition_checks(fact_tracking: DataFrame, fact_margin: DataFrame,
                     cost_entry_quarantined: DataFrame, tracking_years: int = 7,
                     first_year: int = 2020, last_year: int = 2027) -> DataFrame:
    y = F.col("year")
    gold = side_by_side(
        fact_tracking.agg(F.count_distinct("year").alias("tracking_years")),
        fact_margin.agg(
            count_if(~y.between(first_year, last_year) & (y != -1)).alias("margin_years_outside"),
            count_if(y == -1).alias("margin_unknown_year_rows")),
        cost_entry_quarantined.agg(count_if("invalid_period").alias("_invalid")))
    rows = [
        F.struct(F.lit("tracking_years").alias("check"),
                 F.col("tracking_years").cast("bigint").alias("observed"),
                 F.lit(tracking_years).cast("bigint").alias("expected")),
        F.struct(F.lit("margin_years_outside").alias("check"),
                 F.col("margin_years_outside").cast("bigint").alias("observed"),
                 F.lit(0).cast("bigint").alias("expected")),
        F.struct(F.lit("margin_unknown_year_rows").alias("check"),
                 F.col("margin_unknown_year_rows").cast("bigint").alias("observed"),
                 F.col("_invalid").cast("bigint").alias("expected")),
    ]
    return gold.select(F.inline(F.array(*rows))).withColumn(
        "passed", F.col("observed") == F.col("expected"))
