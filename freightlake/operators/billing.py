"""Monthly storage billing from the stock snapshots, and its checks.

The snapshots give each customer's occupied volume and stored value per month; a tariff
(rate per m³, ad valorem share of value, monthly minimum), versioned by effective date,
prices them. From the aging start a surcharge applies, and the result is floored at the
minimum.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions.columns import date_key
from freightlake.operators.frames import side_by_side
from freightlake.settings import DEFAULT

TARIFF_SCHEMA = ("customer_id bigint, effective_from date, rate_m3 decimal(10,2), "
                 "ad_valorem decimal(8,5), monthly_minimum decimal(12,2)")

# Aging surcharge rates of the four stock-age brackets (3-6, 6-9, 9-12, 12+ months) and
# the share of the stock assumed in each bracket's average.
AGING_RATES = (Decimal("0.30"), Decimal("0.60"), Decimal("0.90"), Decimal("1.80"))
AGING_WEIGHT = Decimal("0.18")


def monthly_storage(stock_snapshot: DataFrame, sku: DataFrame) -> DataFrame:
    """Per customer (item owner) and month: mean occupied m³ and mean stored value over
    the month's snapshot dates."""
    owners = sku.select("sku_id", F.col("owner_id").alias("customer_id"))
    per_date = (stock_snapshot.join(owners, "sku_id", "inner")
                .groupBy("customer_id", "snapshot_date")
                .agg(F.sum("m3_used").alias("m3"), F.sum("material_value").alias("value")))
    return (per_date.groupBy("customer_id", F.trunc("snapshot_date", "month").alias("billing_month"))
            .agg(F.avg("m3").cast("decimal(18,4)").alias("mean_m3"),
                 F.avg("value").cast("decimal(20,2)").alias("mean_value")))


def tariff_in_effect(months: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each (customer, billing month) with the tariff version in effect that month.

    Versions become intervals [effective_from, next effective_from); the join is an
    equi-join on the customer with a range condition. Tariffs are one row per customer
    and version, bounded by the customer base, so they are broadcast.
    """
    nxt = Window.partitionBy("customer_id").orderBy("effective_from")
    versions = tariffs.withColumn("_until", F.lead("effective_from").over(nxt))
    t = F.broadcast(versions.withColumnRenamed("customer_id", "_cid"))
    cond = ((months["customer_id"] == t["_cid"]) & (t["effective_from"] <= months["billing_month"])
            & (t["_until"].isNull() | (months["billing_month"] < t["_until"])))
    return months.join(t, cond, "left").drop("_cid", "_until")


def aging_multiplier(rates=AGING_RATES, weight=AGING_WEIGHT) -> Decimal:
    return Decimal(1) + sum(rates) / len(rates) * weight


def bill_storage(monthly: DataFrame, tariffs: DataFrame,
                 aging_start: date = DEFAULT.aging_start) -> DataFrame:
    """Storage invoice per customer and month: m³ × rate + value × ad valorem, times the
    aging multiplier from ``aging_start``, floored at the monthly minimum; rounded half
    up to cents. Months without a tariff in effect are not billed."""
    priced = tariff_in_effect(monthly, tariffs).filter(F.col("rate_m3").isNotNull())
    base = F.col("mean_m3") * F.col("rate_m3") + F.col("mean_value") * F.col("ad_valorem")
    aged = F.when(F.col("billing_month") >= F.lit(aging_start),
                  base * F.lit(aging_multiplier())).otherwise(base)
    billed = F.round(F.greatest(aged, F.col("monthly_minimum")), 2).cast("decimal(14,2)")
    return priced.select("customer_id", "billing_month", "mean_m3", "mean_value",
                         billed.alias("billed"))


def fact_storage_billing(invoices: DataFrame, tariffs: DataFrame,
                         cost_per_m3: Decimal = DEFAULT.cost_per_m3,
                         aging_start: date = DEFAULT.aging_start) -> DataFrame:
    """Per customer and month: billed amount against the amount the tariff implies.

    The implied amount omits the aging surcharge, so from the aging start the difference
    is that surcharge less what was billed short. Without a tariff the implied amount and difference are null.
    """
    rows = tariff_in_effect(invoices, tariffs)
    computed = F.greatest(F.col("mean_m3") * F.col("rate_m3")
                          + F.col("mean_value") * F.col("ad_valorem"), F.col("monthly_minimum"))
    return rows.select(
        "customer_id", (F.year("billing_month") * 10000 + F.month("billing_month") * 100 + 1)
        .cast("int").alias("billing_month_key"),
        F.lit(2).alias("op_type"), "mean_m3", "mean_value", "rate_m3", "ad_valorem",
        "monthly_minimum", computed.cast("decimal(20,4)").alias("computed"), "billed",
        (F.col("billed") - computed).cast("decimal(20,4)").alias("difference"),
        (F.col("mean_m3") * F.lit(cost_per_m3)).cast("decimal(20,4)").alias("warehouse_cost"),
        (F.col("billing_month") >= F.lit(aging_start)).alias("aging_policy"),
        F.year("billing_month").cast("int").alias("year"))


def source_storage_margin(invoices: DataFrame, stock_snapshot: DataFrame,
                          tax_rate: Decimal = DEFAULT.revenue_tax_rate,
                          cost_per_m3: Decimal = DEFAULT.cost_per_m3) -> DataFrame:
    """(billed − billed × tax − all snapshot m³ × unit cost) / billed, null unless billed > 0."""
    billed = invoices.agg(F.sum("billed").cast("decimal(24,2)").alias("billed"))
    cost = stock_snapshot.agg((F.coalesce(F.sum("m3_used"), F.lit(0)) * F.lit(cost_per_m3))
                              .cast("decimal(24,4)").alias("storage_cost"))
    b, c = F.col("billed").cast("double"), F.col("storage_cost").cast("double")
    return side_by_side(billed, cost).select(
        "billed", "storage_cost",
        F.when(F.col("billed") > 0, (b - b * float(tax_rate) - c) / b).alias("ratio"))


def storage_margin(invoices: DataFrame, tax_rate: Decimal, cost_per_m3: Decimal) -> DataFrame:
    """Contribution margin of each storage invoice, in the columns of the transport margin fact.

    Storage bears no state tax. Amounts are exact, not rounded.
    """
    tax = F.col("billed_amount") * F.lit(tax_rate).cast("decimal(12,4)")
    cost = F.col("mean_m3") * F.lit(cost_per_m3).cast("decimal(12,4)")
    return invoices.select(
        F.lit(2).alias("op_type"), F.col("invoice_id").alias("source_id"), date_key("billing_month").alias("billing_month_key"),
        date_key("invoice_date").alias("invoice_key"), "customer_id", F.col("billed_amount").alias("revenue"),
        tax.cast("decimal(27,6)").alias("revenue_tax"), cost.cast("decimal(25,7)").alias("variable_cost"),
        (F.col("billed_amount") - tax - cost).cast("decimal(31,7)").alias("margin"), F.col("mean_value").alias("goods_value"),
        F.year("billing_month").cast("int").alias("year"))


def unbilled_freight(rated: DataFrame, order_head: DataFrame, freight_invoice: DataFrame) -> DataFrame:
    """Rated orders that no freight invoice names, with their gross freight."""
    billed = freight_invoice.filter(F.col("order_id").isNotNull()).select("order_id")
    return (rated.select("order_id", "gross").join(billed, "order_id", "left_anti")
            .join(order_head.select("order_id", "customer_id"), "order_id")
            .select(F.lit("FREIGHT_UNBILLED").alias("kind"), "customer_id", "order_id",
                    F.lit(None).cast("date").alias("billing_month"), F.col("gross").alias("amount")))


def unbilled_storage(due: DataFrame, invoices: DataFrame, tolerance: Decimal = Decimal("1.00")) -> DataFrame:
    """Storage months without any invoice, and those billed short by ``tolerance`` or more.

    The invoices of a customer and month count together; overbilling offsets nothing.
    """
    paid = invoices.groupBy("customer_id", "billing_month").agg(F.sum("billed_amount").alias("paid"))
    short = F.col("billed") - F.col("paid")
    return (due.filter(F.col("billed").isNotNull()).join(paid, ["customer_id", "billing_month"], "left")
            .filter(F.col("paid").isNull() | (short >= F.lit(tolerance)))
            .select(F.when(F.col("paid").isNull(), "STORAGE_UNBILLED").otherwise("STORAGE_SHORT").alias("kind"), "customer_id",
                    F.lit(None).cast("bigint").alias("order_id"), "billing_month",
                    F.coalesce(short, F.col("billed")).cast("decimal(18,2)").alias("amount")))
