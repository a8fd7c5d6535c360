"""Cleaning rules from the raw layer to the cleaned layer.

No rule removes, merges or reorders rows. A value judged impossible is nulled and its
original kept beside it; missing values are flagged, never filled. Each rule has a
measure so that the layer can be audited against expected counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.functions.columns import outside_window
from freightlake.operators.deliveries import quarantine_delivery_date
from freightlake.operators.phases import flag_broken_timeline
from freightlake.operators.stock import flag_unreconciled_ledger
from freightlake.settings import DEFAULT


def quarantine_cost_period(cost_entry: DataFrame, start: date = DEFAULT.window_start,
                           end: date = DEFAULT.window_end) -> DataFrame:
    """Null billing month and posting date when the billing month is outside the window.

    The posting date alone never triggers the rule; both originals are kept.
    """
    invalid = outside_window("billing_month", start, end)
    return (cost_entry.withColumns({
        "billing_month_original": F.col("billing_month"),
        "posted_on_original": F.col("posted_on"),
        "invalid_period": invalid,
    }).withColumns({
        "billing_month": F.when(~F.col("invalid_period"), F.col("billing_month_original")),
        "posted_on": F.when(~F.col("invalid_period"), F.col("posted_on_original")),
    }))


def quarantine_expiry_date(lots: DataFrame, ceiling: date = DEFAULT.expiry_ceiling,
                           column: str = "expiry_date") -> DataFrame:
    """Null expiry dates strictly after ``ceiling``; the flag is null for a null input."""
    original = F.col(column)
    return lots.withColumns({
        f"{column}_original": original,
        "invalid_expiry_date": original > F.lit(ceiling),
    }).withColumn(column, F.when(~(original > F.lit(ceiling)), original))


def flag_missing_price(sku: DataFrame) -> DataFrame:
    """Catalogue rows plus ``missing_price`` (unit price is null; zero is a price)."""
    return sku.withColumn("missing_price", F.col("unit_price").isNull())


def flag_token_freight(freight_invoice: DataFrame,
                       threshold: Decimal = DEFAULT.token_threshold) -> DataFrame:
    """Invoices plus ``token_freight``: gross freight at or below ``threshold``, exactly."""
    return freight_invoice.withColumn(
        "token_freight", F.col("gross_freight") <= F.lit(threshold).cast("decimal(14,2)"))


def dead_columns(df: DataFrame) -> list[str]:
    """Columns holding no value at all, when the table has rows (one aggregate pass)."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    if counts is None or counts["__rows"] == 0:
        return []
    return [c for c in df.columns if counts[c] == 0]


def drop_dead_columns(df: DataFrame, dead: list[str] | None = None) -> DataFrame:
    """Every row unchanged, columns without any value removed, order of the rest kept."""
    return df.drop(*(dead_columns(df) if dead is None else dead))


@dataclass(frozen=True)
class RuleMeasure:
    rule: str
    table: str
    measure: int


def conform_tables(raw: Mapping[str, DataFrame], settings=DEFAULT,
                   dead: list[str] | None = None) -> dict[str, DataFrame]:
    """Apply the seven rules to their tables and pass every other table through unchanged.

    ``dead`` is the list of catalogue columns to drop; when omitted it is measured.
    """
    out = dict(raw)
    out["delivery"] = quarantine_delivery_date(raw["delivery"], settings.window_start,
                                               settings.window_end)
    out["cost_entry"] = quarantine_cost_period(raw["cost_entry"], settings.window_start,
                                               settings.window_end)
    out["order_head"] = flag_broken_timeline(raw["order_head"], raw["order_phase"])
    out["stock_move"] = flag_unreconciled_ledger(raw["stock_move"], raw["stock_snapshot"])
    out["sku"] = drop_dead_columns(flag_missing_price(raw["sku"]), dead)
    out["freight_invoice"] = flag_token_freight(raw["freight_invoice"], settings.token_threshold)
    return out


# Rule name -> (cleaned table, aggregate giving the rule's measure on that table).
RULE_MEASURES: dict[str, tuple[str, Callable[[], Column]]] = {
    "quarantine_delivery_date": ("delivery", lambda: F.count_if("invalid_delivery_date")),
    "quarantine_cost_period": ("cost_entry", lambda: F.count_if("invalid_period")),
    "flag_broken_timeline": ("order_head", lambda: F.count_if("broken_timeline")),
    "flag_unreconciled_ledger": ("stock_move",
                                 lambda: F.count_distinct(F.when(F.col("unreconciled"),
                                                                 F.col("sku_id")))),
    "flag_missing_price": ("sku", lambda: F.count_if("missing_price")),
    "flag_token_freight": ("freight_invoice", lambda: F.count_if("token_freight")),
}
