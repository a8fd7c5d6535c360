"""The delivery change feed: current record per order and the delivery-date quarantine."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions.columns import in_window, outside_window
from freightlake.settings import DEFAULT


def current_deliveries(delivery: DataFrame) -> DataFrame:
    """One row per order: its delivery version with the greatest ``updated_at``.

    ``max_by`` is a regular aggregate, so it combines map-side before the shuffle on
    ``order_id``; whole repeated rows collapse into one.
    """
    return (delivery.groupBy("order_id")
            .agg(F.max_by(F.struct(*delivery.columns), "updated_at").alias("_current"))
            .select("_current.*"))


def quarantine_delivery_date(delivery: DataFrame, start: date = DEFAULT.window_start,
                             end: date = DEFAULT.window_end) -> DataFrame:
    """Null delivery times dated outside [start, end], keeping the original and a flag.

    Row count and every other column are unchanged; a null input stays null and is not
    flagged.
    """
    original = F.col("delivered_at")
    return delivery.withColumns({
        "delivered_at_original": original,
        "invalid_delivery_date": outside_window(original, start, end),
    }).withColumn("delivered_at", F.when(in_window(original, start, end), original))


def clean_current_deliveries(delivery: DataFrame, start: date = DEFAULT.window_start,
                             end: date = DEFAULT.window_end) -> DataFrame:
    """Current record per order with the quarantine applied."""
    return quarantine_delivery_date(current_deliveries(delivery), start, end)


def delivery_periods(versions: DataFrame) -> DataFrame:
    """The history of each order's delivery record as periods in which promise and outcome stayed the same.

    ``versions`` holds each version once. A period starts at the first version with its values and
    ends where the next one starts; the last one is open. A value that returns starts a new period.
    """
    tracked = ["promised_date", "revised_date", "delivered_at", "delay_reason"]
    by_time = Window.partitionBy("order_id").orderBy("updated_at")
    values = F.struct(*tracked)
    return (
        versions.select("order_id", "updated_at", *tracked)
        .withColumn("unchanged", values.eqNullSafe(F.lag(values).over(by_time))).filter("not unchanged")
        .select("order_id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_time).alias("valid_to"),
                F.row_number().over(by_time).alias("version"), *tracked)
        .withColumn("is_current", F.col("valid_to").isNull()))
