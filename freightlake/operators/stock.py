"""Stock ledger and snapshots: latest balances and ledger reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.settings import DEFAULT


def latest_snapshot(stock_snapshot: DataFrame) -> DataFrame:
    """Snapshot rows on the single greatest snapshot date of the whole table.

    The greatest date is a one-row aggregate; joining on it lets Spark broadcast that
    row and keep the scan of the snapshot table a single pass.
    """
    last = stock_snapshot.agg(F.max("snapshot_date").alias("snapshot_date"))
    return stock_snapshot.join(F.broadcast(last), "snapshot_date", "left_semi")


def latest_snapshot_balance(stock_snapshot: DataFrame) -> DataFrame:
    """Balance per item over all warehouses on the latest snapshot date."""
    return (latest_snapshot(stock_snapshot).groupBy("sku_id")
            .agg(F.sum("balance").cast("bigint").alias("balance")))


def ledger_balance(stock_move: DataFrame) -> DataFrame:
    """Sum of signed movements per item, all warehouses and types."""
    return stock_move.groupBy("sku_id").agg(F.sum("quantity").cast("bigint").alias("ledger"))


def ledger_vs_latest(stock_move: DataFrame, stock_snapshot: DataFrame) -> DataFrame:
    """Items present in both the ledger and the latest snapshot, with both sums."""
    return (ledger_balance(stock_move)
            .join(latest_snapshot_balance(stock_snapshot).withColumnRenamed("balance", "snapshot"),
                  "sku_id", "inner")
            .withColumn("divergent", F.col("ledger") != F.col("snapshot")))


def unreconciled_items(stock_move: DataFrame, stock_snapshot: DataFrame) -> DataFrame:
    """Item ids whose ledger sum differs from their latest snapshot balance."""
    return ledger_vs_latest(stock_move, stock_snapshot).filter("divergent").select("sku_id")


def flag_unreconciled_ledger(stock_move: DataFrame, stock_snapshot: DataFrame) -> DataFrame:
    """Every movement plus ``unreconciled``: its item's ledger disagrees with the snapshot."""
    flagged = unreconciled_items(stock_move, stock_snapshot).withColumn("unreconciled", F.lit(True))
    return (stock_move.join(flagged, "sku_id", "left")
            .withColumn("unreconciled", F.coalesce("unreconciled", F.lit(False)))
            .select(*stock_move.columns, "unreconciled"))


def stock_aging(stock_snapshot: DataFrame, receipt_line: DataFrame, sku: DataFrame, parameters: DataFrame) -> DataFrame:
    """Units on hand per item and age band, with their value and the surcharge rate of the band.

    The oldest stock leaves first, so an item's balance lies in its newest receipts; what no
    receipt explains has the band ``UNKNOWN``. Receipts are summed per item and day first, so an
    item received very often meets the running sum with one row a day at most.
    """
    on_hand = latest_snapshot(stock_snapshot).groupBy("sku_id").agg(
        F.sum("balance").cast("bigint").alias("balance"), F.max("snapshot_date").alias("counted_on")).filter("balance > 0")
    days = receipt_line.filter("quantity > 0").groupBy("sku_id", "received_on").agg(F.sum("quantity").alias("received"))
    newer = Window.partitionBy("sku_id").orderBy(F.desc("received_on")).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        days.join(on_hand, "sku_id").filter("received_on <= counted_on")
        .withColumn("placed", F.coalesce(F.sum("received").over(newer), F.lit(0)))
        .withColumn("units", F.least("received", F.col("balance") - F.col("placed"))).filter("units > 0"))
    older_than = lambda months: F.col("received_on") <= F.add_months("counted_on", -months)
    band = F.when(older_than(12), "12M_PLUS").when(older_than(9), "9_12M").when(older_than(6), "6_9M").when(older_than(3), "3_6M").otherwise("UNDER_3M")
    aged = placed.groupBy("sku_id", band.alias("band")).agg(F.sum("units").alias("units"))
    known = aged.groupBy("sku_id").agg(F.sum("units").alias("known"))
    rest = on_hand.join(known, "sku_id", "left").select(
        "sku_id", F.lit("UNKNOWN").alias("band"), (F.col("balance") - F.coalesce("known", F.lit(0))).alias("units")).filter("units > 0")
    # One row a band at most.
    rates = parameters.filter(F.col("key").startswith("aging_")).groupBy(F.upper(F.substring("key", 7, 20)).alias("band")).agg(
        F.max_by("value", "effective_from").alias("rate"))
    return (
        aged.unionByName(rest).join(F.broadcast(rates), "band", "left")
        .join(sku.select("sku_id", "owner_id", "unit_price"), "sku_id", "left")
        .select("sku_id", "band", F.col("owner_id").alias("customer_id"), "units",
                (F.col("units") * F.col("unit_price")).cast("decimal(33,2)").alias("value"),
                F.when(F.col("band") == "UNDER_3M", 0).otherwise(F.col("rate")).cast("decimal(12,4)").alias("surcharge_rate")))


def stock_by_receipt(stock_snapshot: DataFrame, receipt_line: DataFrame) -> DataFrame:
    """Receipt lines that the units on hand came with: the line's columns, ``units`` and ``counted_on``.

    The oldest stock leaves first, so an item's latest balance lies in its newest lines, those with
    the greatest ids first within a day. Days are matched before lines, so that lines are only
    ordered within a day, however many an item has.
    """
    on_hand = latest_snapshot(stock_snapshot).groupBy("sku_id").agg(
        F.sum("balance").cast("bigint").alias("balance"), F.max("snapshot_date").alias("counted_on")).filter("balance > 0")
    lines = receipt_line.filter("quantity > 0").join(on_hand, "sku_id").filter("received_on <= counted_on")
    before = (Window.unboundedPreceding, -1)
    newer = Window.partitionBy("sku_id").orderBy(F.desc("received_on")).rowsBetween(*before)
    days = (
        lines.groupBy("sku_id", "received_on").agg(F.sum("quantity").alias("received"), F.first("balance").alias("balance"))
        .select("sku_id", "received_on", (F.col("balance") - F.coalesce(F.sum("received").over(newer), F.lit(0))).alias("room"))
        .filter("room > 0"))
    in_day = Window.partitionBy("sku_id", "received_on").orderBy(F.desc("receipt_line_id")).rowsBetween(*before)
    left = F.col("room") - F.coalesce(F.sum("quantity").over(in_day), F.lit(0))
    return (lines.join(days, ["sku_id", "received_on"]).withColumn("units", F.least("quantity", left).cast("bigint"))
            .filter("units > 0").select(*receipt_line.columns, "units", "counted_on"))


def lots_on_hand(stock_snapshot: DataFrame, receipt_line: DataFrame, ceiling: date = DEFAULT.expiry_ceiling) -> DataFrame:
    """Units on hand by item, lot and expiry date; a date beyond ``ceiling`` counts as none."""
    plausible = F.when(F.col("expiry_date") <= F.lit(ceiling), F.col("expiry_date"))
    return stock_by_receipt(stock_snapshot, receipt_line).groupBy("sku_id", "lot_code", plausible.alias("expiry_date")).agg(
        F.sum("units").alias("units"), F.first("counted_on").alias("counted_on"))


def expiring_stock(stock_snapshot: DataFrame, receipt_line: DataFrame, stock_move: DataFrame, sku: DataFrame, days: int = 180) -> DataFrame:
    """Units on hand per lot, and how many will expire unsold at the item's pace of the last ``days`` days.

    Lots leave by expiry date. Until a lot expires, the item ships at most its pace times the days that
    are left, the lots before it included; what exceeds this is unsold. ``short`` is the units unsold
    up to a lot: the most by which the lots so far ever exceeded what could ship.
    """
    lots = lots_on_hand(stock_snapshot, receipt_line)
    counted = stock_snapshot.agg(F.max("snapshot_date").alias("counted_on"))  # one row
    out = stock_move.filter("move_type = 'OUT'").join(
        F.broadcast(counted), (F.col("moved_at") >= F.date_sub("counted_on", days)) & (F.col("moved_at") < F.col("counted_on")))
    issued = out.groupBy("sku_id").agg((-F.sum("quantity")).alias("issued"))
    so_far = Window.partitionBy("sku_id").orderBy(F.asc_nulls_last("expiry_date"), F.asc_nulls_last("lot_code"))
    running = so_far.rowsBetween(Window.unboundedPreceding, 0)
    could_ship = F.greatest(F.lit(0), F.floor(F.coalesce("issued", F.lit(0)) * F.date_diff("expiry_date", "counted_on") / days))
    could_ship = F.when(F.col("expiry_date").isNotNull(), could_ship)
    return (
        lots.join(issued, "sku_id", "left").join(sku.select("sku_id", "unit_price"), "sku_id", "left")
        .withColumn("excess", F.sum("units").over(running) - could_ship)
        .withColumn("short", F.greatest(F.lit(0), F.max("excess").over(running)))
        .withColumn("unsold", (F.col("short") - F.coalesce(F.lag("short").over(so_far), F.lit(0))).cast("bigint"))
        .select("sku_id", "lot_code", "expiry_date", "units", (F.col("expiry_date") < F.col("counted_on")).alias("expired"), "unsold",
                (F.col("unsold") * F.col("unit_price")).cast("decimal(33,2)").alias("unsold_value")))


def trace_ledger_drift(stock_move: DataFrame, stock_snapshot: DataFrame) -> DataFrame:
    """Periods between two snapshots of an item in a warehouse in which its ledger doesn't explain the balance.

    A snapshot shows the stock at the start of its day, so that day's movements belong to the next
    period; the first period begins with the ledger. Movements are summed per day first, so an item
    that moves very often meets the running sum with one row a day at most.
    """
    place = ["sku_id", "warehouse_id"]
    counted = stock_snapshot.groupBy(*place, F.col("snapshot_date").alias("day")).agg(F.sum("balance").alias("balance"))
    moved = stock_move.groupBy(*place, F.to_date("moved_at").alias("day")).agg(F.sum("quantity").alias("quantity"))
    days = counted.join(moved, [*place, "day"], "full")
    earlier = Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_date = Window.partitionBy(*place).orderBy("day")
    periods = (
        days.withColumn("ledger", F.coalesce(F.sum("quantity").over(earlier), F.lit(0))).filter("balance is not null")
        .withColumns({"previous_date": F.lag("day").over(by_date), "opening": F.coalesce(F.lag("balance").over(by_date), F.lit(0)),
                      "moved": F.col("ledger") - F.coalesce(F.lag("ledger").over(by_date), F.lit(0))}))
    return periods.withColumn("drift", F.col("balance") - F.col("opening") - F.col("moved")).filter("drift <> 0").select(
        *place, F.col("day").alias("snapshot_date"), "previous_date", "opening", "moved", "balance", "drift")
