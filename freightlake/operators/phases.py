"""Order phase history: catalogue ordering, sequence violations and phase intervals.

All operators share one window, partitioned by ``order_id`` and ordered by catalogue
rank, entry time and event id. Repeated events are removed before the window by a
deduplication on ``event_id`` that combines copies map-side, so even an event copied
many times cannot make one order's window partition large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions.columns import phase_rank



def _order():
    return Window.partitionBy("order_id").orderBy("rank", "entered_at", "event_id")


def ranked_events(order_phase: DataFrame) -> DataFrame:
    """Distinct events with their catalogue rank and neighbours in catalogue order.

    Adds ``rank``, ``prev_entered_at``, ``next_entered_at``, ``is_last`` and
    ``violation`` (entry strictly earlier than the previous event's; ties pass).
    """
    ev = order_phase.dropDuplicates(["event_id"]).withColumn("rank", phase_rank("phase"))
    return (ev.withColumns({
        "prev_entered_at": F.lag("entered_at").over(_order()),
        "next_entered_at": F.lead("entered_at").over(_order()),
        "is_last": F.lead("event_id").over(_order()).isNull(),
    }).withColumn("violation",
                  F.coalesce(F.col("entered_at") < F.col("prev_entered_at"), F.lit(False))))


def sequence_violations(order_phase: DataFrame) -> DataFrame:
    """Per phase: events entered before their predecessor, and the orders affected."""
    return (ranked_events(order_phase).filter("violation")
            .groupBy("phase")
            .agg(F.count("*").alias("violations"),
                 F.count_distinct("order_id").alias("orders")))


def broken_orders(order_phase: DataFrame) -> DataFrame:
    """Order ids with at least one sequence violation."""
    return (ranked_events(order_phase).groupBy("order_id")
            .agg(F.bool_or("violation").alias("broken_timeline"))
            .filter("broken_timeline"))


def flag_broken_timeline(order_head: DataFrame, order_phase: DataFrame) -> DataFrame:
    """``order_head`` plus ``broken_timeline``; false for orders without events."""
    broken = broken_orders(order_phase)
    return (order_head.join(broken, "order_id", "left")
            .withColumn("broken_timeline", F.coalesce("broken_timeline", F.lit(False)))
            .select(*order_head.columns, "broken_timeline"))


def phase_intervals(order_phase: DataFrame) -> DataFrame:
    """Exit of each phase derived from the next phase's entry.

    The last event of an order stays open (null exit) unless it is the delivered phase,
    which closes at its own entry.
    """
    ev = ranked_events(order_phase)
    derived = (F.when(~F.col("is_last"), F.col("next_entered_at"))
               .when(F.col("phase") == "DLV", F.col("entered_at")))
    return ev.select("event_id", "order_id", "phase", "entered_at",
                     derived.alias("derived_exit"), F.col("exited_at").alias("stored_exit"))


def current_phase_by_history(order_phase: DataFrame) -> DataFrame:
    """Per order: the highest-ranked phase seen, its latest entry, phases seen, last record."""
    ranked = order_phase.withColumn("rank", phase_rank("phase"))
    per_phase = (ranked.groupBy("order_id", "phase", "rank")
                 .agg(F.max("entered_at").alias("entered_at"),
                      F.max("recorded_at").alias("recorded_at")))
    return (per_phase.groupBy("order_id")
            .agg(F.max_by(F.struct("phase", "entered_at"), "rank").alias("_top"),
                 F.count("*").cast("int").alias("phases"),
                 F.max("recorded_at").alias("last_recorded_at"))
            .select("order_id", F.col("_top.phase").alias("current_phase"),
                    F.col("_top.entered_at").alias("phase_entered_at"), "phases",
                    "last_recorded_at"))
