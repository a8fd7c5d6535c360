"""Small structural helpers for composing one-row aggregates and check lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates into one row without a join.

    Each input holds exactly one row and disjoint column names; the frames are stacked
    with ``unionByName`` and collapsed by taking, per column, its only non-null value.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def as_rows(one_row: DataFrame, checks: Sequence[str], label: str = "check",
            value: str = "n", value_type: str = "bigint") -> DataFrame:
    """Turn the columns ``checks`` of a one-row frame into (label, value) rows, in that order."""
    items = [F.struct(F.lit(c).alias(label), F.col(f"`{c}`").cast(value_type).alias(value))
             for c in checks]
    return one_row.select(F.inline(F.array(*items)))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
