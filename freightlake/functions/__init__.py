"""Column-level helpers: date keys, windows, ratios and catalogue lookups, all JVM-side."""

from freightlake.functions.columns import (
    date_key,
    days_between,
    in_window,
    outside_window,
    phase_rank,
    ratio,
    sum_decimal,
)

__all__ = [
    "date_key",
    "days_between",
    "in_window",
    "outside_window",
    "phase_rank",
    "ratio",
    "sum_decimal",
]
