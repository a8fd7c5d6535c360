"""Column expressions shared by the operators.

They return ``Column`` objects built from Spark's own functions, so every use stays
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlake.constants import PHASES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """Date or timestamp to the integer ``yyyyMMdd`` key of the calendar; null stays null."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def in_window(c: str | Column, start: date, end: date) -> Column:
    """True when the calendar date of ``c`` lies in [start, end]; null for a null input."""
    return F.to_date(_col(c)).between(F.lit(start), F.lit(end))


def outside_window(c: str | Column, start: date, end: date) -> Column:
    """True when ``c`` is non-null and its date lies outside [start, end]; false otherwise."""
    return F.coalesce(~in_window(c, start, end), F.lit(False))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar-date boundaries crossed from ``start`` to ``end`` (23:50 to 00:10 is 1)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Double ratio, null when the denominator is zero or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def sum_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Exact decimal sum cast to a fixed output type."""
    return F.sum(_col(c)).cast(f"decimal({precision},{scale})")


def phase_rank(c: str | Column = "phase") -> Column:
    """Catalogue rank of a phase code; null for an unknown code."""
    expr = None
    for code, rank, _, _ in PHASES:
        expr = (F.when(_col(c) == code, F.lit(rank)) if expr is None
                else expr.when(_col(c) == code, F.lit(rank)))
    return expr.cast("int")


def lit_date(d: date) -> Column:
    return F.lit(d).cast("date")


def _hour_of_day(ts: Column) -> Column:
    return (F.hour(ts) + F.minute(ts) / 60.0
            + F.second(ts).cast("double") / 3600.0)


def weekdays_between(first: Column, last: Column) -> Column:
    """Monday-to-Friday days in the inclusive date range [first, last]; 0 when empty.

    Whole weeks give five each; the remaining r < 7 days start at weekday w (Monday 0)
    and contribute the weekdays before the next Monday plus those after it.
    """
    n = F.datediff(last, first) + 1
    weeks, r, w = F.floor(n / 7), n - F.floor(n / 7) * 7, F.weekday(first)
    rest = (F.greatest(F.lit(0), F.least(r, 5 - w)) + F.greatest(F.lit(0), w + r - 7))
    return F.when(n <= 0, F.lit(0)).otherwise(weeks * 5 + rest).cast("int")


def working_hours(start: str | Column, end: str | Column, day_start: float = 8.0,
                  day_end: float = 18.0) -> Column:
    """Hours of [start, end] that fall on Monday-Friday between ``day_start`` and
    ``day_end`` o'clock. Null when either end is null; 0 when end precedes start.

    Computed per row in closed form (partial first and last day plus whole weekdays in
    between), without expanding the interval into rows.
    """
    s, e = _col(start), _col(end)
    d0, d1 = F.to_date(s), F.to_date(e)
    span = float(day_end - day_start)

    def clamp(h: Column) -> Column:
        return F.least(F.greatest(h, F.lit(day_start)), F.lit(day_end))

    workday0, workday1 = F.weekday(d0) < 5, F.weekday(d1) < 5
    same_day = F.when(workday0, F.greatest(clamp(_hour_of_day(e)) - clamp(_hour_of_day(s)),
                                           F.lit(0.0))).otherwise(0.0)
    first = F.when(workday0, F.lit(day_end) - clamp(_hour_of_day(s))).otherwise(0.0)
    last = F.when(workday1, clamp(_hour_of_day(e)) - F.lit(day_start)).otherwise(0.0)
    middle = weekdays_between(F.date_add(d0, 1), F.date_sub(d1, 1)) * span
    hours = F.when(d0 == d1, same_day).otherwise(first + last + middle)
    return F.when(s.isNull() | e.isNull(), F.lit(None).cast("double")) \
        .when(e <= s, F.lit(0.0)).otherwise(hours)
