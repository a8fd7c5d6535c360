"""Exact decimals for sources that deliver numbers as text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restore_decimals(df: DataFrame, columns: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Cast text columns to ``decimal(p, s)`` straight from their digits.

    The cast parses the text as an exact decimal, never through floating point, so
    '0.05' is 0.05 and every digit of '12345678.91' is kept. Text that does not fit
    the declared precision fails the job (ANSI casts) instead of becoming null.
    """
    return df.withColumns({c: F.col(c).cast(f"decimal({p},{s})") for c, (p, s) in columns.items()})


# Money and weight columns of the freight invoices with their declared types.
FREIGHT_INVOICE_DECIMALS = {
    "gross_freight": (14, 2),
    "net_freight": (14, 2),
    "billed_weight_kg": (12, 3),
}
