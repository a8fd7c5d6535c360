"""Business parameters shared by the rules, facts and checks.

Every operator takes a :class:`Settings` (or plain arguments) instead of reading the
clock or hard-coding dates, so the same code can be re-run for any cut-off date.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    # Dates outside this inclusive window are treated as implausible.
    window_start: date = date(2019, 1, 1)
    window_end: date = date(2027, 12, 31)
    # "Today" of the data set: the latest snapshot and the reporting cut-off.
    as_of: date = date(2026, 9, 1)
    # Lot expiry dates after this day are implausible.
    expiry_ceiling: date = date(2040, 1, 1)
    # Freight invoices at or below this gross amount are token charges.
    token_threshold: Decimal = Decimal("0.05")
    # Storage aging surcharge applies from this billing month.
    aging_start: date = date(2024, 8, 1)
    # Tax on billed revenue.
    revenue_tax_rate: Decimal = Decimal("0.0673")
    # Warehouse cost per occupied cubic metre and month.
    cost_per_m3: Decimal = Decimal("25")


DEFAULT = Settings()
