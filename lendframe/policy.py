"""Lending policy parameters used by the business rules and reports."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from enum import StrEnum


class DayCount(StrEnum):
    """Day-count convention for late fines.

    ``DAY_OF_MONTH`` is the library's established rule. It subtracts the day-of-month values and
    ignores months and years, so it can fine an early return and miss a late one.
    ``ELAPSED`` counts calendar days and is recommended for new billing.
    """

    DAY_OF_MONTH = "day_of_month"
    ELAPSED = "elapsed"


@dataclass(frozen=True)
class Policy:
    """Loan period, loan and hold caps, fine settings, and the as-of date ``today``.

    Jobs never read the system clock, so a rerun on another day produces the same rows.
    """

    today: date = date(2021, 4, 12)
    loan_days: int = 14
    loan_cap: int = 10
    hold_cap: int = 3
    daily_fine: Decimal = Decimal("0.50")
    day_count: DayCount = DayCount.DAY_OF_MONTH

    def __post_init__(self) -> None:
        if min(self.loan_days, self.loan_cap, self.hold_cap) < 1:
            raise ValueError("loan_days, loan_cap and hold_cap must be at least 1")
        if self.daily_fine < 0:
            raise ValueError("daily_fine must not be negative")
        if self.day_count not in list(DayCount):
            raise ValueError(f"day_count must be one of {', '.join(DayCount)}")


DEFAULT_POLICY = Policy()
