"""Late fine calculations using exact decimal arithmetic."""

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, dayofmonth, greatest, lit

from lendframe.policy import DayCount, Policy
from lendframe.schema import MONEY


def late_fine(
    due_date: Column | str, return_date: Column | str, policy: Policy
) -> Column:
    """Multiply the daily fine by the days late per ``policy.day_count``; 0 if a date is null."""
    if policy.day_count == DayCount.ELAPSED:
        days_late = datediff(return_date, due_date)
    else:
        days_late = dayofmonth(return_date) - dayofmonth(due_date)
    return (greatest(days_late, lit(0)) * policy.daily_fine).cast(MONEY)


def elapsed_fine(
    due_date: Column | str, return_date: Column | str, policy: Policy
) -> Column:
    """Compute the late fine from elapsed calendar days, ignoring ``policy.day_count``."""
    return late_fine(due_date, return_date, replace(policy, day_count=DayCount.ELAPSED))


def add_fine(amount_col: str, fine: Column) -> Column:
    """Add a fine to an amount column. A null amount stays null."""
    return (col(amount_col) + fine).cast(MONEY)
