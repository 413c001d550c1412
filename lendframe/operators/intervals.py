"""Date interval operators: concurrency, coverage and overlap detection.

Intervals are half-open, ``[first_day, end_day)``, over two date columns. They are aggregated by
day before any window function, so a window partition has at most one row per calendar day,
regardless of how many intervals share the key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from lendframe.operators.joins import summarize, salted_join

_BIN_DAYS = 32


def compute_concurrency(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return, per key, segments of ``days`` from ``first_day`` with ``level`` active intervals."""
    deltas = intervals.selectExpr(
        *keys, "stack(2, first_day, 1, end_day, -1) AS (first_day, step)"
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY first_day)"
    segments = summarize(deltas, [*keys, "first_day"], step="sum(step)").selectExpr(
        *keys,
        "first_day",
        f"datediff(lead(first_day) {window}, first_day) AS days",
        f"sum(step) {window} AS level",
    )
    return segments.filter("level > 0")


def compute_coverage(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return, per key, the number of ``days`` covered by any interval and the latest ``end_day``."""
    longest = summarize(intervals, [*keys, "first_day"], end_day="max(end_day)")
    with_prior_end = longest.selectExpr(
        "*",
        f"""max(end_day) OVER (PARTITION BY {", ".join(keys)} ORDER BY first_day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _reached""",
    )
    new_days = "greatest(datediff(end_day, greatest(first_day, _reached)), 0)"
    return summarize(
        with_prior_end, keys, days=f"sum({new_days})", end_day="max(end_day)"
    )


def find_overlaps(
    intervals: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the intersection of each overlapping pair of intervals per key, with ``id_a < id_b``.

    Two intervals overlap when the later one starts inside the other. A binned range join therefore
    matches each start only to intervals active in the same few weeks, so the cost scales with the
    output size instead of quadratically with the number of intervals per key.
    """

    def to_bin(day_expr: str) -> str:
        return f"floor(unix_date({day_expr}) / {_BIN_DAYS})"

    interval_struct = f"struct(first_day, {id_column} AS id, end_day)"
    bins = f"sequence({to_bin('first_day')}, {to_bin('date_sub(end_day, 1)')})"
    earlier = intervals.selectExpr(
        *keys, f"{interval_struct} AS _earlier", f"explode({bins}) AS _bin"
    )
    later = intervals.selectExpr(
        *keys, f"{interval_struct} AS _later", f"{to_bin('first_day')} AS _bin"
    )
    pairs = salted_join(earlier, later, [*keys, "_bin"])
    return pairs.filter(
        "_earlier < _later AND _later.first_day < _earlier.end_day"
    ).selectExpr(
        "least(_earlier.id, _later.id) AS id_a",
        "greatest(_earlier.id, _later.id) AS id_b",
        *keys,
        "_later.first_day",
        "least(_earlier.end_day, _later.end_day) AS end_day",
    )


def fill_missing_days(daily: DataFrame, day_column: str, last_day: date) -> DataFrame:
    """Fill the gaps in a daily series with rows of nulls, from its first day through ``last_day``.

    The unpartitioned window holds only one row per day, so it stays small at any scale.
    """
    gap_end = f"coalesce(date_sub(lead({day_column}) OVER (ORDER BY {day_column}), 1), DATE '{last_day}')"
    spans = daily.filter(f"{day_column} <= DATE '{last_day}'").selectExpr(
        "*", f"{gap_end} AS _gap_end"
    )
    return spans.selectExpr(
        "*", f"explode(sequence({day_column}, _gap_end)) AS _day"
    ).selectExpr(
        f"_day AS {day_column}",
        *(
            f"IF(_day = {day_column}, {c}, NULL) AS {c}"
            for c in daily.columns
            if c != day_column
        ),
    )
