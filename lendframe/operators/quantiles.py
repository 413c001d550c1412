"""Exact quantiles of low-cardinality values, such as durations in days."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lendframe.operators.joins import summarize


def summarize_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``row_count``, non-null ``value_count``, ``mean`` and named percentiles per key.

    ``histogram`` has a ``row_count`` per key and value. Like a sketch, it is built before the
    shuffle and does not grow with the number of rows. Percentiles use the nearest-rank method:
    the smallest value with at least that percentage of the values at or below it.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    non_null_count_expr = f"IF({column} IS NULL, 0, row_count)"
    cumulative_counts = histogram.selectExpr(
        "*",
        f"sum({non_null_count_expr}) OVER ({partition_clause} ORDER BY {column}) AS _reached",
        f"sum({non_null_count_expr}) OVER ({partition_clause}) AS _total",
    )
    return summarize(
        cumulative_counts,
        keys,
        row_count="sum(row_count)",
        value_count="max(_total)",
        mean=f"try_divide(sum({column} * row_count), max(_total))",
        **{
            name: f"min({column}) FILTER (WHERE 100 * _reached >= {percent} * _total)"
            for name, percent in percentiles.items()
        },
    )
