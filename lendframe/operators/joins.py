"""Skew-resistant equi-joins. Null keys never match.

Joins that only check or count matches in another table first prefilter it to the relevant keys,
if it is much larger than the input. Shuffle volume for a small batch therefore scales with the
batch, not with the table it is checked against.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendframe.operators.bloom import bloom_anti_join, prefilter_for_join
from lendframe.operators.layout import (
    is_bucketed_by,
    is_over_broadcast_limit,
    estimate_task_count,
)
from lendframe.session import get_shuffle_partitions, get_max_task_rows
from lendframe.sources.scratch import materialize

_SAMPLED_ROWS_PER_SALT = 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def summarize(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute one column for each named SQL aggregate."""
    agg_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return rows.groupBy(*keys).agg(*agg_exprs)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table that has at most a few rows per key.

    Spark broadcasts the table if it is small, and otherwise splits skewed partitions. However,
    skew handling requires each side to have its own shuffle, which is missing if that side was
    just grouped or joined on the same key. Joining on computed copies of the keys forces a
    shuffle on both sides, unless ``rows`` is already bucketed by these keys.
    """
    join_keys = [f"_on_{key}" for key in keys]
    key_template = _key_copy_template(rows, keys)
    key_exprs = [
        f"{key_template.format(key)} AS {name}" for key, name in zip(keys, join_keys)
    ]
    value_columns = [column for column in lookup_df.columns if column not in keys]
    joined = rows.selectExpr("*", *key_exprs).join(
        lookup_df.selectExpr(*key_exprs, *value_columns), join_keys, how
    )
    return joined.drop(*join_keys)


def with_shuffle_hash_hint(lookup_df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a lookup table with unique keys, unless it is small.

    This avoids collecting the table on the driver, and the probe side is streamed without a
    sort that could spill.
    """
    is_small = estimate_task_count(lookup_df) == 1 and not is_over_broadcast_limit(
        lookup_df
    )
    return lookup_df if is_small else lookup_df.hint("shuffle_hash")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    other_keys = prefilter_for_join(other, rows, keys).select(*keys).distinct()
    return lookup_join(
        prefilter_for_join(rows, other, keys), other_keys, keys, "left_semi"
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, like ``NOT EXISTS``."""
    other_keys = prefilter_for_join(other, rows, keys).select(*keys).distinct()
    return bloom_anti_join(
        rows, other, keys, lambda df: lookup_join(df, other_keys, keys, "left_anti")
    )


def natural_join(rows: DataFrame, *tables: DataFrame) -> DataFrame:
    """Inner join each table in order on all columns it shares with the accumulated result.

    Unlike SQL's ``NATURAL JOIN``, having no common columns raises an error instead of producing
    a Cartesian product. Each join works like :func:`lookup_join`, except that only the key copies
    are shuffled.
    """
    for table in tables:
        join_keys = [column for column in rows.columns if column in table.columns]
        if not join_keys:
            raise ValueError(
                f"no column is shared by {rows.columns} and {table.columns}"
            )
        key_template = _key_copy_template(rows, join_keys)
        key_exprs = {key: expr(key_template.format(key)) for key in join_keys}
        output_columns = dict.fromkeys([*rows.columns, *table.columns])
        joined = rows.withColumns(key_exprs).join(
            table.withColumns(key_exprs), join_keys
        )
        rows = joined.withColumns(key_exprs).select(*output_columns)
    return rows


def with_match_flag(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    output_column: str,
    batch: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other``.

    If ``rows`` was derived from ``batch`` through other joins, pass ``batch`` to avoid recomputing
    those joins for the prefilter.
    """
    other = prefilter_for_join(other, rows if batch is None else batch, keys)
    other_keys = other.selectExpr(*keys, f"true AS {output_column}").distinct()
    return lookup_join(rows, other_keys, keys).withColumn(
        output_column, expr(f"{output_column} IS NOT NULL")
    )


def with_match_count(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Add the number of rows in ``other`` that match each row's key, or 0 if none do."""
    counts = summarize(
        prefilter_for_join(other, rows, keys), keys, **{output_column: "count(*)"}
    )
    return lookup_join(rows, counts, keys).withColumn(
        output_column, expr(f"coalesce({output_column}, 0)")
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, without moving a group to one task as a window would."""
    return lookup_join(rows, summarize(rows, keys, **aggregates), keys)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with salting, for keys that have many rows on both sides.

    Such keys have small join inputs but large outputs, so adaptive query execution does not
    detect the skew. Both sides of a hot key are salted, and each pair of salts becomes a separate
    join key that produces roughly one task's worth of matches.
    """
    salt_counts = materialize(_compute_salt_counts(left, right, keys))
    salt_columns = []
    if not salt_counts.isEmpty():
        salt_columns = ["_left_strip", "_right_strip"]
        left = _salt_and_replicate(left, salt_counts, keys, own="_left", other="_right")
        right = _salt_and_replicate(
            right, salt_counts, keys, own="_right", other="_left"
        )
    join_keys = [*keys, *salt_columns]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (
        side.repartition(num_partitions, *join_keys) for side in (left, right)
    )
    return left.join(right.hint("merge"), join_keys).drop(*salt_columns)


def _key_copy_template(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL template that copies a key, forcing a shuffle unless bucketed by ``keys``."""
    return "{0}" if is_bucketed_by(rows, keys) else "greatest({0}, {0})"


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Estimate the salts needed on each side of a hot key. Counts never affect the join result."""
    rows_per_salt = isqrt(get_max_task_rows(left.sparkSession))
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    tagged_keys = union_all(
        [
            left.selectExpr(*keys, "true AS _is_left"),
            right.selectExpr(*keys, "false AS _is_left"),
        ]
    )
    return summarize(
        tagged_keys.sample(fraction, seed=0),
        keys,
        _left_strips=f"1 + floor(count_if(_is_left) / {rows_per_salt * fraction}D)",
        _right_strips=f"1 + floor(count_if(NOT _is_left) / {rows_per_salt * fraction}D)",
    ).filter("_left_strips * _right_strips > 1")


def _salt_and_replicate(
    df: DataFrame, salt_counts: DataFrame, keys: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side."""
    return lookup_join(df, salt_counts, keys).selectExpr(
        *df.columns,
        f"pmod(xxhash64({', '.join(df.columns)}), coalesce({own}_strips, 1)) AS {own}_strip",
        f"explode(sequence(0L, coalesce({other}_strips, 1) - 1)) AS {other}_strip",
    )
