"""Row numbers, running aggregates and as-of joins that never sort a large group in one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from lendframe.functions.conditions import all_present
from lendframe.operators.joins import lookup_join, summarize, union_all
from lendframe.session import get_max_task_rows
from lendframe.sources.scratch import materialize

# Output column -> (aggregate function, SQL expression). The function is sum, min or max.
Aggregates = Mapping[str, tuple[str, str]]

# monotonically_increasing_id() is documented as the partition ID times 2^33 plus the
# row's position in that partition.
_PARTITION_STRIDE = 2**33
_SAMPLED_ROWS_PER_TASK = 100


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with too many rows for one task. ``hashes`` is None if there are none."""

    hashes: DataFrame | None


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in the given order.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the
    preceding ones. Only one count per partition is collected. The sorted rows are materialized,
    so the numbers are stable.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    row_number = expr(f"array({offsets})[_slice] + _place % {_PARTITION_STRIDE}")
    return sorted_df.withColumn(output_column, row_number).drop("_slice", "_place")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Aggregates | None = None,
    after: Aggregates | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add aggregates over the rows of the same key strictly ``before`` and ``after`` each row.

    Nulls sort first, and an aggregate over no rows is null. Regular keys use a plain window,
    while hot keys are range-partitioned into slices; both give the same result. Pass ``hot`` to
    reuse an existing result of :func:`find_hot_keys`.
    """
    before, after = before or {}, after or {}
    hot = find_hot_keys(df, keys) if hot is None else hot
    if hot.hashes is None:
        return _apply_windows(df, keys, order_by, before, after)
    regular_df, hot_df = split_by_hot_keys(df, keys, hot)
    hot_result = _apply_sliced_windows(hot_df, keys, order_by, before, after)
    return _apply_windows(regular_df, keys, order_by, before, after).unionByName(
        hot_result
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys whose row count, estimated from a sample, exceeds the per-task limit."""
    max_task_rows = get_max_task_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / max_task_rows)
    sample = df.selectExpr(f"{_key_hash(keys)} AS _hash").sample(fraction, seed=0)
    hot_hashes = (
        sample.groupBy("_hash")
        .count()
        .filter(f"count > {max_task_rows * fraction}")
        .drop("count")
    )
    return HotKeys(None if hot_hashes.isEmpty() else materialize(hot_hashes))


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot: HotKeys
) -> list[DataFrame]:
    """Split ``df`` into regular-key rows and hot-key rows. ``hot.hashes`` must not be None."""
    hashed = df.selectExpr("*", f"{_key_hash(keys)} AS _hash")
    return [
        lookup_join(hashed, hot.hashes, ["_hash"], how).drop("_hash")
        for how in ("anti", "semi")
    ]


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    output_column: str,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add the latest event for each row's key at or before its time, as a struct column.

    ``forward`` selects the earliest event at or after the time, and ``strict`` excludes equal
    times. Ties are broken by the other event columns in order: highest wins, or lowest if forward.
    """
    event_fields = [
        event_time,
        *(c for c in events.columns if c not in (*keys, event_time)),
    ]
    event_rank = 1 if forward != strict else -1
    timeline = union_all(
        [
            df.selectExpr("*", f"{row_time} AS _time", "0 AS _rank"),
            events.filter(all_present([*keys, event_time])).selectExpr(
                *keys,
                f"{event_time} AS _time",
                f"{event_rank} AS _rank",
                f"struct({', '.join(event_fields)}) AS _event",
            ),
        ]
    )
    if forward:
        windowed = with_running_aggregates(
            timeline, keys, ["_time", "_rank"], after={output_column: ("min", "_event")}
        )
    else:
        windowed = with_running_aggregates(
            timeline,
            keys,
            ["_time", "_rank"],
            before={output_column: ("max", "_event")},
        )
    nearest_event_expr = f"IF(_time IS NULL, NULL, {output_column}) AS {output_column}"
    return windowed.filter("_rank = 0").selectExpr(*df.columns, nearest_event_expr)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    output_column: str = "place",
) -> DataFrame:
    """Keep the first ``n`` rows for each key and number them from 1.

    Spark also applies a limit on ``row_number`` before the shuffle, so each task shuffles at most
    ``n`` rows for a hot key.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.withColumn(output_column, expr(row_number_expr)).filter(
        f"{output_column} <= {n}"
    )


def _key_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes the key columns to a single non-null long."""
    return f"xxhash64({', '.join(keys)})"


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_slice`` and increasing ID ``_place``.

    Range boundaries are sampled and could change on recomputation, so the result is materialized.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(sorted_df.withColumn("_place", monotonically_increasing_id()))
    return indexed.selectExpr(
        "*", f"CAST(_place DIV {_PARTITION_STRIDE} AS INT) AS _slice"
    )


def _apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Aggregates,
    after: Aggregates,
) -> DataFrame:
    """Apply plain windows. ``after`` sorts in reverse, as only a growing frame is linear-time."""
    columns = {}
    for aggregates, direction in ((before, "ASC"), (after, "DESC")):
        order_clause = ", ".join(f"{column} {direction}" for column in order_by)
        for name, (function, value_expr) in aggregates.items():
            columns[name] = expr(
                f"{function}({value_expr}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_clause} "
                "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            )
    return df.withColumns(columns)


def _apply_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Aggregates,
    after: Aggregates,
) -> DataFrame:
    """Apply windows per slice, with two boundary rows carrying the other slices' aggregates."""
    aggregates = {**before, **after}
    input_columns = {
        name: expr(value_expr) for name, (_, value_expr) in aggregates.items()
    }
    before = {name: (function, name) for name, (function, _) in before.items()}
    after = {name: (function, name) for name, (function, _) in after.items()}
    slice_key = [*keys, "_slice"]

    sliced = _range_partition_and_sort(
        df.withColumns(input_columns), [*keys, *order_by]
    )
    slice_agg_exprs = {
        name: f"{function}({name})" for name, (function, _) in aggregates.items()
    }
    slice_totals = summarize(sliced, slice_key, **slice_agg_exprs)
    boundary_totals = _apply_windows(slice_totals, keys, ["_slice"], before, after)
    padded = union_all(
        [
            sliced.selectExpr("*", "0 AS _edge"),
            boundary_totals.selectExpr(
                *slice_key, *before, *after, "explode(array(-1, 1)) AS _edge"
            ),
        ]
    )
    windowed = _apply_windows(padded, slice_key, ["_edge", "_place"], before, after)
    return windowed.filter("_edge = 0").drop("_slice", "_place", "_edge")
