"""Sequential simulation of rows with interdependent outcomes, run per independent group."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendframe.operators.graphs import connected_components
from lendframe.operators.joins import (
    lookup_join,
    summarize,
    union_all,
    with_group_aggregates,
)
from lendframe.operators.ordered import with_running_aggregates
from lendframe.session import get_shuffle_partitions, get_max_task_rows
from lendframe.sources.scratch import RollingCheckpoint, materialize

Simulator = Callable[[list[dict]], Iterable[dict]]

_ROWS_PER_BATCH = 10_000


def with_group_ids(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group``, the connected component of each row's integer ``node`` in ``edges`` (a, b)."""
    labelled = lookup_join(rows, connected_components(edges), ["node"])
    return materialize(
        labelled.selectExpr(*rows.columns, "coalesce(component, node) AS group")
    )


def take_next_turns(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return each ``group``'s first task-sized chunk by ``turn``, and whether that is all rows.

    If rows remain, the caller simulates this chunk and continues from the resulting state.
    """
    max_task_rows = get_max_task_rows(rows.sparkSession)
    if (large_groups := _find_large_groups(rows)).isEmpty():
        return rows, True
    turns = lookup_join(
        rows.select("group", "turn"), large_groups, ["group"], "left_semi"
    )
    running_counts = with_running_aggregates(
        turns, ["group"], ["turn"], before={"earlier": ("sum", "1")}
    )
    cutoffs = running_counts.where(
        f"coalesce(earlier, 0) = {max_task_rows - 1}"
    ).selectExpr("group", "turn AS last")
    next_chunk = lookup_join(rows, cutoffs, ["group"]).where(
        "(turn > last) IS NOT TRUE"
    )
    return materialize(next_chunk.drop("last")), False


def simulate_in_slices(
    rows: DataFrame,
    play: Simulator,
    schema: str,
    with_initial_state: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Simulate groups of any size in order and return the results, each with its ``turn``.

    Large groups are split into slices that run speculatively in parallel, each from a predicted
    initial state. ``with_initial_state(sliced, results)`` gives the sliced rows, which carry the
    ``last`` turn of their slice, the state implied by the results of earlier slices. The observed
    state transitions are then chained from the first slice to produce the next predictions.

    Once every slice's initial state matches the one it was simulated with, the results equal those
    of a sequential run. This converges in a few passes if the effect of a misprediction dies out
    within a slice, or if there are few possible states. At worst, each pass finalizes one slice.
    """
    if (large_groups := _find_large_groups(rows)).isEmpty():
        return play_groups(rows, play, schema)
    large_groups = materialize(large_groups)
    small_group_results = play_groups(
        lookup_join(rows, large_groups, ["group"], "left_anti"), play, schema
    )
    initialized = sliced = _with_slice_bounds(
        lookup_join(rows, large_groups, ["group"], "left_semi")
    )

    def simulate_attempt(slice_rows: list[dict]) -> Iterator[dict]:
        return (
            {**result, "attempt": slice_rows[0]["group"]} for result in play(slice_rows)
        )

    cloudpickle.register_pickle_by_value(sys.modules[play.__module__])
    checkpoint = RollingCheckpoint()
    attempt_results = []
    simulated_ids = set()
    transitions = {}
    predicted_ids = []
    while True:
        # An attempt is a slice with a specific initial state, identified by a hash of its rows.
        digests = summarize(
            initialized, ["group", "last"], attempt="bit_xor(xxhash64(*))"
        )
        digests = materialize(digests)
        observed_ids = [row.attempt for row in sorted(digests.collect())]
        if observed_ids == predicted_ids:
            return small_group_results.union(
                _select_attempt_results(attempt_results, predicted_ids)
            )
        if new_ids := set(observed_ids) - simulated_ids:
            pending = lookup_join(initialized, digests, ["group", "last"]).where(
                col("attempt").isin(new_ids)
            )
            pending = pending.withColumn("group", col("attempt"))
            attempt_results.append(
                play_groups(pending, simulate_attempt, f"{schema}, attempt long")
            )
            simulated_ids |= new_ids
        transitions |= zip(predicted_ids, observed_ids[1:])
        predicted_ids = list(accumulate(observed_ids, transitions.get))
        initialized = checkpoint.replace(
            with_initial_state(
                sliced, _select_attempt_results(attempt_results, predicted_ids)
            )
        )


def play_groups(due: DataFrame, play: Simulator, schema: str) -> DataFrame:
    """Apply ``play`` to each ``group``, sorted by ``turn``. Each group must fit in one task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def simulate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(rows, itemgetter("group"))
        results = (result for _, group in groups for result in play(list(group)))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    # Pickle the module by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[play.__module__])
    partitioned = due.repartition(get_shuffle_partitions(due.sparkSession), "group")
    sorted_df = partitioned.sortWithinPartitions("group", "turn")
    return materialize(sorted_df.mapInArrow(simulate_partition, schema))


def _find_large_groups(rows: DataFrame) -> DataFrame:
    group_sizes = summarize(rows, ["group"], size="count(*)")
    return group_sizes.where(f"size > {get_max_task_rows(rows.sparkSession)}")


def _with_slice_bounds(rows: DataFrame) -> DataFrame:
    """Add the ``last`` turn of each row's slice. Rows with the same turn stay in one slice."""
    turn_counts = summarize(rows, ["group", "turn"], n="count(*)")
    running_counts = with_running_aggregates(
        turn_counts, ["group"], ["turn"], before={"earlier": ("sum", "n")}
    )
    slice_id_expr = (
        f"coalesce(earlier, 0) DIV {get_max_task_rows(rows.sparkSession)} AS slice"
    )
    turn_slices = materialize(running_counts.selectExpr("group", "turn", slice_id_expr))
    slice_bounds = with_group_aggregates(
        turn_slices, ["group", "slice"], last="max(turn)"
    ).drop("slice")
    return materialize(lookup_join(rows, slice_bounds, ["group", "turn"]))


def _select_attempt_results(
    attempt_results: list[DataFrame], attempt_ids: list[int]
) -> DataFrame:
    return (
        union_all(attempt_results)
        .where(col("attempt").isin(attempt_ids))
        .drop("attempt")
    )
