"""Query plan inspection: estimate input size and detect bucketing without running a job."""

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from lendframe.session import get_shuffle_partitions, get_max_task_rows

# Prefilter a table only if its input size is at least this many times that of the batch.
_PREFILTER_SIZE_RATIO = 4
# Approximate size of a row in a compressed file.
_STORED_ROW_BYTES = 16
# The size that Spark reports for a source with no statistics.
_UNKNOWN_BYTES = 2**63 - 1


def should_prefilter(table: DataFrame, batch: DataFrame) -> bool:
    """Check that ``table`` is too large to broadcast and ``batch`` is cheap and safe to reread."""
    return (
        not (table.isStreaming or batch.isStreaming)
        and is_over_broadcast_limit(table)
        and _estimate_source_bytes(table)
        >= _PREFILTER_SIZE_RATIO * _estimate_source_bytes(batch)
        and batch._jdf.queryExecution().analyzed().deterministic()
    )


def is_over_broadcast_limit(df: DataFrame) -> bool:
    """Check whether the input size exceeds the auto-broadcast threshold. False if disabled."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return 0 <= sql_conf.autoBroadcastJoinThreshold() < _estimate_source_bytes(df)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many tasks are needed to keep the input within the per-task row limit."""
    spark = df.sparkSession
    size_bytes = _estimate_source_bytes(df)
    if size_bytes >= _UNKNOWN_BYTES:
        return get_shuffle_partitions(spark)
    return max(1, ceil(size_bytes / (_STORED_ROW_BYTES * get_max_task_rows(spark))))


def is_bucketed_by(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether ``df`` is read, without a shuffle, from a table bucketed by exactly ``keys``."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves().toString()
    # Only catalog tables can be bucketed, so skip physical planning for other sources.
    if df.isStreaming or not re.search(r"Relation \w", sources):
        return False
    key_subsets = ([other for other in keys if other != key] for key in keys)
    return _can_group_without_shuffle(df, keys) and not any(
        _can_group_without_shuffle(df, subset) for subset in key_subsets
    )


def _can_group_without_shuffle(df: DataFrame, keys: Sequence[str]) -> bool:
    plan = df.groupBy(*keys).count()._jdf.queryExecution().executedPlan().toString()
    return not re.search(r"\bExchange", plan)


def _estimate_source_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
