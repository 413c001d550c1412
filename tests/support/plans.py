"""Helpers for reading shuffle and scan metrics from a query's executed plan."""

from collections.abc import Callable, Iterator

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from lendframe.session import TASK_ROWS_KEY
from lendframe.sources import scratch


def shuffled_rows(rows: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""
    rows.collect()
    nodes = _walk_plan(rows._jdf.queryExecution().executedPlan())
    exchanges = (node for node in nodes if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def get_executed_operators(rows: DataFrame, prefix: str) -> list[JavaObject]:
    """Run the query and return the physical operators whose name starts with ``prefix``."""
    rows.collect()
    nodes = _walk_plan(rows._jdf.queryExecution().executedPlan())
    return [node for node in nodes if node.nodeName().startswith(prefix)]


def count_rows_read(rows: DataFrame, path: str) -> int:
    """Run the query and count the rows read by Parquet scans whose location contains ``path``."""
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in get_executed_operators(rows, "Scan parquet")
        if path in scan.relation().location().rootPaths().toString()
    )


def measure_writes(
    monkeypatch: pytest.MonkeyPatch, metric_fn: Callable[[DataFrame], object]
) -> list:
    """Return a list that collects ``metric_fn(df)`` for each subsequent intermediate table write."""
    original_write = scratch.write_parquet
    metrics = []

    def measure_and_write(rows, *args):
        metrics.append(metric_fn(rows))
        original_write(rows, *args)

    monkeypatch.setattr(scratch, "write_parquet", measure_and_write)
    return metrics


def scaled_down_session(
    spark: SparkSession, task_rows: int, broadcast_bytes: int = 1
) -> SparkSession:
    """Create a session with lowered thresholds so that small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, str(task_rows))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(broadcast_bytes))
    return session


def max_shuffle_partitions(rows: DataFrame) -> int:
    """Run the query and return the highest partition count among its shuffles."""
    return max(
        node.numPartitions() for node in get_executed_operators(rows, "Exchange")
    )


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
