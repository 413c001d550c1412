"""Repartitioning for high-cardinality aggregations with bounded memory per task.

Before a shuffle, Spark partially aggregates everything a task reads, which can be many millions of
rows for a compressed file. These helpers scale the task count with the input size instead. Rows are
first aggregated within partitions, reducing a hot key to one row per partition, and only then
shuffled by key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lendframe.operators.layout import estimate_task_count

PARTITION_COLUMN = "_lot"


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition evenly, so grouping by ``PARTITION_COLUMN`` plus other keys needs no shuffle."""
    num_partitions = _get_partition_count(df)
    partition_id = pmod(xxhash64(*df.columns), lit(num_partitions)).cast("int")
    return df.withColumn(PARTITION_COLUMN, partition_id).repartitionById(
        num_partitions, col(PARTITION_COLUMN)
    )


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with the input size."""
    return df.repartition(_get_partition_count(df), *keys)


def _get_partition_count(df: DataFrame) -> int:
    return max(
        estimate_task_count(df), df.sparkSession.sparkContext.defaultParallelism, 2
    )
