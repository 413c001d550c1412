"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Tables are written as Parquet, so they survive executor loss, and downstream queries get column
pruning and accurate size statistics for join planning. Cleanup only ever deletes the uniquely
named folders that this module created in the same run.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lendframe.sources.files import HadoopFileSystem, write_parquet

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lendframe-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/lendframe-{purpose}-{uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the scratch root that is deleted when the application exits."""
    folder = new_scratch_path(spark, purpose)
    HadoopFileSystem(spark, folder).remove_at_exit(folder)
    return folder


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back in ``spark``, truncating the lineage.

    The files are deleted when the enclosing :func:`scratch_scope` ends, or else at application exit.
    """
    return _write_to_scratch(rows, spark or rows.sparkSession)[0]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete everything materialized inside the block. Required for long-running jobs.

    Yields a :func:`materialize` function for results that must outlive the block.
    """
    outer_context = copy_context()
    folder = new_scratch_path(spark, "scratch")
    token = _scope_folder.set(folder)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _scope_folder.reset(token)
        HadoopFileSystem(spark, folder).remove(folder)


class RollingCheckpoint:
    """Checkpoint for iterative jobs that retains only the latest table."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint."""
        previous_folder = self._folder
        checkpointed_df, self._folder = _write_to_scratch(rows, rows.sparkSession)
        if previous_folder:
            HadoopFileSystem(rows.sparkSession, previous_folder).remove(previous_folder)
        return checkpointed_df


def materialize_partitioned(rows: DataFrame, column: str) -> DataFrame:
    """Materialize ``rows`` partitioned by ``column``, so that filters on it prune partitions."""
    return _write_to_scratch(rows, rows.sparkSession, column)[0]


def _write_to_scratch(
    rows: DataFrame, spark: SparkSession, partition_by: str | None = None
) -> tuple[DataFrame, str]:
    scope = _scope_folder.get()
    folder = f"{scope}/{uuid4().hex}" if scope else new_scratch_path(spark, "scratch")
    write_parquet(rows, folder, partition_by)
    if not scope:
        HadoopFileSystem(spark, folder).remove_at_exit(folder)
    return spark.read.schema(rows.schema).parquet(folder), folder
