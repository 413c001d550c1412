"""Helpers for applying vectorized Python functions to a text column in size-bounded slices."""

import gc
import pickle
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

Value = TypeVar("Value")

SLICE_BYTES = 4 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerSingleton(Generic[Value]):
    """A value lazily built by a broadcast factory function and cached once per Python worker."""

    def __init__(self, spark: SparkSession, build: Callable[[], Value]) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"build": cloudpickle.dumps(build)}
        )

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            # Collect reference cycles left by earlier jobs before building the value.
            gc.collect()
            cache["value"] = pickle.loads(cache["build"])()
        return cache["value"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``SLICE_BYTES`` unless the session already configures a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(SLICE_BYTES))


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into balanced row slices, each at most ``limit`` bytes plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    total_bytes = int(sizes.sum()) + 1
    slice_ids = (np.cumsum(sizes) - sizes) * (total_bytes // limit + 1) // total_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def map_texts(
    column: str,
    return_type: pa.DataType,
    func: Callable[[pa.Array], pa.Array],
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, passing nulls as empty strings."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        for texts in batches:
            yield from (
                func(texts[rows].cast(pa.string()))
                for rows in iter_slices(texts, limit)
            )
        _release_memory()

    # Marked nondeterministic only so that the optimizer never evaluates the UDF twice.
    return arrow_udf(map_batches, from_arrow_type(return_type)).asNondeterministic()(
        text_or_empty(column)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = f"record_{uuid4().hex}"
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def _release_memory() -> None:
    """Release unused memory so reused workers don't keep Arrow's and NumPy's peak allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
