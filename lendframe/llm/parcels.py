"""Pack arrays for shuffling, with one row per slice and shard instead of one row per value."""

import numpy as np
import pyarrow as pa

from lendframe.llm.arrays import run_starts, utf8_bytes


def assign_shards(hashes: np.ndarray, shards: int | np.ndarray) -> np.ndarray:
    """Range-partition hashes into equal-width shards, so sorted hashes get sorted shard ids."""
    return (hashes >> 32) * np.uint64(shards) >> 32


def pack_by_shard(
    shards: np.ndarray, **columns: np.ndarray | pa.BinaryArray
) -> pa.RecordBatch:
    """Return one row per ``shard``, with each column's values packed as bytes in input order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = run_starts(shards.take(order))
    bounds = np.append(starts, len(order))

    def pack_column(values: np.ndarray | pa.BinaryArray) -> pa.Array:
        if isinstance(values, np.ndarray):
            data = values.take(order, axis=0).ravel()
            offsets = bounds * values[:1].nbytes
        else:
            data, offsets = utf8_bytes(values.take(order))
            offsets = offsets[bounds]
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    shard_ids = shards.take(order[starts]).astype(np.int32)
    return pa.record_batch(
        [shard_ids, *map(pack_column, columns.values())], ["shard", *columns]
    )


def unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the rows of a packed binary column into a single array of ``dtype``."""
    return utf8_bytes(column.combine_chunks().cast(pa.binary()))[0].view(dtype)
