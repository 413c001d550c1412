"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

The index is partitioned into shards of vectors. Within a shard, a segment is the posting list for
one (dimension, quantized impact) pair, and segments are stored by descending absolute impact. A
search accumulates segments in that order until the score bounds leave only a few top-k candidates,
then rescores those exactly. See Anh and Moffat, "Pruned query evaluation using pre-computed
impacts" (2006). The early termination rule used here is safe: it never drops a true top-k result.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from lendframe.llm.arrays import counts_to_offsets, owners, concat_ranges
from lendframe.operators.ordered import top_n_per_group
from lendframe.session import get_shuffle_partitions
from lendframe.sources.scratch import materialize

_INDEX_SCHEMA = (
    "shard int, ids array<long>, vectors array<array<long>>, step double, "
    "impacts array<int>, dimensions array<int>, sizes array<int>, postings array<int>"
)
_HITS_SCHEMA = "query_id long, query_key long, id long, score long"
_IMPACT_LEVELS = 32
# Early termination is checked after accumulating all impacts above each of these levels.
_PROOF_LEVELS = (16, 8, 4, 2, 1, 0)
_CANDIDATES_PER_RESULT = 16
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 1 << 14
# Widens the score bounds well beyond any floating-point error in the accumulators.
_ROUNDING_MARGIN = 1e-9


def build_impact_index(vectors: DataFrame, shard_rows: int = 4096) -> DataFrame:
    """Index integer vectors (``id``, ``vector``), one row per shard of about ``shard_rows`` vectors.

    Rows with a null id, vector or component are dropped, and extra columns are ignored. Shorter
    vectors are treated as zero-padded. Rows are not deduplicated.
    """
    valid_df = materialize(
        _filter_valid_vectors(vectors).withColumn("draw", monotonically_increasing_id())
    )
    n_shards = max(1, ceil(valid_df.count() / shard_rows))
    sharded_df = valid_df.select(
        pmod(F.hash("draw"), lit(n_shards)).alias("shard"), "id", "vector"
    )
    return materialize(
        sharded_df.groupBy("shard").applyInArrow(_build_shard_index, _INDEX_SCHEMA)
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = False,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``id`` and ``score``.

    Queries have the same schema as the indexed vectors and are joined to every shard in blocks of
    about ``block_rows``. Ties are broken by ascending id, and a query with fewer than ``k``
    candidates returns all of them. ``exclude_self`` excludes vectors with the same id as the query.
    Identical queries are deduplicated; different queries that share an id are ranked separately.
    A score that overflows 64 bits raises an error. An empty index or query set returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df = materialize(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("key", xxhash64("id", "vector"))
    )
    n_blocks = max(1, ceil(queries_df.count() / block_rows))
    max_shard = index.agg(F.max("shard")).first()[0] or 0
    query_blocks_df = queries_df.groupBy(
        pmod("key", lit(n_blocks)).cast("int").alias("block")
    ).agg(collect_list(struct("id", "key", "vector")).alias("queries"))
    join_inputs = (
        index.selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS block"),
        query_blocks_df.selectExpr("*", f"explode(sequence(0, {max_shard})) AS shard"),
    )
    join_keys = ["shard", "block"]
    n_partitions = get_shuffle_partitions(index.sparkSession)
    shard_side, query_side = (
        df.repartition(n_partitions, *join_keys) for df in join_inputs
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                shard = ImpactShard(row)
                query_block = row["queries"].values
                for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
                    yield shard.top_k(
                        query_block.slice(start, _QUERY_BATCH_SIZE), k, exclude_self
                    )

    hits_df = shard_side.join(query_side.hint("merge"), join_keys).mapInArrow(
        search_partition, _HITS_SCHEMA
    )
    top_k_df = top_n_per_group(
        hits_df, ["query_id", "query_key"], ["score DESC", "id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "id", "score")


class ImpactShard:
    """A searchable in-memory shard, loaded from one row of the index."""

    def __init__(self, row: pa.StructScalar) -> None:
        self._ids, self._impacts, self._dimensions, segment_sizes, self._postings = (
            row[name].values.to_numpy()
            for name in ("ids", "impacts", "dimensions", "sizes", "postings")
        )
        self._starts = counts_to_offsets(segment_sizes)
        self._step = row["step"].as_py()
        self._vectors = _to_matrix(row["vectors"].values)
        impacts = np.rint(self._vectors / self._step)
        margin = _ROUNDING_MARGIN * np.linalg.norm(self._vectors, axis=1)
        self._unread_norms = {}
        for level in _PROOF_LEVELS:
            accumulated = np.where(np.abs(impacts) > level, impacts * self._step, 0)
            self._unread_norms[level] = (
                np.linalg.norm(self._vectors - accumulated, axis=1) + margin
            )

    def top_k(
        self, queries: pa.StructArray, k: int, exclude_self: bool
    ) -> pa.RecordBatch:
        query_ids = queries.field("id").to_numpy()
        query_vectors = _to_matrix(queries.field("vector"), self._vectors.shape[1])
        is_excluded = (self._ids[:, None] == query_ids) & exclude_self
        vector_idx, query_idx = np.nonzero(
            self.possible_members(query_vectors, is_excluded, k)
        )
        scores = np.zeros(len(vector_idx), np.int64)
        for start in range(0, len(vector_idx), _PAIR_BATCH_SIZE):
            pairs = slice(start, start + _PAIR_BATCH_SIZE)
            scores[pairs] = _exact_inner_products(
                self._vectors[vector_idx[pairs]], query_vectors[query_idx[pairs]]
            )
        order = np.lexsort((self._ids[vector_idx], -scores, query_idx))
        counts = np.bincount(query_idx)
        top_idx = order[
            concat_ranges(counts_to_offsets(counts)[:-1], np.minimum(counts, k))
        ]
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_idx]],
                "query_key": queries.field("key").to_numpy()[query_idx[top_idx]],
                "id": self._ids[vector_idx[top_idx]],
                "score": scores[top_idx],
            }
        )

    def possible_members(
        self, query_vectors: np.ndarray, is_excluded: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a (vector, query) mask of the candidates that may be in each query's top ``k``.

        By Cauchy-Schwarz, a vector's unprocessed residual changes its score by at most the product
        of the residual norm and the query norm. A vector is pruned once its upper bound is below
        the k-th highest lower bound, and a query terminates early once few candidates remain.
        """
        candidate_mask = np.zeros(is_excluded.shape, bool)
        active_queries = np.arange(len(query_vectors))
        accumulators = np.where(is_excluded, -np.inf, 0.0)
        kth = max(0, len(self._ids) - k)
        start_segment = 0
        for level in _PROOF_LEVELS:
            scaled_weights = (
                np.ascontiguousarray(query_vectors[active_queries].T) * self._step
            )
            end_segment = np.count_nonzero(np.abs(self._impacts) > level)
            for segment in range(start_segment, end_segment):
                postings = self._postings[
                    self._starts[segment] : self._starts[segment + 1]
                ]
                accumulators[postings] += (
                    self._impacts[segment] * scaled_weights[self._dimensions[segment]]
                )
            start_segment = end_segment
            error_bounds = np.outer(
                self._unread_norms[level],
                np.linalg.norm(query_vectors[active_queries], axis=1),
            )
            is_candidate = (
                accumulators + error_bounds
                >= np.partition(accumulators - error_bounds, kth, axis=0)[kth]
            )
            is_done = (is_candidate.sum(axis=0) <= _CANDIDATES_PER_RESULT * k) | (
                level == 0
            )
            candidate_mask[:, active_queries[is_done]] = is_candidate[:, is_done]
            if is_done.all():
                break
            if is_done.any():
                active_queries = active_queries[~is_done]
                accumulators = accumulators.compress(~is_done, axis=1)
        return candidate_mask & ~is_excluded


def _build_shard_index(rows: pa.Table) -> pa.Table:
    vectors = rows["vector"].combine_chunks()
    components = _to_matrix(vectors).astype(np.float64)
    step = max(1.0, np.abs(components).max(initial=0) / _IMPACT_LEVELS)
    quantized = np.rint(components / step).astype(np.int32)
    vector_idx, dimensions = np.nonzero(quantized)
    impacts = quantized[vector_idx, dimensions]
    segment_keys = (
        -np.abs(impacts) * np.int64(quantized.shape[1]) + dimensions
    ) * 2 + (impacts < 0)
    order = np.argsort(segment_keys, kind="stable")
    _, segment_starts, segment_sizes = np.unique(
        segment_keys[order], return_index=True, return_counts=True
    )
    list_columns = {
        "impacts": impacts[order[segment_starts]],
        "dimensions": dimensions[order[segment_starts]],
        "sizes": segment_sizes,
        "postings": vector_idx[order],
    }
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "ids": _to_single_row_list(rows["id"].combine_chunks()),
            "vectors": _to_single_row_list(vectors),
            "step": [step],
            **{
                name: _to_single_row_list(pa.array(values, pa.int32()))
                for name, values in list_columns.items()
            },
        }
    )


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if np.abs(np.einsum("ij,ij->i", left, right, dtype=np.float64)).max() >= 2.0**63:
        raise OverflowError("an inner product does not fit 64 bits")
    return np.einsum("ij,ij->i", left, right)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(id) AS id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )
    return typed_df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _to_single_row_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the longest vector)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[owners(lengths), concat_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]
