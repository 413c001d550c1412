"""Find the connected components of a text similarity graph using a verified spanning forest.

Only texts that share an LSH bucket are candidates. They are processed in three steps.

1. A shingle unique to one candidate cannot be in any intersection. Counting unique shingles
   prunes, in linear time, the texts that only share a passage or a template.
2. Each text is verified against the most central text in its buckets, which connects a group of
   near-duplicates of any size.
3. As in Boruvka's algorithm, each component then verifies one edge to each of a few neighboring
   components and merges with those that match. Components with more candidate neighbors continue
   to the next round.

Every pair that shares a bucket is therefore verified, provably dissimilar, or already connected.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from lendframe.llm.arrays import UniqueHashes, to_struct_array
from lendframe.llm.bucket_tiles import tile_multi_component_buckets, likeliest_links
from lendframe.llm.parcels import pack_by_shard, assign_shards, unpack_column
from lendframe.llm.sketches import ShingleSets, shingle_set
from lendframe.llm.tasks import map_texts, iter_slices, with_struct_fields
from lendframe.operators.bloom import bloom_filter_rows
from lendframe.operators.graphs import connected_components
from lendframe.operators.joins import (
    lookup_join,
    semi_join,
    summarize,
    with_group_aggregates,
)
from lendframe.operators.ordered import top_n_per_group
from lendframe.sources.scratch import materialize

# Join key from a shingle set back to its source row.
SOURCE_KEY_COLUMNS = ["doc_id", "text_hash"]

_MEMBER_COLUMNS = ("bucket", "band", "node", "size", "reach")
_PROFILE_TYPE = pa.struct({"parity": pa.binary(), "hashes": pa.binary()})
_FIRST_TRIES, _TRIES_GROWTH = 4, 2
_SHINGLES_PER_SHARD = 1_000_000
# Sentinel owner ID for a shingle that occurs in more than one node.
_MULTIPLE_OWNERS = -1


def find_similarity_components(
    docs: DataFrame, shingle_sets: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge.

    ``shingle_sets`` holds each node's ``size`` and ``buckets``, plus the ``SOURCE_KEY_COLUMNS``
    that identify its text in ``docs``.
    """
    members = shingle_sets.selectExpr("node", "posexplode(buckets) AS (band, bucket)")
    shared_buckets = summarize(members, ["bucket"], n="count(*)").filter("n > 1")
    candidates = materialize(lookup_join(members, shared_buckets, ["bucket"], "inner"))
    nodes = materialize(
        shingle_sets.join(summarize(candidates, ["node"], centrality="sum(n)"), "node")
    )
    texts = summarize(
        bloom_filter_rows(docs, nodes, ["doc_id"]),
        SOURCE_KEY_COLUMNS,
        text="any_value(text)",
    )
    texts = materialize(
        texts.join(nodes, SOURCE_KEY_COLUMNS).select("node", "buckets", "text")
    )
    candidates = materialize(
        _filter_candidate_members(
            candidates, _with_max_match_size(nodes, texts, shingle_words, threshold)
        )
    )

    verify = partial(
        _verified, texts=texts, shingle_words=shingle_words, threshold=threshold
    )
    pivot_pairs = (
        summarize(candidates, ["node"], b="max(pivot).node")
        .filter("node <> b")
        .toDF("a", "b")
    )
    labels = connected_components(verify(pivot_pairs).filter("similar"))
    max_partners = _FIRST_TRIES
    rejected_pairs = pivot_pairs.limit(0)
    while True:
        members = _join_component_labels(
            candidates.select(*_MEMBER_COLUMNS), labels, "node", "component"
        )
        candidates = materialize(tile_multi_component_buckets(members))
        if candidates.isEmpty():
            return labels
        profiled = _with_node_profiles(candidates, texts, rejected_pairs, shingle_words)
        # Fetch one extra edge to detect whether a component has more partners left to verify.
        edges = materialize(
            likeliest_links(profiled, float(threshold), max_partners + 1)
        )
        if edges.isEmpty():
            return labels
        partners = edges.dropDuplicates(["component", "partner"])
        top_edges = materialize(
            top_n_per_group(partners, ["component"], ["partner"], max_partners + 1)
        )
        checked_pairs = verify(top_edges.filter(f"place <= {max_partners}"))
        labels = _merge_components(labels, checked_pairs.filter("similar"))
        rejected_pairs = rejected_pairs.union(
            checked_pairs.filter("NOT similar").drop("similar")
        )
        unmatched_edges = top_edges.join(
            checked_pairs.filter("similar"), ["a", "b"], "left_anti"
        )
        if unmatched_edges.isEmpty():
            return labels
        candidates = _filter_pending_components(
            candidates, lookup_join(edges, unmatched_edges, ["component"], "left_semi")
        )
        max_partners *= _TRIES_GROWTH


def _with_max_match_size(
    nodes: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Add ``reach``, the largest set size each node could match given its non-unique shingles."""
    num_shards = (nodes.agg(F.sum("size")).first()[0] or 0) // _SHINGLES_PER_SHARD + 1

    def shard_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                shingle_sets = ShingleSets.of(
                    batch["text"][rows].cast(pa.string()), shingle_words
                )
                owners = np.repeat(batch["node"][rows].to_numpy(), shingle_sets.sizes)
                hashes, owners = _find_unique_owners(shingle_sets.hashes, owners)
                yield pack_by_shard(
                    assign_shards(hashes, num_shards), hashes=hashes, owners=owners
                )

    def count_unique_shingles(shard: pa.Table) -> pa.Table:
        hashes = unpack_column(shard["hashes"], np.uint64)
        owners = unpack_column(shard["owners"], np.int64)
        return pa.table(
            [*np.unique_counts(_find_unique_owners(hashes, owners)[1])], ["node", "own"]
        )

    sharded = texts.mapInArrow(
        shard_shingles, "shard int, hashes binary, owners binary"
    )
    shard_counts = sharded.groupBy("shard").applyInArrow(
        count_unique_shingles, "node long, own long"
    )
    node_counts = nodes.join(
        summarize(shard_counts, ["node"], own="sum(own)"), "node", "left"
    )
    max_combined_size = (
        f"floor((size - coalesce(own, 0)) * {float(1 + 1 / threshold)}D + 0.5)"
    )
    max_match_size = f"{max_combined_size} - size AS reach"
    return materialize(
        node_counts.selectExpr("node", "size", "centrality", max_match_size)
    )


def _find_unique_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct = UniqueHashes(hashes)
    return distinct.keys, np.where(
        distinct.counts == 1, owners[distinct.first], _MULTIPLE_OWNERS
    )


def _filter_candidate_members(candidates: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the members that could have a match in their bucket, and add the bucket's ``pivot``.

    The smaller of two similar sets always has ``reach >= size``, so only such sets can be pivots.
    """
    with_bounds = with_group_aggregates(
        lookup_join(candidates, nodes, ["node"]),
        ["bucket"],
        least_size="min(size)",
        most_reach="max(reach)",
        pivot="max(struct(centrality, node)) FILTER (WHERE reach >= size)",
    )
    eligible = with_bounds.filter(
        "pivot IS NOT NULL AND reach >= least_size AND size <= most_reach"
    )
    return eligible.select(*_MEMBER_COLUMNS, "pivot")


def _verified(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Flag each ``a``, ``b`` pair as ``similar`` by the Jaccard similarity of unhashed shingles."""

    def is_similar(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        get_shingles = lru_cache(4)(
            partial(shingle_set, words_per_shingle=shingle_words)
        )
        results = []
        for pair in zip(texts_a, texts_b):
            set_a, set_b = (get_shingles(text.as_py()) for text in pair)
            overlap = len(set_a & set_b)
            results.append(overlap >= threshold * (len(set_a) + len(set_b) - overlap))
        return pa.array(results, pa.bool_())

    pairs = pairs.select("a", "b")
    for side in ("a", "b"):
        side_texts = texts.selectExpr(f"node AS {side}", f"binary(text) AS text_{side}")
        pairs = lookup_join(pairs, side_texts, [side], "inner")
    similar_col = arrow_udf(is_similar, "boolean")("text_a", "text_b").alias("similar")
    # Sort by b so that consecutive pairs reuse its cached shingle set.
    return materialize(pairs.sortWithinPartitions("b").select("a", "b", similar_col))


def _with_node_profiles(
    candidates: DataFrame,
    texts: DataFrame,
    rejected_pairs: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Add the node attributes needed for comparisons within a tile, computed once per node."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, shingle_words)
        return to_struct_array(
            parity=shingle_sets.parities(), hashes=shingle_sets.short_hashes()
        )

    profiles = with_struct_fields(
        semi_join(texts, candidates, ["node"]),
        map_texts("text", _PROFILE_TYPE, compute_profiles),
    )
    rejected_by_node = summarize(
        rejected_pairs, ["a"], unlike="collect_list(b)"
    ).withColumnRenamed("a", "node")
    members = lookup_join(
        candidates,
        profiles.drop("text").join(rejected_by_node, "node", "left"),
        ["node"],
    )
    return members.selectExpr("*", "slice(buckets, 1, band) AS earlier")


def _filter_pending_components(candidates: DataFrame, pending: DataFrame) -> DataFrame:
    """For each bucket with ``pending`` edges, keep their components and the largest component."""
    largest_members = lookup_join(
        candidates.filter("component = largest"), pending, ["bucket"], "left_semi"
    )
    return materialize(
        lookup_join(candidates, pending, ["bucket", "component"], "left_semi").union(
            largest_members
        )
    )


def _join_component_labels(
    rows: DataFrame, labels: DataFrame, node: str, output: str
) -> DataFrame:
    labelled = lookup_join(
        rows, labels.selectExpr(f"node AS {node}", "component AS label"), [node]
    )
    return labelled.withColumn(output, coalesce("label", node)).drop("label")


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Update the labels with new edges, working on the much smaller graph of components."""
    if edges.isEmpty():
        return labels
    merged = connected_components(
        _join_component_labels(
            _join_component_labels(edges, labels, "a", "a"), labels, "b", "b"
        )
    )
    relabelled = _join_component_labels(labels, merged, "component", "component")
    return materialize(relabelled.unionByName(merged.join(labels, "node", "left_anti")))
