"""Near-duplicate detection using sketches, LSH banding and verification on full shingle sets.

Identical sets are deduplicated first, so a group of exact duplicates costs as much as one document.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct, xxhash64

from lendframe.llm.arrays import to_struct_array
from lendframe.llm.similarity_forest import (
    SOURCE_KEY_COLUMNS,
    find_similarity_components,
)
from lendframe.llm.sketches import ShingleSets, rows_per_band
from lendframe.llm.tasks import map_texts, text_or_empty
from lendframe.operators.bloom import bloom_exclude_rows, bloom_filter_rows
from lendframe.operators.joins import (
    lookup_join,
    summarize,
    union_all,
    with_group_aggregates,
)
from lendframe.session import releasing_shuffles
from lendframe.sources.scratch import materialize, scratch_scope

_SKETCH_TYPE = pa.struct(
    {"n_shingles": "int64", "digest": "binary", "buckets": pa.list_(pa.int64())}
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their word shingles, after ASCII lowercasing,
    is at least ``similarity``. ``component_id`` is the smallest ID in the connected component. There
    are no false positives, and banding misses a pair exactly at the threshold with a probability of
    at most about ``miss_rate``. Texts are never truncated.

    Null texts and texts without words are never linked, and a text with too few words forms a
    single shingle. Duplicate rows get the same result, and different texts that share an ID are
    evaluated separately. A row with a null ID has no component and is kept. Other columns are
    ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and similarity above 0 and at most 1"
        )
    spark = docs.sparkSession
    docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text")
    )
    docs = docs.withColumn("text_hash", xxhash64("text"))
    with scratch_scope(spark) as persist_result, releasing_shuffles(spark):
        sketches = materialize(
            _compute_sketches(docs, shingle_words, rows_per_band(similarity, miss_rate))
        )
        shingle_sets = materialize(_deduplicate_shingle_sets(sketches))
        labels = find_similarity_components(
            docs, shingle_sets, shingle_words, Fraction(str(similarity))
        )

        representatives = shingle_sets.selectExpr("digest", "node", "doc_id AS first")
        components = with_group_aggregates(
            labels.join(representatives, "node"), ["component"], least="min(first)"
        )
        digest_lookup = representatives.join(
            components.select("node", "least"), "node", "left"
        )
        labelled = lookup_join(
            sketches.select("doc_id", "n_shingles", "digest"), digest_lookup, ["digest"]
        )
        component_expr = "IF(doc_id IS NULL, NULL, coalesce(least, first, doc_id))"
        output_exprs = (
            f"{component_expr} AS component_id",
            f"doc_id <=> {component_expr} AS kept",
        )
        return persist_result(
            labelled.selectExpr("doc_id", "n_shingles", *output_exprs)
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`find_near_duplicate_groups`.

    An ID is dropped if any of its rows is not marked ``kept``. Otherwise the row whose text sorts
    first is retained, with ties broken by the row's JSON representation. Rows with a null ID are
    always retained. A Bloom filter lets nearly all rows without duplicates bypass the shuffle.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, similarity).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = summarize(groups, ["doc_id"], n="count(*)", kept="bool_and(kept)")
    duplicate_ids = materialize(id_stats.filter("n > 1 OR NOT kept"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    candidates = bloom_filter_rows(rows, duplicate_ids, ["doc_id"])
    retained_dfs = [
        bloom_exclude_rows(rows, duplicate_ids, ["doc_id"]),
        lookup_join(candidates, duplicate_ids, ["doc_id"], "left_anti"),
    ]
    if not (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        first_row_expr = "min_by(row, struct(row.text IS NULL, row.text, to_json(row)))"
        retained_dfs += [
            summarize(
                lookup_join(candidates, repeated_ids, ["doc_id"], "semi"),
                ["doc_id"],
                row=first_row_expr,
            )
        ]
    return union_all(retained_dfs).select("row.*")


def _compute_sketches(docs: DataFrame, shingle_words: int, band_rows: int) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, shingle_words)
        bands = shingle_sets.bands(band_rows)
        offsets = np.arange(len(texts) + 1) * bands.shape[1]
        buckets = pa.ListArray.from_arrays(offsets, bands.ravel())
        return to_struct_array(
            n_shingles=shingle_sets.sizes,
            digest=shingle_sets.digests(),
            buckets=buckets,
        )

    sketches = docs.select(
        *SOURCE_KEY_COLUMNS,
        map_texts("text", _SKETCH_TYPE, sketch_batch).alias("sketch"),
    )
    return sketches.select(*SOURCE_KEY_COLUMNS, "sketch.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` ID to each distinct shingle set, represented by its lowest ``doc_id``."""
    distinct_sets = summarize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"),
        ["digest"],
        first="min(struct(doc_id, text_hash, n_shingles AS size, buckets))",
    )
    return distinct_sets.select(
        monotonically_increasing_id().alias("node"), "digest", "first.*"
    )
