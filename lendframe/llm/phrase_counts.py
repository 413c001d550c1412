"""Frequent phrase mining with dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is partitioned into shards, which are scanned round-robin, one per iteration (a *stop*
in the paper). Single words are counted from the first iteration. A longer phrase is counted from
the iteration after both its subphrases (the phrase without its first or last word) reach the
threshold, until every shard has been scanned once. A single scan therefore counts phrases of
several lengths, and every final count covers the whole corpus.

The candidate set is never materialized: whether an occurrence is a candidate is derived from when
its subphrases reached the threshold. Scans look this up in a broadcast index while it is small and
fall back to joins otherwise. Counters are stored in packed arrays, range-partitioned by a 64-bit
key, and the phrase text is only recorded once a counter reaches the threshold.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from lendframe.llm.arrays import UniqueHashes, find_sorted_indices
from lendframe.llm.parcels import pack_by_shard, assign_shards, unpack_column
from lendframe.llm.phrase_blocks import (
    NEVER,
    PHRASE_COUNTS_SCHEMA,
    count_phrases,
    encode_blocks,
)
from lendframe.operators.joins import lookup_join, summarize, union_all
from lendframe.session import releasing_shuffles
from lendframe.sources.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_partitioned,
    scratch_scope,
)

_WORDS_PER_RANGE = 2_000_000
# Terminators for the language and phrase in a counter's name. These bytes never occur in UTF-8.
_AFTER_LANGUAGE, _AFTER_PHRASE = b"\xfe", b"\xff"
_COUNTER_DTYPES = {"keys": np.uint64, "since": np.int16, "counts": np.int64}
_COUNTERS_SCHEMA = pa.schema(
    {"shard": pa.int32(), **dict.fromkeys(_COUNTER_DTYPES, pa.binary())}
)
_NAMED_COUNTERS_SCHEMA = _COUNTERS_SCHEMA.append(pa.field("names", pa.binary()))
_PHRASE_TYPE = pa.struct(
    {"key": pa.int64(), "lang": pa.string(), "phrase": pa.string()}
)
_UPDATED_COUNTERS_SCHEMA = _COUNTERS_SCHEMA.append(
    pa.field("newly_frequent", pa.list_(_PHRASE_TYPE))
)


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shards: int = 3,
    broadcast_phrases: int = 4_000_000,
) -> DataFrame:
    """Return the phrases that occur at least ``min_count`` times within a language.

    Output columns are ``lang``, ``phrase``, ``size``, ``count`` and ``n_words``, the total word
    count of the language. ASCII letters are lowercased. Punctuation (``.,;:!?``) and line breaks
    split a text into segments, which phrases never cross, and spaces and tabs split segments into
    words. Overlapping occurrences are all counted. ``broadcast_phrases`` caps the number of
    ten-byte entries in the broadcast index; neither it nor ``shards`` affects the result.

    A null language is treated as ``und``, null or empty texts are skipped, and long texts are never
    truncated. Duplicate rows are each counted, other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    if min(min_count, max_words, shards) < 1:
        raise ValueError("min_count, max_words and shards must be at least 1")
    with scratch_scope(docs.sparkSession) as keep, releasing_shuffles(
        docs.sparkSession
    ):
        blocks = materialize_partitioned(encode_blocks(docs, shards), "shard")
        ranges = (blocks.agg(F.sum("n_words")).first()[0] or 0) // _WORDS_PER_RANGE + 1
        index = pa.table(
            {"key": np.empty(0, np.int64), "reached": np.empty(0, np.int16)}
        )
        checkpoint, counters, frequent_dfs, n_extensible, last_iteration = (
            RollingCheckpoint(),
            [],
            [],
            0,
            shards - 1,
        )
        for iteration in count():
            shard = blocks.where(f"shard = {iteration % shards}")
            cycle = range(iteration - shards + 1, iteration + 1)
            if n_extensible <= broadcast_phrases:
                shard_counts = _scan_by_broadcast(
                    shard, cycle, max_words, ranges, index
                )
            else:
                shard_counts = _scan_by_joins(
                    shard, cycle, max_words, ranges, union_all(frequent_dfs)
                )
            updated_counters = checkpoint.replace(
                _advanced(union_all([shard_counts, *counters]), cycle, min_count)
            )
            counters = [updated_counters.drop("newly_frequent")]
            frequent_dfs.append(
                materialize(_extract_newly_frequent(updated_counters, iteration))
            )

            extensible_df = (
                frequent_dfs[-1]
                .where(f"size < {max_words}")
                .select(*index.column_names)
            )
            if n_new := extensible_df.count():
                n_extensible, last_iteration = n_extensible + n_new, iteration + shards
                if n_extensible <= broadcast_phrases:
                    index = pa.concat_tables([index, extensible_df.toArrow()])
            if iteration == last_iteration:
                break
        phrases = union_all(frequent_dfs).join(_unpack_final_counts(*counters), "key")
        phrases = lookup_join(
            phrases, summarize(blocks, ["lang"], n_words="sum(n_words)"), ["lang"]
        )
        return keep(phrases.select("lang", "phrase", "size", "count", "n_words"))


def _scan_by_broadcast(
    shard: DataFrame, cycle: range, max_words: int, ranges: int, index: pa.Table
) -> DataFrame:
    keys = index["key"].to_numpy().view(np.uint64)
    frequent_at = index["reached"].to_numpy()
    order = np.argsort(keys)
    sc = shard.sparkSession.sparkContext
    broadcast_index = sc.broadcast(
        (keys[order], np.append(frequent_at[order], np.int16(NEVER)))
    )

    def scan(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, frequent_at = broadcast_index.value
        counts = count_phrases(
            blocks,
            cycle,
            max_words,
            lambda query: frequent_at[find_sorted_indices(keys, query)],
        )
        return _pack_counters(counts, ranges)

    return shard.mapInArrow(scan, from_arrow_schema(_NAMED_COUNTERS_SCHEMA))


def _scan_by_joins(
    shard: DataFrame, cycle: range, max_words: int, ranges: int, frequent_df: DataFrame
) -> DataFrame:
    """Count all phrases in the shard, then join on subphrases to keep the active candidates."""

    def scan(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_phrases(
            blocks, range(1), max_words, lambda query: np.full(len(query), -1)
        )

    counts_df = shard.mapInArrow(scan, PHRASE_COUNTS_SCHEMA)
    phrases = summarize(
        counts_df, ["lang", "phrase", "size", "key"], count="sum(count)"
    )
    for name, count_expr in (("head", "size - 1"), ("tail", "1 - size")):
        lookup_df = frequent_df.selectExpr(
            "lang", "phrase AS part", f"reached AS {name}"
        )
        keyed_df = phrases.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {count_expr})")
        )
        phrases = lookup_join(keyed_df, lookup_df, ["lang", "part"]).where(
            f"size = 1 OR {name} IS NOT NULL"
        )
    candidates_df = phrases.selectExpr(
        "*", "smallint(coalesce(greatest(head, tail) + 1, 0)) AS since"
    )
    active_df = candidates_df.where(f"since >= {cycle.start}").select(
        *counts_df.columns
    )
    return active_df.mapInArrow(
        partial(_pack_counters, ranges=ranges),
        from_arrow_schema(_NAMED_COUNTERS_SCHEMA),
    )


def _pack_counters(
    found: Iterable[pa.RecordBatch], ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in found:
        keys, since, counts = (
            batch[name].to_numpy() for name in ("key", "since", "count")
        )
        lang, phrase = (batch[name].cast(pa.binary()) for name in ("lang", "phrase"))
        names = pc.binary_join_element_wise(
            lang, _AFTER_LANGUAGE, phrase, _AFTER_PHRASE, b""
        )
        shard_ids = assign_shards(keys.view(np.uint64), ranges)
        yield pack_by_shard(
            shard_ids, keys=keys, since=since, counts=counts, names=names
        )


def _advanced(counters: DataFrame, cycle: range, min_count: int) -> DataFrame:
    """Merge a scan's counts into the totals, pruning those that end a cycle below ``min_count``."""

    def merge_counts(table: pa.Table) -> pa.Table:
        # Sort the current scan's rows first, so each key it saw has a name on its first entry.
        table = table.take(pc.sort_indices(table["names"].is_null()))
        keys, since, counts = (
            unpack_column(table[name], dtype) for name, dtype in _COUNTER_DTYPES.items()
        )
        names = pc.list_flatten(pc.split_pattern(table["names"], _AFTER_PHRASE))
        names = names.filter(pc.not_equal(names, b""))
        phrases = UniqueHashes(keys)
        totals = np.bincount(phrases.ranks, counts).astype(np.int64)
        previous_totals = np.bincount(
            phrases.ranks[len(names) :], counts[len(names) :], len(totals)
        )

        new_idx = np.flatnonzero((previous_totals < min_count) & (totals >= min_count))
        key_name_pairs = zip(
            phrases.keys[new_idx].view(np.int64),
            names.take(phrases.first[new_idx]).to_pylist(),
        )
        newly_frequent = [
            (key, *name.split(_AFTER_LANGUAGE)) for key, name in key_name_pairs
        ]
        since = since.take(phrases.first)
        keep_mask = (totals >= min_count) | (since > cycle.start)
        packed = [
            values[keep_mask].tobytes() for values in (phrases.keys, since, totals)
        ]
        return pa.table(
            [[value] for value in (table["shard"][0], *packed, newly_frequent)],
            _UPDATED_COUNTERS_SCHEMA,
        )

    return counters.groupBy("shard").applyInArrow(
        merge_counts, from_arrow_schema(_UPDATED_COUNTERS_SCHEMA)
    )


def _extract_newly_frequent(updated_counters: DataFrame, iteration: int) -> DataFrame:
    phrases = updated_counters.selectExpr("inline(newly_frequent)")
    return phrases.selectExpr(
        "*", "size(split(phrase, ' ')) AS size", f"{iteration}S AS reached"
    )


def _unpack_final_counts(counters: DataFrame) -> DataFrame:
    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            columns = [
                unpack_column(table[name], np.int64) for name in ("keys", "counts")
            ]
            yield pa.record_batch(columns, ["key", "count"])

    return counters.mapInArrow(unpack, "key long, count long")
