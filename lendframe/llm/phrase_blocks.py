"""Tokenize texts once into blocks of word ids for repeated scans, and count phrases per block."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from lendframe.llm.arrays import (
    GOLDEN_RATIO_64,
    UniqueHashes,
    hash_strings,
    splitmix64,
    utf8_bytes,
)
from lendframe.llm.tasks import iter_slices, text_or_empty

UNKNOWN_LANGUAGE = "und"
# Sentinel iteration for a phrase that has not reached the frequency threshold.
NEVER = np.iinfo(np.int16).max
PHRASE_COUNTS_SCHEMA = (
    "lang string, phrase string, size int, key long, since short, count long"
)

_IN_WORD, _SPACE, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _SPACE if byte in b" \t" else _BREAK if byte in b".,;:!?\n\v\f\r" else _IN_WORD
    for byte in range(256)
)
# Sentinel word id that marks a segment boundary within a block.
_SEPARATOR_ID = -1

# Maps phrase keys to the iteration in which each phrase reached the frequency threshold.
FrequentSinceLookup = Callable[[np.ndarray], np.ndarray]


def encode_blocks(docs: DataFrame, shards: int) -> DataFrame:
    """Dictionary-encode texts into block rows, each covering one ``shard`` and ``lang``."""

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(
                batch.append_column("row", pa.array(np.arange(len(batch))))
            )
            groups = table.group_by(["shard", "lang"], use_threads=False)
            for shard, lang, row_indices in zip(
                *groups.aggregate([("row", "list")]).columns
            ):
                texts = batch["text"].take(row_indices.values).cast(pa.string())
                for chunk in iter_slices(texts):
                    yield pa.record_batch(
                        {
                            "lang": [lang],
                            **_encode_block(texts[chunk]),
                            "shard": [shard],
                        }
                    )

    sharded_df = docs.select(
        pmod(xxhash64(text_or_empty("text")), lit(shards)).alias("shard"),
        coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
        text_or_empty("text").alias("text"),
    )
    schema = "lang string, n_words long, vocabulary string, ids binary, shard long"
    return sharded_df.mapInArrow(encode_partition, schema).filter("n_words > 0")


def count_phrases(
    blocks: Iterable[pa.RecordBatch],
    cycle: range,
    max_words: int,
    frequent_since: FrequentSinceLookup,
) -> Iterator[pa.RecordBatch]:
    """Count the candidate phrases in each block whose first iteration falls within ``cycle``.

    Output batches follow ``PHRASE_COUNTS_SCHEMA``.
    """
    for batch in blocks:
        for i in range(len(batch)):
            block = batch.slice(i, 1)
            vocabulary = pc.split_pattern(block["vocabulary"], " ").flatten()
            if candidates := list(
                _iter_candidate_phrases(
                    block, vocabulary, cycle, max_words, frequent_since
                )
            ):
                yield pa.concat_batches(
                    [
                        _build_phrase_batch(block, vocabulary, *group)
                        for group in candidates
                    ]
                )


def _iter_candidate_phrases(
    block: pa.RecordBatch,
    vocabulary: pa.Array,
    cycle: range,
    max_words: int,
    frequent_since: FrequentSinceLookup,
) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the word ids, keys, first iterations and counts of the candidates of each length.

    Phrases are extended one word at a time, only at the ``starts`` where both subphrases are
    frequent (Apriori pruning).
    """
    ids = np.frombuffer(block["ids"][0].as_buffer(), np.int32)
    hashes = hash_strings(vocabulary)
    starts, keys = np.flatnonzero(ids != _SEPARATOR_ID), _extend_phrase_keys(
        hash_strings(block["lang"]), hashes
    )
    phrase_ids = ids.take(starts)
    if 0 in cycle:
        yield [np.arange(len(keys))], keys, np.zeros(len(keys), np.int16), np.bincount(
            phrase_ids
        )
    for size in range(2, max_words + 1):
        frequent_at = frequent_since(keys).astype(np.int16).take(phrase_ids)
        both_frequent_at = np.maximum(frequent_at[:-1], frequent_at[1:])
        extensible = np.flatnonzero(
            (both_frequent_at != NEVER) & (np.diff(starts) == 1)
        )
        starts, prefix_ids = starts.take(extensible), phrase_ids.take(extensible)
        last_words = ids.take(starts + (size - 1))
        phrases = UniqueHashes(
            (prefix_ids.astype(np.uint64) << 32 | last_words.view(np.uint32))
            * GOLDEN_RATIO_64
        )
        phrase_ids, first_idx = phrases.ranks, phrases.first
        keys = _extend_phrase_keys(
            keys.take(prefix_ids.take(first_idx)),
            hashes.take(last_words.take(first_idx)),
        )

        since = both_frequent_at.take(extensible.take(first_idx)) + 1
        if len(active := np.flatnonzero(since >= cycle.start)):
            word_ids = [
                ids.take(starts.take(first_idx.take(active)) + offset)
                for offset in range(size)
            ]
            yield word_ids, keys.take(active), since.take(active), phrases.counts.take(
                active
            )


def _extend_phrase_keys(keys: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return splitmix64(keys * GOLDEN_RATIO_64 + word_hashes)


def _build_phrase_batch(
    block: pa.RecordBatch,
    vocabulary: pa.Array,
    word_ids: list[np.ndarray],
    keys: np.ndarray,
    since: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": pa.repeat(block["lang"][0], len(keys)),
            "phrase": pc.binary_join_element_wise(*map(vocabulary.take, word_ids), " "),
            "size": np.full(len(keys), len(word_ids), np.int32),
            "key": keys.view(np.int64),
            "since": since,
            "count": counts,
        }
    )


def _encode_block(texts: pa.Array) -> dict[str, pa.Array]:
    data, _ = utf8_bytes(
        pc.binary_join_element_wise("\n", pc.ascii_lower(texts), "\n", "")
    )
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(np.diff(byte_classes == _IN_WORD)).astype(np.int32) + 1
    # These offsets delimit alternating runs of words and the delimiters that follow them.
    offsets = pa.py_buffer(np.append(boundaries, np.int32(len(data))))
    runs = pa.StringArray.from_buffers(len(boundaries), offsets, pa.py_buffer(data))
    words = runs.take(np.arange(0, len(boundaries), 2)).dictionary_encode()
    segment_starts = np.searchsorted(
        boundaries[::2], np.flatnonzero(byte_classes == _BREAK)
    )
    vocabulary = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary)
    return {
        "n_words": pa.array([len(words)]),
        "vocabulary": pc.binary_join(vocabulary, " "),
        "ids": pa.array(
            [
                np.insert(
                    words.indices.to_numpy(), segment_starts, _SEPARATOR_ID
                ).tobytes()
            ]
        ),
    }
