"""Extract word trigrams as 64-bit hashes and partition them into shards for counting."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendframe.llm.arrays import (
    GOLDEN_RATIO_64,
    read_uint64_at,
    counts_to_offsets,
    find_sorted_indices,
    concat_ranges,
    splitmix64,
    utf8_bytes,
)
from lendframe.llm.parcels import assign_shards

# Two start tokens are prepended to each text. They are invalid UTF-8, so no word can equal them.
_START_PADDING = b" \xff \xff"
# Arrays built from this much text fit in the CPU cache.
SPLIT_BYTES = 1 << 20

# A batch of n-grams in columnar form: one array of word hashes for each of the n positions.
NGrams = Sequence[np.ndarray]


def compute_ngram_keys(ngrams: NGrams) -> np.ndarray:
    keys = ngrams[0]
    for words in ngrams[1:]:
        keys = keys * GOLDEN_RATIO_64
        keys += words
    return keys


@dataclass(frozen=True)
class Trigrams:
    """All token trigrams in a batch of texts, with the ``offsets`` at which each text starts.

    The last two trigrams in each text's range cross into the next text and are False in the
    ``real`` mask. ``runs`` alternates each trigram's last word with the whitespace following it.
    """

    grams: NGrams
    offsets: np.ndarray
    real: np.ndarray
    runs: pa.BinaryArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Trigrams":
        """Extract trigrams, splitting on spaces and the ASCII controls from tab to carriage return."""
        with_sentinel = pa.concat_arrays([texts.cast(pa.binary()), pa.array([b""])])
        data, text_starts = utf8_bytes(
            pc.binary_join_element_wise(_START_PADDING, with_sentinel, b"", b" ")
        )
        boundaries = np.flatnonzero(np.diff((data == 32) | (data - 9 < 5)))
        tokens = _hash_words(
            data[1:], boundaries[::2], boundaries[1::2] - boundaries[::2]
        )
        offsets = np.searchsorted(boundaries, text_starts[:-1]) // 2
        is_valid = np.ones(offsets[-1], bool)
        is_valid[offsets[1:] - 1] = is_valid[offsets[1:] - 2] = False
        buffers = [
            None,
            pa.py_buffer(boundaries[4:].astype(np.int32)),
            pa.py_buffer(data[1:]),
        ]
        runs = pa.Array.from_buffers(pa.binary(), len(boundaries) - 5, buffers)
        return cls([tokens[:-2], tokens[1:-1], tokens[2:]], offsets, is_valid, runs)

    def folds(self) -> np.ndarray:
        """Assign each text to fold 0 or 1 by MinHash, so near-duplicates usually share a fold."""
        keys = compute_ngram_keys(self.grams)
        keys[~self.real] = np.iinfo(np.uint64).max
        return np.minimum.reduceat(keys, self.offsets[:-1]) & 1


@dataclass(frozen=True)
class TrigramPartitioner:
    """Partitions trigrams into ``shards`` by middle word, the last word of all their contexts.

    Hot keys are salted to avoid skew. ``hot`` holds the sorted hot keys at three levels: middle
    words, (middle, last) bigrams and full trigrams. A hot middle word is spread over the number of
    shards given in ``spreads``, salted by the shortest of these keys that is not hot. A hot
    trigram is salted by the text it occurs in.
    """

    shards: int
    hot: Sequence[np.ndarray]
    spreads: np.ndarray

    def deal(self, ngrams: NGrams, text_ids: np.ndarray) -> np.ndarray:
        middle_words = ngrams[1]
        shard_ids = assign_shards(ngrams[1], self.shards)
        hot_rows, hot_word_indices = self.find(1, middle_words)
        salts = compute_ngram_keys(
            [middle_words.take(hot_rows), ngrams[2].take(hot_rows)]
        )
        hot_bigrams, _ = self.find(2, salts)
        salts[hot_bigrams] = compute_ngram_keys(
            [words.take(hot_rows[hot_bigrams]) for words in ngrams]
        )
        hot_trigrams = hot_bigrams[self.find(3, salts[hot_bigrams])[0]]
        salts[hot_trigrams] = text_ids.take(hot_rows[hot_trigrams])
        shard_ids[hot_rows] = (
            shard_ids.take(hot_rows)
            + assign_shards(salts, self.spreads.take(hot_word_indices))
        ) % self.shards
        return shard_ids.view(np.int64)

    def find(self, ngram_size: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hot ``keys`` and their positions in ``hot[ngram_size - 1]``."""
        hot_keys = self.hot[ngram_size - 1]
        prefilter = np.zeros(1 << 16, bool)
        prefilter[hot_keys.astype(np.uint16)] = True
        candidates = np.flatnonzero(
            prefilter.take(keys.astype(np.uint16)) if len(hot_keys) else ()
        )
        positions = find_sorted_indices(hot_keys, keys.take(candidates))
        return candidates[positions >= 0], positions[positions >= 0]


class WordEncoder:
    """Losslessly compresses trigrams for a shuffle, encoding common words as their low 16 bits."""

    def __init__(self, common_words: np.ndarray) -> None:
        self._words = np.ones(1 << 16, np.uint64)
        self._words[common_words.astype(np.uint16)] = common_words
        # Reserve code 0 for rare words: no hash whose low 16 bits are 0 can equal this entry.
        self._words[0] = 1

    def encode(self, ngrams: NGrams) -> dict[str, np.ndarray | pa.Array]:
        """Return each trigram's three ``codes`` and the full hashes of its ``rare`` words."""
        words = np.column_stack(ngrams)
        codes = words.astype(np.uint16)
        is_rare = self._words.take(codes) != words
        offsets = 8 * counts_to_offsets(sum(is_rare.view(np.uint8).T)).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(words.take(np.flatnonzero(is_rare))),
        ]
        rare_hashes = pa.Array.from_buffers(pa.binary(), len(words), buffers)
        return {"codes": codes * ~is_rare, "rare": rare_hashes}

    def decode(self, codes: np.ndarray, rare_hashes: np.ndarray) -> NGrams:
        words = self._words.take(codes)
        words.put(np.flatnonzero(codes == 0), rare_hashes)
        return [words[position::3].copy() for position in range(3)]


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in 8-byte chunks. Most words fit in one chunk, and those never collide."""
    hashes = read_uint64_at(data, starts, np.minimum(lengths, 8))
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) >> 3
    chunk_offsets = concat_ranges(np.ones_like(extra_chunks), extra_chunks) << 3
    tails = (
        np.repeat(starts[long_words], extra_chunks) + chunk_offsets,
        np.repeat(lengths[long_words], extra_chunks) - chunk_offsets,
    )
    chunk_values = (
        read_uint64_at(data, tails[0], np.minimum(tails[1], 8))
        + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_words] += np.add.reduceat(
        splitmix64(chunk_values), counts_to_offsets(extra_chunks)[:-1]
    )
    return splitmix64(hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64)
