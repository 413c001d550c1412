"""Word-level classifier features: hashed words, character n-grams and label statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendframe.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    read_uint64_at,
    hash_strings,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
    utf8_bytes,
)

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’¡¿…"
_GRAM_BYTES, _PREFIX_BYTES = 5, range(4, 13)
_MIN_DOCUMENTS, _FOLDS = 2, 10
# Cap on one document's contribution to a feature's count, however many of its words have it.
_MAX_VOTES = 4
# Purity of moderately and strongly predictive features, from 0 (base rate) to 1 (all positive).
_PURITY_THRESHOLDS = (0.75, 0.95)


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words, stripping leading and trailing punctuation."""
    words = Words.of(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.spellings), _PUNCTUATION
    ).dictionary_encode()
    return Words(
        normalized.dictionary, normalized.indices.to_numpy()[words.ids], words.counts
    )


@dataclass(frozen=True)
class Features:
    """Ragged array of feature ``keys`` per word: the whole word, then its prefixes and n-grams."""

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, spellings: pa.Array) -> "Features":
        data, byte_offsets = utf8_bytes(
            pc.binary_join_element_wise("<", spellings, ">", "")
        )
        data, starts, lengths = (
            np.pad(data, (0, 8)),
            byte_offsets[:-1],
            np.diff(byte_offsets),
        )
        prefix_counts = np.clip(lengths - _PREFIX_BYTES[0], 1, len(_PREFIX_BYTES))
        ngram_counts = np.maximum(lengths - _GRAM_BYTES, 0)
        offsets = counts_to_offsets(1 + prefix_counts + ngram_counts)
        keys = np.empty(offsets[-1], np.uint64)
        word_offsets = offsets[:-1]
        keys[word_offsets] = hash_strings(spellings)
        prefix_starts = np.repeat(starts, prefix_counts)
        prefix_sizes = concat_ranges(
            np.minimum(lengths, _PREFIX_BYTES[0]), prefix_counts
        )
        head, tail = (
            read_uint64_at(data, prefix_starts + i, np.clip(prefix_sizes - i, 0, 8))
            for i in (0, 8)
        )
        keys[concat_ranges(word_offsets + 1, prefix_counts)] = (
            head + GOLDEN_RATIO_64 * tail
        )
        ngrams = read_uint64_at(
            data, concat_ranges(starts + 1, ngram_counts), _GRAM_BYTES
        )
        keys[concat_ranges(word_offsets + 1 + prefix_counts, ngram_counts)] = ngrams
        return cls(splitmix64(keys), offsets)

    def rows_in(self, vocabulary: np.ndarray) -> "Features":
        """Map each key to its index in ``vocabulary``, and unknown keys to ``len(vocabulary)``."""
        indices = pc.index_in(pa.array(self.keys), pa.array(vocabulary))
        return Features(indices.fill_null(len(vocabulary)).to_numpy(), self.offsets)

    def take(self, words: np.ndarray) -> "Features":
        counts = self.offsets[words + 1] - self.offsets[words]
        return Features(
            self.keys[concat_ranges(self.offsets[words], counts)],
            counts_to_offsets(counts),
        )

    @property
    def gram_counts(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def strongest(self, table: np.ndarray) -> np.ndarray:
        """Concatenate each word's column of ``table`` with its max-pooled n-gram columns."""
        return np.vstack(self._own_and_grams(table, np.maximum)).T

    def averaged(self, table: np.ndarray) -> np.ndarray:
        """Concatenate each word's column of ``table`` with its mean-pooled n-gram columns."""
        word_values, ngram_sums = self._own_and_grams(table, np.add)
        return np.vstack(
            [word_values, ngram_sums / self.gram_counts], dtype=table.dtype
        ).T

    def _own_and_grams(self, table: np.ndarray, reducer: np.ufunc) -> list[np.ndarray]:
        word_offsets = self.offsets[:-1]
        ngram_keys = np.delete(self.keys, word_offsets).astype(np.intp)
        ngram_offsets = word_offsets - np.arange(len(word_offsets))
        pooled = [reducer.reduceat(row[ngram_keys], ngram_offsets) for row in table]
        return [table[:, self.keys[word_offsets]], np.stack(pooled)]


class LabelEvidence:
    """Target encoding that scores each feature's association with the positive label.

    Every text must contain at least one word. ``keys`` holds the features that meet the minimum
    document frequency. ``table`` has one column per key, plus a final out-of-vocabulary column.
    """

    def __init__(self, words: Words, features: Features, labels: np.ndarray) -> None:
        encoded = pa.array(features.keys).dictionary_encode()
        self._words = words
        self._labels = labels
        self._size = len(encoded.dictionary)
        self._features = Features(encoded.indices.to_numpy(), features.offsets)
        texts = np.split(words.ids, counts_to_offsets(words.counts)[1:-1])
        self._ballots = list(map(self._ballot, texts))
        self._votes, self._voters = self._tally(np.arange(len(labels)))
        self._share = float(self._votes[1].sum() / self._votes.sum())
        is_frequent = self._voters >= _MIN_DOCUMENTS
        self.keys = encoded.dictionary.to_numpy()[is_frequent]
        self.table = self._weighed(
            np.pad(self._votes[:, is_frequent], ((0, 0), (0, 1)))
        )

    def out_of_fold(self, rng: np.random.Generator) -> np.ndarray:
        """Return the out-of-fold scores for every word of every text, in order.

        Folds are resampled on each call. With fixed or leave-one-out folds, the counts missing
        from the scores would leak a text's label.
        """
        scores = np.empty((len(self._words.ids), 2 * len(self.table)), np.float16)
        folds = (
            np.argsort(np.argsort(self._labels + rng.random(len(self._labels))))
            % _FOLDS
        )
        for fold in np.unique(folds):
            counts, doc_freq = self._tally(np.flatnonzero(folds == fold))
            table = self._weighed(
                (self._votes - counts) * (self._voters - doc_freq >= _MIN_DOCUMENTS)
            )
            fold_mask = np.repeat(folds == fold, self._words.counts)
            scores[fold_mask] = self._features.take(
                self._words.ids[fold_mask]
            ).strongest(table)
        return scores

    def _ballot(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features of one text and their capped counts."""
        feature_ids, counts = np.unique(
            self._features.take(np.unique(word_ids)).keys, return_counts=True
        )
        return feature_ids, np.minimum(counts, _MAX_VOTES).astype(np.uint8)

    def _tally(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's per-label counts and document frequency in the given texts."""
        label_counts = np.zeros((2, self._size), np.float32)
        doc_freq = np.zeros(self._size, np.int32)
        for text_id in texts:
            feature_ids, counts = self._ballots[text_id]
            label_counts[self._labels[text_id], feature_ids] += counts
            doc_freq[feature_ids] += 1
        return label_counts, doc_freq

    def _weighed(self, label_counts: np.ndarray) -> np.ndarray:
        """Score features by smoothed log odds and each purity's likelihood ratio against chance."""
        (negative, positive), base_rate = label_counts, self._share
        scores = [
            np.log((positive / base_rate + 4) / (negative / (1 - base_rate) + 4)) / 4
        ]
        for purity in _PURITY_THRESHOLDS:
            purity = base_rate + purity * (1 - base_rate)
            log_ratio = positive * np.log(purity / base_rate) + negative * np.log(
                (1 - purity) / (1 - base_rate)
            )
            scores.append(3 * np.tanh(log_ratio.clip(0) / 16))
        return np.stack(scores, dtype=np.float32)
