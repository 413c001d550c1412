"""One shard of a modified Kneser-Ney model (Chen and Goodman, 1998), stored as sorted hash arrays.

Every count has two columns, one per fold. Trigrams use raw counts, and lower orders use
continuation counts (the number of distinct preceding words). Most n-grams and contexts occur in a
single shard. The rest are *shared*: each shard emits partial counts and later receives the totals.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lendframe.llm.arrays import UniqueHashes
from lendframe.llm.trigrams import TrigramPartitioner, NGrams, compute_ngram_keys

# Entry kind for contexts. N-gram entries use their order as their kind.
CONTEXT = 0
COUNT_TYPE = np.float32
# The probability of the single unknown token is split across this many out-of-vocabulary words.
UNKNOWN_SPELLINGS = 1000

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Each order's counts of counts are encoded as two context rows with the lowest keys.
_COUNT_OF_COUNTS_ROWS = 2


class PartialCounts(NamedTuple):
    """Partial counts to sum across shards. A context is encoded as a unigram holding its key."""

    kind: int
    grams: NGrams
    values: np.ndarray


@dataclass(frozen=True)
class GramTable:
    """Distinct ``grams`` sorted by their ``keys``, with their ``counts``.

    ``places`` is the inverse index, mapping each input n-gram to its row in the table.
    """

    keys: np.ndarray
    grams: NGrams
    counts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, grams: NGrams, values: np.ndarray) -> "GramTable":
        unique = UniqueHashes(compute_ngram_keys(grams))
        counts = np.empty((len(unique.keys), values.shape[1]), COUNT_TYPE)
        for column, weights in enumerate(values.T):
            counts[:, column] = np.bincount(unique.ranks, weights)
        unique_grams = [words.take(unique.first) for words in grams]
        return cls(unique.keys, unique_grams, counts, unique.ranks)

    def consequences(self) -> Iterator[PartialCounts]:
        """Yield the context statistics and continuation counts derived from complete counts."""
        size = len(self.grams)
        yield PartialCounts(
            CONTEXT, [_count_of_counts_keys(size)], _count_of_counts(self.counts)
        )
        if size > 1:
            row_indices = np.arange(len(self.keys))
            yield PartialCounts(
                CONTEXT,
                [compute_ngram_keys(self.grams[:-1])],
                _compute_context_stats(row_indices, self.counts),
            )
            yield PartialCounts(size - 1, self.grams[1:], self.counts > 0)


class ModelShard:
    """N-gram counts of all orders for the trigrams assigned to one shard."""

    def __init__(
        self, grams: NGrams, folds: np.ndarray, partitioner: TrigramPartitioner
    ) -> None:
        self._folds, self._dealer = folds, partitioner
        self._tables: dict[int, GramTable] = {}
        self._shared: dict[int, np.ndarray | slice] = {1: slice(None)}
        in_fold = np.column_stack([folds == 0, folds == 1])
        for size in (3, 2, 1):
            table = self._tables[size] = GramTable.of(grams, in_fold)
            if size > 1:
                self._shared[size], _ = partitioner.find(size, table.keys)
                grams = table.grams[1:]
                in_fold = self._complete(size) > 0

    def shared_entries(self) -> Iterator[PartialCounts]:
        """Yield this shard's partial counts for shared entries, sorted by key within each kind."""
        keys, stats = [], []
        for size, table in self._tables.items():
            shared, counts = self._shared[size], self._complete(size)
            yield PartialCounts(
                size, [words[shared] for words in table.grams], table.counts[shared]
            )
            keys.append(_count_of_counts_keys(size))
            stats.append(_count_of_counts(counts))
            if size > 1:
                hot_rows, _ = self._dealer.find(1, table.grams[-2])
                contexts = UniqueHashes(
                    compute_ngram_keys(
                        [words.take(hot_rows) for words in table.grams[:-1]]
                    )
                )
                keys.append(contexts.keys)
                stats.append(
                    _compute_context_stats(
                        contexts.ranks, counts.take(hot_rows, axis=0)
                    )
                )
        order = np.argsort(keys := np.concatenate(keys), kind="stable")
        yield PartialCounts(CONTEXT, [keys[order]], np.concatenate(stats)[order])

    def probabilities(self, totals: Mapping[int, np.ndarray]) -> list[np.ndarray]:
        """Return the out-of-fold probability of each trigram's last word, for orders 1 to 3.

        ``totals`` maps each kind to the sums of :meth:`shared_entries` across all shards.
        """
        for size, table in self._tables.items():
            table.counts[self._shared[size]] = totals[size].reshape(-1, 2)
        other_fold = 1 - self._folds
        rows_by_size = {}
        rows = slice(None)
        for size, table in self._tables.items():
            rows_by_size[size] = rows = table.places[rows]
        histograms, contexts = self._contexts(totals[CONTEXT].reshape(-1, 2, 4))

        counts = self._tables[1].counts
        corpus_stats = histograms[0, :1]
        oov_divisors = np.where(counts > 0, 1, UNKNOWN_SPELLINGS).astype(COUNT_TYPE)
        uniform_probs = 1 / (corpus_stats[..., 1:].sum(axis=2) + 1) / oov_divisors
        unigram_probs = _interpolate_probability(
            histograms[0], np.arange(2), counts, corpus_stats, uniform_probs
        )
        probs = [unigram_probs.take(2 * rows_by_size[1] + other_fold)]
        for size, histogram, (context_ids, stats) in zip(
            (2, 3), histograms[1:], contexts
        ):
            count = self._tables[size].counts.take(2 * rows_by_size[size] + other_fold)
            context_stats = stats.reshape(-1, 4).take(
                2 * context_ids.take(rows_by_size[size]) + other_fold, axis=0
            )
            probs.append(
                _interpolate_probability(
                    histogram, other_fold, count, context_stats, probs[-1]
                )
            )
        return probs

    def _complete(self, size: int) -> np.ndarray:
        """Return the counts with shared n-grams zeroed, as their statistics come from the totals."""
        counts = self._tables[size].counts.copy()
        counts[self._shared[size]] = 0
        return counts

    def _contexts(
        self, totals: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Return counts of counts per order, plus context IDs and statistics for orders 2 and 3."""
        histograms = totals[: 3 * _COUNT_OF_COUNTS_ROWS].reshape(
            3, _COUNT_OF_COUNTS_ROWS, 2, 4
        )
        contexts, shared = [], []
        for size in (2, 3):
            grams = self._tables[size].grams
            unique = UniqueHashes(compute_ngram_keys(grams[:-1]))
            stats = _compute_context_stats(unique.ranks, self._complete(size)).reshape(
                -1, 2, 4
            )
            hot_rows, _ = self._dealer.find(1, grams[-2].take(unique.first))
            contexts.append((unique.ranks, stats))
            shared.append((unique.keys[hot_rows], hot_rows, stats))
        shared_keys = np.sort(np.concatenate([keys for keys, *_ in shared]))
        for keys, hot_rows, stats in shared:
            stats[hot_rows] = totals[
                3 * _COUNT_OF_COUNTS_ROWS + np.searchsorted(shared_keys, keys)
            ]
        return histograms, contexts


def _interpolate_probability(
    histogram: np.ndarray,
    fold: np.ndarray,
    count: np.ndarray,
    context_stats: np.ndarray,
    lower_order_prob: np.ndarray,
) -> np.ndarray:
    """Interpolate an n-gram's discounted probability with its lower-order probability."""
    discounts = COUNT_TYPE(
        [(0, *_estimate_discounts(*histogram[:, fold_id])) for fold_id in (0, 1)]
    )
    discounted_count = count - discounts.take(
        4 * fold + np.minimum(count, 3).astype(np.uint8)
    )
    backoff_mass = np.where(
        fold, context_stats @ discounts[1], context_stats @ discounts[0]
    )
    total = context_stats[..., 0]
    return (
        discounted_count + (backoff_mass + (total == 0)) * lower_order_prob
    ) / np.maximum(total, 1)


def _compute_context_stats(context_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the total count and number of n-grams with count 1, 2 and 3+, per context and fold."""
    stats = np.zeros(8 * (int(context_ids.max(initial=-1)) + 1), COUNT_TYPE)
    nonzero = np.flatnonzero(counts > 0)
    offsets = 8 * context_ids.take(nonzero >> 1) + 4 * (nonzero & 1)
    counts = counts.take(nonzero)
    np.add.at(stats, offsets, counts)
    np.add.at(stats, offsets + np.minimum(counts, 3).astype(np.uint8), COUNT_TYPE(1))
    return stats.reshape(-1, 8)


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return context statistics over all n-grams, followed by the number with count 3 and 4."""
    histogram = np.zeros((_COUNT_OF_COUNTS_ROWS, 2, 4), COUNT_TYPE)
    for fold, fold_counts in enumerate(counts.T):
        frequencies = np.bincount(
            np.minimum(fold_counts, 5).astype(np.uint8), minlength=6
        )
        histogram[0, fold] = (
            fold_counts.sum(dtype=float),
            *frequencies[1:3],
            frequencies[3:].sum(),
        )
        histogram[1, fold, :2] = frequencies[3:5]
    return histogram.reshape(-1, 8)


def _count_of_counts_keys(size: int) -> np.ndarray:
    return np.arange(
        (size - 1) * _COUNT_OF_COUNTS_ROWS,
        size * _COUNT_OF_COUNTS_ROWS,
        dtype=np.uint64,
    )


def _estimate_discounts(
    stats: np.ndarray, higher_frequencies: np.ndarray
) -> tuple[float, ...]:
    """Estimate the discounts D1, D2 and D3+ from the number of n-grams with counts 1 to 4."""
    frequencies = dict(
        enumerate([*stats[1:3].tolist(), *higher_frequencies[:2].tolist()], 1)
    )
    if not all(frequencies.values()):
        return _FALLBACK_DISCOUNTS
    ratio = frequencies[1] / (frequencies[1] + 2 * frequencies[2])
    estimates = tuple(
        n - (n + 1) * ratio * frequencies[n + 1] / frequencies[n] for n in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS
