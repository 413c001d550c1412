"""A sliding-window text classifier that scores each text by its highest-scoring passage.

Each word has two input representations: the word itself and its character n-grams, which
generalize to unseen spellings. Each combines a learned embedding with a measure of its association
with the training labels. During training that association is computed out of fold, so the network
learns how reliable it is on new text.

A passage is a sequence of windows, scored by the soft maximum of its top few. A single high-scoring
window is therefore sufficient, borderline windows accumulate only when close together, and length
alone never makes a text positive. Labels are per document, so training repeatedly selects each
document's highest-scoring passage to learn from (multiple-instance learning).
"""

from collections.abc import Callable
from io import BytesIO

import numpy as np
import pyarrow as pa

from lendframe.llm.arrays import Words, counts_to_offsets, owners, concat_ranges
from lendframe.llm.recurrent import Adam, AttentiveBiGru, pool_bag_logits, sigmoid
from lendframe.llm.word_features import (
    Features,
    LabelEvidence,
    extract_normalized_words,
)

WINDOW_WORDS, WINDOW_STRIDE = 24, 18

_PASSAGE_WINDOWS, _COUNTED_WINDOWS = 16, 4
_EMBEDDING, _HIDDEN = 3, 8
_ROUNDS, _UPDATES_PER_ROUND, _BATCH = 5, 60, 48
_NETWORK_RATE = 0.02
_NETWORK_DECAY = 0.05
_EMBEDDING_RATE = 0.03
# Fraction of training passages reduced to their top window, so one window suffices to classify.
_SINGLE_WORD_RATE = 0.05
# Fraction of passages whose words are masked as unseen, so character n-grams suffice to classify.
_UNSEEN_WORD_RATE = 0.2
# Extra sampling weight for negatives that the network has scored as positive (hard negatives).
_FALSE_POSITIVE_WEIGHT = 5
_WINDOW_BATCH_SIZE = 512


class WindowClassifier:
    """Scores texts from 0 to 1. A text without words always scores 0.

    If the training data lacks texts with words for either class, all other texts get the prior:
    the smoothed fraction of positive labels.
    """

    def __init__(self, prior: float) -> None:
        self._prior, self._network = prior, None

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, seed: int = 0
    ) -> "WindowClassifier":
        words = extract_normalized_words(texts)
        labels = labels[words.counts > 0]
        words = Words(words.spellings, words.ids, words.counts[words.counts > 0])
        model = cls((labels.sum() + 0.25) / (len(labels) + 1))
        if 0 < labels.sum() < len(labels):
            model._fit(words, labels, np.random.default_rng(seed))
        return model

    def to_bytes(self) -> bytes:
        """Serialize the model as a NumPy archive."""
        arrays = {"prior": self._prior}
        archive = BytesIO()
        if self._network:
            arrays |= {"keys": self._keys, "evidence": self._evidence}
            arrays |= {"embeddings": self._embeddings, **self._network.weights}
        np.savez(archive, **arrays)
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "WindowClassifier":
        arrays = dict(np.load(BytesIO(archive)))
        model = cls(float(arrays.pop("prior")))
        if arrays:
            model._keys, model._evidence = arrays.pop("keys"), arrays.pop("evidence")
            model._embeddings, model._network = arrays.pop(
                "embeddings"
            ), AttentiveBiGru(arrays)
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        words = extract_normalized_words(texts)
        scores = np.where(words.counts > 0, self._prior, 0.0)
        if self._network and len(words.ids):
            feature_rows = Features.of(words.spellings).rows_in(self._keys)
            vectors = np.hstack(
                [
                    feature_rows.strongest(self._evidence),
                    feature_rows.averaged(self._embeddings),
                ]
            )
            vectors, windows = np.ascontiguousarray(vectors), _Windows(words.counts)
            logits = self._logits(
                windows, lambda positions: vectors.take(words.ids[positions], 0)
            )
            scores[words.counts > 0] = sigmoid(windows.worst_passages(logits)[0])
        return scores

    def _fit(self, words: Words, labels: np.ndarray, rng: np.random.Generator) -> None:
        features = Features.of(words.spellings)
        evidence = LabelEvidence(words, features, labels)
        self._keys, self._evidence = evidence.keys, evidence.table
        feature_rows = features.rows_in(self._keys)
        self._embeddings = np.zeros((_EMBEDDING, len(self._keys) + 1), np.float32)
        input_dim = 2 * (len(self._evidence) + _EMBEDDING)
        self._network = AttentiveBiGru.untrained(input_dim, _HIDDEN, rng)
        total_steps = _ROUNDS * _UPDATES_PER_ROUND
        optimizer = Adam(
            self._network.weights, _NETWORK_RATE, _NETWORK_DECAY, total_steps
        )
        windows = _Windows(words.counts)
        max_scores = np.zeros(len(labels))

        def compute_logits(oof_evidence: np.ndarray) -> np.ndarray:
            embeddings = feature_rows.averaged(self._embeddings)
            return self._logits(
                windows,
                lambda positions: np.dstack(
                    [oof_evidence[positions], embeddings[words.ids[positions]]]
                ),
            )

        for round_index in range(_ROUNDS):
            oof_evidence = evidence.out_of_fold(rng)
            # The network is untrained in the first round, so rank windows by maximum word evidence.
            window_scores = (
                compute_logits(oof_evidence)
                if round_index
                else windows.maxima(oof_evidence.sum(axis=1))
            )
            logits, passages = windows.worst_passages(window_scores)
            max_scores = np.maximum(max_scores, sigmoid(logits) * (round_index > 0))
            for _ in range(_UPDATES_PER_ROUND):
                batch = _sample_training_batch(labels, max_scores, rng)
                batch_windows = passages[batch]
                batch_windows[rng.random(len(batch)) < _SINGLE_WORD_RATE, 1:] = -1
                positions, mask = windows.places(batch_windows[batch_windows >= 0])
                batch_evidence = oof_evidence[positions[mask]]
                batch_features = feature_rows.take(words.ids[positions[mask]])
                bag_ids = np.nonzero(batch_windows >= 0)[0]
                is_unseen = (rng.random(len(batch)) < _UNSEEN_WORD_RATE)[
                    bag_ids[np.nonzero(mask)[1]]
                ]
                batch_evidence[is_unseen, : len(self._evidence)] = 0
                batch_features.keys[batch_features.offsets[:-1][is_unseen]] = len(
                    self._keys
                )
                self._update(
                    batch_evidence,
                    batch_features,
                    mask,
                    bag_ids,
                    labels[batch],
                    optimizer,
                )

    def _update(
        self,
        evidence: np.ndarray,
        features: Features,
        mask: np.ndarray,
        bag_ids: np.ndarray,
        labels: np.ndarray,
        optimizer: Adam,
    ) -> None:
        """Take one gradient step. ``evidence`` and ``features`` cover the words where ``mask`` is set."""
        vectors = np.hstack([evidence, features.averaged(self._embeddings)])
        inputs = np.zeros((*mask.shape, vectors.shape[1]), np.float32)
        inputs[mask] = vectors
        gradients, d_inputs = self._network.gradients(inputs.mT, mask, labels, bag_ids)
        optimizer.step(gradients)

        d_word, d_ngrams = np.split(d_inputs.mT[mask][:, -2 * _EMBEDDING :], 2, axis=1)
        d_rows = np.repeat(
            d_ngrams / features.gram_counts[:, None], features.gram_counts + 1, axis=0
        )
        d_rows[features.offsets[:-1]] = d_word
        for embedding, gradient in zip(self._embeddings, d_rows.T.astype(np.float32)):
            np.subtract.at(embedding, features.keys, _EMBEDDING_RATE * gradient)

    def _logits(
        self, windows: "_Windows", get_inputs: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        batch_logits = []
        for start in range(0, len(windows.text), _WINDOW_BATCH_SIZE):
            positions, mask = windows.places(slice(start, start + _WINDOW_BATCH_SIZE))
            inputs = get_inputs(positions)
            inputs[~mask] = 0
            batch_logits.append(self._network.logits(inputs.mT, mask))
        return np.concatenate(batch_logits)


class _Windows:
    """Sliding windows that cover every word in a batch of texts, built from their word counts."""

    def __init__(self, word_counts: np.ndarray) -> None:
        extra_windows = -(np.minimum(WINDOW_WORDS - word_counts, 0) // WINDOW_STRIDE)
        counts = (1 + extra_windows) * (word_counts > 0)
        offsets = counts_to_offsets(word_counts)
        self.text = owners(counts)
        self._start = offsets[self.text] + WINDOW_STRIDE * concat_ranges(
            np.zeros_like(counts), counts
        )
        self._end = offsets[self.text + 1]

    def places(self, indices: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word positions and a mask that is False for padding, both shaped (step, window)."""
        positions = self._start[indices] + np.arange(WINDOW_WORDS)[:, None]
        end = self._end[indices]
        return np.minimum(positions, end - 1), positions < end

    def maxima(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of the per-word ``values`` in each window."""
        bounds = np.stack(
            [self._start, np.minimum(self._start + WINDOW_WORDS, self._end)], axis=1
        )
        return np.maximum.reduceat(np.pad(values, (0, 1)), bounds.ravel())[::2]

    def worst_passages(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top passage's logit and contributing windows for each text that has words.

        Windows are sorted by descending logit and padded with -1. Non-maximum suppression keeps
        only the higher-scoring of two overlapping windows, so no word is counted twice.
        """
        overlaps_next = self.text[1:] == self.text[:-1]
        next_is_higher = logits[1:] > logits[:-1]
        suppressed = np.append(overlaps_next & next_is_higher, False) | np.append(
            False, overlaps_next & ~next_is_higher
        )
        peaks = np.flatnonzero(~suppressed)
        lookahead = np.arange(len(peaks))[:, None] + np.arange(_PASSAGE_WINDOWS // 2)
        candidates = peaks.take(lookahead, mode="clip")
        in_passage = (lookahead < len(peaks)) & (
            candidates < peaks[:, None] + _PASSAGE_WINDOWS
        )
        in_passage &= self.text[candidates] == self.text[peaks, None]
        order = np.argsort(
            np.where(in_passage, -logits[candidates], np.inf), kind="stable"
        )
        top_windows = np.take_along_axis(
            np.where(in_passage, candidates, -1), order[:, :_COUNTED_WINDOWS], 1
        )
        passage_logits = pool_bag_logits(
            logits[top_windows[top_windows >= 0]], np.nonzero(top_windows >= 0)[0]
        )
        text_ids = self.text[peaks]
        top_passages = np.lexsort((-passage_logits, text_ids))[
            np.unique(text_ids, return_index=True)[1]
        ]
        return passage_logits[top_passages], top_windows[top_passages]


def _sample_training_batch(
    labels: np.ndarray, max_scores: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample text indices, keeping the class balance but giving each class at least 25%."""
    negatives, positives = (np.flatnonzero(labels == label) for label in (0, 1))
    n_positives = round(_BATCH * np.clip(labels.mean(), 0.25, 0.75))
    weights = 1 + _FALSE_POSITIVE_WEIGHT * max_scores[negatives]
    sampled_negatives = rng.choice(
        negatives, _BATCH - n_positives, p=weights / weights.sum()
    )
    return np.append(sampled_negatives, rng.choice(positives, n_positives))
