"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lendframe.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    hash_strings,
    counts_to_offsets,
    owners,
    concat_ranges,
    splitmix64,
    window_hashes,
)

SKETCH_SIZE = 128

_EMPTY = np.iinfo(np.uint64).max
_ROUND_SEEDS = splitmix64(
    np.arange(1, 2 * SKETCH_SIZE + 1, dtype=np.uint64) * GOLDEN_RATIO_64
)
_PARITY_BITS_PER_SHINGLE = 4


def shingle_set(text: bytes, words_per_shingle: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingle set. A text with too few words becomes a single shingle."""
    words = text.lower().split()
    size = min(words_per_shingle, len(words))
    return set(zip(*(words[shift:] for shift in range(size))))


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of each text's :func:`shingle_set`, concatenated in text order."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, words_per_shingle: int) -> "ShingleSets":
        words = Words.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - words_per_shingle + 1, words.counts > 0)
        # Pad between texts so that a short text's single shingle ends in zeros.
        starts = counts_to_offsets(words.counts + words_per_shingle)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(
            words.spellings
        )[words.ids]
        hashes = splitmix64(
            window_hashes(padded, words_per_shingle)[concat_ranges(starts[:-1], counts)]
        )
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], np.diff(counts_to_offsets(is_first)[offsets]))

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        offsets = counts_to_offsets(self.sizes)
        sets = (self.hashes[start:end] for start, end in zip(offsets, offsets[1:]))
        return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())

    def sketches(self) -> np.ndarray:
        """Return one sketch row per set.

        Two rows match in a coordinate with probability equal to the sets' Jaccard similarity.

        Each round hashes every shingle to a random bin, and a bin keeps the minimum value from the
        earliest round that hit it. Rounds in the second half each target one fixed bin, which
        guarantees that all bins are filled. A set is skipped once its sketch is full, which takes
        a single round for large sets. The number of matches has concentration bounds like those
        of independent hashes.
        """
        sketches = np.full((len(self.sizes), SKETCH_SIZE), _EMPTY)
        hashes = self.hashes
        unfilled = np.flatnonzero(self.sizes)
        for round_idx, seed in enumerate(_ROUND_SEEDS):
            round_hashes = splitmix64(hashes + seed)
            use_fixed_bin = round_idx >= SKETCH_SIZE
            bins = (
                round_idx - SKETCH_SIZE
                if use_fixed_bin
                else round_hashes.view(np.int64) & (SKETCH_SIZE - 1)
            )
            flat_indices = (
                np.repeat(unfilled * SKETCH_SIZE, self.sizes[unfilled]) + bins
            )
            np.minimum.at(
                sketches.ravel(),
                flat_indices,
                np.uint64(round_idx << 56) | round_hashes >> np.uint64(9),
            )
            has_empty_bin = (sketches[unfilled] == _EMPTY).any(axis=1)
            hashes = hashes[np.repeat(has_empty_bin, self.sizes[unfilled])]
            unfilled = unfilled[has_empty_bin]
            if not len(unfilled):
                break
        return sketches

    def bands(self, band_size: int) -> np.ndarray:
        """Return an LSH bucket key for every band of ``band_size`` coordinates in each sketch."""
        num_bands = SKETCH_SIZE // band_size
        coordinates = splitmix64(self.sketches() + _ROUND_SEEDS[:SKETCH_SIZE])[
            :, : num_bands * band_size
        ]
        return coordinates.reshape(-1, num_bands, band_size).sum(axis=2).view(np.int64)

    def short_hashes(self) -> pa.Array:
        """Return each set's hashes truncated to 32 bits per shingle.

        Truncation never increases the number of values in which two sets differ.
        """
        offsets = counts_to_offsets(self.sizes)
        values = (self.hashes >> 32).astype(np.uint32)
        return pa.array(
            [values[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()
        )

    def parities(self) -> pa.Array:
        """Return a parity bitmap per set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
        difference, so it can prune pairs with no false negatives. Lengths are powers of two, so a
        longer bitmap can be XOR-folded to the length of a shorter one.
        """
        min_bits = np.maximum(_PARITY_BITS_PER_SHINGLE * self.sizes, 64)
        lengths = 1 << np.ceil(np.log2(min_bits)).astype(np.int64)
        offsets = counts_to_offsets(lengths)
        set_indices = owners(self.sizes)
        flip_counts = np.zeros(offsets[-1], np.uint8)
        bit_positions = offsets[set_indices] + (
            self.hashes.view(np.int64) & (lengths[set_indices] - 1)
        )
        np.add.at(flip_counts, bit_positions, np.uint8(1))
        buffers = [(offsets // 8).astype(np.int32), np.packbits(flip_counts & 1)]
        return pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
        )


def rows_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest band size with a false negative rate <= ``miss_rate`` at ``similarity``."""
    sizes = range(1, SKETCH_SIZE + 1)
    valid_sizes = (
        rows
        for rows in sizes
        if (1 - similarity**rows) ** (SKETCH_SIZE // rows) <= miss_rate
    )
    return max(valid_sizes, default=1)
