"""Array utilities shared by the text operators: ragged ranges, hashing and word splitting."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for every start and count pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys[:-1], keys)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across tasks."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window (n-gram) of ``width`` consecutive words."""
    num_windows = max(0, len(word_hashes) - width + 1)
    hashes = word_hashes[:num_windows].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[shift : shift + num_windows]
    return hashes


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' UTF-8 bytes and each string's offset into it."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def read_uint64_at(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian integer."""
    strided_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    return strided_view[starts] & _BYTE_MASKS[lengths]


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


class UniqueHashes:
    """The sorted distinct values of a hash array. Derived arrays are computed lazily."""

    def __init__(self, hashes: np.ndarray) -> None:
        # Packing the indices into the low bits and sorting is much faster than an argsort.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        order = hashes & ~index_mask
        order |= np.arange(len(hashes), dtype=np.uint64)
        order.sort()
        self._order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
        sorted_hashes = hashes.take(self._order)
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            reorder = np.argsort(sorted_hashes, kind="stable")
            self._order = self._order.take(reorder)
            sorted_hashes = sorted_hashes.take(reorder)
        self._starts = run_starts(sorted_hashes)
        self.keys = sorted_hashes.take(self._starts)

    @cached_property
    def first(self) -> np.ndarray:
        """The index of each key's first occurrence in the input."""
        return self._order.take(self._starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self._starts, append=len(self._order))

    @cached_property
    def ranks(self) -> np.ndarray:
        """The index in ``keys`` of each input hash."""
        deltas = np.zeros(len(self._order), np.int32)
        ranks = np.empty(len(self._order), np.int32)
        deltas[self._starts[1:]] = 1
        ranks[self._order] = np.cumsum(deltas, out=deltas)
        return ranks


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    ``spellings`` holds the distinct words, so each one only needs to be processed once.
    """

    spellings: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace: space, and tab through carriage return."""
        parts = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(parts.flatten(), "")
        encoded = parts.flatten().filter(is_non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(parts).filter(is_non_empty).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)
