"""Tokenize a corpus by pre-splitting it into pieces and caching each distinct piece's token ids."""

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from lendframe.llm.arrays import (
    GOLDEN_RATIO_64,
    read_uint64_at,
    counts_to_offsets,
    concat_ranges,
    utf8_bytes,
)

Encode = Callable[[pa.Array], pa.ListArray]

ID_LIST_TYPE = pa.list_(pa.int32())
ENCODING_SLICE_BYTES = 1 << 20

_SLOT_BITS = 21
_MAX_CACHED_PIECE_BYTES = 15
_REMEMBERED_IDS = 6 << 20
_PROBE_TEXT = (
    "It's  a test,\n of the 12.5 ways.\nTo \t cut,  a café menu... \n\nor a.b\nc . "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at pre-tokenizer boundaries, returning the pieces and each text's piece offset.

    Splits occur before a space or newline that follows a visible character, after such a newline
    if a letter follows, and between a letter and a comma or period. All non-ASCII whitespace has
    the lead byte C2, E1, E2 or E3, so characters with those lead bytes never count as visible.
    """
    data, offsets = utf8_bytes(texts)
    positions = np.flatnonzero(data <= ord("."))
    next_byte, current, prev1, prev2, prev3 = (
        data.take(positions - n, mode="clip") for n in range(-1, 4)
    )
    follows_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    ends_line = follows_visible & (current == ord("\n"))
    ends_word = _is_letter(prev1) & ((current == ord(".")) | (current == ord(",")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = (
        (follows_visible & (current == ord(" "))) | ends_line | ends_word
    )
    is_boundary[positions[ends_line & _is_letter(next_byte)] + 1] = is_boundary[
        offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)


class PieceEncoder:
    """Encodes texts piece by piece through a 75 MB direct-mapped cache.

    Short pieces are keyed by their exact bytes, so collisions cannot cause false hits.
    ``small_cache`` uses a third of the memory at the cost of two thirds more misses. Raises
    ValueError if the tokenizer's words or ``special_tokens`` cross the boundaries produced by
    :func:`split_into_pieces`.
    """

    def __init__(
        self, encode: Encode, special_tokens: Iterable[str], small_cache: bool = False
    ) -> None:
        probe = pa.array([_PROBE_TEXT, *special_tokens])
        if encode(split_into_pieces(probe)[0]).flatten() != encode(probe).flatten():
            raise ValueError(
                "the tokenizer must split its input at spaces and punctuation"
            )
        self._encode = encode
        self._slot_bits = _SLOT_BITS - 2 if small_cache else _SLOT_BITS
        self._used = self._room = (
            _REMEMBERED_IDS // 2 if small_cache else _REMEMBERED_IDS
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._used >= self._room:
            self._slots = np.zeros((1 << self._slot_bits, 3), np.uint64)
            self._ids, self._used = np.empty(self._room, np.int32), 0
        pieces, piece_offsets = split_into_pieces(texts)
        low, high, is_cacheable = _pack_cache_keys(pieces)
        slot = (
            (low ^ high * GOLDEN_RATIO_64) * GOLDEN_RATIO_64
            >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)
        cached_low, cached_high, id_ranges = self._slots.take(slot, axis=0).T

        misses = np.flatnonzero((cached_low != low) | (cached_high != high))
        uncached = pieces.take(misses).dictionary_encode()
        id_ranges[misses] = self._store(self._encode(uncached.dictionary))[
            uncached.indices.to_numpy()
        ]
        to_cache = misses[is_cacheable[misses]]
        self._slots[slot[to_cache]] = np.stack(
            [low[to_cache], high[to_cache], id_ranges[to_cache]], axis=1
        )

        starts = id_ranges.astype(np.int64) >> 32
        counts = id_ranges.astype(np.int64) & 0xFFFFFFFF
        ids = self._ids[concat_ranges(starts, counts)]
        return pa.ListArray.from_arrays(counts_to_offsets(counts)[piece_offsets], ids)

    def _store(self, encoded: pa.ListArray) -> np.ndarray:
        """Append token ids to the buffer and return each list's packed ``start << 32 | length``."""
        values = encoded.flatten().to_numpy()
        counts = encoded.value_lengths().to_numpy()
        start, self._used = self._used, self._used + len(values)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = values
        return (start + counts_to_offsets(counts)[:-1]) << 32 | counts


def _is_letter(codes: np.ndarray) -> np.ndarray:
    return ((codes | 0x20) >= ord("a")) & ((codes | 0x20) <= ord("z"))


def _pack_cache_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each piece's leading bytes and length into two integers, and flag pieces that fit."""
    data, offsets = utf8_bytes(pieces)
    lengths = np.minimum(np.diff(offsets), _MAX_CACHED_PIECE_BYTES + 1)
    low = read_uint64_at(data, offsets[:-1], np.minimum(lengths, 8))
    high = lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    high[long_idx] |= read_uint64_at(
        data, offsets[long_idx] + 8, lengths[long_idx] - 8
    ) << np.uint64(8)
    return low, high, lengths <= _MAX_CACHED_PIECE_BYTES
