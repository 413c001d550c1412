"""Token id file format using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Level 0 stores the lowest bits of every id. Its continuation bitmap flags the ids that have more
bits, and the next level stores the next chunk of only those ids. The rank of an id's flag (the
number of set bits before it) is the id's index in that level, so random access to a token takes a
few small reads and no block decoding.

Layout, all little-endian:

    "DAC1", document count uint64, level count uint8, per level: width uint8, chunk count uint64
    per document: id int64, has_id flag uint8, token count uint64
    per level: packed chunks and, except for the last level, a bitmap and a uint64 rank per 512 bits
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lendframe.llm.arrays import read_uint64_at, counts_to_offsets

_MAGIC = b"DAC1"
_HEADER, _LEVEL = "<4sQB", "<BQ"
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("tokens", "<u8")])
_RANK_BITS = 512
# At each of these widths, four chunks are byte-aligned and fit in one 64-bit word.
_WIDTHS = range(2, 17, 2)


def write_codes(
    file: pa.NativeFile, doc_ids: pa.Array, token_ids: pa.ListArray
) -> None:
    """Write documents and their non-negative token ids, using chunk widths that minimize size."""
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["id"], documents["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
    documents["tokens"] = token_ids.value_lengths()
    values = token_ids.flatten().to_numpy()
    widths = find_optimal_widths(values)
    header = [struct.pack(_HEADER, _MAGIC, len(documents), len(widths))]
    body = [documents]
    for level, width in enumerate(widths, 1):
        header.append(struct.pack(_LEVEL, width, len(values)))
        body.append(_pack(values & ((1 << width) - 1), width))
        if level < len(widths):
            has_more = values >= 1 << width
            bitmap = np.packbits(
                np.pad(has_more, (0, -len(values) % _RANK_BITS)), bitorder="little"
            )
            block_popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _RANK_BITS // 8).sum(axis=1)
            )
            body += [bitmap, counts_to_offsets(block_popcounts)[:-1].astype("<u8")]
            values = values.compress(has_more) >> width
    file.write(b"".join(header))
    for section in body:
        file.write(section.tobytes())


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find each level's optimal chunk width by dynamic programming over bit offsets."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    best: dict[int, tuple[float, list[int]]] = {}
    for bit_offset in reversed(range(0, max_bits, 2)):
        num_chunks = (
            np.count_nonzero(values >= 1 << bit_offset) if bit_offset else len(values)
        )
        candidates = []
        for width in _WIDTHS:
            tail_cost, tail_widths = best.get(bit_offset + width, (0, []))
            overhead = 1 + 64 / _RANK_BITS if tail_widths else 0
            candidates.append(
                (num_chunks * (width + overhead) + tail_cost, [width, *tail_widths])
            )
        best[bit_offset] = min(candidates)
    return best[0][1]


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class CodeFileReader:
    """Reader for a seekable file written by :func:`write_codes`."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._read = file.read_at
        offset = struct.calcsize(_HEADER)
        magic, self._documents, num_levels = struct.unpack(
            _HEADER, self._read(offset, 0)
        )
        if magic != _MAGIC:
            raise ValueError("not a file of directly addressable codes")
        level_headers = self._read(num_levels * struct.calcsize(_LEVEL), offset)
        self._documents_at = offset + len(level_headers)
        offset = self._documents_at + self._documents * _DOCUMENT_DTYPE.itemsize
        self._levels = []
        for width, count in struct.iter_unpack(_LEVEL, level_headers):
            num_blocks = -(-count // _RANK_BITS)
            bitmap_offset = offset + -(-count // 4) * width // 2
            ranks_offset = bitmap_offset + num_blocks * _RANK_BITS // 8
            self._levels.append(
                _Level(width, count, offset, bitmap_offset, ranks_offset)
            )
            offset = ranks_offset + num_blocks * 8

    def token(self, index: int) -> int:
        """Return the token id at ``index``, reading a chunk, bitmap block and rank per level."""
        if not 0 <= index < self._levels[0].count:
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            byte, bit = divmod(index * level.width, 8)
            chunk = (
                self._integer(level.chunks_at + byte, (bit + level.width + 7) // 8)
                >> bit
            )
            value |= (chunk & ((1 << level.width) - 1)) << shift
            if level is self._levels[-1]:
                break
            block, bit = divmod(index, _RANK_BITS)
            flags = self._integer(
                level.bitmap_at + block * _RANK_BITS // 8, _RANK_BITS // 8
            )
            if not flags >> bit & 1:
                break
            rank_in_block = (flags & ((1 << bit) - 1)).bit_count()
            index = self._integer(level.ranks_at + block * 8, 8) + rank_in_block
            shift += level.width
        return value

    def documents(self) -> tuple[pa.Array, pa.ListArray]:
        """Return the document ids and token ids of all documents, in write order."""
        table = self._read(
            self._documents * _DOCUMENT_DTYPE.itemsize, self._documents_at
        )
        documents = np.frombuffer(table, _DOCUMENT_DTYPE)
        decoded = None
        for level in reversed(self._levels):
            values = _unpack(self._bytes(level.chunks_at, level.bitmap_at), level.width)
            if decoded is not None:
                bitmap = self._bytes(level.bitmap_at, level.ranks_at)
                has_more = np.unpackbits(bitmap, bitorder="little").view(bool)
                values[np.flatnonzero(has_more)] |= decoded << level.width
            decoded = values[: level.count]
        doc_ids = pa.array(documents["id"].copy(), mask=~documents["has_id"])
        return doc_ids, pa.ListArray.from_arrays(
            counts_to_offsets(documents["tokens"]), decoded
        )

    def _integer(self, offset: int, size: int) -> int:
        return int.from_bytes(self._read(size, offset), "little")

    def _bytes(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._read(end - start, start), np.uint8)


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros(-(-len(chunks) // 4), "<u8")
    for lane in range(4):
        lane_chunks = chunks[lane::4].astype(np.uint64)
        words[: len(lane_chunks)] |= lane_chunks << np.uint64(lane * width)
    return words.view(np.uint8).reshape(-1, 8)[:, : width // 2].copy()


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = read_uint64_at(packed, np.arange(0, len(packed), width // 2), width // 2)
    chunks = np.empty(4 * len(words), np.int32)
    for lane in range(4):
        chunks[lane::4] = words >> np.uint64(lane * width) & np.uint64((1 << width) - 1)
    return chunks
