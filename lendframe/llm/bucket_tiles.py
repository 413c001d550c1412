"""Candidate edge generation between connected components in LSH buckets of any size.

Each bucket is partitioned into tiles. Its largest component appears only on the target side, so an
already connected group is never compared with itself, and a pair is evaluated only in the first
band where it collides. Pairs are pruned by set size, parity bitmap and then shingle hashes, with no
false negatives. For each component, a tile emits one pair for each of a limited number of partner
components, regardless of how many edges the tile contains.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from lendframe.operators.joins import lookup_join, summarize
from lendframe.session import get_shuffle_partitions

_STRIP_ROWS = 256
_ROUNDING = 1e-6
_WORDS_PER_CHUNK = 1 << 17
_EDGE_TYPE = pa.struct(
    dict.fromkeys(["bucket", "component", "partner", "a", "b"], pa.int64())
)

Tile = dict[str, np.ndarray]


def tile_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the rows of each ``bucket`` with more than one ``component``, with tiling metadata."""
    bucket_stats_df = summarize(
        summarize(members, ["bucket", "component"], n="count(*)"),
        ["bucket"],
        largest="max(struct(n, component)).component",
        probe_strips=f"int(ceil((sum(n) - max(n)) / {_STRIP_ROWS}))",
        target_strips=f"int(ceil(sum(n) / {_STRIP_ROWS}))",
    )
    return lookup_join(
        members, bucket_stats_df.where("probe_strips > 0"), ["bucket"], "inner"
    )


def likeliest_links(
    members: DataFrame, threshold: float, max_partners: int
) -> DataFrame:
    """Return candidate edges to the closest ``partner`` components, per tile and ``component``.

    Each edge connects node ``a`` in the component to node ``b`` in the partner.

    ``members`` is the output of :func:`tile_multi_component_buckets` with each node's ``size``,
    ``reach`` (the largest set size that could meet the similarity threshold), ``parity``,
    ``hashes``, ``earlier`` (its buckets in previous bands) and ``unlike`` (nodes verified as
    dissimilar despite matching hashes).
    """
    tiled_df = members.selectExpr(
        "*",
        "IF(component = largest, -1, pmod(hash(node), probe_strips)) AS probe_strip",
        "pmod(hash(node), target_strips) AS target_strip",
    ).selectExpr(
        "*",
        """inline(array_union(
            transform(sequence(0, probe_strips - 1), p -> struct(p, target_strip AS t)),
            IF(probe_strip < 0, array(),
               transform(sequence(0, target_strips - 1), t -> struct(probe_strip AS p, t)))
        )) AS (p, t)""",
    )
    keyed_df = tiled_df.selectExpr(
        "xxhash64(bucket, size(earlier), p, t) AS tile",
        "p = probe_strip AS probes",
        "t = target_strip AS is_target",
        *(
            "bucket",
            "node",
            "component",
            "size",
            "reach",
            "parity",
            "hashes",
            "earlier",
            "unlike",
        ),
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_complete_tiles(batches):
            edges = [
                edge
                for tile in tiles
                for edge in _find_tile_edges(tile, threshold, max_partners)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(edges, _EDGE_TYPE))

    # Range partitioning balances rows across tasks. Hash partitioning would occasionally cause
    # skew by assigning several full tiles to the same task.
    balanced_df = keyed_df.repartitionByRange(
        get_shuffle_partitions(members.sparkSession), "tile"
    )
    return balanced_df.sortWithinPartitions("tile").mapInArrow(
        find_edges, from_arrow_type(_EDGE_TYPE)
    )


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Tile]]:
    """Yield the tiles completed by each batch, buffering any that span a batch boundary."""
    partial_tile = None
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        columns["words"] = pc.binary_length(batch["parity"]).to_numpy() // 8
        if partial_tile:
            columns = {
                name: np.concatenate([partial_tile[name], columns[name]])
                for name in columns
            }
        boundaries = [
            0,
            *(np.flatnonzero(columns["tile"][1:] != columns["tile"][:-1]) + 1),
            None,
        ]
        *tiles, partial_tile = (
            {name: values[start:end] for name, values in columns.items()}
            for start, end in zip(boundaries, boundaries[1:])
        )
        if tiles:
            yield tiles
    if partial_tile:
        yield [partial_tile]


def _find_tile_edges(
    tile: Tile, threshold: float, max_partners: int
) -> Iterator[tuple[int, ...]]:
    probe, target = _find_candidate_pairs(tile)
    # The Jaccard threshold bounds the number of shingles in which two sets can differ.
    size_sums = tile["size"][probe] + tile["size"][target]
    max_diffs = size_sums * (1 - threshold) / (1 + threshold) + _ROUNDING
    distance = (
        _parity_distances(tile["parity"], tile["words"], probe, target) / max_diffs
    )
    nearest = np.flatnonzero(distance <= 1)
    nearest = nearest[np.argsort(distance[nearest])]

    component = tile["component"].tolist()
    node = tile["node"]
    partners_by_component = defaultdict(set)
    for a, b, max_diff in zip(
        probe[nearest].tolist(), target[nearest].tolist(), max_diffs[nearest]
    ):
        partners = partners_by_component[component[a]]
        if len(partners) < max_partners and component[b] not in partners:
            hashes_a, hashes_b = (
                np.frombuffer(tile["hashes"][row], np.uint32) for row in (a, b)
            )
            is_rejected = tile["unlike"][a] is not None and node[b] in tile["unlike"][a]
            if (
                len(np.setxor1d(hashes_a, hashes_b, assume_unique=True)) <= max_diff
                and not is_rejected
            ):
                partners.add(component[b])
                yield tile["bucket"][a], component[a], component[b], node[a], node[b]


def _find_candidate_pairs(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return cross-component row pairs that pass the size filter and share no earlier bucket."""
    probes = np.flatnonzero(tile["probes"])
    targets = np.flatnonzero(tile["is_target"])
    component = tile["component"]
    size = tile["size"]
    max_size = tile["reach"]
    mask = component[probes, None] != component[targets]
    mask &= (size[targets] <= max_size[probes, None]) & (
        size[probes, None] <= max_size[targets]
    )
    rows, columns = np.nonzero(mask)
    probe, target = probes[rows], targets[columns]
    for buckets in np.stack(tile["earlier"]).T:
        if not len(probe):
            break
        buckets_differ = buckets[probe] != buckets[target]
        probe = probe[buckets_differ]
        target = target[buckets_differ]
    return probe, target


def _parity_distances(
    parities: np.ndarray, words: np.ndarray, probe: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance of each pair's bitmaps, XOR-folded to the shorter length."""
    distance = np.zeros(len(probe), np.int64)
    min_widths = np.minimum(words[probe], words[target])
    for width in np.unique(min_widths).tolist():
        pairs = np.flatnonzero(min_widths == width)
        row_mask = np.zeros(len(words), bool)
        row_mask[probe[pairs]] = row_mask[target[pairs]] = True
        bitmaps = (
            np.frombuffer(bits, np.uint64).reshape(-1, width)
            for bits in parities[row_mask]
        )
        folded = np.array([np.bitwise_xor.reduce(bitmap) for bitmap in bitmaps])
        folded_index = np.cumsum(row_mask) - 1
        chunk_size = max(1, _WORDS_PER_CHUNK // width)
        for start in range(0, len(pairs), chunk_size):
            chunk = pairs[start : start + chunk_size]
            diff_bits = (
                folded[folded_index[probe[chunk]]] ^ folded[folded_index[target[chunk]]]
            )
            distance[chunk] = np.bitwise_count(diff_bits).sum(axis=1)
    return distance
