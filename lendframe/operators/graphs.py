"""Graph algorithms as iterative joins. Each iteration is materialized to keep query plans short."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendframe.operators.joins import lookup_join, summarize, union_all
from lendframe.sources.scratch import materialize

# Hashes are random, so few pointer chains need more than _EXTRA_HOPS + 1 hops to reach their end.
_EXTRA_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the integer edges ``(a, b)`` with a representative ``component`` node.

    Nodes without an edge to another node are omitted. In each iteration, every node points to its
    neighbour with the lowest hash and is merged into the node reached after a few hops, usually
    one of two nodes that point at each other. This eliminates most nodes regardless of topology:
    a star takes one iteration, and even a long chain takes only O(log n).
    """
    edges = materialize(
        edges.filter("a <> b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    mappings = []
    while True:
        mappings.append(materialize(_merge_into_neighbours(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS _final")
        labels = lookup_join(mapping, final_labels, ["component"]).selectExpr(
            "node", "coalesce(_final, component) AS component"
        )
    return materialize(labels) if mappings else labels


def resolve_chains(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Follow ``source -> target`` links, one per source and ``scope``, to the end of each chain.

    Returns each source's final ``target`` and the number of ``hops`` to it, both null if the path
    enters a cycle. Pointer jumping doubles the distance covered in each iteration. If no path ends
    in an iteration, only cycles remain, since a longer path would have contained a shorter one.
    """
    unresolved = materialize(links.selectExpr("*", "1L AS hops", "false AS ended"))
    resolved = []
    while True:
        successors = union_all([unresolved, *resolved]).selectExpr(
            *scope, "source AS target", "struct(target, hops, ended) AS _next"
        )
        jumped = materialize(
            lookup_join(unresolved, successors, [*scope, "target"]).selectExpr(
                *scope,
                "source",
                "coalesce(_next.target, target) AS target",
                "hops + coalesce(_next.hops, 0) AS hops",
                "coalesce(_next.ended, true) AS ended",
            )
        )
        newly_resolved = jumped.filter("ended")
        unresolved = jumped.filter("NOT ended")
        if newly_resolved.isEmpty():
            break
        resolved.append(newly_resolved)
    return union_all([unresolved, *resolved]).selectExpr(
        *scope,
        "source",
        "IF(ended, target, NULL) AS target",
        "IF(ended, hops, NULL) AS hops",
    )


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, _other)")
    min_hash_neighbour = f"min_by(_other, xxhash64({seed}, _other))"
    path = pointers = materialize(
        summarize(adjacency, ["node"], _at=min_hash_neighbour)
    )
    for _ in range(_EXTRA_HOPS):
        next_hop = lookup_join(path, pointers.toDF("_at", "_next"), ["_at"])
        path = next_hop.selectExpr("node", "_at AS _before", "_next AS _at")
    representative = (
        f"IF(xxhash64({seed}, _at) < xxhash64({seed}, _before), _at, _before)"
    )
    return path.selectExpr("node", f"{representative} AS component")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            mapping.selectExpr(f"node AS {endpoint}", f"component AS _{endpoint}"),
            [endpoint],
        )
    cross_edges = edges.filter("_a <> _b")
    return cross_edges.selectExpr(
        "least(_a, _b) AS a", "greatest(_a, _b) AS b"
    ).distinct()
