"""Weighted PageRank by power iteration.

In each iteration, every node sends its score per unit of edge weight to its neighbours, which sum
the incoming messages. The restart mass, including the full score of dangling nodes, is redistributed
in the same iteration, so the error shrinks by at least the damping factor on any graph.

Every node also has a zero-weight self-loop that carries its ``outflow``. This gives the node its
own previous score, avoiding a join with the previous iteration.
"""

from collections.abc import Iterator
from math import ceil, log

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from lendframe.operators.joins import summarize, union_all
from lendframe.operators.neighbours import Columns, Neighbours, Part
from lendframe.session import run_concurrently
from lendframe.sources.scratch import materialize

# Sentinel outflow for dangling nodes. Nonzero, so a score can be divided by it and recovered.
_NO_EDGE = -1


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the ``score`` of each distinct integer ``node`` from ``(source, target, weight)`` edges.

    The L1 error of the scores is below ``tolerance``. With the default settings this is guaranteed
    after 104 iterations; the loop exits early once the change is small enough to prove convergence.
    """
    spark = nodes.sparkSession
    nodes, edges = run_concurrently(
        spark, lambda: materialize(nodes), lambda: materialize(edges)
    )
    node_count, edge_count = run_concurrently(spark, nodes.count, edges.count)
    restart = 1 / max(node_count, 1)
    if edge_count == 0:
        return nodes.selectExpr("node", f"{restart}D AS score")

    out_weights = summarize(edges, ["source"], outflow="double(sum(weight))").toDF(
        "node", "outflow"
    )
    nodes = materialize(
        nodes.join(out_weights, "node", "left").fillna(_NO_EDGE, ["outflow"])
    )
    edges_with_self_loops = union_all(
        [
            edges.selectExpr(
                "source", "target", "double(weight) AS weight", "0D AS outflow"
            ),
            nodes.selectExpr(
                "node AS source", "node AS target", "0D AS weight", "outflow"
            ),
        ]
    )
    scores = nodes.selectExpr("node", "outflow", f"{restart}D AS score")
    non_dangling_mass = nodes.filter("outflow > 0").count() / node_count
    with Neighbours(edges_with_self_loops, "source", "target") as graph:
        for _ in range(ceil(log(tolerance / 2) / log(damping))):
            restart = (1 - damping * non_dangling_mass) / node_count
            scores, non_dangling_mass, max_change = _step(
                scores, graph, damping, restart
            )
            if max_change * damping / (1 - damping) < tolerance:
                break
    null_node_scores = nodes.filter("node IS NULL").selectExpr(
        "node", f"{restart}D AS score"
    )
    return (
        scores.filter("node IS NOT NULL")
        .select("node", "score")
        .union(null_node_scores)
    )


def _step(
    scores: DataFrame, graph: Neighbours, damping: float, restart: float
) -> tuple[DataFrame, float, float]:
    """Return the next scores, their sum over non-dangling nodes, and the max relative change."""
    rates = scores.selectExpr("node AS source", "try_divide(score, outflow) AS rate")
    schema = (
        f"node {graph.types['target']}, outflow double, previous double, share double"
    )
    contributions = graph.exchange(rates, _aggregate_messages, schema)
    if graph.split_edges is not None:
        contributions = summarize(
            contributions,
            ["node"],
            **{name: f"sum({name})" for name in contributions.columns[1:]},
        )
    metrics = Observation()
    observed = contributions.selectExpr(
        "*", f"{restart}D + {damping}D * share AS score"
    ).observe(
        metrics,
        expr("sum(IF(outflow > 0, score, 0)) AS sending"),
        expr("max(abs(previous / score - 1)) AS change"),
    )
    scores = materialize(observed.drop("previous", "share"))
    return scores, metrics.get["sending"], metrics.get["change"]


def _aggregate_messages(part: Part) -> Iterator[Columns]:
    node_indices = part["at"].astype(np.intp)
    rate = np.nan_to_num(part["rate"])
    yield {
        "node": part.nodes,
        "outflow": np.bincount(node_indices, part["outflow"]),
        "previous": np.bincount(node_indices, rate * part["outflow"]),
        "share": np.bincount(node_indices, rate * part["weight"]),
    }
