"""A PageRank iteration must shuffle packed scores rather than one row per node or edge."""

import pytest

from lendframe.operators.pagerank import pagerank
from tests.support.plans import measure_writes, scaled_down_session, shuffled_rows
from tests.support.tables import index_by, make_df
from tests.test_graphs import exact_pagerank


def test_iteration_shuffles_one_row_per_task_pair(spark, monkeypatch):
    session = scaled_down_session(spark, task_rows=500)
    nodes = session.range(2000).toDF("node")
    edges = session.range(32_000).selectExpr(
        "id % 2000 AS source", "(id + id DIV 2000 + 1) % 2000 AS target", "1L AS weight"
    )
    shuffle_counts = measure_writes(monkeypatch, shuffled_rows)
    scores = index_by(pagerank(nodes, edges), "node", "score")

    assert scores == pytest.approx(dict.fromkeys(range(2000), 1 / 2000), rel=1e-7)
    assert shuffle_counts[-1] <= 2 * 4 * 4


def test_scores_account_for_self_loops_and_null_nodes(spark):
    nodes = [None, 1, 2]
    edges = [(1, 1, 1), (1, 2, 1)]
    scores = pagerank(
        make_df(spark, "node long", zip(nodes)),
        make_df(spark, "source long, target long, weight long", edges),
    )
    assert index_by(scores, "node", "score") == pytest.approx(
        exact_pagerank(nodes, edges), rel=1e-7
    )
