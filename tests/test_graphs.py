import random

import numpy as np
import pytest

from lendframe.operators import pagerank as ranking
from lendframe.operators.graphs import connected_components, resolve_chains
from lendframe.operators.pagerank import pagerank
from lendframe.plans.discovery.connections import run_read_next_rank
from lendframe.plans.discovery.reading import detect_reading_communities
from tests.support.tables import (
    multiset,
    book,
    index_by,
    make_df,
    loan,
    member,
    sql_rows,
)


def exact_pagerank(nodes, edges):
    """Compute reference PageRank scores by solving the linear system directly."""
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[target], node_index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


def test_connected_components_of_long_chain_star_and_pair(strained):
    chain = random.Random(0).sample(range(1000, 5000), 300)
    edges = [*zip(chain, chain[1:]), *((0, leaf) for leaf in range(1, 200))]
    edges += [(-1, -2), (-2, -1), (-3, -3), (-4, None)]
    components = connected_components(make_df(strained, "a long, b long", edges))
    labels = index_by(components, "node", "component")

    groups = {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }
    assert groups == {frozenset(chain), frozenset(range(200)), frozenset([-1, -2])}


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(40)]
    cyclic_edges = [(100, 101), (101, 100), (102, 100), (103, 103)]
    resolved_df = resolve_chains(
        make_df(spark, "source long, target long", chain + cyclic_edges)
    )
    expected = [(n, 40, 40 - n) for n, _ in chain] + [
        (n, None, None) for n, _ in cyclic_edges
    ]
    assert multiset(resolved_df) == multiset(expected)


def test_pagerank_with_hub_node_split_across_tasks(strained):
    rng = random.Random(0)
    nodes = list(range(150))
    edges = {(0, target) for target in range(1, 140)}
    edges |= {(rng.randrange(100), rng.randrange(140)) for _ in range(900)}
    weighted_edges = [
        (source, target, rng.randint(1, 5)) for source, target in sorted(edges)
    ]
    scores = pagerank(
        make_df(strained, "node long", zip(nodes)),
        make_df(strained, "source long, target long, weight long", weighted_edges),
    )
    expected = exact_pagerank(nodes, weighted_edges)
    assert index_by(scores, "node", "score") == pytest.approx(expected, rel=1e-7)


@pytest.mark.parametrize(
    "links",
    [[], [(0, 1)], [(0, 1), (1, 2)], [(0, 1), (1, 0), (2, 0)]],
    ids=["no edge", "one edge", "1% linked", "a trap"],
)
def test_pagerank_converges_when_most_nodes_are_isolated(spark, monkeypatch, links):
    original_step, step_calls = ranking._step, []
    monkeypatch.setattr(
        ranking, "_step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    nodes = range(200)
    edges = [(*link, 1) for link in links]
    scores = pagerank(
        make_df(spark, "node long", zip(nodes)),
        make_df(spark, "source long, target long, weight long", edges),
    )
    assert index_by(scores, "node", "score") == pytest.approx(
        exact_pagerank(nodes, edges), rel=1e-7
    )
    assert len(step_calls) <= 104


def test_read_next_rank_matches_pagerank_of_consecutive_loans(spark, unruly_dir):
    nodes = [
        isbn for (isbn,) in sql_rows(unruly_dir, "SELECT DISTINCT isbn FROM books")
    ]
    edges_query = """
        SELECT lag(isbn) OVER (PARTITION BY member_id ORDER BY loan_date, loan_id) AS origin,
               isbn, 1
        FROM loans SEMI JOIN books USING (isbn)
        WHERE member_id IS NOT NULL AND loan_date IS NOT NULL
        QUALIFY origin <> isbn
    """
    expected = exact_pagerank(nodes, sql_rows(unruly_dir, edges_query))
    scores = index_by(run_read_next_rank(spark, unruly_dir), "isbn", "score")
    assert scores == pytest.approx(expected, rel=1e-7)


def test_communities_are_based_on_loans_not_genres(library):
    # Members 1-8 read books 1-5 and members 9-16 books 6-10. Everyone reads book 11.
    isbns_by_member = {
        m: [*(range(1, 6) if m <= 8 else range(6, 11)), 11] for m in range(1, 17)
    }
    edges = [(m, isbn) for m, isbns in isbns_by_member.items() for isbn in isbns]
    edges += [(None, 1), (1, None), (99, 1), (1, 99)]
    genres = ["Saga"] * 3 + ["Verse", None] + ["Verse"] * 4 + ["Saga", "Saga"]
    tables = library(
        members=map(member, isbns_by_member),
        books=[book(isbn, genre=genre) for isbn, genre in enumerate(genres, 1)] * 2,
        loans=[loan(n, isbn, 1, m) for n, (m, isbn) in enumerate(edges)],
    )
    rows = detect_reading_communities(tables).collect()
    community_ids = {(row.node_type, row.node_id): row.community_id for row in rows}

    assert len(rows) == len(community_ids) == 16 + 11
    assert community_ids["member", 1] != community_ids["member", 9]
    for m, isbns in isbns_by_member.items():
        assert {community_ids["book", isbn] for isbn in isbns[:-1]} == {
            community_ids["member", m]
        }
    assert all(0.5 <= row.affinity <= 1 for row in rows)


@pytest.mark.parametrize(
    "genres, bestsellers",
    [(["Saga"], []), (["Saga", "Verse", None, "Epic"], []), (["Saga"], [99])],
    ids=["one genre", "genres across groups", "a book that all read"],
)
def test_three_separate_groups_form_three_communities(library, genres, bestsellers):
    edges = [(m, isbn) for m in range(15) for isbn in range(15) if m // 5 == isbn // 5]
    edges += [(m, isbn) for m in range(15) for isbn in bestsellers]
    tables = library(
        members=map(member, range(15)),
        books=[
            book(isbn, genre=genres[isbn % len(genres)]) for isbn in [*range(15), 99]
        ],
        loans=[loan(n, isbn, 1, m) for n, (m, isbn) in enumerate(edges)],
    )
    nodes = detect_reading_communities(tables).filter("node_id <> 99")
    node_counts = multiset(nodes.selectExpr("node_id DIV 5", "community_id"))
    assert (
        list(node_counts.values()) == [10] * 3
        and len({community for _, community in node_counts}) == 3
    )
