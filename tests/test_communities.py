"""Test that community detection never collects a node table to the driver, at any level."""

from lendframe import open_store
from lendframe.plans.discovery.reading import detect_reading_communities
from tests.support.plans import (
    get_executed_operators,
    measure_writes,
    scaled_down_session,
)
from tests.support.tables import book, loan, member


def broadcast_rows(rows):
    exchanges = get_executed_operators(rows, "BroadcastExchange")
    return [node.metrics().apply("numOutputRows").value() for node in exchanges]


def test_broadcasts_do_not_exceed_task_row_limit(spark, library, monkeypatch):
    member_book_pairs = [(m, m // 5 * 5 + n) for m in range(400) for n in range(5)]
    tables = library(
        members=map(member, range(400)),
        books=map(book, range(400)),
        loans=[loan(n, isbn, 1, m) for n, (m, isbn) in enumerate(member_book_pairs)],
    )
    session = scaled_down_session(spark, task_rows=100, broadcast_bytes=10 << 20)
    broadcast_counts = measure_writes(monkeypatch, broadcast_rows)
    nodes_df = detect_reading_communities(open_store(session, tables.root))

    assert max(sum(broadcast_counts, broadcast_rows(nodes_df))) <= 100
    assert {(row.node_id // 5, row.community_id) for row in nodes_df.collect()} == {
        (group, 5 * group + 4) for group in range(80)
    }
