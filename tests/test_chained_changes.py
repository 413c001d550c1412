"""Test edits, deletes and key changes in one nightly run, on tables too large to broadcast."""

import pytest

from lendframe import open_store
from lendframe.operators.bloom import bloom_filter_rows_any
from lendframe.plans.updates import nightly
from lendframe.plans.updates.nightly import StageContext, revise_rows
from lendframe.policy import DEFAULT_POLICY
from lendframe.schema import RECORD_SPECS
from lendframe.sources.writes import added
from tests.support.plans import (
    get_executed_operators,
    measure_writes,
    count_rows_read,
    scaled_down_session,
)
from tests.support.tables import (
    multiset,
    table_multiset,
    book,
    copy,
    make_df,
    hold,
    loan,
    member,
)

KEY_CHANGES = [
    ("delete", "members", {"member_id": 2}),
    ("rekey", "copies", {"isbn": 1, "copy_no": 1, "new_isbn": 1, "new_copy_no": 7}),
    ("rekey", "books", {"isbn": 1, "new_isbn": -1}),
    ("rekey", "members", {"member_id": 1, "new_member_id": -1}),
]


def test_writing_chained_changes_scans_loans_at_most_twice(spark, library):
    loans = [loan(n, n, 1, n) for n in range(1, 5000)]
    tables = library(
        members=[member(1), member(2)],
        books=[book(1)],
        copies=[copy(1, 1)],
        loans=loans,
        loan_edits=[{"edit_id": n, "loan_id": n, "new_amount_due": 7} for n in (1, 2)],
        key_changes=[
            {"change_id": change_id, "kind": kind, "target_table": table, **keys}
            for change_id, (kind, table, keys) in enumerate(KEY_CHANGES)
        ],
    )
    tables = open_store(scaled_down_session(spark, task_rows=200_000), tables.root)
    store = tables.publish({name: tables[name] for name in RECORD_SPECS})
    pending = {"loan_edits": {"loans"}, "key_changes": {"copies", "books", "members"}}
    (outcome,) = revise_rows(StageContext(store, store, pending, DEFAULT_POLICY))

    revised_df = outcome.changes["loans"].rows
    assert multiset(revised_df) == table_multiset(
        "loans", [loan(1, -1, 7, -1, amount_due=7), *loans[2:]]
    )
    rows_read = sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in get_executed_operators(revised_df, "Scan")
    )
    assert rows_read < 2 * len(loans) + 100


@pytest.fixture
def night_of(spark, library):
    """Return a factory for a context with ``KEY_CHANGES``, three edits and given loans and holds."""

    def make_context(**lending_tables):
        tables = library(
            members=[member(1), member(2)],
            books=[book(1)],
            copies=[copy(1, 1), copy(1, 2)],
            loan_edits=[
                {"edit_id": edit_id, "loan_id": loan_id, "new_amount_due": 7}
                for edit_id, loan_id in enumerate((1, 2, None))
            ],
            key_changes=[
                {"change_id": change_id, "kind": kind, "target_table": table, **keys}
                for change_id, (kind, table, keys) in enumerate(KEY_CHANGES)
            ],
            **lending_tables,
        )
        tables = open_store(scaled_down_session(spark, task_rows=200_000), tables.root)
        store = tables.publish({name: tables[name] for name in RECORD_SPECS})
        pending = {
            "loan_edits": {"loans"},
            "key_changes": {"copies", "books", "members"},
        }
        return StageContext(store, store, pending, DEFAULT_POLICY)

    return make_context


def test_chained_changes_find_affected_loans_in_one_scan(night_of, monkeypatch):
    loans = [loan(n, n, 1, n) for n in range(1, 5000)]
    context = night_of(loans=loans)
    read_counts = measure_writes(monkeypatch, lambda df: count_rows_read(df, "/loans/"))
    revise_rows(context)
    assert sum(read_counts) == len(loans)


def test_chained_changes_handle_null_keys_orphans_and_duplicate_ids(night_of):
    unchanged = [loan(n, n, 1, n) for n in range(10, 5000)]
    unchanged += [loan(None, 8, 8, 8), loan(5, 1, None, None), loan(6, 1, 9, 9)]
    deleted = [loan(3, 9, 9, 2), loan(3, 8, 8, 8)]
    holds = [hold(n, n, 1, n) for n in range(10, 5000)]
    context = night_of(
        loans=[
            *unchanged,
            *deleted,
            *[loan(1), loan(4, 1, 2, None)] * 2,
            loan(7, None, None, 1),
        ],
        holds=[*holds, hold(1), hold(2, None, None, 2)],
    )
    (outcome,) = revise_rows(context)

    rekeyed = [
        loan(1, -1, 7, -1, amount_due=7),
        *[loan(4, -1, 2, None)] * 2,
        loan(7, None, None, -1),
    ]
    assert multiset(outcome.changes["loans"].rows) == table_multiset(
        "loans", [*unchanged, *rekeyed]
    )
    assert multiset(outcome.changes["holds"].rows) == table_multiset(
        "holds", [*holds, hold(1, -1, 7, -1)]
    )


def test_bloom_filter_preserves_row_counts_when_multiple_key_tables_match(spark):
    matching_rows = [(1, 1), (1, 1), (1, None), (None, 1)]
    df = make_df(spark, "a long, b long", [*matching_rows, (2, 2), (None, None)])
    key_dfs = [
        make_df(spark, "a int", [(1,), (1,)]),
        make_df(spark, "b long", [(1,)]),
        df.limit(0),
    ]
    assert multiset(bloom_filter_rows_any(df, key_dfs)) == multiset(matching_rows)


def test_first_nightly_run_loads_max_ids_before_inserting(spark, library, monkeypatch):
    tables = library(members=[member(-5)], loans=[loan(7), loan(None)])
    max_ids = {}

    def capture_max_ids(context):
        max_ids.update(context.issued)
        return []

    monkeypatch.setattr(nightly, "STAGES", (nightly.take_over, capture_max_ids))
    nightly.run_nightly_update(spark, tables.root)
    assert max_ids == {"member_id": -5, "author_id": 0, "loan_id": 7, "hold_id": 0}


def test_large_directory_is_selected_when_sampling_misses_its_only_match(
    spark, tmp_path
):
    session = scaled_down_session(spark, task_rows=10)
    store = open_store(session, str(tmp_path))
    for start in (0, 2000, 4000):
        store = store.publish({"numbers": added(session.range(start, start + 2000))})

    part = store.part("numbers", lambda df: df.filter("id < 2000 OR id = 4321"))
    assert multiset(part.rows) == multiset(zip([*range(2000), *range(4000, 6000)]))
