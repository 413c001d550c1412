"""Test the lookup of loans affected by corrections, in a table too large to broadcast."""

import pytest

from lendframe import open_store
from lendframe.plans.updates.corrections import (
    apply_loan_corrections,
    find_reachable_pool_prefixes,
)
from tests.support.plans import (
    measure_writes,
    count_rows_read,
    scaled_down_session,
    shuffled_rows,
)
from tests.support.tables import (
    multiset,
    table_multiset,
    index_by,
    copy,
    day,
    make_df,
    loan,
    member,
)

CORRECTION_SCHEMA = """edit_id long, loan_id long, kind string,
                 isbn long, copy_no long, member_id long, due_date date"""
HISTORICAL_LOANS = [loan(n, n, 1, n) for n in range(100, 5000)]


def make_large_store(spark, library, loans):
    copies = [copy(1, n) for n in range(1, 6)]
    tables = library(members=[member(1), member(2)], copies=copies, loans=loans)
    return open_store(scaled_down_session(spark, task_rows=200_000), tables.root)


def test_validating_corrections_scans_loans_twice_without_shuffling_them(
    spark, library, monkeypatch
):
    loans = [loan(1), loan(2, 1, 2, 2), *HISTORICAL_LOANS]
    tables = make_large_store(spark, library, loans)
    metrics = measure_writes(
        monkeypatch,
        lambda df: (count_rows_read(df, "loans.parquet"), shuffled_rows(df)),
    )
    outcome = apply_loan_corrections(
        tables, make_df(tables.spark, CORRECTION_SCHEMA, [(1, 1, "copy", 1, 2)])
    )

    assert index_by(outcome.report, "edit_id", "reject_reason") == {1: "copy_out"}
    read_counts, shuffle_counts = zip(*metrics)
    assert sum(read_counts) == 2 * len(loans) and max(shuffle_counts) < 100


def test_corrections_handle_null_keys_duplicate_rows_and_unknown_loans(spark, library):
    unchanged = [
        *[loan(2, 1, 2, 2)] * 2,
        loan(None, 1, 3, 2),
        *[loan(4, 1, 4)] * 2,
        *HISTORICAL_LOANS,
    ]
    tables = make_large_store(
        spark, library, [loan(1), *[loan(5, None, None, None)] * 2, *unchanged]
    )
    cases = [
        ((1, "copy", 1, 2), "copy_out"),
        ((1, "copy", 1, 3), None),
        ((4, "reopen", None, None, None, day(9)), "business_key"),
        ((5, "member", None, None, 2), None),
    ]
    rows = [(n, *values) for n, (values, _) in enumerate(cases)]
    unmatched_rows = [
        (10, 99, "reopen"),
        (11, 99, "copy", 1, 3),
        (12, None, "copy", 1, 5),
    ]
    corrections_df = make_df(tables.spark, CORRECTION_SCHEMA, rows + unmatched_rows)
    outcome = apply_loan_corrections(tables, corrections_df)

    reasons = index_by(outcome.report, "edit_id", "reject_reason")
    assert reasons == {n: reason for n, (_, reason) in enumerate(cases)}
    corrected = [loan(1, 1, 3), *[loan(5, None, None, 2)] * 2]
    assert multiset(outcome.changes["loans"].rows) == table_multiset(
        "loans", [*corrected, *unchanged]
    )
    assert (
        find_reachable_pool_prefixes(tables["loans"], corrections_df)
        .filter("loan_id = 99")
        .isEmpty()
    )


@pytest.mark.parametrize("in_place", [False, True])
def test_batch_too_large_to_broadcast_is_written_in_one_scan(spark, library, in_place):
    unchanged = [*[loan(2, 1, 2, 2)] * 2, loan(None, 1, 5, 2), *HISTORICAL_LOANS]
    loans = [loan(1), *[loan(5, None, None, None)] * 2, *unchanged]
    tables = make_large_store(spark, library, loans)
    if in_place:
        tables = tables.publish({"loans": tables["loans"]})
    edits = [
        (1, "copy", 1, 3),
        (1, "copy", 1, 4),
        (1, "copy", 1, 2),
        (5, "member", None, None, 2),
    ]
    rows = [
        (n, *edit)
        for n, edit in enumerate([*edits, (99, "reopen"), (None, "copy", 1, 5)])
    ]
    outcome = apply_loan_corrections(
        tables, make_df(tables.spark, CORRECTION_SCHEMA, rows).coalesce(1)
    )

    path = "/loans/" if in_place else "loans.parquet"
    assert count_rows_read(outcome.changes["loans"].rows, path) == len(loans)
    corrected = [loan(1, 1, 4), *[loan(5, None, None, 2)] * 2]
    assert multiset(tables.publish(outcome.changes)["loans"]) == table_multiset(
        "loans", [*corrected, *unchanged]
    )
