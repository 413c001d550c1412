"""Test that replaying desk requests and listing changed loans do not shuffle the loan history."""

import pytest

from lendframe import open_store
from lendframe.plans.desk.replay import replay_requests
from lendframe.sources.scratch import materialize
from lendframe.sources.store import OverlayTables
from lendframe.streaming.lending import touched_loans
from tests.support.plans import measure_writes, scaled_down_session, shuffled_rows
from tests.support.tables import (
    multiset,
    index_by,
    copy,
    day,
    make_df,
    loan,
    member,
    request,
)

STORED_ROW_COUNT = 30_000


@pytest.fixture
def tables(spark, library):
    new_checkouts = [
        request(n, "checkout", copy_no=n, member_id=n) for n in range(1, 2000)
    ]
    duplicate_checkout = request(
        2000, "checkout", copy_no=0, member_id=0, loan_date=day(-10)
    )
    tables = library(
        members=map(member, range(2000)),
        copies=(copy(1, n) for n in range(2000)),
        loans=(
            loan(n, 1, n % 200, n // 200, return_date=day(-5))
            for n in range(STORED_ROW_COUNT)
        ),
        desk_requests=[*new_checkouts, duplicate_checkout],
    )
    return open_store(scaled_down_session(spark, task_rows=200_000), tables.root)


def test_backdated_checkout_in_large_batch_is_rejected_as_duplicate(
    tables, monkeypatch
):
    shuffle_counts = measure_writes(monkeypatch, shuffled_rows)
    outcomes = index_by(
        replay_requests(tables, tables["desk_requests"]).outcomes,
        "request_id",
        "outcome",
    )
    assert outcomes == {
        **dict.fromkeys(range(1, 2000), "accepted"),
        2000: "business_key",
    }
    assert max(shuffle_counts) < STORED_ROW_COUNT


@pytest.mark.parametrize(
    "added", [[], [(STORED_ROW_COUNT - 1, 7), (STORED_ROW_COUNT - 1, None)]]
)
def test_touched_loans_are_filtered_before_join(tables, added):
    touched_df = make_df(
        tables.spark, "loan_id long, checkout_id long", [(3, None), *added]
    )
    result_df = touched_loans(
        OverlayTables({"touched_loans": materialize(touched_df)}, tables)
    )
    expected = [(3, None, 3), (None, 7, 199)] if added else [(3, None, 3)]
    assert multiset(
        result_df.select("stored_loan_id", "checkout_id", "copy_no")
    ) == multiset(expected)
    assert shuffled_rows(result_df) < 100
