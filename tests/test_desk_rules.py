"""Scenario tests for the checkout, hold and return rules."""

from decimal import Decimal

import pytest

from lendframe import DayCount, Policy, open_store
from lendframe.plans.desk.checkouts import (
    run_checkout_batch_abort,
    run_checkout_batch_skip,
)
from lendframe.plans.desk.holds import run_hold_batch_abort
from lendframe.plans.desk.returns import run_return_batch
from tests.support.tables import (
    multiset,
    index_by,
    copy,
    day,
    hold,
    loan,
    member,
    request,
)


@pytest.fixture
def desk(library):
    """Member 1 has copies 1-10 on loan, member 2 has holds on 1-3, and 11-30 are available."""

    def with_requests(*requests):
        return library(
            members=map(member, (1, 2, 3)),
            copies=[copy(1, no) for no in range(1, 31)],
            loans=[
                loan(1, copy_no=1, loan_date=day(-21), due_date=day(-7)),
                *(
                    loan(no, copy_no=no, loan_date=day(-2), due_date=day(12))
                    for no in range(2, 11)
                ),
            ],
            holds=[hold(no, copy_no=no, member_id=2) for no in (1, 2, 3)],
            desk_requests=requests,
        ).root

    return with_requests


def get_reject_reasons(report_df):
    return index_by(report_df, "request_id", "reject_reason")


def test_valid_checkout_batch_is_appended_with_defaults(spark, desk, tmp_path):
    data_dir = desk(
        request(8, "checkout", 12, 3), request(5, "checkout", 11, 3, loan_date=day(-9))
    )
    report_df = run_checkout_batch_abort(spark, data_dir, str(tmp_path))

    assert multiset(report_df) == multiset([(5, None, True), (8, None, True)])
    loans_df = open_store(spark, str(tmp_path))["loans"]
    assert loans_df.count() == 12
    assert multiset(loans_df.filter("loan_id > 10")) == multiset(
        [
            (11, 1, 11, 3, day(-9), day(14), None, 0),
            (12, 1, 12, 3, day(0), day(14), None, 0),
        ]
    )


def test_invalid_checkout_aborts_entire_batch(spark, desk, tmp_path):
    data_dir = desk(
        request(1, "checkout", 1, 2),
        request(2, "checkout", 11, 1),
        request(3, "checkout", 12, 1, loan_date=day(-9), return_date=day(-1)),
        request(4, "checkout", 13, 2, return_date=day(0)),
        *(request(no, "checkout", no, 3) for no in range(20, 31)),
    )
    report_df = run_checkout_batch_abort(spark, data_dir, str(tmp_path))

    failures = {1: "copy_out", 2: "loan_cap", 3: "loan_cap", 4: "dates", 30: "loan_cap"}
    assert get_reject_reasons(report_df) == {**dict.fromkeys(range(20, 30)), **failures}
    store = open_store(spark, str(tmp_path))
    assert (
        "loans" not in store and get_reject_reasons(store["rejected_loans"]) == failures
    )


def test_loan_cap_rejection_leaves_copy_available_for_next_request(spark, desk):
    data_dir = desk(
        *(request(member_id, "checkout", 11, member_id) for member_id in (1, 2, 3))
    )
    report_df = run_checkout_batch_skip(spark, data_dir)
    assert multiset(report_df) == multiset(
        [(1, "loan_cap", None), (2, None, 12), (3, "copy_out", None)]
    )


def test_holds_require_checked_out_copy_and_member_below_hold_cap(spark, desk):
    data_dir = desk(
        request(1, "hold", 4, 2),
        request(2, "hold", 4, 2, status="cancelled"),
        request(3, "hold", 11, 2),
        request(4, "hold", None, 3),
        request(5, "hold", 11, 3, status=None),
        request(6, "hold", 4, 1),
    )
    expected = {
        1: "hold_cap",
        2: "hold_cap",
        3: "not_out",
        4: "not_out",
        5: None,
        6: None,
    }
    assert get_reject_reasons(run_hold_batch_abort(spark, data_dir)) == expected


def test_valid_hold_batch_is_appended(spark, desk):
    data_dir = desk(request(1, "hold", 4, 3, hold_date=day(0)))
    run_hold_batch_abort(spark, data_dir, output_dir=data_dir)
    new_holds_df = open_store(spark, data_dir)["holds"].filter("hold_id > 3")
    assert multiset(new_holds_df) == multiset([(4, 1, 4, 3, day(0), "active")])


@pytest.mark.parametrize(
    "day_count, next_month_fine", [(DayCount.DAY_OF_MONTH, 0), (DayCount.ELAPSED, 4)]
)
def test_returns_are_fined_once(spark, desk, tmp_path, day_count, next_month_fine):
    data_dir = desk(
        request(1, "return", 1),
        request(2, "return", 1, on=5),
        request(3, "return", 2),
        request(4, "return", 3, on=-2),
        request(5, "return", 3, on=20),
        request(6, "return", 11),
    )
    run_return_batch(spark, data_dir, str(tmp_path), Policy(day_count=day_count))

    store = open_store(spark, str(tmp_path))
    closed = [
        (1, day(0), Decimal("3.50")),
        (2, day(0), 0),
        (3, day(20), next_month_fine),
    ]
    unchanged = [(no, None, 0) for no in range(4, 11)]
    loans_df = store["loans"].select("loan_id", "return_date", "amount_due")
    assert multiset(loans_df) == multiset(closed + unchanged)
    assert get_reject_reasons(store["rejected_returns"]) == {4: "dates"}
