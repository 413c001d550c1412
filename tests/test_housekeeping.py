"""Test hold settlement and the reading history purge against hand-computed results."""

from decimal import Decimal

from lendframe import open_store
from lendframe.plans.checks.constraints import find_foreign_key_violations
from lendframe.plans.updates.retention import run_reading_history_purge
from lendframe.plans.updates.settlement import run_hold_settlement
from lendframe.sources import scratch
from tests.support.tables import multiset, table_multiset, copy, day, hold, loan, member


def assert_unchanged(before, after, *table_names):
    for name in table_names:
        assert multiset(after[name]) == multiset(before[name])
        assert set(after.folders(name)) >= set(before.folders(name))


def test_hold_settlement_updates_statuses_and_is_idempotent(spark, library):
    def returned_loan(loan_id, copy_no, member_id, loan_day, return_day):
        return loan(
            loan_id,
            1,
            copy_no,
            member_id,
            loan_date=day(loan_day),
            return_date=day(return_day),
        )

    loans = [
        returned_loan(n, 1, 1, loan_day, -1)
        for n, loan_day in ((1, -31), (2, -20), (4, -30), (3, -30))
    ]
    loans += [
        returned_loan(5, 2, 9, -40, -15),
        returned_loan(6, 3, 9, -40, -14),
        returned_loan(7, 5, 1, 1, 2),
    ]
    loans += [returned_loan(8, 4, 9, -60, -50), loan(9, copy_no=4, member_id=9)]
    cases = [
        (hold(1, copy_no=1, hold_date=day(-30)), "fulfilled", 3, None),
        (hold(2, copy_no=1, hold_date=day(-29)), "fulfilled", 2, None),
        (hold(3, copy_no=2, hold_date=day(-30)), "cancelled", None, day(-15)),
        (hold(4, copy_no=3, hold_date=day(-30)), "active", None, day(-14)),
        (hold(5, copy_no=4, hold_date=day(-70)), "active", None, None),
        (hold(6, copy_no=5, hold_date=day(-30)), "active", None, day(2)),
        (hold(7, copy_no=None, hold_date=day(-30)), "cancelled", None, day(-30)),
        (hold(8, copy_no=1, hold_date=None), "active", None, day(-1)),
        (hold(9, copy_no=6, hold_date=None), "active", None, None),
    ]
    ignored_holds = [
        hold(10, status=None),
        hold(11, hold_date=day(-30), status="Active"),
    ]
    root = library(
        loans=loans, holds=[*(row for row, *_ in cases), *ignored_holds]
    ).root

    assert multiset(run_hold_settlement(spark, root, root)) == multiset(
        (row["hold_id"], *result) for row, *result in cases
    )
    after_first_run = open_store(spark, root)
    settled_holds = [row | {"status": status} for row, status, *_ in cases]
    assert multiset(after_first_run["holds"]) == table_multiset(
        "holds", settled_holds + ignored_holds
    )
    assert set(multiset(run_hold_settlement(spark, root, root).select("status"))) == {
        ("active",)
    }
    assert_unchanged(after_first_run, open_store(spark, root), "holds")


def test_purge_anonymizes_old_settled_rows_without_writing_history_to_scratch(
    spark, library, monkeypatch
):
    old_date, cutoff = day(-366), day(-365)
    expired_loans = [
        loan(n, member_id=key, return_date=old_date)
        for n, key in enumerate((1, 1, 2, 9))
    ]
    retained_loans = [
        loan(10, member_id=2, return_date=cutoff),
        loan(11, member_id=2, return_date=old_date, amount_due=Decimal("-0.01")),
        loan(12, member_id=2, return_date=old_date, amount_due=None),
        loan(13, member_id=None, return_date=old_date),
    ]
    expired_holds = [
        hold(n, member_id=n, hold_date=old_date, status="cancelled") for n in (3, 4)
    ]
    retained_holds = [
        hold(5, member_id=4, hold_date=old_date),
        hold(6, member_id=4, status="fulfilled"),
    ]
    source = library(
        members=map(member, range(1, 6)),
        copies=[copy(1, 1)],
        loans=expired_loans + retained_loans,
        holds=expired_holds + retained_holds,
    )
    original_write = scratch.write_parquet
    scratch_columns = set()

    def spy_write_parquet(df, *args):
        scratch_columns.update(df.columns)
        original_write(df, *args)

    monkeypatch.setattr(scratch, "write_parquet", spy_write_parquet)
    report = run_reading_history_purge(spark, source.root, source.root)
    assert scratch_columns == set(report.columns)
    assert multiset(report) == multiset(
        [
            (1, "removed", 2, 0, 0, 0),
            (2, "kept", 1, 3, 0, 0),
            (3, "removed", 0, 0, 1, 0),
            (4, "kept", 0, 0, 1, 2),
            (5, "kept", 0, 0, 0, 0),
            (9, "unknown", 1, 0, 0, 0),
        ]
    )

    run_reading_history_purge(spark, source.root, source.root)
    after_first_run, after_second_run = (
        open_store(spark, source.root, version) for version in (1, 2)
    )
    rows_by_table = {
        "loans": (expired_loans, retained_loans),
        "holds": (expired_holds, retained_holds),
    }
    for name, (expired, retained) in rows_by_table.items():
        anonymized = [row | {"member_id": None} for row in expired]
        assert multiset(after_first_run[name]) == table_multiset(
            name, anonymized + retained
        )
    assert multiset(after_first_run["members"]) == table_multiset(
        "members", map(member, (2, 4, 5))
    )
    assert multiset(find_foreign_key_violations(after_first_run)) <= multiset(
        find_foreign_key_violations(source)
    )
    assert_unchanged(after_first_run, after_second_run, "members", "loans", "holds")
