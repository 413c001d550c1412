"""Tests for the circulation rollup on a loans table that exceeds the per-task row limit."""

from lendframe.jobs import load_equivalent_sql
from lendframe.plans.reports.circulation import run_circulation_rollup
from tests.support.plans import max_shuffle_partitions, scaled_down_session
from tests.support.tables import multiset, book, day, loan, member, sql_rows


def test_large_skewed_rollup_uses_many_partitions_and_matches_sql(spark, library):
    tables = library(
        members=[
            member(m, city=["Northby", "Southby", None][m % 3]) for m in range(900)
        ],
        books=[book(1), book(2, genre="Verse"), book(3, genre=None)],
        loans=[
            loan(n, n % 5, 1, [0, n % 1000, None][n % 3], loan_date=day(-n % 800 - 900))
            for n in range(20_000)
        ],
    )
    totals_df = run_circulation_rollup(
        scaled_down_session(spark, task_rows=200), tables.root
    )
    assert max_shuffle_partitions(totals_df) >= 40
    assert multiset(totals_df) == multiset(
        sql_rows(tables.root, load_equivalent_sql(run_circulation_rollup))
    )
