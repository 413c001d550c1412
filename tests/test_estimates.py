"""Test that sketches stay within their error bounds and samples have the exact expected size."""

from collections import Counter
from math import ceil

import pytest
from lendframe.plans.reports import estimates
from lendframe.plans.reports.collection import run_shelf_audit_sample
from tests.support.tables import multiset, index_by, sql_rows

LOANS_WITH_GENRE_SQL = (
    "loans JOIN (SELECT DISTINCT isbn, genre FROM books) USING (isbn)"
)


@pytest.fixture(params=["sample_dir", "unruly_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_borrowers(spark, folder):
    exact = sql_rows(
        folder,
        f"""SELECT genre, year(loan_date) AS loan_year, count(*), count(DISTINCT member_id)
            FROM {LOANS_WITH_GENRE_SQL}
            WHERE genre IS NOT NULL AND member_id IS NOT NULL AND loan_date IS NOT NULL
            GROUP BY genre, ROLLUP (loan_year)""",
    )
    rows = estimates.run_approx_distinct_borrowers(spark, folder).collect()
    estimated = {row[:3]: row[3] for row in rows}
    assert estimated == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


@pytest.mark.parametrize("window_days", [90, 25])
def test_rolling_active_members(spark, folder, window_days):
    exact = sql_rows(
        folder,
        f"""WITH used AS (FROM loans WHERE member_id IS NOT NULL),
            calendar AS (
                SELECT unnest(generate_series(min(loan_date), DATE '2021-04-12', INTERVAL 1 DAY))
                           ::DATE AS day
                FROM used)
            SELECT day, count(DISTINCT member_id)
            FROM calendar LEFT JOIN used ON loan_date BETWEEN day - {window_days - 1} AND day
            GROUP BY day""",
    )
    series = estimates.run_approx_rolling_active_members(
        spark, folder, window_days=window_days
    )
    assert index_by(series, "calendar_date", "active_members") == pytest.approx(
        dict(exact), rel=0.05
    )


def test_loan_length_quantiles(spark, folder):
    query = f"SELECT genre, list(return_date - loan_date) FROM {LOANS_WITH_GENRE_SQL}"
    lengths = dict(
        sql_rows(folder, f"{query} WHERE return_date > loan_date GROUP BY genre")
    )
    rows = estimates.run_approx_loan_length_quantiles(spark, folder).collect()

    assert multiset(row[:2] for row in rows) == multiset(
        (g, len(days)) for g, days in lengths.items()
    )
    for genre, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in lengths[genre]
            assert (
                sum(days < value for days in lengths[genre]) / count
                <= probability + 0.005
            )
            assert (
                sum(days <= value for days in lengths[genre]) / count
                >= probability - 0.005
            )


def test_shelf_audit_samples_exact_quota_of_eligible_copies_per_genre(spark, folder):
    eligible = sql_rows(
        folder,
        """SELECT DISTINCT isbn, copy_no, genre
           FROM copies JOIN books USING (isbn)
           ANTI JOIN (FROM loans WHERE return_date IS NULL) USING (isbn, copy_no)
           WHERE copy_no IS NOT NULL""",
    )
    genre_counts = Counter(genre for _, _, genre in eligible)
    sampled = run_shelf_audit_sample(spark, folder).collect()

    assert multiset(row[:3] for row in sampled) <= multiset(eligible)
    assert multiset(row[2:] for row in sampled) == {
        item: ceil(item[1] / 50) for item in genre_counts.items()
    }
