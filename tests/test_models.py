"""Test that the models beat simple baselines on held-out data without post-cutoff leakage."""

from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from lendframe import open_store
from lendframe.plans.models.demand import genre_demand_forecast
from lendframe.plans.models.genres import genre_from_title
from lendframe.plans.models.risks import late_return_risk, member_lapse_risk
from lendframe.plans.models.segments import member_segments
from tests.support.background import precompute_in_background
from tests.support.tables import multiset, sql_rows

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "unruly"])


@pytest.fixture(scope="module")
def folders(sample_dir, unruly_dir):
    return {"sample": sample_dir, "unruly": unruly_dir}


@pytest.fixture(scope="module")
def predicted(request, spark, folders):
    yield from precompute_in_background(
        request, lambda model, data: model(open_store(spark, folders[data])).collect()
    )


def area_under_curve(scores: dict, labels: dict) -> float:
    is_positive = np.array(list(labels.values()))
    ranks = pd.Series([scores[key] for key in labels]).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@parametrize_datasets
@pytest.mark.parametrize("model", [late_return_risk])
def test_late_return_risk(predicted, folders, model, data):
    rows = predicted(model=model, data=data)
    query = "SELECT loan_id, return_date > due_date FROM loans WHERE loan_date >= '2020-10-01'"
    labels = dict(sql_rows(folders[data], query))
    risks = dict(rows)

    assert sorted(row.loan_id for row in rows) == sorted(labels)
    assert all(0 <= risk <= 1 for risk in risks.values())
    if data == "sample":
        known_labels = {
            key: label for key, label in labels.items() if label is not None
        }
        assert area_under_curve(risks, known_labels) >= 0.7
        assert (
            abs(np.mean([risks[key] - known_labels[key] for key in known_labels]))
            <= 0.03
        )


@parametrize_datasets
@pytest.mark.parametrize("model", [member_lapse_risk])
def test_member_lapse_risk(predicted, folders, model, data):
    rows = predicted(model=model, data=data)
    query = """
        SELECT member_id, NOT bool_or(loan_date BETWEEN '2021-01-01' AND '2021-03-31')
        FROM loans SEMI JOIN members USING (member_id)
        GROUP BY member_id HAVING bool_or(year(loan_date) = 2020)
    """
    labels = dict(sql_rows(folders[data], query))

    assert sorted(row.member_id for row in rows) == sorted(labels)
    assert all(0 <= row.risk <= 1 for row in rows)
    if data == "sample":
        assert area_under_curve(dict(rows), labels) >= 0.7


@parametrize_datasets
@pytest.mark.parametrize("model", [member_segments])
def test_member_segments(predicted, folders, model, data):
    rows = predicted(model=model, data=data)
    features_query = """
        SELECT member_id, count(*), count(*) FILTER (return_date > due_date) / count(*),
               DATE '2021-04-12' - max(loan_date)
        FROM loans SEMI JOIN members USING (member_id)
        WHERE loan_date <= '2021-04-12' GROUP BY member_id
    """
    assert multiset(row[:4] for row in rows) == multiset(
        sql_rows(folders[data], features_query)
    )

    features = pd.DataFrame(
        [
            (np.log1p(n), late_rate, np.log1p(recency))
            for _, n, late_rate, recency, _ in rows
        ]
    )
    features = (features - features.mean()) / features.std(ddof=0)
    segments = np.array([row.segment for row in rows])
    squared_errors = (features - features.groupby(segments).transform("mean")) ** 2
    assert set(segments) == set(range(5))
    assert squared_errors.to_numpy().sum() <= 0.45 * (features**2).to_numpy().sum()


@parametrize_datasets
@pytest.mark.parametrize("model", [genre_from_title])
def test_genre_from_title(predicted, folders, model, data):
    rows = predicted(model=model, data=data)
    query = (
        "SELECT DISTINCT isbn, genre, genre IS NULL OR edition_year >= 2015 FROM books"
    )
    books = sql_rows(folders[data], query)

    assert multiset(row[:2] for row in rows) == multiset(
        book[:2] for book in books if book[2]
    )
    assert {row.predicted_genre for row in rows} <= {
        book[1] for book in books if not book[2]
    }
    if data == "sample":
        assert (
            np.mean([row.genre == row.predicted_genre for row in rows if row.genre])
            >= 0.75
        )


def loans_per_genre_and_day(folder: str) -> Counter:
    query = """
        SELECT genre, loan_date
        FROM loans JOIN (SELECT DISTINCT isbn, genre FROM books) USING (isbn)
        WHERE genre IS NOT NULL AND loan_date IS NOT NULL
    """
    return Counter(sql_rows(folder, query))


@parametrize_datasets
@pytest.mark.parametrize("model", [genre_demand_forecast])
def test_forecast_covers_every_known_genre_and_day(predicted, folders, model, data):
    rows = predicted(model=model, data=data)
    start = date(2021, 3, 15)
    genres = {
        genre for genre, day in loans_per_genre_and_day(folders[data]) if day < start
    }
    forecast_dates = [start + timedelta(offset) for offset in range(28)]

    assert multiset(row[:2] for row in rows) == multiset(
        product(genres, forecast_dates)
    )
    assert all(0 <= row.forecast < np.inf for row in rows)


def forecast_error_vs_baseline(spark, folder: str, start: date) -> float:
    actual = loans_per_genre_and_day(folder)
    rows = genre_demand_forecast(open_store(spark, folder), start).collect()
    lookback_dates = [start - timedelta(lag) for lag in range(1, 29)]
    baseline = {
        row.genre: sum(actual[row.genre, day] for day in lookback_dates) / 28
        for row in rows
    }
    error = sum(abs(actual[genre, day] - forecast) for genre, day, forecast in rows)
    return error / sum(
        abs(actual[genre, day] - baseline[genre]) for genre, day, _ in rows
    )


def test_forecast_beats_trailing_mean_in_every_season(spark, sample_dir):
    start_dates = (
        date(2020, 6, 17),
        date(2020, 9, 14),
        date(2020, 12, 14),
        date(2021, 3, 15),
    )
    error_ratios = [
        forecast_error_vs_baseline(spark, sample_dir, start) for start in start_dates
    ]
    assert max(error_ratios) < 1 and np.mean(error_ratios) < 0.95


def test_forecast_beats_trailing_mean_by_wide_margin_on_high_volume_data(
    spark, data_root
):
    folder = str(data_root / "sf0.1")
    start = date(2021, 3, 15)
    loan_counts = loans_per_genre_and_day(folder)
    assert (
        sum(
            count
            for (_, day), count in loan_counts.items()
            if 0 <= (day - start).days < 28
        )
        >= 2000
    )
    assert forecast_error_vs_baseline(spark, folder, start) < 0.8
