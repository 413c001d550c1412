"""Daily loan demand forecasting by genre."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.joins import summarize
from lendframe.plans.shared import count_by_genre
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider

FORECAST_START = date(2021, 3, 15)

# Window lengths in days. Each is a whole number of weeks, so weekdays are weighted equally.
_MONTH, _HALF_YEAR, _YEAR = 28, 182, 364


def genre_demand_forecast(
    tables: TableProvider, start: date = FORECAST_START, horizon_days: int = _MONTH
) -> DataFrame:
    """Forecast daily loans per genre from ``start``, using only loans before that date.

    Individual genres are too noisy to estimate their own seasonality. The daily level and
    day-of-week factors are instead estimated for the whole library, then allocated to genres by
    their share of loans over the last year.
    """
    history = tables["loans"].filter(f"loan_date < DATE '{start}'")
    day_offsets = history.selectExpr(
        "isbn", f"datediff(loan_date, DATE '{start}') AS day"
    )
    daily_counts = materialize(
        count_by_genre(day_offsets, tables, "day").filter("genre IS NOT NULL")
    )

    in_last_year = f"day >= {-_YEAR}"
    weekday_exprs = ", ".join(
        _loan_count_expr(f"{in_last_year} AND pmod(day, 7) = {day}") for day in range(7)
    )
    level, weekday_counts = daily_counts.selectExpr(
        _daily_forecast_expr(), f"array({weekday_exprs})"
    ).first()
    annual_count = max(sum(weekday_counts), 1)
    weekday_forecasts = ", ".join(
        f"{level * 7 * count / annual_count}D" for count in weekday_counts
    )

    shares = summarize(
        daily_counts,
        ["genre"],
        share=f"{_loan_count_expr(in_last_year)} / {annual_count}",
    )
    return shares.selectExpr(
        "*", f"explode(sequence(0, {horizon_days - 1})) AS day"
    ).selectExpr(
        "genre",
        f"date_add(DATE '{start}', day) AS calendar_date",
        f"share * array({weekday_forecasts})[day % 7] AS forecast",
    )


def _daily_forecast_expr() -> str:
    """Build a SQL expression for the daily level, averaging a recent and a seasonal estimate.

    The recent estimate is last month's mean, which ignores seasonality. The seasonal estimate is
    the mean for the same weeks a year ago, scaled by year-over-year growth, which misses recent
    changes. Falls back to the recent estimate if the history is too short for the seasonal one.
    """
    recent = _daily_mean_expr(-_MONTH, _MONTH)
    lookback_start = -_YEAR - _HALF_YEAR
    current_mean, prior_year_mean = (
        _daily_mean_expr(first_day, _HALF_YEAR)
        for first_day in (-_HALF_YEAR, lookback_start)
    )
    seasonal = f"{_daily_mean_expr(-_YEAR - 7, _MONTH + 14)} * try_divide({current_mean}, {prior_year_mean})"
    return f"coalesce(IF(min(day) <= {lookback_start}, ({recent} + {seasonal}) / 2, NULL), {recent})"


def _daily_mean_expr(first_day: int, num_days: int) -> str:
    return f"{_loan_count_expr(f'day >= {first_day} AND day < {first_day + num_days}')} / {num_days}"


def _loan_count_expr(condition: str) -> str:
    return f"coalesce(sum(row_count) FILTER (WHERE {condition}), 0)"


def run_genre_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    horizon_days: int = _MONTH,
) -> DataFrame:
    """Forecast the daily loans of each genre for the coming weeks."""
    return genre_demand_forecast(open_store(spark, data_dir), start, horizon_days)
