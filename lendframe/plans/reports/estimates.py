"""Statistics computed from mergeable per-partition sketches and histograms."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.intervals import fill_missing_days
from lendframe.operators.joins import summarize, union_all
from lendframe.operators.quantiles import summarize_histogram
from lendframe.plans.shared import count_by_genre, with_genre
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.session import map_concurrently
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_MEMBER_SKETCH = "hll_sketch_agg(member_id, 14)"
_BLOCK_DAYS = 10


def approx_distinct_borrowers(tables: TableProvider) -> DataFrame:
    """Count loans and estimate distinct borrowers per genre and year; a null year is all years."""
    loans = tables["loans"].filter("member_id IS NOT NULL AND loan_date IS NOT NULL")
    enriched_loans = with_genre(loans, tables).selectExpr(
        "*", "year(loan_date) AS loan_year"
    )
    sketches = summarize(
        enriched_loans.filter("genre IS NOT NULL"),
        ["genre", "loan_year"],
        loans="count(*)",
        sketch=_MEMBER_SKETCH,
    )
    with_all_years = sketches.selectExpr(
        "genre", "explode(array(loan_year, NULL)) AS loan_year", "loans", "sketch"
    )
    return summarize(
        with_all_years,
        ["genre", "loan_year"],
        loan_count="sum(loans)",
        borrowers="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def approx_rolling_active_members(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY, window_days: int = 90
) -> DataFrame:
    """Estimate distinct borrowers over the trailing ``window_days`` for every day up to today.

    Daily sketches are merged into trailing blocks, and blocks into windows, which takes far
    fewer merges than adding each day to each of its windows. Overlapping blocks are safe because
    HyperLogLog unions are idempotent.
    """
    loans = tables["loans"].filter(
        f"member_id IS NOT NULL AND loan_date <= DATE '{policy.today}'"
    )
    activity = loans.selectExpr("loan_date AS calendar_date", "member_id")
    sketches = summarize(activity, ["calendar_date"], sketch=_MEMBER_SKETCH)
    block_days = min(_BLOCK_DAYS, window_days)
    for lags in (
        range(block_days),
        [*range(0, window_days - block_days, block_days), window_days - block_days],
    ):
        shifted_dates = ", ".join(f"date_add(calendar_date, {lag})" for lag in lags)
        exploded = sketches.selectExpr(
            f"explode(array({shifted_dates})) AS calendar_date", "sketch"
        )
        sketches = summarize(
            exploded, ["calendar_date"], sketch="hll_union_agg(sketch)"
        )
    daily_estimates = sketches.selectExpr(
        "calendar_date", "hll_sketch_estimate(sketch) AS active_members"
    )
    return fill_missing_days(daily_estimates, "calendar_date", policy.today).fillna(0)


def approx_loan_length_quantiles(tables: TableProvider) -> DataFrame:
    """Compute the median, 90th and 99th percentile of loan duration in days per genre.

    For integer durations, a histogram is smaller and faster than a quantile sketch, and is exact.
    """
    returned_loans = tables["loans"].filter("return_date > loan_date")
    durations = returned_loans.selectExpr(
        "isbn", "datediff(return_date, loan_date) AS days"
    )
    histogram = count_by_genre(durations, tables, "days")
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    return summarize_histogram(histogram, ["genre"], "days", percentiles).selectExpr(
        "genre", "row_count AS loan_count", *percentiles
    )


def approx_heavy_keys(tables: TableProvider, one_in: int = 1000) -> DataFrame:
    """Find the books and members that account for at least ``1 / one_in`` of all loans.

    A fixed-size frequent-items sketch selects the candidates, and a second scan counts only those
    keys individually, so the many low-frequency keys are never shuffled.
    """
    loans = tables["loans"]

    def find_heavy_hitters(column: str) -> DataFrame:
        keys = loans.filter(f"{column} IS NOT NULL").selectExpr(
            f"{column} AS key_value"
        )
        candidates = keys.freqItems(["key_value"], support=0.5 / one_in).first()[0]
        in_list = ", ".join(["NULL", *(f"{key}L" for key in candidates)])
        masked_keys = keys.selectExpr(
            f"IF(key_value IN ({in_list}), key_value, NULL) AS key_value"
        )
        counts = summarize(
            masked_keys, ["key_value"], estimated_loans="count(*)"
        ).selectExpr(
            f"'{column}' AS column_name", "*", "sum(estimated_loans) OVER () AS total"
        )
        return counts.filter(
            f"key_value IS NOT NULL AND estimated_loans * {one_in} >= total"
        )

    return union_all(
        map_concurrently(loans.sparkSession, find_heavy_hitters, ["isbn", "member_id"])
    )


def run_approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct borrowers of each genre, per year and overall."""
    return approx_distinct_borrowers(open_store(spark, data_dir))


def run_approx_rolling_active_members(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    window_days: int = 90,
) -> DataFrame:
    """Estimate the daily number of distinct borrowers over a rolling window."""
    return approx_rolling_active_members(
        open_store(spark, data_dir), policy, window_days
    )


def run_approx_loan_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan duration percentiles per genre, to assess how well the loan period fits."""
    return approx_loan_length_quantiles(open_store(spark, data_dir))


def run_approx_heavy_keys(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the books and member accounts with a disproportionate share of all loans."""
    return approx_heavy_keys(open_store(spark, data_dir), one_in)
