"""Risk models for late returns and member churn."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lendframe.operators.joins import lookup_join, summarize
from lendframe.plans.shared import get_editions, filter_known_members
from lendframe.session import map_concurrently
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider

LATENESS_CUTOFF = date(2020, 10, 1)
LAPSE_CUTOFF = date(2021, 1, 1)

# Smoothing weight per target-encoded column, as a number of loans at the overall late rate.
_PRIOR_LOANS = {"member_id": 5, "isbn": 20, "genre": 50}
_ACTIVE_DAYS = 366
_LAPSE_DAYS = 90


def fit_logistic_regression(
    training_df: DataFrame, feature_cols: Sequence[str]
) -> Column:
    """Fit a logistic regression on ``label`` and return its probability as a column expression.

    Features should span only a few units. They are rounded to one decimal place, and identical
    rows are aggregated into weighted samples. The input is therefore scanned once, and the
    optimizer iterates over a grid whose size does not grow with the input. Returns a constant
    probability unless both classes are present.
    """
    binned = training_df.selectExpr(
        "double(label) AS label",
        *(f"rint(10 * {name}) / 10 AS {name}" for name in feature_cols),
    )
    bin_counts = summarize(binned, binned.columns, examples="count(*)")
    weighted_samples = materialize(bin_counts.orderBy(binned.columns))
    label_counts = dict(weighted_samples.groupBy("label").sum("examples").collect())
    num_samples = sum(label_counts.values())
    if len(label_counts) < 2:
        return lit((label_counts.get(1, 0) + 1) / (num_samples + 2))
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(weighted_samples)
    model = LogisticRegression(
        weightCol="examples", regParam=1 / num_samples, tol=1e-4
    ).fit(assembled)
    # Round to six decimals to remove floating-point noise that depends on summation order.
    terms = [
        f"{weight:.6f}D * {name}"
        for weight, name in zip(model.coefficients, feature_cols)
    ]
    return expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))")


def late_return_risk(
    tables: TableProvider, cutoff: date = LATENESS_CUTOFF
) -> DataFrame:
    """Predict the probability of a late return for each loan made on or after ``cutoff``.

    The model is trained on loans returned before the cutoff. Its features are the loan period and
    the target-encoded member, book and genre. Training rows use leave-one-out encoding, since
    target leakage would otherwise make the model overfit keys with few loans.
    """
    loans = lookup_join(
        tables["loans"], get_editions(tables, "genre"), ["isbn"]
    ).selectExpr(
        "*",
        "ln(1 + greatest(coalesce(datediff(due_date, loan_date), 14), 0)) AS period",
    )
    returned_loans = loans.filter(
        f"loan_date < DATE '{cutoff}' AND return_date < DATE '{cutoff}' AND due_date IS NOT NULL"
    )
    training_df = materialize(
        returned_loans.selectExpr(
            *_PRIOR_LOANS, "period", "int(return_date > due_date) AS label"
        )
    )
    base_rate = training_df.selectExpr(
        "(count_if(label = 1) + 1) / (count(*) + 2)"
    ).first()[0]
    target_stats = map_concurrently(
        loans.sparkSession,
        lambda key: materialize(
            summarize(training_df, [key], seen="count(*)", late="sum(label)")
        ),
        _PRIOR_LOANS,
    )

    def with_log_odds(
        df: DataFrame, excluded_total: str, excluded_late: str
    ) -> DataFrame:
        for (key, prior), stats in zip(_PRIOR_LOANS.items(), target_stats):
            late_count = f"coalesce(late - {excluded_late}, 0) + {prior * base_rate}D"
            total_count = f"coalesce(seen - {excluded_total}, 0) + {prior}"
            log_odds = (
                f"ln(({late_count}) / ({total_count} - ({late_count}))) AS {key}_odds"
            )
            df = lookup_join(df, stats, [key]).selectExpr(*df.columns, log_odds)
        return df

    feature_cols = ["period", *(f"{key}_odds" for key in _PRIOR_LOANS)]
    risk = fit_logistic_regression(
        with_log_odds(training_df, excluded_total="1", excluded_late="label"),
        feature_cols,
    )
    scoring_df = with_log_odds(
        loans.filter(f"loan_date >= DATE '{cutoff}'"),
        excluded_total="0",
        excluded_late="0",
    )
    return scoring_df.select("loan_id", risk.alias("risk"))


def member_lapse_risk(tables: TableProvider, cutoff: date = LAPSE_CUTOFF) -> DataFrame:
    """Predict the churn probability of each member who borrowed in the year before ``cutoff``.

    Churn means taking no loan in the next quarter. The model is trained on a snapshot from one
    year earlier, for which the labels are known.
    """
    history = (
        tables["loans"]
        .filter(f"loan_date < DATE '{cutoff}'")
        .select("member_id", "loan_date")
    )
    visits = materialize(filter_known_members(history.distinct(), tables))
    feature_cols = ["idle", "tenure", "quarter_visits", "year_visits"]
    risk = fit_logistic_regression(
        _build_visit_features(visits, cutoff - timedelta(days=_ACTIVE_DAYS)),
        feature_cols,
    )
    return _build_visit_features(visits, cutoff).select("member_id", risk.alias("risk"))


def _build_visit_features(visits: DataFrame, as_of_date: date) -> DataFrame:
    """Build visit features and a churn label for each member active as of ``as_of_date``."""
    visit_ages = visits.selectExpr(
        "member_id", f"datediff(DATE '{as_of_date}', loan_date) AS age"
    )
    features = summarize(
        visit_ages,
        ["member_id"],
        idle="ln(min(age) FILTER (WHERE age > 0))",
        tenure=f"ln(least(max(age), {2 * _ACTIVE_DAYS}))",
        quarter_visits=f"ln(1 + count_if(age BETWEEN 1 AND {_LAPSE_DAYS}))",
        year_visits=f"ln(1 + count_if(age BETWEEN 1 AND {_ACTIVE_DAYS}))",
        label=f"count_if(age BETWEEN {1 - _LAPSE_DAYS} AND 0) = 0",
    )
    return features.filter("year_visits > 0")


def run_late_return_risk(
    spark: SparkSession, data_dir: str, cutoff: date = LATENESS_CUTOFF
) -> DataFrame:
    """Predict at checkout how likely each loan is to be returned late."""
    return late_return_risk(open_store(spark, data_dir), cutoff)


def run_member_lapse_risk(
    spark: SparkSession, data_dir: str, cutoff: date = LAPSE_CUTOFF
) -> DataFrame:
    """Predict how likely each of last year's borrowers is to churn in the next quarter."""
    return member_lapse_risk(open_store(spark, data_dir), cutoff)
