"""Return processing, which closes loans and applies late fines.

A return request has a ``request_id``, a copy key and a ``sent_date``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendframe.functions.fines import late_fine, add_fine
from lendframe.operators.changes import append, update_where
from lendframe.operators.joins import lookup_join, summarize
from lendframe.operators.ordered import as_of_join
from lendframe.plans.desk.requests import get_requests_by_kind
from lendframe.plans.outcome import Outcome
from lendframe.plans.shared import open_loans
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import COPY_KEY, IS_OPEN
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.sources.writes import Replace
from lendframe.spec import TableProvider

IS_CLOSING = "closed_by IS NOT NULL"


def apply_returns(
    tables: TableProvider, returns: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Outcome:
    """Apply returns in order to the stored loans, and report the loans they close.

    Returning a copy that is not on loan is a no-op, not an error.
    """
    loans = open_loans(tables)
    closing_returns = materialize(match_returns_to_copies(loans, returns))
    updated_loans = close_loans(lookup_join(loans, closing_returns, COPY_KEY), policy)
    rejected_returns = lookup_join(returns, closing_returns, COPY_KEY, "inner").filter(
        "closed_by IS NULL OR request_id < closed_by"
    )
    report = updated_loans.filter(IS_CLOSING).selectExpr(
        "loan_id", "closed_by AS request_id", "return_date", "fine", "amount_due"
    )
    changes = {
        "loans": Replace(tables["loans"], IS_OPEN, updated_loans),
        "rejected_returns": rejected_returns.selectExpr(
            *returns.columns, "'dates' AS reject_reason"
        ),
    }
    return Outcome(report, changes)


def match_returns_to_copies(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """For each copy with open loans and returns, find the return that closes all those loans.

    ``loans`` must contain only open loans. The match is the first return dated after the copy's
    latest loan date. ``closed_by`` and ``closed_on`` are null if every return is dated too early.
    """
    latest_loan_dates = summarize(loans, COPY_KEY, lent_on="max(loan_date)")
    valid_date_filter = "FILTER (WHERE lent_on IS NULL OR sent_date > lent_on)"
    return summarize(
        lookup_join(returns, latest_loan_dates, COPY_KEY, "inner"),
        COPY_KEY,
        closed_by=f"min(request_id) {valid_date_filter}",
        closed_on=f"min_by(sent_date, request_id) {valid_date_filter}",
    )


def match_returns_to_checkouts(checkouts: DataFrame, returns: DataFrame) -> DataFrame:
    """For each open checkout, find the return that would close it if it were accepted.

    An accepted checkout is its copy's only open loan, so the match is independent of other
    checkouts: it is the first subsequent return dated after the loan date. Returns are
    pre-aggregated by copy and day, so a checkout is matched against a day's individual returns
    only if its ``request_id`` falls within that day's ID range.
    """
    copy_day_key = [*COPY_KEY, "sent_date"]
    daily_returns = summarize(
        returns, copy_day_key, first_id="min(request_id)", last_id="max(request_id)"
    )
    candidate_days = lookup_join(
        checkouts.select("request_id", *COPY_KEY, "loan_date"),
        daily_returns,
        COPY_KEY,
        "inner",
    ).filter("last_id > request_id AND (loan_date IS NULL OR sent_date > loan_date)")
    # Of the days whose ID range starts after a checkout, only the first matters; prune the rest early.
    tagged_days = candidate_days.selectExpr(
        "*", "IF(first_id < request_id, sent_date, NULL) AS amid"
    )
    first_return_aggs = {
        "first_id": "min(first_id)",
        "sent_date": "min_by(sent_date, first_id)",
    }
    candidate_days = materialize(
        summarize(tagged_days, ["request_id", *COPY_KEY, "amid"], **first_return_aggs)
    )
    in_range_matches = as_of_join(
        candidate_days.filter("first_id < request_id"),
        returns.select(*copy_day_key, "request_id"),
        copy_day_key,
        "request_id",
        "request_id",
        "next_return",
        forward=True,
    )
    candidate_returns = in_range_matches.selectExpr(
        "request_id", "sent_date", "next_return.request_id AS first_id"
    )
    return summarize(
        append(candidate_returns, candidate_days.filter("first_id > request_id")),
        ["request_id"],
        closed_by="min(first_id)",
        closed_on="min_by(sent_date, first_id)",
    )


def close_loans(loans: DataFrame, policy: Policy) -> DataFrame:
    """Close the loans that have a ``closed_on`` date, adding their ``fine`` to the amount due."""
    loans_with_fines = loans.withColumn(
        "fine", late_fine("due_date", "closed_on", policy)
    )
    new_amount_due = add_fine("amount_due", col("fine"))
    updates = {"return_date": col("closed_on"), "amount_due": new_amount_due}
    return update_where(loans_with_fines, IS_CLOSING, updates)


def run_return_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Close the open loans of the returned copies and add the late fines."""
    tables = open_store(spark, data_dir)
    returns = get_requests_by_kind(tables["desk_requests"], "return", policy)
    return apply_returns(tables, returns, policy).publish(tables, output_dir)
