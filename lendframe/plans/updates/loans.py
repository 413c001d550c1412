"""Updates to stored loans: individual edits, due date history, and bulk renewals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from lendframe.functions.conditions import first_matching_label
from lendframe.functions.fines import elapsed_fine, late_fine, add_fine
from lendframe.operators.changes import update_where
from lendframe.operators.joins import (
    lookup_join,
    semi_join,
    summarize,
    union_all,
    with_group_aggregates,
)
from lendframe.operators.ordered import with_running_aggregates
from lendframe.plans.outcome import IS_ACCEPTED, IS_REJECTED, Outcome
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import IS_OPEN, LOANS, MONEY
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store, resolve_output_store
from lendframe.sources.writes import Patch, Replace


def merge_edits(
    loans: DataFrame, edits: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Outcome:
    """Apply edits in ``edit_id`` order, and report the final values of each edited loan.

    The first edit that sets an open loan's return date triggers any late fine. The fine is added
    to the amount as it was before that edit, so it overrides an amount set by the same edit.

    Every value comes from the last accepted edit in some range of ids, so plain aggregates
    compute the result of the whole sequence, regardless of how many edits a loan has.
    """
    validated = materialize(_validate_edits(loans, edits))
    closes_loan = f"{IS_ACCEPTED} AND {IS_OPEN} AND new_return_date IS NOT NULL"
    closing_edit_expr = f"min(edit_id) FILTER (WHERE {closes_loan})"
    matched = with_group_aggregates(
        validated.filter("is_stored"), ["loan_id"], closing_edit=closing_edit_expr
    )
    edit_summary = summarize(
        matched,
        list(LOANS.columns),
        last_due=_latest_value_expr("new_due_date"),
        last_return=_latest_value_expr("new_return_date"),
        last_amount=_latest_value_expr("new_amount_due"),
        due_at_closing=_latest_value_expr("new_due_date", "edit_id <= closing_edit"),
        closed_on=_latest_value_expr("new_return_date", "edit_id = closing_edit"),
        amount_before=_latest_value_expr("new_amount_due", "edit_id < closing_edit"),
        amount_after=_latest_value_expr("new_amount_due", "edit_id > closing_edit"),
        accepted_edits=f"count_if({IS_ACCEPTED})",
        rejected_edits=f"count_if({IS_REJECTED})",
    )
    fine = late_fine(coalesce("due_at_closing", "due_date"), "closed_on", policy)
    amount_expr = """IF(fine > 0 AND amount_after IS NULL,
                   coalesce(amount_before, amount_due) + fine,
                   coalesce(last_amount, amount_due))"""
    final_values = {
        "due_date": coalesce("last_due", "due_date"),
        "return_date": coalesce("last_return", "return_date"),
        "amount_due": expr(amount_expr).cast(MONEY),
    }
    count_columns = ["accepted_edits", "rejected_edits"]
    edited = edit_summary.withColumn("fine", fine).withColumns(final_values)
    edited = materialize(edited.selectExpr(*LOANS.columns, *count_columns))
    changes = {
        "loans": Patch(loans, edited.select("loan_id"), edited),
        "rejected_edits": validated.filter(IS_REJECTED).selectExpr(
            *edits.columns, "reject_reason"
        ),
    }
    return Outcome(edited.selectExpr("loan_id", *final_values, *count_columns), changes)


def due_date_history(loans: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each loan's due date, by event time, not arrival order.

    Version 1 is the stored date. An edit that repeats the current date creates no new version.
    """
    due_date_edits = edits.filter("new_due_date IS NOT NULL").selectExpr(
        "loan_id", "edited_at AS valid_from", "edit_id", "new_due_date AS due_date"
    )
    originals = materialize(
        semi_join(loans.select("loan_id", "due_date"), due_date_edits, ["loan_id"])
    )
    timeline = union_all(
        [
            originals,
            lookup_join(due_date_edits, originals, ["loan_id"], "left_semi").distinct(),
        ]
    )
    order_by = ["valid_from", "edit_id"]
    previous_agg = {"previous": ("max", "struct(valid_from, edit_id, due_date)")}
    changes = with_running_aggregates(
        timeline, ["loan_id"], order_by, before=previous_agg
    ).filter("previous IS NULL OR due_date IS DISTINCT FROM previous.due_date")
    versions = with_running_aggregates(
        materialize(changes.drop("previous")),
        ["loan_id"],
        order_by,
        before={"earlier": ("sum", "1")},
        after={"valid_to": ("min", "valid_from")},
    )
    version_no = "int(coalesce(earlier, 0) + 1) AS version_no"
    return versions.selectExpr(
        "loan_id", version_no, "due_date", "valid_from", "valid_to"
    )


def renew_overdue_loans(loans: DataFrame, policy: Policy = DEFAULT_POLICY) -> Outcome:
    """Renew overdue open loans from today, charging a fine for the calendar days already late."""
    is_overdue = f"({IS_OPEN} AND due_date < DATE '{policy.today}') IS TRUE"
    fine = elapsed_fine("due_date", lit(policy.today), policy)
    renewal_values = {
        "due_date": lit(policy.today + timedelta(days=policy.loan_days)),
        "amount_due": add_fine("amount_due", fine),
    }
    updated = update_where(
        loans.selectExpr("*", f"{is_overdue} AS renewed"), "renewed", renewal_values
    )
    report = updated.select("loan_id", "due_date", "amount_due", "renewed")
    return Outcome(report, {"loans": Replace(loans, IS_OPEN, updated.filter(IS_OPEN))})


def _validate_edits(loans: DataFrame, edits: DataFrame) -> DataFrame:
    """Deduplicate the edits, join each to its stored loan, and add a ``reject_reason``.

    An edit must leave both dates after the loan date. If the stored dates are invalid, every edit
    is rejected until one fixes them all. After that, only an edit's own dates need to be valid.
    """
    target_loans = semi_join(loans, edits, ["loan_id"]).selectExpr(
        "*", "true AS is_stored"
    )
    joined = materialize(lookup_join(edits.distinct(), target_loans, ["loan_id"]))
    new_dates_valid = "(least(new_due_date, new_return_date) > loan_date) IS NOT FALSE"
    resulting_dates = (
        "coalesce(new_due_date, due_date), coalesce(new_return_date, return_date)"
    )
    resulting_dates_valid = f"(least({resulting_dates}) > loan_date) IS NOT FALSE"
    first_valid_edit_expr = f"min(edit_id) FILTER (WHERE {resulting_dates_valid})"
    with_first_valid_edit = with_group_aggregates(
        joined, ["loan_id"], mended_by=first_valid_edit_expr
    )
    reason = first_matching_label(
        {
            "unknown_loan": "is_stored IS NULL",
            "dates": f"({new_dates_valid} AND edit_id >= mended_by) IS NOT TRUE",
        }
    )
    return with_first_valid_edit.withColumn("reject_reason", reason)


def _latest_value_expr(column: str, condition: str = "true") -> str:
    """Build SQL for the column's latest non-null value in accepted edits matching ``condition``."""
    sets_column = f"{IS_ACCEPTED} AND {column} IS NOT NULL"
    return f"max_by({column}, edit_id) FILTER (WHERE {sets_column} AND {condition})"


def run_loan_edit_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge renewals, returns and payments into the loans, applying fines to late returns."""
    tables = open_store(spark, data_dir)
    return merge_edits(tables["loans"], tables["loan_edits"], policy).publish(
        tables, output_dir
    )


def run_due_date_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the versioned history of each edited loan's due date."""
    tables = open_store(spark, data_dir)
    history = due_date_history(tables["loans"], tables["loan_edits"])
    return resolve_output_store(tables, output_dir).publish({"due_dates": history})[
        "due_dates"
    ]


def run_bulk_renewal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Renew every overdue loan and charge a fine for the days it is already late."""
    tables = open_store(spark, data_dir)
    return renew_overdue_loans(tables["loans"], policy).publish(tables, output_dir)
