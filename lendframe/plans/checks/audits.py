"""Audits of historical loans and holds for compliance with the lending rules."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import all_present, any_null, first_matching_label
from lendframe.functions.fines import elapsed_fine, late_fine
from lendframe.operators.intervals import compute_concurrency, find_overlaps
from lendframe.operators.joins import anti_join, summarize, with_match_count
from lendframe.operators.ordered import as_of_join
from lendframe.plans.shared import days_out, open_loans
from lendframe.policy import DEFAULT_POLICY, DayCount, Policy
from lendframe.schema import COPY_KEY, IS_ACTIVE
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider


def find_holds_without_loan(tables: TableProvider) -> DataFrame:
    """Return active holds whose copy is not on loan, with the book's count of copies on loan."""
    copies_on_loan = (
        open_loans(tables).filter(all_present(COPY_KEY)).select(*COPY_KEY).distinct()
    )
    active_holds = (
        tables["holds"].filter(IS_ACTIVE).select("hold_id", *COPY_KEY, "member_id")
    )
    unmatched_holds = anti_join(active_holds, copies_on_loan, COPY_KEY)
    return with_match_count(
        unmatched_holds, copies_on_loan, ["isbn"], "other_copies_out"
    )


def late_fine_audit(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each returned loan's fine under both day-count methods and the unexplained amount."""
    returned_loans = tables["loans"].filter(all_present(["due_date", "return_date"]))
    day_of_month_policy = replace(policy, day_count=DayCount.DAY_OF_MONTH)
    loans_with_fines = returned_loans.withColumns(
        {
            "rule_fine": late_fine("due_date", "return_date", day_of_month_policy),
            "elapsed_fine": elapsed_fine("due_date", "return_date", policy),
        }
    )
    verdict = first_matching_label(
        {"over": "rule_fine > elapsed_fine", "under": "rule_fine < elapsed_fine"},
        "same",
    )
    return loans_with_fines.withColumn("verdict", verdict).selectExpr(
        "loan_id",
        "rule_fine",
        "elapsed_fine",
        "verdict",
        "amount_due - rule_fine AS unexplained",
    )


def loan_cap_history(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each member's peak concurrent loans, first peak date and days over the cap."""
    loan_intervals = days_out(tables["loans"].filter("member_id IS NOT NULL"), policy)
    return summarize(
        compute_concurrency(loan_intervals, ["member_id"]),
        ["member_id"],
        peak_loans="max(level)",
        peak_date="min_by(first_day, struct(-level, first_day))",
        days_over_cap=f"sum(IF(level > {policy.loan_cap}, days, 0))",
    )


def overlapping_loans(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each pair of overlapping loans of the same copy, with the overlap in days."""
    loan_intervals = days_out(tables["loans"].filter(all_present(COPY_KEY)), policy)
    return find_overlaps(loan_intervals, COPY_KEY, "loan_id").selectExpr(
        "id_a AS loan_id_a",
        "id_b AS loan_id_b",
        *COPY_KEY,
        "first_day",
        "datediff(end_day, first_day) AS overlap_days",
    )


def hold_placement_audit(tables: TableProvider) -> DataFrame:
    """Join each hold to its copy's latest loan as of the hold date and classify the hold."""
    holds = tables["holds"].select("hold_id", *COPY_KEY, "member_id", "hold_date")
    loans = tables["loans"].select(
        *COPY_KEY, "loan_date", "loan_id", "member_id", "return_date"
    )
    verdict = first_matching_label(
        {
            "incomplete": any_null([*COPY_KEY, "hold_date"]),
            "never_lent": "loan IS NULL",
            "on_shelf": "loan.return_date <= hold_date",
            "own_loan": "loan.member_id = member_id",
        },
        "out",
    )
    holds_with_loan = as_of_join(
        holds, loans, COPY_KEY, "hold_date", "loan_date", "loan"
    )
    return holds_with_loan.select("hold_id", "loan.loan_id", verdict.alias("verdict"))


def run_hold_requires_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored active holds on copies that are available to borrow."""
    return find_holds_without_loan(open_store(spark, data_dir))


def run_late_fine_audit(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the day-of-month fine with the elapsed-days fine and the stored amount."""
    return late_fine_audit(open_store(spark, data_dir), policy)


def run_loan_cap_history(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find each member's peak number of concurrent loans and the days spent above the cap."""
    return loan_cap_history(open_store(spark, data_dir), policy)


def run_overlapping_loans(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find overlapping loans of the same copy, which no constraint detects."""
    return overlapping_loans(open_store(spark, data_dir), policy)


def run_hold_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each held copy was on loan on the day the hold was placed."""
    return hold_placement_audit(open_store(spark, data_dir))
