"""Member reports: account status, overdue notices and cohort retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from lendframe.functions.fines import elapsed_fine
from lendframe.functions.text import ordered_string_agg
from lendframe.operators.joins import lookup_join, summarize
from lendframe.plans.shared import get_editions, filter_known_members, open_loans
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import IS_ACTIVE, IS_OPEN, MONEY
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider


def member_accounts(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each member's open and overdue loans, active holds, balance and eligibility flags."""
    loan_stats = summarize(
        tables["loans"],
        ["member_id"],
        open_loans=f"count_if({IS_OPEN})",
        overdue_loans=f"count_if({IS_OPEN} AND due_date < DATE '{policy.today}')",
        balance="sum(amount_due)",
    )
    hold_counts = summarize(
        tables["holds"].filter(IS_ACTIVE), ["member_id"], active_holds="count(*)"
    )
    accounts = (
        tables["members"]
        .join(loan_stats, "member_id", "left")
        .join(hold_counts, "member_id", "left")
    )
    metric_cols = ["open_loans", "overdue_loans", "active_holds", "balance"]
    filled = accounts.selectExpr(
        "member_id", *(f"coalesce({c}, 0) AS {c}" for c in metric_cols)
    )
    return filled.selectExpr(
        "*",
        f"open_loans < {policy.loan_cap} AS can_borrow",
        f"active_holds < {policy.hold_cap} AS can_hold",
    )


def overdue_notices(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per member with overdue open loans, including the accrued fines."""
    today = lit(policy.today)
    overdue = filter_known_members(
        open_loans(tables).filter(col("due_date") < today), tables
    )
    with_titles = lookup_join(overdue, get_editions(tables, "title"), ["isbn"])
    return with_titles.groupBy("member_id").agg(
        count("*").alias("overdue_loans"),
        datediff(today, F.min("due_date")).alias("max_days"),
        F.sum(elapsed_fine("due_date", today, policy)).cast(MONEY).alias("accrued"),
        ordered_string_agg("title", "; ", ["due_date", "loan_id"]).alias("titles"),
    )


def member_cohort_retention(tables: TableProvider) -> DataFrame:
    """Compute monthly retention for member cohorts defined by the month of their first loan."""
    dated_loans = tables["loans"].filter("loan_date IS NOT NULL")
    member_months = summarize(
        dated_loans, ["member_id"], months="collect_set(trunc(loan_date, 'month'))"
    )
    activity = filter_known_members(member_months, tables).selectExpr(
        "array_min(months) AS cohort_month", "explode(months) AS month"
    )
    counts = summarize(activity, ["cohort_month", "month"], active_members="count(*)")
    with_cohort_size = counts.selectExpr(
        "cohort_month",
        "int(months_between(month, cohort_month)) AS months_since",
        "active_members",
        "first(active_members) OVER (PARTITION BY cohort_month ORDER BY month) AS cohort_size",
    )
    return with_cohort_size.selectExpr("*", "active_members / cohort_size AS retention")


def run_member_accounts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report each member's loans, holds and balance, and whether they may borrow or reserve."""
    return member_accounts(open_store(spark, data_dir), policy)


def run_overdue_notices(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Prepare a notice for each member with overdue loans, listing the titles."""
    return overdue_notices(open_store(spark, data_dir), policy)


def run_member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many members still borrow in each month after their first loan."""
    return member_cohort_retention(open_store(spark, data_dir))
