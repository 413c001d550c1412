"""Close fulfilled and uncollected holds so that they no longer count toward the hold cap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendframe.functions.conditions import first_matching_label
from lendframe.operators.bloom import prefilter_for_join
from lendframe.operators.joins import lookup_join, semi_join, summarize
from lendframe.operators.ordered import as_of_join
from lendframe.plans.outcome import Outcome
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import COPY_KEY, HOLDS, IS_ACTIVE, IS_OPEN
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.sources.writes import Patch
from lendframe.spec import TableProvider

_COPY_MEMBER_KEY = [*COPY_KEY, "member_id"]


def settle_holds(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY, pickup_days: int = 14
) -> Outcome:
    """Compute the new ``status``, fulfilling ``loan_id`` and ``ready_since`` of each active hold.

    A hold is fulfilled by the member's first loan of the copy between the hold date and today.
    Otherwise, if the copy is not on loan, the hold is ready from the later of the hold date and
    the copy's last return. It is cancelled once it has been ready for more than ``pickup_days``.
    """
    active_holds = materialize(tables["holds"].filter(IS_ACTIVE))
    today = f"DATE '{policy.today}'"
    loans = prefilter_for_join(tables["loans"], active_holds, COPY_KEY)
    holder_loans = semi_join(
        loans.filter(f"loan_date <= {today}"), active_holds, _COPY_MEMBER_KEY
    )
    pickups = materialize(
        summarize(
            holder_loans, [*_COPY_MEMBER_KEY, "loan_date"], loan_id="min(loan_id)"
        )
    )
    holds_with_loan = as_of_join(
        active_holds,
        pickups,
        _COPY_MEMBER_KEY,
        "hold_date",
        "loan_date",
        "loan",
        forward=True,
    )

    copy_availability = summarize(
        loans, COPY_KEY, is_out=f"bool_or({IS_OPEN})", last_return="max(return_date)"
    )
    is_ready = "loan IS NULL AND is_out IS NOT TRUE"
    holds_with_ready_date = lookup_join(
        holds_with_loan, copy_availability, COPY_KEY
    ).selectExpr(
        *HOLDS.columns,
        "loan.loan_id",
        f"IF({is_ready}, greatest(hold_date, last_return), NULL) AS ready_since",
    )
    status_conditions = {
        "fulfilled": "loan_id IS NOT NULL",
        "cancelled": f"datediff({today}, ready_since) > {pickup_days}",
    }
    updated_holds = materialize(
        holds_with_ready_date.withColumn(
            "status", first_matching_label(status_conditions, "active")
        )
    )
    closed_holds = updated_holds.filter(~expr(IS_ACTIVE))
    return Outcome(
        updated_holds.select("hold_id", "status", "loan_id", "ready_since"),
        {"holds": Patch(tables["holds"], closed_holds.select("hold_id"), closed_holds)},
    )


def run_hold_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    pickup_days: int = 14,
) -> DataFrame:
    """Mark active holds as fulfilled if checked out, or as cancelled if not collected in time."""
    tables = open_store(spark, data_dir)
    return settle_holds(tables, policy, pickup_days).publish(tables, output_dir)
