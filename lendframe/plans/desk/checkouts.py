"""Batch checkout processing. A batch has a unique ``request_id`` and the loan columns."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import any_of, first_matching_label
from lendframe.operators.admission import admit_in_order, with_rejection_flags
from lendframe.operators.constraints import with_orphan_flags
from lendframe.operators.quota import with_limit_reached_flags, with_used_slots
from lendframe.plans.desk.requests import (
    insert_accepted,
    insert_atomically,
    get_requests_by_kind,
)
from lendframe.plans.desk.rules import (
    CHECKOUT_REJECT_CONDITIONS,
    COPY_OUT_LIMIT,
    UNIQUE_LOAN_LIMIT,
    loan_cap,
)
from lendframe.plans.outcome import Outcome
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import LOANS
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider

# True if a checkout passes every check that is independent of other requests.
IS_VALID_CHECKOUT = "NOT " + any_of(
    CHECKOUT_REJECT_CONDITIONS[reason]
    for reason in ("dates", "unknown_copy", "unknown_member")
)


def check_out_all(
    tables: TableProvider, batch: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Outcome:
    """Insert the batch atomically: one rejected request aborts the whole batch.

    Each request is validated as if all earlier ones had been accepted, so only the first failure
    is definitive. Later failures may cascade from it.
    """
    batch = materialize(batch)
    limits = [loan_cap(policy), UNIQUE_LOAN_LIMIT, COPY_OUT_LIMIT]
    flagged = with_limit_reached_flags(batch, tables["loans"], limits, "request_id")
    validated = _with_reject_reason(
        with_orphan_flags(flagged, LOANS, tables, batch), batch
    )
    return insert_atomically(tables["loans"], LOANS, validated)


def check_out_each(
    tables: TableProvider, batch: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Outcome:
    """Insert the batch as if processed sequentially, skipping rejected requests."""
    prepared = materialize(with_orphan_flags(batch, LOANS, tables))
    limits = dict.fromkeys(
        [loan_cap(policy), UNIQUE_LOAN_LIMIT, COPY_OUT_LIMIT], tables["loans"]
    )
    flagged = with_rejection_flags(
        prepared, admit_in_order(prepared, limits, "request_id", IS_VALID_CHECKOUT)
    )
    return insert_accepted(tables["loans"], LOANS, _with_reject_reason(flagged, batch))


def loan_quota(
    tables: TableProvider, batch: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check only the loan cap, returning each request's prior open loan count and rejection flag."""
    cap = loan_cap(policy)
    with_counts = with_used_slots(
        batch, tables["loans"], cap, "request_id", "open_before"
    )
    rejected_expr = f"open_before >= {cap.capacity} AS rejected"
    return with_counts.selectExpr(
        "request_id", "member_id", "open_before", rejected_expr
    )


def _with_reject_reason(flagged: DataFrame, batch: DataFrame) -> DataFrame:
    return flagged.select(
        *batch.columns,
        first_matching_label(CHECKOUT_REJECT_CONDITIONS).alias("reject_reason"),
    )


def run_checkout_batch_abort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Insert the pending checkouts atomically and report each rejected request."""
    tables = open_store(spark, data_dir)
    outcome = check_out_all(
        tables,
        get_requests_by_kind(tables["desk_requests"], "checkout", policy),
        policy,
    )
    return outcome.publish(tables, output_dir).select(
        "request_id", "reject_reason", "committed"
    )


def run_checkout_batch_skip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Insert the pending checkouts in order; rejected ones claim neither a copy nor loan quota."""
    tables = open_store(spark, data_dir)
    outcome = check_out_each(
        tables,
        get_requests_by_kind(tables["desk_requests"], "checkout", policy),
        policy,
    )
    return outcome.publish(tables, output_dir).select(
        "request_id", "reject_reason", "loan_id"
    )


def run_loan_quota(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply only the cap on open loans to the pending checkouts."""
    tables = open_store(spark, data_dir)
    return loan_quota(
        tables,
        get_requests_by_kind(tables["desk_requests"], "checkout", policy),
        policy,
    )
