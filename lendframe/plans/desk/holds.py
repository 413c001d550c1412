"""Batch hold processing. A batch has a unique ``request_id`` and the hold columns."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import any_of, first_matching_label
from lendframe.operators.constraints import with_orphan_flags
from lendframe.operators.joins import with_match_flag
from lendframe.operators.quota import with_limit_reached_flags, with_used_slots
from lendframe.plans.desk.requests import (
    insert_accepted,
    insert_atomically,
    get_requests_by_kind,
)
from lendframe.plans.desk.rules import (
    HOLD_REJECT_CONDITIONS,
    UNIQUE_HOLD_LIMIT,
    hold_cap,
)
from lendframe.plans.outcome import Outcome
from lendframe.plans.shared import open_loans
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import COPY_KEY, HOLDS
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider

# True if a hold passes every check that is independent of other holds.
_IS_VALID_HOLD = "NOT " + any_of(
    HOLD_REJECT_CONDITIONS[reason]
    for reason in ("status", "not_out", "unknown_copy", "unknown_member")
)


def place_holds_atomically(
    tables: TableProvider, batch: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Outcome:
    """Insert the batch atomically: one rejected request aborts the whole batch.

    Each request is validated as if all earlier ones had been accepted.
    """
    limits = [hold_cap(policy), UNIQUE_HOLD_LIMIT]
    flagged = with_limit_reached_flags(
        _with_lookup_flags(tables, batch), tables["holds"], limits, "request_id"
    )
    validated = flagged.select(
        *batch.columns,
        first_matching_label(HOLD_REJECT_CONDITIONS).alias("reject_reason"),
    )
    return insert_atomically(tables["holds"], HOLDS, validated)


def place_each_hold(
    tables: TableProvider, batch: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Outcome:
    """Insert the batch as if processed sequentially, skipping rejected requests."""
    validated = validate_holds_in_order(
        _with_lookup_flags(tables, batch), tables["holds"], policy
    )
    return insert_accepted(
        tables["holds"], HOLDS, validated.select(*batch.columns, "reject_reason")
    )


def validate_holds_in_order(
    requests: DataFrame, existing_holds: DataFrame, policy: Policy
) -> DataFrame:
    """Add a ``reject_reason`` to requests that already have ``copy_out`` and the orphan flags.

    No iteration is needed: requests with the same business key belong to the same member, and a
    member who reaches the cap stays at it. Below the cap, the first valid request for each key is
    accepted. Once the cap is reached, all of the member's later requests are rejected.
    """
    with_duplicate_flag = with_limit_reached_flags(
        requests, existing_holds, [UNIQUE_HOLD_LIMIT], "request_id", _IS_VALID_HOLD
    )
    accepted_below_cap = f"{_IS_VALID_HOLD} AND NOT {UNIQUE_HOLD_LIMIT.name}"
    flagged = with_limit_reached_flags(
        materialize(with_duplicate_flag),
        existing_holds,
        [hold_cap(policy)],
        "request_id",
        accepted_below_cap,
    )
    return flagged.select(
        *requests.columns,
        first_matching_label(HOLD_REJECT_CONDITIONS).alias("reject_reason"),
    )


def hold_quota(
    tables: TableProvider, batch: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check only the hold cap, returning each request's prior active hold count and rejection flag."""
    cap = hold_cap(policy)
    with_counts = with_used_slots(
        batch, tables["holds"], cap, "request_id", "active_before"
    )
    rejected_expr = f"active_before >= {cap.capacity} AS rejected"
    return with_counts.selectExpr(
        "request_id", "member_id", "active_before", rejected_expr
    )


def _with_lookup_flags(tables: TableProvider, batch: DataFrame) -> DataFrame:
    flagged = with_orphan_flags(batch, HOLDS, tables)
    return materialize(
        with_match_flag(flagged, open_loans(tables), COPY_KEY, "copy_out", batch)
    )


def run_hold_batch_abort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Insert the pending holds atomically and report each rejected request."""
    tables = open_store(spark, data_dir)
    outcome = place_holds_atomically(
        tables, get_requests_by_kind(tables["desk_requests"], "hold", policy), policy
    )
    report = outcome.publish(tables, output_dir)
    return report.select("request_id", "status", "reject_reason", "committed")


def run_hold_batch_skip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Insert the pending holds in order, skipping rejected requests and reporting their reasons."""
    tables = open_store(spark, data_dir)
    outcome = place_each_hold(
        tables, get_requests_by_kind(tables["desk_requests"], "hold", policy), policy
    )
    report = outcome.publish(tables, output_dir)
    return report.select("request_id", "status", "reject_reason", "hold_id")


def run_hold_quota(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply only the cap on active holds to the pending hold requests."""
    tables = open_store(spark, data_dir)
    return hold_quota(
        tables, get_requests_by_kind(tables["desk_requests"], "hold", policy), policy
    )
