"""Apply the lending rules to requests as they arrive. Out-of-order requests are quarantined."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import all_present, first_matching_label
from lendframe.operators.bloom import prefilter_for_join
from lendframe.operators.joins import summarize, union_all, with_match_flag
from lendframe.operators.quota import with_limit_reached_flags
from lendframe.plans.desk.replay import replay_requests
from lendframe.plans.desk.requests import get_requests_by_kind
from lendframe.plans.desk.returns import IS_CLOSING, apply_returns
from lendframe.plans.desk.rules import HOLD_REJECT_CONDITIONS, hold_cap
from lendframe.plans.shared import open_loans
from lendframe.policy import DEFAULT_POLICY, DayCount, Policy
from lendframe.schema import COPY_KEY, HOLDS, IS_ACTIVE, LOANS
from lendframe.sources.scratch import materialize
from lendframe.sources.store import ISSUED_IDS_TABLE, OverlayTables, Store, open_store
from lendframe.sources.writes import Changes, added
from lendframe.spec import TableProvider
from lendframe.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

ELAPSED_DAYS_POLICY = replace(DEFAULT_POLICY, day_count=DayCount.ELAPSED)


def apply_desk(
    batch: DataFrame, store: Store, start: TableProvider, policy: Policy
) -> Changes:
    """Apply a batch of requests of all kinds to the current loans and holds."""
    tables = OverlayTables(store, start)
    result = replay_requests(
        tables, batch, policy, store.marks.get(ISSUED_IDS_TABLE, {})
    )
    changed_df = result.loans.filter(f"checkout_id IS NOT NULL OR {IS_CLOSING}")
    return {
        **result.changes(tables),
        "refused_requests": added(result.refused),
        "request_outcomes": added(result.outcomes),
        "touched_loans": added(changed_df.select("loan_id", "checkout_id")),
    }


def touched_loans(tables: TableProvider) -> DataFrame:
    """Return the current state of the loans created or closed by desk requests.

    New loans have the highest ids. Older loans are prefiltered by the closed loan ids before
    the join to avoid shuffling the full history.
    """
    changed_df = tables["touched_loans"]
    loans_df = tables["loans"]
    min_new_id = (
        changed_df.filter("checkout_id IS NOT NULL")
        .selectExpr("min(loan_id)")
        .first()[0]
    )
    is_older = "true" if min_new_id is None else f"loan_id < {min_new_id}"
    closed_ids_df = materialize(changed_df.filter(is_older).select("loan_id"))
    older_df = prefilter_for_join(loans_df.filter(is_older), closed_ids_df, ["loan_id"])
    candidates_df = older_df.union(loans_df.filter(f"NOT {is_older}"))
    checkout_ids_df = summarize(changed_df, ["loan_id"], checkout_id="max(checkout_id)")
    return checkout_ids_df.join(candidates_df, "loan_id").selectExpr(
        "IF(checkout_id IS NULL, loan_id, NULL) AS stored_loan_id",
        "checkout_id",
        *LOANS.supplied_columns,
    )


def bill_returns(
    batch: DataFrame, store: Store, start: TableProvider, policy: Policy
) -> Changes:
    """Close the loans returned in a batch and calculate their fines."""
    result = apply_returns(
        OverlayTables(store, start),
        get_requests_by_kind(batch, "return", policy),
        policy,
    )
    return {"loans": result.changes["loans"], "return_bills": added(result.report)}


def admit_holds(
    batch: DataFrame, store: Store, start: TableProvider, policy: Policy
) -> Changes:
    """Accept or reject hold requests, checking only that the copy is on loan and the hold cap.

    The only state carried between batches is the accepted active holds, at most a few per member.
    """
    requests_df = get_requests_by_kind(batch, "hold", policy)
    checked_df = with_match_flag(requests_df, open_loans(start), COPY_KEY, "copy_out")
    prior_hold_dfs = [store["admitted_holds"]] if "admitted_holds" in store else []
    reject_conditions = {
        reason: HOLD_REJECT_CONDITIONS[reason] for reason in ("not_out", "hold_cap")
    }
    flagged_df = with_limit_reached_flags(
        checked_df,
        union_all([start["holds"], *prior_hold_dfs]),
        [hold_cap(policy)],
        "request_id",
        counted=f"NOT ({reject_conditions['not_out']})",
    )
    outcomes_df = materialize(
        flagged_df.withColumn(
            "outcome", first_matching_label(reject_conditions, "accepted")
        )
    )
    accepted_df = outcomes_df.filter(f"outcome = 'accepted' AND {IS_ACTIVE}")
    return {
        "hold_outcomes": added(
            outcomes_df.select("request_id", "member_id", "outcome")
        ),
        "admitted_holds": added(accepted_df.selectExpr(*requests_df.columns)),
    }


def alert_holders(batch: DataFrame, store: Store, start: TableProvider) -> Changes:
    """Create a pickup alert for the oldest active hold on each returned copy with no alert yet."""
    returns_df = batch.filter(f"kind = 'return' AND {all_present(COPY_KEY)}")
    returned_copies_df = summarize(returns_df, COPY_KEY, request_id="min(request_id)")
    if "pickup_alerts" in store:
        returned_copies_df = returned_copies_df.join(
            store["pickup_alerts"], list(COPY_KEY), "left_anti"
        )
    hold_queues_df = summarize(
        start["holds"].filter(f"{IS_ACTIVE} AND member_id IS NOT NULL"),
        COPY_KEY,
        head="min(struct(hold_date IS NULL AS undated, hold_date, hold_id, member_id))",
        others_waiting="count(*) - 1",
    )
    alerts_df = returned_copies_df.join(hold_queues_df, list(COPY_KEY)).selectExpr(
        "head.hold_id", "head.member_id", *COPY_KEY, "request_id", "others_waiting"
    )
    return {"pickup_alerts": added(alerts_df)}


def run_stream_desk_apply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update loans and holds from the desk stream, and return the loans created or closed."""
    source = open_store(spark, data_dir)
    process_batch = partial(apply_desk, start=source, policy=policy)
    job = StreamJob("desk_apply", process_batch, in_order=True, numbers=[LOANS, HOLDS])
    return touched_loans(job.run(source, output_dir, pace))


def run_stream_return_fines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = ELAPSED_DAYS_POLICY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Close stored loans as their returns arrive, and bill each overdue return exactly once."""
    source = open_store(spark, data_dir)
    process_batch = partial(bill_returns, start=source, policy=policy)
    job = StreamJob("return_fines", process_batch, in_order=True)
    return job.run(source, output_dir, pace)["return_bills"]


def run_stream_hold_admission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Accept or reject hold requests as they arrive, enforcing the per-member hold cap."""
    source = open_store(spark, data_dir)
    process_batch = partial(admit_holds, start=source, policy=policy)
    job = StreamJob("hold_admission", process_batch, in_order=True)
    return job.run(source, output_dir, pace)["hold_outcomes"]


def run_stream_pickup_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Alert the longest-waiting member exactly once when a copy on hold is returned."""
    source = open_store(spark, data_dir)
    job = StreamJob(
        "pickup_alerts", partial(alert_holders, start=source), in_order=True
    )
    return job.run(source, output_dir, pace)["pickup_alerts"]
