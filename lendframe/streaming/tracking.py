"""Streaming jobs that track copies and members by event time, regardless of arrival order.

Late-arriving rows can change results that are already stored. To handle this, each table is either
partitioned by week, so a batch rewrites only the affected partitions, or has a separate table to
which updates are appended.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, expr, lit

from lendframe.functions.conditions import all_present
from lendframe.operators.joins import summarize, union_all
from lendframe.operators.ordered import as_of_join
from lendframe.plans.desk.requests import with_request_defaults
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import COPY_KEY, IS_OPEN
from lendframe.sources.store import Store, open_store
from lendframe.sources.writes import Changes, Write, added
from lendframe.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    merge_into_partitions,
    week_start_expr,
    collect_distinct_weeks,
)

VISIT_GAP = timedelta(minutes=30)
STATUS = "copy_status"
SIGHTINGS = "recent_sightings"
# Compact pending events into the status table once they reach this fraction of its row count.
_MERGE_SHARE = 0.25
_WEEK = timedelta(weeks=1)


def track_copies(batch: DataFrame, store: Store) -> Changes:
    """Track the latest status event per copy, ignoring closed loans entered retroactively.

    Small batches are only appended to the ``recent_sightings`` table, which amortizes the cost of
    rewriting the status table (one row per copy). :func:`copy_status` reads both tables.
    """
    copy_requests = with_request_defaults(batch).filter(
        f"{all_present(COPY_KEY)} AND (kind = 'return' OR kind = 'checkout' AND {IS_OPEN})"
    )
    new_events = copy_requests.selectExpr(
        *COPY_KEY,
        "IF(kind = 'return', 'in', 'out') AS whereabouts",
        "IF(kind = 'return', NULL, member_id) AS member_id",
        "request_id",
        "sent_at",
    )
    if STATUS not in store:
        return {
            STATUS: _get_latest_per_copy(new_events),
            SIGHTINGS: new_events.limit(0),
        }
    pending_events = store[SIGHTINGS].unionByName(new_events)
    if pending_events.count() < _MERGE_SHARE * store[STATUS].count():
        return {SIGHTINGS: added(new_events)}
    return {
        STATUS: _get_latest_per_copy(store[STATUS], pending_events),
        SIGHTINGS: new_events.limit(0),
    }


def copy_status(store: Store) -> DataFrame:
    """Return the latest known status of each copy."""
    return _get_latest_per_copy(store[STATUS], store[SIGHTINGS])


def _get_latest_per_copy(*event_dfs: DataFrame) -> DataFrame:
    latest_expr = "max(struct(sent_at, request_id, whereabouts, member_id))"
    per_copy = summarize(union_all(event_dfs), COPY_KEY, sighting=latest_expr)
    return per_copy.select("*", "sighting.*").selectExpr(*event_dfs[0].columns)


def merge_visits(visits: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionize each member's visits, merging those that overlap or are at most ``gap`` apart.

    Visits that start in the same time bucket of length ``gap`` always belong to the same session.
    Pre-aggregating them limits each member's window to one row per bucket, even for skewed members.
    """
    gap_seconds = int(gap.total_seconds())
    aggregations = {
        "first_at": "min(first_at)",
        "last_at": "max(last_at)",
        "checkout_count": "sum(checkout_count)",
        "hold_count": "sum(hold_count)",
    }
    start_seconds = "bigint(first_at - TIMESTAMP_NTZ '0001-01-01 00:00:00')"
    bucketed = visits.selectExpr("*", f"{start_seconds} DIV {gap_seconds} AS stretch")
    window_spec = "PARTITION BY member_id ORDER BY first_at"
    previous_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sessionized = (
        summarize(bucketed, ["member_id", "stretch"], **aggregations)
        .selectExpr(
            "*",
            f"first_at > {previous_end} + INTERVAL {gap_seconds} SECONDS AS after_break",
        )
        .selectExpr("*", f"count_if(after_break) OVER ({window_spec}) AS visit_no")
    )
    return summarize(sessionized, ["member_id", "visit_no"], **aggregations).drop(
        "visit_no"
    )


def track_visits(batch: DataFrame, store: Store) -> Changes:
    """Merge a batch's new requests into the stored visits, treating each as a zero-length visit."""
    requests = batch.filter("kind IN ('checkout', 'hold') AND member_id IS NOT NULL")
    new_visits = requests.selectExpr(
        "member_id",
        "sent_at AS first_at",
        "sent_at AS last_at",
        "bigint(kind = 'checkout') AS checkout_count",
        "bigint(kind = 'hold') AS hold_count",
    )

    def sessionize(visits: DataFrame) -> DataFrame:
        return merge_visits(visits).selectExpr(
            "*", f"{week_start_expr('last_at')} AS week"
        )

    affected_weeks = _get_overlapping_weeks(requests, before=VISIT_GAP, after=VISIT_GAP)
    if affected_weeks and "visits" in store:
        # Visits are partitioned by their end week, but may have started in an affected week.
        candidates = store["visits"].filter(
            f"week > DATE '{min(affected_weeks)}' AND first_at < TIMESTAMP_NTZ '{max(affected_weeks) + _WEEK}'"
        )
        spanned_weeks = expr(
            f"sequence({week_start_expr('first_at')}, week, INTERVAL 7 DAYS)"
        )
        affected_weeks |= collect_distinct_weeks(
            candidates.filter(arrays_overlap(spanned_weeks, lit(list(affected_weeks))))
        )
    return {
        "visits": merge_into_partitions(
            store, "visits", "week", affected_weeks, new_visits, sessionize
        )
    }


def match_returns(
    checkouts: DataFrame, returns: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Match each checkout to the next return of the same copy, if it is within ``tolerance``."""
    matched = as_of_join(
        checkouts,
        returns,
        COPY_KEY,
        "sent_at",
        "sent_at",
        "back",
        forward=True,
        strict=True,
    )
    within_tolerance = (
        f"back.sent_at <= sent_at + INTERVAL {int(tolerance.total_seconds())} SECONDS"
    )
    return matched.selectExpr(
        *checkouts.columns,
        f"IF({within_tolerance}, back.request_id, NULL) AS return_id",
        f"IF({within_tolerance}, bigint(back.sent_at - sent_at), NULL) AS seconds_out",
    )


def track_returns(batch: DataFrame, store: Store, policy: Policy) -> Changes:
    """Recompute matches for new checkouts and those whose loan period includes a new return."""
    loan_period = timedelta(days=policy.loan_days)
    columns = ["request_id", *COPY_KEY, "sent_at", "week"]
    with_week = batch.selectExpr("*", f"{week_start_expr('sent_at')} AS week")
    new_checkouts = with_week.filter("kind = 'checkout'")
    returns = new_returns = with_week.filter(
        f"kind = 'return' AND {all_present(COPY_KEY)}"
    ).select(*columns)
    affected_weeks = collect_distinct_weeks(new_checkouts) | _get_overlapping_weeks(
        new_returns, before=loan_period
    )
    if "seen_returns" in store:
        return_weeks = {
            week + n * _WEEK
            for week in affected_weeks
            for n in range(2 + loan_period // _WEEK)
        }
        returns = returns.unionByName(
            store["seen_returns"].filter(col("week").isin(return_weeks))
        )

    def match_checkouts(checkouts: DataFrame) -> DataFrame:
        return match_returns(
            checkouts.select(*columns), returns.drop("week"), loan_period
        )

    return {
        "return_matches": merge_into_partitions(
            store,
            "return_matches",
            "week",
            affected_weeks,
            new_checkouts,
            match_checkouts,
        ),
        "seen_returns": Write(
            new_returns.hint("rebalance", "week"), "week", keep_stored=True
        ),
    }


def _get_overlapping_weeks(
    requests: DataFrame, before: timedelta, after: timedelta = timedelta()
) -> set[date]:
    """Return the weeks that overlap ``[sent_at - before, sent_at + after]`` for any request."""
    offsets = (int(delta.total_seconds()) for delta in (-before, after))
    first_week, last_week = (
        week_start_expr(f"sent_at + INTERVAL {offset} SECONDS") for offset in offsets
    )
    weeks = f"sequence({first_week}, {last_week}, INTERVAL 7 DAYS)"
    return collect_distinct_weeks(requests.selectExpr(f"explode({weeks}) AS week"))


def run_stream_copy_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest status of each copy. Late-arriving rows never overwrite newer ones."""
    job = StreamJob("copy_status", track_copies)
    return copy_status(job.run(open_store(spark, data_dir), output_dir, trigger))


def run_stream_member_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each member's checkouts and holds into visits, split at gaps over 30 minutes."""
    job = StreamJob("member_visits", track_visits)
    return job.run(open_store(spark, data_dir), output_dir, trigger)["visits"].drop(
        "week"
    )


def run_stream_checkout_return_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match checkouts to returns to identify the copies returned within the loan period."""
    job = StreamJob("return_match", partial(track_returns, policy=policy))
    matches = job.run(open_store(spark, data_dir), output_dir, trigger)[
        "return_matches"
    ]
    return matches.selectExpr("request_id AS checkout_id", "return_id", "seconds_out")
