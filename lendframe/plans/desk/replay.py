"""Replay of interleaved checkouts, holds and returns, equivalent to sequential processing.

The return that would close each loan can be determined before any request is accepted or rejected.
Each checkout therefore occupies its copy and a slot under its member's cap for a known range of
requests, and :func:`admit_in_order` resolves the conflicts. Holds and returns then only need to
know whether their copy was on loan at their position in the sequence; neither can affect a
checkout in any other way.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from lendframe.functions.conditions import first_matching_label, not_in
from lendframe.operators.admission import admit_in_order, with_rejection_flags
from lendframe.operators.bloom import prefilter_for_join
from lendframe.operators.changes import NO_ISSUED_IDS, IssuedIds, assign_ids, last_id
from lendframe.operators.constraints import with_orphan_flags
from lendframe.operators.joins import lookup_join, union_all, with_match_flag
from lendframe.operators.layout import is_over_broadcast_limit
from lendframe.plans.desk.checkouts import IS_VALID_CHECKOUT
from lendframe.plans.desk.holds import validate_holds_in_order
from lendframe.plans.desk.requests import get_requests_by_kind
from lendframe.plans.desk.returns import (
    close_loans,
    match_returns_to_checkouts,
    match_returns_to_copies,
)
from lendframe.plans.desk.rules import (
    CHECKOUT_REJECT_CONDITIONS,
    COPY_OUT_LIMIT,
    UNIQUE_LOAN_LIMIT,
    loan_cap,
)
from lendframe.plans.outcome import IS_ACCEPTED, Outcome
from lendframe.plans.shared import open_loans
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import COPY_KEY, HOLDS, IS_OPEN, LOANS
from lendframe.session import map_concurrently, run_concurrently
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.sources.writes import Append, Changes, Replace
from lendframe.spec import TableProvider, TableSpec

# The only columns that holds and returns need from the checkout admission result.
_COPY_OUT_COLUMNS = ("request_id", COPY_OUT_LIMIT.name)


@dataclass(frozen=True)
class ReplayResult:
    """The result of replaying a batch of desk requests.

    Attributes:
        outcomes: Each request's ``kind`` and ``outcome``.
        refused: The requests that were not accepted, as originally submitted.
        loans: The final state of every previously open or newly inserted loan, with the IDs of
            the requests that created it (``checkout_id``) and closed it (``closed_by``).
        new_holds: The newly inserted holds.
    """

    outcomes: DataFrame
    refused: DataFrame
    loans: DataFrame
    new_holds: DataFrame

    def changes(self, tables: TableProvider) -> Changes:
        """Return the changes to apply to the loans and holds tables."""
        return {
            "loans": Replace(tables["loans"], IS_OPEN, self.loans),
            "holds": Append(tables["holds"], self.new_holds),
        }


def replay_requests(
    tables: TableProvider,
    requests: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    issued_ids: IssuedIds = NO_ISSUED_IDS,
) -> ReplayResult:
    """Apply desk requests in ``request_id`` order to the stored loans and holds."""

    def assign_serial_ids(spec: TableSpec, validated: DataFrame) -> DataFrame:
        max_id = last_id(tables[spec.name], spec.serial_id, issued_ids)
        return assign_ids(
            validated, spec.serial_id, "request_id", max_id, where=IS_ACCEPTED
        )

    spark = requests.sparkSession
    checkouts, returns = map_concurrently(
        spark,
        lambda kind: materialize(get_requests_by_kind(requests, kind, policy)),
        ["checkout", "return"],
    )
    checkouts, holds, prior_open_loans = run_concurrently(
        spark,
        lambda: _prepare_checkouts(checkouts, returns, tables),
        lambda: materialize(
            with_orphan_flags(
                get_requests_by_kind(requests, "hold", policy), HOLDS, tables
            )
        ),
        lambda: _prepare_open_loans(open_loans(tables), returns),
    )

    limit_flags = _evaluate_limits(
        checkouts, union_all([holds, returns]), prior_open_loans, tables, policy
    )
    holds = with_rejection_flags(holds, limit_flags.select(*_COPY_OUT_COLUMNS))
    checkouts, holds = run_concurrently(
        spark,
        lambda: assign_serial_ids(
            LOANS, _validate_checkouts(with_rejection_flags(checkouts, limit_flags))
        ),
        lambda: assign_serial_ids(
            HOLDS, validate_holds_in_order(holds, tables["holds"], policy)
        ),
    )
    new_loans = checkouts.filter(IS_ACCEPTED).withColumnRenamed(
        "request_id", "checkout_id"
    )
    affected_loans = union_all([prior_open_loans, new_loans])
    returns = _validate_returns(
        with_rejection_flags(returns, limit_flags.select(*_COPY_OUT_COLUMNS)),
        affected_loans,
    )

    outcomes = _build_request_outcomes(
        requests, {"checkout": checkouts, "hold": holds, "return": returns}
    )
    failures = outcomes.filter("outcome <> 'accepted'").drop("kind")
    return ReplayResult(
        outcomes,
        refused=requests.join(failures, "request_id").distinct(),
        loans=close_loans(affected_loans, policy).selectExpr(
            *LOANS.columns, "checkout_id", "closed_by"
        ),
        new_holds=holds.filter(IS_ACCEPTED),
    )


def apply_requests(
    tables: TableProvider,
    requests: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    issued_ids: IssuedIds = NO_ISSUED_IDS,
) -> Outcome:
    """Return each request's outcome, the loan and hold changes, and the refused requests."""
    result = replay_requests(tables, requests, policy, issued_ids)
    return Outcome(
        result.outcomes, {**result.changes(tables), "refused_requests": result.refused}
    )


def _prepare_checkouts(
    checkouts: DataFrame, returns: DataFrame, tables: TableProvider
) -> DataFrame:
    """Add the orphan flags and the return that would close each checkout."""
    closing_returns = match_returns_to_checkouts(checkouts.filter(IS_OPEN), returns)
    flagged = with_orphan_flags(checkouts, LOANS, tables)
    return materialize(flagged.join(closing_returns, "request_id", "left"))


def _prepare_open_loans(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Join each stored open loan to the return that closes it, if any."""
    return materialize(
        lookup_join(loans, match_returns_to_copies(loans, returns), COPY_KEY)
    )


def _evaluate_limits(
    checkouts: DataFrame,
    other_requests: DataFrame,
    prior_open_loans: DataFrame,
    tables: TableProvider,
    policy: Policy,
) -> DataFrame:
    """Determine which limits are already at capacity when each request is processed.

    Holds and returns are added to the batch with only their request ID and copy key, so they are
    checked against the copy limit alone and are never eligible to take a slot.
    """
    limits = {
        replace(loan_cap(policy), until="closed_by"): prior_open_loans,
        UNIQUE_LOAN_LIMIT: _find_candidate_duplicate_loans(tables["loans"], checkouts),
        replace(COPY_OUT_LIMIT, until="closed_by"): prior_open_loans,
    }
    candidates = checkouts.selectExpr("*", f"{IS_VALID_CHECKOUT} AS is_sound")
    batch = union_all([candidates, other_requests.select("request_id", *COPY_KEY)])
    return materialize(admit_in_order(batch, limits, "request_id", eligible="is_sound"))


def _find_candidate_duplicate_loans(
    loans: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Return the stored loan keys that a checkout may duplicate, without shuffling the history.

    Most checkouts are dated after the loan history. Only those on a date that has stored loans are
    added to the Bloom filter, which keeps its false positive rate low for a large batch.
    """
    key = UNIQUE_LOAN_LIMIT.key
    min_date, max_date = checkouts.selectExpr(
        "min(loan_date)", "max(loan_date)"
    ).first()
    history = loans.filter(col("loan_date").between(min_date, max_date)).select(*key)
    if not is_over_broadcast_limit(history):
        return history
    loan_dates = broadcast(history.select("loan_date").distinct())
    backdated_keys = materialize(
        checkouts.select(*key).join(loan_dates, "loan_date", "left_semi")
    )
    return materialize(prefilter_for_join(history, backdated_keys, key))


def _validate_checkouts(flagged: DataFrame) -> DataFrame:
    validated = flagged.withColumn(
        "reject_reason", first_matching_label(CHECKOUT_REJECT_CONDITIONS)
    )
    output_columns = [
        "request_id",
        *LOANS.supplied_columns,
        "closed_by",
        "closed_on",
        "reject_reason",
    ]
    return validated.selectExpr(*output_columns)


def _validate_returns(flagged: DataFrame, loans: DataFrame) -> DataFrame:
    """Add a ``reject_reason``. A return of a loaned copy that closes no loan is dated too early."""
    closing_request_ids = loans.selectExpr("closed_by AS request_id")
    reject_reason = first_matching_label(
        {"not_out": "NOT copy_out", "dates": "NOT closes"}
    )
    matched = with_match_flag(flagged, closing_request_ids, ["request_id"], "closes")
    return matched.withColumn("reject_reason", reject_reason)


def _build_request_outcomes(
    requests: DataFrame, validated_by_kind: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one outcome row per request, marking requests of unknown kinds as ignored."""
    unknown_requests = requests.filter(not_in("kind", validated_by_kind))
    ignored_outcomes = unknown_requests.selectExpr(
        "request_id", "kind", "'ignored' AS outcome"
    ).distinct()
    outcome_expr = "coalesce(reject_reason, 'accepted') AS outcome"
    known_outcomes = (
        df.selectExpr("request_id", f"'{kind}' AS kind", outcome_expr)
        for kind, df in validated_by_kind.items()
    )
    return union_all([*known_outcomes, ignored_outcomes])


def run_desk_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply all desk requests in order; a return frees its copy and a slot under the loan cap."""
    tables = open_store(spark, data_dir)
    outcome = apply_requests(tables, tables["desk_requests"], policy)
    return outcome.publish(tables, output_dir).select("request_id", "outcome")
