"""Corrections to stored loans, validated against date, uniqueness and foreign key constraints.

A correction has a unique ``edit_id``, a ``loan_id``, a ``kind`` and the values that its kind sets.
A ``pool`` is a key value that must be unique across loans: a business key, or the copy key of an
open loan. An ``area`` is the pool's prefix without the member id, so a loan can reach two prefixes
for each copy that it has or is assigned. Loans can conflict only if they can reach the same prefix.
Corrections that no earlier one can affect are resolved with joins. The rest are split into conflict
groups, which are simulated in parallel, each in ``turn`` (``edit_id``) order.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from lendframe.functions.conditions import first_matching_label
from lendframe.operators.bloom import (
    bloom_exclude_rows,
    prefilter_for_join,
    bloom_filter_rows,
)
from lendframe.operators.changes import upsert
from lendframe.operators.constraints import with_orphan_flags
from lendframe.operators.joins import (
    lookup_join,
    semi_join,
    anti_join,
    summarize,
    union_all,
    with_group_aggregates,
    with_match_flag,
)
from lendframe.operators.layout import should_prefilter, is_over_broadcast_limit
from lendframe.operators.rivals import take_next_turns, play_groups, with_group_ids
from lendframe.plans.outcome import IS_ACCEPTED, IS_REJECTED, Outcome
from lendframe.schema import COPY_KEY, IS_OPEN, LOANS
from lendframe.session import map_concurrently
from lendframe.sources.scratch import materialize
from lendframe.sources.writes import SplitPatch
from lendframe.spec import TableProvider

# The columns that each kind of correction sets, plus any orphan flag derived from them.
_UPDATED_COLUMNS_BY_KIND = {
    "reopen": ("due_date", "return_date"),
    "copy": (*COPY_KEY, "not_in_copies"),
    "member": ("member_id", "not_in_members"),
}
_EDITABLE_COLUMNS = (*COPY_KEY, "member_id", "due_date", "return_date")
_POOL_KEY_EXPRS = {
    "business_key": "array(isbn, copy_no, unix_date(loan_date), member_id)",
    "copy_out": "IF(is_out, array(isbn, copy_no), NULL)",
}
_POOL_PREFIX_EXPR = "slice(pool, 1, 3) AS area"
_RESULT_SCHEMA = """edit_id long, loan_id long, reject_reason string,
             isbn long, copy_no long, member_id long, due_date date, return_date date"""


def apply_loan_corrections(tables: TableProvider, corrections: DataFrame) -> Outcome:
    """Apply corrections in ``edit_id`` order, and report each with the resulting loan values.

    The kind ``reopen`` sets ``due_date`` and clears the return date, ``copy`` sets ``isbn`` and
    ``copy_no``, and ``member`` sets ``member_id``. A correction is rejected if the resulting loan
    would violate any constraint, even through a pre-existing value. No cap or fine applies, and a
    correction of an unknown loan produces no row.
    """
    loans = tables["loans"]
    columns = ("edit_id AS turn", "loan_id", "kind", *COPY_KEY, "member_id", "due_date")
    corrections = materialize(corrections.selectExpr(*columns))
    candidate_loans, other_loans = _split_by_loan_id(loans, corrections)
    target_loans = materialize(semi_join(candidate_loans, corrections, ["loan_id"]))
    reachable_prefixes = materialize(
        find_reachable_pool_prefixes(target_loans, corrections)
    )
    edges = with_group_aggregates(
        reachable_prefixes, ["area"], b="min(loan_id)"
    ).selectExpr("loan_id AS a", "b")
    matched_corrections = lookup_join(
        corrections, target_loans.select("loan_id"), ["loan_id"], "left_semi"
    )
    pending = with_group_ids(
        matched_corrections.selectExpr("*", "loan_id AS node"), edges
    )

    # Only the target loans and loans under a prefix they can reach can affect the result.
    state = materialize(
        union_all(
            [
                target_loans,
                _find_competing_loans(loans, target_loans, reachable_prefixes),
            ]
        )
    )
    results, is_complete = [], False
    while not is_complete:
        results.append(
            materialize(_decide_by_bounds(pending, state, reachable_prefixes, tables))
        )
        decided = results[-1].selectExpr("edit_id AS turn")
        pending = materialize(pending.join(decided, "turn", "left_anti"))
        if pending.isEmpty():
            break
        state = materialize(
            upsert(state, _apply_latest_values(state, results[-1]), ["loan_id"])
        )
        batch, is_complete = take_next_turns(pending)
        results.append(
            play_groups(
                _with_initial_state(batch, state, reachable_prefixes, tables),
                _simulate_corrections,
                _RESULT_SCHEMA,
            )
        )
        if not is_complete:
            state = materialize(
                upsert(state, _apply_latest_values(state, results[-1]), ["loan_id"])
            )
            pending = materialize(pending.join(batch, "turn", "left_anti"))
    report = union_all(results)
    accepted = report.filter(IS_ACCEPTED)
    corrected = _apply_latest_values(target_loans, accepted)
    changes = {
        "loans": SplitPatch(
            loans,
            accepted.select("loan_id"),
            corrected,
            near=candidate_loans,
            far=other_loans,
        ),
        "rejected_corrections": report.filter(IS_REJECTED),
    }
    return Outcome(report, changes)


def find_reachable_pool_prefixes(loans: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each loan's pool prefixes for its current and requested copies.

    Both inputs are scanned twice.
    """
    versions = union_all([loans.selectExpr("*", "true AS is_stored"), corrections])
    copies = (
        versions.filter("kind IS NULL OR kind = 'copy'")
        .select("loan_id", *COPY_KEY)
        .distinct()
    )
    loan_attributes = summarize(
        versions,
        ["loan_id"],
        loan_date="max(loan_date)",
        member_id="max(member_id)",
        is_out=f"bool_or(coalesce(kind = 'reopen', {IS_OPEN})) AND bool_or(is_stored)",
    )
    return _get_loan_pools(lookup_join(copies, loan_attributes, ["loan_id"])).drop(
        "pool"
    )


def _split_by_loan_id(
    loans: DataFrame, corrections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split loans into possible correction targets and the rest, if that saves a scan.

    Otherwise, every loan is treated as a possible target.
    """
    if not (
        is_over_broadcast_limit(corrections) and should_prefilter(loans, corrections)
    ):
        return loans, loans.limit(0)
    candidate_loans = materialize(bloom_filter_rows(loans, corrections, ["loan_id"]))
    return candidate_loans, bloom_exclude_rows(loans, corrections, ["loan_id"])


def _find_competing_loans(
    loans: DataFrame, target_loans: DataFrame, reachable_prefixes: DataFrame
) -> DataFrame:
    """Return the distinct loans that have no correction but fall under a reachable prefix."""
    candidates = prefilter_for_join(
        loans,
        reachable_prefixes.selectExpr("area[0] AS isbn", "area[1] AS copy_no"),
        COPY_KEY,
    )
    candidates = candidates.filter("loan_id IS NOT NULL").selectExpr(
        "*", f"{IS_OPEN} AS is_out"
    )
    matched = semi_join(
        _get_loan_pools(candidates, loans.columns), reachable_prefixes, ["area"]
    ).select(*loans.columns)
    return matched.distinct().join(target_loans, "loan_id", "left_anti")


def _get_loan_pools(
    loans: DataFrame, passthrough_columns: Sequence[str] = ("loan_id",)
) -> DataFrame:
    explode_expr = f"explode(array({', '.join(_POOL_KEY_EXPRS.values())})) AS pool"
    non_null_pools = loans.selectExpr(*passthrough_columns, explode_expr).filter(
        "forall(pool, part -> part IS NOT NULL)"
    )
    return non_null_pools.selectExpr("*", _POOL_PREFIX_EXPR)


def _decide_by_bounds(
    pending: DataFrame,
    state: DataFrame,
    reachable_prefixes: DataFrame,
    tables: TableProvider,
) -> DataFrame:
    """Return results for the corrections whose outcome no earlier pending correction can change.

    All earlier corrections of the same loan must be definite rejections. An accepted correction is
    applied immediately, so it must also precede every correction of the loans that share a prefix.
    """
    state = state.selectExpr("*", f"{IS_OPEN} AS is_out")
    first_turns = materialize(_find_first_turns(pending))
    pool_stats = summarize(
        lookup_join(_get_loan_pools(state), first_turns, ["loan_id"]),
        ["pool"],
        holders="count(*)",
        first_exit="min(IF(size(pool) = 2, first_copy, first_move))",
    )
    prefix_stats = summarize(
        lookup_join(reachable_prefixes, first_turns, ["loan_id"], "inner"),
        ["area"],
        first_entry="min(IF(size(area) = 2, first_turn, first_move))",
        first_turn="min(first_turn)",
    )
    pool_stats, prefix_stats = map_concurrently(
        state.sparkSession, materialize, [pool_stats, prefix_stats]
    )
    loan_prefix_stats = lookup_join(reachable_prefixes, prefix_stats, ["area"])
    conflict_bounds = summarize(
        loan_prefix_stats, ["loan_id"], contested_after="min(first_turn)"
    )
    evaluated = materialize(
        _evaluate_corrections(pending, state, pool_stats, prefix_stats, tables)
    )
    unchanged_until = f"min(IF(is_certain AND {IS_REJECTED}, NULL, turn))"
    bounded = with_group_aggregates(
        evaluated, ["loan_id"], unchanged_until=unchanged_until
    )
    decided = lookup_join(bounded, conflict_bounds, ["loan_id"]).filter(
        f"""is_certain AND (turn > unchanged_until) IS NOT TRUE
            AND ({IS_REJECTED} OR (turn > contested_after) IS NOT TRUE)"""
    )
    return decided.selectExpr(
        "bigint(turn) AS edit_id", "loan_id", "reject_reason", *_EDITABLE_COLUMNS
    )


def _find_first_turns(pending: DataFrame) -> DataFrame:
    """Return the earliest ``turn`` that could change each loan, its business key, and its copy."""
    return summarize(
        pending,
        ["loan_id"],
        first_turn="min(turn)",
        first_move="min(IF(kind = 'reopen', NULL, turn))",
        first_copy="min(IF(kind = 'copy', turn, NULL))",
    )


def _evaluate_corrections(
    pending: DataFrame,
    state: DataFrame,
    pool_stats: DataFrame,
    prefix_stats: DataFrame,
    tables: TableProvider,
) -> DataFrame:
    """Evaluate each correction against the current state, as if it were applied next.

    ``is_certain`` marks the results that corrections of other loans cannot change.
    """
    pool_fields = ", ".join(
        f"{pool_expr} AS {rule}" for rule, pool_expr in _POOL_KEY_EXPRS.items()
    )
    old_values = summarize(
        state,
        ["loan_id"],
        old=f"min(struct({', '.join(_EDITABLE_COLUMNS)}, loan_date, {pool_fields}))",
    )
    supported = pending.filter(
        pending["kind"].isin(*_UPDATED_COLUMNS_BY_KIND)
    ).selectExpr("*", "date(NULL) AS return_date")
    kind_by_column = {
        column: kind
        for kind, columns in _UPDATED_COLUMNS_BY_KIND.items()
        for column in columns
    }
    corrected = lookup_join(supported, old_values, ["loan_id"]).selectExpr(
        "turn",
        "loan_id",
        "old",
        "old.loan_date",
        *(
            f"IF(kind = '{kind_by_column[name]}', {name}, old.{name}) AS {name}"
            for name in _EDITABLE_COLUMNS
        ),
    )
    evaluated = with_orphan_flags(
        corrected.selectExpr("*", f"{IS_OPEN} AS is_out"), LOANS, tables
    )
    for rule, pool_expr in _POOL_KEY_EXPRS.items():
        has_conflict = f"coalesce(holders, 0) > int(pool <=> old.{rule})"
        keyed = evaluated.selectExpr("*", f"{pool_expr} AS pool").selectExpr(
            "*", _POOL_PREFIX_EXPR
        )
        evaluated = lookup_join(
            lookup_join(keyed, pool_stats, ["pool"]), prefix_stats, ["area"]
        ).selectExpr(
            *evaluated.columns,
            f"{has_conflict} AS {rule}",
            f"(turn > IF({has_conflict}, first_exit, first_entry)) IS NOT TRUE AS {rule}_known",
        )
    rules = {
        "dates": "(least(due_date, return_date) <= loan_date) IS TRUE",
        **{rule: rule for rule in _POOL_KEY_EXPRS},
        "unknown_copy": "not_in_copies",
        "unknown_member": "not_in_members",
    }
    return evaluated.withColumn(
        "reject_reason", first_matching_label(rules)
    ).selectExpr(
        "turn",
        "loan_id",
        "reject_reason",
        f"{rules['dates']} OR (business_key_known AND (business_key OR copy_out_known))"
        " AS is_certain",
        *(
            f"IF({IS_REJECTED}, old.{column}, {column}) AS {column}"
            for column in _EDITABLE_COLUMNS
        ),
    )


def _with_initial_state(
    batch: DataFrame,
    state: DataFrame,
    reachable_prefixes: DataFrame,
    tables: TableProvider,
) -> DataFrame:
    """Add each group's initial state: its target loans and the pools that other loans occupy."""
    active_ids = batch.select("loan_id", "group").distinct()
    inactive_loans = anti_join(state, active_ids, ["loan_id"]).selectExpr(
        "*", f"{IS_OPEN} AS is_out"
    )
    group_prefixes = (
        reachable_prefixes.join(active_ids, "loan_id")
        .select("group", "area")
        .distinct()
    )
    active_loans = state.join(active_ids, "loan_id").selectExpr(
        "*", "unix_date(loan_date) AS day"
    )
    events = union_all([active_loans, batch])
    occupied_pools = lookup_join(
        _get_loan_pools(inactive_loans).drop("loan_id").distinct(),
        group_prefixes,
        ["area"],
        "inner",
    )
    occupied_pools = occupied_pools.selectExpr(
        "group", "pool", "get(pool, 3) AS member_id"
    )
    occupied_pools = with_match_flag(
        occupied_pools, events, ["group", "member_id"], "member_plays"
    )
    blocking_pools = occupied_pools.filter("member_id IS NULL OR member_plays").drop(
        "member_plays"
    )
    return union_all([with_orphan_flags(events, LOANS, tables), blocking_pools])


def _apply_latest_values(loans: DataFrame, results: DataFrame) -> DataFrame:
    latest = summarize(
        results,
        ["loan_id"],
        last=f"max_by(struct({', '.join(_EDITABLE_COLUMNS)}), edit_id)",
    )
    return loans.drop(*_EDITABLE_COLUMNS).join(
        latest.select("loan_id", "last.*"), "loan_id"
    )


def _simulate_corrections(rows: list[dict]) -> Iterator[dict]:
    loans, pool_counts = {}, Counter()
    for row in rows:
        if row["pool"]:
            pool_counts[tuple(row["pool"])] += 1
        elif row["turn"] is None:
            loans[row["loan_id"]] = row
            pool_counts.update(_get_occupied_pools(row).values())
        else:
            loan = loans[row["loan_id"]]
            pool_counts.subtract(_get_occupied_pools(loan).values())
            corrected = loan | {
                column: row[column] for column in _UPDATED_COLUMNS_BY_KIND[row["kind"]]
            }
            reason = next(_find_violated_rules(corrected, pool_counts), None)
            loan = loans[row["loan_id"]] = loan if reason else corrected
            pool_counts.update(_get_occupied_pools(loan).values())
            yield {**loan, "edit_id": row["turn"], "reject_reason": reason}


def _get_occupied_pools(loan: dict) -> dict[str, tuple]:
    copy_key = (loan["isbn"], loan["copy_no"])
    pools = {"business_key": (*copy_key, loan["day"], loan["member_id"])}
    if loan["return_date"] is None:
        pools["copy_out"] = copy_key
    return {rule: pool for rule, pool in pools.items() if None not in pool}


def _find_violated_rules(loan: dict, other_pool_counts: Counter) -> Iterator[str]:
    end_dates = filter(None, (loan["due_date"], loan["return_date"]))
    if loan["loan_date"] and any(
        end_date <= loan["loan_date"] for end_date in end_dates
    ):
        yield "dates"
    yield from (
        rule
        for rule, pool in _get_occupied_pools(loan).items()
        if other_pool_counts[pool]
    )
    if loan["not_in_copies"]:
        yield "unknown_copy"
    if loan["not_in_members"]:
        yield "unknown_member"
