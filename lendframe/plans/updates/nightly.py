"""Nightly update: apply all pending feeds to the record tables in one restartable transaction.

The order is parent inserts, loan and hold inserts, desk requests, edits, deletions, key changes.
Key changes run last because every other feed still references rows by their old keys. Each stage
commits to a draft of the store, from which a restarted run resumes. Readers of the store see no
changes until all seven tables are published atomically in one new version.

The update is incremental. Stages with no pending rows are skipped, inserts are appended, desk
requests rewrite only the open loans, and the last stage rewrites only the affected partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256

from pyspark.sql import DataFrame, Row, SparkSession

from lendframe.functions.conditions import not_in
from lendframe.operators.bloom import bloom_filter_rows_any
from lendframe.operators.changes import IssuedIds, last_id
from lendframe.operators.joins import semi_join, summarize, union_all
from lendframe.operators.layout import should_prefilter
from lendframe.plans.desk.replay import apply_requests
from lendframe.plans.inserts.catalogue import catalogue_accession
from lendframe.plans.inserts.people import apply_insert_statements
from lendframe.plans.inserts.statements import insert_loans_and_holds
from lendframe.plans.outcome import Outcome
from lendframe.plans.updates.keys import apply_key_changes, delete_rows
from lendframe.plans.updates.loans import merge_edits
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import AUTHORS, IS_OPEN, MEMBERS, RECORD_SPECS
from lendframe.session import map_concurrently
from lendframe.sources.scratch import materialize, scratch_scope
from lendframe.sources.store import (
    ISSUED_IDS_TABLE,
    OverlayTables,
    Store,
    open_store,
    resolve_output_store,
)
from lendframe.sources.writes import Changes, Patch, Write, added
from lendframe.spec import TableProvider

SUMMARY_TABLE = "nightly_summary"
PROGRESS_TABLE = "nightly_applied_through"
# Per feed: the id column that defines arrival order, and a SQL expression for the target table.
_FEED_ID_AND_TARGET = {
    "literal_rows": ("row_id", "target_table"),
    "desk_requests": ("request_id", "'loans'"),
    "loan_edits": ("edit_id", "'loans'"),
    "key_changes": ("change_id", "target_table"),
}
_RESULT_EXPR = "coalesce(reject_reason, 'accepted')"


@dataclass(frozen=True)
class StageContext:
    """Inputs to a stage. ``pending`` maps each feed with new rows to their target tables."""

    tables: TableProvider
    draft: Store
    pending: Mapping[str, set[str]]
    policy: Policy

    @property
    def issued(self) -> IssuedIds:
        return self.draft.marks.get(ISSUED_IDS_TABLE, {})

    def inserts_into(self, *names: str) -> bool:
        return not self.pending.get("literal_rows", set()).isdisjoint(names)


def take_over(night: StageContext) -> list[Outcome]:
    """Load record tables missing from the store, with open loans in a separate partition."""
    changes = {
        name: Write(night.tables[name], split_by=IS_OPEN if name == "loans" else None)
        for name in RECORD_SPECS
        if name not in night.draft
    }
    malformed_df = night.tables["literal_rows"].filter(
        not_in("target_table", RECORD_SPECS)
    )
    summary_df = _tally(malformed_df, "'insert'", "target_table", "'malformed'")
    return [Outcome(summary_df, {**changes, "unreadable_rows": malformed_df})]


def insert_parents(night: StageContext) -> list[Outcome]:
    """Insert new members, authors, books, copies and book-author links."""
    people_specs = [
        spec for spec in (MEMBERS, AUTHORS) if night.inserts_into(spec.name)
    ]
    results = map_concurrently(
        night.draft.spark,
        lambda spec: apply_insert_statements(night.tables, spec, night.issued),
        people_specs,
    )
    updated_tables = {
        spec.name: result.changes[spec.name].rows
        for spec, result in zip(people_specs, results)
    }
    outcomes = [
        _summarize_inserts(result, f"'{spec.name}'")
        for spec, result in zip(people_specs, results)
    ]
    if night.inserts_into("books", "copies", "book_authors"):
        outcomes.append(
            _summarize_inserts(
                catalogue_accession(OverlayTables(updated_tables, night.tables))
            )
        )
    return outcomes


def insert_lendings(night: StageContext) -> list[Outcome]:
    """Insert new loans and holds, statement by statement."""
    if not night.inserts_into("loans", "holds"):
        return []
    return [
        _summarize_inserts(
            insert_loans_and_holds(night.tables, night.policy, night.issued)
        )
    ]


def serve_desk(night: StageContext) -> list[Outcome]:
    """Apply pending checkout, hold and return requests."""
    if "desk_requests" not in night.pending:
        return []
    result = apply_requests(
        night.tables, night.tables["desk_requests"], night.policy, night.issued
    )
    summary_df = _tally(
        result.report, "kind", "IF(kind = 'hold', 'holds', 'loans')", "outcome"
    )
    return [Outcome(summary_df, result.changes)]


def revise_rows(night: StageContext) -> list[Outcome]:
    """Apply loan edits, deletions and key changes, chained so that each table is written once."""
    edits = night.tables["loan_edits"]
    key_changes = night.tables["key_changes"]
    # Process copies before books, because copy changes reference the old ISBNs.
    targets = ["copies", "books", "members", "authors"]
    targets = [name for name in targets if name in night.pending.get("key_changes", ())]
    if not targets and "loan_edits" not in night.pending:
        return []

    def find_referenced_rows(rows: DataFrame) -> DataFrame:
        feed_by_key = {"member_id": key_changes, "isbn": key_changes, "loan_id": edits}
        keys = [key for key in feed_by_key if key in rows.columns]
        unpivot_cols = ["key", "value"]
        referenced_keys = union_all(
            feed_by_key[key].unpivot([], [key], *unpivot_cols) for key in keys
        )
        return semi_join(
            rows.unpivot(rows.drop(*keys).columns, keys, *unpivot_cols),
            referenced_keys,
            unpivot_cols,
        )

    spark = night.draft.spark
    large_tables = ["loans", "holds"]
    parts = map_concurrently(
        spark, lambda name: night.draft.part(name, find_referenced_rows), large_tables
    )
    changed_keys = [edits.select("loan_id")] + [
        key_changes.filter(f"target_table = '{name}'").select(
            *RECORD_SPECS[name].primary_key
        )
        for name in targets
    ]
    prefiltered_dfs = map_concurrently(
        spark, lambda part: _prefilter_by_keys(part.rows, changed_keys), parts
    )
    tables = OverlayTables(dict(zip(large_tables, prefiltered_dfs)), night.tables)
    changes, summaries = {}, []
    if "loan_edits" in night.pending:
        merged = merge_edits(tables["loans"], edits, night.policy)
        changes |= merged.changes
        summaries.append(
            _tally(merged.report, "'edit'", "'loans'", "'accepted'", "accepted_edits")
        )
        summaries.append(
            _tally(changes["rejected_edits"], "'edit'", "'loans'", "reject_reason")
        )
    if targets:
        deleted = delete_rows(tables, key_changes, targets, _select_patches(changes))
        changes |= deleted.changes
        _, rekeyed = apply_key_changes(
            tables, key_changes, targets, _select_patches(changes)
        )
        changes |= rekeyed.changes
        outcome_expr = "coalesce(refusal, 'accepted')"
        summaries.append(_tally(deleted.report, "'delete'", "table_name", "'deleted'"))
        summaries.append(
            _tally(rekeyed.report, "'rekey'", "target_table", outcome_expr)
        )
    for name, part in zip(large_tables, parts):
        if name in changes:
            changes[name] = replace(part, rows=changes[name].applied_to(part.rows))
    changes |= {name: patch.rows for name, patch in _select_patches(changes).items()}
    return [Outcome(union_all(summaries), changes)]


Stage = Callable[[StageContext], list[Outcome]]
STAGES: Sequence[Stage] = (
    take_over,
    insert_parents,
    insert_lendings,
    serve_desk,
    revise_rows,
)


def nightly_update(
    source: TableProvider, store: Store, policy: Policy = DEFAULT_POLICY
) -> Store:
    """Apply the source's pending feed rows to the store, seeding missing tables from the source.

    The store keeps a high-water mark for each feed, and only rows with a higher id are pending.
    Feeds can therefore keep growing, and reruns are idempotent. The store also tracks the highest
    serial ids, so the id of a deleted row is never reused. Rejected rows are appended to those
    from earlier runs.
    """
    applied_ids = store.marks.get(PROGRESS_TABLE, {})
    feeds = {name: source[name] for name in _FEED_ID_AND_TARGET}
    for name, last_applied in applied_ids.items():
        feeds[name] = feeds[name].filter(
            f"{_FEED_ID_AND_TARGET[name][0]} > {last_applied}"
        )
    feed_stats = _summarize_pending_feeds(feeds)
    high_water_marks = {**applied_ids, **{row.feed: row.last_id for row in feed_stats}}
    if store.marks.get(PROGRESS_TABLE) == high_water_marks and SUMMARY_TABLE in store:
        return store

    pending = {row.feed: set(row.tables) for row in feed_stats}
    name = sha256(
        repr((policy, sorted(high_water_marks.items()))).encode()
    ).hexdigest()[:16]
    draft = store.draft(f"nightly-{name}")
    for stage in STAGES[draft.version :]:
        with scratch_scope(store.spark):
            tables = OverlayTables(feeds, OverlayTables(draft, source))
            draft = _run_stage(stage, StageContext(tables, draft, pending, policy))
    return store.adopt(
        draft,
        marks={
            PROGRESS_TABLE: high_water_marks,
            ISSUED_IDS_TABLE: _get_issued_ids(draft, source),
        },
    )


def _run_stage(stage: Stage, night: StageContext) -> Store:
    """Run a stage and publish its changes and the running summary as the draft's next version."""
    draft, outcomes = night.draft, stage(night)
    changes = {
        name: change if name in RECORD_SPECS else added(change)
        for outcome in outcomes
        for name, change in outcome.changes.items()
    }
    if outcomes:
        previous_summaries = [draft[SUMMARY_TABLE]] if draft.version else []
        summary_df = union_all(
            [*previous_summaries, *(outcome.report for outcome in outcomes)]
        )
        group_cols = ["action", "table_name", "outcome"]
        changes[SUMMARY_TABLE] = summarize(
            summary_df, group_cols, row_count="sum(row_count)"
        )
    # Record the highest ids up front so that later max-id lookups can skip older files, and again
    # in the only stage that can remove a table's newest row.
    should_record_ids = not night.issued or (stage is revise_rows and outcomes)
    marks = (
        {ISSUED_IDS_TABLE: _get_issued_ids(draft, night.tables)}
        if should_record_ids
        else None
    )
    return draft.publish(changes, marks)


def _prefilter_by_keys(rows: DataFrame, changed_keys: Sequence[DataFrame]) -> DataFrame:
    """Return a superset of the rows matching ``changed_keys``.

    When prefiltering is worthwhile, the result is materialized so later steps avoid a full scan.
    """
    applicable_keys = [
        keys_df for keys_df in changed_keys if set(keys_df.columns) <= set(rows.columns)
    ]
    if applicable_keys and all(
        should_prefilter(rows, keys_df) for keys_df in applicable_keys
    ):
        return materialize(bloom_filter_rows_any(rows, applicable_keys))
    return rows


def _select_patches(changes: Changes) -> dict[str, Patch]:
    return {
        name: change for name, change in changes.items() if isinstance(change, Patch)
    }


def _get_issued_ids(draft: Store, source: TableProvider) -> IssuedIds:
    tables = OverlayTables(draft, source)
    tables_by_id_col = {
        spec.serial_id: tables[name]
        for name, spec in RECORD_SPECS.items()
        if spec.serial_id
    }
    known_ids = draft.marks.get(ISSUED_IDS_TABLE, {})
    last_ids = map_concurrently(
        draft.spark,
        lambda key: last_id(tables_by_id_col[key], key, known_ids),
        tables_by_id_col,
    )
    return dict(zip(tables_by_id_col, last_ids))


def _summarize_inserts(outcome: Outcome, table_expr: str = "target_table") -> Outcome:
    return Outcome(
        _tally(outcome.report, "'insert'", table_expr, _RESULT_EXPR), outcome.changes
    )


def _tally(
    rows: DataFrame,
    action_expr: str,
    table_expr: str,
    outcome_expr: str,
    weight: str = "1L",
) -> DataFrame:
    return rows.selectExpr(
        f"{action_expr} AS action",
        f"{table_expr} AS table_name",
        f"{outcome_expr} AS outcome",
        f"{weight} AS row_count",
    )


def _summarize_pending_feeds(feeds: Mapping[str, DataFrame]) -> list[Row]:
    """Return the ``last_id`` and target record ``tables`` of each non-empty ``feed``."""
    pending_df = union_all(
        feeds[name].selectExpr(
            f"'{name}' AS feed", f"{id_col} AS id", f"{target_expr} AS about"
        )
        for name, (id_col, target_expr) in _FEED_ID_AND_TARGET.items()
    )
    tables_expr = (
        f"collect_set(about) FILTER (WHERE NOT {not_in('about', RECORD_SPECS)})"
    )
    return summarize(
        pending_df, ["feed"], last_id="max(id)", tables=tables_expr
    ).collect()


def run_nightly_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply all pending feeds in one transaction and return row counts by outcome."""
    tables = open_store(spark, data_dir)
    published = nightly_update(tables, resolve_output_store(tables, output_dir), policy)
    table_counts = (
        _tally(published[name], "'publish'", f"'{name}'", "'stored'", weight="count(*)")
        for name in RECORD_SPECS
    )
    return union_all([published[SUMMARY_TABLE], *table_counts])
