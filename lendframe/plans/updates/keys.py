"""Cascading deletes and primary key updates, from parent rows to all their dependent rows."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.cascade import (
    PendingTransform,
    cascade_delete_keys,
    cascade_key_updates,
    validate_key_changes,
)
from lendframe.operators.joins import union_all
from lendframe.plans.outcome import Outcome
from lendframe.schema import RECORD_SPECS
from lendframe.session import map_concurrently
from lendframe.sources.store import OverlayTables, open_store
from lendframe.sources.writes import Patch
from lendframe.spec import TableProvider, get_parent_table_names

# How reports identify a row of each table: by ``row_id``, by copy key columns, or by both.
ROW_IDENTIFIER_EXPRS = {
    "members": ["member_id AS row_id"],
    "authors": ["author_id AS row_id"],
    "books": ["isbn"],
    "copies": ["isbn", "copy_no"],
    "book_authors": ["author_id AS row_id", "isbn"],
    "loans": ["loan_id AS row_id"],
    "holds": ["hold_id AS row_id"],
}
_NO_PATCHES: Mapping[str, Patch] = MappingProxyType({})


def delete_rows(
    tables: TableProvider,
    key_changes: DataFrame,
    target_tables: Sequence[str] = (),
    prior_patches: Mapping[str, Patch] = _NO_PATCHES,
) -> Outcome:
    """Cascade deletes from the target tables (default: all parents) and report each deleted row.

    The deletes are applied on top of ``prior_patches``, which the resulting patches include.
    """
    target_tables = target_tables or get_parent_table_names(RECORD_SPECS)
    delete_requests = {
        table: _filter_key_changes(key_changes, "delete", table)
        for table in target_tables
    }
    deleted_keys = cascade_delete_keys(
        tables, RECORD_SPECS, delete_requests, _to_pending_transforms(prior_patches)
    )
    patches = {name: Patch(tables[name], keys) for name, keys in deleted_keys.items()}
    return Outcome(
        _union_distinct_rows(deleted_keys, ROW_IDENTIFIER_EXPRS),
        _compose_patches(prior_patches, patches),
    )


def apply_key_changes(
    tables: TableProvider,
    key_changes: DataFrame,
    target_tables: Sequence[str],
    prior_patches: Mapping[str, Patch] = _NO_PATCHES,
) -> tuple[dict[str, DataFrame], Outcome]:
    """Validate the target tables' key changes, and apply the valid ones one table at a time.

    Returns, per table, the rows updated by the last target that cascaded to it, each with its
    ``old`` values; and an outcome that reports each change with its ``refusal`` reason. The changes
    are applied on top of ``prior_patches``, which the outcome's patches include.
    """
    current_tables = OverlayTables(
        {name: patch.rows for name, patch in prior_patches.items()}, tables
    )

    def validate_requests(table: str) -> DataFrame:
        requests = _filter_key_changes(key_changes, "rekey", table)
        return validate_key_changes(
            current_tables, RECORD_SPECS[table], requests, "change_id"
        )

    validated = map_concurrently(
        key_changes.sparkSession, validate_requests, target_tables
    )
    patches, changed_rows = prior_patches, {}
    for table, requests in zip(target_tables, validated):
        accepted = requests.filter("refusal IS NULL")
        rekeyed_rows = cascade_key_updates(
            tables, RECORD_SPECS, table, accepted, _to_pending_transforms(patches)
        )
        patches = _compose_patches(patches, build_rekey_patches(tables, rekeyed_rows))
        changed_rows |= rekeyed_rows
    report = union_all(validated)
    rejected = report.filter("refusal IS NOT NULL")
    return changed_rows, Outcome(report, {**patches, "refused_key_changes": rejected})


def build_rekey_patches(
    tables: TableProvider, rekeyed_rows: Mapping[str, DataFrame]
) -> dict[str, Patch]:
    """Build a patch per table that replaces the ``old`` rows with their rekeyed versions."""
    return {
        name: Patch(
            tables[name], df.select("old.*").select(*RECORD_SPECS[name].primary_key), df
        )
        for name, df in rekeyed_rows.items()
    }


def change_isbns(tables: TableProvider, key_changes: DataFrame) -> Outcome:
    """Correct isbns. The change cascades to loans and holds only if their copy exists."""
    changed_rows, outcome = apply_key_changes(tables, key_changes, ["books"])
    id_exprs = {
        "books": [],
        "copies": ["copy_no"],
        "book_authors": ["author_id AS row_id"],
        "loans": ["loan_id AS row_id", "copy_no"],
        "holds": ["hold_id AS row_id", "copy_no"],
    }
    combined = _union_distinct_rows(
        changed_rows, id_exprs, ["old.isbn AS old_isbn", "isbn AS new_isbn"]
    )
    report = combined.select("table_name", "row_id", "copy_no", "old_isbn", "new_isbn")
    return Outcome(report, outcome.changes)


def change_copy_keys(tables: TableProvider, key_changes: DataFrame) -> Outcome:
    """Renumber copies or move them to another edition, cascading to their loans and holds."""
    changed_rows, outcome = apply_key_changes(tables, key_changes, ["copies"])
    key_exprs = [
        "old.isbn AS old_isbn",
        "old.copy_no AS old_copy_no",
        "isbn AS new_isbn",
        "copy_no AS new_copy_no",
    ]
    id_exprs = {**ROW_IDENTIFIER_EXPRS, "copies": ["bigint(NULL) AS row_id"]}
    return Outcome(
        _union_distinct_rows(changed_rows, id_exprs, key_exprs), outcome.changes
    )


def change_person_ids(tables: TableProvider, key_changes: DataFrame) -> Outcome:
    """Update member and author ids, cascading to their loans, holds and author links."""
    changed_rows, outcome = apply_key_changes(
        tables, key_changes, ["members", "authors"]
    )
    member_exprs = ["old.member_id AS old_id", "member_id AS new_id"]
    author_exprs = ["old.author_id AS old_id", "author_id AS new_id"]
    id_exprs = {
        "members": member_exprs,
        "loans": ["loan_id AS row_id", *member_exprs],
        "holds": ["hold_id AS row_id", *member_exprs],
        "authors": author_exprs,
        "book_authors": ["isbn AS row_id", *author_exprs],
    }
    report = _union_distinct_rows(changed_rows, id_exprs).select(
        "table_name", "row_id", "old_id", "new_id"
    )
    return Outcome(report, outcome.changes)


def _to_pending_transforms(patches: Mapping[str, Patch]) -> dict[str, PendingTransform]:
    return {name: patch.applied_to_narrowed for name, patch in patches.items()}


def _compose_patches(
    earlier: Mapping[str, Patch], later: Mapping[str, Patch]
) -> dict[str, Patch]:
    composed = {
        name: earlier[name].followed_by(later[name])
        for name in later
        if name in earlier
    }
    return {**earlier, **later, **composed}


def _filter_key_changes(key_changes: DataFrame, kind: str, table: str) -> DataFrame:
    return key_changes.filter(f"kind = '{kind}' AND target_table = '{table}'")


def _union_distinct_rows(
    dfs_by_table: Mapping[str, DataFrame],
    id_exprs: Mapping[str, Sequence[str]],
    common_exprs: Sequence[str] = (),
) -> DataFrame:
    """Union and deduplicate rows from several tables, tagging each with its ``table_name``."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", *id_exprs[name], *common_exprs)
        for name, df in sorted(dfs_by_table.items())
    ).distinct()


def run_cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete members, authors, books and copies with every row that depends on them."""
    tables = open_store(spark, data_dir)
    report = delete_rows(tables, tables["key_changes"]).publish(tables, output_dir)
    return report.select("table_name", "row_id", "isbn", "copy_no")


def run_isbn_rekey_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct isbns in books, author links, copies, loans and holds."""
    tables = open_store(spark, data_dir)
    return change_isbns(tables, tables["key_changes"]).publish(tables, output_dir)


def run_copy_rekey_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Renumber or move copies, and cascade the new key to their loans and holds."""
    tables = open_store(spark, data_dir)
    return change_copy_keys(tables, tables["key_changes"]).publish(tables, output_dir)


def run_person_rekey_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Change member and author ids, and cascade them to loans, holds and author links."""
    tables = open_store(spark, data_dir)
    return change_person_ids(tables, tables["key_changes"]).publish(tables, output_dir)
