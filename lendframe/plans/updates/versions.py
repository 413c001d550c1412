"""Diff two versions of the record tables to produce an audit trail and a change data feed."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import first_matching_label
from lendframe.operators.joins import summarize, union_all
from lendframe.plans.updates.keys import ROW_IDENTIFIER_EXPRS
from lendframe.plans.updates.nightly import nightly_update
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import RECORD_SPECS
from lendframe.sources.store import open_store, resolve_output_store
from lendframe.spec import TableProvider, TableSpec


def diff_table(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ``change_kind`` and full ``old`` and ``new`` rows per primary key with changes.

    Duplicate rows count once, and key comparison is null-safe. A primary key change appears as
    one delete and one insert.
    """
    key = spec.primary_key
    combined_df = union_all(
        df.selectExpr(*key, f"struct({', '.join(spec.columns)}) AS {side}")
        for side, df in (("old", old), ("new", new))
    )
    # Aggregating structs requires a sort, which is far faster on plain key columns than on a struct.
    changed_df = summarize(combined_df, key, old="max(old)", new="max(new)").filter(
        "NOT old <=> new"
    )
    change_kind = first_matching_label(
        {"inserted": "old IS NULL", "deleted": "new IS NULL"}, "updated"
    )
    return changed_df.select(*key, change_kind.alias("change_kind"), "old", "new")


def diff_versions(old: TableProvider, new: TableProvider) -> dict[str, DataFrame]:
    """Return a ``<name>_changes`` table per record table, based only on the two snapshots."""
    return {
        f"{name}_changes": diff_table(old[name], new[name], spec)
        for name, spec in RECORD_SPECS.items()
    }


def combine_changes(changes: TableProvider) -> DataFrame:
    """Union the changes of all tables, adding the changed columns and the change in amount due."""
    change_dfs = []
    for name, spec in RECORD_SPECS.items():
        diff_exprs = ", ".join(
            f"IF(old.{c} <=> new.{c}, NULL, '{c}')" for c in sorted(spec.columns)
        )
        changed_columns_expr = (
            f"IF(change_kind = 'updated', concat_ws(',', {diff_exprs}), NULL)"
        )
        amount_change_expr = "coalesce(new.amount_due, 0) - coalesce(old.amount_due, 0)"
        change_dfs.append(
            changes[f"{name}_changes"].selectExpr(
                f"'{name}' AS table_name",
                *ROW_IDENTIFIER_EXPRS[name],
                "change_kind",
                f"{changed_columns_expr} AS changed_columns",
                f"{amount_change_expr if name == 'loans' else 'NULL'} AS amount_change",
            )
        )
    return union_all(change_dfs).select(
        "table_name",
        "row_id",
        "isbn",
        "copy_no",
        "change_kind",
        "changed_columns",
        "amount_change",
    )


def run_version_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    since_version: int | None = None,
) -> DataFrame:
    """Run the nightly update and list the rows it inserts, updates and deletes.

    If ``since_version`` is given, skip the update and diff the store against that earlier version.
    """
    old = new = open_store(spark, data_dir)
    store = resolve_output_store(old, output_dir)
    if since_version is None:
        new = store = nightly_update(old, store, policy)
    else:
        old = open_store(spark, data_dir, since_version)
    return combine_changes(store.publish(diff_versions(old, new)))
