"""``ON DELETE CASCADE`` and ``ON UPDATE CASCADE`` for any model of related tables.

Changes propagate from parents to children, and only through rows that actually changed. Existing
orphans and rows with a null in their foreign key are therefore unaffected.
"""

from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendframe.functions.conditions import any_null, first_matching_label
from lendframe.operators.bloom import prefilter_for_join
from lendframe.operators.joins import lookup_join, summarize, union_all, with_match_flag
from lendframe.session import map_concurrently
from lendframe.sources.scratch import materialize
from lendframe.spec import (
    DataModel,
    TableProvider,
    TableSpec,
    group_by_dependency_level,
)

# A table's unwritten changes: maps a subset of stored rows to those that remain plus all new rows.
# Applied after prefiltering, so a chain of changes never joins the full table.
PendingTransform = Callable[[DataFrame], DataFrame]
NO_PENDING_TRANSFORMS: Mapping[str, PendingTransform] = MappingProxyType({})


def cascade_delete_keys(
    tables: TableProvider,
    model: DataModel,
    keys: Mapping[str, DataFrame],
    pending: Mapping[str, PendingTransform] = NO_PENDING_TRANSFORMS,
) -> dict[str, DataFrame]:
    """Find the primary keys of the stored rows that match ``keys``, and of all dependent rows.

    ``keys`` may be filtered rows of the tables themselves. Returns a materialized DataFrame for
    each table the delete can reach. A row's key appears once for each reason it is deleted.
    """
    deleted_keys: dict[str, DataFrame] = {}

    def find_deleted_keys(spec: TableSpec) -> None:
        affected_fks = [key for key in spec.foreign_keys if key.parent in deleted_keys]
        sources = [(deleted_keys[key.parent], key.columns) for key in affected_fks]
        if spec.name in keys:
            sources.append((keys[spec.name], spec.primary_key))
        if sources:
            df = tables[spec.name]
            transform = pending.get(spec.name)
            matches = (
                _join_changes(df, transform, source.select(*key), key, "semi")
                for source, key in sources
            )
            deleted_keys[spec.name] = materialize(
                union_all(matches).select(*spec.primary_key)
            )

    _visit_in_topological_order(tables, model, find_deleted_keys)
    return deleted_keys


def cascade_key_updates(
    tables: TableProvider,
    model: DataModel,
    table: str,
    mapping: DataFrame,
    pending: Mapping[str, PendingTransform] = NO_PENDING_TRANSFORMS,
) -> dict[str, DataFrame]:
    """Update primary keys of ``table`` simultaneously and cascade the update to its descendants.

    ``mapping`` has one row per old key, with a ``new_<column>`` for each key column. Returns only
    the updated rows of each table reached, materialized, with the previous row in ``old``.
    """
    updated: dict[str, DataFrame] = {}

    def find_updated_rows(spec: TableSpec) -> None:
        affected_fks = [key for key in spec.foreign_keys if key.parent in updated]
        sources = [
            (_to_key_mapping(updated[key.parent], key.columns), key.columns)
            for key in affected_fks
        ]
        if spec.name == table:
            sources.append((mapping, spec.primary_key))
        if len(sources) > 1:
            raise ValueError(
                f"{spec.name} depends on {table} through more than one foreign key"
            )
        for key_mapping, key in sources:
            remapped = _apply_key_mapping(
                tables[spec.name], pending.get(spec.name), key_mapping, key
            )
            updated[spec.name] = materialize(remapped)

    _visit_in_topological_order(tables, model, find_updated_rows)
    return updated


def validate_key_changes(
    tables: TableProvider, spec: TableSpec, changes: DataFrame, order_by: str
) -> DataFrame:
    """Add a ``refusal`` reason to changes that would violate a key constraint if applied together.

    A new key must be unused before any change is applied, so swaps and chains are rejected. Of the
    changes that share an old key only the earliest is accepted, and then likewise for new keys.
    """
    old_key = list(spec.primary_key)
    new_key = [f"new_{column}" for column in old_key]
    old_to_new = dict(zip(old_key, new_key))
    stored = tables[spec.name]
    validated = with_match_flag(changes, stored, old_key, "_known")
    validated = with_match_flag(
        validated, stored.withColumnsRenamed(old_to_new), new_key, "_taken", changes
    )
    violations = {
        "incomplete": any_null(old_key + new_key),
        "unknown_key": "NOT _known",
        "key_taken": "_taken",
    }
    for key in spec.foreign_keys:
        if set(key.columns) <= set(old_key):
            parent = tables[key.parent].withColumnsRenamed(old_to_new)
            columns = [old_to_new[column] for column in key.columns]
            validated = with_match_flag(
                validated, parent, columns, f"_in_{key.parent}", changes
            )
            violations[f"not_in_{key.parent}"] = f"NOT _in_{key.parent}"
    validated = materialize(
        validated.select(
            *changes.columns, first_matching_label(violations).alias("refusal")
        )
    )

    for reason, columns in (
        ("key_named_before", old_key),
        ("new_key_wanted_before", new_key),
    ):
        earliest = summarize(
            validated.filter("refusal IS NULL"), columns, _winner=f"min({order_by})"
        )
        reason_col = expr(
            f"coalesce(refusal, IF({order_by} > _winner, '{reason}', NULL))"
        )
        validated = (
            lookup_join(validated, earliest, columns)
            .withColumn("refusal", reason_col)
            .drop("_winner")
        )
    return materialize(validated)


def _visit_in_topological_order(
    tables: TableProvider, model: DataModel, visit: Callable[[TableSpec], None]
) -> None:
    for level in group_by_dependency_level(model):
        map_concurrently(tables[level[0].name].sparkSession, visit, level)


def _join_changes(
    df: DataFrame,
    transform: PendingTransform | None,
    changes: DataFrame,
    key: Sequence[str],
    how: str,
) -> DataFrame:
    candidates = prefilter_for_join(df, changes, key)
    return lookup_join(
        transform(candidates) if transform else candidates, changes, key, how
    )


def _apply_key_mapping(
    df: DataFrame,
    transform: PendingTransform | None,
    mapping: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    key_mapping = mapping.select(*key, *(f"new_{column}" for column in key))
    return _join_changes(df, transform, key_mapping, key, "inner").selectExpr(
        *(
            f"new_{column} AS {column}" if column in key else column
            for column in df.columns
        ),
        f"struct({', '.join(df.columns)}) AS old",
    )


def _to_key_mapping(updated: DataFrame, key: Sequence[str]) -> DataFrame:
    new_key = (f"{column} AS new_{column}" for column in key)
    return updated.selectExpr(*(f"old.{column}" for column in key), *new_key).distinct()
