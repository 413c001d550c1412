"""Integrity constraint checks, written as queries that return the violations."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendframe.functions.conditions import (
    all_present,
    any_null,
    any_of,
    not_in,
    quoted,
    exceeds_max_length,
)
from lendframe.operators.bloom import prefilter_for_join
from lendframe.operators.joins import lookup_join, summarize, with_match_flag
from lendframe.spec import TableProvider, TableSpec, UniqueKey


def find_null_violations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, naming the column in ``column_name``."""
    null_column_names = ", ".join(
        f"IF({column} IS NULL, '{column}', NULL)" for column in columns
    )
    return rows.filter(any_null(columns)).selectExpr(
        "*", f"explode(array_compact(array({null_column_names}))) AS column_name"
    )


def find_check_violations(rows: DataFrame, condition: str) -> DataFrame:
    """Return the rows for which the condition is false. A null result is not a violation."""
    return rows.filter(f"NOT ({condition})")


def find_domain_violations(
    rows: DataFrame, column: str, allowed_values: Iterable[str]
) -> DataFrame:
    """Return the rows whose value is neither null nor an exact match for an allowed value."""
    return rows.filter(not_in(column, allowed_values))


def find_length_violations(rows: DataFrame, column: str, max_length: int) -> DataFrame:
    """Return rows over ``max_length``, with a truncated ``kept_value`` if the excess is all spaces."""
    return rows.filter(f"length({column}) > {max_length}").selectExpr(
        "*",
        f"IF({exceeds_max_length(column, max_length)}, NULL, left({column}, {max_length})) AS kept_value",
    )


def key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return primary keys that contain nulls or are duplicated, with ``problem`` and ``row_count``."""
    problem = (
        f"CASE WHEN {any_null(key)} THEN 'null' WHEN row_count > 1 THEN 'duplicate' END"
    )
    counts = summarize(rows, key, row_count="count(*)")
    labelled = counts.selectExpr(*key, f"{problem} AS problem", "row_count")
    return labelled.filter("problem IS NOT NULL")


def find_duplicate_keys(
    rows: DataFrame, unique_key: UniqueKey, id_column: str
) -> DataFrame:
    """Return the duplicated values of a unique key, with ``first_id`` and ``row_count``."""
    in_scope = rows.filter(
        f"({unique_key.where}) AND {all_present(unique_key.columns)}"
    )
    counts = summarize(
        in_scope, unique_key.columns, first_id=f"min({id_column})", row_count="count(*)"
    )
    return counts.filter("row_count > 1")


def find_unique_violations(
    rows: DataFrame, unique_key: UniqueKey, id_column: str
) -> DataFrame:
    """Return every row with a duplicated unique key, with its group's ``first_id`` and ``row_count``."""
    duplicates = find_duplicate_keys(rows, unique_key, id_column)
    return lookup_join(
        rows.filter(unique_key.where), duplicates, unique_key.columns, "inner"
    )


def orphan_keys(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return fully non-null keys missing from the parent, with the child's ``row_count`` for each."""
    counts = summarize(child.filter(all_present(keys)), keys, row_count="count(*)")
    return counts.join(
        prefilter_for_join(parent, child, keys).select(*keys), list(keys), "left_anti"
    )


def with_orphan_flags(
    rows: DataFrame,
    spec: TableSpec,
    parents: TableProvider,
    batch: DataFrame | None = None,
) -> DataFrame:
    """Add ``not_in_<parent>`` per foreign key, true if a fully non-null key has no parent row.

    Large parent tables are prefiltered to the keys in ``rows``, or in their source ``batch``.
    """
    batch = rows if batch is None else batch
    for key, flag in zip(spec.foreign_keys, get_orphan_flag_columns(spec)):
        flagged = with_match_flag(rows, parents[key.parent], key.columns, flag, batch)
        rows = flagged.withColumn(
            flag, expr(f"{all_present(key.columns)} AND NOT {flag}")
        )
    return rows


def get_orphan_flag_columns(spec: TableSpec) -> list[str]:
    """Return the names of the columns that :func:`with_orphan_flags` adds."""
    return [f"not_in_{key.parent}" for key in spec.foreign_keys]


def get_value_violation_conditions(spec: TableSpec) -> dict[str, str]:
    """Map each rule name to the condition under which a row's own non-null values violate it."""
    violations = {name: f"NOT ({condition})" for name, condition in spec.checks.items()}
    violations |= {
        column: not_in(column, labels) for column, labels in spec.labels.items()
    }
    if spec.max_lengths:
        violations["max_length"] = any_of(
            exceeds_max_length(*limit) for limit in spec.max_lengths.items()
        )
    return violations


def count_rule_violations(
    rows: DataFrame,
    spec: TableSpec,
    parents: TableProvider,
    extra_violations: Mapping[str, str],
) -> DataFrame:
    """Return partial ``bad_rows`` counts to be summed by ``rule_name``, at least one per rule.

    The table is scanned once and shuffled once. Each row is exploded into one entry per applicable
    key and one per row-level rule it violates. A key entry is a violation only if it is duplicated.
    """
    violations = {
        "primary_key": any_null(spec.primary_key),
        **get_value_violation_conditions(spec),
        **extra_violations,
    }
    if spec.required:
        violations["not_null"] = any_null(spec.not_null_columns)
    if spec.foreign_keys:
        violations["foreign_key"] = any_of(get_orphan_flag_columns(spec))
    keys = [UniqueKey("primary_key", spec.primary_key), *spec.unique_keys]
    rule_names = (
        f"array({', '.join(map(quoted, [*(key.name for key in keys), *violations]))})"
    )
    conditions = [
        *(f"({key.where}) AND {all_present(key.columns)}" for key in keys),
        *violations.values(),
    ]
    rule_exprs = ", ".join(
        f"IF({condition}, {rule_id}, -1)"
        for rule_id, condition in enumerate(conditions)
    )

    rules_by_column = defaultdict(list)
    for rule_id, key in enumerate(keys):
        for column in key.columns:
            rules_by_column[column].append(str(rule_id))
    key_exprs = (
        f"IF(rule IN ({', '.join(rules_by_column[name])}), {name}, NULL) AS {name}"
        for name in rules_by_column
    )
    flagged = with_orphan_flags(rows, spec, parents)
    entries = flagged.selectExpr("*", f"explode(array({rule_exprs})) AS rule").filter(
        "rule >= 0"
    )
    counts = summarize(
        entries.selectExpr("rule", *key_exprs),
        ["rule", *rules_by_column],
        bad_rows="count(*)",
    )
    violation_counts = counts.filter(f"bad_rows > 1 OR rule >= {len(keys)}")
    zero_counts = rows.sparkSession.sql(
        f"SELECT explode({rule_names}) AS rule_name, 0L AS bad_rows"
    )
    return zero_counts.union(
        violation_counts.selectExpr(f"{rule_names}[rule]", "bad_rows")
    )
