"""Load valid rows in dependency order and quarantine the invalid ones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendframe.functions.conditions import any_null, any_of, first_matching_label
from lendframe.operators.changes import truncate_text_columns
from lendframe.operators.constraints import (
    get_orphan_flag_columns,
    find_duplicate_keys,
    get_value_violation_conditions,
    with_orphan_flags,
)
from lendframe.operators.joins import lookup_join, summarize, union_all
from lendframe.operators.sampling import repeat_rows
from lendframe.schema import RECORD_SPECS
from lendframe.session import map_concurrently
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store, resolve_output_store
from lendframe.spec import (
    DataModel,
    TableProvider,
    TableSpec,
    group_by_dependency_level,
)

QUARANTINE_TABLE = "quarantine"


def quarantine_load(
    tables: TableProvider, model: DataModel = RECORD_SPECS
) -> dict[str, DataFrame]:
    """Return the valid rows of every table, plus a ``quarantine`` table of rejected rows.

    Foreign keys are checked against loaded rows, so quarantining a parent cascades to its
    children. Each quarantined row is stored as JSON with its table name and first violation.
    """
    loaded: dict[str, DataFrame] = {}

    def load_table(spec: TableSpec) -> DataFrame:
        deduplicated, duplicates = _split_duplicates(tables[spec.name], spec)
        validated = _with_validation_outcome(deduplicated, spec, loaded)
        loaded[spec.name] = truncate_text_columns(
            validated.filter("outcome IS NULL").drop("outcome"), spec
        )
        return union_all(
            [validated.filter("outcome IS NOT NULL"), *duplicates]
        ).selectExpr(
            f"'{spec.name}' AS table_name",
            "outcome",
            f"to_json(struct({', '.join(spec.columns)})) AS record",
        )

    quarantined = []
    for level_specs in group_by_dependency_level(model):
        quarantined += map_concurrently(
            tables[level_specs[0].name].sparkSession, load_table, level_specs
        )
    return {**loaded, QUARANTINE_TABLE: union_all(quarantined)}


def _split_duplicates(
    df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, list[DataFrame]]:
    """Split a table into its distinct rows and their duplicates.

    Serial ids are unique, so tables that have one skip deduplication and avoid a shuffle.
    """
    if spec.serial_id:
        return df, []
    counts = summarize(df, list(spec.columns), spare="count(*) - 1")
    duplicates = repeat_rows(counts.filter("spare > 0"), "spare", "spare_no")
    return counts.drop("spare"), [duplicates.withColumn("outcome", lit("repeat"))]


def _with_validation_outcome(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each row's first violation as ``outcome``. Unique key conflicts keep the lowest id."""
    violation = first_matching_label(
        {
            "not_null": any_null(spec.not_null_columns),
            "check": any_of(get_value_violation_conditions(spec).values()),
            "foreign_key": any_of(get_orphan_flag_columns(spec)),
        }
    )
    flagged = with_orphan_flags(df, spec, parents)
    validated = flagged.withColumn("outcome", violation).drop(
        *get_orphan_flag_columns(spec)
    )
    if spec.foreign_keys:
        validated = materialize(validated)
    id_column = spec.primary_key[0]
    for key in spec.unique_keys:
        duplicate_keys = materialize(
            find_duplicate_keys(validated.filter("outcome IS NULL"), key, id_column)
        )
        conflict_expr = (
            f"IF(({key.where}) AND {id_column} > first_id, '{key.name}', NULL)"
        )
        validated = lookup_join(validated, duplicate_keys, key.columns).selectExpr(
            *spec.columns, f"coalesce(outcome, {conflict_expr}) AS outcome"
        )
    return validated


def run_quarantine_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid rows of all seven tables, quarantine the rest, and count each outcome."""
    tables = open_store(spark, data_dir)
    published = resolve_output_store(tables, output_dir).publish(
        quarantine_load(tables)
    )
    loaded = (
        published[name].selectExpr(f"'{name}' AS table_name", "'loaded' AS outcome")
        for name in RECORD_SPECS
    )
    row_outcomes = union_all([published[QUARANTINE_TABLE], *loaded])
    return summarize(row_outcomes, ["table_name", "outcome"], row_count="count(*)")
