"""Bulk imports that cast values, apply defaults and assign ids without enforcing other rules."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import quoted
from lendframe.operators.changes import assign_ids, last_id
from lendframe.operators.joins import with_group_aggregates
from lendframe.operators.ordered import number_rows
from lendframe.plans.inserts.parsing import (
    inserts_into,
    with_parse_error,
    with_typed_columns,
)
from lendframe.plans.outcome import Outcome
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import LITERAL_ROWS, LOANS, RECORD_SPECS
from lendframe.sources.store import open_store
from lendframe.sources.writes import Append
from lendframe.spec import TableProvider

IS_PARSEABLE = "parse_fault IS NULL"


def literal_load(literal_rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> Outcome:
    """Build all seven tables from literal rows, assigning serial ids from 1 in insert order."""
    serial_tables = ", ".join(
        quoted(name) for name, spec in RECORD_SPECS.items() if spec.serial_id
    )
    parsed = with_parse_error(literal_rows).selectExpr(
        "*",
        f"IF({IS_PARSEABLE} AND target_table IN ({serial_tables}), target_table, NULL) AS series",
    )
    numbered = number_rows(parsed, ["series", "row_id"], "place")
    with_ids = with_group_aggregates(
        numbered, ["series"], first_place="min(place)"
    ).selectExpr(*parsed.columns, "place - first_place + 1 AS new_id")

    changes = {"quarantined_inserts": _get_unparseable_rows(numbered)}
    for name, spec in RECORD_SPECS.items():
        source = (
            with_ids.withColumnRenamed("new_id", spec.serial_id)
            if spec.serial_id
            else numbered
        )
        table_rows = source.filter(f"{IS_PARSEABLE} AND target_table = '{name}'")
        changes[name] = with_typed_columns(table_rows, spec, policy).selectExpr(
            *spec.columns
        )
    outcome_expr = "coalesce(parse_fault, 'loaded') AS outcome"
    return Outcome(
        with_ids.selectExpr("row_id", "target_table", outcome_expr, "new_id"), changes
    )


def loan_history_import(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY
) -> Outcome:
    """Append parseable loan rows to a staging copy of loans, assigning the next serial ids."""
    loans = tables["loans"]
    parsed = inserts_into(LOANS, tables["literal_rows"], policy)
    with_ids = assign_ids(
        parsed, "loan_id", "row_id", last_id(loans, "loan_id"), where=IS_PARSEABLE
    )
    imported = with_ids.filter(IS_PARSEABLE).selectExpr("row_id", *LOANS.columns)
    changes = {
        "staged_loans": Append(loans, imported),
        "unreadable_loans": _get_unparseable_rows(with_ids),
    }
    return Outcome(imported, changes)


def _get_unparseable_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(f"NOT {IS_PARSEABLE}").selectExpr(
        *LITERAL_ROWS.columns, "parse_fault"
    )


def run_literal_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Parse text insert rows into seven typed tables, overwriting any existing ones."""
    tables = open_store(spark, data_dir)
    return literal_load(tables["literal_rows"], policy).publish(tables, output_dir)


def run_loan_history_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Parse loan rows with varying column lists and stage them after the existing loans."""
    tables = open_store(spark, data_dir)
    return loan_history_import(tables, policy).publish(tables, output_dir)
