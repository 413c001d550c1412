"""Insert members and authors with statement-level atomicity."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import any_null, any_of, first_matching_label
from lendframe.operators.changes import (
    NO_ISSUED_IDS,
    IssuedIds,
    assign_ids,
    truncate_text_columns,
    last_id,
)
from lendframe.operators.constraints import get_value_violation_conditions
from lendframe.operators.joins import with_match_flag
from lendframe.plans.inserts.parsing import inserts_into
from lendframe.plans.outcome import IS_ACCEPTED, IS_REJECTED, Outcome
from lendframe.schema import AUTHORS, LITERAL_ROWS, MEMBERS
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.sources.writes import Append
from lendframe.spec import TableProvider, TableSpec


def apply_insert_statements(
    tables: TableProvider, spec: TableSpec, issued_ids: IssuedIds = NO_ISSUED_IDS
) -> Outcome:
    """Insert literal rows into a table with a serial id and no foreign keys.

    One invalid row rejects its whole statement. Accepted rows get the next ids, without gaps.
    """
    parsed = materialize(inserts_into(spec, tables["literal_rows"]))
    reject_conditions = {
        "malformed": "parse_fault = 'malformed'",
        "bad_value": "parse_fault = 'bad_value'",
        "not_null": any_null(spec.required),
        **get_value_violation_conditions(spec),
    }
    invalid = parsed.filter(any_of(reject_conditions.values()))
    validated = with_match_flag(
        parsed, invalid, ["statement_id"], "spoiled"
    ).withColumn(
        "reject_reason",
        first_matching_label({**reject_conditions, "statement": "spoiled"}),
    )

    existing = tables[spec.name]
    max_id = last_id(existing, spec.serial_id, issued_ids)
    with_ids = assign_ids(
        truncate_text_columns(validated, spec),
        spec.serial_id,
        "row_id",
        max_id,
        IS_ACCEPTED,
    )
    report = with_ids.selectExpr(
        "row_id",
        "reject_reason",
        *(f"IF({IS_ACCEPTED}, {c}, NULL) AS {c}" for c in spec.columns),
    )
    rejected = with_ids.filter(IS_REJECTED).selectExpr(
        *LITERAL_ROWS.columns, "reject_reason"
    )
    appended = Append(existing, with_ids.filter(IS_ACCEPTED))
    return Outcome(report, {spec.name: appended, f"rejected_{spec.name}": rejected})


def run_member_enrolment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrol new members; one invalid row rejects its whole statement."""
    tables = open_store(spark, data_dir)
    return apply_insert_statements(tables, MEMBERS).publish(tables, output_dir)


def run_author_registration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register new authors; one invalid row rejects its whole statement."""
    tables = open_store(spark, data_dir)
    return apply_insert_statements(tables, AUTHORS).publish(tables, output_dir)
