"""Validate literal rows and parse them into typed columns."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import first_matching_label, quoted
from lendframe.functions.literals import cast_literal, fails_to_convert, literal_type
from lendframe.operators.changes import with_defaults
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import RECORD_SPECS, column_defaults
from lendframe.sources.store import open_store
from lendframe.spec import DataModel, TableSpec


def with_parse_error(
    literal_rows: DataFrame, model: DataModel = RECORD_SPECS
) -> DataFrame:
    """Add ``parse_fault``: ``malformed``, ``bad_value``, or null for a parseable row.

    A row is malformed unless it targets a table in the model and pairs each literal with a
    distinct insertable column.
    """
    has_bad_value = f"exists({_literal_entries_expr(model)}, entry -> {_is_invalid_literal_expr('entry', model)})"
    error = first_matching_label(
        {"malformed": f"NOT {_is_well_formed_expr(model)}", "bad_value": has_bad_value}
    )
    return literal_rows.withColumn("parse_fault", error)


def with_typed_columns(
    parsed: DataFrame, spec: TableSpec, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add a table's typed columns to parsed rows. Omitted columns get their default, or null."""
    value_exprs = []
    for name in spec.supplied_columns:
        literal = f"get(literals, int(array_position(column_names, '{name}')) - 1)"
        value = cast_literal(literal, spec.columns[name])
        value_exprs.append(f"IF(parse_fault IS NULL, {value}, NULL) AS {name}")
    omitted_columns = f"array_except({_column_names_expr(spec)}, column_names)"
    return with_defaults(
        parsed.selectExpr("*", *value_exprs), column_defaults(policy), omitted_columns
    )


def inserts_into(
    spec: TableSpec, literal_rows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the literal rows targeting one table, with ``parse_fault`` and typed columns."""
    table_rows = literal_rows.filter(f"target_table = {quoted(spec.name)}")
    return with_typed_columns(
        with_parse_error(table_rows, {spec.name: spec}), spec, policy
    )


def find_conversion_errors(
    literal_rows: DataFrame, model: DataModel = RECORD_SPECS
) -> DataFrame:
    """Return each literal in a well-formed row that cannot be cast to its column's type."""
    entries = literal_rows.filter(_is_well_formed_expr(model)).selectExpr(
        "row_id", "target_table", f"explode({_literal_entries_expr(model)}) AS entry"
    )
    return entries.filter(_is_invalid_literal_expr("entry", model)).selectExpr(
        "row_id",
        "entry.column_name",
        "target_table",
        "entry.expected_type",
        "entry.literal_text",
    )


def _column_names_expr(spec: TableSpec) -> str:
    return f"array({', '.join(map(quoted, spec.supplied_columns))})"


def _column_types_expr(model: DataModel) -> str:
    """Build a SQL map of column name to literal type for the row's table, or null if unknown."""
    cases = []
    for spec in model.values():
        types = ", ".join(
            quoted(literal_type(spec, name)) for name in spec.supplied_columns
        )
        cases.append(
            f"WHEN '{spec.name}' THEN map_from_arrays({_column_names_expr(spec)}, array({types}))"
        )
    return f"CASE target_table {' '.join(cases)} END"


def _is_well_formed_expr(model: DataModel) -> str:
    # The intersection drops null, unknown and duplicate column names.
    valid_names = (
        f"array_intersect(column_names, map_keys({_column_types_expr(model)}))"
    )
    return f"""((array_size(column_names) = array_size(literals)
                 AND array_size(column_names) = array_size({valid_names})) IS TRUE)"""


def _literal_entries_expr(model: DataModel) -> str:
    return f"""zip_with(column_names, literals, (name, text) -> struct(
        name AS column_name,
        try_element_at({_column_types_expr(model)}, name) AS expected_type,
        text AS literal_text))"""


def _is_invalid_literal_expr(entry: str, model: DataModel) -> str:
    conditions = {
        literal_type(spec, name): fails_to_convert(f"{entry}.literal_text", spec, name)
        for spec in model.values()
        for name in spec.supplied_columns
    }
    cases = " ".join(
        f"WHEN '{type_name}' THEN {condition}"
        for type_name, condition in conditions.items()
    )
    return (
        f"{entry}.literal_text IS NOT NULL AND CASE {entry}.expected_type {cases} END"
    )


def run_literal_conversion_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every incoming literal that cannot be converted to its column's type."""
    return find_conversion_errors(open_store(spark, data_dir)["literal_rows"])
