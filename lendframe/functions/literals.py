"""SQL expressions for strictly casting string literals to column types.

Spark's casts are too permissive for ingestion: they accept ``2021-4`` as a date and ``1e3`` as a
decimal. Each literal is therefore validated against its type's format before it is cast.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

from lendframe.functions.conditions import not_in, quoted
from lendframe.spec import TableSpec

# Name and format regex per type. Surrounding spaces are allowed; the cast validates the range.
_LITERAL_FORMATS = {
    IntegerType: ("int", r"[+-]?[0-9]+"),
    LongType: ("bigint", r"[+-]?[0-9]+"),
    DateType: ("date", r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    DecimalType: ("decimal", r"[+-]?[0-9]+(\.[0-9]+)?"),
}


def literal_type(spec: TableSpec, column: str) -> str:
    """Return the type name expected of a column's literals. Enum columns use the column name."""
    if column in spec.labels:
        return column
    data_type = spec.columns[column]
    return (
        "text"
        if isinstance(data_type, StringType)
        else _LITERAL_FORMATS[type(data_type)][0]
    )


def fails_to_convert(expr: str, spec: TableSpec, column: str) -> str:
    """Build a predicate that is true if the non-null SQL ``expr`` is invalid for the column."""
    if column in spec.labels:
        return not_in(expr, spec.labels[column])
    data_type = spec.columns[column]
    if isinstance(data_type, StringType):
        return "false"
    pattern = quoted(rf"\A *{_LITERAL_FORMATS[type(data_type)][1]} *\z")
    return f"({expr} NOT RLIKE {pattern} OR {cast_literal(expr, data_type)} IS NULL)"


def cast_literal(expr: str, data_type: DataType) -> str:
    """Build the SQL that casts a validated literal to ``data_type``. Strings are left unchanged."""
    if isinstance(data_type, StringType):
        return expr
    return f"try_cast(trim({expr}) AS {data_type.simpleString()})"
