"""Builders for SQL predicates and CASE expressions over named columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, returning a predicate that evaluates to false instead of null."""
    disjunction = " OR ".join(f"({condition})" for condition in conditions)
    return f"coalesce({disjunction or 'false'}, false)"


def any_null(columns: Iterable[str]) -> str:
    return (
        "(" + (" OR ".join(f"{column} IS NULL" for column in columns) or "false") + ")"
    )


def all_present(columns: Iterable[str]) -> str:
    return f"(NOT {any_null(columns)})"


def not_in(column: str, values: Iterable[str]) -> str:
    """Build a NOT IN predicate. A null input evaluates to null, so it is not flagged."""
    return f"{column} NOT IN ({', '.join(map(quoted, values))})"


def exceeds_max_length(column: str, max_length: int) -> str:
    """Build a predicate for overlong strings, ignoring trailing spaces (truncated on write)."""
    return f"length(rtrim({column})) > {max_length}"


def first_matching_label(
    conditions: Mapping[str, str], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none matches."""
    cases = " ".join(
        f"WHEN {cond} THEN {quoted(label)}" for label, cond in conditions.items()
    )
    return expr(f"CASE {cases} ELSE {quoted(default) if default else 'NULL'} END")
