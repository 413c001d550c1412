"""String expressions for full names, ordered aggregation, normalization and fuzzy matching."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    concat,
    concat_ws,
    expr,
    isnotnull,
    java_method,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from lendframe.functions.conditions import quoted

CODE_POINT_ORDER = "UTF8_BINARY"
DICTIONARY_ORDER = "UNICODE"


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space; null if either is null."""
    return concat(first_name, lit(" "), last_name)


def full_name_or_empty(first_name: Column | str, last_name: Column | str) -> Column:
    """Like :func:`full_name`, but return an empty string instead of null."""
    return concat_ws("", full_name(first_name, last_name))


def ordered_string_agg(column: str, separator: str, order_by: Sequence[str]) -> Column:
    """Concatenate a group's non-null strings in order, keeping duplicates; null if it has none."""
    sort_keys = ", ".join(f"{name} NULLS LAST" for name in order_by)
    return expr(
        f"listagg({column}, {quoted(separator)}) WITHIN GROUP (ORDER BY {sort_keys})"
    )


def collated_sort_order(
    text: Column | str, collation: str = CODE_POINT_ORDER
) -> Column:
    """Return an ascending, nulls-last sort order under a Spark collation such as ``fr_CAN``."""
    return collate(text, collation).asc_nulls_last()


def fold(text: Column | str) -> Column:
    """Normalize text for comparison: strip accents, lowercase, and trim and collapse spaces.

    Spark has no function for Unicode decomposition, so this calls the ICU library it ships with.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    unaccented = regexp_replace(when(isnotnull(text), decomposed), r"\p{M}+", "")
    return trim(regexp_replace(lower(unaccented), " {2,}", " "))


def one_edit_patterns(column: str) -> Column:
    """Generate ``(head, tail)`` blocking keys, each matching head, at most one character, and tail.

    Two strings share a key if and only if their Levenshtein distance is at most 1, so fuzzy
    matches can be found by grouping instead of pairwise comparison.
    """
    return expr(f"""
        flatten(transform(sequence(0, length({column})), cut -> array(
            struct(left({column}, cut) AS head, substr({column}, cut + 1) AS tail),
            struct(left({column}, cut) AS head, substr({column}, cut + 2) AS tail))))
    """)
