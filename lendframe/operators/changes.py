"""Inserts and updates expressed as transformations from the old table to the new one."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, substring, when

from lendframe.operators.bloom import bloom_anti_join, prefilter_for_join
from lendframe.operators.ordered import number_rows
from lendframe.spec import TableSpec

# High-water mark per serial id column: the highest id ever issued, which may no longer be stored.
IssuedIds = Mapping[str, int]
NO_ISSUED_IDS: IssuedIds = MappingProxyType({})


def conform_to_schema(
    batch: DataFrame, spec: TableSpec, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast a batch to the table's schema, filling missing columns with their default or null.

    Nulls in the batch's existing columns are preserved. In ANSI mode, which is Spark's default,
    an invalid cast fails the job.
    """
    if unknown_columns := [name for name in batch.columns if name not in spec.columns]:
        raise ValueError(f"{spec.name} has no column {', '.join(unknown_columns)}")
    column_exprs = {**(defaults or {}), **{name: name for name in batch.columns}}
    return batch.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {dtype.simpleString()}) AS {name}"
            for name, dtype in spec.columns.items()
        )
    )


def with_defaults(
    batch: DataFrame, defaults: Mapping[str, str], omitted: str
) -> DataFrame:
    """Apply defaults to the columns that each row lists in the array expression ``omitted``.

    Nulls in other columns are explicit and are preserved.
    """
    return batch.withColumns(
        {
            name: expr(
                f"IF(array_contains({omitted}, '{name}'), CAST({defaults[name]} AS {dtype}), {name})"
            )
            for name, dtype in batch.dtypes
            if name in defaults
        }
    )


def truncate_text_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Truncate text columns to their maximum length. Valid rows lose only trailing spaces."""
    for name, max_length in spec.max_lengths.items():
        df = df.withColumn(name, substring(name, 1, max_length))
    return df


def last_id(
    stored: DataFrame, id_column: str, issued: IssuedIds = NO_ISSUED_IDS
) -> int:
    """Return the highest id that is stored or recorded in ``issued``, or 0 if there is none."""
    if id_column in issued:
        stored = stored.filter(f"{id_column} > {issued[id_column]}")
    return stored.selectExpr(
        f"coalesce(max({id_column}), {issued.get(id_column, 0)})"
    ).first()[0]


def assign_ids(
    batch: DataFrame, id_column: str, order_by: str, after: int, where: str = "true"
) -> DataFrame:
    """Assign consecutive ids, starting at ``after + 1``, to the rows that satisfy ``where``.

    Other rows get a null id. The result is materialized.
    """
    flagged = batch.selectExpr("*", f"NOT coalesce({where}, false) AS _skipped")
    numbered = number_rows(flagged, ["_skipped", order_by], id_column, after + 1)
    id_expr = expr(f"IF(_skipped, NULL, {id_column})")
    return numbered.withColumn(id_column, id_expr).drop("_skipped")


def append(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Append the batch to the stored rows, dropping any columns not in the stored schema."""
    return stored.unionByName(batch.selectExpr(*stored.columns))


def update_where(
    df: DataFrame, condition: str, assignments: Mapping[str, Column]
) -> DataFrame:
    """Set columns where the condition is true. All expressions are evaluated on the original row."""
    predicate = expr(condition)
    return df.withColumns(
        {
            name: when(predicate, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def upsert(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace the stored rows whose unique key is in ``updates``, and insert rows with new keys.

    Key comparison is null-safe.
    """
    return append(exclude_keys(stored, updates.select(*key)), updates)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    return _null_safe_join(
        prefilter_for_join(df, keys, keys.columns), keys, "left_semi"
    )


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the complement of :func:`filter_by_keys`."""
    return bloom_anti_join(
        df,
        keys,
        keys.columns,
        lambda subset: _null_safe_join(subset, keys, "left_anti"),
    )


def exclude_keys_single_scan(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Like :func:`exclude_keys`, for prefiltered rows that are cheaper to shuffle than to rescan."""
    return _null_safe_join(df, keys, "left_anti")


def _null_safe_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed = keys.toDF(*(f"_key_{column}" for column in keys.columns))
    return df.join(
        renamed, expr(" AND ".join(f"{c} <=> _key_{c}" for c in keys.columns)), how
    )
