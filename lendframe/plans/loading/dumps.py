"""Dump and restore the record tables as delimited text, for exchange with a database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.joins import summarize, union_all
from lendframe.operators.lots import repartition_by_key
from lendframe.schema import RECORD_SPECS
from lendframe.session import map_concurrently
from lendframe.sources.delimited import read_delimited, write_delimited
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store, resolve_output_store
from lendframe.spec import TableProvider, TableSpec


def dump(tables: TableProvider, folder: str) -> None:
    """Write each record table as delimited text to its own subfolder of a new folder."""
    spark = tables["loans"].sparkSession
    map_concurrently(
        spark,
        lambda name: write_delimited(tables[name], f"{folder}/{name}"),
        RECORD_SPECS,
    )


def restore(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the typed record tables from a dump."""
    return {
        name: read_delimited(spark, f"{folder}/{name}", spec.schema)
        for name, spec in RECORD_SPECS.items()
    }


def require_same_rows(originals: TableProvider, restored: TableProvider) -> DataFrame:
    """Raise ValueError unless each record table has the same multiset of rows on both sides.

    Returns :func:`compute_column_checksums` for the restored tables, computed in the same pass.
    """
    row_counts = {
        n: _count_row_occurrences(originals[n], restored[n], spec)
        for n, spec in RECORD_SPECS.items()
    }
    mismatch_expr = "bool_or(in_original <> in_restored)"
    checksums = materialize(
        compute_column_checksums(row_counts, "in_restored", differs=mismatch_expr)
    )
    mismatched_tables = {
        row.table_name for row in checksums.filter("differs").collect()
    }
    if changed := [name for name in RECORD_SPECS if name in mismatched_tables]:
        raise ValueError(f"restoring changed rows of {', '.join(changed)}")
    return checksums.drop("differs")


def compute_column_checksums(
    tables: TableProvider, weight_expr: str = "1", **aggregates: str
) -> DataFrame:
    """Return each column's row count, null count and sum of the CRC-32 of its values as text.

    Each row is weighted by ``weight_expr``. Named SQL ``aggregates`` are evaluated per table and
    added as extra output columns.
    """
    table_stats = []
    for name, spec in RECORD_SPECS.items():
        struct_exprs = []
        for column in spec.columns:
            fields = _column_stats_exprs(column, weight_expr) | aggregates
            struct_exprs.append(
                f"struct({', '.join(f'{sql} AS {alias}' for alias, sql in fields.items())})"
            )
        stats = tables[name].selectExpr(f"array({', '.join(struct_exprs)}) AS columns")
        table_stats.append(
            stats.selectExpr(f"'{name}' AS table_name", "inline(columns)")
        )
    return union_all(table_stats)


def _count_row_occurrences(
    original: DataFrame, restored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each distinct row with its ``in_original`` and ``in_restored`` occurrence counts."""
    columns = list(spec.columns)
    sides = ((original, "false"), (restored, "true"))
    combined = union_all(
        df.selectExpr("*", f"{flag} AS is_restored") for df, flag in sides
    )
    # Map-side aggregation shrinks heavily duplicated data, but only wastes memory on rows with ids.
    if spec.serial_id:
        combined = repartition_by_key(combined, columns)
    return summarize(
        combined,
        columns,
        in_original="count_if(NOT is_restored)",
        in_restored="count_if(is_restored)",
    )


def _column_stats_exprs(column: str, weight_expr: str) -> dict[str, str]:
    # Integer sums are much faster than decimal sums; summing each CRC half avoids overflow.
    crc = f"crc32(string({column}))"
    high = f"sum(({crc} DIV 65536) * {weight_expr})"
    low = f"sum(({crc} % 65536) * {weight_expr})"
    return {
        "column_name": f"'{column}'",
        "row_count": f"coalesce(sum({weight_expr}), 0)",
        "null_count": f"coalesce(sum({weight_expr}) FILTER (WHERE {column} IS NULL), 0)",
        "checksum": f"coalesce({high} * 65536BD + {low}, 0)::DECIMAL(28, 0)",
    }


def run_dump_and_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dump the record tables as text, restore them, and verify that the round trip is lossless."""
    tables = open_store(spark, data_dir)
    store = resolve_output_store(tables, output_dir)
    restored = restore(spark, store.export("dump", partial(dump, tables)))
    # Parse the text once into draft tables, which readers see only after verification.
    draft = store.draft("restore").publish(restored)
    checksums = require_same_rows(tables, draft)
    store.adopt(draft)
    return checksums
