"""Create DataFrames from files or literal rows, always with a declared schema."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.changes import conform_to_schema
from lendframe.spec import TableSpec


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, which may be one file or a folder of files."""
    df = spark.read.schema(spec.schema).parquet(f"{folder}/{spec.name}.parquet")
    # Partition discovery can add or reorder columns.
    return df if df.columns == list(spec.columns) else df.select(*spec.columns)


def from_rows(
    spark: SparkSession,
    spec: TableSpec,
    columns: Sequence[str],
    rows: Iterable[Sequence[object]],
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create a DataFrame from a few literal rows, like ``INSERT ... VALUES``.

    ``columns`` may name any of the table's columns, in any order. Values are cast from their
    string representation, and omitted columns take their default or null.
    """
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    raw_df = spark.createDataFrame(
        string_rows, ", ".join(f"{name} string" for name in columns)
    )
    return conform_to_schema(raw_df, spec, defaults)
