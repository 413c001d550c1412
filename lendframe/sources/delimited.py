r"""Read and write tables as lossless UTF-8 CSV.

Each file has a header line. Fields containing a comma or a quote are quoted, with quotes doubled.
As in database dumps, ``\N`` is null, and backslash, line feed, carriage return and NUL are escaped
as ``\\``, ``\n``, ``\r`` and ``\0``. Each row is therefore a single line, which keeps large files
splittable across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, replace, split, transform
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}


def write_delimited(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV to a folder that must not already exist."""
    escaped_cols = {
        name: _escape_text(col(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    df.withColumns(escaped_cols).write.csv(folder, **_CSV_OPTIONS)


def read_delimited(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files with ``schema``, failing the job if a header or row does not match it."""
    df = spark.read.csv(
        folder, schema, mode="FAILFAST", enforceSchema=False, **_CSV_OPTIONS
    )
    unescaped_cols = {
        name: _unescape_text(col(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    return df.withColumns(unescaped_cols)


def _escape_text(text: Column) -> Column:
    for character, escape in {"\\": r"\\", **_ESCAPES}.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape_text(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    return array_join(transform(split(text, r"\\\\"), unescape_segment), "\\")
