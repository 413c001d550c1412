"""Column profiling, used before a load to assess which constraints the data can satisfy."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import quoted
from lendframe.operators.joins import summarize, union_all
from lendframe.operators.lots import (
    PARTITION_COLUMN,
    repartition_by_key,
    repartition_evenly,
)
from lendframe.schema import RECORD_SPECS
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts and max string length in one scan.

    The input is unpivoted to one row per cell, holding the column index and the value. Columns of
    the same data type share a value column.
    """
    data_types = list(dict.fromkeys(dtype for _, dtype in df.dtypes))
    value_columns = {dtype: f"value_{index}" for index, dtype in enumerate(data_types)}
    cell_columns = ["column_no", *value_columns.values()]
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(
                    name if dtype == value_type else "NULL"
                    for value_type in value_columns
                ),
            ]
        )
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    unpivoted = repartition_evenly(df).selectExpr(
        PARTITION_COLUMN,
        f"stack({len(df.columns)}, {stack_args}) AS ({', '.join(cell_columns)})",
    )
    partial_counts = summarize(
        unpivoted, [PARTITION_COLUMN, *cell_columns], times="count(*)"
    ).drop(PARTITION_COLUMN)
    is_null = " AND ".join(f"{column} IS NULL" for column in value_columns.values())
    value_counts = summarize(
        repartition_by_key(partial_counts, cell_columns),
        cell_columns,
        times="sum(times)",
    ).selectExpr(
        "column_no",
        "times",
        f"{is_null} AS is_null",
        f"length({value_columns.get('string', 'string(NULL)')}) AS length",
    )
    # Add a placeholder row per column so that an empty table is still profiled.
    placeholders = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id) AS column_no"
    )
    aggregates = {
        "row_count": "coalesce(sum(times), 0)",
        "null_count": "coalesce(sum(times) FILTER (WHERE is_null), 0)",
        "distinct_count": "count_if(NOT is_null)",
        "max_length": "max(length)",
    }
    column_name_expr = (
        f"array({', '.join(map(quoted, df.columns))})[column_no] AS column_name"
    )
    profile = summarize(
        union_all([value_counts, placeholders]), ["column_no"], **aggregates
    )
    return profile.selectExpr(column_name_expr, *aggregates)


def column_profile(tables: TableProvider) -> DataFrame:
    """Profile every column of the record tables."""
    return union_all(
        profile_columns(tables[name]).selectExpr(f"'{name}' AS table_name", "*")
        for name in RECORD_SPECS
    )


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and maximum string length of every column."""
    return column_profile(open_store(spark, data_dir))
