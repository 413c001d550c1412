"""Export bucketed record tables, for libraries that run many checks and joins on one snapshot."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.joins import summarize, union_all
from lendframe.session import get_shuffle_partitions
from lendframe.sources.buckets import (
    BUCKET_KEYS,
    open_records,
    query_per_key,
    write_bucketed,
)
from lendframe.sources.store import open_store, resolve_output_store
from lendframe.spec import TableProvider


def compute_key_distribution(tables: TableProvider) -> DataFrame:
    """Return each table's ``bucket_key``, row count, distinct key count and max rows per key."""
    return union_all(
        query_per_key(
            tables, name, keys, partial(summarize, keys=keys, n="count(*)")
        ).selectExpr(
            f"'{name}' AS table_name",
            f"'{','.join(keys)}' AS bucket_key",
            "coalesce(sum(n), 0) AS row_count",
            "count(*) AS key_count",
            "coalesce(max(n), 0) AS largest_key_rows",
        )
        for name, keys in BUCKET_KEYS.items()
    )


def run_bucket_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Export the record tables bucketed by their join keys and return the key distribution.

    When given the resulting ``bucketed`` folder, the key checks and the loan detail export read
    each bucket without a shuffle. The bucket count defaults to the number of shuffle partitions.
    """
    tables = open_store(spark, data_dir)
    write = partial(
        write_bucketed, tables, buckets=buckets or get_shuffle_partitions(spark)
    )
    folder = resolve_output_store(tables, output_dir).export("bucketed", write)
    return compute_key_distribution(open_records(spark, folder))
