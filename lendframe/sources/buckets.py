"""Bucketed storage for record tables, so that joins and checks on bucket keys avoid a shuffle.

Each bucket is read by a single task, so rows with hot keys are stored separately to avoid skew::

    <folder>/loans.parquet/hot=false/    one file per bucket
    <folder>/loans.parquet/hot=true/     rows with hot keys, if any, in unbucketed files
    <folder>/_buckets.json               the number of buckets

Any job can read this layout as plain Parquet. :func:`open_records` also registers the bucketing.
"""

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import quoted
from lendframe.operators.joins import union_all
from lendframe.operators.ordered import find_hot_keys, split_by_hot_keys
from lendframe.schema import COPY_KEY, RECORD_SPECS
from lendframe.session import map_concurrently
from lendframe.sources.files import HadoopFileSystem, write_parquet
from lendframe.sources.store import Store, open_store
from lendframe.spec import TableProvider

# Each table is bucketed by its primary key or by the foreign key to its largest parent table.
BUCKET_KEYS = {
    "members": ("member_id",),
    "authors": ("author_id",),
    "books": ("isbn",),
    "book_authors": ("isbn",),
    "copies": COPY_KEY,
    "loans": COPY_KEY,
    "holds": COPY_KEY,
}

_LAYOUT_FILE = "_buckets.json"


def write_bucketed(tables: TableProvider, folder: str, buckets: int) -> None:
    """Write all record tables to a new folder in the bucketed layout, with one shuffle per table."""
    spark = tables["loans"].sparkSession

    def write_table(name: str) -> None:
        df, keys = tables[name], BUCKET_KEYS[name]
        if (hot_keys := find_hot_keys(df, keys)).hashes is not None:
            df, hot_df = split_by_hot_keys(df, keys, hot_keys)
            write_parquet(hot_df, f"{folder}/{name}.parquet/hot=true")
        writer = (
            df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
        )
        path = HadoopFileSystem(spark, folder).qualified(
            f"{folder}/{name}.parquet/hot=false"
        )
        with _temp_external_table(spark) as table:
            writer.saveAsTable(table, format="parquet", path=path)

    map_concurrently(spark, write_table, BUCKET_KEYS)
    HadoopFileSystem(spark, folder).create_text(
        f"{folder}/{_LAYOUT_FILE}", json.dumps({"buckets": buckets})
    )


class BucketedStore(Store):
    """A store in which each record table is bucketed until a job publishes a new version of it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.buckets = json.loads(self._files.read_text(f"{self.root}/{_LAYOUT_FILE}"))[
            "buckets"
        ]

    def pieces(self, name: str) -> list[DataFrame]:
        """Return the table as DataFrames with disjoint bucket keys: bucketed and hot-key rows."""
        if name in self or name not in BUCKET_KEYS:
            return [super()._read(name)]
        schema = RECORD_SPECS[name].schema
        keys = ", ".join(BUCKET_KEYS[name])
        bucketed_path, hot_path = (
            f"{self.root}/{name}.parquet/hot={is_hot}" for is_hot in ("false", "true")
        )
        with _temp_external_table(self.spark) as table:
            self.spark.sql(f"""CREATE TABLE {table} ({schema.toDDL()}) USING parquet
                    CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS
                    LOCATION {quoted(self._files.qualified(bucketed_path))}""")
            dfs = [self.spark.table(table)]
        if self._files.exists(hot_path):
            dfs.append(self.spark.read.schema(schema).parquet(hot_path))
        return dfs

    def _read(self, name: str) -> DataFrame:
        return union_all(self.pieces(name))


def open_records(spark: SparkSession, root: str) -> Store:
    """Open a folder of tables as a store, using its bucketed layout if present."""
    is_bucketed = HadoopFileSystem(spark, str(root)).exists(f"{root}/{_LAYOUT_FILE}")
    return BucketedStore(spark, root) if is_bucketed else open_store(spark, root)


def query_per_key(
    tables: TableProvider,
    name: str,
    key: Collection[str],
    query: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run a query that processes each value of ``key`` independently.

    If the table is bucketed and ``key`` includes its bucket columns, only hot keys are shuffled.
    """
    if isinstance(tables, BucketedStore) and set(BUCKET_KEYS[name]) <= set(key):
        return union_all(map(query, tables.pieces(name)))
    return query(tables[name])


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop it on exit. Files and DataFrames stay valid."""
    name = f"lendframe_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
