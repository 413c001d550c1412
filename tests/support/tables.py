"""Helpers for building small test tables and collecting results as plain Python values."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendframe.schema import FEED_SPECS, RECORD_SPECS

SPECS = {**RECORD_SPECS, **FEED_SPECS}
TODAY = date(2021, 4, 12)
LOAN_DEFAULTS = ["loan_date", "due_date", "return_date", "amount_due"]


def day(offset: int) -> date:
    return TODAY + timedelta(days=offset)


def member(member_id: int, **values) -> dict:
    address = {"street_no": member_id, "street": "Mill Lane", "city": "Northby"}
    return {
        "member_id": member_id,
        "first_name": "Ada",
        "last_name": "Moss",
        **address,
        **values,
    }


def book(isbn: int, **values) -> dict:
    defaults = {"edition_year": 2000, "publisher": "Tern Press", "shelf_mark": "AB 1"}
    return {
        "isbn": isbn,
        "title": f"Book {isbn}",
        "genre": "Saga",
        **defaults,
        **values,
    }


def author(
    author_id: int, first: str | None = "Ivo", last: str | None = "Reed"
) -> dict:
    return {
        "author_id": author_id,
        "author_first_name": first,
        "author_last_name": last,
    }


def copy(isbn: int | None, copy_no: int | None) -> dict:
    return {"isbn": isbn, "copy_no": copy_no}


def book_author(author_id: int | None, isbn: int | None) -> dict:
    return {"author_id": author_id, "isbn": isbn}


def loan(loan_id: int, isbn=1, copy_no=1, member_id=1, **values) -> dict:
    defaults = {"loan_date": day(-10), "due_date": day(4), "amount_due": Decimal(0)}
    return {
        "loan_id": loan_id,
        **copy(isbn, copy_no),
        "member_id": member_id,
        **defaults,
        **values,
    }


def hold(hold_id: int, isbn=1, copy_no=1, member_id=1, **values) -> dict:
    defaults = {"hold_date": day(-1), "status": "active"}
    return {
        "hold_id": hold_id,
        **copy(isbn, copy_no),
        "member_id": member_id,
        **defaults,
        **values,
    }


def request(
    request_id: int, kind: str, copy_no=1, member_id=1, on: int = 0, **values
) -> dict:
    """Build a request for book 1, sent ``on`` days from today, marking unset defaults as omitted."""
    return {
        "request_id": request_id,
        "sent_at": datetime.combine(day(on), time(12)),
        "kind": kind,
        **copy(1, copy_no),
        "member_id": member_id,
        "omitted": [name for name in (*LOAN_DEFAULTS, "status") if name not in values],
        **values,
    }


def literal_rows(inserts: Iterable[tuple[str, dict]]) -> list[dict]:
    """Build a single-row insert statement for each (table name, literals by column) pair."""
    return [
        {
            "row_id": index,
            "statement_id": index,
            "target_table": table,
            "column_names": list(literals),
            "literals": list(literals.values()),
        }
        for index, (table, literals) in enumerate(inserts)
    ]


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SPECS[table].schema)), path
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all eleven tables to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    for name in SPECS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SPECS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count rows for order-independent comparison, rounding floats to 9 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in collected_rows)


def table_multiset(table: str, rows: Iterable[dict]) -> Counter:
    return multiset([row.get(name) for name in SPECS[table].columns] for row in rows)


def index_by(df: DataFrame, key: str, value: str) -> dict:
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)
