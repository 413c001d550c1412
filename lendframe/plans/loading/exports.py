"""Loan exports: a denormalized detail table and an archive partitioned by year."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.joins import with_shuffle_hash_hint, natural_join, summarize
from lendframe.operators.layout import is_bucketed_by
from lendframe.plans.shared import get_editions, get_owned_copies
from lendframe.schema import COPY_KEY, IS_OPEN
from lendframe.sources.buckets import open_records, query_per_key
from lendframe.sources.files import write_parquet
from lendframe.sources.store import Store, open_store, resolve_output_store
from lendframe.spec import TableProvider


def loan_details(tables: TableProvider) -> DataFrame:
    """Return each loan whose copy, book and member exist, enriched with book and member details.

    Copies are joined to books first, so loans are shuffled at most twice. The book's long text
    columns are joined last, unless loans are already bucketed by copy. That is a sort-merge join,
    which keeps each book's loans adjacent so the repeated text compresses well in the output files.
    """
    book_columns = ["title", "genre", "edition_year", "publisher"]
    member_columns = ["first_name", "last_name", "city"]
    books = with_shuffle_hash_hint(get_editions(tables, *book_columns))
    copies = natural_join(get_owned_copies(tables), books).hint("merge")
    members = with_shuffle_hash_hint(
        tables["members"].select("member_id", *member_columns)
    )

    def enrich_loans(loans: DataFrame) -> DataFrame:
        dimensions = (
            (copies, members) if is_bucketed_by(loans, COPY_KEY) else (members, copies)
        )
        return natural_join(loans, *dimensions).select(
            *loans.columns, *book_columns, *member_columns
        )

    return query_per_key(tables, "loans", COPY_KEY, enrich_loans)


def compute_archive_totals(archive: DataFrame) -> DataFrame:
    """Compute control totals per ``loan_year`` to reconcile an archive with its source."""
    return summarize(
        archive,
        ["loan_year"],
        loan_count="count(*)",
        open_count=f"count_if({IS_OPEN})",
        amount_total="coalesce(sum(amount_due), 0)",
        first_loan_id="min(loan_id)",
        last_loan_id="max(loan_id)",
    )


def _export_parquet(
    store: Store, name: str, df: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a plain Parquet folder that any tool can read, and read it back."""
    folder = store.export(name, partial(write_parquet, df, partition_by=partition_by))
    return store.spark.read.schema(df.schema).parquet(folder)


def run_loan_detail_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a denormalized table of loans with book and borrower details."""
    tables = open_records(spark, data_dir)
    return _export_parquet(
        resolve_output_store(tables, output_dir), "loan_details", loan_details(tables)
    )


def run_loan_archive_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the loans partitioned by year and return control totals for the written data."""
    tables = open_store(spark, data_dir)
    loans_with_year = tables["loans"].selectExpr("*", "year(loan_date) AS loan_year")
    store = resolve_output_store(tables, output_dir)
    return compute_archive_totals(
        _export_parquet(store, "loan_archive", loans_with_year, "loan_year")
    )
