"""An incrementally maintained summary table of loan counts per genre and month."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.joins import summarize
from lendframe.plans.shared import with_genre
from lendframe.sources.store import Store, open_store, resolve_output_store
from lendframe.spec import TableProvider

SUMMARY_TABLE = "genre_month_counts"
WATERMARK_KEY = "counted_through_loan_id"


def update_summary_through(store: Store, tables: TableProvider, loan_id: int) -> Store:
    """Merge unprocessed loans up to and including ``loan_id`` into the summary.

    The watermark is published together with the counts, so the update is idempotent. Loans are
    selected by ID rather than date, so late-arriving loans are still counted in the correct month.
    """
    if WATERMARK_KEY in store.marks and loan_id <= store.marks[WATERMARK_KEY]:
        return store
    batch = _get_unprocessed_loans(store, tables).filter(f"loan_id <= {loan_id}")
    return store.publish(
        {SUMMARY_TABLE: _merge_into_summary(store, tables, batch)},
        marks={WATERMARK_KEY: loan_id},
    )


def _get_unprocessed_loans(store: Store, tables: TableProvider) -> DataFrame:
    if WATERMARK_KEY not in store.marks:
        return tables["loans"]
    return tables["loans"].filter(f"loan_id > {store.marks[WATERMARK_KEY]}")


def _merge_into_summary(
    store: Store, tables: TableProvider, loans: DataFrame
) -> DataFrame:
    dated_loans = loans.filter("loan_date IS NOT NULL")
    per_book = summarize(
        dated_loans.selectExpr("*", "trunc(loan_date, 'month') AS loan_month"),
        ["isbn", "loan_month"],
        loan_count="count(*)",
        last_loan_id="max(loan_id)",
    )
    partial_counts = with_genre(per_book, tables).drop("isbn")
    if SUMMARY_TABLE in store:
        partial_counts = partial_counts.unionByName(store[SUMMARY_TABLE])
    return summarize(
        partial_counts,
        ["genre", "loan_month"],
        loan_count="sum(loan_count)",
        last_loan_id="max(last_loan_id)",
    )


def run_incremental_genre_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Incrementally update the stored loan counts per genre and month.

    The backlog is processed in ``increments`` batches, each of which acts as a restart checkpoint.
    """
    tables = open_store(spark, data_dir)
    store = resolve_output_store(tables, output_dir)
    backlog = _get_unprocessed_loans(store, tables)
    min_id, max_id = backlog.selectExpr("min(loan_id)", "max(loan_id)").first()
    if min_id is None:
        return _merge_into_summary(store, tables, backlog)
    for step in range(1, increments + 1):
        store = update_summary_through(
            store, tables, min_id + (max_id - min_id) * step // increments
        )
    return store[SUMMARY_TABLE]
