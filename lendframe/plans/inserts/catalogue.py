"""Catalogue inserts and upserts."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import any_null, any_of, first_matching_label
from lendframe.operators.constraints import get_orphan_flag_columns, with_orphan_flags
from lendframe.operators.joins import summarize, union_all
from lendframe.operators.quota import Limit, with_limit_reached_flags
from lendframe.plans.inserts.parsing import inserts_into
from lendframe.plans.outcome import IS_ACCEPTED, IS_REJECTED, Outcome
from lendframe.schema import BOOK_AUTHORS, BOOKS, COPIES, LITERAL_ROWS
from lendframe.session import map_concurrently
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.sources.writes import Append
from lendframe.spec import TableProvider, TableSpec


def catalogue_accession(tables: TableProvider) -> Outcome:
    """Insert new books, then their copies and author links, validating each row individually.

    A rejected row does not reserve its primary key and cannot satisfy a foreign key.
    """
    literal_rows = tables["literal_rows"]
    books = _validate_rows(literal_rows, BOOKS, tables["books"], {})
    all_books = Append(tables["books"], books.filter(IS_ACCEPTED))
    parents = {"books": all_books.rows, "authors": tables["authors"]}
    copies, book_authors = map_concurrently(
        literal_rows.sparkSession,
        lambda spec: _validate_rows(literal_rows, spec, tables[spec.name], parents),
        [COPIES, BOOK_AUTHORS],
    )
    results = union_all([books, copies, book_authors]).selectExpr(
        *LITERAL_ROWS.columns, "reject_reason"
    )
    return Outcome(
        results.select("row_id", "target_table", "reject_reason"),
        {
            "books": all_books,
            "copies": Append(tables["copies"], copies.filter(IS_ACCEPTED)),
            "book_authors": Append(
                tables["book_authors"], book_authors.filter(IS_ACCEPTED)
            ),
            "rejected_accessions": results.filter(IS_REJECTED),
        },
    )


def book_upsert(tables: TableProvider) -> Outcome:
    """Upsert full book records by isbn. The latest valid record replaces the entire row."""
    records = inserts_into(BOOKS, tables["literal_rows"]).withColumn(
        "reject_reason", first_matching_label(_get_row_reject_conditions(BOOKS))
    )
    details_expr = (
        f"struct({', '.join(name for name in BOOKS.columns if name != 'isbn')})"
    )
    incoming = summarize(
        records.filter(IS_ACCEPTED), ["isbn"], new=f"max_by({details_expr}, row_id)"
    )
    existing = tables["books"].selectExpr("isbn", f"{details_expr} AS old").distinct()
    outcome = first_matching_label(
        {"inserted": "old IS NULL", "updated": "new <> old"}, "unchanged"
    )
    merged = existing.join(incoming, "isbn", "full").selectExpr(
        "*", "coalesce(new, old) AS book"
    )
    report = materialize(merged.select("isbn", "book.*", outcome.alias("outcome")))
    rejected = records.filter(IS_REJECTED).selectExpr(
        *LITERAL_ROWS.columns, "reject_reason"
    )
    return Outcome(
        report, {"books": report.drop("outcome"), "unusable_books": rejected}
    )


def _get_row_reject_conditions(spec: TableSpec) -> dict[str, str]:
    return {
        "unreadable": "parse_fault IS NOT NULL",
        "not_null": any_null(spec.not_null_columns),
    }


def _validate_rows(
    literal_rows: DataFrame,
    spec: TableSpec,
    existing: DataFrame,
    parents: TableProvider,
) -> DataFrame:
    """Return one table's incoming rows with a ``reject_reason``.

    For each primary key not already in use, only the first valid row is accepted.
    """
    df = materialize(with_orphan_flags(inserts_into(spec, literal_rows), spec, parents))
    row_conditions = _get_row_reject_conditions(spec)
    is_orphan = any_of(get_orphan_flag_columns(spec))
    is_valid = f"NOT {any_of([*row_conditions.values(), is_orphan])}"
    flagged = with_limit_reached_flags(
        df, existing, [Limit("key_taken", spec.primary_key)], "row_id", is_valid
    )
    reason = first_matching_label(
        {**row_conditions, "duplicate_key": "key_taken", "foreign_key": is_orphan}
    )
    return materialize(flagged.withColumn("reject_reason", reason))


def run_catalogue_accession(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new books, copies and author links, enforcing NOT NULL and key constraints."""
    tables = open_store(spark, data_dir)
    return catalogue_accession(tables).publish(tables, output_dir)


def run_book_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming book records by isbn, keeping the latest record for each."""
    tables = open_store(spark, data_dir)
    return book_upsert(tables).publish(tables, output_dir)
