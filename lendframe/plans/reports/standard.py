"""The library's four standard reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from lendframe.functions.text import (
    CODE_POINT_ORDER,
    full_name,
    full_name_or_empty,
    ordered_string_agg,
    collated_sort_order,
)
from lendframe.operators.joins import natural_join, summarize
from lendframe.plans.shared import get_editions
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider

REPORTING_START = date(2021, 1, 1)


def loans_by_genre(tables: TableProvider, since: date = REPORTING_START) -> DataFrame:
    """Count loans made on or after ``since`` per genre. A null genre is listed with count 0."""
    recent_loans = tables["loans"].filter(f"loan_date >= DATE '{since}'")
    per_book = summarize(recent_loans, ["isbn"], loans="count(*)").join(
        get_editions(tables, "genre"), "isbn"
    )
    per_genre = summarize(
        per_book, ["genre"], loan_count="sum(IF(genre IS NULL, 0, loans))"
    )
    return per_genre.orderBy(desc("loan_count"), "genre")


def repeat_holders(tables: TableProvider, more_than: int = 1) -> DataFrame:
    """Return members with more than the given number of holds, of any status."""
    hold_counts = summarize(tables["holds"], ["member_id"], hold_count="count(*)")
    members = tables["members"].select("member_id", "first_name", "last_name")
    holders = members.join(hold_counts.filter(f"hold_count > {more_than}"), "member_id")
    return holders.orderBy("hold_count", "member_id")


def build_author_lists(tables: TableProvider) -> DataFrame:
    """Concatenate the names of each isbn's known authors, sorted by first name, then last name.

    Aggregating to one row per book avoids fan-out when the result is joined to loans.
    """
    book_authors = natural_join(tables["book_authors"].distinct(), tables["authors"])
    author_names = book_authors.withColumn(
        "name", full_name("author_first_name", "author_last_name")
    )
    author_list = ordered_string_agg(
        "name", "; ", ["author_first_name", "author_last_name"]
    )
    return author_names.groupBy("isbn").agg(author_list.alias("authors"))


def late_returns(tables: TableProvider) -> DataFrame:
    """List loans returned after their due date, with the stored amount. Excludes open loans."""
    late_loans = tables["loans"].filter("return_date > due_date")
    books = get_editions(tables, "title").join(build_author_lists(tables), "isbn")
    borrowers = tables["members"].select(
        "member_id", full_name_or_empty("first_name", "last_name").alias("member")
    )
    report = natural_join(late_loans, borrowers, books).selectExpr(
        "loan_id",
        "title",
        "authors",
        "member",
        "datediff(return_date, due_date) AS days_late",
        "amount_due",
    )
    return report.orderBy(desc("days_late"), "loan_id")


def catalogue(tables: TableProvider, collation: str = CODE_POINT_ORDER) -> DataFrame:
    """List editions that have an author and a copy. Copy counts include copies on loan."""
    copy_counts = summarize(
        tables["copies"], ["isbn"], copy_count="count(DISTINCT copy_no)"
    )
    books = get_editions(tables, "title", "genre", "edition_year")
    report = books.join(build_author_lists(tables), "isbn").join(copy_counts, "isbn")
    columns = ["isbn", "title", "authors", "genre", "edition_year", "copy_count"]
    return report.select(*columns).orderBy(
        collated_sort_order("title", collation), "isbn"
    )


def run_loans_by_genre(
    spark: SparkSession, data_dir: str, since: date = REPORTING_START
) -> DataFrame:
    """Count the loans made since a date per genre, sorted by descending count."""
    return loans_by_genre(open_store(spark, data_dir), since)


def run_repeat_holders(
    spark: SparkSession, data_dir: str, more_than: int = 1
) -> DataFrame:
    """List the members who placed multiple holds, sorted by ascending hold count."""
    return repeat_holders(open_store(spark, data_dir), more_than)


def run_late_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late returns with title, authors, borrower and amount owed, longest delay first."""
    return late_returns(open_store(spark, data_dir))


def run_catalogue(
    spark: SparkSession, data_dir: str, collation: str = CODE_POINT_ORDER
) -> DataFrame:
    """List the editions the library owns, with their authors and copy counts, sorted by title."""
    return catalogue(open_store(spark, data_dir), collation)
