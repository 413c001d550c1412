"""Views of the record tables shared by multiple jobs."""

from pyspark.sql import DataFrame

from lendframe.operators.joins import lookup_join, summarize
from lendframe.policy import Policy
from lendframe.schema import IS_OPEN
from lendframe.spec import TableProvider


def get_editions(tables: TableProvider, *columns: str) -> DataFrame:
    """Return one row per isbn with the given columns. Stored books may have exact duplicates."""
    return tables["books"].selectExpr("isbn", *columns).distinct()


def with_genre(df: DataFrame, tables: TableProvider) -> DataFrame:
    """Add the genre of each row's book, dropping rows whose isbn is null or unknown."""
    return lookup_join(df, get_editions(tables, "genre"), ["isbn"], "inner")


def count_by_genre(df: DataFrame, tables: TableProvider, *columns: str) -> DataFrame:
    """Compute ``row_count`` by genre and the given columns, excluding rows of unknown books.

    Pre-aggregating per book keeps popular books from skewing the join.
    """
    per_book = summarize(df, ["isbn", *columns], row_count="count(*)")
    return summarize(
        with_genre(per_book, tables), ["genre", *columns], row_count="sum(row_count)"
    )


def filter_known_members(df: DataFrame, tables: TableProvider) -> DataFrame:
    """Keep the rows whose ``member_id`` exists in the members table."""
    return lookup_join(
        df, tables["members"].select("member_id"), ["member_id"], "left_semi"
    )


def get_owned_copies(tables: TableProvider) -> DataFrame:
    """Return the distinct copies whose key columns are all non-null."""
    return (
        tables["copies"].filter("isbn IS NOT NULL AND copy_no IS NOT NULL").distinct()
    )


def open_loans(tables: TableProvider) -> DataFrame:
    """Return the loans that have no return date."""
    return tables["loans"].filter(IS_OPEN)


def days_out(loans: DataFrame, policy: Policy) -> DataFrame:
    """Return loans that were checked out for at least one day through today, with that interval.

    The interval is half-open: it includes the loan date and excludes the return date.
    """
    end_day = f"least(return_date, date_add(DATE '{policy.today}', 1))"
    intervals = loans.selectExpr("*", "loan_date AS first_day", f"{end_day} AS end_day")
    return intervals.filter("first_day < end_day")
