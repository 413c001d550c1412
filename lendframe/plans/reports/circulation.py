"""Circulation statistics by day, genre, city, title and author."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lendframe.operators.intervals import fill_missing_days
from lendframe.operators.joins import with_shuffle_hash_hint, lookup_join, summarize
from lendframe.operators.lots import (
    PARTITION_COLUMN,
    repartition_by_key,
    repartition_evenly,
)
from lendframe.operators.ordered import as_of_join, top_n_per_group
from lendframe.operators.quantiles import summarize_histogram
from lendframe.plans.shared import count_by_genre, get_editions
from lendframe.policy import DEFAULT_POLICY, Policy
from lendframe.schema import COPY_KEY
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider


def daily_loans_out(
    tables: TableProvider, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count new, returned, open and overdue loans for every day up to today.

    Each loan emits deltas only on the dates its state changes. Cumulative sums of those deltas
    give the open and overdue counts for every day.
    """
    loans = tables["loans"].filter(
        f"loan_date <= DATE '{policy.today}' AND (return_date IS NULL OR return_date > loan_date)"
    )
    loan_counts = summarize(
        loans, ["loan_date", "due_date", "return_date"], loans="count(*)"
    )
    intervals = loan_counts.selectExpr(
        "*", "greatest(date_add(due_date, 1), loan_date) AS overdue_from"
    )
    is_late = (
        "due_date IS NOT NULL AND (return_date IS NULL OR return_date > overdue_from)"
    )
    deltas = intervals.selectExpr(
        "*", f"IF({is_late}, loans, 0) AS late_loans"
    ).selectExpr(
        """stack(3,
            loan_date,    loans, 0L,    0L,
            overdue_from, 0L,    0L,    late_loans,
            return_date,  0L,    loans, -late_loans) AS (calendar_date, lent, returned, overdue)"""
    )
    sum_exprs = {name: f"sum({name})" for name in ("lent", "returned", "overdue")}
    daily_deltas = summarize(deltas, ["calendar_date"], **sum_exprs)
    series = fill_missing_days(daily_deltas, "calendar_date", policy.today).fillna(0)
    return series.selectExpr(
        "calendar_date",
        "lent",
        "returned",
        "sum(lent - returned) OVER (ORDER BY calendar_date) AS loans_out",
        "sum(overdue) OVER (ORDER BY calendar_date) AS overdue",
    )


def circulation_rollup(tables: TableProvider) -> DataFrame:
    """Aggregate loans over every grouping set of genre, city and year.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for genre, 2 for city and 1 for
    year. Genre and year are rolled up per member first. A member has one city, so each resulting
    row represents one borrower and no distinct count is needed. These rows outnumber the loans,
    so each task gets a bounded share of the members and aggregates their rows locally.
    """
    genres = with_shuffle_hash_hint(get_editions(tables, "genre"))
    facts = lookup_join(tables["loans"], genres, ["isbn"]).selectExpr(
        "loan_id",
        "member_id",
        "genre",
        "year(loan_date) AS loan_year",
        "1 AS loan_count",
        "IF(return_date > due_date, 1, 0) AS late_count",
        "coalesce(amount_due, 0) AS amount_total",
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("loan_count", "late_count", "amount_total")
    ]
    partial_sums = (
        repartition_evenly(facts)
        .groupBy(PARTITION_COLUMN, "member_id", "genre", "loan_year")
        .agg(*sum_exprs)
    )
    repartitioned = repartition_by_key(
        partial_sums.drop(PARTITION_COLUMN), ["member_id"]
    )
    # Unlike grouping sets, explode preserves the partitioning by member, which avoids a shuffle.
    exploded = repartitioned.selectExpr("*", "explode(array(0, 1, 4, 5)) AS level")
    per_member = exploded.groupBy(
        "member_id",
        "level",
        expr("IF(level & 4 = 0, genre, NULL) AS genre"),
        expr("IF(level & 1 = 0, loan_year, NULL) AS loan_year"),
    ).agg(*sum_exprs)

    cities = with_shuffle_hash_hint(tables["members"].select("member_id", "city"))
    with_city = per_member.join(cities, "member_id", "left")
    group_cols = ["level", "genre", "loan_year"]
    totals = with_city.groupingSets(
        [[*group_cols, "city"], group_cols], *group_cols, "city"
    ).agg(
        expr("2 * grouping(city) AS city_level"),
        expr("count(member_id) AS borrowers"),
        *sum_exprs,
    )
    return totals.selectExpr(
        "level + city_level AS rollup_level",
        "genre",
        "city",
        "loan_year",
        "loan_count",
        "borrowers",
        "late_count",
        "CAST(amount_total AS DECIMAL(28, 2)) AS amount_total",
    )


def top_titles_per_genre(tables: TableProvider, places: int = 10) -> DataFrame:
    """Rank the most borrowed editions per genre and year, with their share of the group's loans."""
    dated_loans = tables["loans"].filter("loan_date IS NOT NULL")
    loan_years = dated_loans.selectExpr("isbn", "year(loan_date) AS loan_year")
    books = get_editions(tables, "genre", "title").filter("genre IS NOT NULL")
    counts = summarize(loan_years, ["isbn", "loan_year"], loan_count="count(*)").join(
        books, "isbn"
    )
    group_cols = ["genre", "loan_year"]
    top_titles = top_n_per_group(
        counts, group_cols, ["loan_count DESC", "isbn"], places
    )
    return top_titles.join(
        summarize(counts, group_cols, all_loans="sum(loan_count)"), group_cols
    ).selectExpr(
        *group_cols,
        "place",
        "isbn",
        "title",
        "loan_count",
        "loan_count / all_loans AS share",
    )


def author_circulation(tables: TableProvider) -> DataFrame:
    """Count books, loans and borrowers per author; ``shared_loans`` is split among co-authors."""
    authors = tables["authors"].select("author_id")
    distinct_links = tables["book_authors"].filter("isbn IS NOT NULL").distinct()
    book_authors = lookup_join(distinct_links, authors, ["author_id"], "left_semi")
    book_readers = materialize(
        summarize(tables["loans"], ["isbn", "member_id"], loans="count(*)")
    )
    per_book = summarize(
        book_readers, ["isbn"], loans="sum(loans)", readers="count(member_id)"
    ).join(summarize(book_authors, ["isbn"], co_authors="count(*)"), "isbn")
    per_author = materialize(
        summarize(
            lookup_join(book_authors, per_book, ["isbn"]),
            ["author_id"],
            book_count="count(*)",
            loan_count="sum(loans)",
            shared_loans="sum(loans / co_authors)",
            top_isbn="max_by(isbn, readers)",
            top_readers="max(readers)",
        )
    )
    other_counts = _count_readers_beyond_top_book(
        lookup_join(book_authors, per_author, ["author_id"]), book_readers
    )
    report = (
        authors.join(per_author, "author_id", "left")
        .join(other_counts, "author_id", "left")
        .fillna(0)
    )
    borrowers_expr = "top_readers + other_readers AS borrowers"
    return report.selectExpr(
        "author_id", "book_count", "loan_count", borrowers_expr, "shared_loans"
    )


def _count_readers_beyond_top_book(
    book_authors: DataFrame, book_readers: DataFrame
) -> DataFrame:
    """Count each author's distinct readers who did not borrow that author's most read book.

    The top book's readers are counted separately, which avoids join fan-out between a
    bestseller's readers and its authors.
    """
    other_books = book_authors.filter("isbn <> top_isbn").select(
        "isbn", "author_id", "top_isbn"
    )
    other_book_readers = lookup_join(
        book_readers.filter("member_id IS NOT NULL"), other_books, ["isbn"], "inner"
    )
    candidates = other_book_readers.selectExpr(
        "author_id", "top_isbn AS isbn", "member_id"
    ).distinct()
    other_readers = candidates.join(book_readers, ["isbn", "member_id"], "left_anti")
    return summarize(other_readers, ["author_id"], other_readers="count(*)")


def hold_wait_times(tables: TableProvider) -> DataFrame:
    """Summarize per genre the days from a fulfilled hold to the member's next loan of that copy."""
    join_keys = [*COPY_KEY, "member_id"]
    fulfilled_holds = (
        tables["holds"].filter("status = 'fulfilled'").select(*join_keys, "hold_date")
    )
    loans = tables["loans"].select(*join_keys, "loan_date")
    with_next_loan = as_of_join(
        fulfilled_holds,
        loans,
        join_keys,
        "hold_date",
        "loan_date",
        "loan",
        forward=True,
    )
    wait_times = with_next_loan.selectExpr(
        "isbn", "datediff(loan.loan_date, hold_date) AS days"
    )
    percentiles = {"median_days": 50, "p90_days": 90}
    return summarize_histogram(
        count_by_genre(wait_times, tables, "days"), ["genre"], "days", percentiles
    ).toDF("genre", "hold_count", "matched_count", "mean_days", *percentiles)


def run_daily_loans_out(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a gap-filled daily time series of new, returned, open and overdue loans."""
    return daily_loans_out(open_store(spark, data_dir), policy)


def run_circulation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total loans, borrowers, late returns and amounts by genre, city and year, with subtotals."""
    return circulation_rollup(open_store(spark, data_dir))


def run_top_titles_per_genre(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the most borrowed editions of each genre and year."""
    return top_titles_per_genre(open_store(spark, data_dir), places)


def run_author_circulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute loans to authors, both in full and split among co-authors."""
    return author_circulation(open_store(spark, data_dir))


def run_hold_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per genre how long members wait for a copy they reserved."""
    return hold_wait_times(open_store(spark, data_dir))
