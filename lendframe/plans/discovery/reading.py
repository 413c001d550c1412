"""Reading patterns: co-borrowed books, frequent genre sets, similar readers and communities."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.communities import find_communities
from lendframe.operators.joins import (
    with_shuffle_hash_hint,
    lookup_join,
    summarize,
    union_all,
)
from lendframe.operators.similarity import find_frequent_pairs, find_similar_sets
from lendframe.plans.shared import get_editions, filter_known_members, with_genre
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider


def borrowed_together(tables: TableProvider, min_members: int = 3) -> DataFrame:
    """Return book pairs that at least ``min_members`` members borrowed together on a single day.

    Each pair includes those members' share of each book's borrowers.
    """
    loans = tables["loans"].select("member_id", "loan_date", "isbn").dropna()
    return find_frequent_pairs(
        loans.toDF("owner", "occasion", "item"), min_members
    ).selectExpr(
        "item_a AS isbn_a",
        "item_b AS isbn_b",
        "owners AS member_count",
        "owners / owners_a AS share_of_a",
        "owners / owners_b AS share_of_b",
    )


def find_similar_readers(
    tables: TableProvider, threshold: Fraction = Fraction(1, 2), min_books: int = 5
) -> DataFrame:
    """Return member pairs whose book sets have a Jaccard similarity of at least ``threshold``."""
    member_books = tables["loans"].selectExpr("member_id AS owner", "isbn AS item")
    return find_similar_sets(member_books, threshold, min_books).selectExpr(
        "owner_a AS member_a",
        "owner_b AS member_b",
        "shared AS shared_books",
        "similarity",
    )


def frequent_genre_sets(
    tables: TableProvider, min_support: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Mine frequent genre itemsets with FP-Growth, using one basket per member and year."""
    loans = tables["loans"].filter("member_id IS NOT NULL AND loan_date IS NOT NULL")
    genre_loans = with_genre(loans, tables).filter("genre IS NOT NULL")
    yearly_genres = genre_loans.selectExpr(
        "member_id", "year(loan_date) AS loan_year", "genre"
    )
    grouped = summarize(
        yearly_genres, ["member_id", "loan_year"], items="collect_set(genre)"
    )
    baskets = materialize(grouped.select("items"))
    total_baskets = max(baskets.count(), 1)
    # Subtract 0.5 from the minimum count so floating-point error cannot shift the cutoff.
    support = (ceil(min_support * total_baskets) - 0.5) / total_baskets
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    fp_growth = FPGrowth(minSupport=support, numPartitions=num_partitions)
    return fp_growth.fit(baskets).freqItemsets.selectExpr(
        "sort_array(items) AS genres",
        "size(items) AS set_size",
        "freq AS basket_count",
        f"freq / {total_baskets} AS support",
    )


def detect_reading_communities(tables: TableProvider) -> DataFrame:
    """Assign each borrower and borrowed book to a community in the bipartite loan graph.

    The grouping depends only on loans. ``affinity`` is the share of the member's or book's loans
    within the community. ``community_id`` is the isbn of the community's most borrowed book, and
    ``main_genre`` is its most borrowed genre.
    """
    books = with_shuffle_hash_hint(get_editions(tables, "genre"))
    loan_counts = summarize(tables["loans"], ["member_id", "isbn"], weight="count(*)")
    member_edges = filter_known_members(
        loan_counts, {"members": with_shuffle_hash_hint(tables["members"])}
    )
    edges = lookup_join(member_edges, books, ["isbn"], "left_semi")
    communities = find_communities(edges, "member_id", "isbn")

    genre_totals = summarize(
        communities.right.join(books, "isbn"),
        ["community", "genre"],
        loans="sum(weight)",
        top_book="max(struct(weight, isbn))",
    )
    profiles = summarize(
        genre_totals,
        ["community"],
        community_id="max(top_book).isbn",
        main_genre="max(struct(loans, genre)).genre",
    )
    nodes = union_all(
        [
            communities.left.selectExpr(
                "*", "'member' AS node_type", "member_id AS node_id"
            ),
            communities.right.selectExpr("*", "'book' AS node_type", "isbn AS node_id"),
        ]
    )
    return lookup_join(
        nodes, with_shuffle_hash_hint(materialize(profiles)), ["community"]
    ).selectExpr(
        "node_type",
        "node_id",
        "community_id",
        "main_genre",
        "weight AS loan_count",
        "inside / weight AS affinity",
    )


def run_borrowed_together(
    spark: SparkSession, data_dir: str, min_members: int = 3
) -> DataFrame:
    """Find pairs of books that several members borrowed on the same day."""
    return borrowed_together(open_store(spark, data_dir), min_members)


def run_approx_similar_readers(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = Fraction(1, 2),
    min_books: int = 5,
) -> DataFrame:
    """Find pairs of members who have borrowed largely the same books."""
    return find_similar_readers(open_store(spark, data_dir), threshold, min_books)


def run_frequent_genre_sets(
    spark: SparkSession, data_dir: str, min_support: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Find the combinations of genres, of any size, that many members read within one year."""
    return frequent_genre_sets(open_store(spark, data_dir), min_support)


def run_reading_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover communities of members and the books they share, to guide reading groups."""
    return detect_reading_communities(open_store(spark, data_dir))
