"""Graph analyses of the records: key change chains, co-author groups and book transitions."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.operators.graphs import connected_components, resolve_chains
from lendframe.operators.joins import (
    lookup_join,
    summarize,
    union_all,
    with_group_aggregates,
)
from lendframe.operators.ordered import with_running_aggregates
from lendframe.operators.pagerank import pagerank
from lendframe.plans.shared import get_editions
from lendframe.schema import AUTHORS, BOOKS, MEMBERS
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider


def rekey_chain_resolution(key_changes: DataFrame) -> DataFrame:
    """Resolve each changed key transitively to its final value, using only each key's first change."""
    rekeys = union_all(
        key_changes.filter(
            f"kind = 'rekey' AND target_table = '{spec.name}'"
        ).selectExpr(
            "target_table", "change_id", f"{key} AS source", f"new_{key} AS target"
        )
        for spec in (MEMBERS, AUTHORS, BOOKS)
        for key in spec.primary_key
    ).dropna()
    edges = summarize(
        rekeys, ["target_table", "source"], target="min_by(target, change_id)"
    )
    return resolve_chains(edges, ["target_table"]).selectExpr(
        "target_table",
        "source AS old_key",
        "target AS final_key",
        "int(hops) AS hops",
        "target IS NULL AS circular",
    )


def coauthor_groups(tables: TableProvider) -> DataFrame:
    """Assign each author to a connected component of co-authors, labeled by its lowest author ID.

    Each of a book's authors is linked only to the one with the lowest ID, so even an anthology
    adds no more edges than it has authors.
    """
    authors = tables["authors"].select("author_id")
    book_authors = lookup_join(
        tables["book_authors"], authors, ["author_id"], "left_semi"
    )
    edges = with_group_aggregates(
        book_authors, ["isbn"], b="min(author_id)"
    ).selectExpr("author_id AS a", "b")
    components = connected_components(edges).withColumnRenamed("node", "author_id")
    groups = with_group_aggregates(
        components, ["component"], first_id="min(author_id)", size="count(*)"
    )
    return authors.join(groups, "author_id", "left").selectExpr(
        "author_id",
        "coalesce(first_id, author_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def build_book_transition_edges(tables: TableProvider) -> DataFrame:
    """Build book-to-book edges, weighted by how often a member's next loan was the target book."""
    dated_loans = tables["loans"].filter(
        "member_id IS NOT NULL AND loan_date IS NOT NULL"
    )
    loans = lookup_join(dated_loans, get_editions(tables), ["isbn"], "left_semi")
    previous_loan_agg = {"previous": ("max", "struct(loan_date, loan_id, isbn)")}
    transitions = with_running_aggregates(
        loans, ["member_id"], ["loan_date", "loan_id"], before=previous_loan_agg
    ).selectExpr("previous.isbn AS source", "isbn AS target")
    return summarize(
        transitions.filter("source <> target"), ["source", "target"], weight="count(*)"
    )


def compute_read_next_rank(tables: TableProvider) -> DataFrame:
    """Compute each book's PageRank over the book transition graph. The scores sum to 1."""
    nodes = get_editions(tables).withColumnRenamed("isbn", "node")
    return pagerank(nodes, build_book_transition_edges(tables)).withColumnRenamed(
        "node", "isbn"
    )


def run_rekey_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of key changes to each key's final value and flag cycles."""
    return rekey_chain_resolution(open_store(spark, data_dir)["key_changes"])


def run_coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the authors who are connected through any chain of shared books."""
    return coauthor_groups(open_store(spark, data_dir))


def run_read_next_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank books by PageRank over members' consecutive loans."""
    return compute_read_next_rank(open_store(spark, data_dir))
