"""Detect duplicate labels, editions and members recorded under different spellings or keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from lendframe.functions.conditions import all_present
from lendframe.functions.text import fold, one_edit_patterns
from lendframe.operators.graphs import connected_components
from lendframe.operators.joins import (
    lookup_join,
    summarize,
    union_all,
    with_group_aggregates,
    with_match_count,
)
from lendframe.plans.shared import get_editions, open_loans
from lendframe.sources.scratch import materialize
from lendframe.sources.store import open_store
from lendframe.spec import TableProvider

# Two members are duplicate candidates only if these columns match exactly after normalization.
_MEMBER_BLOCKING_KEY = ["street_no", "first_name", "street", "city"]


def find_spelling_variants(
    df: DataFrame, column: str, plurals: bool = False
) -> DataFrame:
    """Return each distinct ``spelling`` in a column with its ``preferred`` form.

    The preferred form is the most common spelling with the same normalized value. With
    ``plurals``, a trailing "s" is also ignored.
    """
    spellings = df.selectExpr(f"{column} AS spelling").filter("spelling IS NOT NULL")
    match_key = (
        regexp_replace(fold("spelling"), r"s\z", "") if plurals else fold("spelling")
    )
    counts = summarize(spellings, ["spelling"], row_count="count(*)")
    keyed = counts.withColumn("match_key", match_key)
    most_common_expr = "min(struct(-row_count AS rarity, spelling)).spelling"
    return with_group_aggregates(keyed, ["match_key"], preferred=most_common_expr)


def label_variants(tables: TableProvider) -> DataFrame:
    """Return genre, publisher and city spelling variants, which would split report groups."""
    sources_by_column = {
        "genre": get_editions(tables, "genre"),
        "publisher": get_editions(tables, "publisher"),
        "city": tables["members"],
    }
    return union_all(
        find_spelling_variants(df, column, plurals=column == "genre").selectExpr(
            f"'{column}' AS column_name", "*"
        )
        for column, df in sources_by_column.items()
    )


def edition_groups(tables: TableProvider) -> DataFrame:
    """Map each edition to its work: the editions with the same normalized title and author set.

    A book with no title or no authors forms its own work. Author sets are compared by a digest
    of their size, min and max ids and a 128-bit hash, which avoids collecting the sets.
    """
    author_digests = summarize(
        tables["book_authors"].filter("author_id IS NOT NULL").distinct(),
        ["isbn"],
        authors="""array(count(*), min(author_id), max(author_id),
                         bit_xor(xxhash64(1, author_id)), bit_xor(xxhash64(2, author_id)))""",
    )
    titles = get_editions(tables, "title").withColumn("title", fold("title"))
    books = titles.join(author_digests, "isbn", "left")
    loan_counts = with_match_count(books, tables["loans"], ["isbn"], "loans")
    keyed = materialize(
        loan_counts.selectExpr("isbn", "loans", "authors", "nullif(title, '') AS title")
    )
    works = with_group_aggregates(
        keyed,
        ["title", "authors"],
        first_isbn="min(isbn)",
        size="count(*)",
        all_loans="sum(loans)",
    )
    return works.selectExpr(
        "isbn",
        "coalesce(first_isbn, isbn) AS work_isbn",
        "coalesce(size, 1) AS edition_count",
        "coalesce(all_loans, loans) AS work_loans",
    )


def find_member_matches(members: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` between members with equal blocking keys and similar last names.

    Last names are similar if their edit distance is at most one. Members are linked to the lowest
    id in their group rather than pairwise, so the edge count is linear in the group size.
    """
    match_columns = [*_MEMBER_BLOCKING_KEY, "last_name"]
    complete = members.filter(all_present(match_columns)).selectExpr(
        "member_id", *match_columns
    )
    normalized = materialize(
        complete.withColumns({name: fold(name) for name in match_columns[1:]})
    )
    spellings = materialize(summarize(normalized, match_columns, a="min(member_id)"))
    exact_matches = lookup_join(normalized, spellings, match_columns).selectExpr(
        "a", "member_id AS b"
    )

    candidates = with_group_aggregates(
        spellings, _MEMBER_BLOCKING_KEY, names="count(*)"
    ).filter("names > 1")
    patterns = candidates.withColumn(
        "patterns", one_edit_patterns("last_name")
    ).selectExpr("a", *_MEMBER_BLOCKING_KEY, "inline(patterns)")
    fuzzy_matches = with_group_aggregates(
        patterns, [*_MEMBER_BLOCKING_KEY, "head", "tail"], b="min(a)"
    )
    return exact_matches.unionByName(fuzzy_matches.select("a", "b"))


def cluster_duplicate_members(members: DataFrame) -> DataFrame:
    """Cluster transitively matched members, using the lowest member id as ``cluster_id``."""
    components = connected_components(find_member_matches(members)).withColumnRenamed(
        "node", "member_id"
    )
    return with_group_aggregates(
        components, ["component"], cluster_id="min(member_id)"
    ).drop("component")


def duplicate_member_clusters(tables: TableProvider) -> DataFrame:
    """Return each clustered member with the cluster's size and open loan count."""
    members = cluster_duplicate_members(tables["members"])
    totals = summarize(
        with_match_count(members, open_loans(tables), ["member_id"], "open_loans"),
        ["cluster_id"],
        cluster_size="count(*)",
        cluster_open_loans="sum(open_loans)",
    )
    return lookup_join(members, totals, ["cluster_id"])


def run_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant spellings of genres, publishers and cities to their most common form."""
    return label_variants(open_store(spark, data_dir))


def run_edition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editions with the same title and authors into works, and total their loans."""
    return edition_groups(open_store(spark, data_dir))


def run_duplicate_member_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people enrolled under several ids, who could evade the caps."""
    return duplicate_member_clusters(open_store(spark, data_dir))
