import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from lendframe.operators.joins import (
    lookup_join,
    semi_join,
    natural_join,
    anti_join,
    salted_join,
    with_group_aggregates,
    with_match_count,
    with_match_flag,
)
from tests.support.tables import multiset, index_by, make_df


@pytest.fixture(scope="module")
def rows(spark):
    values = [(1, 1, 1), (2, 1, None), (3, 2, 2), (4, None, None)]
    return make_df(spark, "id int, a int, b int", values)


@pytest.fixture(scope="module")
def other(spark):
    return make_df(spark, "a int, b int", [(1, 1), (1, 1), (1, None), (None, None)])


def test_join_key_containing_null_never_matches(rows, other):
    join_key = ["a", "b"]
    assert multiset(semi_join(rows, other, join_key)) == multiset([(1, 1, 1)])
    assert set(index_by(anti_join(rows, other, join_key), "id", "a")) == {2, 3, 4}
    assert index_by(with_match_count(rows, other, join_key, "n"), "id", "n") == {
        1: 2,
        2: 0,
        3: 0,
        4: 0,
    }
    flags = index_by(with_match_flag(rows, other, join_key, "found"), "id", "found")
    assert flags == {1: True, 2: False, 3: False, 4: False}


def test_natural_join_through_bridge_table_deduplicates_shared_columns(spark):
    books = make_df(spark, "isbn int, title string", [(1, "Tide"), (2, "Ash")])
    book_authors = make_df(
        spark, "author_id int, isbn int", [(7, 1), (8, 1), (None, 2)]
    )
    authors = make_df(spark, "author_id int, name string", [(7, "Reed"), (8, "Moss")])

    joined = natural_join(books, book_authors, authors)

    assert joined.columns == ["isbn", "title", "author_id", "name"]
    assert multiset(joined) == multiset(
        [(1, "Tide", 7, "Reed"), (1, "Tide", 8, "Moss")]
    )
    with pytest.raises(ValueError, match="no column is shared"):
        natural_join(books, authors)


def test_salted_join_matches_plain_join_on_skewed_keys(strained):
    rng = random.Random(0)
    keys = [0] * 8 + [1, 2, None]
    left = make_df(
        strained, "k int, x int", [(rng.choice(keys), n % 50) for n in range(70)]
    )
    right = make_df(
        strained, "k int, y int", [(rng.choice(keys), n) for n in range(40)] + [(3, 0)]
    )
    assert multiset(salted_join(left, right, ["k"])) == multiset(left.join(right, "k"))


def test_hot_key_is_split_across_tasks_in_chained_joins_and_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "uuid() AS text"
    )
    counts = skewed_df.groupBy("k").count()

    def get_max_partition_rows(df):
        partition_stats = df.groupBy(spark_partition_id()).agg(
            count("*"), F.max(F.hash("*"))
        )
        return max(row[1] for row in partition_stats.collect())

    assert get_max_partition_rows(skewed_df.join(counts, "k", "left")) >= 20_000
    joined = lookup_join(
        with_group_aggregates(skewed_df, ["k"], n="count(*)"), counts, ["k"]
    )
    assert get_max_partition_rows(joined) < 6_000
