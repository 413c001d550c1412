"""Tests for column profiling on a table that exceeds the per-task row limit."""

from lendframe.plans.checks.profile import profile_columns
from lendframe.sources.scratch import materialize
from tests.support.plans import max_shuffle_partitions, scaled_down_session
from tests.support.tables import multiset


def test_profile_stays_exact_and_scales_partitions_with_table_size(spark):
    session = scaled_down_session(spark, task_rows=100)
    partition_counts = []
    for size in (100, 20_000):
        df = session.range(0, size, 1, 1).selectExpr(
            "id",
            "id % 7 AS few",
            "IF(id % 4 = 0, NULL, 'né ') AS text",
            "date(NULL) AS never",
        )
        profile_df = profile_columns(materialize(df))
        partition_counts.append(max_shuffle_partitions(profile_df))
        assert multiset(profile_df) == multiset(
            [
                ("id", size, 0, size, None),
                ("few", size, 0, 7, None),
                ("text", size, size // 4, 1, 3),
                ("never", size, size, 0, None),
            ]
        )
    assert partition_counts[1] >= max(40, partition_counts[0])
