"""Streaming counts of desk activity.

Each request is counted once, in its event-time day or window, even if it is late or duplicated.
Counts are partitioned by week, and a batch updates only the weeks in which its requests were sent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from lendframe.operators.joins import summarize
from lendframe.plans.shared import count_by_genre
from lendframe.sources.scratch import materialize
from lendframe.sources.store import Store, open_store
from lendframe.sources.writes import Changes
from lendframe.spec import TableProvider
from lendframe.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    merge_into_partitions,
    week_start_expr,
    collect_distinct_weeks,
)

DESK_LOAD_TABLE = "desk_load"
GENRE_CHECKOUTS_TABLE = "genre_checkouts"


def add_desk_load(requests: DataFrame, store: Store) -> Changes:
    """Count new requests per kind in sliding event-time windows over ``sent_at``."""
    windowed_df = requests.groupBy(
        window("sent_at", "1 hour", "15 minutes"), "kind"
    ).count()
    counts_df = windowed_df.selectExpr(
        "window.start AS window_start",
        "kind",
        "window.end AS window_end",
        "count AS request_count",
    )
    return _merge_counts(
        store, DESK_LOAD_TABLE, counts_df, "window_start", "request_count"
    )


def add_genre_checkouts(
    requests: DataFrame, store: Store, start: TableProvider
) -> Changes:
    """Count new checkouts per day and genre."""
    checkouts_df = requests.filter("kind = 'checkout'").selectExpr(
        "date(sent_at) AS sent_date", "isbn"
    )
    counts_df = count_by_genre(checkouts_df, start, "sent_date").selectExpr(
        "sent_date", "genre", "row_count AS checkout_count"
    )
    return _merge_counts(
        store, GENRE_CHECKOUTS_TABLE, counts_df, "sent_date", "checkout_count"
    )


def _merge_counts(
    store: Store, table_name: str, counts_df: DataFrame, time_col: str, count_col: str
) -> Changes:
    new_df = materialize(
        counts_df.selectExpr("*", f"{week_start_expr(time_col)} AS week")
    )
    group_keys = [column for column in new_df.columns if column != count_col]
    sum_counts = partial(summarize, keys=group_keys, **{count_col: f"sum({count_col})"})
    return {
        table_name: merge_into_partitions(
            store,
            table_name,
            "week",
            collect_distinct_weeks(new_df),
            new_df,
            sum_counts,
        )
    }


def run_stream_desk_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count desk requests per kind in one-hour windows that slide every 15 minutes."""
    job = StreamJob(DESK_LOAD_TABLE, add_desk_load)
    return job.run(open_store(spark, data_dir), output_dir, pace)[DESK_LOAD_TABLE].drop(
        "week"
    )


def run_stream_checkouts_by_genre(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running count of checkout requests per day and genre."""
    source = open_store(spark, data_dir)
    job = StreamJob(GENRE_CHECKOUTS_TABLE, partial(add_genre_checkouts, start=source))
    return job.run(source, output_dir, pace)[GENRE_CHECKOUTS_TABLE].drop("week")
