"""Ingest the raw desk feed into daily partitions."""

from pyspark.sql import DataFrame, SparkSession

from lendframe.functions.conditions import any_null, first_matching_label, not_in
from lendframe.plans.desk.requests import COLUMNS_BY_KIND
from lendframe.schema import COPY_KEY
from lendframe.sources.store import Store, open_store
from lendframe.sources.writes import Changes, Write, added
from lendframe.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

LANDED_TABLE = "landed_requests"
DEAD_LETTER_TABLE = "unusable_requests"


def with_route(requests_df: DataFrame) -> DataFrame:
    """Add ``sent_date`` and ``route``, which is ``landed`` or the reason the request is invalid."""
    route = first_matching_label(
        {
            "bad_kind": not_in("kind", COLUMNS_BY_KIND),
            "no_copy": any_null(COPY_KEY),
            "no_member": "kind <> 'return' AND member_id IS NULL",
        },
        "landed",
    )
    return requests_df.selectExpr("*", "date(sent_at) AS sent_date").withColumn(
        "route", route
    )


def land(batch: DataFrame, store: Store) -> Changes:
    """Append valid requests to their daily partition and invalid ones to the dead-letter table."""
    routed_df = with_route(batch)
    valid_df = routed_df.filter("route = 'landed'").hint("rebalance", "sent_date")
    return {
        LANDED_TABLE: Write(valid_df, "sent_date", keep_stored=True),
        DEAD_LETTER_TABLE: added(routed_df.filter("route <> 'landed'")),
    }


def run_stream_desk_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each desk request exactly once into daily partitions, quarantining invalid ones."""
    store = StreamJob("desk_ingest", land).run(
        open_store(spark, data_dir), output_dir, pace
    )
    ingested_df = store[LANDED_TABLE].unionByName(store[DEAD_LETTER_TABLE])
    return ingested_df.select("request_id", "sent_date", "kind", "route")
