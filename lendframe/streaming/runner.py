"""Read the desk feed as a stream and apply each request to a store exactly once."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendframe.operators.changes import last_id
from lendframe.operators.joins import union_all
from lendframe.schema import DESK_REQUESTS
from lendframe.sources.files import HadoopFileSystem
from lendframe.sources.scratch import materialize, scratch_scope
from lendframe.sources.store import (
    ISSUED_IDS_TABLE,
    Store,
    open_store,
    resolve_output_store,
)
from lendframe.sources.writes import Changes, Write, added
from lendframe.spec import TableSpec

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default it processes all available data and then stops.

    ``every`` sets a processing-time interval, such as ``"5 minutes"``, and keeps the stream
    running. ``files_per_batch`` limits the files per micro-batch, which are read oldest first.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies the desk feed to a store.

    ``apply`` receives the new, deduplicated requests of each micro-batch and the current store.
    Processed ids are tracked in a store table rather than in streaming state, so duplicates and
    late requests are handled however late they arrive.

    With ``in_order``, requests whose id is below the highest id already applied go to the table
    ``<name>_out_of_turn`` instead of to ``apply``. ``numbers`` lists the tables for which the job
    generates serial ids; the store records the last id issued for each.
    """

    name: str
    apply: Callable[[DataFrame, Store], Changes]
    in_order: bool = False
    numbers: Collection[TableSpec] = ()

    def run(
        self,
        source: Store,
        output_dir: str | None,
        trigger_config: TriggerConfig = AVAILABLE_NOW,
    ) -> Store:
        """Start or resume the job, and return its output store once the query terminates."""
        spark = source.spark
        root = resolve_output_store(source, output_dir).root
        checkpoint_dir = f"{root}/_streams/{self.name}"
        has_commits = HadoopFileSystem(spark, root).matches(
            f"{checkpoint_dir}/commits/[0-9]*"
        )
        if has_commits and self.name not in open_store(spark, root).marks:
            raise RuntimeError(
                f"{root} was reset after {self.name} had read part of the feed;"
                f" use a new output folder, or move {checkpoint_dir} away to start over"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            position = {"query": query_id, "batch": batch_id}
            store = open_store(spark, root)
            if self._is_new(position, store):
                with scratch_scope(spark):
                    # Move to the batch session to restore adaptive query execution for skewed keys.
                    self._publish(materialize(batch_df, spark), store, position)

        trigger = (
            {"processingTime": trigger_config.every}
            if trigger_config.every
            else {"availableNow": True}
        )
        writer = (
            _read_feed(source, trigger_config)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        writer.start(checkpointLocation=checkpoint_dir).awaitTermination()

        store = open_store(spark, root)
        if self.name in store.marks:
            return store
        empty_df = spark.createDataFrame([], DESK_REQUESTS.schema)
        return store.publish(self.apply(empty_df, store), marks={self.name: None})

    def _is_new(self, position: dict, store: Store) -> bool:
        """Return whether this batch is uncommitted. Spark may replay the last batch on restart."""
        last_committed = store.marks.get(self.name) or {**position, "batch": -1}
        if last_committed["query"] != position["query"]:
            raise RuntimeError(
                f"{store.root} has lost the checkpoint of {self.name}; use a new output folder"
            )
        if position["batch"] > last_committed["batch"] + 1:
            raise RuntimeError(f"{store.root} was reset while {self.name} was running")
        return position["batch"] > last_committed["batch"]

    def _publish(self, batch_df: DataFrame, store: Store, position: dict) -> None:
        seen_table = f"{self.name}_seen"
        high_water_mark_key = f"{self.name}_highest_id"
        min_id, max_id = batch_df.selectExpr(
            "min(request_id)", "max(request_id)"
        ).first()
        requests_df, high_water_mark = batch_df.distinct(), store.marks.get(
            high_water_mark_key
        )
        has_overlap = (
            None not in (min_id, high_water_mark) and min_id <= high_water_mark
        )
        if has_overlap:
            seen_df = store[seen_table].filter(f"request_id >= {min_id}")
            requests_df = requests_df.join(seen_df, "request_id", "left_anti")
        requests_df = materialize(requests_df)
        changes = {seen_table: added(requests_df.select("request_id"))}
        if has_overlap and self.in_order:
            out_of_order_df = requests_df.filter(f"request_id < {high_water_mark}")
            requests_df = requests_df.filter(f"request_id > {high_water_mark}")
            if count := out_of_order_df.count():
                logger.warning(
                    "%s set %d requests aside as out of turn", self.name, count
                )
                changes[f"{self.name}_out_of_turn"] = added(out_of_order_df)
        changes |= self.apply(requests_df, store)

        issued_ids = dict(store.marks.get(ISSUED_IDS_TABLE, {}))
        for spec in self.numbers:
            issued_ids[spec.serial_id] = last_id(
                changes[spec.name].added, spec.serial_id, issued_ids
            )
        high_water_mark = max(
            (x for x in (high_water_mark, max_id) if x is not None), default=None
        )
        store.publish(
            changes,
            marks={
                self.name: position,
                high_water_mark_key: high_water_mark,
                ISSUED_IDS_TABLE: issued_ids,
            },
        )


def merge_into_partitions(
    store: Store,
    table_name: str,
    partition_by: str,
    affected_partitions: Collection[object],
    new_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> Write:
    """Return a write that overwrites only the ``affected_partitions`` of a table.

    ``merge_fn`` receives the union of their existing rows and ``new_df``, and returns the rows
    to write.
    """
    combined_df = new_df
    if table_name in store:
        combined_df = union_all(
            [
                new_df,
                store[table_name].filter(
                    col(partition_by).isin(list(affected_partitions))
                ),
            ]
        )
    merged_df = merge_fn(combined_df).hint("rebalance", partition_by)
    return Write(
        merged_df, partition_by, keep_stored=True, replacing=affected_partitions
    )


def week_start_expr(time_col: str) -> str:
    """Return SQL for the Monday on or before ``time_col``, used to partition results by week."""
    return f"trunc(date({time_col}), 'week')"


def collect_distinct_weeks(df: DataFrame) -> set:
    """Collect the distinct ``week`` values, a small set bounded by the feed's time span."""
    return set(df.selectExpr("collect_set(week)").first()[0])


def _read_feed(source: Store, trigger_config: TriggerConfig) -> DataFrame:
    # By default, the file source skips files more than a week older than the newest it has seen.
    reader = source.spark.readStream.schema(DESK_REQUESTS.schema).option(
        "maxFileAge", "36500d"
    )
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # The file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{source.root}/{{{DESK_REQUESTS.name}.parquet}}")
