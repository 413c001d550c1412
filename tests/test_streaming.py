"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lendframe import Policy, open_store
from lendframe.jobs import load_equivalent_sql, find_jobs
from lendframe.plans.loading.rebuild import run_rebuild_and_report
from lendframe.schema import LOANS, RECORD_SPECS
from lendframe.sources.store import Store
from lendframe.streaming.counts import run_stream_checkouts_by_genre
from lendframe.streaming.ingest import run_stream_desk_ingest
from lendframe.streaming.runner import TriggerConfig
from lendframe.streaming.tracking import run_stream_member_visits
from tests.support.background import precompute_in_background
from tests.support.desk_model import DeskModel
from tests.support.tables import (
    multiset,
    table_multiset,
    book,
    index_by,
    read_rows,
    request,
    sql_rows,
    write_rows,
    write_tables,
)

STREAM_JOBS = {
    name: job for name, job in find_jobs().items() if name.startswith("stream_")
}
POLICY = Policy(loan_cap=4, hold_cap=5)


class FeedSimulator:
    """Simulate desk request files arriving in a directory seeded with the source's record tables."""

    def __init__(self, data_dir: Path, source_dir: str) -> None:
        self.data_dir = str(data_dir)
        self.output_dir = str(data_dir / "out")
        self._files = data_dir / "desk_requests.parquet"
        self._files.mkdir(parents=True)
        self._delivered = 0
        for name in RECORD_SPECS:
            write_rows(data_dir / f"{name}.parquet", name, read_rows(source_dir, name))

    def deliver(self, requests: list[dict]) -> None:
        self._delivered += 1
        path = self._files / f"{self._delivered}.parquet"
        staging_path = path.with_name(f"_{path.name}")
        write_rows(staging_path, "desk_requests", requests)
        mtime = staging_path.stat().st_mtime + self._delivered
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(path)


@pytest.fixture(scope="module")
def streamed(request, spark, unruly_dir, tmp_path_factory):
    """Run each job over three micro-batches with duplicate rows, restarting after the first."""
    base_dir = tmp_path_factory.mktemp("streams")

    def run_stream(name):
        job, rng = STREAM_JOBS[name], random.Random(name)
        rows = sorted(
            read_rows(unruly_dir, "desk_requests"), key=lambda row: row["request_id"]
        )
        first_batch = rows[:150]
        second_batch = rows[150:330]
        third_batch = rows[330:]
        if not job.__module__.endswith("lending"):
            first_batch, second_batch = second_batch, first_batch
        job_kwargs = {"policy": POLICY} if name == "stream_desk_apply" else {}

        feed = FeedSimulator(base_dir / name, unruly_dir)
        feed.deliver(first_batch)
        job(spark, feed.data_dir, feed.output_dir, **job_kwargs)
        feed.deliver(second_batch + rng.sample(first_batch, 30))
        feed.deliver(third_batch + rows[320:330])
        trigger = TriggerConfig(files_per_batch=1)
        result_df = job(
            spark, feed.data_dir, feed.output_dir, pace=trigger, **job_kwargs
        )
        return multiset(result_df), open_store(spark, feed.output_dir)

    yield from precompute_in_background(request, run_stream)


@pytest.mark.parametrize("name", ["stream_desk_apply"])
def test_desk_stream_matches_sequential_model(streamed, unruly_dir, name):
    result, store = streamed(name=name)
    model = DeskModel(unruly_dir, POLICY)
    rejections = {
        request_id: reason for request_id, reason in model.play().items() if reason
    }

    assert multiset(store["loans"]) == table_multiset("loans", model.rows["loans"])
    assert multiset(store["holds"]) == table_multiset("holds", model.rows["holds"])
    assert index_by(store["refused_requests"], "request_id", "outcome") == rejections
    assert result == multiset(
        [None if "request_id" in loan else loan["loan_id"], loan.get("request_id")]
        + [loan[column] for column in LOANS.supplied_columns]
        for loan in model.rows["loans"]
        if "request_id" in loan or "closed_by" in loan
    )
    partitions = [Path(path).name for path in store.folders("loans")]
    assert sorted(partitions) == ["live=false"] * 3 + ["live=true"]


@pytest.mark.parametrize(
    "name", [name for name, job in STREAM_JOBS.items() if load_equivalent_sql(job)]
)
def test_result_is_unaffected_by_batching_restarts_and_duplicates(
    streamed, unruly_dir, name
):
    result, store = streamed(name=name)
    assert store.version == 3
    assert result == multiset(
        sql_rows(unruly_dir, load_equivalent_sql(STREAM_JOBS[name]))
    )


@pytest.mark.parametrize("published_first", [False, True])
def test_output_is_exactly_once_on_crash_before_or_after_publish(
    spark, unruly_dir, tmp_path, monkeypatch, published_first
):
    original_publish = Store.publish

    def failing_publish(store, *args, **kwargs):
        if published_first:
            original_publish(store, *args, **kwargs)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", failing_publish)
        run_stream_checkouts_by_genre(spark, unruly_dir, str(tmp_path))

    resumed_df = run_stream_checkouts_by_genre(spark, unruly_dir, str(tmp_path))
    assert multiset(resumed_df) == multiset(
        sql_rows(unruly_dir, load_equivalent_sql(run_stream_checkouts_by_genre))
    )


def test_resume_fails_when_checkpoint_query_id_differs(spark, unruly_dir, tmp_path):
    commit_marker = {"query": "a query whose checkpoint is gone", "batch": 5}
    open_store(spark, str(tmp_path)).publish({}, marks={"desk_ingest": commit_marker})
    with pytest.raises(StreamingQueryException, match="lost the checkpoint"):
        run_stream_desk_ingest(spark, unruly_dir, str(tmp_path))


def test_resume_fails_after_store_rebuild(spark, empty_dir, tmp_path):
    feed = FeedSimulator(tmp_path, empty_dir)
    feed.deliver([request(1, "hold")])
    run_stream_desk_ingest(spark, feed.data_dir, feed.output_dir)
    run_rebuild_and_report(spark, feed.data_dir, feed.output_dir)
    with pytest.raises(RuntimeError, match="was reset"):
        run_stream_desk_ingest(spark, feed.data_dir, feed.output_dir)


def run_in_batches(spark, job_name: str, feed: FeedSimulator, *batches: list[dict]):
    for batch in batches:
        feed.deliver(batch)
    return STREAM_JOBS[job_name](
        spark, feed.data_dir, feed.output_dir, pace=TriggerConfig(files_per_batch=1)
    )


@pytest.mark.parametrize(
    "name, rows", [("stream_desk_load", 8), ("stream_checkouts_by_genre", 2)]
)
def test_late_and_duplicate_rows_are_counted_once(spark, library, tmp_path, name, rows):
    feed = FeedSimulator(tmp_path, library(books=[book(1)]).root)
    on_time = request(1, "checkout")
    late = request(2, "checkout", on=-400)
    counts = run_in_batches(
        spark, name, feed, [on_time], [late], [on_time, late]
    ).collect()

    assert [row[-1] for row in counts] == [1] * rows
    assert not list(Path(feed.output_dir).glob("_streams/*/state"))


def test_out_of_order_request_is_quarantined(spark, empty_dir, tmp_path):
    feed, (first, second, third) = FeedSimulator(tmp_path, empty_dir), (
        request(n, "hold") for n in range(3)
    )
    outcomes_df = run_in_batches(
        spark, "stream_hold_admission", feed, [second], [first, second, third]
    )

    assert set(index_by(outcomes_df, "request_id", "outcome")) == {1, 2}
    quarantined_df = open_store(spark, feed.output_dir)["hold_admission_out_of_turn"]
    assert multiset(quarantined_df) == table_multiset("desk_requests", [first])


@pytest.mark.parametrize(
    "name, table, rewritten",
    [
        ("stream_copy_status", "copy_status", 0),
        ("stream_desk_load", "desk_load", 1),
        ("stream_member_visits", "visits", 1),
        ("stream_checkout_return_match", "return_matches", 1),
    ],
)
def test_small_late_batch_does_not_rewrite_unaffected_partitions(
    spark, empty_dir, tmp_path, name, table, rewritten
):
    feed = FeedSimulator(tmp_path, empty_dir)
    weekly_batch = [request(n, "checkout", copy_no=n, on=7 * n) for n in range(10)]
    late_batch = [request(20, "return", copy_no=0, on=1), request(21, "hold", on=1)]
    result_df = run_in_batches(spark, name, feed, weekly_batch, late_batch)

    before, after = (
        set(open_store(spark, feed.output_dir, version).folders(table))
        for version in (1, 2)
    )
    assert len(before - after) == rewritten
    full_input_dir = write_tables(
        tmp_path / "out", desk_requests=weekly_batch + late_batch
    )
    assert multiset(result_df) == multiset(
        sql_rows(full_input_dir, load_equivalent_sql(STREAM_JOBS[name]))
    )


def test_late_request_merges_into_multi_week_visit(spark, empty_dir, tmp_path):
    start = datetime(2021, 4, 14, 12)
    long_visit = [
        request(n, "hold", sent_at=start + n * timedelta(minutes=30))
        for n in range(1000)
    ]
    late = request(1000, "checkout", sent_at=start)
    visits_df = run_in_batches(
        spark,
        "stream_member_visits",
        FeedSimulator(tmp_path, empty_dir),
        long_visit,
        [late],
    )
    assert visits_df.collect() == [(1, start, long_visit[-1]["sent_at"], 1, 1000)]


def test_late_request_merges_two_visits_across_week_boundary(
    spark, empty_dir, tmp_path
):
    sunday_night = datetime(2021, 4, 18, 23, 45)
    half_hour = timedelta(minutes=30)
    first, late, last = (
        request(n, kind, sent_at=sunday_night + n * half_hour)
        for n, kind in enumerate(["checkout", "hold", "checkout"])
    )
    feed = FeedSimulator(tmp_path, empty_dir)
    assert run_stream_member_visits(spark, feed.data_dir, feed.output_dir).isEmpty()
    feed.deliver([first, last])
    assert run_stream_member_visits(spark, feed.data_dir, feed.output_dir).count() == 2
    feed.deliver([late])
    visits_df = run_stream_member_visits(spark, feed.data_dir, feed.output_dir)
    assert visits_df.collect() == [(1, first["sent_at"], last["sent_at"], 2, 1)]


def test_processing_time_trigger_ingests_files_as_they_arrive(
    spark, empty_dir, tmp_path
):
    feed = FeedSimulator(tmp_path, empty_dir)
    session = spark.newSession()
    job_args = (
        session,
        feed.data_dir,
        feed.output_dir,
        TriggerConfig(every="1 second"),
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(run_stream_desk_ingest, *job_args)
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        for query in session.streams.active:
            for request_id in (1, 2):
                feed.deliver([request(request_id, "hold")])
                while (
                    query.isActive
                    and open_store(spark, feed.output_dir).version < request_id
                ):
                    query.processAllAvailable()
            query.stop()
    assert index_by(future.result(), "request_id", "route") == {
        1: "landed",
        2: "landed",
    }


def test_ingest_preserves_valid_requests_and_partitions_by_date(
    spark, library, tmp_path
):
    valid_requests = [
        request(1, "checkout"),
        request(2, "return", member_id=None, on=1),
    ]
    data_dir = library(
        desk_requests=[*valid_requests, request(3, "hold", copy_no=None)]
    ).root
    run_stream_desk_ingest(spark, data_dir, str(tmp_path))

    store = open_store(spark, str(tmp_path))
    partitions = [Path(path).name for path in store.folders("landed_requests")]
    assert partitions == ["sent_date=2021-04-12", "sent_date=2021-04-13"]
    landed_df = store["landed_requests"].drop("sent_date", "route")
    assert multiset(landed_df) == table_multiset("desk_requests", valid_requests)
    assert index_by(store["unusable_requests"], "request_id", "route") == {3: "no_copy"}
