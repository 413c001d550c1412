"""Shuffle volume must scale with a small batch, even when stored tables are too large to broadcast."""

import pytest

from lendframe import open_store
from lendframe.operators import bloom
from lendframe.operators.bloom import (
    bloom_exclude_rows,
    prefilter_for_join,
    bloom_filter_rows,
)
from lendframe.operators.changes import exclude_keys
from lendframe.operators.constraints import orphan_keys, with_orphan_flags
from lendframe.operators.joins import semi_join, anti_join, with_match_count
from lendframe.plans.desk.checkouts import check_out_all, check_out_each
from lendframe.plans.desk.holds import place_each_hold
from lendframe.plans.desk.requests import get_requests_by_kind
from lendframe.schema import COPY_KEY, LOANS
from lendframe.sources import scratch
from lendframe.sources.scratch import materialize
from tests.support.plans import shuffled_rows
from tests.support.tables import (
    index_by,
    copy,
    make_df,
    hold,
    loan,
    member,
    request,
    write_tables,
)

STORED_ROW_COUNT = 30_000
REQUESTS = [
    request(1, "checkout", copy_no=1),
    request(2, "checkout", copy_no=2),
    request(3, "checkout", copy_no=-1),
    request(4, "checkout", copy_no=3, member_id=-1),
    request(5, "hold", copy_no=2),
    request(6, "hold", copy_no=3),
    request(7, "hold", copy_no=4, member_id=-1),
]
CHECKOUT_REASONS = {1: None, 2: "copy_out", 3: "unknown_copy", 4: "unknown_member"}


@pytest.fixture(scope="module")
def tight(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture(scope="module")
def tables(tight, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("large"),
        members=map(member, range(STORED_ROW_COUNT)),
        copies=(copy(1, n) for n in range(STORED_ROW_COUNT)),
        loans=(loan(n, copy_no=n, member_id=n) for n in range(0, STORED_ROW_COUNT, 2)),
        holds=(hold(n, copy_no=n, member_id=n) for n in range(0, STORED_ROW_COUNT, 2)),
        desk_requests=REQUESTS,
    )
    return open_store(tight, data_dir)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id AS a", "string(id % 7) AS b")
    keys_df = df.filter("a % 10 = 0").selectExpr("int(a) AS a", "b")
    filtered_df = bloom_filter_rows(df, keys_df, ["a", "b"])
    assert (
        filtered_df.filter("a % 10 = 0").count() == 5000 <= filtered_df.count() < 5010
    )
    assert (
        bloom_exclude_rows(df, keys_df, ["a", "b"]).count()
        == 50_000 - filtered_df.count()
    )


@pytest.mark.parametrize("size", [5, 200])
def test_batch_check_shuffle_scales_with_batch_size(tight, tables, size):
    rows = [(1, n - 2, n - 1) for n in range(size)] + [(1, None, None)]
    batch_df = materialize(
        make_df(tight, "isbn long, copy_no long, member_id long", rows)
    )
    flagged_df = with_orphan_flags(batch_df, LOANS, tables)
    expected_counts = {
        flagged_df.filter("not_in_copies OR not_in_members"): 2,
        orphan_keys(batch_df, tables["copies"], COPY_KEY): 2,
        anti_join(batch_df, tables["copies"], COPY_KEY): 3,
        semi_join(tables["members"], batch_df, ["member_id"]): size - 1,
        with_match_count(batch_df, tables["loans"], COPY_KEY, "n").filter("n = 1"): (
            size - 1
        )
        // 2,
    }
    for result_df, expected in expected_counts.items():
        # For each of two join keys: the batch row, its Bloom filter word, and its parent row twice.
        assert (
            shuffled_rows(result_df) <= 2 * 4 * size and result_df.count() == expected
        )
    assert (
        shuffled_rows(batch_df.join(tables["copies"], list(COPY_KEY), "left_anti"))
        > STORED_ROW_COUNT
    )


@pytest.mark.parametrize(
    "job, kind, expected",
    [
        (check_out_all, "checkout", CHECKOUT_REASONS),
        (check_out_each, "checkout", CHECKOUT_REASONS),
        (place_each_hold, "hold", {5: None, 6: "not_out", 7: "unknown_member"}),
    ],
)
def test_small_request_batch_does_not_shuffle_stored_tables(
    tables, monkeypatch, job, kind, expected
):
    original_write = scratch.write_parquet
    shuffle_counts = []

    def measure_and_write(df, *args):
        shuffle_counts.append(shuffled_rows(df))
        original_write(df, *args)

    monkeypatch.setattr(scratch, "write_parquet", measure_and_write)
    report = job(tables, get_requests_by_kind(tables["desk_requests"], kind)).report
    assert index_by(report, "request_id", "reject_reason") == expected
    assert sum(shuffle_counts) < 300


def test_exclude_keys_does_not_shuffle_remaining_rows(tight, tables):
    keys_df = materialize(tight.range(100).toDF("member_id"))
    remaining_df = exclude_keys(tables["members"], keys_df)
    assert (
        shuffled_rows(remaining_df) < 500
        and remaining_df.count() == STORED_ROW_COUNT - 100
    )


def test_saturated_bloom_filter_does_not_change_join_results(
    tight, tables, monkeypatch
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", 2)
    keys_df = materialize(tight.range(-5, 95).toDF("member_id"))
    assert (
        prefilter_for_join(tables["members"], keys_df, ["member_id"]).count()
        > STORED_ROW_COUNT / 2
    )
    assert anti_join(keys_df, tables["members"], ["member_id"]).count() == 5
    assert (
        anti_join(tables["members"], keys_df, ["member_id"]).count()
        == STORED_ROW_COUNT - 95
    )


def test_prefilter_is_skipped_for_nondeterministic_batch(tight, tables):
    random_keys_df = tight.range(5).selectExpr("bigint(rand() * 1000) AS member_id")
    assert (
        prefilter_for_join(tables["members"], random_keys_df, ["member_id"])
        is tables["members"]
    )
