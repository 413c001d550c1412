from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from lendframe import open_store
from lendframe.sources.files import HadoopFileSystem
from lendframe.sources.scratch import (
    RollingCheckpoint,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from lendframe.sources.store import resolve_output_store
from lendframe.sources.writes import Append, Replace, Write, added
from tests.support.tables import multiset, copy, make_df


@pytest.fixture
def store(spark, tmp_path):
    return open_store(spark, str(tmp_path))


def test_new_versions_inherit_tables_and_marks_until_reset(spark, store):
    first = store.publish({"a": spark.range(1), "b": spark.range(2)}, marks={"step": 1})
    first.publish({"a": spark.range(3)})

    latest = open_store(spark, store.root)
    assert (latest["a"].count(), latest["b"].count(), latest.marks) == (
        3,
        2,
        {"step": 1},
    )
    assert open_store(spark, store.root, version=1)["a"].count() == 1

    reset_store = latest.publish({"a": spark.range(0)}, reset=True)
    assert (reset_store["a"].count(), "b" in reset_store, reset_store.marks) == (
        0,
        False,
        {},
    )


def test_open_store_finds_latest_version(spark, store):
    for version in range(1, 20):
        store = store.publish({})
        assert open_store(spark, store.root).version == version


def test_failed_write_publishes_no_tables(spark, store):
    before = store.publish({"a": spark.range(1)})
    failing_df = spark.range(1).selectExpr("int(raise_error('made-up failure')) AS id")
    with pytest.raises(PySparkException, match="made-up failure"):
        before.publish({"a": spark.range(5), "b": failing_df})

    after = open_store(spark, store.root)
    assert (after.version, after["a"].count(), "b" in after) == (1, 1, False)


def test_publish_from_stale_version_fails(spark, store):
    store.publish({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        store.publish({"a": spark.range(2)})
    assert open_store(spark, store.root)["a"].count() == 1


def test_draft_is_resumable_and_invisible_until_adopted(spark, store):
    store.draft("night").publish({"a": spark.range(4)}, marks={"stage": 1})
    assert "a" not in open_store(spark, store.root)

    resumed = open_store(spark, store.root).draft("night")
    assert resumed.marks == {"stage": 1}
    assert store.adopt(resumed)["a"].count() == 4


def test_only_specified_partitions_are_overwritten(spark, store):
    def to_df(*rows):
        return make_df(spark, "part int, value string", rows)

    store = store.publish({"t": Write(to_df((1, "a"), (11, "b"), (None, "c")), "part")})
    store = store.publish(
        {"t": Write(to_df((11, "d")), "part", keep_stored=True, replacing=[1])}
    )
    assert multiset(store["t"]) == multiset([(11, "b"), (11, "d"), (None, "c")])
    assert multiset(store.publish({"t": Write(to_df(), "part")})["t"]) == multiset([])


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, store):
    for _ in range(3):
        df = spark.range(4).selectExpr("id", "id % 2 AS part")
        store = store.publish({"t": Write(df, "part", keep_stored=True)})
    assert store.unused_folders() == []

    compacted = store.compact("t")
    assert multiset(compacted["t"]) == multiset(store["t"])
    assert (len(store.folders("t")), len(compacted.folders("t"))) == (6, 2)
    assert set(compacted.unused_folders()) == {
        str(Path(f).parent) for f in store.folders("t")
    }


def test_small_appends_are_compacted_without_rewriting_large_folder(spark, store):
    store = store.publish({"t": spark.range(0, 100_000, 1, 1)})
    large_dir = store.folders("t")[0]
    for n in range(1, 25):
        store = store.publish({"t": added(spark.range(-n, 1 - n, 1, 1))})
        assert len(store.folders("t")) <= 8 and large_dir in store.folders("t")
    assert store["t"].count() == store["t"].distinct().count() == 100_024


def test_in_place_append_preserves_input_and_writes_only_new_rows(spark, library):
    source = library(copies=[copy(1, 1)])
    original_bytes = Path(source.root, "copies.parquet").read_bytes()
    new_df = make_df(spark, "copy_no long, isbn long", [(2, 1)])

    first = resolve_output_store(source, source.root).publish(
        {"copies": Append(source["copies"], new_df)}
    )
    second = first.publish({"copies": Append(first["copies"], new_df)})

    assert multiset(second["copies"]) == multiset([(1, 1), (1, 2), (1, 2)])
    assert spark.read.parquet(second.folders("copies")[-1]).count() == 1
    assert Path(source.root, "copies.parquet").read_bytes() == original_bytes


def test_replacing_live_rows_does_not_rewrite_history_files(spark, store):
    def to_df(*rows):
        return make_df(spark, "id int, is_open boolean", rows)

    initial_df = to_df((1, False), (2, None), (3, True))
    first = store.publish(
        {"t": Replace(initial_df, "is_open", to_df((3, True), (4, True)))}
    )
    second = first.publish({"t": Append(first["t"], to_df((5, True), (6, False)))})
    third = second.publish(
        {"t": Replace(second["t"], "is_open", to_df((3, False), (5, True)))}
    )

    assert multiset(third["t"]) == multiset(
        [(1, False), (2, None), (3, False), (5, True), (6, False)]
    )
    history_dir, live_dir = first.folders("t")
    assert history_dir in third.folders("t") and live_dir not in third.folders("t")


@pytest.mark.parametrize("moves_made, visible", [(0, [1]), (1, [])])
def test_interrupted_export_never_mixes_versions_and_rerun_completes(
    spark, store, monkeypatch, moves_made, visible
):
    def export(row_count):
        return store.export("out", spark.range(row_count).write.parquet)

    def get_row_counts(pattern):
        return [pq.read_table(path).num_rows for path in Path(store.root).glob(pattern)]

    export(1)
    moves = iter(
        [HadoopFileSystem.move] * moves_made + [lambda *_: pytest.fail("made-up crash")]
    )
    with monkeypatch.context() as patch, pytest.raises(
        pytest.fail.Exception, match="made-up"
    ):
        patch.setattr(HadoopFileSystem, "move", lambda *args: next(moves)(*args))
        export(2)
    assert get_row_counts("out") == visible and sorted(
        get_row_counts("out") + get_row_counts("_exports/*")
    ) == [1, 2]

    export(3)
    assert get_row_counts("out") == [3]


def test_rolling_checkpoint_deletes_previous_state_and_kept_result_outlives_scope(
    spark,
):
    with scratch_scope(spark) as keep:
        checkpoint = RollingCheckpoint()
        first_df = checkpoint.replace(spark.range(2))
        first_path = Path(urlparse(first_df.inputFiles()[0]).path)
        result_df = keep(checkpoint.replace(first_df.filter("id > 0")))
        assert not first_path.exists()
    assert result_df.collect() == [(1,)]


def test_scratch_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_path = get_file_path(materialize(spark.range(1)))
        assert (
            scoped_path.is_relative_to(urlparse(get_scratch_root(spark)).path)
            and scoped_path.exists()
        )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
