"""Test how much data a restore scans and how it handles a dump that differs from the source."""

from zlib import crc32

import pytest

from lendframe import open_store
from lendframe.plans.loading import dumps
from lendframe.sources.store import OverlayTables
from tests.support.plans import get_executed_operators, measure_writes, count_rows_read
from tests.support.tables import author, multiset, copy, loan

EDGE_CASE_TABLES = {
    "authors": [
        author(1, None, ""),
        author(1, "", None),
        *[author(None, None, None)] * 2,
    ],
    "copies": [*[copy(7, None)] * 3, copy(None, None)],
    "loans": [loan(1)] * 2,
}


def test_restore_verifies_and_checksums_written_tables_in_one_scan(
    spark, library, monkeypatch
):
    tables = library(**EDGE_CASE_TABLES)
    scans = measure_writes(
        monkeypatch,
        lambda df: (
            count_rows_read(df, "/commit="),
            get_executed_operators(df, "Scan csv"),
        ),
    )
    report = dumps.run_dump_and_restore(spark, tables.root)

    assert count_rows_read(report, "/commit=") == 0
    assert scans == [(sum(map(len, EDGE_CASE_TABLES.values())), [])]
    assert [dtype for _, dtype in report.dtypes[2:]] == [
        "bigint",
        "bigint",
        "decimal(28,0)",
    ]
    assert multiset(report) == multiset(dumps.compute_column_checksums(tables))
    assert multiset(report) >= multiset(
        [
            ("authors", "author_id", 4, 2, 2 * crc32(b"1")),
            ("authors", "author_last_name", 4, 3, 0),
            ("books", "isbn", 0, 0, 0),
            ("copies", "isbn", 4, 1, 3 * crc32(b"7")),
            ("loans", "amount_due", 2, 0, 2 * crc32(b"0.00")),
        ]
    )


def test_mismatched_restore_publishes_nothing_and_can_be_retried(
    spark, library, monkeypatch
):
    tables = library(**EDGE_CASE_TABLES)
    original_dump = dumps.dump
    # Inject a fault: the dump drops duplicate rows from two tables.
    lossy_tables = OverlayTables(
        {name: tables[name].distinct() for name in ("copies", "loans")}, tables
    )
    monkeypatch.setattr(
        dumps, "dump", lambda _, folder: original_dump(lossy_tables, folder)
    )
    with pytest.raises(ValueError, match="rows of copies, loans$"):
        dumps.run_dump_and_restore(spark, tables.root, tables.root)
    assert open_store(spark, tables.root).version == 0

    monkeypatch.undo()
    dumps.run_dump_and_restore(spark, tables.root, tables.root)
    store = open_store(spark, tables.root)
    assert store.version == 1 and all(
        multiset(store[name]) == multiset(tables[name]) for name in EDGE_CASE_TABLES
    )
