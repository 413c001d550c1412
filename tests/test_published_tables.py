"""Tests for the tables that data-modifying jobs publish to their output store."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import from_json

from lendframe import open_store
from lendframe.jobs import find_jobs
from lendframe.plans.checks.constraints import find_foreign_key_violations
from lendframe.plans.inserts.bulk import run_literal_load
from lendframe.plans.inserts.catalogue import book_upsert
from lendframe.plans.loading.exports import (
    run_loan_archive_by_year,
    run_loan_detail_export,
)
from lendframe.plans.loading.validated import (
    count_violations,
    run_seed_load,
    run_validated_load,
)
from lendframe.plans.reports.incremental import (
    update_summary_through,
    run_incremental_genre_counts,
)
from lendframe.plans.updates.loans import renew_overdue_loans
from lendframe.schema import RECORD_SPECS
from lendframe.sources.store import OverlayTables
from tests.support.background import precompute_in_background
from tests.support.tables import (
    author,
    multiset,
    table_multiset,
    book,
    index_by,
    copy,
    day,
    hold,
    book_author,
    literal_rows,
    loan,
    member,
)


@pytest.fixture(scope="module")
def source(spark, unruly_dir):
    return open_store(spark, unruly_dir)


@pytest.fixture(scope="module")
def ran(request, spark, unruly_dir, tmp_path_factory):
    """Provide a job's result rows and output store after running it into a non-empty store."""
    jobs = find_jobs()
    output_root = tmp_path_factory.mktemp("published")

    def run(job):
        initial_store = open_store(spark, str(output_root / job)).publish(
            {"leftover": spark.range(1)}
        )
        result = jobs[job](spark, unruly_dir, initial_store.root).collect()
        return result, open_store(spark, initial_store.root)

    yield from precompute_in_background(request, run)


@pytest.mark.parametrize("job", ["quarantine_load"])
def test_every_row_is_loaded_or_quarantined_and_loaded_rows_are_valid(ran, source, job):
    _, store = ran(job=job)
    for name in RECORD_SPECS.keys() - {"members"}:
        quarantined_df = store["quarantine"].filter(f"table_name = '{name}'")
        parsed_df = quarantined_df.select(
            from_json("record", RECORD_SPECS[name].schema).alias("row")
        )
        assert multiset(store[name]) + multiset(parsed_df.select("row.*")) == multiset(
            source[name]
        )
    assert store["members"].selectExpr("max(length(postal_code))").first()[0] == 7

    violations = count_violations(store).filter("bad_rows > 0").collect()
    assert {row.rule_name for row in violations} <= {"cap", "not_out"}


@pytest.mark.parametrize("job", ["rebuild_and_report"])
def test_rebuild_replaces_all_tables_in_one_version(ran, job):
    result, store = ran(job=job)
    assert store.version == 2 and "leftover" not in store and "quarantine" in store
    assert all(row.output_name in store for row in result) and len(result) == 11


@pytest.mark.parametrize("job", ["validated_load"])
def test_invalid_load_publishes_only_violation_report(ran, job):
    result, store = ran(job=job)
    assert multiset(store["violations"]) == multiset(result)
    assert "leftover" in store and not any(name in store for name in RECORD_SPECS)


def test_valid_load_publishes_all_tables(spark, library, tmp_path):
    tables = library(
        members=[member(1, postal_code="A1B 2C3   ")],
        books=[book(1)],
        authors=[author(1)],
        book_authors=[book_author(1, 1)],
        copies=[copy(1, n) for n in range(10)],
        loans=[loan(n, copy_no=n) for n in range(10)] + [loan(10, 99, None, None)],
        holds=[hold(n, copy_no=n) for n in range(3)],
    )
    report = run_validated_load(spark, tables.root, str(tmp_path))

    assert multiset(report.select("bad_rows", "committed")) == {(0, True): 23}
    store = open_store(spark, str(tmp_path))
    assert [store[name].count() for name in RECORD_SPECS] == [1, 1, 1, 10, 1, 11, 3]
    assert store["members"].first().postal_code == "A1B 2C3"


def test_valid_seed_load_publishes_tables(spark, library, tmp_path):
    member_values = {
        name: str(value) for name, value in member(1).items() if name != "member_id"
    }
    foreign_keys = {"isbn": "1", "copy_no": "1", "member_id": "1"}
    inserts = [
        ("members", member_values),
        ("books", {name: str(value) for name, value in book(1).items()}),
        ("copies", {"isbn": "1", "copy_no": "1"}),
        ("loans", foreign_keys),
        ("holds", foreign_keys),
    ]
    report = run_seed_load(
        spark, library(literal_rows=literal_rows(inserts)).root, str(tmp_path)
    )

    assert multiset(report.select("bad_rows", "committed")) == {(0, True): 24}
    store = open_store(spark, str(tmp_path))
    assert store["loans"].collect() == [(1, 1, 1, 1, day(0), day(14), None, 0)]
    assert store["holds"].collect() == [(1, 1, 1, 1, None, "active")]


@pytest.mark.parametrize("job", ["cascade_delete"])
def test_cascade_delete_removes_reported_rows_without_creating_orphans(
    ran, source, job
):
    result, store = ran(job=job)
    reported_counts = Counter(row.table_name for row in result)
    for name in RECORD_SPECS:
        before, after = multiset(source[name]), multiset(store[name])
        assert all(before[row] == count for row, count in after.items())
        assert len(before) - len(after) == reported_counts[name]
    orphans_after, orphans_before = (
        multiset(find_foreign_key_violations(tables).drop("row_count"))
        for tables in (store, source)
    )
    assert orphans_after <= orphans_before


@pytest.mark.parametrize(
    "job", ["isbn_rekey_cascade", "copy_rekey_cascade", "person_rekey_cascade"]
)
def test_key_changes_update_only_reported_rows(ran, source, job):
    result, store = ran(job=job)
    for name, changed_count in Counter(row.table_name for row in result).items():
        before = multiset(source[name])
        after = multiset(store[name])
        assert before.total() == after.total()
        assert len(before - after) == changed_count
    assert store["refused_key_changes"].count() > 0


@pytest.mark.parametrize("job", ["member_enrolment"])
def test_enrolment_appends_accepted_members(ran, source, job):
    result, store = ran(job=job)
    accepted = [row.asDict() for row in result if row.reject_reason is None]
    assert multiset(store["members"]) == multiset(source["members"]) + table_multiset(
        "members", accepted
    )
    assert (
        store["rejected_members"].count() == len(result) - len(accepted) < len(result)
    )


@pytest.mark.parametrize("job", ["loan_history_import"])
def test_import_stages_existing_and_imported_loans(ran, source, job):
    result, store = ran(job=job)
    imported = table_multiset("loans", (row.asDict() for row in result))
    assert multiset(store["staged_loans"]) == multiset(source["loans"]) + imported
    input_count = source["literal_rows"].filter("target_table = 'loans'").count()
    assert store["unreadable_loans"].count() == input_count - len(result)


@pytest.mark.parametrize("job", ["catalogue_accession"])
def test_accession_appends_accepted_rows(ran, source, job):
    result, store = ran(job=job)
    accepted_counts = Counter(
        row.target_table for row in result if row.reject_reason is None
    )
    assert len(accepted_counts) == 3
    for name, count in accepted_counts.items():
        before = multiset(source[name])
        after = multiset(store[name])
        assert before <= after and len(after - before) == count
    assert store["rejected_accessions"].count() == len(result) - accepted_counts.total()


@pytest.mark.parametrize("job", ["book_upsert"])
def test_book_upsert_is_idempotent(ran, source, job):
    _, store = ran(job=job)
    rerun = book_upsert(OverlayTables(store, source))
    assert set(index_by(rerun.report, "isbn", "outcome").values()) == {"unchanged"}
    assert (
        multiset(rerun.changes["books"])
        == multiset(store["books"])
        != multiset(source["books"].distinct())
    )


@pytest.mark.parametrize("job", ["loan_edit_merge", "bulk_renewal"])
def test_loan_updates_match_report_and_leave_other_loans_unchanged(ran, source, job):
    result, store = ran(job=job)
    updates = {row.loan_id: row.asDict() for row in result}
    expected = [
        row.asDict() | updates.get(row.loan_id, {}) for row in source["loans"].collect()
    ]
    assert (
        multiset(store["loans"])
        == table_multiset("loans", expected)
        != multiset(source["loans"])
    )


@pytest.mark.parametrize("job", ["bulk_renewal"])
def test_bulk_renewal_is_idempotent(ran, job):
    _, store = ran(job=job)
    assert renew_overdue_loans(store["loans"]).report.filter("renewed").isEmpty()


def test_literal_rows_are_parsed_into_typed_tables(spark, library, tmp_path):
    inserts = [
        ("holds", {"member_id": " 4", "isbn": "9"}),
        ("holds", {"status": "lost"}),
        ("holds", {"status": None, "hold_date": "2020-02-29"}),
        ("loans", {"amount_due": "-1.005", "loan_date": "2020-01-01"}),
        ("copies", {"copy_no": "2", "isbn": "9"}),
    ]
    run_literal_load(
        spark, library(literal_rows=literal_rows(inserts)).root, str(tmp_path)
    )

    store = open_store(spark, str(tmp_path))
    expected_holds = [
        (1, 9, None, 4, None, "active"),
        (2, None, None, None, day(-408), None),
    ]
    assert multiset(store["holds"]) == multiset(expected_holds)
    expected_loans = [(1, None, None, None, day(-467), day(14), None, Decimal("-1.01"))]
    assert multiset(store["loans"]) == multiset(expected_loans)
    assert multiset(store["copies"]) == multiset([(9, 2)])
    assert store["members"].isEmpty()
    assert index_by(store["quarantined_inserts"], "row_id", "parse_fault") == {
        1: "bad_value"
    }


def test_archive_rerun_removes_stale_year_partitions(spark, library, tmp_path):
    current_loans = [loan(2), loan(3, loan_date=None, amount_due=None)]
    for loans in ([loan(1, loan_date=day(-900)), *current_loans], current_loans):
        run_loan_archive_by_year(spark, library(loans=loans).root, str(tmp_path))

    archive_dir = tmp_path / "loan_archive"
    partitions = {path.name for path in archive_dir.iterdir() if path.is_dir()}
    assert partitions == {"loan_year=2021", "loan_year=__HIVE_DEFAULT_PARTITION__"}
    assert multiset(
        spark.read.parquet(str(archive_dir)).drop("loan_year")
    ) == table_multiset("loans", current_loans)


def test_export_rerun_does_not_duplicate_loans(spark, library, tmp_path):
    tables = library(
        members=[member(1)], books=[book(1)], copies=[copy(1, 1)], loans=[loan(7)]
    )
    for _ in range(2):
        run_loan_detail_export(spark, tables.root, str(tmp_path))

    exported_df = spark.read.parquet(str(tmp_path / "loan_details"))
    assert exported_df.select("loan_id", "title", "city").collect() == [
        (7, "Book 1", "Northby")
    ]
    assert len(open_store(spark, str(tmp_path)).unused_folders()) == 1


def test_incremental_counts_resume_without_double_counting(spark, library, tmp_path):
    loans = [
        loan(1, loan_date=day(-40)),
        loan(2),
        loan(5, loan_date=day(-40)),
        loan(9, isbn=2),
    ]
    tables = library(books=[book(1), book(2, genre=None)], loans=loans)
    store = update_summary_through(open_store(spark, str(tmp_path)), tables, 2)
    assert update_summary_through(store, tables, 2).version == store.version

    expected = multiset(
        [("Saga", day(-42), 2, 5), ("Saga", day(-11), 1, 2), (None, day(-11), 1, 9)]
    )
    for _ in range(2):
        assert (
            multiset(run_incremental_genre_counts(spark, tables.root, store.root))
            == expected
        )
