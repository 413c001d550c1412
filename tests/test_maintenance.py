"""Test account merges, loan corrections, version diffs, and dump and restore."""

from datetime import date
from decimal import Decimal
from random import Random
from zlib import crc32

import pytest
from py4j.protocol import Py4JJavaError

from lendframe import open_store
from lendframe.plans.loading.dumps import require_same_rows, run_dump_and_restore
from lendframe.plans.updates import corrections
from lendframe.plans.updates.corrections import (
    apply_loan_corrections,
    find_reachable_pool_prefixes,
)
from lendframe.plans.updates.merging import run_member_merge
from lendframe.plans.updates.versions import run_version_diff
from lendframe.schema import COPIES, RECORD_SPECS
from lendframe.sources.delimited import read_delimited
from tests.support.corrections_model import apply_corrections_sequentially
from tests.support.tables import (
    author,
    multiset,
    book,
    index_by,
    copy,
    day,
    make_df,
    hold,
    book_author,
    loan,
    member,
    request,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    ",",
    '"',
    '""',
    '"a",',
    "\\",
    r"\N",
    r"\n",
    "\\\n",
    '\\"',
    "a\\",
]
EDGE_CASE_STRINGS += [
    "a\r\nb\rc\n",
    "\0",
    "\t",
    "#a",
    "NULL",
    "﻿é",
    "é \U0001f4d8",
    "x" * 50_000,
]
CORRECTION_SCHEMA = """edit_id long, loan_id long, kind string,
                 isbn long, copy_no long, member_id long, due_date date"""


def test_accounts_merge_unless_business_keys_conflict(spark, library, tmp_path):
    tables = library(
        members=[member(key, street_no=key // 10) for key in (10, 11, 12, 20, 21, 30)],
        loans=[
            loan(1, member_id=10, amount_due=Decimal("1.25")),
            *(loan(n, copy_no=2, member_id=11, amount_due=Decimal(n)) for n in (2, 3)),
            *(loan(n, member_id=n, loan_date=None, amount_due=None) for n in (11, 12)),
            loan(21, member_id=21),
        ],
        holds=[hold(key, member_id=key, hold_date=day(-10)) for key in (12, 20, 21)],
    )
    report = run_member_merge(spark, tables.root, str(tmp_path))

    assert report.dtypes[-1] == ("balance", "decimal(28,2)")
    assert multiset(report) == multiset(
        [
            (10, 10, "kept", 5, 1, Decimal("6.25")),
            *((key, 10, "merged", 0, 0, 0) for key in (11, 12)),
            (20, 20, "refused", 0, 1, 0),
            (21, 20, "refused", 1, 1, 0),
        ]
    )
    store = open_store(spark, str(tmp_path))
    assert set(index_by(store["members"], "member_id", "city")) == {10, 20, 21, 30}
    assert multiset(store["loans"].select("member_id")) == {(10,): 5, (21,): 1}
    assert index_by(store["holds"], "hold_id", "member_id") == {12: 10, 20: 20, 21: 21}
    assert multiset(store["merged_members"]) == multiset([(11, 10), (12, 10)])


def test_corrections_are_validated_against_earlier_corrections(spark, library):
    tables = library(
        members=[member(1), member(2)],
        copies=[copy(1, 1), copy(1, 2)],
        loans=[loan(1), loan(2, member_id=2, return_date=day(-1))]
        + [loan(3, copy_no=2, member_id=2, return_date=day(0))],
    )
    cases = [
        ((2, "reopen", None, None, None, day(5)), "copy_out"),
        ((2, "member", None, None, 1), "business_key"),
        ((1, "copy", 1, 9), "unknown_copy"),
        ((1, "copy", 1, 2), None),
        ((2, "reopen", None, None, None, day(-10)), "dates"),
        ((2, "reopen", None, None, None, day(6)), None),
        ((1, "member", None, None, 2), "business_key"),
        ((1, "member", None, None, 9), "unknown_member"),
        ((1, "member", None, None, None), None),
    ]
    schema = "edit_id long, loan_id long, kind string, isbn long, copy_no long, member_id long"
    rows = [(n, *values) for n, (values, _) in enumerate(cases)] + [(99, 99, "member")]
    outcome = apply_loan_corrections(
        tables, make_df(spark, f"{schema}, due_date date", rows)
    )

    reasons = index_by(outcome.report, "edit_id", "reject_reason")
    assert reasons == {n: reason for n, (_, reason) in enumerate(cases)}
    assert multiset(
        outcome.changes["loans"].rows.drop("isbn", "loan_date", "amount_due")
    ) == multiset(
        [(1, 2, None, day(4), None), (2, 1, 2, day(6), None), (3, 2, 2, day(4), day(0))]
    )


def test_only_conflicting_corrections_are_replayed_sequentially(
    spark, library, monkeypatch
):
    returned_loans = [loan(n, member_id=n, return_date=day(-1)) for n in range(2, 40)]
    other_copy_loans = [
        loan(n, copy_no=n // 10, member_id=n, return_date=day(-1)) for n in (40, 50, 51)
    ]
    tables = library(
        members=[member(n) for n in range(1, 52)],
        copies=[copy(1, n) for n in (1, 4, 5)],
        loans=[loan(1), *returned_loans, *other_copy_loans],
    )
    replayed = []
    original_play_groups = corrections.play_groups

    def spy_play_groups(pending_df, *args):
        replayed.extend(
            row.turn for row in pending_df.filter("turn IS NOT NULL").collect()
        )
        return original_play_groups(pending_df, *args)

    monkeypatch.setattr(corrections, "play_groups", spy_play_groups)
    expected = dict.fromkeys(range(2, 40), "copy_out") | {
        40: None,
        50: None,
        51: "copy_out",
    }
    schema = "edit_id long, loan_id long, kind string, due_date date, isbn long, copy_no long"
    rows = [(n, n, "reopen", day(5)) for n in expected]
    outcome = apply_loan_corrections(
        tables, make_df(spark, f"{schema}, member_id long", rows)
    )

    assert index_by(outcome.report, "edit_id", "reject_reason") == expected
    assert replayed == [51]


def test_interdependent_corrections_match_sequential_model(strained, library):
    rng = Random(0)

    def random_key(max_key):
        return rng.choice([None, *range(max_key + 1)])

    rows_by_table = {
        "members": [member(n) for n in range(1, 5)],
        "copies": [copy(1, n) for n in range(1, 7)],
        "loans": [
            loan(
                n,
                1,
                random_key(6),
                random_key(4),
                loan_date=day(-9 - n % 2),
                return_date=return_date,
            )
            for n, return_date in enumerate([None, *[day(0)] * 4] * 8)
        ],
    }
    rows = [
        (
            n,
            rng.randrange(25),
            rng.choice(["reopen", "copy", "member"]),
            1,
            random_key(6),
            random_key(4),
            due_date,
        )
        for n, due_date in enumerate(
            rng.choices([day(-9), day(5), day(6), None], k=130)
        )
    ]
    tables = open_store(strained, library(**rows_by_table).root)
    corrections_df = make_df(strained, CORRECTION_SCHEMA, rows)
    expected = apply_corrections_sequentially(
        rows_by_table, [row.asDict() for row in corrections_df.collect()]
    )
    assert multiset(apply_loan_corrections(tables, corrections_df).report) == multiset(
        expected
    )


def test_reachable_pool_prefixes_grow_linearly_with_corrections_per_loan(
    spark, library
):
    rows = [(n, 1, ["copy", "member"][n % 2], 1, n, n) for n in range(400)]
    prefixes = find_reachable_pool_prefixes(
        library(loans=[loan(1)])["loans"], make_df(spark, CORRECTION_SCHEMA, rows)
    )
    assert prefixes.count() == 2 * 201


def test_version_diff_lists_nightly_update_changes(spark, library):
    tables = library(
        members=[member(1), member(2)],
        books=[book(1)],
        copies=[copy(1, 1)],
        loans=[loan(1, due_date=day(-3))],
        desk_requests=[request(1, "return"), request(2, "checkout", on=1)],
        key_changes=[
            {
                "change_id": 1,
                "kind": "delete",
                "target_table": "members",
                "member_id": 2,
            }
        ],
    )
    assert multiset(run_version_diff(spark, tables.root)) == multiset(
        [
            ("members", 2, None, None, "deleted", None, None),
            (
                "loans",
                1,
                None,
                None,
                "updated",
                "amount_due,return_date",
                Decimal("1.50"),
            ),
            ("loans", 2, None, None, "inserted", None, 0),
        ]
    )


def test_version_diff_compares_arbitrary_versions_by_key(spark, library):
    shared_copies = [copy(1, None), copy(None, None)]
    old_store = library(
        books=[book(1)] * 2,
        copies=[*shared_copies, copy(1, 1)],
        loans=[loan(1, amount_due=None), loan(2, amount_due=Decimal(3))],
    )
    new_store = library(
        books=[book(1, title="book 1", genre=None)],
        copies=[*shared_copies, *shared_copies, copy(1, 2)],
        book_authors=[book_author(7, 1)],
        loans=[loan(1, amount_due=Decimal("0.50"), return_date=day(0))],
    )
    old_store.publish({name: new_store[name] for name in RECORD_SPECS})
    changes = run_version_diff(spark, old_store.root, since_version=0)

    assert changes.dtypes[-1] == ("amount_change", "decimal(19,2)")
    assert multiset(changes) == multiset(
        [
            ("books", None, 1, None, "updated", "genre,title", None),
            ("copies", None, 1, 1, "deleted", None, None),
            ("copies", None, 1, 2, "inserted", None, None),
            ("book_authors", 7, 1, None, "inserted", None, None),
            (
                "loans",
                1,
                None,
                None,
                "updated",
                "amount_due,return_date",
                Decimal("0.50"),
            ),
            ("loans", 2, None, None, "deleted", None, -3),
        ]
    )


def test_edge_case_values_round_trip_when_overwriting_previous_dump(
    spark, library, tmp_path
):
    boundary_values = {
        "loan_date": date.min,
        "due_date": date.max,
        "amount_due": Decimal("-1.50"),
    }
    tables = library(
        authors=[author(n, text, text) for n, text in enumerate(EDGE_CASE_STRINGS)],
        copies=[copy(None, None)] * 2,
        loans=[loan(-(2**63), **boundary_values)],
    )
    for _ in range(2):
        report = multiset(run_dump_and_restore(spark, tables.root, str(tmp_path)))

    store = open_store(spark, str(tmp_path))
    assert all(
        multiset(store[name]) == multiset(tables[name])
        for name in ("authors", "copies", "loans")
    )
    assert len(report) == 35 and report >= multiset(
        [
            ("copies", "isbn", 2, 2, 0),
            ("holds", "status", 0, 0, 0),
            ("loans", "amount_due", 1, 0, crc32(b"-1.50")),
            ("loans", "loan_date", 1, 0, crc32(b"0001-01-01")),
            (
                "authors",
                "author_last_name",
                22,
                1,
                sum(crc32(t.encode()) for t in EDGE_CASE_STRINGS[1:]),
            ),
        ]
    )


def test_corrupt_dump_is_rejected(spark, library, tmp_path):
    (tmp_path / "part-0.csv").write_text("isbn,copy_no\n1,one\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_delimited(spark, str(tmp_path), COPIES.schema).collect()
    with pytest.raises(ValueError, match="rows of copies$"):
        require_same_rows(
            library(copies=[copy(1, 1)] * 2), library(copies=[copy(1, 1)])
        )
