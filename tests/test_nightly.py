from decimal import Decimal
from pathlib import Path

import pytest

from lendframe import open_store
from lendframe.plans.loading.rebuild import run_rebuild_and_report
from lendframe.plans.updates import nightly
from lendframe.schema import RECORD_SPECS
from tests.support.tables import (
    author,
    multiset,
    table_multiset,
    book,
    copy,
    day,
    hold,
    book_author,
    literal_rows,
    loan,
    member,
    request,
    write_rows,
)

ADDRESS = {"street_no": "2", "street": "Quay", "city": "Northby"}
INSERTS = [
    ("members", {"first_name": "Bo", "last_name": "Vale", **ADDRESS}),
    ("authors", {"author_first_name": "Una", "author_last_name": "Fell"}),
    ("books", {name: str(value) for name, value in book(2).items()}),
    ("copies", {"isbn": "2", "copy_no": "1"}),
    ("book_authors", {"isbn": "2", "author_id": "2"}),
    ("loans", {"isbn": "2", "copy_no": "1", "member_id": "3"}),
    ("holds", {"isbn": "2", "copy_no": "1", "member_id": "1"}),
    ("loans", {"isbn": "two"}),
    ("maps", {}),
]
REQUESTS = [request(1, "checkout", isbn=2), request(2, "return")]
KEY_CHANGES = [
    ("delete", "members", {"member_id": 2}),
    ("rekey", "members", {"member_id": 3, "new_member_id": 30}),
    ("rekey", "books", {"isbn": 2, "new_isbn": 20}),
    ("rekey", "copies", {"isbn": 2, "copy_no": 1, "new_isbn": 2, "new_copy_no": 7}),
    ("rekey", "authors", {"author_id": 1, "new_author_id": 2}),
]


@pytest.fixture
def folder(library):
    """Input directory for a nightly run in which each feed depends on rows added by earlier feeds."""
    return library(
        members=[member(1), member(2)],
        books=[book(1)],
        authors=[author(1)],
        book_authors=[book_author(1, 1)],
        copies=[copy(1, 1)],
        loans=[loan(1, due_date=day(-7))],
        holds=[hold(1, member_id=2)],
        literal_rows=literal_rows(INSERTS),
        desk_requests=REQUESTS,
        loan_edits=[{"edit_id": 1, "loan_id": 2, "new_due_date": day(30)}],
        key_changes=[
            {"change_id": change_id, "kind": kind, "target_table": table, **keys}
            for change_id, (kind, table, keys) in enumerate(KEY_CHANGES)
        ],
    ).root


def crash(night):
    raise RuntimeError("made-up crash")


def test_nightly_update_resumes_after_crash_and_publishes_atomically_once(
    spark, folder, monkeypatch
):
    stages = nightly.STAGES
    monkeypatch.setattr(nightly, "STAGES", (*stages[:3], crash))
    with pytest.raises(RuntimeError, match="made-up crash"):
        nightly.run_nightly_update(spark, folder, output_dir=folder)
    assert open_store(spark, folder).version == 0

    # Completed stages must not run again.
    monkeypatch.setattr(nightly, "STAGES", (crash, crash, crash, *stages[3:]))
    summary = multiset(nightly.run_nightly_update(spark, folder, output_dir=folder))
    assert (
        multiset(nightly.run_nightly_update(spark, folder, output_dir=folder))
        == summary
    )

    store = open_store(spark, folder)
    assert store.version == 1 and all(name in store for name in RECORD_SPECS)
    assert multiset(store["members"].select("member_id", "first_name")) == multiset(
        [(1, "Ada"), (30, "Bo")]
    )
    assert multiset(store["copies"]) == multiset([(1, 1), (20, 7)])
    assert multiset(store["book_authors"]) == multiset([(1, 1), (2, 20)])
    assert multiset(store["holds"]) == multiset([(2, 20, 7, 1, None, "active")])
    assert multiset(store["loans"]) == multiset(
        [
            (1, 1, 1, 1, day(-10), day(-7), day(0), Decimal("3.50")),
            (2, 20, 7, 30, day(0), day(30), None, 0),
        ]
    )
    assert sum(count for action, _, _, count in summary if action == "insert") == len(
        INSERTS
    )
    assert {
        ("insert", "maps", "malformed", 1),
        ("checkout", "loans", "copy_out", 1),
        ("edit", "loans", "accepted", 1),
        ("delete", "holds", "deleted", 1),
        ("rekey", "authors", "key_taken", 1),
        ("publish", "books", "stored", 2),
    } <= set(summary)


def test_next_nightly_update_processes_only_new_rows(spark, folder, tmp_path):
    nightly.run_nightly_update(spark, folder, str(tmp_path))
    extended_requests = [*REQUESTS, request(3, "checkout", member_id=30, on=1)]
    write_rows(
        Path(folder, "desk_requests.parquet"), "desk_requests", extended_requests
    )

    summary = nightly.run_nightly_update(spark, folder, str(tmp_path))

    assert summary.filter("action <> 'publish'").collect() == [
        ("checkout", "loans", "accepted", 1)
    ]
    loans_df = open_store(spark, str(tmp_path))["loans"]
    assert multiset(loans_df.select("loan_id", "member_id")) == multiset(
        [(1, 1), (2, 30), (3, 30)]
    )


def night(spark, folder, **feeds):
    """Overwrite the given feeds, run the nightly update in place, and return the updated store."""
    for name, rows in feeds.items():
        write_rows(Path(folder, f"{name}.parquet"), name, rows)
    nightly.run_nightly_update(spark, folder, output_dir=folder)
    return open_store(spark, folder)


def test_rebuild_does_not_cause_reprocessing_or_id_reuse(spark, library):
    folder, (member_insert, *_) = library(members=[member(1)]).root, INSERTS
    member_delete = {
        "change_id": 1,
        "kind": "delete",
        "target_table": "members",
        "member_id": 3,
    }
    night(
        spark,
        folder,
        literal_rows=literal_rows([member_insert] * 2),
        key_changes=[member_delete],
    )
    run_rebuild_and_report(spark, folder, output_dir=folder)

    assert multiset(night(spark, folder)["members"].select("member_id")) == multiset(
        zip([1, 2])
    )
    members_df = night(spark, folder, literal_rows=literal_rows([member_insert] * 3))[
        "members"
    ]
    assert multiset(members_df.select("member_id")) == multiset(zip([1, 2, 4]))


def test_nightly_update_rewrites_only_folders_with_changed_rows(spark, library):
    closed_loans = [
        loan(n, loan_date=day(-20 - n), return_date=day(-15)) for n in range(100)
    ]
    folder = library(
        members=[member(1)], copies=[copy(1, 1)], loans=[*closed_loans, loan(100)]
    ).root
    first = night(spark, folder)
    history_dir, _ = first.folders("loans")

    second = night(spark, folder, desk_requests=[request(1, "return")])
    assert history_dir in second.folders("loans")
    third = night(
        spark, folder, loan_edits=[{"edit_id": 1, "loan_id": 100, "new_amount_due": 7}]
    )
    assert history_dir in third.folders("loans") and third.folders(
        "members"
    ) == first.folders("members")
    edited_loan = loan(100, return_date=day(0), amount_due=7)
    assert multiset(third["loans"]) == table_multiset(
        "loans", [*closed_loans, edited_loan]
    )
