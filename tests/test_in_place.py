"""Test that in-place updates rewrite only the partitions containing changed rows."""

from decimal import Decimal

import pytest

from lendframe import open_store
from lendframe.plans.updates.corrections import apply_loan_corrections
from lendframe.plans.updates.keys import (
    change_isbns,
    apply_key_changes,
    change_person_ids,
    delete_rows,
)
from lendframe.plans.updates.loans import merge_edits
from lendframe.plans.updates.retention import purge_reading_history
from lendframe.schema import IS_OPEN, KEY_CHANGES, LOAN_EDITS, RECORD_SPECS
from lendframe.sources.tables import from_rows
from lendframe.sources.writes import Append, Write
from tests.support.tables import (
    multiset,
    table_multiset,
    book,
    copy,
    day,
    make_df,
    loan,
    member,
)

LOANS = [
    loan(1, isbn=1, member_id=1, return_date=day(-1)),
    loan(2, isbn=1, member_id=1),
    loan(3, isbn=2, member_id=2, loan_date=day(-500), return_date=day(-400)),
    loan(4, isbn=3, member_id=3, return_date=day(-1)),
    loan(5, isbn=3, member_id=3),
]


def feed(store, spec, **values):
    return from_rows(store.spark, spec, list(values), [list(values.values())])


def key_change(store, kind, table, **keys):
    return feed(store, KEY_CHANGES, change_id=1, kind=kind, target_table=table, **keys)


def delete_member(store):
    return delete_rows(store, key_change(store, "delete", "members", member_id=2))


def rekey_member(store):
    change = key_change(store, "rekey", "members", member_id=2, new_member_id=20)
    return change_person_ids(store, change)


def rekey_book(store):
    return change_isbns(store, key_change(store, "rekey", "books", isbn=2, new_isbn=20))


def rekey_copy_and_book(store):
    copy_change = key_change(
        store, "rekey", "copies", isbn=2, copy_no=1, new_isbn=2, new_copy_no=7
    )
    book_change = key_change(store, "rekey", "books", isbn=2, new_isbn=20)
    return apply_key_changes(
        store, copy_change.union(book_change), ["copies", "books"]
    )[1]


def edit(store):
    edits = feed(store, LOAN_EDITS, edit_id=1, loan_id=3, new_amount_due=2)
    return merge_edits(store["loans"], edits)


def reopen(store):
    schema = "edit_id long, loan_id long, kind string, due_date date, isbn long, copy_no long"
    return apply_loan_corrections(
        store, make_df(store.spark, f"{schema}, member_id long", [(1, 3, "reopen")])
    )


@pytest.fixture
def store(spark, library):
    """Return a store with loans in two commits, each partitioned into open and returned loans."""
    tables = library(
        members=map(member, (1, 2, 3)),
        books=map(book, (1, 2, 3)),
        copies=[copy(isbn, 1) for isbn in (1, 2, 3)],
        loans=LOANS,
    )
    initial_write = Write(tables["loans"].filter("loan_id <= 2"), split_by=IS_OPEN)
    store_v1 = tables.publish(
        {name: tables[name] for name in RECORD_SPECS} | {"loans": initial_write}
    )
    return store_v1.publish(
        {"loans": Append(store_v1["loans"], tables["loans"].filter("loan_id > 2"))}
    )


@pytest.mark.parametrize(
    "job, change",
    [
        (delete_member, None),
        (rekey_member, {"member_id": 20}),
        (rekey_book, {"isbn": 20}),
        (rekey_copy_and_book, {"isbn": 20, "copy_no": 7}),
        (edit, {"amount_due": Decimal(2)}),
        (reopen, {"due_date": None, "return_date": None}),
        (purge_reading_history, {"member_id": None}),
    ],
)
def test_single_loan_change_rewrites_one_partition_and_preserves_partitioning(
    spark, store, job, change
):
    job(store).publish(store, store.root)
    after = open_store(spark, store.root)

    expected = [*LOANS[:2], *LOANS[3:], *([LOANS[2] | change] if change else [])]
    assert multiset(after["loans"]) == table_multiset("loans", expected)
    (rewritten,) = set(store.folders("loans")) - set(after.folders("loans"))
    assert "commit=v2" in rewritten and rewritten.endswith("live=false")
    for folder in after.folders("loans"):
        assert set(multiset(spark.read.parquet(folder).selectExpr(IS_OPEN))) == {
            ("=true" in folder,)
        }


def test_delete_rewrites_one_partition_when_tables_exceed_broadcast_threshold(
    spark, store
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    store = open_store(session, store.root)
    delete_member(store).publish(store, store.root)

    after = open_store(spark, store.root)
    assert multiset(after["loans"]) == table_multiset("loans", [*LOANS[:2], *LOANS[3:]])
    assert len(set(store.folders("loans")) & set(after.folders("loans"))) == 3


@pytest.mark.parametrize("job", [delete_member, rekey_book])
def test_cascade_report_does_not_rescan_record_tables(store, job):
    assert not any(store.root in file for file in job(store).report.inputFiles())
