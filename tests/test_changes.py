from decimal import Decimal

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql.functions import col

from lendframe import Policy
from lendframe.operators.cascade import cascade_delete_keys, cascade_key_updates
from lendframe.operators.changes import assign_ids, update_where, upsert
from lendframe.plans.updates.keys import build_rekey_patches
from lendframe.schema import LOANS, RECORD_SPECS, column_defaults
from lendframe.sources.tables import from_rows
from tests.support.tables import (
    author,
    multiset,
    book,
    index_by,
    copy,
    day,
    make_df,
    book_author,
    loan,
)

DEFAULTS = column_defaults(Policy())


def test_from_rows_matches_columns_by_name_and_defaults_only_omitted_columns(spark):
    rows = [(day(-30), 5, 9), (None, "6", 9)]
    loans_df = from_rows(
        spark, LOANS, ["loan_date", "member_id", "isbn"], rows, DEFAULTS
    )
    assert loans_df.dtypes == [
        (name, dtype.simpleString()) for name, dtype in LOANS.columns.items()
    ]
    assert multiset(loans_df) == multiset(
        [
            (None, 9, None, 5, day(-30), day(14), None, Decimal(0)),
            (None, 9, None, 6, None, day(14), None, Decimal(0)),
        ]
    )


def test_from_rows_rejects_unknown_columns_and_invalid_values(spark):
    with pytest.raises(ValueError, match="loans has no column title"):
        from_rows(spark, LOANS, ["title"], [("Tide",)])
    with pytest.raises(DateTimeException):
        from_rows(spark, LOANS, ["loan_date"], [("2021-02-30",)]).collect()


def test_assign_ids_skips_ineligible_rows_without_gaps(strained):
    df = make_df(
        strained, "turn int, ok boolean", [(9, True), (2, None), (5, True), (7, False)]
    )
    ids = index_by(assign_ids(df, "id", "turn", after=10, where="ok"), "turn", "id")
    assert ids == {2: None, 5: 11, 7: None, 9: 12}


def test_update_where_evaluates_against_original_values(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (4, 3), (None, 5)])
    swapped_df = update_where(df, "a < b", {"a": col("b"), "b": col("a")})
    assert multiset(swapped_df) == multiset([(2, 1), (4, 3), (None, 5)])


def test_upsert_matches_null_keys(spark):
    target_df = make_df(spark, "k int, v int", [(1, 0), (2, 0), (None, 0)])
    updates_df = make_df(spark, "v int, k int", [(9, 2), (9, 3), (9, None)])
    assert index_by(upsert(target_df, updates_df, ["k"]), "k", "v") == {
        1: 0,
        2: 9,
        3: 9,
        None: 9,
    }


@pytest.fixture
def related(library):
    return library(
        books=[book(1), book(2, genre="Verse"), book(3, genre=None)],
        authors=[author(7)],
        book_authors=[book_author(7, 1), book_author(7, 2)],
        copies=[copy(1, 1), copy(2, 1)],
        loans=[loan(10, 1, 1), loan(11, 2, 1), loan(12, 1, None), loan(13, 1, 99)],
    )


def test_conditional_delete_cascades_to_grandchildren_but_not_orphans(related):
    deleted_keys = cascade_delete_keys(
        related, RECORD_SPECS, {"books": related["books"].filter("genre = 'Saga'")}
    )
    assert {name: keys_df.collect() for name, keys_df in deleted_keys.items()} == {
        "books": [(1,)],
        "copies": [(1, 1)],
        "book_authors": [(7, 1)],
        "loans": [(10,)],
        "holds": [],
    }


def test_two_keys_can_be_swapped_in_one_update(spark, related):
    swap_df = make_df(spark, "isbn long, new_isbn long", [(1, 2), (2, 1)])
    patches = build_rekey_patches(
        related, cascade_key_updates(related, RECORD_SPECS, "books", swap_df)
    )
    assert index_by(patches["books"].rows, "isbn", "title") == {
        2: "Book 1",
        1: "Book 2",
        3: "Book 3",
    }
    assert index_by(patches["loans"].rows, "loan_id", "isbn") == {
        10: 2,
        11: 1,
        12: 1,
        13: 1,
    }
