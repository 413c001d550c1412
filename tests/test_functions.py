import unicodedata
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from lendframe import Policy
from lendframe.functions.conditions import quoted
from lendframe.functions.fines import elapsed_fine, late_fine
from lendframe.functions.text import (
    fold,
    full_name,
    full_name_or_empty,
    one_edit_patterns,
)
from tests.support.tables import multiset, index_by, make_df

# Due date, return date, fine by day of the month, fine by elapsed days.
FINE_CASES = [
    (date(2021, 4, 5), date(2021, 4, 12), Decimal("3.50"), Decimal("3.50")),
    (date(2021, 4, 5), date(2021, 4, 5), 0, 0),
    (date(2021, 4, 24), date(2021, 5, 2), 0, 4),
    (date(2020, 11, 3), date(2020, 10, 25), 11, 0),
    (date(2019, 2, 9), date(2019, 3, 20), Decimal("5.50"), Decimal("19.50")),
    (None, date(2021, 4, 12), 0, 0),
    (date(2021, 4, 5), None, 0, 0),
]


def test_fines_under_both_day_count_conventions(spark):
    dates_df = make_df(spark, "due date, back date", FINE_CASES)
    fine_cols = [
        late_fine("due", "back", Policy()),
        elapsed_fine("due", "back", Policy()),
    ]
    assert multiset(dates_df.select("due", "back", *fine_cols)) == multiset(FINE_CASES)


@pytest.mark.parametrize(
    "bad", [{"loan_cap": 0}, {"daily_fine": -1}, {"day_count": "weeks"}]
)
def test_invalid_policy_raises(bad):
    with pytest.raises(ValueError):
        Policy(**bad)


def test_full_name_with_null_part_is_null_or_empty(spark):
    names_df = make_df(
        spark, "a string, b string", [("Ada", "Moss"), ("Ada", None), ("", "")]
    )
    full_names_df = names_df.select(full_name("a", "b"), full_name_or_empty("a", "b"))
    assert multiset(full_names_df) == multiset(
        [("Ada Moss", "Ada Moss"), (None, ""), (" ", " ")]
    )


def test_fold_matches_unicode_decomposition(spark):
    texts = ["  Crème   BRÛLÉE ", "é̀", "ØŒİ", "Йод", "한글", "a\tb ", " ́ ", ""]

    def normalize(text):
        decomposed = unicodedata.normalize("NFD", text)
        unaccented = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        return " ".join(word for word in unaccented.lower().split(" ") if word)

    df = make_df(spark, "text string", zip([*texts, None])).withColumn(
        "folded", fold("text")
    )
    assert index_by(df, "text", "folded") == {
        None: None,
        **{text: normalize(text) for text in texts},
    }


def test_strings_share_pattern_iff_edit_distance_is_at_most_one(spark):
    alphabet = "a\U0001f4d8"
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product(alphabet, repeat=size)
    ]
    df = make_df(spark, "word string", zip(words)).withColumn(
        "patterns", one_edit_patterns("word")
    )
    patterns = index_by(df, "word", "patterns")

    for word in words:
        edits = product(range(len(word) + 1), (0, 1), ["", *alphabet])
        neighbors = {
            word[:pos] + inserted + word[pos + num_deleted :]
            for pos, num_deleted, inserted in edits
        }
        matches = {
            other for other in words if set(patterns[word]) & set(patterns[other])
        }
        assert matches == neighbors & set(words)


def test_quoted_text_round_trips_through_sql(spark):
    text = r"it's \n"
    assert spark.sql(f"SELECT {quoted(text)}").first()[0] == text
