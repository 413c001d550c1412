"""Test diffing two table versions by primary key."""

from lendframe.plans.updates.versions import diff_table
from lendframe.schema import COPIES
from tests.support.plans import get_executed_operators
from tests.support.tables import multiset, copy


def test_diff_matches_rows_null_safely_on_primitive_key_columns(library):
    unchanged = [copy(1, None), copy(None, 1), copy(None, None)]
    old = library(copies=[*unchanged, copy(2, None)])
    new = library(copies=[*unchanged, copy(None, 2)] * 2)
    diff_df = diff_table(old["copies"], new["copies"], COPIES)

    sort_key_types = [
        node.sortOrder().head().dataType()
        for node in get_executed_operators(diff_df, "Sort")[1::2]
    ]
    assert {data_type.typeName() for data_type in sort_key_types} == {"long"}
    expected = [(2, None, "deleted"), (None, 2, "inserted")]
    assert multiset(diff_df.select("isbn", "copy_no", "change_kind")) == multiset(
        expected
    )
