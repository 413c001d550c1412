import random
from itertools import product

import pytest

from lendframe.operators.ordered import (
    as_of_join,
    number_rows,
    with_running_aggregates,
    top_n_per_group,
)
from tests.support.tables import multiset, index_by, make_df


def test_row_numbers_are_consecutive_across_partitions(strained):
    values = random.Random(0).sample(range(-(10**12), 10**12), 500)
    df = make_df(strained, "value long", [(value,) for value in values]).repartition(7)
    row_numbers = index_by(number_rows(df, ["value"], "n", start=41), "value", "n")
    assert row_numbers == {value: n for n, value in enumerate(sorted(values), 41)}


def test_running_aggregates_match_reference_for_hot_null_and_regular_keys(strained):
    rng = random.Random(1)
    keys = [0] * 6 + [None] * 3 + [1, 2, 3]
    rows = [
        (seq, rng.choice(keys), rng.choice([None, *range(-50, 50)]))
        for seq in range(400)
    ]
    result_df = with_running_aggregates(
        make_df(strained, "turn int, k int, v int", rng.sample(rows, len(rows))),
        ["k"],
        ["turn"],
        before={"total": ("sum", "v"), "previous": ("max", "turn")},
        after={"v": ("min", "v")},
    )

    expected = []
    for seq, key, _ in rows:
        preceding_rows = [row for row in rows[:seq] if row[1] == key]
        values = [row[2] for row in preceding_rows if row[2] is not None]
        following_values = [
            row[2] for row in rows[seq + 1 :] if row[1] == key and row[2] is not None
        ]
        total = sum(values) if values else None
        previous = preceding_rows[-1][0] if preceding_rows else None
        expected.append(
            (seq, key, min(following_values, default=None), total, previous)
        )
    assert multiset(result_df) == multiset(expected)


@pytest.mark.parametrize("forward, strict", list(product([False, True], repeat=2)))
def test_as_of_join_matches_brute_force(strained, forward, strict):
    rng = random.Random(2)

    def make_random_rows(count):
        keys, times = [0, 0, 1, None], [None, *range(9)]
        return [(rng.choice(keys), rng.choice(times), n) for n in range(count)]

    rows = make_random_rows(80)
    events = make_random_rows(90)
    joined_df = as_of_join(
        make_df(strained, "k int, asked int, id int", rows),
        make_df(strained, "k int, at int, event int", events),
        ["k"],
        "asked",
        "at",
        "found",
        forward,
        strict,
    )

    def find_nearest_event(key, as_of):
        key_events = [
            (at, n) for k, at, n in events if None not in (key, as_of, at) and k == key
        ]
        sign = 1 if forward else -1
        candidates = [
            event for event in key_events if sign * (event[0] - as_of) >= strict
        ]
        return (min if forward else max)(candidates, default=None)

    assert index_by(joined_df, "id", "found") == {
        n: find_nearest_event(key, as_of) for key, as_of, n in rows
    }


def test_top_n_per_group_limits_before_shuffle(spark, capsys):
    df = spark.range(0, 30, 1, 3).selectExpr("id % 2 AS k", "id")
    top_df = top_n_per_group(df, ["k"], ["id DESC"], 2)
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert multiset(top_df) == multiset(
        [(0, 28, 1), (0, 26, 2), (1, 29, 1), (1, 27, 2)]
    )
