"""Tests that compare the pruned pair searches with a brute-force all-pairs search."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from math import comb

import pytest

from lendframe.operators.similarity import (
    generate_candidate_pairs,
    group_identical_sets,
    find_frequent_pairs,
    find_shared_items,
    find_similar_sets,
)
from tests.support.tables import multiset, make_df


@pytest.mark.parametrize("min_owners", [1, 3])
def test_frequent_pairs_with_several_large_baskets(strained, min_owners):
    rng = random.Random(min_owners)
    baskets = {(owner, 0): rng.sample(range(60), 25) for owner in range(5)}
    baskets |= {(owner, 1): rng.sample(range(12), 3) for owner in range(30)}
    pair_owners = defaultdict(set)
    item_owners = defaultdict(set)
    for (owner, _), items in baskets.items():
        for item in items:
            item_owners[item].add(owner)
        for pair in combinations(sorted(items), 2):
            pair_owners[pair].add(owner)

    rows = [(*basket, item) for basket, items in baskets.items() for item in items]
    pairs_df = find_frequent_pairs(
        make_df(strained, "owner int, occasion int, item int", rows), min_owners
    )
    assert multiset(pairs_df) == multiset(
        (a, b, len(owners), len(item_owners[a]), len(item_owners[b]))
        for (a, b), owners in pair_owners.items()
        if len(owners) >= min_owners
    )


@pytest.mark.parametrize(
    "threshold, min_size", [(Fraction(1, 3), 1), (Fraction(3, 4), 4)]
)
def test_similar_sets_with_item_shared_by_all_owners(strained, threshold, min_size):
    rng = random.Random(min_size)
    sets = {
        owner: {0, *rng.sample(range(12), rng.randint(0, 9))} for owner in range(70)
    }
    rows = [
        (owner, item) for owner, items in sets.items() for item in [*items, 0, None]
    ]

    pairs_df = find_similar_sets(
        make_df(strained, "owner int, item int", rows), threshold, min_size
    )
    assert multiset(pairs_df) == multiset(
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if min(len(x), len(y)) >= min_size and len(x & y) >= threshold * len(x | y)
    )


def test_similar_sets_of_different_sizes_are_matched(spark):
    rng = random.Random(0)
    sets = {
        owner: set(rng.sample(range(30), rng.randint(5, 28))) for owner in range(60)
    }
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    pairs_df = find_similar_sets(
        make_df(spark, "owner int, item int", rows), Fraction(1, 2), 5
    )
    assert multiset(pairs_df.select("owner_a", "owner_b")) == multiset(
        (a, b)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if 2 * len(x & y) >= len(x | y)
    )


@pytest.mark.parametrize("owners", [500, 2000])
def test_popular_items_do_not_cause_quadratic_candidate_pairs(spark, owners):
    # Every owner has the same three popular items, plus two shared with exactly one other owner.
    rows = [
        (n, item)
        for n in range(owners)
        for item in (-1, -2, -3, n // 2 * 2, n // 2 * 2 + 1)
    ]
    items_df = find_shared_items(
        make_df(spark, "owner int, item int", rows), min_size=5
    )
    assert (
        generate_candidate_pairs(items_df, Fraction(1, 2), 0.01).count() == owners // 2
    )


@pytest.mark.parametrize("common, own", [(8, 5), (13, 7)])
def test_common_subset_below_threshold_generates_no_candidates(spark, common, own):
    sets = {
        n: [*range(-common, 0), *range(own * n, own * n + own)] for n in range(1000)
    }
    df = make_df(
        spark, "owner int, item int", [(n, item) for n in sets for item in sets[n]]
    )
    assert (
        generate_candidate_pairs(
            find_shared_items(df, min_size=5), Fraction(1, 2), 0.01
        ).count()
        == 0
    )


def test_sets_of_only_popular_items_are_matched_by_lsh_banding(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(50), 8)) for _ in range(3000)]
    sets += [
        {*rng.sample(sorted(items), 6), 100 + n, -1 - n}
        for n, items in enumerate(sets[:300])
    ]
    df = make_df(
        spark,
        "owner int, item int",
        [(n, x) for n, items in enumerate(sets) for x in items],
    )
    expected = multiset(
        (a, b, overlap, overlap / (16 - overlap))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if (overlap := len(x & y)) >= 6
    )

    actual = multiset(find_similar_sets(df, Fraction(1, 2), min_size=5))
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 300
    candidates_df = generate_candidate_pairs(
        find_shared_items(df, min_size=5), Fraction(1, 2), 0.01
    )
    assert candidates_df.count() < 0.1 * comb(len(sets), 2)


def test_identical_sets_are_deduplicated_and_all_pairs_are_reported(spark):
    sets = dict(
        enumerate(map(set, [range(6)] * 3 + [range(8)] * 2 + [range(1001)] * 2))
    )
    df = make_df(
        spark, "owner int, item int", [(n, item) for n in sets for item in sets[n]]
    )

    representatives_df = group_identical_sets(df, min_size=5).select("owner", "leader")
    assert multiset(representatives_df) == multiset(enumerate([0, 0, 0, 3, 3, 5, 6]))
    assert multiset(find_similar_sets(df, Fraction(1, 2), min_size=5)) == multiset(
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if 2 * len(x & y) >= len(x | y)
    )
