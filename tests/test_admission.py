"""Test admission under multiple limits against a brute-force reference implementation."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendframe.operators import rivals
from lendframe.operators.admission import admit_in_order, with_rejection_flags
from lendframe.operators.quota import Limit
from tests.support.tables import multiset, make_df

SCHEMA = "turn long, person int, thing int, ok boolean, back long"
LIMITS = [
    Limit("person_full", ("person",), capacity=2, until="back"),
    Limit("thing_full", ("thing",), until="back"),
]


def admit_sequentially(existing_rows, batch):
    admitted, flags = list(existing_rows), []
    for seq, person, item, eligible, release_seq in batch:
        active = [row for row in admitted if row[4] is None or row[4] >= seq]
        person_full = (
            person is not None and sum(row[1] == person for row in active) >= 2
        )
        item_full = item is not None and any(row[2] == item for row in active)
        flags.append((seq, person_full, item_full))
        if eligible and not person_full and not item_full:
            admitted.append((seq, person, item, eligible, release_seq))
    return flags


def assert_same_flags(session, existing_rows, batch):
    limits = dict.fromkeys(LIMITS, make_df(session, SCHEMA, existing_rows))
    batch_df = make_df(session, SCHEMA, batch)
    flagged_df = with_rejection_flags(
        batch_df, admit_in_order(batch_df, limits, "turn", eligible="ok")
    )
    flags_df = flagged_df.select("turn", "person_full", "thing_full")
    assert multiset(flags_df) == multiset(admit_sequentially(existing_rows, batch))


claim_strategy = st.tuples(
    st.none() | st.integers(0, 2),
    st.none() | st.integers(0, 5),
    st.sampled_from([True, True, True, False, None]),
    st.none() | st.integers(0, 12),
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(claim_strategy, max_size=3),
    st.lists(claim_strategy, min_size=25, max_size=30),
)
def test_batch_admission_matches_sequential_reference(spark, existing_claims, batch):
    rows = [
        (seq, person, item, eligible, None if duration is None else seq + duration)
        for seq, (person, item, eligible, duration) in enumerate(batch)
    ]
    assert_same_flags(spark, [(None, *row) for row in existing_claims], rows)


def test_conflict_chain_exceeding_task_row_limit(strained):
    # Each row requests the item before the previous row would release it.
    chain = [(seq, None, 0, True, seq + 1) for seq in range(150)]
    assert_same_flags(strained, [], chain)


@pytest.fixture
def passes(monkeypatch):
    original, calls = rivals.play_groups, []
    monkeypatch.setattr(
        rivals, "play_groups", lambda *args: calls.append(1) or original(*args)
    )
    return calls


@pytest.mark.parametrize("count", [2, 40])
def test_independent_chains_resolve_in_one_pass(strained, passes, count):
    chains = [(seq, None, seq % count, True, seq + count) for seq in range(30 * count)]
    assert_same_flags(strained, [], chains)
    assert len(passes) == 1


@pytest.mark.parametrize("requests", [300, 3000])
def test_hot_key_at_capacity_resolves_in_bounded_passes(strained, passes, requests):
    rng = Random(0)
    batch = [
        (n, 0, rng.randrange(9), True, n + rng.randint(1, 8)) for n in range(requests)
    ]
    assert_same_flags(strained, [], batch)
    # Processing the larger batch's slices sequentially would take a hundred passes.
    assert len(passes) <= 5


def test_slices_that_depend_on_initial_state_are_chained(strained, passes):
    # Every seventh row acquires the item, so each slice has seven possible initial states.
    assert_same_flags(
        strained, [], [(seq, None, 0, True, seq + 6) for seq in range(3000)]
    )
    assert len(passes) <= 9
