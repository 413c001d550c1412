import re
from collections import Counter, defaultdict
from math import ceil, floor
from random import Random

import pytest

from lendframe.llm.mixing import mix_sources, plan_mix
from lendframe.llm.queries import assign_round_robin_weights
from tests.llm.corpus import documents
from tests.support.tables import multiset, index_by, make_df

SIZES = {
    "B": [10] * 10,
    "a": [Random(n).randint(1, 40) for n in range(300)],
    "c": [20] * 100,
}
TEXTS = [("w " * size, source) for source, sizes in SIZES.items() for size in sizes]
TEXTS += [("w\v" * 5000, None), (None, None), ("", "blank"), ("no break", "a")]
ROWS = [(n, text, "en", source) for n, (text, source) in enumerate(TEXTS)]
ROWS += [ROWS[20]] * 30 + [(None, "w w", None, "a")] * 2
CONFLICTING_COLUMNS = (
    "size",
    "target",
    "copies",
    "row",
    "identity",
    "repeat",
    "weight",
)


@pytest.fixture(scope="module")
def docs(strained):
    return documents(strained, ROWS, *CONFLICTING_COLUMNS)


@pytest.fixture(scope="module")
def weights(docs):
    return assign_round_robin_weights(docs)


@pytest.fixture(scope="module")
def plan(docs, weights):
    return plan_mix(docs, weights, volume=1.5).collect()


def test_weights_are_assigned_round_robin_by_code_point_with_nulls_last(weights):
    assert index_by(weights, "source", "weight") == {
        "B": 3,
        "a": 1,
        "blank": 2,
        "c": 3,
        None: 1,
    }


def test_excess_from_capped_sources_is_redistributed(plan):
    uncapped_target = (1.5 * sum(row.size for row in plan) - 200 - 4000) / 2
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx(
        {"B": 200, "c": 4000, "blank": 0, "a": uncapped_target, None: uncapped_target}
    )
    assert {row.source: row.source_size for row in plan}[None] == 5000
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in ROWS)


def test_copies_round_sampling_rate_and_source_totals_are_near_target(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        rate = rows[0].target / (rows[0].source_size or 1)
        assert {row.copies for row in rows} <= {floor(rate), ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - rows[0].target) <= max(row.size for row in rows)


def test_copies_match_reference_systematic_sampling(docs, plan):
    rates = {row.source: row.target / (row.source_size or 1) for row in plan}
    hash_exprs = (
        "xxhash64(0, doc_id, text)",
        "pmod(xxhash64(0L, array(source)), 1048576) / 1048576",
    )
    sorted_rows = sorted(
        (len(re.findall("[^ \t-\r]+", text or "")), *rest)
        for text, *rest in docs.selectExpr(
            "text", *hash_exprs, "doc_id", "source"
        ).collect()
    )
    running_totals, expected = {}, []
    for _, _, offset, doc_id, source in sorted_rows:
        start = running_totals.get(source, offset)
        running_totals[source] = start + rates[source]
        expected.append((doc_id, floor(running_totals[source]) - floor(start)))
    assert multiset((row.doc_id, row.copies) for row in plan) == multiset(expected)


def test_mix_emits_planned_copies_regardless_of_partitioning(docs, weights, plan):
    mixed = mix_sources(docs.repartition(5), weights, volume=1.5)
    rows_by_id = {row[0]: (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in ROWS}
    assert mixed.columns == docs.columns
    assert multiset(mixed) == multiset(
        rows_by_id[row.doc_id] for row in plan for _ in range(row.copies)
    )


def test_unweighted_sources_get_no_copies_and_weighted_sources_are_capped(spark):
    docs = documents(
        spark, [(n, "w w", "en", source) for n, source in enumerate("abc")]
    )
    weights = make_df(
        spark, "source string, weight double", [("a", 1.0), ("b", None), ("z", 9.0)]
    )
    assert index_by(plan_mix(docs, weights, volume=5), "doc_id", "copies") == {
        0: 2,
        1: 0,
        2: 0,
    }
    assert mix_sources(documents(spark, []), weights).collect() == []


def test_heavily_duplicated_row_gets_planned_copies(strained):
    docs = documents(strained, ROWS + [ROWS[30]] * len(ROWS), "arrival")
    weights = assign_round_robin_weights(docs)
    plan_rows = plan_mix(docs, weights, volume=1.5).collect()
    assert {row.copies for row in plan_rows if row.doc_id == 30} == {1, 2}
    assert multiset(
        mix_sources(docs, weights, volume=1.5).select("doc_id")
    ) == multiset((row.doc_id,) for row in plan_rows for _ in range(row.copies))
