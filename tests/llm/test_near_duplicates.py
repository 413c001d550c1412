import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lendframe.llm import bucket_tiles, similarity_forest
from lendframe.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lendframe.llm.sketches import SKETCH_SIZE, ShingleSets, rows_per_band
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.tables import multiset


def shingles(text, size):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_duplicates(rows, shingle_size, threshold):
    shingle_sets = {
        doc_id: shingles(text, shingle_size)
        for doc_id, text in rows
        if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    for doc_id, text in rows:
        component_id = min(groups.get(doc_id, [None]))
        yield doc_id, len(
            shingles(text, shingle_size)
        ), component_id, component_id == doc_id


def edit_random_words(text, num_edits, seed):
    words = text.split()
    for i in Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def drop_random_words(text, num_drops, seed):
    words = text.split()
    dropped_indices = Random(-seed).sample(range(len(words)), num_drops)
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.mark.parametrize("size", [1, 3, 30, 3000])
def test_sketches_are_dense_and_estimate_jaccard_similarity_at_any_set_size(size):
    texts = [
        make_numbered_words(base + shift, base + shift + 3 * size)
        for base in range(0, 400 * size, 4 * size)
        for shift in (0, size)
    ]
    sketches = ShingleSets.of(pa.array([*texts, "alone"]), 1).sketches()
    estimates = (sketches[:-1:2] == sketches[1::2]).mean(axis=1)

    assert (sketches != np.iinfo(np.uint64).max).all()
    assert estimates.mean() == pytest.approx(0.5, abs=0.02)
    assert estimates.std() < 1.2 * (0.25 / SKETCH_SIZE) ** 0.5


def test_rows_per_band_is_maximized_within_false_negative_rate():
    assert [rows_per_band(similarity, 1e-6) for similarity in (0.8, 0.85, 1.0)] == [
        4,
        5,
        128,
    ]


def test_groups_match_brute_force_with_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(bucket_tiles, "_STRIP_ROWS", 16)
    monkeypatch.setattr(similarity_forest, "_SHINGLES_PER_SHARD", 20_000)
    base = generate_text(200, 1)
    absent_base = generate_text(200, 2)
    prefix = generate_text(60, 3)
    long_text = generate_text(20_000, 4)
    texts = [base, base.upper(), base.replace(" ", "\t ")] * 5
    texts += [edit_random_words(base, 1 + n % 8, n) for n in range(60)]
    texts += [edit_random_words(absent_base, 2 + n % 3, n) for n in range(50)]
    texts += [prefix + generate_text(n % 20, n) for n in range(40)]
    texts += [make_numbered_words(5 * n, 5 * n + 100) for n in range(25)]
    texts += [
        long_text,
        edit_random_words(long_text, 400, 0),
        edit_random_words(long_text, 700, 1),
        "ONE",
        "É",
        "é",
    ]
    # One pair exactly at the threshold (17 of 20 shingles) and one just below it.
    texts += [
        make_numbered_words(900, 922),
        make_numbered_words(900, 919),
        make_numbered_words(950, 971),
        make_numbered_words(950, 968),
    ]
    Random(0).shuffle(texts)
    rows = make_edge_case_rows([*texts, None, ""])

    docs = documents(spark, rows, "component_id", "digest", "node", "kept")
    result = find_near_duplicate_groups(docs, shingle_words=3, similarity=0.85)
    assert multiset(result) == multiset(
        brute_force_duplicates(rows, 3, Fraction(85, 100))
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(300, 5)
    similar = edit_random_words(text, 3, 0)
    dissimilar = edit_random_words(text, 30, 1)
    retained_rows = [(1, similar), (4, dissimilar), (5, None), (6, None), (None, text)]
    docs = documents(
        spark, [*retained_rows, retained_rows[0], (2, text), (3, text)], "row", "repeat"
    )
    expected = [(*row, None, None, "extra", "extra") for row in retained_rows]
    assert multiset(drop_near_duplicates(docs)) == multiset(expected)


def test_duplicate_ids_are_resolved_deterministically(spark):
    tied_rows = [(1, "same text", lang) for lang in ("fr", "de", "en")]
    docs = documents(spark, [*tied_rows, (2, None), (2, "b"), (2, "a")])
    assert multiset(drop_near_duplicates(docs)) == multiset(
        [(*tied_rows[1], None), (2, "a", None, None)]
    )


def test_pair_count_scales_linearly_with_group_size(spark, monkeypatch):
    pair_counts = []
    for name in ("_verified", "likeliest_links"):

        def count_pairs(*args, original=getattr(similarity_forest, name), **kwargs):
            result = original(*args, **kwargs)
            pair_counts[-1] += result.count()
            return result

        monkeypatch.setattr(similarity_forest, name, count_pairs)
    for size in (200, 400):
        pair_counts.append(0)
        rows = [
            (
                n,
                drop_random_words(
                    edit_random_words(generate_text(200, 1), n % 6, n), n % 7, n
                ),
            )
            for n in range(size)
        ]
        groups = find_near_duplicate_groups(
            documents(spark, rows), shingle_words=3, similarity=0.85
        )
        assert multiset(groups) == multiset(
            brute_force_duplicates(rows, 3, Fraction(85, 100))
        )
        assert pair_counts[-1] < 1.5 * size
    assert pair_counts[1] < 2.4 * pair_counts[0]


@pytest.mark.parametrize("slack", [1e-6, 12], ids=["true candidates", "false ones too"])
def test_dense_chain_without_hub_merges_into_one_component_over_multiple_rounds(
    spark, monkeypatch, slack
):
    monkeypatch.setattr(bucket_tiles, "_ROUNDING", slack)
    monkeypatch.setattr(similarity_forest, "_FIRST_TRIES", 1)
    rows = [(n, make_numbered_words(2 * n, 2 * n + 100)) for n in range(150)]
    result = find_near_duplicate_groups(
        documents(spark, rows), shingle_words=3, similarity=0.85
    )
    assert set(multiset(result.select("component_id"))) == {(0,)}


def test_texts_sharing_only_a_template_are_never_paired(spark, monkeypatch):
    monkeypatch.setattr(similarity_forest, "likeliest_links", pytest.fail)
    rows = [
        (
            n,
            f"{make_numbered_words(0, 100)} {make_numbered_words(100 * n, 100 * n + 10)}",
        )
        for n in range(1, 300)
    ]
    result = find_near_duplicate_groups(
        documents(spark, rows), shingle_words=3, similarity=0.85
    )
    assert result.filter("kept").count() == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
