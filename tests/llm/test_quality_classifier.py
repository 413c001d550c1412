import re
from collections import Counter
from itertools import pairwise
from math import log1p
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lendframe.llm.document_statistics import (
    STATISTIC_NAMES,
    compute_text_statistics,
    with_statistics,
)
from lendframe.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_knots,
    score_quality,
)
from lendframe.llm.queries import run_quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import index_by, make_df, read_rows

LABEL_SCHEMA = "doc_id long, quality int"
# Deliberate corruptions used to generate synthetic low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " | ".join(word for word in text.split() if len(word) > 4),
    lambda text: f"{text.split()[0]} " * 90,
]
TEXTS = [
    (
        TEXT_CORRUPTIONS[n % 3](generate_text(40 + n, n))
        if n % 4 == 0
        else generate_text(40 + n, n)
    )
    for n in range(240)
]


def test_statistics_match_their_definitions():
    texts = [
        *TEXTS[:12],
        *filter(None, EDGE_CASE_TEXTS),
        "a b c\na b c\n\nSo so so.\n",
        "",
    ]
    for text, stats in zip(texts, compute_text_statistics(pa.array(texts))):
        actual, words = dict(zip(STATISTIC_NAMES, stats)), re.findall(
            "[^ \t-\r]+", text
        )
        if not words:
            assert not stats.any()
            continue
        lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = {
            "letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
            "clause_ends": sum(word[-1] in ",;:" for word in words),
            "commonest_word": max(Counter(words).values()),
            "doubled_words": sum(a == b for a, b in pairwise(words)),
            "repeated_trigrams": len(trigrams) - len(set(trigrams)),
            "lines_per_word": len(lines),
        }
        expected = {
            name: (count / len(words)) ** 0.5 for name, count in counts.items()
        } | {
            "log_words": log1p(len(words)),
            "log_word_length": log1p(len("".join(words)) / len(words)),
            "vocabulary_growth": log1p(len(set(words))) / log1p(len(words)),
            "repeated_lines": (1 - len(set(lines)) / len(lines)) ** 0.5,
        }
        assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 4))
    scale = np.array([1.0, 2.0, 3.0, 4.0])
    features = FourierFeatures.draw(scale, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / scale) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.02


def test_isotonic_knots_match_reference_regression():
    rng = Random(0)
    labels = [float(rng.random() < n / 40) for n in range(40)]
    fitted = [
        max(min(np.mean(labels[a : b + 1]) for b in range(i, 40)) for a in range(i + 1))
        for i in range(40)
    ]
    scores, levels = fit_isotonic_knots(
        (1, float(i), label) for i, label in enumerate(labels)
    )
    assert list(levels) == pytest.approx(sorted(set(fitted)))
    assert list(scores) == [
        np.flatnonzero(np.isclose(fitted, level)).mean() for level in levels
    ]


def test_distributed_fit_matches_ridge_regression_with_leave_one_out_calibration(
    strained,
):
    labels = np.array([float((n % 4 > 0) != (n % 17 == 0)) for n in range(200)])
    stats_df = with_statistics(documents(strained, enumerate(TEXTS)).repartition(5))
    model = fit_quality_model(
        stats_df, make_df(strained, LABEL_SCHEMA, enumerate(map(int, labels))), 24
    )
    features = model.features(compute_text_statistics(pa.array(TEXTS[:200])))

    def fit_ridge(rows):
        augmented = np.vstack([features[rows], 0.3**0.5 * np.eye(48)])
        return np.linalg.lstsq(
            augmented, np.append(labels[rows] - labels.mean(), np.zeros(48))
        )[0]

    all_rows = np.arange(200)
    loo_scores = [
        labels.mean() + features[i] @ fit_ridge(all_rows != i) for i in all_rows
    ]
    knots = fit_isotonic_knots((1, *pair) for pair in sorted(zip(loo_scores, labels)))
    assert model.weights == pytest.approx(fit_ridge(all_rows))
    assert np.interp(loo_scores, *model.knots) == pytest.approx(
        np.interp(loo_scores, *knots), abs=0.03
    )


def test_scores_unlabelled_and_edge_case_rows(spark):
    rows = make_edge_case_rows([*TEXTS, generate_text(200_000, "long"), TEXTS[1]])
    labels = [(n, int(n % 4 > 0)) for n in range(160)]
    labels += [(None, 1), (161, None), (162, 7), (10**9, 0), (1, 1), (2, 0)]
    stats_df = with_statistics(documents(spark, rows, "statistics", "quality", "label"))
    scored_df = score_quality(
        stats_df, fit_quality_model(stats_df, make_df(spark, LABEL_SCHEMA, labels))
    )
    scores = index_by(scored_df.distinct(), "doc_id", "quality")

    assert scored_df.count() == len(rows) and scored_df.first().label == "extra"
    assert [scores[n] >= 0.5 for n in range(160, 240)] == [
        n % 4 > 0 for n in range(160, 240)
    ]
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[241] == pytest.approx(scores[1])
    assert scores[242] == scores[243] == scores[244] == 0


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, expected):
    stats_df = with_statistics(documents(spark, enumerate(TEXTS[:5])))
    scored_df = score_quality(
        stats_df, fit_quality_model(stats_df, make_df(spark, LABEL_SCHEMA, labels))
    )
    assert {row.quality for row in scored_df.collect()} == {expected}


def test_empty_input_returns_no_rows(spark):
    empty_df = with_statistics(documents(spark, []))
    model = fit_quality_model(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert score_quality(empty_df, model).collect() == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows_by_id = {
        row.doc_id: row for row in run_quality_scores(spark, sample_dir).collect()
    }
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    held_out = {doc_id for doc_id in labels if rows_by_id[doc_id].held_out}
    assert (
        np.mean([rows_by_id[doc_id].predicted == labels[doc_id] for doc_id in held_out])
        > 0.94
    )

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    make_df(spark, LABEL_SCHEMA, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rerun_scores = index_by(run_quality_scores(spark, str(tmp_path)), "doc_id", "score")
    assert rerun_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in rows_by_id.items()}
    )
