import re
from collections import Counter
from random import Random

import duckdb
import pytest

from lendframe.llm import phrase_counts
from lendframe.llm.collocations import score_collocations, top_collocations
from lendframe.llm.phrase_counts import find_frequent_phrases
from lendframe.llm.queries import COLLOCATIONS_SQL, run_collocations
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.tables import multiset, make_df

MIN_COUNT = 6
PHRASE_SCHEMA = "lang string, phrase string, size int, count long, n_words long"


def generate_rows():
    rng = Random(0)
    phrases = [
        "Once upon a\tTIME in the west",
        "Émile and ÉMILE",
        "salt and tea",
        "cut, short",
    ]
    texts = [
        f"{generate_text(30, n)}{rng.choice(phrases)} {generate_text(30, -n)}"
        for n in range(90)
    ]
    texts += [
        "ha " * 40,
        "just enough!" * MIN_COUNT,
        "too few?" * (MIN_COUNT - 1),
        ".,;:",
    ]
    texts += [generate_text(30_000, "long")]
    return [
        (*row, rng.choice(["en", "en", "und", None, ""]))
        for row in make_edge_case_rows(texts)
    ]


def reference_ngram_counts(rows):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", segment)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update(
                    (lang, *words[i : i + size]) for i in range(len(words) - size + 1)
                )
    return {key: count for key, count in counts.items() if count >= MIN_COUNT}, totals


def make_phrase_rows(rows):
    counts, totals = reference_ngram_counts(rows)
    for (lang, *words), count in counts.items():
        yield lang, " ".join(words), len(words), count, totals[lang]


def reference_ranking(rows, covered_percent, top_k):
    counts, totals = reference_ngram_counts(rows)
    for lang, total_words in totals.items():
        lang_counts = {
            key[1:]: count for key, count in counts.items() if key[0] == lang
        }
        scored = []
        for words, phrase_count in lang_counts.items():
            padded = f" {' '.join(words)} "
            superphrase_counts = (
                count
                for ngram, count in lang_counts.items()
                if padded in f" {' '.join(ngram)} " != padded
            )
            if (
                len(words) > 1
                and 100 * max(superphrase_counts, default=0)
                < covered_percent * phrase_count
            ):
                splits = [
                    (lang_counts[words[:k]], lang_counts[words[k:]])
                    for k in range(1, len(words))
                ]
                scores = [
                    1000 * phrase_count * total_words // (left * right)
                    for left, right in splits
                ]
                scored.append(
                    (
                        -min(scores),
                        -phrase_count,
                        padded[1:-1],
                        *splits[scores.index(min(scores))],
                    )
                )
        scored.sort(key=lambda row: (*row[:2], row[2].encode()))
        for rank, (score, phrase_count, phrase, left, right) in enumerate(
            scored[:top_k], 1
        ):
            yield lang, rank, phrase, -phrase_count, left, right, -score


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, generate_rows(), "shard", "phrase", "count", "size")


@pytest.mark.parametrize("shards, broadcast_phrases", [(1, 10**6), (3, 10**6), (2, 60)])
def test_phrase_counts_match_brute_force(docs, shards, broadcast_phrases):
    result = find_frequent_phrases(docs, MIN_COUNT, 5, shards, broadcast_phrases)
    assert multiset(result) == multiset(make_phrase_rows(generate_rows()))


@pytest.mark.parametrize("covered_percent", [100, 70])
def test_ranking_matches_reference(spark, covered_percent):
    phrases = make_df(spark, PHRASE_SCHEMA, make_phrase_rows(generate_rows()))
    ranked = top_collocations(score_collocations(phrases, covered_percent), 40)
    result = ranked.select(
        "lang", "rank", "phrase", "count", "left_count", "right_count", "score"
    )
    assert multiset(result) == multiset(
        reference_ranking(generate_rows(), covered_percent, 40)
    )


def test_ngram_sizes_are_interleaved_and_each_counted_for_one_cycle(spark, monkeypatch):
    original_advance = phrase_counts._advanced
    sizes_by_step = []

    def spy_advance(counters, *args):
        phrases = b"".join(row.names or b"" for row in counters.collect()).split(
            b"\xff"
        )[:-1]
        sizes_by_step.append({len(phrase.split()) for phrase in phrases})
        return original_advance(counters, *args)

    monkeypatch.setattr(phrase_counts, "_advanced", spy_advance)
    docs = documents(spark, [(n, f"to be fair. w{n}") for n in range(60)])
    find_frequent_phrases(docs, MIN_COUNT, max_words=3, shards=3)
    assert sizes_by_step == [{1}, {1, 2}, {1, 2, 3}, {2, 3}, {3}]


def test_scores_are_exact_when_products_overflow_64_bits(spark):
    total_words = 2 * 10**13 + 1
    count = 10**11 + 3
    left = 7 * 10**11 + 1
    right = 9 * 10**11 + 7
    rows = [
        ("en", "of", 1, left, total_words),
        ("en", "the", 1, right, total_words),
        ("en", "of the", 2, count, total_words),
    ]
    (result,) = score_collocations(make_df(spark, PHRASE_SCHEMA, rows)).collect()
    assert result.score == 1000 * count * total_words // (left * right)


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(COLLOCATIONS_SQL).fetchall()
    assert expected and multiset(run_collocations(spark, sample_dir)) == multiset(
        expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " . ")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_rows(spark, rows):
    phrases = find_frequent_phrases(documents(spark, rows), 1)
    assert top_collocations(score_collocations(phrases)).collect() == []
