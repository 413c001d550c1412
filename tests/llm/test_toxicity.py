from io import BytesIO

import numpy as np
import pyarrow as pa
import pytest

from lendframe.llm.queries import run_toxicity_scores
from lendframe.llm.recurrent import LABEL_NOISE_RATE, AttentiveBiGru, pool_bag_logits
from lendframe.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from lendframe.llm.window_classifier import (
    WINDOW_STRIDE,
    WINDOW_WORDS,
    WindowClassifier,
)
from lendframe.llm.word_features import (
    Features,
    LabelEvidence,
    extract_normalized_words,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.tables import multiset, make_df, read_rows

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up words used as placeholders for real insults.
INSULTS = ["zorgwit", "zorgface", "zorgbrain", "quibwax"]


def generate_toxic_text(num_words, seed):
    first = INSULTS[seed % 4]
    second = INSULTS[seed // 4 % 4]
    return f"{generate_text(num_words // 3, seed)} {first} {generate_text(num_words // 2, -seed)} {second.title()}!"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(60, n) if n % 3 == 0 else generate_text(70, n)
        for n in range(1, 400)
    ]
    labels = [(n, int((n + 1) % 3 == 0)) for n in range(len(texts))]
    labels += [
        (None, 1),
        (5000, 1),
        (0, None),
        (2, 0),
        (len(texts), 1),
        (len(texts) + 1, 1),
    ]
    docs_df = documents(spark, make_edge_case_rows(texts), "toxic", "place")
    return fit_toxicity_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))


@pytest.mark.parametrize("bags", [[0, 1, 2, 3], [0, 1, 1, 1]], ids=["alone", "in bags"])
def test_gradients_match_finite_differences(bags):
    rng = np.random.default_rng(0)
    network = AttentiveBiGru.untrained(3, 2, rng)
    network.weights = {
        name: rng.normal(size=w.shape) for name, w in network.weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0, 1, 1, 0])[: max(bags) + 1]
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]

    def compute_loss():
        logits = pool_bag_logits(network.logits(inputs, mask), bags)
        positive_term = np.logaddexp(np.log(LABEL_NOISE_RATE), logits)
        return np.mean(np.logaddexp(0, logits) - labels * positive_term)

    gradients, d_inputs = network.gradients(inputs, mask, labels, bags)
    pairs = [
        (inputs, d_inputs),
        *((network.weights[name], gradients[name]) for name in gradients),
    ]
    for values, gradient in pairs:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            values[index] -= 1e-7


def reference_window_logit(weights, vectors):
    def run_gru(direction, inputs):
        state = np.zeros(len(weights["query"]))
        for vector in inputs:
            input_proj = (
                weights["input"][direction] @ vector + weights["bias"][direction, :, 0]
            )
            input_proj, hidden_proj = np.split(input_proj, 3), np.split(
                weights["recurrent"][direction] @ state, 3
            )
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (1, 2)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[0] + reset * hidden_proj[0]
            )
            yield state

    padded = np.pad(vectors, [(0, WINDOW_WORDS - len(vectors)), (0, 0)])
    hidden_states = np.hstack(
        [[*run_gru(0, padded)], [*run_gru(1, padded[::-1])][::-1]]
    )[: len(vectors)]
    attention = np.exp(np.tanh(hidden_states @ weights["key"].T) @ weights["query"])
    return (
        attention @ hidden_states @ weights["output"] / attention.sum()
        + weights["offset"][0]
    )


def reference_score(model, text):
    weights = dict(np.load(BytesIO(model.to_bytes())))
    words = extract_normalized_words(pa.array([text]))
    rows = Features.of(words.spellings).rows_in(weights["keys"])
    word_vectors = np.hstack(
        [rows.strongest(weights["evidence"]), rows.averaged(weights["embeddings"])]
    )
    starts = range(
        0, max(len(words.ids) - WINDOW_WORDS + WINDOW_STRIDE, 1), WINDOW_STRIDE
    )
    windows = (words.ids[start : start + WINDOW_WORDS] for start in starts)
    logits = [
        reference_window_logit(weights, word_vectors[window]) for window in windows
    ]
    padded_logits = [-np.inf, *logits, -np.inf]
    peaks = [
        i
        for i, logit in enumerate(logits)
        if padded_logits[i] < logit >= padded_logits[i + 2]
    ]
    passages = (
        [logits[i] for i in peaks if 0 <= i - first_peak < 16] for first_peak in peaks
    )
    odds = max(np.exp(sorted(passage)[-4:]).sum() for passage in passages) ** 4
    return odds / (1 + odds)


def test_scores_match_reference_forward_pass_over_all_windows(model):
    texts = [
        generate_toxic_text(900, 5),
        "quibwax",
        *(generate_text(size, 6) for size in (23, 24, 25, 42, 43, 600)),
    ]
    expected = [reference_score(model, text) for text in texts]
    assert model.score(pa.array(texts)) == pytest.approx(expected, rel=1e-3)


def test_detects_toxic_passage_anywhere_in_long_text(model):
    long_text = generate_text(30_000, "long")
    passage = "zorgwit and quibwax"
    texts = [
        f"{passage} {long_text}",
        f"{long_text} {passage} {long_text}",
        f"{long_text} {passage}",
    ]
    texts += [f"{generate_text(offset, offset)} {passage}" for offset in range(60)]
    assert (
        model.score(pa.array(texts)).min() > 0.5 > model.score(pa.array([long_text]))[0]
    )


def test_character_features_detect_unseen_spellings(model):
    clean_texts = [generate_text(50, f"new {n}") for n in range(40)]
    scores = model.score(
        pa.array([*clean_texts, clean_texts[0] + " zorgwitted zorgfaces"])
    )
    assert scores[:-1].max() < min(0.5, scores[-1])


def test_ambiguous_word_is_toxic_only_when_repeated_nearby():
    def make_text(count, mean_gap, seed):
        # Randomize the gaps so the word's position in its window does not leak the label.
        gaps = np.random.default_rng(seed).integers(
            mean_gap - 9, mean_gap + 9, count + 1
        )
        return " quibwax ".join(
            generate_text(gap, (seed, part)) for part, gap in enumerate(gaps)
        )

    counts = [4, 1, 0, 0, 0] * 80
    texts = [make_text(n, 200 // (n + 1), seed) for seed, n in enumerate(counts)]
    model = WindowClassifier.fit(pa.array(texts), np.array(counts) // 4)
    single_score, scattered_score, clustered_score = model.score(
        pa.array(
            [make_text(1, 100, 1001), make_text(4, 1000, 1002), make_text(4, 40, 1003)]
        )
    )
    assert max(single_score, scattered_score) < 0.5 < clustered_score


def test_out_of_fold_evidence_excludes_own_label():
    words = extract_normalized_words(
        pa.array(["often seldom once", "often seldom", "often", "plain"])
    )
    evidence = LabelEvidence(
        words, Features.of(words.spellings), np.array([1, 1, 1, 0])
    )
    first_text_evidence = evidence.out_of_fold(np.random.default_rng(0))[:3]
    assert first_text_evidence.any(axis=1).tolist() == [True, False, False]


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [
        generate_toxic_text(500, 1),
        "",
        generate_text(30, 2),
        "quibwax",
        generate_text(700, 3),
        "!",
    ]
    unbatched_scores = [model.score(pa.array([text]))[0] for text in texts]
    assert model.score(pa.array(texts)) == pytest.approx(unbatched_scores, abs=1e-5)


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    rows = make_edge_case_rows([generate_toxic_text(40, 1001), generate_text(40, 1002)])
    docs_df = documents(spark, rows, "toxicity")
    scored_rows = score_toxicity(docs_df, model).collect()

    assert len(scored_rows) == len(rows) and all(
        0 <= row.toxicity <= 1 for row in scored_rows
    )
    assert {row.toxicity for row in scored_rows if not (row.text or "").strip()} == {0}
    assert multiset(drop_toxic(docs_df, model)) == multiset(
        (*row, None, None, "extra") for row in rows[1:]
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "one class"])
def test_drops_no_rows_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, [(0, "some words")])
    assert (
        drop_toxic(
            docs_df, fit_toxicity_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))
        ).count()
        == 1
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = run_toxicity_scores(spark, data_dir).filter("held_out").collect()
    toxic, score, predicted = np.array(
        [
            (labels[row.doc_id], row.score, row.predicted)
            for row in rows
            if row.doc_id in labels
        ]
    ).T

    assert (score[toxic == 1, None] > score[toxic == 0]).mean() > 0.95
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.02
