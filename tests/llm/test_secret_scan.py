"""All credentials in this module are fake, randomly made up for these tests."""

import re
from base64 import b64encode
from hashlib import sha256
from math import exp, inf
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pytest

from lendframe.llm.queries import run_secret_scan
from lendframe.llm.secret_scan import (
    PUBLIC_LAYOUTS,
    _background_log_likelihood,
    infer_corpus_formats,
    find_secrets,
    infer_formats,
    public_formats,
    redact_secrets,
)
from lendframe.llm.state_merging import FormatAutomaton
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.tables import multiset, make_df

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
FRAGMENTS = [
    *"\"' =:\n\U0001f4d8",
    *(
        "token=",
        "API_Key",
        "passwd: ",
        "ſecret=",
        "toKen=",
        "abc",
        "AKIA",
        "ABCD2345" * 2,
    ),
    "0123456789ab",
    "0123456789abcdef01234567",
]


def random_string(alphabet, length, seed):
    return "".join(Random(str(seed)).choices(alphabet, k=length))


def ticket(seed):
    return f"tk-{random_string(digits, 8, seed)}-{random_string(ascii_uppercase + digits, 24, seed)}"


def added_spans(spark, texts, formats):
    rows = find_secrets(
        documents(spark, enumerate(texts), "secrets"), formats
    ).collect()
    spans = ((row.text, span) for row in rows for span in row.secrets if not span.base)
    return multiset((span.kind, text[span.start : span.end]) for text, span in spans)


def test_state_merging_learns_format_prefix_and_two_loops():
    automaton = FormatAutomaton([ticket(n) for n in range(300)])

    assert len(automaton.table) <= 8
    for transitions in automaton.table:
        assert sum(
            exp(log_prob) for _, log_prob in transitions.values()
        ) == pytest.approx(1)
    assert all(automaton.log_likelihood(ticket(-n)) > -inf for n in range(1, 50))
    for malformed in (ticket(0).lower(), ticket(0)[1:], "tk-ABCDEFGH-" + "A" * 24):
        assert automaton.log_likelihood(malformed) == -inf


def test_base_spans_match_reference_patterns(spark, tmp_path):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(600)]
    rows = make_edge_case_rows(
        [*texts, "x" * 10**6 + " token=abcdef", "secret: abc123\n" * 5000]
    )
    documents(spark, rows, "spans").write.parquet(str(tmp_path / "documents.parquet"))

    def expected_summary(doc_id, text):
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in filter(is_valid, re.finditer(pattern, text or ""))
        ]
        serialized = ",".join(
            f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return doc_id, *counts, sha256(serialized.encode()).hexdigest()

    report_df = run_secret_scan(spark, str(tmp_path))
    assert multiset(report_df.drop("spans")) == multiset(
        expected_summary(*row) for row in rows
    )


def test_detects_public_formats_without_keyword_and_ignores_ordinary_text(spark):
    tokens = {
        name: "".join(
            prefix + random_string(alphabet, n, name + prefix)
            for prefix, alphabet, n in layout
        )
        for name, layout in PUBLIC_LAYOUTS.items()
    }
    texts = [f"use {token}." for token in tokens.values()]
    texts += [
        f"https://host.example/{tokens['github_token']}/raw",
        f"token={tokens['npm_token']}",
    ]
    texts += [generate_text(3000, 0), "ASIAPACIFICHEADQUARTERS"]
    texts += ["npm_configurationFileNameForTheWholeProjectTree"]
    expected = [*tokens.items(), ("github_token", tokens["github_token"])]
    assert added_spans(spark, texts, public_formats()) == multiset(expected)


def test_detects_corpus_inferred_format_without_keyword(spark):
    labelled_texts = [
        f"secret = {ticket(n)} and password: changeme" for n in range(100)
    ]
    formats = infer_corpus_formats(documents(spark, enumerate(labelled_texts)))
    texts = [f"pasted {ticket(-1)} here", "changemechangemechangemechangemechangeme"]
    assert added_spans(spark, texts, formats) == multiset([("like_assign", ticket(-1))])


@pytest.mark.parametrize(
    "key",
    [
        lambda seed: f"pin-{random_string(digits, 6, seed)}",
        lambda seed: b64encode(Random(seed).randbytes(32)).decode(),
        lambda seed: f"id={random_string(digits, 8, seed)}:{random_string(ascii_uppercase, 8, seed)}",
    ],
    ids=["short", "padded", "other symbols"],
)
def test_candidate_length_and_alphabet_are_derived_from_formats(spark, key):
    formats = {**public_formats(), "own": FormatAutomaton([key(n) for n in range(300)])}
    templates = ["pasted {} here", "use {}.", "value={}", "({})"]
    npm_token = "npm_" + random_string(ascii_letters + digits, 36, 0)
    texts = [template.format(key(300)) for template in templates] + [f"a={npm_token}=b"]

    expected = [("own", key(300))] * len(templates) + [("npm_token", npm_token)]
    assert added_spans(spark, texts, formats) == multiset(expected)
    redacted_df = redact_secrets(documents(spark, enumerate(texts)), formats).select(
        "text"
    )
    assert multiset(redacted_df) == multiset(
        (template.format("[REDACTED]"),) for template in [*templates, "a={}=b"]
    )


def test_format_inference_requires_ten_distinct_examples(spark):
    rows = [("common", random_string(ascii_letters, 20, n)) for n in range(10)]
    rows += [("rare", "abc123")] * 20 + [(None, "abc123"), ("rare", None)]
    assert list(infer_formats(make_df(spark, "format string, value string", rows))) == [
        "common"
    ]


@pytest.mark.parametrize("length", [24, 300])
def test_ten_examples_suffice_to_detect_unseen_keys_without_false_positives(
    spark, length
):
    keys = [
        f"acme_{random_string(ascii_letters + digits, length, n)}" for n in range(510)
    ]
    examples_df = make_df(
        spark, "format string, value string", [("acme", key) for key in keys[:10]]
    )
    clean_texts = [
        generate_text(5000, 0),
        "the acme_corporation_annual_report_2020 of acme_holdings",
    ]
    texts = [*(f"see {key} now" for key in keys[10:]), *clean_texts]

    detected = {
        value for _, value in added_spans(spark, texts, infer_formats(examples_df))
    }
    assert detected <= set(keys) and len(detected) >= 0.95 * 500


def test_large_format_sampling_is_independent_of_partitioning(spark):
    examples_df = make_df(
        spark, "format string, value string", [("tk", ticket(n)) for n in range(2000)]
    )
    single_partition, multi_partition = (
        infer_formats(examples_df.repartition(n), 40)["tk"] for n in (1, 7)
    )
    assert (
        single_partition.table
        == multi_partition.table
        != infer_formats(examples_df, 80)["tk"].table
    )


def test_inferred_spans_match_brute_force_scoring(spark):
    formats = {
        **public_formats(),
        "ticket": FormatAutomaton([ticket(n) for n in range(30)]),
    }
    rng, words = (
        Random(0),
        generate_text(200, 0).replace(".", "").replace(",", "").split(),
    )
    for n, layout in enumerate([*PUBLIC_LAYOUTS.values()] * 6):
        token = "".join(
            prefix + random_string(alphabet, size, n)
            for prefix, alphabet, size in layout
        )
        words += [
            token,
            token[:-1],
            token[:4] + token[4:].lower(),
            f"x{token}",
            ticket(-n),
        ]
    words = [word for word in words if "." not in word]
    texts = [" ".join(rng.choices(words, k=9)) for _ in words]

    def reference_spans(text):
        for word in text.split():
            eligible = {
                name: fmt for name, fmt in formats.items() if len(word) >= fmt.shortest
            }
            scores = [
                (fmt.log_likelihood(word), name) for name, fmt in eligible.items()
            ]
            if scores and max(scores)[0] - _background_log_likelihood(word) >= 10:
                yield max(scores)[1], word

    expected = multiset(span for text in texts for span in reference_spans(text))
    assert len(expected) > 50 and added_spans(spark, texts, formats) == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text_with_secrets = f"\U0001f4d8 token={random_string('0123456789abcdef', 40, 0)} or AKIA{'X2' * 8}, done"
    docs_df = documents(spark, make_edge_case_rows([text_with_secrets]), "secrets")
    expected = make_edge_case_rows(["\U0001f4d8 [REDACTED] or [REDACTED], done"])
    assert multiset(
        redact_secrets(docs_df, public_formats()).select("doc_id", "text")
    ) == multiset(expected)

    empty_df = documents(spark, [])
    assert redact_secrets(empty_df, infer_corpus_formats(empty_df)).collect() == []
