"""All addresses and numbers here are synthetic or published examples that belong to no one."""

import re
from hashlib import sha256
from random import Random

import pytest

from lendframe.llm.personal_data import find_personal_data, redact_personal_data
from lendframe.llm.queries import run_personal_data
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.tables import multiset

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"0129..--  +()@_a\n\U0001f4d8",
    *(
        "255",
        "256",
        "007",
        "10.0.0.1",
        "x@y.example",
        "+1 (555) 010-0199",
        CARD_NUMBER,
        "4222222222222",
    ),
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans_by_text(spark, texts):
    result_df = find_personal_data(
        documents(spark, enumerate(texts), "personal_data", "span")
    )
    return {row.text: row.personal_data for row in result_df.collect()}


def test_base_spans_match_reference_patterns(spark, tmp_path):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(600)]
    rows = make_edge_case_rows(
        [*texts, "a@b.example_c@d.example", "1.2.3.4.5.6.7.8 999.1.2.3.4"]
    )
    documents(spark, rows, "spans").write.parquet(str(tmp_path / "documents.parquet"))

    def expected_summary(doc_id, text):
        spans = reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return doc_id, *counts, sha256(serialized.encode()).hexdigest()

    report_df = run_personal_data(spark, str(tmp_path))
    assert multiset(report_df.drop("spans")) == multiset(
        expected_summary(*row) for row in rows
    )


def test_added_spans_depend_on_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "pay DE89370400440532013000.": [("iban", "DE89370400440532013000")],
        "pay GB82 WEST 1234 5698 7654 33 now": [],
        "SSN 219-09-9999": [("ssn", "219-09-9999")],
        "SSN 000-09-9999": [],
        "invoice 219-09-9999": [],
        "call (555) 010-0199": [("phone", "(555) 010-0199")],
        "lot (555) 010-0199": [],
        "call +1 (555) 010-0199": [("phone", "+1 (555) 010-0199")],
        f"Visa {CARD_NUMBER} 12 2030": [("card", CARD_NUMBER)],
        f"rows {CARD_NUMBER} 12 2030": [],
        f"Visa {CARD_NUMBER}": [("card", CARD_NUMBER)],
        "from 2001:db8::8a2e:370:7334 at 12:30:45": [("ip", "2001:db8::8a2e:370:7334")],
    }
    spans = spans_by_text(spark, cases)
    assert {
        text: [(s.kind, text[s.start : s.end]) for s in spans[text]] for text in cases
    } == cases


def test_context_adjusts_score_without_dropping_base_spans(spark):
    spans = spans_by_text(
        spark, ["server 10.0.0.1", "see 10.0.0.1", "version 10.0.0.1"]
    )
    scores = {text.split()[0]: span.score for text, (span,) in spans.items()}
    assert scores == pytest.approx({"server": 0.95, "see": 0.6, "version": 0.35})


def test_context_extends_past_adjacent_matches_up_to_window_limit(spark):
    phone_a = "555-010-0198"
    phone_b = "555-010-0199"
    dotted_card = CARD_NUMBER.replace(" ", ".")
    cases = {
        f"phone: {phone_a}, {phone_b}": [phone_a, phone_b],
        f"phone: 12-34, {phone_b}": [phone_b],
        f"{phone_a}, {phone_b} fax": [phone_a, phone_b],
        f"card {dotted_card}, {dotted_card}": [dotted_card, dotted_card],
        f"phone {phone_a}" + "\U0001f4d8" * 22 + phone_b: [phone_a, phone_b],
        f"phone {phone_a}" + "\U0001f4d8" * 23 + phone_b: [phone_a],
        phone_a + "\U0001f4d8" * 17 + "fax": [phone_a],
        phone_a + "\U0001f4d8" * 18 + "fax": [],
    }
    spans = spans_by_text(spark, cases)
    assert {
        text: [text[s.start : s.end] for s in spans[text]] for text in cases
    } == cases


def test_handles_long_runs_and_many_spans_without_truncation(spark):
    runs = [run * 100_000 + " x@y.example" for run in ("a", "1", "1 ", "a.")]
    many_emails = "x@y.example " * 5000
    long_email = "x@y" + ".z" * 100_000
    spans = spans_by_text(spark, [*runs, many_emails, long_email])

    assert all(
        spans[text][-1][:3] == ("email", len(text) - 11, len(text)) for text in runs
    )
    assert [span[:3] for span in spans[many_emails]] == reference_spans(many_emails)
    assert spans[long_email][0].end == len(long_email)


def test_plan_has_no_python_udf_or_shuffle_and_empty_input_returns_no_rows(
    spark, sample_dir, capsys
):
    run_personal_data(spark, sample_dir).explain()
    assert not re.findall("Python|Arrow|Exchange", capsys.readouterr().out)
    assert spans_by_text(spark, []) == {}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "\U0001f4d8 ann@mail.example or 192.0.2.7, é": "\U0001f4d8 [EMAIL] or [IP], é",
        "+1 555 010 0199@mail.example!": "[PHONE]!",
        "bo@mail.example " * 3000: "[EMAIL] " * 3000,
    }
    redacted_df = redact_personal_data(
        documents(spark, make_edge_case_rows(cases), "reach")
    )
    assert multiset(redacted_df) == multiset(
        (*row, None, None, "extra") for row in make_edge_case_rows(cases.values())
    )
    assert redact_personal_data(documents(spark, [])).collect() == []
