"""Detect and redact credentials using fixed patterns and formats inferred from examples."""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import accumulate
from math import inf, log
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from lendframe.llm.state_merging import FormatAutomaton
from lendframe.llm.tasks import WorkerSingleton, map_texts
from lendframe.operators.joins import with_group_aggregates
from lendframe.sources.scratch import materialize

Formats = Mapping[str, FormatAutomaton]
Span = tuple[str, int, int, float | None, bool]

# The last capture group of each pattern is the credential itself.
BASE_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
_MIN_ASSIGNED_LENGTH = 6
# Matches every text that a base pattern matches, and is much cheaper to evaluate.
_BASE_PREFILTER = (
    r"""(?i:passw(?:or)?d|secret|token|api_?key)["']? *[:=]|AKIA|[0-9a-f]{24}"""
)

_ALPHANUMERIC = ascii_letters + digits
_URL_SAFE = _ALPHANUMERIC + "-_"
# Publicly documented token layouts, as segments of (prefix, alphabet, random character count).
PUBLIC_LAYOUTS = {
    "aws_session_key": [("ASIA", ascii_uppercase + digits, 16)],
    "github_token": [("gh", "pousr", 1), ("_", _ALPHANUMERIC, 36)],
    "gitlab_token": [("glpat-", _URL_SAFE, 20)],
    "google_api_key": [("AIza", _URL_SAFE, 35)],
    "json_web_token": [
        ("eyJ", _URL_SAFE, 17),
        (".eyJ", _URL_SAFE, 17),
        (".", _URL_SAFE, 43),
    ],
    "npm_token": [("npm_", _ALPHANUMERIC, 36)],
    "slack_token": [
        ("xox", "bp", 1),
        *[("-", digits, 10)] * 2,
        ("-", _ALPHANUMERIC, 24),
    ],
    "stripe_key": [("sk_live_", _ALPHANUMERIC, 24)],
}

_SPAN_FIELDS = {
    "kind": "string",
    "start": "int64",
    "end": "int64",
    "log_odds": "double",
    "base": "bool",
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_EXAMPLES_TYPE = pa.list_(pa.struct({"format": "string", "value": "string"}))
# A candidate never starts or ends inside a run of these characters.
_WORD_CHARS = frozenset(_URL_SAFE + "+")
_TOKEN_CHARS = _WORD_CHARS | set("/.")
_RUN = re.compile(r"[A-Z][a-z]{2,}|[a-z]+|[A-Z]+|[0-9]+|.")
_RUN_ALPHABET_SIZES = {
    c: len(run) for run in (ascii_lowercase, ascii_uppercase, digits) for c in run
}
_RUN_CONTINUE_PROB = 0.85
_NUM_SYNTHETIC_EXAMPLES = 200


def extract_labelled_credentials(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Extract base pattern matches as training examples for :func:`infer_formats`.

    Each row has the matched ``value`` and a ``format`` named after the pattern's kind. Values that
    do not contain both letters and digits are treated as placeholders or prose and dropped.
    """

    def extract_examples(texts: pa.Array) -> pa.Array:
        examples_per_text = [
            [(f"like_{kind}", match[match.lastindex]) for kind, match in matches]
            for matches in _find_base_matches(texts)
        ]
        return pa.array(examples_per_text, _EXAMPLES_TYPE)

    extracted = docs.select(
        map_texts(text_col, _EXAMPLES_TYPE, extract_examples).alias("found")
    )
    examples = extracted.selectExpr("inline(found)")
    return examples.filter("value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]'")


def infer_formats(
    credentials: DataFrame,
    examples_per_format: int = 300,
    min_examples: int = 10,
    max_example_chars: int = 4096,
) -> Formats:
    """Fit an automaton for each ``format`` with at least ``min_examples`` distinct values.

    Each automaton is fitted to a hash-based sample of at most ``examples_per_format`` values no
    longer than ``max_example_chars``; this does not limit the length of later matches. Tasks
    downsample their own rows to about twice the sample size in total, so no single task has to
    hold all rows of a format. Null and empty values are ignored, and empty input yields no formats.
    """
    valid = credentials.select("format", "value").dropna().distinct()
    valid = materialize(
        valid.filter(f"length(value) BETWEEN 1 AND {max_example_chars}")
    )
    eligible = with_group_aggregates(valid, ["format"], n="count(*)").filter(
        f"n >= {min_examples}"
    )
    hashed = eligible.selectExpr("*", "xxhash64(value) / pow(2, 64) + 0.5 AS lot")
    examples = defaultdict(list)
    sampled = hashed.filter(f"lot * n < {2 * examples_per_format + 50}").select(
        "format", "lot", "value"
    )
    for name, _, value in sorted(sampled.collect()):
        examples[name].append(value)
    return {
        name: FormatAutomaton(values[:examples_per_format])
        for name, values in examples.items()
    }


@cache
def public_formats() -> Formats:
    """Fit automata to synthetic examples of the public layouts. No real credentials are used."""
    rng = Random(0)

    def generate_example(layout: list[tuple[str, str, int]]) -> str:
        return "".join(
            prefix + "".join(rng.choices(chars, k=n)) for prefix, chars, n in layout
        )

    return {
        name: FormatAutomaton(
            [generate_example(layout) for _ in range(_NUM_SYNTHETIC_EXAMPLES)]
        )
        for name, layout in PUBLIC_LAYOUTS.items()
    }


def infer_corpus_formats(docs: DataFrame) -> Formats:
    """Return the public formats plus those inferred from base pattern matches in ``docs``."""
    return {**public_formats(), **infer_formats(extract_labelled_credentials(docs))}


def find_secrets(
    docs: DataFrame,
    formats: Formats,
    text_col: str = "text",
    output: str = "secrets",
    min_log_odds: float = 10.0,
) -> DataFrame:
    """Add a column of secret spans with ``kind``, ``start``, ``end``, ``log_odds`` and ``base``.

    Base pattern matches are always reported. Any other run of token characters, or of a format's
    own symbols, is scored by each format whose shortest example is no longer than the run. It is
    reported if its best log-likelihood exceeds that of the background text model by at least
    ``min_log_odds``. Offsets are zero-based code point positions with an exclusive end, and spans
    are sorted by start, then kind.

    Each row, including duplicates, is scanned independently and in full, with no shuffle. Null or
    empty text has no spans, and empty input yields empty output. Other columns pass through, but
    an existing ``output`` column is overwritten.
    """
    scanner = WorkerSingleton(
        docs.sparkSession, lambda: _SecretScanner(formats, min_log_odds)
    )

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in scanner.value.scan(texts)], _SPANS_TYPE)

    return docs.withColumn(output, map_texts(text_col, _SPANS_TYPE, find_spans))


def redact_secrets(
    docs: DataFrame,
    formats: Formats,
    text_col: str = "text",
    mask: str = "[REDACTED]",
    min_log_odds: float = 10.0,
) -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` with ``mask``, merging overlapping spans.

    Null text stays null. All rows are preserved and other columns are unchanged.
    """
    scanner = WorkerSingleton(
        docs.sparkSession, lambda: _SecretScanner(formats, min_log_odds)
    )

    def redact(texts: pa.Array) -> pa.Array:
        scanned = scanner.value.scan(texts)
        masked = [
            _mask_spans(text, spans, mask) if spans else None for text, spans in scanned
        ]
        return pa.array(masked, pa.string())

    return docs.withColumn(
        text_col, coalesce(map_texts(text_col, pa.string(), redact), text_col)
    )


class _SecretScanner:
    def __init__(self, formats: Formats, min_log_odds: float) -> None:
        self._min_log_odds = min_log_odds
        self._by_first_symbol = defaultdict(list)
        for name, automaton in formats.items():
            for symbol in automaton.table[0]:
                self._by_first_symbol[symbol].append((name, automaton))
        min_length = min(
            (automaton.shortest for automaton in formats.values()), default=1
        )
        alphabets = {_TOKEN_CHARS | automaton.symbols for automaton in formats.values()}
        all_symbols = _escape_alphabet(_TOKEN_CHARS.union(*alphabets))
        self._runs = re.compile(f"(?<![{all_symbols}])[{all_symbols}]{{{min_length},}}")
        alphabets |= {
            _WORD_CHARS,
            _TOKEN_CHARS,
            *(alphabet - {"="} for alphabet in alphabets),
        }
        self._parts = [re.compile(f"(?<==)[{all_symbols}]{{{min_length},}}")] + [
            re.compile(
                f"(?<![{symbols}])(?=[{symbols}=]{{{min_length}}})[{symbols}]++=*"
            )
            for symbols in map(_escape_alphabet, alphabets)
        ]

    def scan(self, texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
        for text, matches in zip(texts.to_pylist(), _find_base_matches(texts)):
            spans = [(kind, *match.span(), None, True) for kind, match in matches]
            starts = [start for _, start, *_ in spans]
            max_ends = list(
                accumulate((end for _, _, end, *_ in spans), max, initial=0)
            )
            for kind, start, end, log_odds in self._inferred(text):
                if max_ends[bisect_right(starts, start)] < end:
                    spans.append((kind, start, end, log_odds, False))
            yield text, sorted(spans, key=lambda span: span[1])

    def _inferred(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Score each full run, falling back to its parts between delimiters such as / and dots."""
        for run in self._runs.finditer(text):
            if detection := self._judge_trimmed(run[0], run.start()):
                yield detection
            elif not _WORD_CHARS.issuperset(run[0]):
                matches = (
                    match
                    for regex in self._parts
                    for match in regex.finditer(text, *run.span())
                )
                subspans = {match.span() for match in matches} - {run.span()}
                last_end = 0
                for start, end in sorted(
                    subspans, key=lambda span: (span[0], -span[1])
                ):
                    detection = self._judge_trimmed(text[start:end], start)
                    if detection and detection[2] > last_end:
                        last_end = detection[2]
                        yield detection

    def _judge_trimmed(
        self, run: str, start: int
    ) -> tuple[str, int, int, float] | None:
        """Score a run with and without trailing dots and equals signs, which may be punctuation."""
        for candidate in dict.fromkeys([run.rstrip("."), run.rstrip(".="), run]):
            if detection := self._judge(candidate, start):
                return detection
        return None

    def _judge(self, candidate: str, start: int) -> tuple[str, int, int, float] | None:
        best_score, kind = -inf, None
        for name, automaton in self._by_first_symbol[candidate[:1]]:
            if len(candidate) >= automaton.shortest:
                if (score := automaton.log_likelihood(candidate)) > best_score:
                    best_score, kind = score, name
        if (
            kind
            and (log_odds := best_score - _background_log_likelihood(candidate))
            >= self._min_log_odds
        ):
            return kind, start, start + len(candidate), log_odds
        return None


def _escape_alphabet(alphabet: frozenset[str]) -> str:
    return re.escape("".join(sorted(alphabet)))


def _find_base_matches(texts: pa.Array) -> Iterator[list[tuple[str, re.Match]]]:
    """Yield the base pattern matches for each text, sorted by start, then kind."""
    for text in pc.if_else(
        pc.match_substring_regex(texts, _BASE_PREFILTER), texts, ""
    ).to_pylist():
        matches = [
            (kind, match)
            for kind, pattern in BASE_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[match.lastindex]) >= _MIN_ASSIGNED_LENGTH
        ]
        yield sorted(matches, key=lambda entry: entry[1].start())


def _background_log_likelihood(candidate: str) -> float:
    """Return the log-likelihood of ``candidate`` under a background model of ordinary text.

    Words, numbers and identifiers are modelled as long runs of lowercase letters, uppercase
    letters or digits.
    """
    total = 0.0
    for run in _RUN.findall(candidate):
        alphabet_size = _RUN_ALPHABET_SIZES.get(run[0], len("+/_.-"))
        stop_log_prob = log(1 - _RUN_CONTINUE_PROB) if run[0].isalnum() else 0.0
        total += (
            (len(run) - 1) * log(_RUN_CONTINUE_PROB)
            + stop_log_prob
            - len(run) * log(alphabet_size)
            - log(3)
        )
    return total


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, last_end = [], 0
    for _, start, end, *_ in spans:
        if start >= last_end:
            parts += [text[last_end:start], mask]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
