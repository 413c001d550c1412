"""Finding and masking personal data with SQL functions alone: no Python runs on the executors.

A regular expression proposes spans, a validator confirms them, and words nearby move the score.
Patterns are possessive and start only where a run of their characters starts, so that long runs
cost linear time and no stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    floor,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from lendframe.llm.tasks import text_or_empty

_SPANS_SCHEMA = (
    "array<struct<kind string, start long, end long, score double, base boolean>>"
)
_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, 0.25
# Words that mark a number as something other than personal data.
_NEGATIVE_CONTEXT_WORDS = "version|build|isbn|order|invoice|serial|sku|tracking|commit"
_PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax|téléphone|telefon|teléfono"
_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|cvv|carte|karte|tarjeta"
_IP_WORDS = "ip|ipv4|ipv6|host|server|client|address|login"


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a right Luhn check digit."""
    from_right = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    weighted = transform(
        from_right,
        lambda digit, place: when(place % 2 == 0, digit)
        .otherwise(translate(digit, "0123456789", "0246813579"))
        .cast("int"),
    )
    return aggregate(weighted, lit(0), lambda total, digit: total + digit) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number of capitals and digits passes the ISO 7064 check of an IBAN."""
    rotated = concat(substr(value, lit(5)), substring(value, 1, 4))
    characters = regexp_extract_all(rotated, lit("[A-Z0-9]"), 0)
    numbers = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )

    def shifted_in(rest: Column, number: Column) -> Column:
        return (rest * when(number < 10, 10).otherwise(100) + number) % 97

    return aggregate(numbers, lit(0), shifted_in) == 1


def _count(value: Column, characters: str) -> Column:
    return length(regexp_replace(value, f"[^{characters}]", ""))


def _is_card(value: Column) -> Column:
    return _count(value, "0-9").between(13, 19) & passes_luhn(value)


def _is_iban(value: Column) -> Column:
    return _count(value, "A-Z0-9").between(15, 34) & passes_mod97(value)


def _is_ipv4(value: Column) -> Column:
    return concat(value, lit(".")).rlike(
        r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\.){4}$"
    )


def _is_ipv6(value: Column) -> Column:
    groups = regexp_count(value, lit("[0-9A-Fa-f]+"))
    gaps = regexp_count(value, lit(":(?=:)"))
    return ((gaps == 0) & (groups == 8)) | ((gaps == 1) & groups.between(2, 7))


@dataclass(frozen=True)
class Recognizer:
    """One way to find a kind of personal data, which must include a digit or an at sign.

    Confirmed ``base`` spans stay at any score.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    base: bool = False


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        score=0.8,
        context="e-?mail|mailto|contact|courriel|correo",
        base=True,
    ),
    Recognizer(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, 0.6, _IP_WORDS, base=True
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.7, _CARD_WORDS, base=True),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _count(value, "0-9").between(9, 15),
        score=0.65,
        context=_PHONE_WORDS,
        base=True,
    ),
    # A card number that runs into other digits, such as its expiry date, or is written with dots.
    Recognizer(
        "card",
        r"(?<![0-9])[2-6][0-9]{3}(?:[ .-]?[0-9]{4}){3}(?![0-9])",
        _is_card,
        0.4,
        _CARD_WORDS,
    ),
    # A phone number without a country code.
    Recognizer(
        "phone",
        r"(?=[0-9(])(?<![\w.+-])(?:\([0-9]{2,4}\) ?|[0-9]{2,5}[ .-])[0-9]++(?:[ .-][0-9]++)*+",
        lambda value: _count(value, "0-9").between(9, 12),
        score=0.3,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){1,7}+(?!:?\w)",
        _is_ipv6,
        score=0.55,
        context=_IP_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}"
        r"(?: ?[A-Z0-9]{0,2}[0-9]|[A-Z0-9]{1,3})?\b",
        _is_iban,
        score=0.8,
        context="iban|account|bank|transfer|compte|konto|cuenta",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        score=0.5,
        context="ssn|social security|taxpayer",
    ),
)


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    output: str = "personal_data",
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add each text's spans of personal data: ``kind``, ``start``, ``end``, ``score``, ``base``.

    Offsets count code points from 0, the end is exclusive, and spans are in order of start. Those
    that are not ``base`` need ``min_score`` and must not lie inside another span. Each row is
    scanned whole and on its own, repeated rows too, with no shuffle. A null or empty text has no
    spans. Other columns pass through, except one named like ``output``, and no rows give no rows.
    """
    return docs.withColumn(output, _detect_spans(text, min_score, recognizers))


def redact_personal_data(
    docs: DataFrame,
    text: str = "text",
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each span that :func:`find_personal_data` finds by its kind, such as ``[EMAIL]``.

    Spans that overlap go together, under the kind of the first. A null text stays null, texts of
    any length are masked whole, and all rows and other columns stay as they are.
    """
    original = col(text).cast("string")

    def masked(spans: Column, characters: Column, reach: Column) -> Column:
        def piece(span: Column, at: Column) -> Column:
            gap = F.slice(
                characters, reach[at] + 1, span["start"].cast("int") - reach[at]
            )
            mask = format_string("[%s]", upper(span["kind"]))
            return when(span["start"] >= reach[at], concat(array_join(gap, ""), mask))

        rest = substr(original, element_at(reach, -1) + 1)
        return concat(array_join(transform(spans, piece), ""), rest)

    def if_any(spans: Column) -> Column:
        reach = _prefix_scan(
            array_prepend(spans["end"].cast("array<int>"), 0), greatest
        )
        # An array finds a character in constant time, and a string by walking from its start.
        parts = struct(split(original, "").alias("characters"), reach.alias("reach"))
        redacted = _let(parts, lambda it: masked(spans, it["characters"], it["reach"]))
        return when(size(spans) > 0, redacted).otherwise(original)

    return docs.withColumn(
        text, _let(_detect_spans(text, min_score, recognizers), if_any)
    )


def _detect_spans(
    text: str, min_score: float, recognizers: Sequence[Recognizer]
) -> Column:
    # One cheap scan spares most texts all the others.
    searched = when(text_or_empty(text).rlike("[0-9@]"), text_or_empty(text)).otherwise(
        ""
    )
    found = _let(
        searched,
        lambda it: concat(*(_find_validated_spans(it, r) for r in recognizers)),
    )
    likely = F.filter(found, lambda span: span["base"] | (span["score"] >= min_score))
    return _drop_nested_spans(likely)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """The matches, and the gaps that splitting leaves between them, give the offsets."""

    def spans(values: Column, gaps: Column) -> Column:
        steps = transform(values, lambda value, at: length(gaps[at]) + length(value))

        def span(end: Column, at: Column) -> Column:
            fields = struct(
                lit(recognizer.kind),
                end - length(values[at]),
                end,
                lit(recognizer.score),
                lit(recognizer.base),
            )
            return when(recognizer.confirm(values[at]), fields)

        return array_compact(
            transform(_prefix_scan(steps, lambda a, b: a + b), span)
        ).cast(_SPANS_SCHEMA)

    def if_any(values: Column) -> Column:
        found = _let(split(text, recognizer.pattern), lambda gaps: spans(values, gaps))
        return when(size(values) > 0, found).otherwise(array().cast(_SPANS_SCHEMA))

    confirmed = _let(regexp_extract_all(text, lit(recognizer.pattern), 0), if_any)
    return _let(confirmed, lambda found: _apply_context_scores(found, text, recognizer))


def _apply_context_scores(
    spans: Column, text: Column, recognizer: Recognizer
) -> Column:
    def scored(characters: Column) -> Column:
        return transform(
            spans,
            lambda span: span.withField(
                "score", _score_span(recognizer, span, characters)
            ),
        )

    return when(size(spans) > 0, _let(split(text, ""), scored)).otherwise(spans)


def _score_span(recognizer: Recognizer, span: Column, characters: Column) -> Column:
    start = span["start"].cast("int")
    end = span["end"].cast("int")
    width = least(start, lit(_CHARS_BEFORE))
    before = F.slice(characters, start - width + 1, width)
    after = F.slice(characters, end + 1, _CHARS_AFTER)
    nearby = concat_ws(" ", array_join(before, ""), array_join(after, ""))

    def mentions(words: str) -> Column:
        return nearby.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    moved = recognizer.score + _SUPPORT * mentions(recognizer.context)
    return F.round(
        least(lit(1.0), moved - _DOUBT * mentions(_NEGATIVE_CONTEXT_WORDS)), 2
    )


def _drop_nested_spans(spans: Column) -> Column:
    def sort_key(span: Column) -> Column:
        return struct(span["start"], -span["end"], ~span["base"], span.alias("span"))

    def outermost(ordered: Column, reach: Column) -> Column:
        def stays(span: Column, at: Column) -> Column:
            return span["base"] | (at == 0) | (get(reach, at - 1) < span["end"])

        return F.filter(ordered, stays)

    return _let(
        sort_array(transform(spans, sort_key))["span"],
        lambda ordered: _let(
            _prefix_scan(ordered["end"], greatest),
            lambda reach: outermost(ordered, reach),
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array by doubling strides, as appending one by one is quadratic."""

    def widen(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            totals,
            lambda total, at: when(at < stride, total).otherwise(
                combine(total, totals[at - stride])
            ),
        )

    steps = sequence(lit(0), floor(log2(size(values) + 1)))
    return aggregate(steps, values, widen)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often the lambdas in ``body`` use it."""
    return transform(array(value), body)[0]
