"""Quality filters based on length, repetition and per-language n-gram perplexity bounds."""

from functools import reduce
from math import log
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from lendframe.llm.arrays import (
    owners,
    splitmix64,
    to_struct_array,
    utf8_bytes,
    window_hashes,
)
from lendframe.llm.kneser_ney import compute_mean_surprisal, text_key
from lendframe.llm.tasks import map_texts
from lendframe.llm.trigrams import SPLIT_BYTES, Trigrams
from lendframe.operators.joins import lookup_join, summarize
from lendframe.sources.scratch import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_METRICS_TYPE = pa.struct(dict.fromkeys([*STATISTICS, "n_spoken"], pa.int64()))
_SYMBOLS = b"#*$%&|<>"
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_REPEAT_WINDOW = 8
# Entropy cap in nats. Together with rounding to 0.001, it bounds the median's histogram size.
_MAX_NATS = 100
# Means over few words are noisy, so the band widens for short texts, doubling at this word count.
_SHORT_TEXT_WORDS = 20


def evaluate_quality(
    docs: DataFrame,
    known_good: DataFrame | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    band: tuple[float, float] = (0.25, 4.0),
) -> DataFrame:
    """Return each row's ``doc_id``, statistics, filter flags, ``lang``, perplexities and bounds.

    ``base_failed`` flags texts with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of their words in repeated 8-grams. Any other text is ``kept`` if its
    perplexities are within ``band`` times the medians for its language. A single trigram model
    covers all languages, trained on ``known_good`` if given, or else on the other half of ``docs``.

    The upper bound applies to ``perplexity`` and rejects noise and lists; standalone separators add
    to the total surprisal but not to the word count it is divided by. The lower bound rejects
    filler and applies to ``word_perplexity``, which comes from the model's lowest order and cannot
    be lowered by near-duplicates. Medians are computed over the deduplicated texts that pass the
    base rules, and the band is wider for short texts.

    Null or empty text has zero counts and null perplexity, and fails. A null language forms its own
    group, and bounds are inclusive. Long texts are never truncated, duplicate rows get the same
    result, other columns are ignored, and empty input returns an empty DataFrame.
    """
    surprisal_df = compute_mean_surprisal(docs, known_good)
    metrics = map_texts("text", _METRICS_TYPE, _compute_statistics, SPLIT_BYTES)
    metrics_df = docs.select(
        "doc_id", "lang", text_key().alias("text_key"), metrics.alias("of")
    )
    scored_df = lookup_join(
        metrics_df.select("*", "of.*").drop("of"), surprisal_df, ["text_key"]
    ).selectExpr(
        "*",
        f"least(try_divide(surprise * n_words, n_spoken), {_MAX_NATS}) AS entropy",
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
        " AS base_failed",
        "struct(lang, fold) AS peers",
    )
    scored_df = materialize(scored_df)
    deduped_df = scored_df.filter("NOT base_failed").dropDuplicates(
        ["text_key", "peers"]
    )
    medians = {
        "low": "median(round(word_surprise, 3))",
        "high": "median(round(entropy, 3))",
    }
    band_scale = try_divide(col("n_words") + _SHORT_TEXT_WORDS, "n_words")
    bounds = {
        name: col(name) + log(factor) * band_scale
        for name, factor in zip(medians, band)
    }
    joined_df = lookup_join(
        scored_df, materialize(summarize(deduped_df, ["peers"], **medians)), ["peers"]
    )
    return joined_df.withColumns(bounds).selectExpr(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "NOT base_failed AND coalesce(word_surprise >= low AND entropy <= high, false) AS kept",
        "lang",
        "IF(n_words > 0, exp(entropy), NULL) AS perplexity",
        "exp(high) AS max_perplexity",
        "exp(word_surprise) AS word_perplexity",
        "exp(low) AS min_word_perplexity",
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words, (data, text_offsets) = Trigrams.of(texts), utf8_bytes(texts)
    n_words = np.diff(words.offsets) - 2
    word_bytes = pc.binary_length(words.runs).to_numpy()[::2] * words.real
    continuation_bytes = np.diff(text_offsets) - pc.utf8_length(texts).to_numpy()
    symbol_positions = np.flatnonzero(
        reduce(or_, (data == symbol for symbol in _SYMBOLS))
    )
    return to_struct_array(
        n_words=n_words,
        word_chars=np.add.reduceat(word_bytes, words.offsets[:-1]) - continuation_bytes,
        n_symbols=_count_per_segment(symbol_positions, text_offsets),
        n_dup_lines=np.array(
            list(map(_count_repeated_lines, texts.cast(pa.binary()).to_pylist()))
        ),
        n_repeat_words=_count_per_segment(
            _find_repeated_window_words(words), words.offsets
        ),
        n_spoken=n_words
        - _count_per_segment(_find_non_alphanumeric_words(words), words.offsets),
    )


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _find_repeated_window_words(words: Trigrams) -> np.ndarray:
    # Give each boundary marker a unique hash, so windows that span texts never match another.
    hashes = words.grams[-1].copy()
    marker_idx = np.flatnonzero(~words.real)
    hashes[marker_idx] = splitmix64(marker_idx.view(np.uint64) + 1)
    windows = window_hashes(hashes, _REPEAT_WINDOW)
    windows += owners(np.diff(words.offsets)).view(np.uint64)[: len(windows)]
    sorted_windows = np.sort(windows)
    duplicates = pa.array(sorted_windows[1:][sorted_windows[1:] == sorted_windows[:-1]])
    starts = pc.indices_nonzero(pc.is_in(pa.array(windows), duplicates)).to_numpy()
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return np.flatnonzero(is_repeated)


def _find_non_alphanumeric_words(words: Trigrams) -> np.ndarray:
    """Return the indices of words that contain no letter or digit."""
    data, starts = utf8_bytes(words.runs)
    candidates = np.flatnonzero(
        ~_IS_ALPHANUMERIC.take(data.take(starts[::2])) & words.real
    )
    has_alnum = pc.match_substring_regex(
        words.runs.take(2 * candidates).cast(pa.string()), r"[\pL\pN]"
    )
    return candidates[~has_alnum.to_numpy(zero_copy_only=False)]


def _count_per_segment(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, offsets))
