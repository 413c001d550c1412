"""Fixed-length feature vectors that describe a text's writing style rather than its content."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendframe.llm.arrays import Words, owners, run_starts, splitmix64, window_hashes
from lendframe.llm.tasks import map_texts

_SENTENCE_END = r"""[.!?…。！？]["'”’»)]?\s*$"""
# Word categories, each defined by a regex that may match anywhere in the word.
_WORD_PATTERNS = {
    "short_words": r"^\pL{1,3}\PL?$",
    "long_words": r".{16}",
    "letterless_words": r"^\PL+$",
    "capitalised_words": r"^\p{Lu}",
    "shouted_words": r"^\p{Lu}{2}\P{Ll}*$",
    "words_with_digits": r"\pN",
    "words_with_symbols": r"[\pS\pC#*%&@/\\_{}]|[!?]{2}",
    "clause_ends": r"[,;:]$",
    "sentence_ends": _SENTENCE_END,
}
STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "vocabulary_growth",
    *_WORD_PATTERNS,
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "lines_per_word",
    "repeated_lines",
    "unfinished_lines",
)


def with_statistics(
    docs: DataFrame, text_col: str = "text", output_col: str = "statistics"
) -> DataFrame:
    """Add an array column with the ``STATISTIC_NAMES`` values of each full text, without a shuffle.

    Ratios are square-root transformed to stabilize their variance. Null texts and texts with no
    words get all zeros. An existing ``output_col`` is overwritten; other columns are preserved.
    """

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(STATISTIC_NAMES)
        return pa.ListArray.from_arrays(offsets, compute_text_statistics(texts).ravel())

    return docs.withColumn(
        output_col,
        map_texts(text_col, pa.list_(pa.float32()), compute_batch_statistics),
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    text_indices = owners(words.counts)
    n_words = np.maximum(words.counts, 1)

    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False)[words.ids]
        return np.bincount(text_indices, values, len(texts)) / n_words

    vocab_sizes, max_frequencies = _word_frequencies(words, text_indices)
    n_lines, n_distinct_lines, n_terminated_lines = _line_counts(texts)
    ratios = [
        *(
            mean_per_text(pc.match_substring_regex(words.spellings, pattern))
            for pattern in _WORD_PATTERNS.values()
        ),
        *(
            count / n_words
            for count in (
                max_frequencies,
                *_count_repetitions(words, text_indices),
                n_lines,
            )
        ),
        *(
            (n_lines - count) / np.maximum(n_lines, 1)
            for count in (n_distinct_lines, n_terminated_lines)
        ),
    ]
    size_features = [
        np.log1p(words.counts),
        np.log1p(mean_per_text(pc.utf8_length(words.spellings))),
        np.log1p(vocab_sizes) / np.log1p(n_words),
    ]
    return np.column_stack([*size_features, *np.sqrt(ratios)]).astype(np.float32)


def _word_frequencies(
    words: Words, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word count and the highest word frequency of each text."""
    word_keys = np.sort(text_indices << 32 | words.ids)
    starts = run_starts(word_keys)
    run_text_indices = word_keys[starts] >> 32
    max_frequencies = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        max_frequencies, run_text_indices, np.diff(starts, append=len(word_keys))
    )
    return np.bincount(run_text_indices, minlength=len(words.counts)), max_frequencies


def _count_repetitions(words: Words, text_indices: np.ndarray) -> list[np.ndarray]:
    """Count consecutive duplicate words and repeated trigrams in each text."""
    word_repeats = text_indices[1:][
        (words.ids[1:] == words.ids[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    text_bits = np.uint64(len(words.counts).bit_length())
    trigrams = (
        window_hashes(splitmix64(words.ids.astype(np.uint64) + 1), 3) >> text_bits
    )
    trigrams |= text_indices[2:].view(np.uint64) << 64 - text_bits
    trigram_keys = np.sort(trigrams[text_indices[2:] == text_indices[:-2]])
    trigram_repeats = (
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 64 - text_bits
    ).view(np.int64)
    return [
        np.bincount(indices, minlength=len(words.counts))
        for indices in (word_repeats, trigram_repeats)
    ]


def _line_counts(texts: pa.Array) -> list[np.ndarray]:
    """Count each text's non-blank lines: in total, distinct, and ending in terminal punctuation."""
    line_lists = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(line_lists.flatten()), "")
    lines = line_lists.flatten().filter(is_non_blank)
    text_indices = pc.list_parent_indices(line_lists).filter(is_non_blank).to_numpy()
    distinct = (
        np.unique(text_indices << 32 | lines.dictionary_encode().indices.to_numpy())
        >> 32
    )
    terminated = text_indices[
        pc.match_substring_regex(lines, _SENTENCE_END).to_numpy(zero_copy_only=False)
    ]
    return [
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices, distinct, terminated)
    ]
