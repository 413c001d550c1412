"""DataFrame-based Bloom filters that drop non-matching rows before a join's shuffle.

A filter is a table of 64-bit words. Each key sets four bits of one word, so probing a row is one
lookup in a broadcast join. The table is capped at ``FILTER_WORDS`` rows regardless of the number
of keys: a saturated filter only passes more false positives to the exact join that follows it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from lendframe.operators.layout import should_prefilter, is_over_broadcast_limit

# The false positive rate is about 3% with four million keys, and 0.05% with one million.
FILTER_WORDS = 1 << 19

_BITS_PER_KEY = 4


def bloom_filter_rows(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in ``other``, plus false positives, without shuffling ``rows``."""
    return _apply_bloom_filter(rows, other, keys, "left_semi")


def bloom_filter_rows_any(rows: DataFrame, keys: Sequence[DataFrame]) -> DataFrame:
    """Return rows that match any DataFrame in ``keys`` on all its columns, plus false positives."""
    flagged = rows.withColumn("_found", lit(False))
    for key_df in keys:
        probed = _apply_bloom_filter(flagged, key_df, key_df.columns, "left")
        flagged = probed.selectExpr(
            *rows.columns, "_found OR _word IS NOT NULL AS _found"
        )
    return flagged.filter("_found").drop("_found")


def bloom_exclude_rows(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact complement of :func:`bloom_filter_rows`."""
    return _apply_bloom_filter(rows, other, keys, "left_anti")


def prefilter_for_join(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the rows that may join with ``batch``, unless that would be no cheaper.

    Without this, a table too large to broadcast is fully shuffled, even for a single-row batch.
    """
    return (
        bloom_filter_rows(table, batch, keys)
        if should_prefilter(table, batch)
        else table
    )


def bloom_anti_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    anti_join: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply the exact ``anti_join`` only to the rows that may match, if that saves a shuffle."""
    if not (is_over_broadcast_limit(other) and should_prefilter(rows, other)):
        return anti_join(rows)
    return bloom_exclude_rows(rows, other, keys).union(
        anti_join(bloom_filter_rows(rows, other, keys))
    )


def _apply_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Hashes depend on the data type, so cast both sides to the common type a join would compare.
    common_types = rows.select(*keys).union(other.select(*keys)).dtypes
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtype})' for key, dtype in common_types)})"
    word_index = f"shiftrightunsigned({key_hash}, 32) % {FILTER_WORDS}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    filter_df = other.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    all_bits_set = expr(f"{word_index} = _word AND ({bitmask} | _bits) = _bits")
    return rows.join(broadcast(filter_df), all_bits_set, how)
