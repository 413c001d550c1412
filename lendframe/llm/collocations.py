"""Collocation ranking of frequent phrases by lift, the ratio of observed to expected frequency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from lendframe.operators.joins import lookup_join, summarize, with_group_aggregates
from lendframe.operators.ordered import number_rows

_SCORE_SQL = """(1000 * CAST(count AS DECIMAL(38)) * n_words)
    DIV (CAST(left_count AS DECIMAL(38)) * right_count)"""


def score_collocations(phrases_df: DataFrame, covered_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases from ``find_frequent_phrases``, excluding subsumed phrases.

    Each split of a phrase scores 1000 times the ratio of the phrase's count to its expected count
    if the two parts were independent, floored in exact arithmetic. The lowest-scoring split (the
    earliest on a tie) determines ``score``, ``left_count`` and ``right_count``. A phrase is
    subsumed if a longer frequent phrase contains it and has at least ``covered_percent`` percent
    of its count.
    """
    candidates_df = phrases_df.filter("size > 1")
    # Checking one-word extensions is enough: any subsumed phrase is also subsumed by one of them.
    sub_expr = "explode(transform(array(size - 1, 1 - size), n -> substring_index(phrase, ' ', n)))"
    subphrases_df = phrases_df.filter("size > 2").selectExpr(
        "lang", f"{sub_expr} AS phrase", "count"
    )
    extension_counts_df = summarize(
        subphrases_df, ["lang", "phrase"], longer="max(count)"
    )
    unsubsumed_df = candidates_df.join(
        extension_counts_df, ["lang", "phrase"], "left"
    ).filter(f"(100 * longer >= {covered_percent} * count) IS NOT TRUE")

    splits_df = unsubsumed_df.selectExpr(
        *phrases_df.columns, "explode(sequence(1, size - 1)) AS cut"
    )
    for side, num_words in (("left", "cut"), ("right", "cut - size")):
        counts_df = phrases_df.selectExpr(
            "lang", "phrase AS part", f"count AS {side}_count"
        )
        parts_df = splits_df.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {num_words})")
        )
        splits_df = lookup_join(parts_df, counts_df, ["lang", "part"])
    min_split = f"min(struct({_SCORE_SQL} AS score, cut, left_count, right_count))"
    return summarize(splits_df, phrases_df.columns, weakest=min_split).select(
        *phrases_df.columns, "weakest.*"
    )


def top_collocations(scored_df: DataFrame, per_language: int = 2000) -> DataFrame:
    """Return the top collocations for each language, with a 1-based ``rank``.

    Rows are ranked by descending score, descending count, then phrase in byte order. A global
    range-partitioned sort avoids the skew of processing the largest language in a single task.
    """
    order_by = ["lang", desc("score"), desc("count"), "phrase"]
    numbered_df = with_group_aggregates(
        number_rows(scored_df, order_by, "place"), ["lang"], first="min(place)"
    )
    ranked_df = numbered_df.selectExpr(*scored_df.columns, "place - first + 1 AS rank")
    return ranked_df.filter(f"rank <= {per_language}")
