"""Mix data sources to target weights using systematic sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lendframe.llm.tasks import text_or_empty
from lendframe.operators.joins import lookup_join, summarize
from lendframe.operators.ordered import (
    find_hot_keys,
    number_rows,
    with_running_aggregates,
)
from lendframe.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``volume`` times the corpus word count is allocated to sources in proportion to
    ``weights`` (``source``, ``weight``). Each target is capped at ``max_epochs`` times the source's
    word count, and the excess is redistributed by weight. Returns one row per input row, with
    ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Within a source, documents are sorted by size, and the cumulative sum of their expected copies
    is shifted by one random offset. A document is sampled once for each integer in its interval, so
    it gets its expected count rounded up or down, and a source deviates from its target by less
    than its longest document. The result depends on ``seed``, but not on partitioning.

    A null source is treated like any other. Sources without a positive weight or without words get
    no copies, and multiple weights for a source are summed. A null text has size 0, and texts are
    never truncated. Duplicate rows and rows with a null ID count as separate documents. Other
    columns are ignored, and empty input produces empty output.
    """
    return _compute_sampling_positions(docs, weights, volume, max_epochs, seed).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _num_copies("place").alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` according to :func:`plan_mix`, preserving all columns.

    The plan is computed from sizes alone, and the texts are shuffled once, by row hash. Rows with
    too many duplicates for a single task are spread across multiple tasks.
    """
    positions = _compute_sampling_positions(docs, weights, volume, max_epochs, seed)
    # Duplicate rows have consecutive positions, so only the first position is needed.
    plan = summarize(positions, ["identity", "rate", "offset"], first="min(place)")
    rows = docs.select(
        struct("*").alias("row"), _seeded_row_key(seed).alias("identity")
    )
    hot_keys = find_hot_keys(positions, ["identity"])
    order_by = ["identity"]
    if hot_keys.hashes is not None:
        # Only arrival order distinguishes duplicates. Materialize it so it is stable across retries.
        rows = materialize(rows.withColumn("arrival", monotonically_increasing_id()))
        order_by = ["arrival"]
    numbered = with_running_aggregates(
        rows, ["identity"], order_by, before={"repeat": ("sum", "1")}, hot=hot_keys
    )
    copies = array_repeat(lit(0), _num_copies("first + coalesce(repeat, 0)"))
    return (
        numbered.join(plan, "identity").select("row", explode(copies)).select("row.*")
    )


def _compute_sampling_positions(
    docs: DataFrame, weights: DataFrame, volume: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return each document's position in its source (``place``), with the ``rate`` and ``offset``."""
    word_count = regexp_count(text_or_empty("text"), lit(_WORD)).cast("long")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _seeded_row_key(seed).alias("identity"),
        )
    )
    # Number all rows globally with range partitioning to spread large sources across tasks.
    ordered = number_rows(doc_sizes, ["source", "size", "identity"], "number")
    numbered = ordered.selectExpr("*", "array(string(source)) AS pool")
    source_totals = summarize(
        numbered, ["pool"], source_size="sum(size)", first="min(number)"
    )
    keyed_weights = weights.selectExpr(
        "array(string(source)) AS pool", "double(weight) AS weight"
    )
    source_weights = summarize(
        keyed_weights.filter("weight > 0"), ["pool"], weight="sum(weight)"
    )
    sources = materialize(
        source_totals.join(source_weights, "pool", "left").fillna({"weight": 0.0})
    )
    rates = sources.withColumn(
        "target", _target(sources, volume, max_epochs)
    ).selectExpr(
        "*",
        "coalesce(try_divide(target, source_size), 0) AS rate",
        f"pmod(xxhash64({seed}L, pool), {1 << 20}) / {1 << 20} AS offset",
    )
    return lookup_join(numbered, rates, ["pool"], "inner").withColumn(
        "place", expr("number - first")
    )


def _target(sources: DataFrame, volume: float, max_epochs: float) -> Column:
    """Compute target word counts by water-filling: uncapped sources absorb the remaining budget."""
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * words_per_weight >= cap)
        remaining_budget = F.sum("source_size") * float(volume) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        ratio_df = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        )
        next_words_per_weight = ratio_df.first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return least(cap, col("weight") * words_per_weight)
        words_per_weight = next_words_per_weight


def _seeded_row_key(seed: int) -> Column:
    """Return a key that is equal for duplicate rows and sorts in pseudorandom order."""
    seeded_hash = xxhash64(lit(seed), "doc_id", "text")
    return struct(seeded_hash.alias("draw"), "doc_id", "source")


def _num_copies(position: str) -> Column:
    """Count the integers in a document's interval. Prefix sums are multiples of ``rate``."""
    return expr(
        f"int(floor(({position} + 1) * rate + offset) - floor(({position}) * rate + offset))"
    )
