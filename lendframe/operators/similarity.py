"""Set similarity joins and frequent pair mining without all-pairs comparison.

Both exclude the heaviest keys from candidate generation, then count the candidate pairs exactly.
"""

from fractions import Fraction
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from lendframe.operators.joins import (
    lookup_join,
    semi_join,
    summarize,
    salted_join,
    union_all,
    with_group_aggregates,
)
from lendframe.operators.ordered import with_running_aggregates
from lendframe.session import get_max_task_rows
from lendframe.sources.scratch import materialize

_BASKET_COLUMNS = ["owner", "occasion"]
_PAIR_COLUMNS = ["item_a", "item_b"]
_CANDIDATE_COLUMNS = ["owner", "other", "size", "other_size"]
# Use the longest MinHash band that a pair at the threshold matches with at least this probability.
_BAND_MATCH_PROBABILITY = Fraction(1, 32)
_MAX_BAND_ROWS = 16
# Sets up to this size are collected into arrays and compared directly.
_MAX_ARRAY_SET_SIZE = 1000


def find_similar_sets(
    df: DataFrame, threshold: Fraction, min_size: int = 1, miss_rate: float = 0.01
) -> DataFrame:
    """Find pairs of owners whose item sets have a Jaccard similarity of at least ``threshold``.

    Takes ``(owner, item)`` and returns ``owner_a`` < ``owner_b`` with exact ``shared`` and
    ``similarity`` values. Candidates come from :func:`generate_candidate_pairs`, so a pair whose
    rarest common item is very frequent may be missed, with probability at most ``miss_rate``.
    Identical sets are deduplicated before the search and always match each other.
    """
    set_groups = group_identical_sets(df, min_size)
    representatives = semi_join(df, set_groups.filter("owner = leader"), ["owner"])
    identical_pairs = set_groups.filter("owner <> leader").selectExpr(
        "leader AS owner",
        "leader AS other",
        "size",
        "size AS other_size",
        "size AS shared",
    )
    items = find_shared_items(representatives, min_size)
    overlaps = _with_intersection_size(
        materialize(generate_candidate_pairs(items, threshold, miss_rate)), items
    )
    similar_pairs = overlaps.filter(
        _meets_threshold_expr(threshold, "shared", "size + other_size")
    )
    pairs = materialize(similar_pairs.unionByName(identical_pairs.distinct()))
    for join_key, alias in (("owner", "a"), ("other", "b")):
        pairs = salted_join(
            pairs,
            set_groups.selectExpr(f"leader AS {join_key}", f"owner AS {alias}"),
            [join_key],
        )
    return pairs.filter("owner <> other OR a < b").selectExpr(
        "least(a, b) AS owner_a",
        "greatest(a, b) AS owner_b",
        "shared",
        "shared / (size + other_size - shared) AS similarity",
    )


def group_identical_sets(df: DataFrame, min_size: int) -> DataFrame:
    """Return each ``owner``, its set ``size``, and ``leader``, the lowest owner with the same set.

    The owner of a very large set is its own leader; the similarity search finds its duplicates.
    """
    owner_items = df.select("owner", "item").dropna().distinct()
    sized_items = with_group_aggregates(owner_items, ["owner"], size="count(*)").filter(
        f"size >= {min_size}"
    )
    is_small = f"size <= {_MAX_ARRAY_SET_SIZE}"
    items_expr = f"sort_array(collect_list(IF({is_small}, item, NULL)))"
    set_key_expr = f"struct({items_expr}, IF({is_small}, NULL, owner))"
    item_sets = materialize(
        summarize(sized_items, ["owner", "size"], contents=set_key_expr)
    )
    set_groups = with_group_aggregates(item_sets, ["contents"], leader="min(owner)")
    return materialize(set_groups.drop("contents"))


def find_shared_items(df: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's shared items, with set ``size`` and rarest-first suffix length ``rest``."""
    owner_items = materialize(
        df.filter("owner IS NOT NULL AND item IS NOT NULL").distinct()
    )
    sized_items = with_group_aggregates(owner_items, ["owner"], size="count(*)").filter(
        f"size >= {min_size}"
    )
    with_frequency = materialize(
        lookup_join(
            sized_items, summarize(owner_items, ["item"], owners="count(*)"), ["item"]
        )
    )
    ranked = with_running_aggregates(
        with_frequency, ["owner"], ["owners", "item"], after={"rest": ("sum", "1")}
    )
    return materialize(
        ranked.filter("owners > 1").selectExpr(
            "item", "size", "owner", "coalesce(rest, 0) AS rest"
        )
    )


def generate_candidate_pairs(
    items: DataFrame, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Return distinct candidate pairs of an ``owner`` and an ``other`` whose set is no smaller.

    Uses prefix filtering (Xiao et al., 2008): with each set ordered rarest item first, sufficiently
    similar sets must share an item in their prefixes. If an item is in so many prefixes that pairing
    the sets would cost more than sketching them, they are joined on MinHash LSH bands instead.
    """
    rows_per_band, num_bands = _choose_lsh_params(threshold, miss_rate)
    prefix_items = items.filter(
        f"(rest + 1) * {threshold.denominator} >= size * {threshold.numerator}"
    )
    is_probe = _meets_threshold_expr(threshold, "rest + 1", "2 * size")
    item_counts = summarize(
        prefix_items,
        ["item"],
        probing=f"count_if({is_probe})",
        probed="double(count(*))",
    )
    hot_items = materialize(
        item_counts.filter(f"probing * probed > {num_bands} * (probing + probed)")
    )

    tokens = lookup_join(prefix_items, hot_items, ["item"], "left_anti").withColumn(
        "token", xxhash64("item")
    )
    if not hot_items.isEmpty():
        hot_prefix_items = lookup_join(prefix_items, hot_items, ["item"], "left_semi")
        lsh_owners = summarize(hot_prefix_items, ["owner", "size"], rest="max(rest)")
        tokens = union_all(
            [
                tokens,
                materialize(
                    _with_minhash_bands(lsh_owners, items, rows_per_band, num_bands)
                ),
            ]
        )
    other_tokens = tokens.selectExpr(
        "token", "size AS other_size", "owner AS other", "rest AS other_rest"
    )
    matches = salted_join(tokens.filter(is_probe).drop("item"), other_tokens, ["token"])
    can_meet_threshold = _meets_threshold_expr(
        threshold, "least(rest, other_rest) + 1", "size + other_size"
    )
    is_ordered = "(size < other_size OR size = other_size AND owner < other)"
    return (
        matches.filter(f"{is_ordered} AND {can_meet_threshold}")
        .select(*_CANDIDATE_COLUMNS)
        .distinct()
    )


def _choose_lsh_params(threshold: Fraction, miss_rate: float) -> tuple[int, int]:
    """Choose the rows per band and band count that meet ``miss_rate`` for a pair at the threshold."""
    band_lengths = range(1, _MAX_BAND_ROWS + 1)
    rows_per_band = max(
        (n for n in band_lengths if threshold**n >= _BAND_MATCH_PROBABILITY), default=1
    )
    return rows_per_band, ceil(
        log(miss_rate) / log(max(1 - threshold**rows_per_band, miss_rate))
    )


def _with_minhash_bands(
    owners: DataFrame, items: DataFrame, rows_per_band: int, num_bands: int
) -> DataFrame:
    """Return one row per owner and band, with the band's MinHash values hashed into a ``token``.

    Items unique to one owner are absent from ``items``, so placeholders are generated for them.
    """
    shared_items = lookup_join(
        items.select("owner", "item"), owners, ["owner"], "inner"
    )
    owners_to_pad = summarize(shared_items, owners.columns, n="count(*)").filter(
        "n < size"
    )
    elements = union_all(
        [
            shared_items.selectExpr(*owners.columns, "xxhash64(item) AS element"),
            owners_to_pad.selectExpr(
                "*", "explode(sequence(n + 1, size)) AS place"
            ).selectExpr(*owners.columns, "xxhash64(owner, place) AS element"),
        ]
    )
    minhash_exprs = ", ".join(
        f"min(xxhash64(element, band, {row}))" for row in range(rows_per_band)
    )
    banded = elements.selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
    return summarize(
        banded, [*owners.columns, "band"], token=f"xxhash64({minhash_exprs})"
    ).drop("band")


def _with_intersection_size(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Count each pair's ``shared`` items by array intersection, or by a join for very large sets."""
    item_arrays = summarize(
        items.filter(f"size <= {_MAX_ARRAY_SET_SIZE}"),
        ["owner"],
        own="collect_list(item)",
    )
    small_pairs = lookup_join(
        candidates, item_arrays.toDF("other", "others"), ["other"], "inner"
    )
    small_pairs = lookup_join(small_pairs, item_arrays, ["owner"], "inner")
    owner_items = items.select("owner", "item")
    probes = lookup_join(
        candidates.filter(f"other_size > {_MAX_ARRAY_SET_SIZE}"),
        owner_items,
        ["owner"],
        "inner",
    )
    common_items = probes.join(
        owner_items.withColumnRenamed("owner", "other"), ["other", "item"]
    )
    return summarize(common_items, _CANDIDATE_COLUMNS, shared="count(*)").union(
        small_pairs.selectExpr(
            *_CANDIDATE_COLUMNS, "size(array_intersect(own, others))"
        )
    )


def _meets_threshold_expr(
    threshold: Fraction, overlap_expr: str, total_size_expr: str
) -> str:
    numerator = threshold.numerator
    denominator = threshold.denominator
    return f"({overlap_expr}) * {numerator + denominator} >= {numerator} * ({total_size_expr})"


def find_frequent_pairs(df: DataFrame, min_owners: int) -> DataFrame:
    """Find item pairs that co-occur in a basket for at least ``min_owners`` owners.

    Takes ``(owner, occasion, item)`` without nulls. Returns ``item_a`` < ``item_b``, the pair's
    support ``owners``, and each item's individual support ``owners_a`` and ``owners_b``.

    Heavy owners, whose baskets contain too many pairs for one task, are counted only against
    candidate pairs. A frequent pair with no light owner must have ``min_owners`` heavy ones, so
    heavy owners generate candidates only from items that at least that many of them share. The
    heaviest ``min_owners - 1`` cannot make a pair frequent by themselves and generate none.
    """
    baskets = materialize(df.select(*_BASKET_COLUMNS, "item").distinct())
    flagged_baskets = lookup_join(
        baskets, _find_heavy_owners(baskets, silent=min_owners - 1), ["owner"]
    )
    owner_items = flagged_baskets.select("item", "owner", "is_heavy").distinct()
    item_support = summarize(
        owner_items, ["item"], owners="count(*)", heavy="count(is_heavy)"
    )
    item_support = materialize(item_support.filter(f"owners >= {min_owners}"))

    candidate_items = lookup_join(
        flagged_baskets, item_support, ["item"], "inner"
    ).filter(f"is_heavy IS NULL OR NOT is_silent AND heavy >= {min_owners}")
    cooccurrences = salted_join(
        _select_pair_side(candidate_items, "a", "is_heavy"),
        _select_pair_side(candidate_items, "b"),
        _BASKET_COLUMNS,
    )
    light_owner_count = "count(DISTINCT IF(is_heavy, NULL, owner))"
    pairs = summarize(
        cooccurrences.filter("item_a < item_b"), _PAIR_COLUMNS, owners=light_owner_count
    )
    for side in "ab":
        side_support = item_support.selectExpr(
            *(f"{column} AS {column}_{side}" for column in item_support.columns)
        )
        pairs = lookup_join(pairs, side_support, [f"item_{side}"])
    candidates = materialize(
        pairs.filter(f"owners + least(heavy_a, heavy_b) >= {min_owners}")
    )

    with_heavy_counts = candidates.join(
        _count_owners(candidates, flagged_baskets.filter("is_heavy")),
        _PAIR_COLUMNS,
        "left",
    )
    totals = with_heavy_counts.withColumn("owners", expr("owners + coalesce(more, 0)"))
    return totals.filter(f"owners >= {min_owners}").select(
        *_PAIR_COLUMNS, "owners", "owners_a", "owners_b"
    )


def _find_heavy_owners(baskets: DataFrame, silent: int) -> DataFrame:
    """Return owners with too many pairs for one task, plus the top ``silent`` by pair count."""
    basket_sizes = summarize(baskets, _BASKET_COLUMNS, size="double(count(*))")
    pair_counts = summarize(basket_sizes, ["owner"], pairs="sum(size * size)")
    top_owners = pair_counts.orderBy(desc("pairs"), "owner").limit(silent)
    heavy_owners = union_all(
        [
            pair_counts.filter(f"pairs > {get_max_task_rows(baskets.sparkSession)}"),
            top_owners.selectExpr("owner", "true AS is_silent"),
        ]
    )
    flags = summarize(heavy_owners, ["owner"], is_silent="count(is_silent) > 0")
    return materialize(flags.selectExpr("*", "true AS is_heavy"))


def _select_pair_side(baskets: DataFrame, side: str, *columns: str) -> DataFrame:
    return baskets.selectExpr(*_BASKET_COLUMNS, f"item AS item_{side}", *columns)


def _count_owners(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Count each pair's owners as ``more``, probing only baskets that contain its rarer item."""
    probes = pairs.selectExpr(
        *_PAIR_COLUMNS,
        "IF(owners_a <= owners_b, item_a, item_b) AS item_rare",
        "IF(owners_a <= owners_b, item_b, item_a) AS item_common",
    )
    with_rare_item = lookup_join(
        probes, _select_pair_side(baskets, "rare"), ["item_rare"], "inner"
    )
    with_both_items = lookup_join(
        with_rare_item,
        _select_pair_side(baskets, "common"),
        [*_BASKET_COLUMNS, "item_common"],
        "left_semi",
    )
    return summarize(with_both_items, _PAIR_COLUMNS, more="count(DISTINCT owner)")
