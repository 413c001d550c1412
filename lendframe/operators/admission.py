"""Admission control for an ordered batch under several limits, equivalent to row-by-row processing.

A row rejected by one limit uses no slot under the others, so each decision depends on earlier
decisions and cannot be computed with a single window. Bounds are applied first. A row is

* rejected if a limit is filled by rows already known to be admitted, and
* admitted if no limit would be full even if every earlier undecided row were admitted.

This decides most rows. The rest are split into groups of competing rows, with no pool shared
between groups. Groups are simulated in parallel, each in order, which avoids one pass per link of
a dependency chain. A group too large for one task, such as a hot member's, is split into slices
that are simulated in parallel.

Each row is expanded into *claims*, one per applicable limit, with these columns:

``turn``
    The row's position in the processing order.
``pool``
    The limit and key value whose slots the claim competes for.
``capacity``
    The number of slots in the pool, or null if this row is not checked against it.
``takes``, ``until``
    The number of slots the row occupies once admitted, and the turn after which it releases them.
``held``
    The number of slots known to be occupied by stored and admitted rows at the claim's turn.
``crowded``
    Whether the pool could be full at that turn, depending on undecided rows.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from lendframe.functions.conditions import all_present
from lendframe.operators.joins import (
    lookup_join,
    summarize,
    union_all,
    with_group_aggregates,
    with_match_flag,
)
from lendframe.operators.ordered import HotKeys, find_hot_keys, with_running_aggregates
from lendframe.operators.quota import Limit
from lendframe.operators.rivals import simulate_in_slices, with_group_ids
from lendframe.sources.scratch import materialize

_CLAIM_COLUMNS = ("turn", "pool", "capacity", "takes", "until")


def admit_in_order(
    batch: DataFrame,
    limits: Mapping[Limit, DataFrame],
    order_by: str,
    eligible: str = "true",
    atomic_by: str | None = None,
) -> DataFrame:
    """Return the checked rows that have no free slot, as ``order_by`` plus one flag per limit.

    ``limits`` maps each limit to the stored rows that count towards it. A batch row is admitted,
    and occupies its slots, if it is ``eligible`` and not in the result. ``order_by`` is a unique
    integer column. ``batch`` is read several times, so it should be materialized.

    ``atomic_by`` names an integer column that is non-decreasing in ``order_by``. Rows that share a
    value form an all-or-nothing unit, and each is also checked against the unit's earlier rows.
    """
    key_types = {
        name: dtype
        for name, dtype in batch.dtypes
        if any(name in x.key for x in limits)
    }
    pools = {
        limit: _pool(limit_no, limit, key_types)
        for limit_no, limit in enumerate(limits)
    }
    occupants = union_all(
        limit.stored_rivals(stored, batch).selectExpr(
            f"{pools[limit]} AS pool",
            "bigint(NULL) AS turn",
            "1L AS takes",
            f"bigint({limit.until}) AS until",
        )
        for limit, stored in limits.items()
    )
    stored_deltas = materialize(_compute_occupancy_deltas(occupants))
    hot = find_hot_keys(
        union_all([_build_claims(batch, pools, order_by), stored_deltas]), ["pool"]
    )

    if atomic_by:
        extra_exprs = (
            f"bigint({atomic_by}) AS unit",
            f"({eligible}) IS TRUE AS eligible",
        )
        claims = _build_claims(batch, pools, order_by, "true", *extra_exprs)
        resolved_claims = _resolve_atomic_units(claims, stored_deltas, hot)
    else:
        eligible_claims = _build_claims(batch.filter(eligible), pools, order_by)
        admitted = _get_admitted_turns(eligible_claims, stored_deltas, hot)
        flagged = with_match_flag(
            batch, admitted.toDF(order_by), [order_by], "_admitted"
        )
        resolved_claims = _build_claims(flagged, pools, order_by, "_admitted")
    slot_usage = _count_used_slots(resolved_claims, stored_deltas, hot)
    return summarize(
        slot_usage.filter("settled + rivals >= capacity").withColumnRenamed(
            "turn", order_by
        ),
        [order_by],
        **{
            limit.name: f"bool_or(pool.limit_no = {limit_no})"
            for limit_no, limit in enumerate(limits)
        },
    )


def with_rejection_flags(df: DataFrame, rejections: DataFrame) -> DataFrame:
    """Add the flags returned by :func:`admit_in_order`, defaulting to false for all other rows."""
    order_by, *flag_columns = rejections.columns
    return df.join(rejections, order_by, "left").fillna(False, flag_columns)


def _pool(limit_no: int, limit: Limit, key_types: Mapping[str, str]) -> str:
    """Build a pool key struct with the same schema for every limit, so one scan serves them all."""
    fields = [
        name if name in limit.key else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in key_types.items()
    ]
    return f"struct({limit_no} AS limit_no, {', '.join(fields)})"


def _build_claims(
    batch: DataFrame,
    pools: Mapping[Limit, str],
    order_by: str,
    can_occupy: str = "true",
    *extra_exprs: str,
) -> DataFrame:
    """Expand a batch into claims. Only rows that satisfy ``can_occupy`` can occupy a slot."""
    return union_all(
        batch.filter(all_present(limit.key)).selectExpr(
            f"bigint({order_by}) AS turn",
            f"{pool} AS pool",
            f"IF({limit.tested}, {limit.capacity}, NULL) AS capacity",
            f"bigint(({can_occupy} AND ({limit.takes})) IS TRUE) AS takes",
            f"bigint({limit.until}) AS until",
            *extra_exprs,
        )
        for limit, pool in pools.items()
    ).filter("takes > 0 OR capacity IS NOT NULL")


def _compute_occupancy_deltas(occupants: DataFrame) -> DataFrame:
    """Compute the net change in each pool's ``settled`` slot count at each ``moment``."""
    events = occupants.selectExpr(
        "pool", "stack(2, turn, takes, until, -takes) AS (moment, step)"
    )
    effective_events = events.filter("step > 0 OR moment IS NOT NULL")
    return summarize(effective_events, ["pool", "moment"], settled="sum(step)")


def _count_used_slots(
    claims: DataFrame, deltas: DataFrame, hot: HotKeys | None
) -> DataFrame:
    """Count the slots in use at each claim's turn.

    ``settled`` counts the slots from ``deltas``, and ``rivals`` those earlier claims would occupy.
    """
    releases = summarize(
        claims.filter("takes > 0 AND until IS NOT NULL"),
        ["pool", "until"],
        rivals="-sum(takes)",
    )
    timeline = union_all(
        [
            claims.selectExpr("*", "turn AS moment", "takes AS rivals"),
            releases.withColumnRenamed("until", "moment"),
            deltas,
        ]
    ).withColumn("is_move", expr("turn IS NULL"))
    aggs = {"settled": ("sum", "settled"), "rivals": ("sum", "rivals")}
    slot_usage = with_running_aggregates(
        timeline, ["pool"], ["moment", "is_move"], before=aggs, hot=hot
    )
    return slot_usage.filter("NOT is_move").selectExpr(
        *claims.columns,
        "coalesce(settled, 0) AS settled",
        "coalesce(rivals, 0) AS rivals",
    )


def _resolve_atomic_units(
    claims: DataFrame, deltas: DataFrame, hot: HotKeys
) -> DataFrame:
    """Admit each ``unit`` as a single row that occupies all its rows' slots and never releases them.

    Returns row-level claims. Claims of a rejected unit occupy no slots and get a reduced capacity
    instead.
    """
    unit_claims = with_running_aggregates(
        claims, ["pool", "unit"], ["turn"], before={"own": ("sum", "takes")}
    )
    unit_claims = materialize(
        unit_claims.withColumn("room", expr("capacity - coalesce(own, 0)"))
    )
    aggs = {"capacity": "min(room)", "takes": "sum(takes)", "until": "bigint(NULL)"}
    units = summarize(unit_claims.filter("eligible"), ["unit", "pool"], **aggs)
    admitted = _get_admitted_turns(
        units.withColumnRenamed("unit", "turn"), deltas, hot
    ).toDF("unit")
    return with_match_flag(unit_claims, admitted, ["unit"], "admitted").selectExpr(
        "turn",
        "pool",
        "IF(admitted, capacity, room) AS capacity",
        "IF(admitted, takes, 0) AS takes",
        "bigint(NULL) AS until",
    )


def _get_admitted_turns(
    claims: DataFrame, deltas: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return the ``turn`` of each admitted row."""
    bounded = materialize(
        _decide_by_bounds(
            _count_used_slots(claims.select(*_CLAIM_COLUMNS), deltas, hot)
        )
    )
    admitted = bounded.filter("verdict").select("turn")
    if bounded.filter("verdict IS NULL").isEmpty():
        return admitted
    competing = _group_competing_claims(bounded).drop("pool")
    played = simulate_in_slices(
        competing,
        _simulate_admission,
        "turn long, played boolean",
        _with_carried_over_slots,
    )
    return admitted.union(played.filter("played").select("turn"))


def _with_carried_over_slots(sliced: DataFrame, played: DataFrame) -> DataFrame:
    """Add to ``held`` the slots still occupied by rows admitted in earlier slices."""
    admitted = sliced.join(played, "turn", "left").filter(
        "coalesce(verdict, played) AND takes > 0"
    )
    occupants = admitted.selectExpr("node AS pool", "last AS turn", "takes", "until")
    deltas = materialize(
        _compute_occupancy_deltas(occupants.filter("(until <= turn) IS NOT TRUE"))
    )
    slot_usage = _count_used_slots(
        sliced.selectExpr("*", "node AS pool"), deltas, hot=None
    )
    return slot_usage.withColumn("held", expr("held + settled")).select(*sliced.columns)


def _decide_by_bounds(slot_usage: DataFrame) -> DataFrame:
    """Add each claim's known ``held`` slots, and its row's ``verdict`` if the bounds determine it."""
    bounded = slot_usage.selectExpr(
        *_CLAIM_COLUMNS,
        "settled AS held",
        "(settled + rivals >= capacity) IS TRUE AS crowded",
    )
    verdict_expr = """
        CASE WHEN bool_or(held >= capacity) OVER (PARTITION BY turn) THEN false
             WHEN NOT bool_or(crowded) OVER (PARTITION BY turn) THEN true END
    """
    return bounded.withColumn("verdict", expr(verdict_expr))


def _group_competing_claims(bounded: DataFrame) -> DataFrame:
    """Group the claims that can still affect a decision, connecting pools via undecided rows."""
    pools = summarize(
        bounded.filter("verdict IS NULL AND crowded"), ["pool"], horizon="max(turn)"
    )
    nodes = materialize(pools.withColumn("node", monotonically_increasing_id()))
    competing = lookup_join(
        bounded.filter("verdict IS NOT FALSE"), nodes, ["pool"], "inner"
    )
    competing = competing.filter("turn <= horizon AND (crowded OR takes > 0)").drop(
        "horizon"
    )
    edges = with_group_aggregates(
        competing.filter("verdict IS NULL"), ["turn"], b="min(node)"
    )
    return with_group_ids(competing, edges.selectExpr("node AS a", "b"))


def _simulate_admission(claims: list[dict]) -> Iterator[dict]:
    """Resolve undecided rows in order. ``claims`` must include all earlier competing claims."""
    used_slots, releases = Counter(), []
    for turn, row_claims in groupby(claims, itemgetter("turn")):
        row_claims = list(row_claims)
        while releases and releases[0][0] < turn:
            _, pool, slots = heapq.heappop(releases)
            used_slots[pool] -= slots
        to_check = (claim for claim in row_claims if claim["capacity"] is not None)
        has_capacity = all(
            claim["held"] + used_slots[claim["node"]] < claim["capacity"]
            for claim in to_check
        )
        if row_claims[0]["verdict"] is None:
            yield {"turn": turn, "played": has_capacity}
        for claim in row_claims if has_capacity else ():
            used_slots[claim["node"]] += claim["takes"]
            if claim["until"] is not None:
                heapq.heappush(
                    releases, (claim["until"], claim["node"], claim["takes"])
                )
