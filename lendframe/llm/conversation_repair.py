"""Minimum-cost repair of conversations so that user and assistant turns alternate.

Each conversation is split into *parts* with a bounded number of turns; most need only one. The
parts of a long conversation are searched in parallel for every possible entry and exit state.
Applying the same search recursively to those results resolves the state at each part boundary.
Each part is then repaired independently, and the combined result is globally optimal.
"""

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendframe.llm.branch_and_bound import Transition, Step, find_min_cost_route
from lendframe.llm.turn_edits import (
    END,
    START,
    UNUSABLE,
    compose_steps,
    best_repair,
    build_steps,
)
from lendframe.operators.joins import lookup_join, summarize, with_group_aggregates
from lendframe.operators.ordered import with_running_aggregates
from lendframe.sources.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")

_STEP_SCHEMA = "array<array<struct<cost: long, audit: string, state: int>>>"
_REPAIR_SCHEMA = """struct<cost: long, audit: string,
    survivors: array<struct<edit: string, place: int, role: string>>>"""
_REPAIRED_TURNS_SQL = """transform(repair.survivors, s -> struct(
    turns[s.place].turn AS turn,
    coalesce(s.role, turns[s.place].role) AS role,
    coalesce(turns[s.place].text, '') AS text,
    s.edit))"""
_WHITESPACE_SQL = r"' \t\n\u000B\u000C\r'"
_FAULT_SQL = f"""CASE WHEN btrim(t.text, {_WHITESPACE_SQL}) = '' THEN 'blank'
                  WHEN t.is_repeat THEN 'duplicate'
                  WHEN right(btrim(t.text, {_WHITESPACE_SQL}), 1) NOT IN ('.', '!', '?') THEN 'truncated'
             END"""
_ROLE_INITIAL_SQL = "IF(left(t.role, 1) IN ('s', 'u', 'a'), left(t.role, 1), 'o')"
_TURN_SYMBOL_SQL = f"""CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial)
                   ELSE '{UNUSABLE}' END"""
_ILLEGAL_TRANSITION_SQL = "concat(left(t.previous_role, 1), '/', left(t.role, 1)) NOT IN ('s/u', 'u/a', 'a/u')"


def repair_conversations(turns: DataFrame, part_turns: int = 32) -> DataFrame:
    """Repair turns (``conv_id``, ``turn``, ``role``, ``text``) and return one row per part.

    A valid conversation is either empty or an optional system turn followed by user/assistant
    pairs. Roles are identified by their first letter. Edit costs are 0 to keep a turn (K), 1 to
    switch its role (R), 2 to delete it (D) and 5 to insert an empty turn (I). Blank turns and
    duplicates of an earlier role and text are always deleted. Retaining a turn that does not end
    in a period, question mark or exclamation mark costs an extra 5. Ties between minimum-cost
    repairs are broken by the lexicographic order of their edit codes.

    Read the result with :func:`repaired_turns`, :func:`repair_report` or :func:`repaired_digests`.
    ``part_turns`` limits the number of turns collected per row and does not affect their output.

    A null role or text is treated as a single space, and texts are never truncated. Null turn
    numbers sort first and ties are ordered by role and text, so a repeated row counts as a
    duplicate. Rows with a null ``conv_id`` and extra columns are ignored. Empty input produces
    empty output.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    fill_exprs = (
        f"coalesce(string({name}), ' ') AS {name}" for name in ("role", "text")
    )
    turns_df = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id", "bigint(turn) AS turn", *fill_exprs
    )
    part_counts_df = summarize(
        turns_df, ["conv_id"], parts=f"(count(*) - 1) DIV {part_turns} + 1"
    )
    long_convs_df = materialize(part_counts_df.where("parts > 1"))
    if long_convs_df.isEmpty():
        parts = _group_short_conversations(turns_df)
    else:
        split_df = _split_long_conversations(
            lookup_join(turns_df, long_convs_df, ["conv_id"], "inner"), part_turns
        )
        parts = _group_short_conversations(
            lookup_join(turns_df, long_convs_df, ["conv_id"], "left_anti")
        ).unionByName(split_df)

    repair_col = _make_memoized_udf(best_repair, _REPAIR_SCHEMA)(
        "letters", "entry", "goal"
    )
    return parts.withColumn("repair", repair_col).selectExpr(
        "conv_id",
        "part",
        "parts",
        "array_min(turns.turn) AS first_turn",
        "array_max(turns.turn) AS last_turn",
        "size(filter(turns, t -> NOT t.turn <=> t.previous_turn)) AS distinct_turns",
        *(
            f"size(filter(faults, fault -> fault = '{fault}')) AS {fault}"
            for fault in FAULTS
        ),
        f"size(filter(turns, t -> {_ILLEGAL_TRANSITION_SQL})) AS illegal",
        "repair.cost",
        "repair.audit",
        f"{_REPAIRED_TURNS_SQL} AS repaired",
    )


def repaired_turns(parts: DataFrame) -> DataFrame:
    """Return the repaired turns with their new zero-based ``turn``, ``source_turn`` and ``edit``."""
    single_part_df = parts.where("parts = 1").selectExpr(
        "conv_id", "repaired", "0L AS earlier"
    )
    offset_aggs = {"earlier": ("sum", "size(repaired)")}
    multi_part_df = with_running_aggregates(
        parts.where("parts > 1"), ["conv_id"], ["part"], before=offset_aggs
    )
    exploded_df = single_part_df.union(
        multi_part_df.select(*single_part_df.columns)
    ).selectExpr("*", "posexplode(repaired)")
    return exploded_df.selectExpr(
        "conv_id",
        "coalesce(earlier, 0) + pos AS turn",
        "col.role",
        "col.text",
        "col.turn AS source_turn",
        "col.edit",
    )


def repair_report(parts: DataFrame) -> DataFrame:
    """Return fault counts and the repair's ``cost`` and ``audit`` trail for each conversation.

    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between
    adjacent turns. A turn is counted only under the first fault that applies, in the order
    ``blank``, ``duplicate``, ``truncated``.
    """
    return summarize(
        parts,
        ["conv_id"],
        gaps="coalesce(max(last_turn) - min(first_turn) + 1 - sum(distinct_turns), 0)",
        **{name: f"sum({name})" for name in (*FAULTS, "illegal", "cost")},
        audit="listagg(audit) WITHIN GROUP (ORDER BY part)",
    )


def repaired_digests(parts: DataFrame) -> DataFrame:
    """Return ``repaired_sha256``, the hash of each repaired conversation's ``role:text`` lines.

    SHA-256 digests cannot be merged, so the parts of a long conversation are hashed incrementally
    in order.
    """

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["conv_id"], batch["lines"])
        )
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            digest = sha256()
            for i, lines in enumerate(
                filter(None, (row[1].as_py() for row in conv_rows))
            ):
                digest.update(b"\n" * bool(i) + lines)
            yield pa.record_batch(
                {"conv_id": [conv_id], "repaired_sha256": [digest.hexdigest()]}
            )

    lines_expr = r"binary(array_join(transform(repaired, t -> concat(t.role, ':', t.text)), '\n'))"
    single_part_df = parts.where("parts = 1").selectExpr(
        "conv_id", f"sha2({lines_expr}, 256) AS repaired_sha256"
    )
    multi_part_df = parts.where("parts > 1").selectExpr(
        "conv_id", "part", f"{lines_expr} AS lines"
    )
    sorted_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part_df.union(
        sorted_df.mapInArrow(compute_digests, single_part_df.schema)
    )


def _group_short_conversations(turns_df: DataFrame) -> DataFrame:
    """Collect the turns of each short conversation into a single part."""
    grouped_df = summarize(
        turns_df, ["conv_id"], said="sort_array(collect_list(struct(turn, role, text)))"
    )
    turns_expr = """transform(said, (t, at) -> struct(
        t.turn, t.role, t.text,
        get(said, at - 1).turn AS previous_turn,
        get(said, at - 1).role AS previous_role,
        exists(slice(said, 1, at), e -> e.role = t.role AND e.text = t.text) AS is_repeat))"""
    parts = grouped_df.selectExpr(
        "conv_id", "0L AS part", "1L AS parts", f"{turns_expr} AS turns"
    )
    return _encode_turn_symbols(parts).selectExpr(
        "*", f"{START} AS entry", f"{START} AS goal"
    )


def _split_long_conversations(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Split long conversations into parts, each with its boundary states in the optimal repair."""
    preceding_aggs = {"place": ("sum", "1"), "previous": ("max", "struct(turn, role)")}
    indexed_df = with_running_aggregates(
        turns_df, ["conv_id"], ["turn", "role", "text"], before=preceding_aggs
    ).fillna(0, "place")
    indexed_df = materialize(indexed_df.selectExpr("*", "sha2(text, 256) AS digest"))
    first_seen_df = with_group_aggregates(
        indexed_df, ["conv_id", "role", "digest"], first_said="min(place)"
    )
    turn_expr = """struct(turn, role, text, previous.turn AS previous_turn,
                     previous.role AS previous_role, place > first_said AS is_repeat)"""
    parts = summarize(
        first_seen_df.selectExpr("*", f"place DIV {part_turns} AS part"),
        ["conv_id", "part", "parts"],
        turns=f"sort_array(collect_list(struct(place, {turn_expr} AS said))).said",
    )
    parts = materialize(_encode_turn_symbols(parts))
    step_col = _make_memoized_udf(
        lambda symbols: compose_steps(build_steps(symbols)), _STEP_SCHEMA
    )("letters")
    steps_df = parts.select("conv_id", "part", "parts", step_col.alias("step"))
    return parts.join(
        _resolve_boundary_states(steps_df, part_turns), ["conv_id", "part"]
    )


def _encode_turn_symbols(parts: DataFrame) -> DataFrame:
    symbols_expr = f"zip_with(faults, transform(turns, t -> {_ROLE_INITIAL_SQL}), (fault, initial) -> {_TURN_SYMBOL_SQL})"
    return parts.selectExpr(
        "*", f"transform(turns, t -> {_FAULT_SQL}) AS faults"
    ).selectExpr(
        "*",
        f"concat(array_join({symbols_expr}, ''), IF(part = parts - 1, '{END}', '')) AS letters",
    )


def _resolve_boundary_states(steps_df: DataFrame, fan_in: int) -> DataFrame:
    """Return the ``entry`` and ``goal`` state of each part.

    Each run of up to ``fan_in`` consecutive parts becomes one part at the next recursion level.
    """
    runs_df = summarize(
        steps_df.selectExpr(
            "*", f"part DIV {fan_in} AS run", f"(parts - 1) DIV {fan_in} + 1 AS runs"
        ),
        ["conv_id", "run", "runs"],
        steps="sort_array(collect_list(struct(part, step))).step",
    )
    runs_df = materialize(runs_df.toDF("conv_id", "part", "parts", "steps"))
    resolved_df = runs_df.where("parts = 1").selectExpr(
        "*", f"{START} AS entry", f"{START} AS goal"
    )
    if not (multi_run_df := runs_df.where("parts > 1")).isEmpty():
        step_col = _make_memoized_udf(
            lambda steps: compose_steps(_parse_steps(steps)), _STEP_SCHEMA
        )("steps")
        run_states_df = _resolve_boundary_states(
            multi_run_df.select("conv_id", "part", "parts", step_col.alias("step")),
            fan_in,
        )
        resolved_df = resolved_df.unionByName(
            multi_run_df.join(run_states_df, ["conv_id", "part"])
        )

    def find_boundary_states(
        steps: list, entry: int, goal: int
    ) -> list[tuple[int, int]]:
        states = [
            transition.state
            for transition in find_min_cost_route(
                _parse_steps(steps), entry, goal
            ).moves
        ]
        return list(zip([entry, *states], states))

    boundaries_col = _make_memoized_udf(
        find_boundary_states, "array<struct<entry: int, goal: int>>"
    )("steps", "entry", "goal")
    exploded_df = resolved_df.withColumn("borders", boundaries_col).selectExpr(
        "*", "posexplode(borders)"
    )
    return exploded_df.selectExpr("conv_id", f"part * {fan_in} + pos AS part", "col.*")


def _parse_steps(steps: list[list[list[dict]]]) -> list[Step]:
    return [
        [[Transition(**fields) for fields in transitions] for transitions in step]
        for step in steps
    ]


def _make_memoized_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per distinct row in each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        keyed_rows = [
            (repr(row), row) for row in zip(*(column.to_pylist() for column in columns))
        ]
        results = {key: func(*row) for key, row in dict(keyed_rows).items()}
        return pa.array([results[key] for key, _ in keyed_rows], arrow_type)

    return arrow_udf(evaluate_batch, return_type).asNondeterministic()
