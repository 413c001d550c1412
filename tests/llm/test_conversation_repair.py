"""Tests for conversation repair. All chat turns are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql.functions import lit

from lendframe.llm.branch_and_bound import Transition, find_min_cost_route
from lendframe.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    repaired_digests,
    repaired_turns,
)
from lendframe.llm.queries import run_conversation_repair
from lendframe.llm.turn_edits import START, build_steps
from lendframe.sources.scratch import materialize
from tests.support.tables import multiset, make_df

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "", None]
TEXTS = ["Yes.", "Why?\n", "No! \t\v", "cut off", "é. ", "", " \f\r", None]


def enumerate_repairs(turn_codes):
    """Yield (cost, audit) for each edit script with up to two insertions and a valid role order."""
    choices = [
        [(2, "D", "")]
        + [
            (cost + 5 * code.isupper(), edit, role)
            for cost, edit, role in (
                (0, "K", code.lower()),
                (1, "R", "u"),
                (1, "R", "a"),
            )
            if code != "-"
        ]
        for code in turn_codes
    ]
    scripts = set(product(*choices))
    for _ in range(2):
        scripts |= {
            (*script[:i], (5, "I", role), *script[i:])
            for script in scripts
            for i in range(len(script) + 1)
            for role in "ua"
        }
    for script in scripts:
        costs, edits, roles = zip((0, "", ""), *script)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(costs), "".join(edits)


def reference_repair(rows):
    """Return the report and repaired turns for one conversation.

    Uses dynamic programming, keeping the lowest-cost edit script for each final role.
    """
    rows = [
        (turn, *(" " if value is None else value for value in rest))
        for turn, *rest in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects, seen = [], set()
    for _, role, text in rows:
        last_char = re.sub("[ \t-\r]", "", text)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "cut": last_char not in ".!?",
        }
        defects.append(next(filter(checks.get, checks), None))
        seen.add((role, text))

    def extend_scripts(scripts, options):
        for (last_role, (cost, audit, messages)), (
            edit_cost,
            edit,
            role,
            text,
        ) in product(scripts, options):
            if (last_role, role[:1]) in (
                ("", "s"),
                ("", "u"),
                ("s", "u"),
                ("u", "a"),
                ("a", "u"),
            ):
                yield role[0], (
                    cost + edit_cost,
                    audit + edit,
                    (*messages, (role, text)),
                )

    def with_insertions(scripts):
        for _ in range(2):
            scripts += list(
                extend_scripts(scripts, [(5, "I", role, "") for role in ROLES[:2]])
            )
        return list(dict(sorted(scripts, reverse=True)).items())

    scripts = with_insertions([("", (0, "", ()))])
    for (_, role, text), defect in zip(rows, defects):
        penalty = 5 * (defect == "cut")
        options = [
            (penalty, "K", role, text),
            *((penalty + 1, "R", new_role, text) for new_role in ROLES[:2]),
        ]
        deleted = [
            (last_role, (cost + 2, audit + "D", messages))
            for last_role, (cost, audit, messages) in scripts
        ]
        retained = extend_scripts(scripts, options if defect in (None, "cut") else [])
        scripts = with_insertions([*deleted, *retained])
    cost, audit, messages = min(
        script for last_role, script in scripts if last_role in ("", "a")
    )

    turn_numbers = {row[0] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    defect_counts = map(defects.count, ("blank", "duplicate", "cut"))
    digest = sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
    return (gaps, *defect_counts, invalid_transitions, cost, audit, digest), messages


def reference_repair_all(rows):
    conversations = defaultdict(list)
    for conv_id, *rest in rows:
        conversations[conv_id].append(rest)
    return {
        key: reference_repair(turns)
        for key, turns in conversations.items()
        if key is not None
    }


def generate_turns():
    rng, rows = Random(0), []
    for conv_id, length in enumerate(
        [*(rng.randint(1, 11) for _ in range(120)), 33, 400]
    ):
        for turn in range(length):
            role = rng.choice(ROLES) if rng.random() < 0.4 else ROLES[turn % 2]
            text = rng.choice(TEXTS) if rng.random() < 0.4 else f"Turn {turn}."
            rows.append(
                (conv_id, rng.choice([turn] * 12 + [turn + 2, -1, None]), role, text)
            )
    rows += [(200, 0, "user", "long " * 100_000 + "?"), (200, 1, "assistant", "So.")]
    rows += [(201, None, None, None)] * 7 + [(None, 0, "user", "Lost.")] + rows[:30:3]
    rng.shuffle(rows)
    return rows


def test_search_matches_brute_force():
    rng = Random(1)
    for length in [1, 2, 3] * 30 + [4] * 15:
        turn_codes = "".join(rng.choices("suuaaoSUAO-", k=length))
        assert find_min_cost_route(build_steps(f"{turn_codes}$"), START, START)[
            :2
        ] == min(enumerate_repairs(turn_codes))


def test_search_backtracks_from_greedy_choice_and_returns_none_if_unreachable():
    steps = [
        [[Transition(0, "a", 0), Transition(1, "b", 1)]],
        [[Transition(9, "c", 0)], [Transition(1, "d", 0)]],
    ]
    assert find_min_cost_route(steps, 0, 0)[:2] == (2, "bd")
    assert find_min_cost_route(steps, 0, 1) is None


@pytest.mark.parametrize("part_turns", [5, 32])
def test_repairs_match_reference_regardless_of_part_size(strained, part_turns):
    rows = generate_turns()
    conflicting_columns = dict.fromkeys(
        ["part", "parts", "place", "cost", "t"], lit("extra")
    )
    turns = (
        make_df(strained, SCHEMA, rows).repartition(3).withColumns(conflicting_columns)
    )
    parts = materialize(repair_conversations(turns, part_turns))
    expected = reference_repair_all(rows)

    assert parts.filter(f"length(replace(audit, 'I')) > {part_turns}").isEmpty()
    assert multiset(
        repair_report(parts).join(repaired_digests(parts), "conv_id")
    ) == multiset((conv_id, *report) for conv_id, (report, _) in expected.items())
    assert multiset(
        repaired_turns(parts).select("conv_id", "turn", "role", "text")
    ) == multiset(
        (conv_id, turn_number, *message)
        for conv_id, (_, messages) in expected.items()
        for turn_number, message in enumerate(messages)
    )


def test_repaired_turns_include_source_turn_and_edit(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi.")]
    rows += [(1, 5, "user", "Hello.")]
    assert multiset(
        repaired_turns(repair_conversations(make_df(spark, SCHEMA, rows)))
    ) == multiset(
        [
            (1, 0, "system", "Be brief.", 0, "K"),
            (1, 1, "user", "Hi.", 1, "K"),
            (1, 2, "assistant", "Hello.", 5, "R"),
        ]
    )


def test_repaired_sample_conversations_have_valid_role_order(spark, sample_dir):
    roles = defaultdict(str)
    for row in sorted(run_conversation_repair(spark, sample_dir).collect()):
        roles[row.conv_id] += row.role[0]
    assert roles and all(
        re.fullmatch("s?(ua)+", initials) for initials in roles.values()
    )


def test_empty_input_returns_no_rows(spark):
    parts = repair_conversations(make_df(spark, SCHEMA, []))
    for view in (repair_report, repaired_turns, repaired_digests):
        assert view(parts).collect() == []
