"""Edit operations that make conversation roles alternate, as branch-and-bound search steps."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from lendframe.llm.branch_and_bound import Transition, Step, find_min_cost_route

# The state is the role of the last turn. A complete conversation returns to START.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)

REROLE_COST = 1
DELETE_COST = 2
INSERT_COST = 5
TRUNCATED_COST = 5

# Each turn is encoded as one letter: its role's initial, or "o" for any other role, in uppercase if
# truncated. Two sentinels mark a turn that must be deleted and the end of the conversation.
UNUSABLE, END = "-", "$"

_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
_MISSING_TURNS_AT_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


class RepairedTurn(NamedTuple):
    """A repaired turn: its original index ``place`` (None if inserted) and any new ``role``."""

    edit: str
    place: int | None
    role: str | None


def build_steps(letters: str) -> list[Step]:
    steps_by_letter = {letter: _step(letter) for letter in set(letters)}
    return [steps_by_letter[letter] for letter in letters]


def best_repair(
    letters: str, entry: int, goal: int
) -> tuple[int, str, list[RepairedTurn]]:
    """Return the cost, audit string and turns of the cheapest repair from ``entry`` to ``goal``."""
    route = find_min_cost_route(build_steps(letters), entry, goal)
    state, repaired_turns = entry, []
    for index, transition in enumerate(route.moves):
        for edit in transition.audit.replace("D", ""):
            state = _NEXT_ROLE[state]
            role = None if edit == "K" else _ROLE_NAMES[state]
            repaired_turns.append(
                RepairedTurn(edit, None if edit == "I" else index, role)
            )
        state = transition.state
    return route.cost, route.audit, repaired_turns


def compose_steps(steps: Sequence[Step]) -> Step:
    """Collapse steps into the cheapest route per state pair, replacing each audit with its rank."""
    composed = []
    for entry in STATES:
        routes = [
            (route, goal)
            for goal in STATES
            if (route := find_min_cost_route(steps, entry, goal))
        ]
        routes.sort(key=lambda pair: pair[0].audit)
        composed.append(
            [
                Transition(route.cost, str(rank), goal)
                for rank, (route, goal) in enumerate(routes)
            ]
        )
    return composed


def _step(letter: str) -> Step:
    if letter == END:
        return [
            [Transition(INSERT_COST * n, "I" * n, START)]
            for n in map(_MISSING_TURNS_AT_END.get, STATES)
        ]
    return [list(_generate_transitions(letter, state)) for state in STATES]


def _generate_transitions(letter: str, state: int) -> Iterator[Transition]:
    """Yield the candidate transitions for one turn.

    Consecutive insertions and an insertion before a deletion are omitted, as neither is optimal.
    """
    yield Transition(DELETE_COST, "D", state)
    if letter == UNUSABLE:
        return
    role_initial = letter.lower()
    truncation_cost = TRUNCATED_COST * letter.isupper()
    if state == START and role_initial == "s":
        yield Transition(truncation_cost, "K", SYSTEM)
    for insertion, expected_role in (
        ("", _NEXT_ROLE[state]),
        ("I", _NEXT_ROLE[_NEXT_ROLE[state]]),
    ):
        edit, cost = (
            ("K", 0)
            if _ROLE_NAMES[expected_role].startswith(role_initial)
            else ("R", REROLE_COST)
        )
        yield Transition(
            INSERT_COST * len(insertion) + truncation_cost + cost,
            insertion + edit,
            expected_role,
        )
