"""Minimum-cost path search over a sequence of steps, using depth-first branch and bound."""

from collections.abc import Sequence
from itertools import accumulate
from math import inf
from typing import NamedTuple


class Transition(NamedTuple):
    """A state transition: its cost, the text it appends to the audit string, and the next state."""

    cost: int
    audit: str
    state: int


class Route(NamedTuple):
    cost: int
    audit: str
    moves: tuple[Transition, ...]


# The available transitions, indexed by source state.
Step = Sequence[Sequence[Transition]]

_UNREACHED = (inf, "")


def find_min_cost_route(steps: Sequence[Step], start: int, goal: int) -> Route | None:
    """Return the minimum-cost route with one transition per step, or None if none is feasible.

    Ties go to the lexicographically smallest audit string. Partial paths are kept on an explicit
    stack, with the most promising on top. A path is pruned if it cannot beat the incumbent even
    with the cheapest transition of every remaining step, or if a better path has already reached
    the same (step, state) node. The incumbent is optimal once the stack is empty.

    For any two transitions from the same state, neither audit string may be a prefix of the other.
    This guarantees that a better partial path stays better however it is extended.
    """
    min_costs = [
        min((edge.cost for edges in step for edge in edges), default=inf)
        for step in steps
    ]
    suffix_bound = list(accumulate(reversed(min_costs), initial=0))[::-1]
    best_by_node: list[dict[int, tuple[int, str]]] = [{} for _ in steps]
    incumbent, best_route = _UNREACHED, None
    stack = [(0, "", start, ())]
    while stack:
        cost, audit, state, path = stack.pop()
        depth = len(path)
        if (cost + suffix_bound[depth], audit) >= incumbent:
            continue
        if depth == len(steps):
            if state == goal:
                incumbent = (cost, audit)
                best_route = Route(cost, audit, path)
        elif (cost, audit) < best_by_node[depth].get(state, _UNREACHED):
            best_by_node[depth][state] = cost, audit
            stack += [
                (cost + edge.cost, audit + edge.audit, edge.state, (*path, edge))
                for edge in sorted(steps[depth][state], reverse=True)
            ]
    return best_route
