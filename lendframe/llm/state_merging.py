"""Infer a probabilistic automaton from example strings (ALERGIA; Carrasco and Oncina, 1994)."""

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from itertools import chain, islice
from math import inf, log
from statistics import mode
from string import ascii_lowercase, ascii_uppercase, digits

_END_SYMBOL = ""
# Character classes that the random segments of credentials are drawn from.
_CHAR_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "-_", "+/")
_SYMBOL_TO_CLASS = {symbol: symbols for symbols in _CHAR_CLASSES for symbol in symbols}
# A state needs more distinct symbols than this to be treated as part of a random segment.
_FIXED_CHOICES = 5
# Minimum sample sizes to test a state, and to treat its character classes as fully observed.
_LEAST_TESTED, _SETTLED = 5, 40
_LOOKAHEAD = 8


@dataclass(eq=False)
class _State:
    """An automaton state: next-symbol counts (including end of string) and successor states."""

    counts: Counter = field(default_factory=Counter)
    successors: dict[str, "_State"] = field(default_factory=dict)


# Maps each symbol to its target state and transition count.
_Arcs = dict[str, tuple[_State | None, float]]


class FormatAutomaton:
    """The prefix tree of ``examples``, with statistically compatible states merged.

    Uses red-blue state merging, taking the most frequent blue (candidate) state first. It is
    merged into the best-fitting red (finalized) state that is compatible at significance level
    ``alpha``, or promoted to red if there is none. The compatibility test is Hoeffding's bound
    in its relative-entropy form, which has statistical power even with ten examples.
    """

    def __init__(self, examples: Collection[str], alpha: float = 0.001) -> None:
        self.shortest = min(map(len, examples))
        red_states = {_build_prefix_tree(examples): 0}
        while frontier := [
            (parent, symbol)
            for parent in red_states
            for symbol, state in parent.successors.items()
            if state not in red_states
        ]:
            parent, symbol = max(frontier, key=lambda arc: arc[0].counts[arc[1]])
            state = parent.successors[symbol]
            if targets := [
                target for target in red_states if _are_compatible(target, state, alpha)
            ]:
                parent.successors[symbol] = max(
                    targets, key=lambda target: _fit(target, state)
                )
                _merge_subtree(parent.successors[symbol], state)
            else:
                red_states[state] = len(red_states)
        backoff = _smooth_arcs(max(red_states, key=lambda state: len(state.counts)), {})
        self.table = []
        for state in red_states:
            arcs = _smooth_arcs(state, backoff)
            total = sum(count for _, count in arcs.values())
            self.table += [
                {
                    key: (red_states.get(dst), log(n / total))
                    for key, (dst, n) in arcs.items()
                }
            ]
        self.symbols = frozenset(chain.from_iterable(self.table)) - {_END_SYMBOL}

    def log_likelihood(self, text: str) -> float:
        state, total = 0, 0.0
        for symbol in chain(text, [_END_SYMBOL]):
            if symbol not in self.table[state]:
                return -inf
            state, log_prob = self.table[state][symbol]
            total += log_prob
        return total


def _build_prefix_tree(examples: Collection[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.successors:
                state.successors[symbol] = _State()
            state = state.successors[symbol]
        state.counts[_END_SYMBOL] += 1
    return root


def _iter_paired_counts(
    target: _State, state: _State, least: int
) -> Iterator[tuple[Counter, Counter]]:
    """Yield the counts of each state pair to be merged, following arcs with count >= ``least``."""
    stack = [(target, state)]
    while stack:
        left, right = stack.pop()
        yield left.counts, right.counts
        stack += [
            (left.successors[symbol], successor)
            for symbol, successor in right.successors.items()
            if symbol in left.successors and right.counts[symbol] >= least
        ]


def _are_compatible(target: _State, state: _State, alpha: float) -> bool:
    pairs = enumerate(_iter_paired_counts(target, state, least=_LEAST_TESTED), 1)
    return not any(
        _distributions_differ(left, right, alpha / i) for i, (left, right) in pairs
    )


def _distributions_differ(left: Counter, right: Counter, alpha: float) -> bool:
    n, m = left.total(), right.total()
    if min(n, m) < _LEAST_TESTED:
        return False
    if min(len(left), len(right)) == 1:
        return left.keys() != right.keys()
    # Over a large alphabet, states differ most in their proportions of digits or uppercase letters.
    left, right = left + _count_by_class(left), right + _count_by_class(right)
    events = left.keys() | right.keys()
    bound = log(2 * len(events) / alpha)
    return any(
        _log_likelihood_ratio(left[event], n, right[event], m) > bound
        for event in events
    )


def _count_by_class(counts: Counter) -> Counter:
    return +Counter(
        {
            symbols: sum(counts[symbol] for symbol in symbols)
            for symbols in _CHAR_CLASSES
        }
    )


def _log_likelihood_ratio(hits: int, n: int, other_hits: int, m: int) -> float:
    """Return the log-likelihood ratio of two binomial samples under separate vs. pooled rates."""

    def max_log_likelihood(hits: int, total: int) -> float:
        return sum(
            count * log(count / total) for count in (hits, total - hits) if count
        )

    return (
        max_log_likelihood(hits, n)
        + max_log_likelihood(other_hits, m)
        - max_log_likelihood(hits + other_hits, n + m)
    )


def _fit(target: _State, state: _State) -> tuple[bool, bool, float]:
    """Return a sort key that ranks ``target`` as a merge target for ``state``.

    This matters most for states too rare to test. Those belong to a random segment, even if they
    match a fixed one by chance. Targets are therefore ranked by whether they are random, then by
    whether they cover the character classes of the next few symbols, and then by likelihood.
    """
    singletons = _count_singletons(target.counts)
    total = target.counts.total()
    is_random = singletons > 0 or len(target.counts) > _FIXED_CHOICES
    covers_classes = all(
        known.total() < _SETTLED
        or _count_by_class(observed).keys() <= _count_by_class(known).keys()
        for known, observed in islice(
            _iter_paired_counts(target, state, least=1), _LOOKAHEAD
        )
    )
    log_likelihood = log(total) + sum(
        n
        * log(
            (target.counts[symbol] + (singletons + 0.01) / len(_SYMBOL_TO_CLASS))
            / (total + singletons)
        )
        for symbol, n in state.counts.items()
    )
    return is_random, covers_classes, log_likelihood


def _count_singletons(counts: Counter) -> int:
    return sum(count == 1 for count in counts.values())


def _smooth_arcs(state: _State, backoff: _Arcs) -> _Arcs:
    """Return the state's arcs, smoothed to cover symbols missing from a small sample.

    In a random segment, the unseen symbols of a class share a mass equal to its singleton count
    (Good-Turing), plus one if at least half of the class was seen. They lead to the most common
    successor of that class. A state with singletons also spreads half a count over the arcs of
    ``backoff``.
    """
    arcs = {
        symbol: (state.successors.get(symbol), n) for symbol, n in state.counts.items()
    }
    for symbols in _CHAR_CLASSES if len(arcs) > _FIXED_CHOICES else ():
        seen = Counter(
            {symbol: state.counts[symbol] for symbol in symbols if symbol in arcs}
        )
        missing = [symbol for symbol in symbols if symbol not in seen]
        if mass := _count_singletons(seen) + (len(seen) >= len(missing)):
            target = mode(map(state.successors.get, seen))
            arcs |= {symbol: (target, mass / len(missing)) for symbol in missing}
    backoff_arcs = {
        symbol: (target, 0.5 / len(backoff)) for symbol, (target, _) in backoff.items()
    }
    return backoff_arcs | arcs if _count_singletons(state.counts) else arcs


def _merge_subtree(target: _State, state: _State) -> None:
    """Merge the subtree rooted at ``state`` into ``target``, keeping the automaton deterministic."""
    stack = [(target, state)]
    while stack:
        target, state = stack.pop()
        target.counts.update(state.counts)
        for symbol, successor in state.successors.items():
            if symbol in target.successors:
                stack.append((target.successors[symbol], successor))
            else:
                target.successors[symbol] = successor
