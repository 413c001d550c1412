"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). Construction
starts from one state with a self-loop for every base symbol. Each merge (u, v) then adds an arc uv
parallel to every path u, v, and redirects all u arcs to a copy of their target that has no v arc.

All arcs with the same label end in the same state, so the target table has one entry per token.
Each state is missing only a few arcs, and labels are numbered so that each merge removes one
contiguous range. A state's transition table row is stored as the sorted bounds of its missing
ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

Merge = tuple[int, int, int]

_NO_TOKEN = -1


class MergeAutomaton:
    """A BPE tokenization DFA compiled from base token strings and (left, right, merged) rules."""

    def __init__(self, symbols: Mapping[int, str], merges: Sequence[Merge]) -> None:
        vocab_size = max([*symbols, *(merged for _, _, merged in merges)]) + 1
        self._column, range_ends = _assign_label_columns(vocab_size, symbols, merges)
        self._start = array("i")
        self._target = [self._start] * vocab_size
        vocab = dict(symbols)
        for (left, right, merged), range_end in zip(merges, range_ends):
            left_target = self._target[left]
            is_arc_missing = bisect_right(left_target, self._column[right]) % 2
            if left in vocab and right in vocab and not is_arc_missing:
                vocab[merged] = vocab[left] + vocab[right]
                self._target[merged] = self._target[right]
                self._target[left] = _remove_arcs(
                    left_target, self._column[right], range_end
                )
        self._length = [len(vocab.get(token, "")) for token in range(vocab_size)]
        self._reach = max(self._length)
        self._steps, self._longest, self._shorter = _build_trie_tables(
            vocab_size, vocab
        )

    def encode(self, word: str) -> list[int]:
        """Return the token IDs along the unique accepted path for ``word``.

        Tries the longest match first and backtracks on failure. Only one accepted path reaches any
        position, so dead ends are never revisited and the running time is linear in the word length.
        """
        length = self._length
        fallback = self._shorter
        column = self._column
        target = self._target
        path, dead_ends = [], set()
        state = self._start
        position = 0
        token = self._longest_label(word, 0)
        while True:
            if token == _NO_TOKEN:
                dead_ends.add(position)
                position -= length[path[-1]]
                token = fallback[path.pop()]
                state = target[path[-1]] if path else self._start
            elif (
                bisect_right(state, column[token]) % 2
                or position + length[token] in dead_ends
            ):
                token = fallback[token]
            else:
                path.append(token)
                state = target[token]
                position = position + length[token]
                if position == len(word):
                    return path
                token = self._longest_label(word, position)

    def _longest_label(self, word: str, position: int) -> int:
        trie, node = self._steps, 0
        for character in word[position : position + self._reach]:
            children = trie[node]
            if character not in children:
                break
            node = children[character]
        return self._longest[node]


def _assign_label_columns(
    vocab_size: int, symbols: Mapping[int, str], merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's column index and the end of the column range that each merge removes.

    A state without a v arc never gains arcs for tokens that later merges build on v. Placing every
    token's extensions right after it, newest first, makes those tokens contiguous with v.
    """
    subtree_size = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    column = [0] * vocab_size
    unassigned_end = [0] * vocab_size
    next_column = 0
    for token in symbols:
        column[token] = next_column
        next_column = unassigned_end[token] = next_column + subtree_size[token]
    range_ends = []
    for left, right, merged in merges:
        range_ends.append(unassigned_end[right])
        unassigned_end[merged] = unassigned_end[left]
        column[merged] = unassigned_end[left] = (
            unassigned_end[left] - subtree_size[merged]
        )
    return column, range_ends


def _remove_arcs(state: array, low: int, high: int) -> array:
    start = bisect_left(state, low)
    end = bisect_right(state, high)
    bounds = [bound for bound, index in ((low, start), (high, end)) if index % 2 == 0]
    return state[:start] + array("i", bounds) + state[end:]


def _build_trie_tables(
    vocab_size: int, vocab: Mapping[int, str]
) -> tuple[list[dict[str, int]], list[int], list[int]]:
    """Return a character trie, each node's longest match, and each token's longest prefix token."""
    trie = [{}]
    longest_match = [_NO_TOKEN]
    fallback = [_NO_TOKEN] * vocab_size
    for token in sorted(vocab, key=vocab.get):
        node = 0
        for character in vocab[token]:
            if character not in trie[node]:
                trie[node][character] = len(trie)
                trie.append({})
                longest_match.append(longest_match[node])
            node = trie[node][character]
        fallback[token], longest_match[node] = longest_match[node], token
    return trie, longest_match, fallback
