"""Fuzzy matching against a lexicon, using a Levenshtein automaton intersected with its trie.

Each state maps the trie nodes reachable from the input prefix to their minimum edit distance.
States are built lazily and cached, so matching costs one lookup per character regardless of
lexicon size, and most words reach the dead state early.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

#: Trailing wildcard that marks a term as a stem, which matches any suffix.
STEM_MARKER = "…"
MAX_EDITS = 2
_MAX_STATES = 100_000


class Match(NamedTuple):
    """A matched term and its edit distance from the input word."""

    edits: int
    term: str


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 for up to three characters, 1 for up to seven, else 2."""
    return min(MAX_EDITS, len(term.removesuffix(STEM_MARKER)) // 4)


@dataclass(eq=False)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    #: The maximum edit distance allowed by any term in this subtree.
    budget: int = 0
    term: str | None = None


@dataclass(eq=False, slots=True)
class _State:
    reached: dict[_Node, int]
    match: Match | None
    after: dict[str, "_State"] = field(default_factory=dict)


class LexiconAutomaton:
    """Finds the closest term to a word, within :func:`allowed_edits`."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._root = _Node(budget=MAX_EDITS)
        for term in terms:
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _Node())
                node.budget = max(node.budget, allowed_edits(term))
            node.term = term
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return the match with the fewest edits, if any, breaking ties by code point order."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.after.get(char) or self._step(state, char)
            if not state.reached:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state_of([(self._root, 0)])

    def _step(self, state: _State, char: str) -> _State:
        frontier = []
        for node, edits in state.reached.items():
            is_stem = node.term is not None and node.term.endswith(STEM_MARKER)
            frontier.append((node, edits + (not is_stem)))
            frontier += [
                (child, edits + (label != char))
                for label, child in node.children.items()
            ]
        state.after[char] = self._state_of(frontier)
        return state.after[char]

    def _state_of(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Get or create the state for these nodes and all reachable by deleting term characters."""
        reached: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < reached.get(node, node.budget + 1):
                reached[node] = edits
                frontier += [
                    (child, edits + (label != STEM_MARKER))
                    for label, child in node.children.items()
                ]
        key = frozenset(reached.items())
        if key not in self._states:
            candidates = (
                Match(edits, node.term) for node, edits in reached.items() if node.term
            )
            matches = (
                match
                for match in candidates
                if match.edits <= allowed_edits(match.term)
            )
            self._states[key] = _State(reached, min(matches, default=None))
        return self._states[key]
