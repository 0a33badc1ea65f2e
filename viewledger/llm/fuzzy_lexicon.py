"""Fuzzy lexicon matching using a Levenshtein automaton intersected with a trie.

Each automaton state is the set of trie nodes reachable from the input so far, with the minimum edit distance to each.
All states are precomputed into a transition table, so matching costs one lookup per letter regardless of lexicon
size, and stops early once no term can match.

Mask characters and leetspeak digits match letters at no edit cost. Precomputing all their combinations would make the
table too large, so the few words that contain them are matched by traversing the trie directly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from viewledger.llm.tokens import CodePoints, fold_character, nonzero_runs

# Characters that act as single-letter wildcards inside a word.
MASK_CHARACTERS = "*@$!#"
# Leetspeak substitutions for digits, and the mask characters that also map to a letter at either end of a word.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
}
EDGE_SIGNS, EDGE_LETTERS = "@$", "as"
_SIGN_TO_LETTER = str.maketrans(EDGE_SIGNS, EDGE_LETTERS)
_UNMASKED = re.compile(f"[^{re.escape(MASK_CHARACTERS)}]+")
_TRANSITION_CACHE_SIZE = 20_000
_MASK, _EDGE_SIGN, _DIGIT, _LETTER = 1, 2, 3, 4
_OTHER, _FIRST_LETTER = 1, 2
_DEAD, _START = 0, 1


class Match(NamedTuple):
    """A match for ``term`` at edit distance ``edits``, at code points ``start:end`` of the text at index ``text``."""

    text: int
    start: int
    end: int
    term: str
    edits: int


def fold_case(word: str) -> str:
    return "".join(character.lower()[0] for character in word)


class FuzzyLexicon:
    """Case-insensitive single-word matcher. Each term allows one edit per ``letters_per_edit``, up to ``max_edits``.

    If ``swaps`` is set, a transposition of adjacent letters counts as one edit instead of two.
    """

    def __init__(
        self,
        terms: Iterable[str],
        max_edits: int = 2,
        letters_per_edit: int = 5,
        swaps: bool = False,
    ):
        self.terms = sorted({fold_case(term) for term in terms})
        if not all(term and all(map(fold_character, term)) for term in self.terms):
            raise ValueError("a term must be one word of letters and digits")
        alphabet = sorted(set("".join(self.terms)))
        self._symbols = {
            letter: symbol for symbol, letter in enumerate(alphabet, _FIRST_LETTER)
        }
        trie = _Trie()
        for term_id, term in enumerate(self.terms):
            trie.add(
                [self._symbols[letter] for letter in term],
                term_id,
                min(max_edits, len(term) // letters_per_edit),
            )
        if swaps:
            trie.allow_swaps()
        self._next, self._accepts = _build_automaton(
            trie, len(alphabet) + _FIRST_LETTER
        )
        self._trie = trie
        self._start = frozenset(trie.start().items())
        self._steps = {}

    def find(self, points: CodePoints) -> Iterator[Match]:
        """Yield the closest match for each word within a term's edit limit, in text order."""
        symbols, matches = points.mapped(self._symbol), []
        for start, end in _find_obfuscated_words(points):
            symbols[start:end] = 0
            for rel_start, rel_end, term_id, edits in self._unmask(
                fold_case(points.codes[start:end].tobytes().decode("utf-32-le"))
            ):
                matches.append((start + rel_start, start + rel_end, term_id, edits))
        starts, lengths = nonzero_runs(symbols)
        edits, term_ids = self._accepts[self._final_states(symbols, starts)].T
        matches += zip(
            *(
                column[term_ids >= 0].tolist()
                for column in (starts, starts + lengths, term_ids, edits)
            )
        )
        matches.sort()
        text_indices = (
            np.searchsorted(points.starts, [match[0] for match in matches], "right") - 1
        )
        for text_idx, offset, (start, end, term_id, distance) in zip(
            text_indices.tolist(), points.starts[text_indices].tolist(), matches
        ):
            yield Match(
                text_idx, start - offset, end - offset, self.terms[term_id], distance
            )

    def _symbol(self, character: str) -> int:
        folded = fold_character(character)
        return self._symbols.get(chr(folded), _OTHER) if folded else 0

    def _unmask(self, word: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield the best non-overlapping (start, end, term_id, edits) matches. A mask may be a letter or separator."""
        starts, ends = map(set, zip(*(run.span() for run in _UNMASKED.finditer(word))))
        first, last = min(starts), max(ends)
        starts.add(len(word[:first].rstrip(EDGE_SIGNS)))
        ends.add(len(word) - len(word[last:].lstrip(EDGE_SIGNS)))
        normalized = (
            word[:first].translate(_SIGN_TO_LETTER)
            + word[first:last]
            + word[last:].translate(_SIGN_TO_LETTER)
        )
        candidates, covered = [], set()
        for start in starts:
            state, end = self._start, start
            while state and end < len(word):
                (state, edits, term_id), end = (
                    self._step(state, normalized[end]),
                    end + 1,
                )
                if term_id >= 0 and end in ends:
                    if (
                        any(map(str.isalpha, word[start:end]))
                        or word[start:end] == self.terms[term_id]
                    ):
                        candidates.append((edits, start - end, start, end, term_id))
        for edits, _, start, end, term_id in sorted(candidates):
            if covered.isdisjoint(range(start, end)):
                covered.update(range(start, end))
                yield start, end, term_id, edits

    def _step(self, state: frozenset, character: str) -> tuple[frozenset, int, int]:
        """Return the next state and its accepted edits and term id. The character may match several letters."""
        if (state, character) not in self._steps:
            if len(self._steps) >= _TRANSITION_CACHE_SIZE:
                self._steps.clear()
            next_state, match_targets = self._trie.moves(dict(state))
            candidate_symbols = [
                self._symbols.get(letter)
                for letter in character + LEET_SUBSTITUTIONS.get(character, "")
            ]
            for symbol in (
                match_targets if character in MASK_CHARACTERS else candidate_symbols
            ):
                for child, edits in match_targets.get(symbol, ()):
                    self._trie.reach(next_state, child, edits)
            self._steps[state, character] = (
                frozenset(next_state.items()),
                *self._trie.accepted(next_state),
            )
        return self._steps[state, character]

    def _final_states(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each word's final state, vectorized over words. Separators end a word and lead to the dead state."""
        final_states = np.zeros(len(starts), np.int32)
        word_indices = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START, np.int32)
        while len(word_indices):
            current_symbols = symbols[positions]
            ended = current_symbols == 0
            final_states[word_indices[ended]] = states[ended]
            states = self._next[states, current_symbols]
            active = np.flatnonzero(states)
            word_indices = word_indices[active]
            positions = positions[active] + 1
            states = states[active]
        return final_states


def _find_obfuscated_words(points: CodePoints) -> Iterable[tuple[int, int]]:
    """Return (start, end) for each run of letters, digits and masks where a digit or mask may replace a letter."""
    char_classes = points.mapped(_classify_character)
    positions = np.flatnonzero((char_classes > 0) & (char_classes < _LETTER))
    before = char_classes[positions - 1]
    current = char_classes[positions]
    after = char_classes[positions + 1]
    positions = positions[
        (after == _LETTER)
        | ((current > _MASK) & (before == _LETTER))
        | ((current < _DIGIT) & (after == _DIGIT))
    ]
    if not len(positions):
        return ()
    starts, lengths = nonzero_runs(char_classes)
    word_indices = np.unique(np.searchsorted(starts, positions, "right") - 1)
    return zip(starts[word_indices].tolist(), (starts + lengths)[word_indices].tolist())


def _classify_character(character: str) -> int:
    if character in MASK_CHARACTERS:
        return _EDGE_SIGN if character in EDGE_SIGNS else _MASK
    return (
        _DIGIT
        if character in LEET_SUBSTITUTIONS
        else _LETTER if fold_character(character) else 0
    )


class _Trie:
    """Trie with integer node ids. Each node has children, its subtree's maximum edit limit, and an optional term."""

    def __init__(self):
        self.children: list[dict[int, int]] = [{}]
        self.allowance = [0]
        self.ends: dict[int, tuple[int, int]] = {}
        self.swaps: dict[int, list[tuple[int, int]]] = {}
        self.halfway: set[int] = set()

    def add(self, symbols: list[int], term_id: int, max_edits: int) -> None:
        node = 0
        self.allowance[node] = max(self.allowance[node], max_edits)
        for symbol in symbols:
            node = self.children[node].setdefault(symbol, len(self.children))
            if node == len(self.children):
                self.children.append({})
                self.allowance.append(0)
            self.allowance[node] = max(self.allowance[node], max_edits)
        self.ends[node] = (term_id, max_edits)

    def allow_swaps(self) -> None:
        """Add a transposition path via a ``halfway`` node per adjacent letter pair. Call after adding all terms."""
        for node in range(len(self.children)):
            for first, child in self.children[node].items():
                for second, grandchild in self.children[child].items():
                    self.swaps.setdefault(node, []).append((second, len(self.children)))
                    self.halfway.add(len(self.children))
                    self.children.append({first: grandchild})
                    self.allowance.append(self.allowance[grandchild])

    def start(self) -> dict[int, int]:
        state: dict[int, int] = {}
        self.reach(state, 0, 0)
        return state

    def moves(
        self, state: dict[int, int]
    ) -> tuple[dict[int, int], dict[int, list[tuple[int, int]]]]:
        """Return the nodes reachable by an edit on any symbol, and the extra (node, edits) per matching symbol."""
        edit_targets: dict[int, int] = {}
        match_targets: dict[int, list[tuple[int, int]]] = {}
        for node, edits in state.items():
            if node not in self.halfway and edits < self.allowance[node]:
                for target in (node, *self.children[node].values()):
                    self.reach(edit_targets, target, edits + 1)
            for symbol, child in self.children[node].items():
                match_targets.setdefault(symbol, []).append((child, edits))
            for symbol, swap_node in self.swaps.get(node, ()):
                if edits < self.allowance[swap_node]:
                    match_targets.setdefault(symbol, []).append((swap_node, edits + 1))
        return edit_targets, match_targets

    def accepted(self, state: dict[int, int]) -> tuple[int, int]:
        """Return (edits, term_id) for the closest term this state accepts. The id is -1 if there is none."""
        candidates = [
            (edits, *self.ends[node])
            for node, edits in state.items()
            if node in self.ends
        ]
        return min(
            [
                (edits, term_id)
                for edits, term_id, max_edits in candidates
                if edits <= max_edits
            ],
            default=(0, -1),
        )

    def reach(self, state: dict[int, int], node: int, edits: int) -> None:
        """Add a node to ``state``, along with the nodes reachable from it by deletions (its epsilon closure)."""
        if edits <= self.allowance[node] and edits < state.get(node, edits + 1):
            state[node] = edits
            if edits < self.allowance[node] and node not in self.halfway:
                for child in self.children[node].values():
                    self.reach(state, child, edits + 1)


def _build_automaton(trie: _Trie, num_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the DFA transition table and each state's accepted (edits, term_id). Non-accepting states get term -1."""
    states: list[dict[int, int]] = [{}]
    state_ids = {frozenset(): _DEAD}

    def intern_state(new_state: dict[int, int]) -> int:
        state_id = state_ids.setdefault(frozenset(new_state.items()), len(states))
        if state_id == len(states):
            states.append(new_state)
        return state_id

    intern_state(trie.start())
    transitions, accepts = [], []
    for state in states:
        edit_targets, match_targets = trie.moves(state)
        row = np.full(num_symbols, intern_state(edit_targets), np.int32)
        row[0] = _DEAD
        for symbol, targets in match_targets.items():
            next_state = dict(edit_targets)
            for child, edits in targets:
                trie.reach(next_state, child, edits)
            row[symbol] = intern_state(next_state)
        transitions.append(row)
        accepts.append(trie.accepted(state))
    return np.stack(transitions), np.array(accepts, np.int32)
