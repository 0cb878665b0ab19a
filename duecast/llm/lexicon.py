"""Fuzzy lexicon lookup using Levenshtein automata intersected with a trie.

An NFA state is a trie node together with the edits needed to reach it, and a DFA state is the set of NFA states
reachable by a word's prefix. DFA states and transitions are built lazily and cached, after which matching costs one
lookup per character regardless of lexicon size.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duecast.llm.arrays import lengths_to_offsets
from duecast.llm.text import Texts

NO_TERM = -1
# A term ending in this wildcard is a stem: it matches any suffix at no edit cost.
SUFFIX_WILDCARD = "*"

_DEAD, _START = 0, 1
_N_CODE_POINTS = 0x110000
# Placeholder for characters that do not appear in any term.
_UNKNOWN_CHAR = "\0"


class Term(NamedTuple):
    """A word or stem and its maximum edit distance (insertions, deletions, substitutions, adjacent transpositions)."""

    word: str
    max_edits: int


class _NFAState(NamedTuple):
    """A trie position. ``awaited`` is the second character of a pending transposition, or empty if there is none."""

    node: int
    awaited: str


class LexiconAutomaton:
    """Matches whole words to the closest term by edit distance. Ties are broken by term order."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        self.endings: set[int] = set()
        # Maximum edit distance allowed by any term in each node's subtree.
        self.budgets = [max((term.max_edits for term in terms), default=0)]
        self.is_known = np.zeros(
            max((ord(c) for term in terms for c in term.word), default=0) + 2, bool
        )
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)

        self.states: list[dict[_NFAState, int]] = []
        self.state_nos: dict[frozenset, int] = {}
        self.verdicts: list[tuple[int, int]] = []
        self.transitions: dict[int, int] = {}
        self._number({})
        start_state: dict[_NFAState, int] = {}
        self._reach(start_state, 0, 0)
        self._number(start_state)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's term index (or ``NO_TERM``) and edit distance, vectorized across all words."""
        code_points = np.frombuffer(
            Texts.of(words).data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        code_points = np.where(
            self.is_known.take(code_points, mode="clip"),
            code_points,
            ord(_UNKNOWN_CHAR),
        )
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        states = np.full(len(words), _START)
        active = np.flatnonzero(lengths)
        depth = 0
        while len(active):
            transition_keys = pa.array(
                states[active] * _N_CODE_POINTS + code_points[offsets[active] + depth]
            ).dictionary_encode()
            next_states = np.array(
                [
                    self._follow(key)
                    for key in transition_keys.dictionary.to_numpy().tolist()
                ]
            )
            states[active] = next_states[transition_keys.indices.to_numpy()]
            depth += 1
            active = active[(states[active] != _DEAD) & (lengths[active] > depth)]
        unique_states, inverse = np.unique(states, return_inverse=True)
        matches = np.array(
            [self.verdicts[state] for state in unique_states], int
        ).reshape(-1, 2)[inverse]
        return matches[:, 1], matches[:, 0]

    def _insert(self, term_id: int, term: Term) -> None:
        node = 0
        for character in term.word:
            self.is_known[ord(character)] = True
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
                self.budgets.append(0)
            self.budgets[node] = max(self.budgets[node], term.max_edits)
        self.term_at.setdefault(node, term_id)
        if term.word.endswith(SUFFIX_WILDCARD):
            self.endings.add(node)

    def _follow(self, transition_key: int) -> int:
        if transition_key not in self.transitions:
            state_id, code_point = divmod(transition_key, _N_CODE_POINTS)
            self.transitions[transition_key] = self._number(
                self._read(self.states[state_id], chr(code_point))
            )
        return self.transitions[transition_key]

    def _read(
        self, state: dict[_NFAState, int], character: str
    ) -> dict[_NFAState, int]:
        next_state: dict[_NFAState, int] = {}
        for (node, pending_char), edits in state.items():
            if pending_char:
                if character == pending_char:
                    self._reach(next_state, node, edits)
            elif node in self.endings:
                self._reach(next_state, node, edits)
            elif edits == self.budgets[node]:
                if character in self.children[node]:
                    self._reach(next_state, self.children[node][character], edits)
            else:
                self._reach(next_state, node, edits + 1)
                for expected, child in self.children[node].items():
                    self._reach(next_state, child, edits + (character != expected))
                    if character in self.children[child]:
                        self._reach(
                            next_state,
                            self.children[child][character],
                            edits + 1,
                            expected,
                        )
        return next_state

    def _reach(
        self, state: dict[_NFAState, int], node: int, edits: int, pending_char: str = ""
    ) -> None:
        """Add an NFA state and its epsilon closure: the states reached by skipping the term's next characters."""
        if edits <= self.budgets[node] and edits < state.get(
            (node, pending_char), edits + 1
        ):
            state[_NFAState(node, pending_char)] = edits
            if (
                not pending_char
                and (wildcard_node := self.children[node].get(SUFFIX_WILDCARD))
                in self.endings
            ):
                self._reach(state, wildcard_node, edits)
            if not pending_char and edits < self.budgets[node]:
                for child in self.children[node].values():
                    self._reach(state, child, edits + 1)

    def _number(self, state: dict[_NFAState, int]) -> int:
        state_id = self.state_nos.setdefault(frozenset(state.items()), len(self.states))
        if state_id == len(self.states):
            candidates = (
                (edits, self.term_at.get(node))
                for (node, pending_char), edits in state.items()
                if not pending_char
            )
            accepted = (
                c
                for c in candidates
                if c[1] is not None and c[0] <= self.terms[c[1]].max_edits
            )
            self.states.append(state)
            self.verdicts.append(min(accepted, default=(0, NO_TERM)))
        return state_id
