"""Compile multiple regular expressions into a single minimal DFA over bytes.

Patterns must be ASCII and may use literals, escapes, character classes, ``|``, greedy quantifiers
and groups, including case-insensitive ``(?i:...)``. Each atom becomes one position in a Glushkov
NFA, which is converted to a DFA by subset construction and minimized with Moore's algorithm.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from landfall.llm.texts import END

_MAX_STATES = 50_000
_LANE_BYTES = 512

_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]])*\]|\\x..|\\.|\(\?i?:|\{\d+(?:,\d*)?\}|.", re.DOTALL
)
_REPEAT = re.compile(r"\{(\d+)(,?)(\d*)\}")
_SHORT_REPEATS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_UNSUPPORTED = re.compile(r"[?*+^$)]|\\[AbBZ1-9]|\{\d.*")


@dataclass(frozen=True)
class Automaton:
    """A DFA over bytes whose next state is ``table[state, classes[byte]]``.

    ``accepts[state, i]`` is true if the state accepts pattern i. No pattern matches the text
    terminator byte, so matches never cross text boundaries. No match is reachable from the ``dead``
    state, of which a minimal DFA has at most one.
    """

    classes: bytes
    table: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int | None

    def trace(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The data is split into lanes that run speculatively from the start state in one vectorized
        pass. Each lane is then corrected from the previous lane's actual final state, which
        usually converges within a few bytes.
        """
        symbols = data.translate(self.classes)
        padded = np.frombuffer(symbols + bytes(-len(symbols) % _LANE_BYTES), np.uint8)
        columns = padded.reshape(-1, _LANE_BYTES).T.copy()
        speculative_states = np.empty(columns.shape, self.table.dtype)
        states = np.full(columns.shape[1], self.start)
        for column, next_states in zip(columns, speculative_states):
            states = self.table.take(
                states * self.table.shape[1] + column, out=next_states, mode="clip"
            )

        trace = speculative_states.T.ravel()[: len(symbols)]
        trace_view = memoryview(trace)
        transitions = memoryview(self.table)
        for lane_start in range(_LANE_BYTES, len(symbols), _LANE_BYTES):
            for offset in range(lane_start, len(symbols)):
                state = transitions[trace_view[offset - 1], symbols[offset]]
                if state == trace_view[offset]:
                    break
                trace_view[offset] = state
        return trace

    def longest_matches(self, data: bytes, start: int) -> list[int | None]:
        """Return the end offset of each pattern's longest match at ``start``; None if no match."""
        transitions, state, last_seen = (
            memoryview(self.table),
            self.start,
            {self.start: start},
        )
        for offset in range(start, len(data)):
            state = transitions[state, self.classes[data[offset]]]
            if state == self.dead:
                break
            last_seen[state] = offset + 1
        return [
            max(
                (end for state, end in last_seen.items() if accepts[state]),
                default=None,
            )
            for accepts in self.accepts.T
        ]


def compile_forward(patterns: Sequence[str]) -> Automaton:
    """Compile an anchored DFA that scans from a match start and accepts at each possible end."""
    return _compile(patterns, backwards=False)


def compile_reverse(patterns: Sequence[str]) -> Automaton:
    """Compile an unanchored DFA that scans reversed text and accepts at each match start."""
    return _compile(patterns, backwards=True)


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _PositionNfa:
    """A Glushkov NFA that stores the matching bytes and the follow set for each atom."""

    def __init__(self, backwards: bool) -> None:
        self._backwards = backwards
        self.matches: list[list[bool]] = []
        self.follow: list[set[int]] = []

    def add(self, pattern: str) -> _Fragment:
        re.compile(pattern.encode("ascii"))
        root, _ = self._alternatives([*_TOKEN.findall(pattern), ")"], 0, re.NOFLAG)
        return root

    def _alternatives(
        self, tokens: list[str], idx: int, flags: int
    ) -> tuple[_Fragment, int]:
        branches = [_Fragment()]
        while tokens[idx] != ")":
            if tokens[idx] == "|":
                branches, idx = [*branches, _Fragment()], idx + 1
            else:
                fragment, idx = self._repeated(tokens, idx, flags)
                branches[-1] = self._then(branches[-1], fragment)
        firsts, lasts, optional = zip(*branches)
        return (
            _Fragment(frozenset.union(*firsts), frozenset.union(*lasts), any(optional)),
            idx + 1,
        )

    def _repeated(
        self, tokens: list[str], idx: int, flags: int
    ) -> tuple[_Fragment, int]:
        fragment, next_idx = self._atom(tokens, idx, flags)
        quantifier = _REPEAT.fullmatch(
            _SHORT_REPEATS.get(tokens[next_idx], tokens[next_idx])
        )
        if not quantifier:
            return fragment, next_idx
        min_count = int(quantifier[1])
        is_unbounded = quantifier[2] and not quantifier[3]
        n_copies = (
            max(min_count, 1) if is_unbounded else int(quantifier[3] or min_count)
        )
        copies = [
            fragment,
            *(self._atom(tokens, idx, flags)[0] for _ in range(1, n_copies)),
        ][:n_copies]
        if is_unbounded:
            self._then(copies[-1], copies[-1])
        copies[min_count:] = [
            copy._replace(optional=True) for copy in copies[min_count:]
        ]
        return reduce(self._then, copies, _Fragment()), next_idx + 1

    def _atom(self, tokens: list[str], idx: int, flags: int) -> tuple[_Fragment, int]:
        token = tokens[idx]
        if token.startswith("("):
            return self._alternatives(
                tokens, idx + 1, re.IGNORECASE if "i" in token else flags
            )
        if _UNSUPPORTED.fullmatch(token):
            raise ValueError(
                f"an automaton cannot express {token!r} in {''.join(tokens[:-1])!r}"
            )
        atom = re.compile(token.encode(), flags)
        self.matches.append(
            [b != END[0] and bool(atom.match(bytes([b]))) for b in range(256)]
        )
        self.follow.append(set())
        position = frozenset([len(self.follow) - 1])
        return _Fragment(position, position, False), idx + 1

    def _then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        if self._backwards:
            head, tail = tail, head
        for position in head.last:
            self.follow[position] |= tail.first
        return _Fragment(
            head.first | tail.first if head.optional else head.first,
            tail.last | head.last if tail.optional else tail.last,
            head.optional and tail.optional,
        )


def _compile(patterns: Sequence[str], backwards: bool) -> Automaton:
    nfa = _PositionNfa(backwards)
    roots = [nfa.add(pattern) for pattern in patterns]
    matches_by_byte = np.array([*nfa.matches, [False] * 256]).T
    matches_by_class, classes = np.unique(matches_by_byte, axis=0, return_inverse=True)
    positions_by_class = [
        frozenset(np.flatnonzero(row).tolist()) for row in matches_by_class
    ]
    table, accepts = map(
        np.array, zip(*_determinise(nfa, roots, positions_by_class, backwards))
    )
    return _minimise_dfa(bytes(classes.tolist()), table, accepts)


def _minimise_dfa(classes: bytes, table: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge equivalent states using Moore's partition refinement algorithm."""
    n_groups, signatures = 0, accepts
    while True:
        _, representatives, group_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == n_groups:
            break
        n_groups = len(representatives)
        signatures = np.column_stack([group_ids, group_ids[table]])
    table = group_ids[table[representatives]].astype(np.int32)
    accepts = accepts[representatives]
    is_dead = (table.T == np.arange(n_groups)).all(axis=0) & ~accepts.any(axis=1)
    dead_state = int(is_dead.argmax()) if is_dead.any() else None
    return Automaton(classes, table, accepts, int(group_ids[0]), dead_state)


def _determinise(
    nfa: _PositionNfa,
    roots: list[_Fragment],
    positions_by_class: list[frozenset[int]],
    unanchored: bool,
) -> Iterator[tuple[list[int], list[bool]]]:
    """Run subset construction, yielding each reachable state's transitions and accept flags."""
    first = frozenset().union(*(root.first for root in roots))
    subsets: list[frozenset[int] | None] = [None]
    state_ids = {None: 0}
    for subset in subsets:
        successors = first if unanchored or subset is None else frozenset()
        successors = successors.union(
            *(nfa.follow[position] for position in subset or ())
        )
        targets = [
            successors & class_positions for class_positions in positions_by_class
        ]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                f"the patterns need over {_MAX_STATES} states; count fewer repeats"
            )
        accepts = [
            root.optional if subset is None else not subset.isdisjoint(root.last)
            for root in roots
        ]
        yield [state_ids[target] for target in targets], accepts
