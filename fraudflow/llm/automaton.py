"""Several regular expressions as one minimal deterministic automaton over bytes.

Subset construction turns the rules' patterns into transition arrays that report, at every byte, which
rules have a match ending there. ``scan`` walks many stretches of the input side by side with array
operations and repairs the stretches whose first state was guessed wrong.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as K
from re import _parser

import numpy as np

STRETCH = 1024


class _Fragments:
    """Nondeterministic automaton: per state, empty moves and moves on a set of bytes."""

    def __init__(self):
        self.empty: list[list[int]] = []
        self.on: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.empty.append([])
        self.on.append(None)
        return len(self.on) - 1

    def add(self, items, at: int) -> int:
        """Append the parsed pattern ``items`` after state ``at``; returns the state behind it."""
        for kind, value in items:
            if kind in (K.LITERAL, K.IN):
                after = self.state()
                self.on[at] = (_bytes(kind, value), after)
                at = self._join(after)
            elif kind is K.SUBPATTERN:
                at = self.add(value[3], at)
            elif kind is K.BRANCH:
                after = self.state()
                for choice in value[1]:
                    self.empty[self.add(choice, self._join(at))].append(after)
                at = self._join(after)
            elif kind is K.MAX_REPEAT:
                at = self._repeat(*value, at)
            else:
                raise ValueError(f"patterns for the automaton may not hold {kind}")
        return at

    def _join(self, before: int) -> int:
        after = self.state()
        self.empty[before].append(after)
        return after

    def _repeat(self, least: int, most, items, at: int) -> int:
        for _ in range(least):
            at = self.add(items, at)
        if most is K.MAXREPEAT:
            loop = self._join(at)
            self.empty[self.add(items, self._join(loop))].append(loop)
            return self._join(loop)
        ends = [at]
        for _ in range(most - least):
            at = self.add(items, self._join(at))
            ends.append(at)
        after = self.state()
        for end in ends:
            self.empty[end].append(after)
        return self._join(after)


def _bytes(kind, value) -> frozenset[int]:
    if kind is K.LITERAL:
        return frozenset([value])
    found: set[int] = set()
    for part, what in value:
        if part is K.LITERAL:
            found.add(what)
        elif part is K.RANGE:
            found.update(range(what[0], what[1] + 1))
        else:
            raise ValueError(f"character sets for the automaton may not hold {part}")
    return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``classes`` groups bytes that act alike, ``moves[state, class]`` is the next state and bit ``r`` of
    ``found[state]`` says that a match of rule ``r`` ends here. State 0 is the start; ``resets`` marks the
    bytes that no match contains, which lead to the start from everywhere."""

    classes: np.ndarray
    moves: np.ndarray
    found: np.ndarray
    resets: np.ndarray

    def scan(self, data: np.ndarray) -> np.ndarray:
        """The state after every byte of ``data``, in one pass from the start state."""
        rows = -(-len(data) // STRETCH)
        padded = np.zeros(rows * STRETCH, np.int32)
        padded[:len(data)] = self.classes[data]
        steps = np.ascontiguousarray(padded.reshape(rows, STRETCH).T)
        moves, width = self.moves.ravel(), self.moves.shape[1]
        states = np.empty((STRETCH, rows), np.int32)
        now = np.zeros(rows, np.int32)
        for i in range(STRETCH):
            now = moves[now * width + steps[i]]
            states[i] = now
        # Each stretch began in the start state. Where the one before ended in another, walk on from there
        # until the states agree; a match can run through several stretches.
        wrong = np.flatnonzero(states[-1, :-1]) + 1
        now = states[-1, wrong - 1]
        while len(wrong):
            for i in range(STRETCH):
                now = moves[now * width + steps[i, wrong]]
                differs = now != states[i, wrong]
                wrong, now = wrong[differs], now[differs]
                states[i, wrong] = now
                if not len(wrong):
                    break
            wrong, now = wrong[wrong + 1 < rows] + 1, now[wrong + 1 < rows]
        return states.T.ravel()[:len(data)]


def compile_rules(patterns: list[str]) -> Automaton:
    """One automaton for all ``patterns``, which may use literals, sets, groups, choices and repeats."""
    nfa = _Fragments()
    start = nfa.state()
    ends = []
    for pattern in patterns:
        ends.append(nfa.add(_parser.parse(pattern), nfa._join(start)))
    closure = []
    for state in range(len(nfa.on)):
        seen, todo = {state}, [state]
        while todo:
            for after in nfa.empty[todo.pop()]:
                if after not in seen:
                    seen.add(after)
                    todo.append(after)
        closure.append(frozenset(s for s in seen if nfa.on[s] or s in ends))
    kinds: dict[tuple[int, ...], int] = {}
    sets = list({move[0] for move in nfa.on if move})
    classes = np.array([kinds.setdefault(tuple(i for i, s in enumerate(sets) if b in s), len(kinds))
                        for b in range(256)], np.int32)
    matching = [frozenset(kind) for kind in kinds]
    index = {s: i for i, s in enumerate(sets)}
    base = closure[start]
    number = {base: 0}
    table, accepts, todo = [], [], [base]
    for subset in todo:  # grows while it is walked
        accepts.append(sum(1 << r for r, end in enumerate(ends) if end in subset))
        by_set: dict[int, set[int]] = {}
        for state in subset:
            if nfa.on[state]:
                by_set.setdefault(index[nfa.on[state][0]], set()).update(closure[nfa.on[state][1]])
        row = []
        for kind in matching:
            after = frozenset(base.union(*(by_set[i] for i in kind if i in by_set)))
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append(number[after])
        table.append(row)
    moves, found = _minimise(np.array(table, np.int64), np.array(accepts, np.int64))
    resets = (moves == 0).all(axis=0)[classes]
    return Automaton(classes, moves.astype(np.int32), found, resets)


def _minimise(moves: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input tells apart, by refining the partition of states until it is stable."""
    block = np.unique(found, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([block, block[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    first = np.unique(block, return_index=True)[1]
    order = np.argsort(first)  # the start state stays state 0
    rename = np.empty(len(first), np.int64)
    rename[order] = np.arange(len(first))
    return rename[block[moves[first[order]]]], found[first[order]]
