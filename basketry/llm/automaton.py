"""Compile many regular expressions into one deterministic automaton.

Patterns use literals, escapes (``\\xHH`` or an escaped sign), classes, groups,
``|``, ``?``, ``*``, ``+`` and ``{n}`` or ``{n,}``. The automaton reads bytes
and stops in its last state as soon as any pattern has matched anywhere.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

_TOKEN = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\[\^?\]?(?:\\.|[^\]])*\]|\{\d+,?\}|.", re.DOTALL)


class Automaton(NamedTuple):
    """``moves[state * n_classes + classes[byte]]`` is the next state; reading starts in state 0."""

    classes: np.ndarray
    moves: np.ndarray
    n_classes: int
    found: int


def _char(token: str) -> str:
    return chr(int(token[2:], 16)) if token[:2] == "\\x" else token[-1]


def _byte_set(token: str, any_case: bool) -> frozenset[int]:
    """The bytes that one literal or class stands for."""
    if token[0] == "[" and len(token) > 1:
        signs, chosen, i = _TOKEN.findall(token[1:-1].removeprefix("^")), set(), 0
        while i < len(signs):
            low = high = ord(_char(signs[i]))
            if i + 2 < len(signs) and signs[i + 1] == "-":
                high, i = ord(_char(signs[i + 2])), i + 2
            chosen |= set(range(low, high + 1))
            i += 1
        if token[1] == "^":
            chosen = set(range(256)) - chosen
    else:
        chosen = {ord(_char(token))}
    if any_case:
        chosen |= {ord(chr(b).swapcase()) for b in chosen if b < 128 and chr(b).isalpha()}
    return frozenset(chosen)


class _Graph:
    """States with byte moves and free moves, built while a pattern is read."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def choice(self, tokens: list[str], at: int, start: int, any_case: bool) -> tuple[int, int]:
        """Read alternatives from ``start`` until a closing bracket; gives the end state and the place in tokens."""
        end = self.state()
        here = start
        while at < len(tokens) and tokens[at] != ")":
            if tokens[at] == "|":
                self.free[here].append(end)
                here, at = start, at + 1
                continue
            first = at
            begin = self.state()
            self.free[here].append(begin)
            here, at = self.item(tokens, first, begin, any_case)
            sign = tokens[at] if at < len(tokens) else ""
            if sign in ("?", "*"):
                self.free[begin].append(here)
            if sign in ("*", "+"):
                self.free[here].append(begin)
            if sign[:1] == "{" and len(sign) > 1:
                for _ in range(int(sign.strip("{,}")) - 1):
                    begin = self.state()
                    self.free[here].append(begin)
                    here, _ = self.item(tokens, first, begin, any_case)
                if sign[-2] == ",":
                    self.free[here].append(begin)
            if sign in ("?", "*", "+") or len(sign) > 2 and sign[0] == "{":
                after = self.state()
                self.free[here].append(after)
                here, at = after, at + 1
        self.free[here].append(end)
        return end, at

    def item(self, tokens: list[str], at: int, start: int, any_case: bool) -> tuple[int, int]:
        if tokens[at] == "(":
            end, at = self.choice(tokens, at + 1, start, any_case)
            return end, at + 1
        end = self.state()
        self.moves[start].append((_byte_set(tokens[at], any_case), end))
        return end, at + 1


def compile_patterns(patterns: list[tuple[str, bool]]) -> Automaton:
    """Build the automaton of ``(pattern, any_case)`` pairs by subset construction, then minimise it."""
    graph = _Graph()
    start, ends = graph.state(), set()
    for pattern, any_case in patterns:
        own = graph.state()
        graph.free[start].append(own)
        ends.add(graph.choice(_TOKEN.findall(pattern), 0, own, any_case)[0])

    def closed(states: set[int]) -> frozenset[int]:
        seen, left = set(states), list(states)
        while left:
            fresh = set(graph.free[left.pop()]) - seen
            seen |= fresh
            left += fresh
        return frozenset(seen)

    sets = {chosen for moves in graph.moves for chosen, _ in moves}
    kinds: dict[tuple[bool, ...], int] = {}
    classes = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], dtype=np.uint8)
    samples = [int(np.argmax(classes == k)) for k in range(len(kinds))]
    begin = closed({start})
    follow: dict[int, frozenset[int]] = {}
    numbers, rows, found = {begin: 0}, [], -1
    left = [begin]
    for group in left:  # grows while it is read
        row = []
        for byte in samples:
            reached = {to for state in group for chosen, to in graph.moves[state] if byte in chosen}
            after = begin.union(*(follow.get(s) or follow.setdefault(s, closed({s})) for s in reached))
            if after & ends:
                row.append(found)
                continue
            if after not in numbers:
                numbers[after] = len(left)
                left.append(after)
            row.append(numbers[after])
        rows.append(row)
    moves = np.array([*rows, [found] * len(samples)])
    moves[moves == found] = found = len(rows)
    return _minimal(moves, found, classes)


def _minimal(moves: np.ndarray, found: int, classes: np.ndarray) -> Automaton:
    """Merge states that no text can tell apart."""
    part = (np.arange(len(moves)) == found).astype(np.int64)
    while True:
        _, finer = np.unique(np.column_stack([part, part[moves]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == part.max():
            break
        part = finer
    order = np.full(part.max() + 1, -1)
    _, firsts = np.unique(part, return_index=True)
    for number, state in enumerate(np.sort(firsts)):  # state 0 stays first
        order[part[state]] = number
    small = np.zeros((len(firsts), moves.shape[1]), dtype=np.int32)
    small[order[part]] = order[part[moves]]
    return Automaton(classes, small.reshape(-1), moves.shape[1], int(order[part[found]]))


def matching_lines(automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the byte ranges hold a match. All ranges advance together, one byte a step."""
    order = np.argsort(starts - ends, kind="stable")  # the longest first
    begin, length = starts[order], (ends - starts)[order]
    state = np.zeros(len(order), dtype=np.int32)
    left = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), side="right")
    for step, n in enumerate(left):
        letters = automaton.classes[data[begin[:n] + step]]
        state[:n] = automaton.moves[state[:n] * automaton.n_classes + letters]
    hits = np.zeros(len(order), dtype=bool)
    hits[order] = state == automaton.found
    return hits
