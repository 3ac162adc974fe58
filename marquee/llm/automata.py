"""Minimal acyclic automata of words, and pairs of words one edit apart.

The pairs are those that the acceptor of the words, a transducer that makes one
edit, and the acceptor again let through when they are composed. Only the
transducer's two states matter: before the edit both sides read the same
letters, after it they read the same letters again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field


@dataclass
class State:
    """A state. Its accepted words are numbered in sorted order: ``before`` says how many come before each letter's."""

    final: bool
    arcs: dict[str, "State"]
    before: dict[str, int] = field(default_factory=dict)
    words: int = 0


Pairs = list[tuple[int, int]]


class Acceptor:
    """States with the same accepted rests are one, also between several sets of words added to the same acceptor."""

    def __init__(self) -> None:
        self.states: dict[tuple, State] = {}
        self.shared: dict[tuple[int, int], Pairs] = {}
        self.replaced: dict[int, Pairs] = {}

    def add(self, words: Sequence[str], low: int = 0, high: int | None = None, depth: int = 0) -> State:
        """The initial state for these sorted, different words. They are as deep in calls as they are long."""
        high = len(words) if high is None else high
        final = low < high and len(words[low]) == depth
        at, arcs = low + final, {}
        while at < high:
            letter, stop = words[at][depth], at + 1
            while stop < high and words[stop][depth] == letter:
                stop += 1
            arcs[letter] = self.add(words, at, stop, depth + 1)
            at = stop
        key = (final, *((letter, id(state)) for letter, state in arcs.items()))
        if key not in self.states:
            state = self.states[key] = State(final, arcs, words=int(final))
            for letter, following in arcs.items():
                state.before[letter] = state.words
                state.words += following.words
        return self.states[key]

    def same(self, a: State, b: State) -> Pairs:
        """Words that both states accept: their numbers in each."""
        if a is b:
            return [(i, i) for i in range(a.words)]
        key = id(a), id(b)
        if key not in self.shared:
            found = [(0, 0)] if a.final and b.final else []
            for letter, state in a.arcs.items():
                if letter in b.arcs:
                    i, j = a.before[letter], b.before[letter]
                    found += [(i + x, j + y) for x, y in self.same(state, b.arcs[letter])]
            self.shared[key] = found
        return self.shared[key]

    def one_replaced(self, a: State) -> Pairs:
        """Pairs of accepted words that differ in one letter."""
        if id(a) not in self.replaced:
            found, arcs = [], list(a.arcs.items())
            for n, (letter, state) in enumerate(arcs):
                i = a.before[letter]
                found += [(i + x, i + y) for x, y in self.one_replaced(state)]
                for other, following in arcs[n + 1:]:
                    j = a.before[other]
                    found += [(i + x, j + y) for x, y in self.same(state, following)]
            self.replaced[id(a)] = found
        return self.replaced[id(a)]

    def one_inserted(self, a: State, b: State, at_end: bool) -> Pairs:
        """Words of ``a`` that become one of ``b`` by inserting a letter; behind the last letter only if ``at_end``.

        Of several places that give the same word the last one counts, so every pair is found once.
        """
        found = []
        for letter, state in b.arcs.items():
            j = b.before[letter]
            if at_end and a.final and state.final:
                found.append((0, j))
            for following, rest in a.arcs.items():
                if following != letter and following in state.arcs:
                    i, k = a.before[following], j + state.before[following]
                    found += [(i + x, k + y) for x, y in self.same(rest, state.arcs[following])]
            if letter in a.arcs:
                i = a.before[letter]
                found += [(i + x, j + y) for x, y in self.one_inserted(a.arcs[letter], state, at_end)]
        return found
