"""A suffix automaton over sequences, and matching statistics against it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognises every part of the sequences added so far."""

    def __init__(self) -> None:
        self.steps: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, steps: dict, link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _reached(self, origin: int, symbol) -> int:
        """The state for the longest content of ``origin`` followed by ``symbol``, split off if it must be."""
        target = self.steps[origin][symbol]
        if self.length[target] == self.length[origin] + 1:
            return target
        copy = self._state(dict(self.steps[target]), self.link[target], self.length[origin] + 1)
        self.link[target] = copy
        while origin >= 0 and self.steps[origin].get(symbol) == target:
            self.steps[origin][symbol] = copy
            origin = self.link[origin]
        return copy

    def add(self, sequence: Iterable) -> None:
        """Add all parts of a sequence."""
        last = 0
        for symbol in sequence:
            if symbol in self.steps[last]:
                last = self._reached(last, symbol)
                continue
            new, origin = self._state({}, 0, self.length[last] + 1), last
            while origin >= 0 and symbol not in self.steps[origin]:
                self.steps[origin][symbol] = new
                origin = self.link[origin]
            if origin >= 0:
                self.link[new] = self._reached(origin, symbol)
            last = new

    def matches(self, sequence: Iterable) -> Iterator[int]:
        """For each symbol, the length of the longest known part that ends with it."""
        state = length = 0
        for symbol in sequence:
            while state and symbol not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.steps[state]:
                state, length = self.steps[state][symbol], length + 1
            yield length
