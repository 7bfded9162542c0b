"""Weighted finite-state transducers over small alphabets.

A transducer reads symbols and writes one symbol for each, adding up weights on
the way.  Composed, several of them read a sequence in one pass as if each read
what the one before it wrote.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field


@dataclass
class Transducer:
    """``arcs`` lead from a state and a symbol to the next state, the symbol
    written and its weight.  Where there is no arc, the symbol is written as it
    is and the state stays.  Every sequence begins in state 0."""

    arcs: dict[tuple[int, int], tuple[int, int, float]] = field(default_factory=dict)

    def step(self, state: int, symbol: int) -> tuple[int, int, float]:
        return self.arcs.get((state, symbol), (state, symbol, 0.0))

    def read(self, symbols: Iterable[int]) -> tuple[list[int], float]:
        """What is written for ``symbols``, and the total weight."""
        state, written, total = 0, [], 0.0
        for symbol in symbols:
            state, symbol, weight = self.step(state, symbol)
            written.append(symbol)
            total += weight
        return written, total


def composed(first: Transducer, second: Transducer, alphabet: Iterable[int]) -> Transducer:
    """The transducer that does what ``second`` does with the output of
    ``first``.  Only pairs of states that can be reached get a state."""
    alphabet, numbers, result = list(alphabet), {(0, 0): 0}, Transducer()
    waiting = [(0, 0)]
    while waiting:
        pair = waiting.pop()
        for symbol in alphabet:
            a, between, one = first.step(pair[0], symbol)
            b, written, two = second.step(pair[1], between)
            if (a, b) not in numbers:
                numbers[a, b] = len(numbers)
                waiting.append((a, b))
            result.arcs[numbers[pair], symbol] = (numbers[a, b], written, one + two)
    return result
