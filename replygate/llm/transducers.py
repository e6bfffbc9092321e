"""Sequential weighted finite-state transducers with multiplicative weights."""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    state: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with one arc per state and input symbol, and a final weight per state."""

    alphabet: Sequence[int]
    start: Hashable
    arcs: Mapping[tuple[Hashable, int], Arc]
    finals: Mapping[Hashable, float]

    @classmethod
    def from_rule(
        cls,
        alphabet: Sequence[int],
        start: Hashable,
        transition: Callable[[Hashable, int], Arc],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from a transition function, including every state reachable from ``start``."""
        arcs, finals, stack = {}, {}, [start]
        while stack:
            if (state := stack.pop()) not in finals:
                finals[state] = final_weight(state)
                arcs |= {
                    (state, symbol): transition(state, symbol) for symbol in alphabet
                }
                stack += [arcs[state, symbol].state for symbol in alphabet]
        return cls(alphabet, start, arcs, finals)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(states: tuple, symbol: int) -> Arc:
            first = self.arcs[states[0], symbol]
            second = other.arcs[states[1], first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        def final_weight(states: tuple) -> float:
            return self.finals[states[0]] * other.finals[states[1]]

        return Transducer.from_rule(
            self.alphabet, (self.start, other.start), transition, final_weight
        )

    def path(self, symbols: Iterable[int]) -> tuple[list[Arc], float]:
        """Return the arcs traversed for the input and the final weight of the last state."""
        state, traversed = self.start, []
        for symbol in symbols:
            traversed.append(self.arcs[state, symbol])
            state = traversed[-1].state
        return traversed, self.finals[state]
