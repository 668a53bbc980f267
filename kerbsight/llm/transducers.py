"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A transition table where ``arcs[state][symbol]`` is (next state, output symbol, weight). The start state is 0."""

    arcs: list[dict[str, Arc]]

    @classmethod
    def from_rule(
        cls,
        transition_fn: Callable[[Hashable, str], Arc],
        start_state: Hashable,
        alphabet: Sequence[str],
    ) -> "Transducer":
        """Build a transducer by evaluating a transition function over all reachable states."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                next_state, output, weight = transition_fn(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = (state_ids[next_state], output, weight)
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other`` and summing their weights."""

        def composed_transition(states: tuple[int, int], symbol: str) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight + second_weight

        return Transducer.from_rule(composed_transition, (0, 0), list(self.arcs[0]))

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
