"""Probabilistic automata of string formats, inferred by ALERGIA (Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

END_SYMBOL = ""

_UNSEEN_PSEUDOCOUNT = 0.01
_TOLERANCE_BITS = 16.0


@dataclass(eq=False)
class _State:
    """An automaton state, with a count for each next character or end of string, and its outgoing transitions.

    It starts as a prefix tree node holding the sorted ``examples`` that share their first ``depth`` characters.
    The tree is expanded lazily, so long examples do not allocate a state per character.
    """

    examples: list[str]
    depth: int = 0

    def _next_symbol(self, example: str) -> str:
        return example[self.depth : self.depth + 1]

    @cached_property
    def counts(self) -> Counter[str]:
        return Counter(map(self._next_symbol, self.examples))

    @cached_property
    def targets(self) -> dict[str, _State]:
        branches = groupby(self.examples, self._next_symbol)
        return {
            symbol: _State(list(branch), self.depth + 1)
            for symbol, branch in branches
            if symbol != END_SYMBOL
        }


@dataclass(frozen=True)
class FormatAutomaton:
    """A transition table of ``(cost in bits, next state)`` per state and character, plus costs for unseen characters.

    Cycles discard length information, so the automaton also stores the ``min_length`` of its training examples and
    their maximum cost per character.
    """

    arcs: list[dict[str, tuple[float, int]]]
    unseen_bits: list[float]
    min_length: int = 0
    max_bits_per_character: float = math.inf

    def most_bits(self, length: int) -> float:
        """Return the maximum cost at which a string of this length is still about as likely as a training example."""
        return (
            self.max_bits_per_character * length + _TOLERANCE_BITS
            if length >= self.min_length
            else -math.inf
        )

    def walk(self, symbols: Iterable[str], state: int) -> tuple[float, int]:
        """Consume ``symbols`` starting from ``state``, and return the total cost in bits and the final state."""
        total = 0.0
        for symbol in symbols:
            cost, state = self.arcs[state].get(symbol) or (
                self.unseen_bits[state],
                state,
            )
            total += cost
        return total, state

    def bits(self, text: str) -> float:
        """Return the negative log2 likelihood of ``text``, or infinity as soon as it exceeds ``most_bits``."""
        if len(text) < self.min_length:
            return math.inf
        total = 0.0
        state = 0
        limit = self.most_bits(len(text))
        for character in (*text, END_SYMBOL):
            cost, state = self.arcs[state].get(character) or (
                self.unseen_bits[state],
                state,
            )
            total += cost
            if total > limit:
                return math.inf
        return total


def _are_compatible(red_state: _State, candidate: _State, significance: float) -> bool:
    """Return whether two states, and recursively their successors, pass the Hoeffding compatibility test."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(red_state, candidate)]
    while stack:
        first, second = stack.pop()
        n_first = first.counts.total()
        n_second = second.counts.total()
        bound = bound_factor * (n_first**-0.5 + n_second**-0.5)
        if bound >= 1:
            continue
        for symbol in first.counts.keys() | second.counts.keys():
            if (
                abs(first.counts[symbol] / n_first - second.counts[symbol] / n_second)
                > bound
            ):
                return False
        common_symbols = first.targets.keys() & second.targets.keys()
        stack += [
            (first.targets[symbol], second.targets[symbol]) for symbol in common_symbols
        ]
    return True


def _merge_states(red_state: _State, blue_state: _State) -> None:
    stack = [(red_state, blue_state)]
    while stack:
        dest, source = stack.pop()
        dest.counts.update(source.counts)
        for symbol, state in source.targets.items():
            if dest.targets.setdefault(symbol, state) is not state:
                stack.append((dest.targets[symbol], state))
        source.targets.clear()


def infer_format(
    examples: Iterable[str], significance: float = 0.01
) -> FormatAutomaton:
    """Infer an automaton from non-empty examples by merging statistically compatible states of their prefix tree.

    Uses red-blue state merging: the most frequent blue (fringe) state is processed first, and is tested against its
    parent, then against the red (accepted) states from newest to oldest.
    """
    examples = sorted(examples)
    red_ids = {_State(examples): 0}
    while fringe := [
        (red, symbol)
        for red in red_ids
        for symbol, state in red.targets.items()
        if state not in red_ids
    ]:
        parent, symbol = max(fringe, key=lambda arc: arc[0].counts[arc[1]])
        state = parent.targets[symbol]
        matches = (
            red
            for red in (parent, *reversed(red_ids))
            if _are_compatible(red, state, significance)
        )
        if match := next(matches, None):
            parent.targets[symbol] = match
            _merge_states(match, state)
        else:
            red_ids[state] = len(red_ids)

    def build_arcs(state: _State) -> dict[str, tuple[float, int]]:
        total = state.counts.total()
        return {
            symbol: (
                math.log2(total / count),
                red_ids[state.targets.get(symbol, state)],
            )
            for symbol, count in state.counts.items()
        }

    arcs = list(map(build_arcs, red_ids))
    unseen_bits = [
        math.log2(state.counts.total() / _UNSEEN_PSEUDOCOUNT) for state in red_ids
    ]
    max_bits_per_char = max(
        FormatAutomaton(arcs, unseen_bits).bits(example) / len(example)
        for example in examples
    )
    return FormatAutomaton(
        arcs, unseen_bits, min(map(len, examples)), max_bits_per_char
    )
