"""Deterministic weighted finite-state transducers and the clause grammar composed from them.

Weights are stored as tuples of feature names whose values are summed along a path, so a composed
transducer can be reweighted without being recomposed.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from itertools import accumulate

import numpy as np

FEATURES = "insult more_insults violence intent aimed_insult aimed_threat negated reported".split()
# Number of following words in the scope of a negation, intent cue, target or attack.
_SCOPE_WORDS = 4


class Symbol(IntEnum):
    """Word classes. `BREAK` ends a clause and resets every transducer to its start state."""

    WORD = 0
    BREAK = 1
    INSULT = 2
    VIOLENCE = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7


Arc = tuple[Hashable, Symbol, tuple[str, ...]]


@dataclass(frozen=True)
class Transducer:
    """A transducer whose `arc(state, symbol)` returns the next state, output symbol and weight."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def compose(self, second: "Transducer") -> "Transducer":
        """Return a transducer that feeds this transducer's output into `second`."""

        def composed_arc(states: tuple, symbol: Symbol) -> Arc:
            first_state, first_output, first_weight = self.arc(states[0], symbol)
            second_state, second_output, second_weight = second.arc(
                states[1], first_output
            )
            return (
                (first_state, second_state),
                second_output,
                first_weight + second_weight,
            )

        return Transducer((self.start, second.start), composed_arc)

    def compile(self) -> "Machine":
        """Build the transition and weight tables for all reachable states."""
        states = [self.start]
        state_ids = {self.start: 0}
        transitions = []
        weights = []
        for state in states:
            arcs = [
                (self.start, s, ()) if s == Symbol.BREAK else self.arc(state, s)
                for s in Symbol
            ]
            for next_state, _, _ in arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            transitions.append([state_ids[next_state] for next_state, _, _ in arcs])
            weights.append(
                [[weight.count(name) for name in FEATURES] for _, _, weight in arcs]
            )
        return Machine(transitions, np.array(weights, np.int8))


@dataclass(frozen=True)
class Machine:
    """A compiled transducer: tables of next states and feature counts, indexed by state and symbol."""

    moves: list[list[int]]
    weights: np.ndarray

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the feature counts of the arc taken for each input symbol."""
        transitions = self.moves
        states = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        return self.weights[np.fromiter(states, np.int64, len(symbols)), symbols]


def build_clause_grammar() -> Transducer:
    """Build the cascade that masks negated and reported attacks, then scores the rest and their targets."""
    cascade = [
        Transducer(0, _negation_transition),
        Transducer(False, _reported_speech_transition),
        Transducer(False, _insult_transition),
        Transducer(0, _threat_transition),
        Transducer((Symbol.WORD, 0), _target_transition),
    ]
    return reduce(Transducer.compose, cascade)


def _is_attack(symbol: Symbol) -> bool:
    return symbol in (Symbol.INSULT, Symbol.VIOLENCE)


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Mask the first attack within the scope of a negation."""
    if reach and _is_attack(symbol):
        return 0, Symbol.WORD, ("negated",)
    return _SCOPE_WORDS if symbol == Symbol.NEGATION else max(reach - 1, 0), symbol, ()


def _reported_speech_transition(is_reporting: bool, symbol: Symbol) -> Arc:
    """Mask all attacks that follow a reporting verb."""
    if is_reporting and _is_attack(symbol):
        return True, Symbol.WORD, ("reported",)
    return is_reporting or symbol == Symbol.REPORT, symbol, ()


def _insult_transition(has_insulted: bool, symbol: Symbol) -> Arc:
    """Emit `insult` for the first insult and `more_insults` for each subsequent one."""
    if symbol == Symbol.INSULT:
        return True, symbol, ("more_insults" if has_insulted else "insult",)
    return has_insulted, symbol, ()


def _threat_transition(reach: int, symbol: Symbol) -> Arc:
    """Emit `violence` for a violent word, plus `intent` if it is within the scope of an intent cue."""
    if symbol == Symbol.VIOLENCE:
        return 0, symbol, ("violence", "intent") if reach else ("violence",)
    return _SCOPE_WORDS if symbol == Symbol.INTENT else max(reach - 1, 0), symbol, ()


def _target_transition(state: tuple[Symbol, int], symbol: Symbol) -> Arc:
    """Emit `aimed_insult` for a target near an insult, or `aimed_threat` for one shortly after a violent word."""
    last_symbol, reach = state
    weight = ()
    if {last_symbol, symbol} == {Symbol.TARGET, Symbol.INSULT}:
        weight = ("aimed_insult",)
    elif (last_symbol, symbol) == (Symbol.VIOLENCE, Symbol.TARGET):
        weight = ("aimed_threat",)
    if symbol == Symbol.TARGET or _is_attack(symbol):
        return (symbol, _SCOPE_WORDS), symbol, weight
    return (last_symbol, reach - 1) if reach > 1 else (Symbol.WORD, 0), symbol, weight
