"""A weighted finite-state grammar of abusive clauses, composed of five small transducers.

A lexicon maps each token to a :class:`Symbol`. The insult and threat transducers rewrite their cues
as hits. The target, negation and reported-speech transducers read that output and weight each hit
by context. An arc's weight is a :class:`Factor` bitmask; the factors along a path are multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from functools import reduce
from typing import NamedTuple


class Symbol:
    """The alphabet of the transducers."""

    OTHER, INSULT, VIOLENCE, INTENSIFIER, INTENT, TARGET = range(6)
    NEGATOR, REPORTER, QUOTE, PAUSE, END, HIT = range(6, 12)


class Factor:
    """Bit flags that make up an arc's weight."""

    INTENSIFIED, INTENDED, TARGETED, NEGATED, REPORTED = (1 << bit for bit in range(5))


# Default multiplier for each factor before fitting to labels, in bit order.
FACTORS = {
    "intensified": 1.5,
    "intended": 8.0,
    "targeted": 4.0,
    "negated": 0.05,
    "reported": 0.15,
}
# Default weight of a cue without context. A text is toxic once its total reaches ln 2 (about 0.69).
CUE_WEIGHTS = {Symbol.INSULT: 0.4, Symbol.VIOLENCE: 0.05}
# Number of neighbouring words that a context word applies to.
CONTEXT_WINDOW = 4

# Built-in lexicon of common English words and punctuation, grouped by their role in a clause.
LEXICON = {
    Symbol.INSULT: "asshole bastard bitch clown creep cretin disgusting dumb fool fools freak "
    "idiot idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid "
    "trash ugly useless vermin worthless",
    Symbol.VIOLENCE: "beat burn choke destroy hurt kill murder punch shoot smash stab strangle",
    Symbol.INTENSIFIER: "absolute complete damn fucking really such total totally utter",
    Symbol.INTENT: "gonna going i'll shall wanna want we'll will",
    Symbol.TARGET: "he he's her him she she's them they they're u you you're your yourself",
    Symbol.NEGATOR: "ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't "
    "weren't won't wouldn't",
    Symbol.REPORTER: "according alleged called claimed claims quoted reported said says shouted "
    "told writes wrote",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", :",
    Symbol.END: ". ! ? ; but however",
}


class Arc(NamedTuple):
    state: Hashable
    output: int
    weight: int = 0


class Transducer(NamedTuple):
    """A deterministic transducer, defined by a start state and a transition function."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` to ``second``."""

    def transition(state: tuple, symbol: int) -> Arc:
        first_arc = first.arc(state[0], symbol)
        second_arc = second.arc(state[1], first_arc.output)
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weight | second_arc.weight,
        )

    return Transducer((first.start, second.start), transition)


def _insult_transition(intensified: bool, symbol: int) -> Arc:
    if symbol == Symbol.INSULT:
        return Arc(False, Symbol.HIT, Factor.INTENSIFIED if intensified else 0)
    return Arc(symbol == Symbol.INTENSIFIER, symbol)


def _threat_transition(reach: int, symbol: int) -> Arc:
    if symbol == Symbol.VIOLENCE:
        return Arc(reach, Symbol.HIT, Factor.INTENDED if reach else 0)
    return Arc(CONTEXT_WINDOW if symbol == Symbol.INTENT else max(reach - 1, 0), symbol)


def _target_transition(state: tuple[bool, int, int], symbol: int) -> Arc:
    """Mark the whole clause as targeted if a person is mentioned shortly before or after a hit."""
    targeted, last_symbol, reach = state
    if symbol == Symbol.END:
        return Arc(state, symbol, Factor.TARGETED if targeted else 0)
    if symbol in (Symbol.TARGET, Symbol.HIT):
        return Arc(
            (targeted or (reach > 0 and last_symbol != symbol), symbol, CONTEXT_WINDOW),
            symbol,
        )
    return Arc((targeted, last_symbol, max(reach - 1, 0)), symbol)


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Mark hits in a negator's scope as negated. A pause or a second negator ends the scope."""
    if symbol == Symbol.HIT:
        return Arc(reach, symbol, Factor.NEGATED if reach else 0)
    if symbol == Symbol.NEGATOR:
        return Arc(0 if reach else CONTEXT_WINDOW, symbol)
    return Arc(0 if symbol == Symbol.PAUSE else max(reach - 1, 0), symbol)


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    attributed, quoted = state
    if symbol == Symbol.HIT:
        return Arc(state, symbol, Factor.REPORTED if attributed or quoted else 0)
    attributed |= symbol == Symbol.REPORTER
    return Arc((attributed, quoted != (symbol == Symbol.QUOTE)), symbol)


class ClauseGrammar:
    """The composition of the five transducers. Arcs are built lazily and cached."""

    def __init__(self):
        cascade = [
            Transducer(False, _insult_transition),
            Transducer(0, _threat_transition),
            Transducer((False, Symbol.OTHER, 0), _target_transition),
            Transducer(0, _negation_transition),
            Transducer((False, False), _reported_speech_transition),
        ]
        self._machine = reduce(compose, cascade)
        self._arcs: dict[tuple[Hashable, int], Arc] = {}

    def hits(self, clause: Iterable[int]) -> list[int]:
        """Return the factor bitmask of each cue in a clause, including clause-level factors."""
        state, weights = self._machine.start, []
        for symbol in clause:
            state, output, weight = self._follow(state, symbol)
            if output == Symbol.HIT:
                weights.append(weight)
        final_weight = self._follow(state, Symbol.END).weight
        return [weight | final_weight for weight in weights]

    def _follow(self, state: Hashable, symbol: int) -> Arc:
        arc = self._arcs.get((state, symbol))
        if arc is None:
            arc = self._arcs[state, symbol] = self._machine.arc(state, symbol)
        return arc
