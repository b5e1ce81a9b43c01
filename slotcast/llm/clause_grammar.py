"""Composable weighted finite-state transducers for detecting abusive clauses.

Each transducer consumes and emits one symbol per word. Weights multiply along a path: an arc that
emits a hit scales only that hit, while an arc that emits ``END`` scales the whole clause.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

SYMBOLS = range(11)
WORD, END, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE, ABUSE, THREAT = (
    SYMBOLS
)
HIT_SYMBOLS = (ABUSE, THREAT)

# Grammar lexicon for English, German, French and Spanish.
FUNCTION_WORDS = {
    END: ". ! ? ; but aber mais pero",
    QUOTE: '" “ ” „ « »',
    HARM: "kill murder stab shoot strangle hurt beat töten umbringen erschießen tuer frapper"
    " étrangler matar golpear apuñalar",
    INTENT: "will i'll we'll gonna going go should werde werden vais allons voy vamos",
    TARGET: "you you're your yourself dich dir euch ihr toi tu vous tú usted eres",
    NEGATION: "not never nobody isn't aren't wasn't don't doesn't won't wouldn't nicht kein keine"
    " nie pas jamais no nunca",
    REPORT: "said says called calls wrote claimed reported sagte nannte schrieb dit traité dijo"
    " llamó escribió",
}

REPEATED_INSULT_WEIGHT = 1.25
INTENT_THREAT_WEIGHT = 2.0
BARE_THREAT_WEIGHT = 0.2
TARGETED_WEIGHT = 2.0
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.15
# Maximum number of intervening words between the parts of a pattern.
MAX_GAP_WORDS = 2

Arc = tuple[int, int, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted FST with start state 0. ``arcs[state][symbol]`` is (next state, output, weight)."""

    arcs: tuple[tuple[Arc, ...], ...]

    @classmethod
    def explore(cls, start: Hashable, transition: Callable[..., tuple]) -> "Transducer":
        """Build a transducer from the states reachable from ``start`` via ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            transitions = [transition(state, symbol) for symbol in SYMBOLS]
            for next_state, _, _ in transitions:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            arcs.append(
                tuple(
                    (state_ids[next_state], *rest) for next_state, *rest in transitions
                )
            )
        return cls(tuple(arcs))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a single transducer equivalent to applying ``other`` to this one's output."""

        def transition(states: tuple[int, int], symbol: int) -> tuple:
            left_state, intermediate, left_weight = self.arcs[states[0]][symbol]
            right_state, output, right_weight = other.arcs[states[1]][intermediate]
            return (left_state, right_state), output, left_weight * right_weight

        return Transducer.explore((0, 0), transition)

    def matched_clauses(
        self, symbols: Sequence[int]
    ) -> Iterator[list[tuple[int, int, float]]]:
        """Yield a list of (position, symbol, weight) hits for each matching clause."""
        state, hits = 0, []
        for position, symbol in enumerate([*symbols, END]):
            state, output, weight = self.arcs[state][symbol]
            if output in HIT_SYMBOLS:
                hits.append((position, output, weight))
            elif output == END and hits:
                yield [
                    (hit_pos, kind, hit_weight * weight)
                    for hit_pos, kind, hit_weight in hits
                ]
                hits = []


def build_abuse_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers in order."""
    stages = [
        Transducer.explore(False, _insult_transition),
        Transducer.explore((None, 0), _threat_transition),
        Transducer.explore(False, _target_transition),
        Transducer.explore(None, _negation_transition),
        Transducer.explore((False, False), _reported_speech_transition),
    ]
    return reduce(Transducer.compose, stages)


def _insult_transition(after_insult: bool, symbol: int) -> tuple:
    """Emit ``ABUSE`` for each insult, upweighting consecutive insults."""
    if symbol == INSULT:
        return True, ABUSE, REPEATED_INSULT_WEIGHT if after_insult else 1.0
    return False, symbol, 1.0


def _threat_transition(state: tuple[str | None, int], symbol: int) -> tuple:
    """Emit ``THREAT`` for a harm verb with a target, upweighting it after an intent word."""
    prefix, gap = state
    if symbol == INTENT:
        return ("intent", 0), symbol, 1.0
    if symbol == HARM and prefix == "intent, target":
        return (None, 0), THREAT, INTENT_THREAT_WEIGHT
    if symbol == HARM:
        return ("intent, harm" if prefix == "intent" else "harm", 0), symbol, 1.0
    if symbol == TARGET and prefix == "intent":
        return ("intent, target", 0), symbol, 1.0
    if symbol == TARGET and prefix in ("harm", "intent, harm"):
        return (
            (None, 0),
            THREAT,
            BARE_THREAT_WEIGHT if prefix == "harm" else INTENT_THREAT_WEIGHT,
        )
    if prefix is None or symbol == END or gap == MAX_GAP_WORDS:
        return (None, 0), symbol, 1.0
    return (prefix, gap + 1), symbol, 1.0


def _target_transition(addressed: bool, symbol: int) -> tuple:
    """Upweight a clause that addresses someone, either before or after its hits."""
    if symbol == END:
        return False, symbol, TARGETED_WEIGHT if addressed else 1.0
    return addressed or symbol in (TARGET, THREAT), symbol, 1.0


def _negation_transition(gap: int | None, symbol: int) -> tuple:
    """Heavily downweight hits that closely follow a negation."""
    if symbol == NEGATION:
        return 0, symbol, 1.0
    if gap is None or symbol == END or (symbol == WORD and gap == MAX_GAP_WORDS):
        return None, symbol, 1.0
    return (
        gap + (symbol == WORD),
        symbol,
        NEGATION_WEIGHT if symbol in HIT_SYMBOLS else 1.0,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> tuple:
    """Downweight hits in reported speech, i.e. after a reporting verb or inside quotes."""
    reported, quoted = state
    if symbol == END:
        return (False, False), symbol, 1.0
    weight = (
        REPORTED_SPEECH_WEIGHT
        if symbol in HIT_SYMBOLS and (reported or quoted)
        else 1.0
    )
    return (reported or symbol == REPORT, quoted != (symbol == QUOTE)), symbol, weight
