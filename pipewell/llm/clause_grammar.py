"""A weighted finite-state grammar for scoring abusive clauses.

A lexicon maps words to symbols. Five small transducers then rewrite the symbols in sequence, each scaling the
weight of its output. They are composed into one deterministic transducer, so scoring takes one table lookup per
word. "You stupid idiot" scores five times as high as "idiot", and "he is not an idiot" a fifth as high.
"""

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple

# Input symbols assigned to words, followed by two symbols that only transducers emit.
SYMBOLS = (
    WORD,
    INSULT,
    INTENSIFIER,
    TARGET,
    INTENT,
    VIOLENCE,
    NEGATION,
    REPORT,
    QUOTE,
) = range(9)
ABUSE, THREAT = 9, 10

# English, German, French and Spanish words with their symbol and weight. Contractions are split at the apostrophe,
# giving "t" for "isn't" and "ll" for "I'll". Insults with weight 0.5 also have benign meanings.
_WORD_CLASSES = [
    (
        INSULT,
        1.0,
        "arsehole asshole assholes bastard bastards bitch bitches cretin cretins cunt dickhead dimwit",
    ),
    (
        INSULT,
        1.0,
        "dipshit douchebag dumbass fucker fuckwit halfwit idiot idiotic idiots imbecile imbeciles jackass",
    ),
    (
        INSULT,
        1.0,
        "lowlife moron moronic morons motherfucker nitwit scum scumbag shithead slut stupid twat",
    ),
    (INSULT, 1.0, "wanker whore"),
    (
        INSULT,
        0.5,
        "brainless clown clowns coward creep degenerate despicable disgusting dumb filth fool fools freak",
    ),
    (
        INSULT,
        0.5,
        "garbage jerk liar loser losers parasite pathetic prick repulsive trash ugly vermin vile worthless",
    ),
    (
        INSULT,
        1.0,
        "abschaum arschloch drecksau dummkopf hurensohn missgeburt mistkerl schlampe trottel vollidiot",
    ),
    (
        INSULT,
        1.0,
        "abruti abrutie connard connasse crétin enculé enfoiré imbécile salaud salope",
    ),
    (
        INSULT,
        1.0,
        "cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo puta",
    ),
    (
        INTENSIFIER,
        1.0,
        "absolute bloody complete damn filthy fucking goddamn such total utter utterly",
    ),
    (INTENSIFIER, 1.0, "verdammte verdammter espèce putain maldita maldito"),
    (TARGET, 1.0, "you your yourself yourselves he him she her they them everyone"),
    (TARGET, 1.0, "dich dir euch ihn tu toi vous usted ustedes eres"),
    (INTENT, 1.0, "will ll shall gonna going want wanna should must deserve deserves"),
    (INTENT, 1.0, "werde werden vais allons voy vamos"),
    (
        VIOLENCE,
        1.0,
        "behead butcher exterminate kill lynch maim murder rape slaughter stab strangle torture",
    ),
    (VIOLENCE, 1.0, "erschieße ersteche töte töten égorger tuer matar mataré"),
    (
        NEGATION,
        1.0,
        "hardly neither never no nobody nor not t kein keine nicht nie jamais pas nunca",
    ),
    (
        REPORT,
        1.0,
        "according alleged called claimed claims quoted reported said says testified told wrote",
    ),
    (REPORT, 1.0, "nannte sagte schrieb dit selon traité dijo llamó según"),
    (QUOTE, 1.0, '" “ ” „ « »'),
]
LEXICON = {
    word: (symbol, weight)
    for symbol, weight, words in _WORD_CLASSES
    for word in words.split()
}


class Transducer(NamedTuple):
    """A start state and a transition function from (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    arc: Callable[[Hashable, int], tuple[Hashable, int, float]]


def _insult_transition(heated: bool, symbol: int) -> tuple[bool, int, float]:
    """Emit ``ABUSE`` for an insult, with a higher weight directly after an intensifier or another insult."""
    if symbol == INSULT:
        return True, ABUSE, 1.5 if heated else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_transition(
    state: tuple[str, int], symbol: int
) -> tuple[tuple[str, int], int, float]:
    """Emit ``THREAT`` when a target follows a violent verb, with a higher weight if intent precedes the verb."""
    context, words_remaining = state
    if symbol == INTENT:
        return ("intent", 3), symbol, 1.0
    if symbol == VIOLENCE:
        return (
            ("intended violence" if context == "intent" else "violence", 3),
            symbol,
            1.0,
        )
    if symbol == TARGET and context.endswith("violence"):
        return ("", 0), THREAT, 3.0 if context == "intended violence" else 1.5
    return (
        (context, words_remaining - 1) if words_remaining > 1 else ("", 0),
        symbol,
        1.0,
    )


def _target_transition(reach: int, symbol: int) -> tuple[int, int, float]:
    """Double the weight of abuse within four words after a target."""
    if symbol == ABUSE:
        return reach, symbol, 2.0 if reach else 1.0
    return 4 if symbol == TARGET else max(reach - 1, 0), symbol, 1.0


def _negation_transition(reach: int, symbol: int) -> tuple[int, int, float]:
    """Down-weight abuse and threats in the scope of a negation, which ends after three ordinary words."""
    if symbol == NEGATION:
        return 3, symbol, 1.0
    return (
        max(reach - (symbol == WORD), 0),
        symbol,
        0.1 if reach and symbol in (ABUSE, THREAT) else 1.0,
    )


def _reported_speech_transition(
    state: tuple[bool, bool], symbol: int
) -> tuple[tuple[bool, bool], int, float]:
    """Down-weight abuse and threats in quotes or after a reporting verb, as they are usually reported speech."""
    is_reported, in_quotes = state
    weight = 0.2 if (is_reported or in_quotes) and symbol in (ABUSE, THREAT) else 1.0
    return (
        (is_reported or symbol == REPORT, in_quotes != (symbol == QUOTE)),
        symbol,
        weight,
    )


TRANSDUCERS = (
    Transducer(False, _insult_transition),
    Transducer(("", 0), _threat_transition),
    Transducer(0, _target_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers so that the output of ``first`` is the input of ``second``."""

    def transition(state: tuple, symbol: int) -> tuple[tuple, int, float]:
        first_state, first_output, first_weight = first.arc(state[0], symbol)
        second_state, second_output, second_weight = second.arc(state[1], first_output)
        return (first_state, second_state), second_output, first_weight * second_weight

    return Transducer((first.start, second.start), transition)


class CompiledTransducer:
    """A transducer compiled to a transition table over its reachable states."""

    def __init__(self, transducer: Transducer):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._table = []
        for state in states:
            arcs = [transducer.arc(state, symbol) for symbol in SYMBOLS]
            for next_state, _, _ in arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            self._table.append(
                [
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in arcs
                ]
            )

    def weigh(self, clause: Iterable[tuple[int, float]]) -> tuple[float, float]:
        """Return the abuse and threat scores for a clause of (symbol, weight) pairs."""
        state, totals = 0, [0.0] * (THREAT + 1)
        for symbol, weight in clause:
            state, output, factor = self._table[state][symbol]
            totals[output] += weight * factor
        return totals[ABUSE], totals[THREAT]
