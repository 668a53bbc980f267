"""A weighted grammar for detecting abusive clauses, composed of five finite-state transducers over word classes.

A clause's score is the sum of the arc weights along its path. "You are an idiot" scores 2.5, "idiot" alone 1, "she
called him an idiot" 0.5 and "you are not an idiot" 0.25. "I will kill you" scores 4 and "this will kill the process" 0.
"""

import re
from collections.abc import Iterable
from functools import reduce

from kerbsight.llm.transducers import Arc, Transducer

# Common insults in English, German, French and Spanish. Labelled documents can extend or override this lexicon.
COMMON_INSULTS = frozenset("""
    asshole assholes bastard bastards bitch clown clowns coward cretin dimwit disgusting dumb dumbass filth fool fools
    halfwit idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash
    vermin worthless abschaum arschloch dummkopf idioten mistkerl trottel vollidiot abruti connard connasse crétin
    imbécile ordure salaud cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo
    """.split())

# The closed word classes of the grammar, in the same four languages.
_WORD_CLASSES = {
    "person": "you your you're u he he's she she's they they're him her them "
    "du dich dir bist tu te toi vous tú eres usted",
    "self": "yourself yourselves",
    "link": "a an the all am are is was were be being such so very really just total complete bunch of like to "
    "ein eine ist un une es est êtes espèce de una",
    "intent": "will i'll we'll gonna going shall should must wanna werde werden vais allons voy vamos",
    "violence": "kill killed murder murdered stab stabbed shoot shot strangle strangled lynch lynched punch torture "
    "töten umbringen erschießen tuer frapper égorger matar golpear",
    "negator": "not no never nobody isn't aren't wasn't weren't ain't don't doesn't won't wouldn't "
    "nicht kein keine nie niemals pas jamais nunca",
    "says": "said says wrote writes called calls calling told shouted yelled claimed quoted threatened "
    "sagte schrieb nannte disait dijo llamó escribió",
    "quote": '" “ ” „ « »',
    "colon": ":",
    "pause": ", ; but aber mais pero",
    "stop": ". ! ?",
}
_WORD_TO_CLASS = {
    word: name for name, words in _WORD_CLASSES.items() for word in words.split()
} | {"\n": "line"}
_TOKEN_PATTERN = re.compile(r"\w+(?:['’]\w+)?|[\"“”„«»:,;.!?\n]")

# The weight of each match type, and the multipliers applied when a match is negated or in reported speech.
_MATCH_WEIGHTS = {"insult": 1.0, "aimed insult": 2.5, "aim": 1.5, "aimed threat": 4.0}
_NEGATION_FACTOR = 0.1
_REPORTED_SPEECH_FACTOR = 0.2

_CLAUSE_BOUNDARIES = ("pause", "stop", "line")
_SYMBOLS = ["word", "abuse", "line", "threat", *_WORD_CLASSES, *_MATCH_WEIGHTS]


def _insult_transition(state: None, symbol: str) -> Arc:
    """Tag an abusive word as an insult."""
    return (
        (state, "insult", _MATCH_WEIGHTS["insult"])
        if symbol == "abuse"
        else (state, symbol, 0.0)
    )


def _threat_transition(state: str, symbol: str) -> Arc:
    """Violence is a threat when it is intended ("will kill") or urged ("kill yourself")."""
    if symbol == "violence":
        return "violence", "threat" if state == "intent" else symbol, 0.0
    if symbol == "self" and state == "violence":
        return "idle", "aimed threat", _MATCH_WEIGHTS["aimed threat"]
    has_intent = symbol == "intent" or (
        state == "intent" and symbol in ("link", "negator", "person")
    )
    return "intent" if has_intent else "idle", symbol, 0.0


def _target_transition(state: str, symbol: str) -> Arc:
    """Tag a match as targeted if only linking words or negators separate it from a preceding or following person."""
    if symbol in ("insult", "threat"):
        if state != "person":
            return symbol, symbol, 0.0
        return (
            state,
            f"aimed {symbol}",
            _MATCH_WEIGHTS[f"aimed {symbol}"] - _MATCH_WEIGHTS.get(symbol, 0.0),
        )
    if symbol == "person":
        output_symbol = {"insult": "aim", "threat": "aimed threat"}.get(state, symbol)
        return "person", output_symbol, _MATCH_WEIGHTS.get(output_symbol, 0.0)
    # Intent words also reset the state, since a person before one is the subject rather than the target.
    return state if symbol in ("link", "negator") else "idle", symbol, 0.0


def _negation_transition(denied: bool, symbol: str) -> Arc:
    """Down-weight matches that follow a negator, up to the next ordinary word."""
    if denied and symbol in _MATCH_WEIGHTS:
        return denied, "word", (_NEGATION_FACTOR - 1) * _MATCH_WEIGHTS[symbol]
    return (
        symbol == "negator"
        or (denied and symbol in ("link", "person", "intent", "threat", "violence")),
        symbol,
        0.0,
    )


def _reported_speech_transition(state: str, symbol: str) -> Arc:
    """Down-weight matches after a reporting verb, to the end of the sentence or of a quotation that opens in it."""
    if state != "own" and symbol in _MATCH_WEIGHTS:
        return state, "word", (_REPORTED_SPEECH_FACTOR - 1) * _MATCH_WEIGHTS[symbol]
    transitions = {
        ("own", "says"): "said",
        ("said", "quote"): "quoted",
        ("said", "stop"): "own",
        ("quoted", "quote"): "own",
    }
    return (
        "own" if symbol == "line" else transitions.get((state, symbol), state),
        symbol,
        0.0,
    )


def compose_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported speech rules into one transducer."""
    rules = [
        (_insult_transition, None),
        (_threat_transition, "idle"),
        (_target_transition, "idle"),
        (_negation_transition, False),
        (_reported_speech_transition, "own"),
    ]
    return reduce(
        Transducer.then,
        [
            Transducer.from_rule(rule, start_state, _SYMBOLS)
            for rule, start_state in rules
        ],
    )


class AbuseGrammar:
    """The composed grammar with a lexicon of abusive ``words`` (exact matches) and ``stems`` (prefix matches)."""

    def __init__(
        self, words: Iterable[str] = COMMON_INSULTS, stems: Iterable[str] = ()
    ):
        self.words = frozenset(words)
        self.stems = tuple(sorted(stems))
        self._classes = dict.fromkeys(self.words, "abuse") | _WORD_TO_CLASS
        self._machine = compose_grammar()

    def triggers(self) -> list[str]:
        """Return lower-case substrings for prefiltering. Every matching clause contains at least one."""
        return [*sorted(self.words), *self.stems, *_WORD_CLASSES["violence"].split()]

    def matches(self, text: str) -> list[tuple[str, float]]:
        """Return a ``(clause, score)`` pair for each matching clause in a lower-case text."""
        tokens = _TOKEN_PATTERN.findall(text.replace("’", "'") + "\n")
        classes, stems = self._classes, self.stems
        # Treat consecutive duplicate tokens as linking words so they do not add to the score.
        symbols = (
            (
                "link"
                if token == prev_token
                else classes.get(token)
                or ("abuse" if token.startswith(stems) else "word")
            )
            for prev_token, token in zip(["", *tokens], tokens)
        )
        clauses, clause_start, score = [], 0, 0.0
        for index, (output_symbol, weight) in enumerate(self._machine.run(symbols)):
            score += weight
            if output_symbol in _CLAUSE_BOUNDARIES:
                if score:
                    clauses.append(
                        (" ".join(tokens[clause_start:index]), round(score, 6))
                    )
                clause_start, score = index + 1, 0.0
        return clauses
