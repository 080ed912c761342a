"""A pattern grammar for scoring abusive clauses, composed of five finite-state transducers over token tags.

    insults -> threats -> targets -> negation -> reported speech

Each transducer emits tokens with their accumulated match weight, so later stages can discount it. An insult has a base
weight of 1, which increases if it is targeted. Violent terms have zero weight unless they have a target. Matches that
are negated or occur in reported speech are heavily down-weighted.
"""

from enum import IntEnum
from functools import reduce
from typing import NamedTuple

from deedworth.llm.transducers import ArcTable, Transducer


class Tag(IntEnum):
    """Token classes. ``MENACE`` marks violence with stated intent; ``PAUSE`` marks a comma or similar punctuation."""

    OTHER = 0
    STOP = 1
    QUOTE = 2
    INSULT = 3
    SLIGHT = 4
    INTENSIFIER = 5
    VIOLENCE = 6
    INTENT = 7
    MENACE = 8
    TARGET = 9
    NEGATION = 10
    REPORTING = 11
    SPEAKER = 12
    CONTRAST = 13
    PAUSE = 14


# Seed lexicon for English. SLIGHT words are otherwise harmless and count as insults only when targeted at someone.
ENGLISH_LEXICON = {
    Tag.INSULT: "asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile loser losers moron morons "
    "nitwit pathetic scum scumbag stupid worthless",
    Tag.SLIGHT: "clown coward creep disgusting dumb filth fool freak garbage jerk liar parasite pig trash ugly useless",
    Tag.INTENSIFIER: "absolute bloody complete damn fucking such total utter",
    Tag.VIOLENCE: "choke hurt kill murder punch shoot stab strangle torture",
    Tag.INTENT: "going gonna i'll shall wanna want we'll will",
    Tag.TARGET: "u y'all you you're your yourself yourselves",
    Tag.NEGATION: "ain't aren't can't didn't don't isn't never no nobody not wasn't won't wouldn't",
    Tag.REPORTING: "alleged called claimed quoted reported said says shouted testified told wrote yelled",
    Tag.SPEAKER: "i i'd i'm i've we we'd we're we've",
    Tag.CONTRAST: "but however",
}

_INSULT_WEIGHT = 1.0
_INTENSIFIER_WEIGHT = 0.5
_TARGETED_WEIGHTS = {Tag.INSULT: 2.5, Tag.VIOLENCE: 2.5, Tag.MENACE: 4.0}
_NEGATION_FACTOR = 0.1
_REPORTED_SPEECH_FACTOR = 0.1
# Scope of intent, target and negation tokens, as a number of following words.
_INTENT_REACH = 3
_TARGET_REACH = 4
_NEGATION_REACH = 4


class _Token(NamedTuple):
    tag: Tag
    weight: float = 0.0


def _advance_scope(reach: int, token: _Token) -> int:
    return reach if token.tag == Tag.PAUSE else max(reach - 1, 0)


def _tag_insults(intensified: bool, token: _Token) -> tuple[bool, _Token, float]:
    if token.tag == Tag.INSULT:
        weight = _INSULT_WEIGHT + _INTENSIFIER_WEIGHT * intensified
        return False, _Token(Tag.INSULT, weight), weight
    return (
        token.tag == Tag.INTENSIFIER,
        _Token(Tag.INSULT) if token.tag == Tag.SLIGHT else token,
        0.0,
    )


def _tag_threats(reach: int, token: _Token) -> tuple[int, _Token, float]:
    if token.tag == Tag.VIOLENCE and reach:
        return 0, _Token(Tag.MENACE), 0.0
    return (
        _INTENT_REACH if token.tag == Tag.INTENT else _advance_scope(reach, token),
        token,
        0.0,
    )


def _detect_targets(
    state: tuple[int, Tag | None], token: _Token
) -> tuple[tuple[int, Tag | None], _Token, float]:
    """Add weight when an insult closely follows a target, or a target immediately follows a violent verb."""
    reach, verb_tag = state
    if token.tag == Tag.TARGET:
        state = (_TARGET_REACH, None)
        added_weight = _TARGETED_WEIGHTS.get(verb_tag, 0.0)
    else:
        state = _advance_scope(reach, token), (
            token.tag if token.tag in (Tag.VIOLENCE, Tag.MENACE) else None
        )
        added_weight = (
            _TARGETED_WEIGHTS[Tag.INSULT] if token.tag == Tag.INSULT and reach else 0.0
        )
    return state, _Token(token.tag, token.weight + added_weight), added_weight


def _apply_negation(
    state: tuple[int, bool], token: _Token
) -> tuple[tuple[int, bool], _Token, float]:
    """Down-weight negated matches. After a pause or contrast word, a new statement ends the negation scope."""
    reach, after_boundary = state
    is_subject = token.tag in (Tag.SPEAKER, Tag.TARGET) and not token.weight
    if after_boundary and (is_subject or token.tag in (Tag.INTENT, Tag.INSULT)):
        reach = 0
    adjusted_weight = token.weight * _NEGATION_FACTOR if reach else token.weight
    if token.tag == Tag.NEGATION:
        state = _NEGATION_REACH, False
    else:
        reach = _advance_scope(reach, token)
        state = reach, reach > 0 and (
            after_boundary or token.tag in (Tag.PAUSE, Tag.CONTRAST)
        )
    return state, _Token(token.tag, adjusted_weight), adjusted_weight - token.weight


def _apply_reported_speech(
    state: tuple[bool, bool], token: _Token
) -> tuple[tuple[bool, bool], _Token, float]:
    """Down-weight the rest of a clause after a quotation mark or a reporting verb that is not in the first person."""
    is_reported, after_speaker = state
    adjusted_weight = (
        token.weight * _REPORTED_SPEECH_FACTOR if is_reported else token.weight
    )
    is_reported = (
        is_reported
        or token.tag == Tag.QUOTE
        or (token.tag == Tag.REPORTING and not after_speaker)
    )
    return (
        (is_reported, token.tag == Tag.SPEAKER),
        _Token(token.tag, adjusted_weight),
        adjusted_weight - token.weight,
    )


def clause_grammar() -> ArcTable:
    """Build the composed grammar. Its input is one clause's tags, and the path weight is the clause's score."""
    cascade = [
        Transducer(False, _tag_insults),
        Transducer(0, _tag_threats),
        Transducer((0, None), _detect_targets),
        Transducer((0, False), _apply_negation),
        Transducer((False, False), _apply_reported_speech),
    ]
    return reduce(Transducer.compose, cascade).tabulate([_Token(tag) for tag in Tag])
