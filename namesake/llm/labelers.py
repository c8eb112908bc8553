"""Labeling functions that vote on candidate spans, and additional span features for the classifier.

Each labeling function has a fixed polarity, positive or negative, and either votes or abstains. None is assumed to be
reliable: their accuracies are estimated from the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from namesake.llm import gazetteers
from namesake.llm.spans import SPAN_KINDS

Test = Callable[[Column], Column]

_KIND_INDEX = {kind.name: index for index, kind in enumerate(SPAN_KINDS)}

# The conventional format of each span kind.
_WELL_FORMED_PATTERNS = {
    "email": r"^[A-Za-z][^@]*@[^@]*\.[A-Za-z]{2,}$",
    "ip": r"^[1-9][0-9]{1,2}(\.(0|[1-9][0-9]{0,2})){3}$",
    "card": r"^[3-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}$",
    "phone": r"^\+[1-9][0-9]{0,2}[ .-]",
    "local_phone": r"^(\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[2-9][0-9]{2}([.-])[2-9][0-9]{2}\2[0-9]{4}|0[1-9].*)$",
    "national_id": r"^((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}|[0-9]{8}-?[A-Z])$",
    "secret": r"^(?>[^0-9]*+[0-9]++){4}",
}
_PLACEHOLDER_PATTERN = r"([0-9])(?:[ .-]?\1){7}|^1[ .-]?2[ .-]?3[ .-]?4[ .-]?5[ .-]?6|^(?:John|Jane) Doe$|^Lorem Ipsum"


class LabelingFunction(NamedTuple):
    name: str
    in_favour: bool
    speaks: Test


def _has_word(
    text: Column,
    terms: Sequence[str],
    start: str = r"(?<!\p{L})",
    end: str = r"(?!\p{L})",
) -> Column:
    return text.rlike(f"(?iu){start}(?:{'|'.join(terms)}){end}")


def _dispatch_by_kind(span: Column, conditions: Mapping[str, Column]) -> Column:
    return coalesce(
        *(
            when(span["kind"] == _KIND_INDEX[kind], condition)
            for kind, condition in conditions.items()
        ),
        lit(False),
    )


def _is_well_formed(span: Column) -> Column:
    return _dispatch_by_kind(
        span,
        {
            kind: span["value"].rlike(pattern)
            for kind, pattern in _WELL_FORMED_PATTERNS.items()
        },
    )


def _has_given_name(span: Column) -> Column:
    return _dispatch_by_kind(
        span,
        dict.fromkeys(
            ["email", "person"], _has_word(span["value"], gazetteers.GIVEN_NAMES)
        ),
    )


def _has_typical_word(span: Column) -> Column:
    terms_by_kind = {
        "email": gazetteers.MAIL_PROVIDERS,
        "address": gazetteers.STREET_WORDS,
        "person": gazetteers.FAMILY_NAMES,
    }
    conditions = {
        kind: _has_word(span["value"], terms) for kind, terms in terms_by_kind.items()
    }
    return _dispatch_by_kind(
        span,
        conditions
        | {
            "secret": _has_word(
                span["value"], gazetteers.KEY_PREFIXES, start="^", end=""
            )
        },
    )


def _has_impersonal_word(span: Column) -> Column:
    terms_by_kind = {
        "email": gazetteers.ROLE_MAILBOXES,
        "person": gazetteers.IMPERSONAL_WORDS + gazetteers.STREET_WORDS,
    }
    return _dispatch_by_kind(
        span,
        {
            kind: _has_word(span["value"], terms)
            for kind, terms in terms_by_kind.items()
        },
    )


def _has_positive_cue(span: Column) -> Column:
    conditions = {
        kind: _has_word(span["before"], cues) for kind, cues in gazetteers.CUES.items()
    }
    conditions["person"] |= _has_word(span["value"], gazetteers.TITLES, start="^")
    return _dispatch_by_kind(span, conditions)


def _has_negative_cue(span: Column) -> Column:
    return _has_word(
        span["before"], gazetteers.NEGATIVE_CUES, end=r"(?: no| nr| number)?\P{L}*$"
    )


def _is_assigned_value(span: Column) -> Column:
    return _dispatch_by_kind(
        span, {"secret": span["before"].rlike(r"""[:=]\s*["']\z|=\z""")}
    )


LABELING_FUNCTIONS = (
    LabelingFunction("regex_checked", True, lambda span: span["certain"]),
    LabelingFunction("regex_well_formed", True, _is_well_formed),
    LabelingFunction(
        "regex_placeholder",
        False,
        lambda span: span["value"].rlike(_PLACEHOLDER_PATTERN),
    ),
    LabelingFunction("gazetteer_given_name", True, _has_given_name),
    LabelingFunction("gazetteer_typical_word", True, _has_typical_word),
    LabelingFunction("gazetteer_impersonal_word", False, _has_impersonal_word),
    LabelingFunction("context_announced", True, _has_positive_cue),
    LabelingFunction("context_assigned", True, _is_assigned_value),
    LabelingFunction("context_thing", False, _has_negative_cue),
    LabelingFunction(
        "context_quantity",
        False,
        lambda span: _has_word(span["after"], gazetteers.UNITS, start="^ ?"),
    ),
)

# Classifier features in addition to the votes. They have no polarity; the classifier learns their weights.
SPAN_FEATURES: Mapping[str, Test] = {
    "starts_sentence": lambda span: span["before"].rlike(r"(?:^|[.!?\n])\s*\z"),
    "follows_colon": lambda span: span["before"].rlike(r"[:=]\s*\z"),
    "ends_clause": lambda span: span["after"].rlike(r"^(?:[,.;)\r\n]|\z)"),
    "has_punctuation": lambda span: span["value"].rlike(r"[-.(]"),
    "has_three_parts": lambda span: span["value"].rlike(r"[ .-][^ .-]++[ .-]"),
    "among_numbers": lambda span: span["before"].rlike(r"[0-9]\W*\z")
    | span["after"].rlike(r"^\W*[0-9]"),
}


def encode_evidence(span: Column) -> Column:
    """Encode a span as a bitmask: :data:`LABELING_FUNCTIONS` votes in the low bits, then :data:`SPAN_FEATURES`."""
    predicates = [
        *(labeler.speaks for labeler in LABELING_FUNCTIONS),
        *SPAN_FEATURES.values(),
    ]
    return sum(
        when(predicate(span), 1 << bit).otherwise(0)
        for bit, predicate in enumerate(predicates)
    )
