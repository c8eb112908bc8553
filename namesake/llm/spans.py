"""Extract candidate PII spans from text, with their offsets and surrounding context."""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    forall,
    get,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from namesake.llm.rows import let

CONTEXT_CHARS = 32


class SpanKind(NamedTuple):
    name: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    """Optional validator. Matches that pass are marked ``certain``; all others are candidates for the classifier."""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# Lookarounds that prevent matching a number inside a word or a longer number.
_START = r"(?=[(0-9])(?<![\p{L}\p{N}+./-])"
_END = r"(?![\p{L}\p{N}]|[./-][0-9])"

# Repeated groups are possessive because Java would otherwise use stack space for each repetition. An email match is
# attempted only at the start of a run of email characters or at the end of the previous match; any later start would
# also fail, and trying them all takes quadratic time.
SPAN_KINDS = (
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    SpanKind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    SpanKind("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    SpanKind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    SpanKind(
        "local_phone",
        _START
        + r"(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
        + _END,
    ),
    SpanKind(
        "national_id",
        _START + r"(?:[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[0-9]{8}-?[A-Z])" + _END,
    ),
    SpanKind("address", _START + r"[0-9]{1,5},?(?: \p{Lu}\p{Ll}++){2,4}"),
    SpanKind("person", r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}"),
    # A key, token or password: a long string that contains both letters and digits.
    SpanKind(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]++={0,2}",
    ),
)


def find_candidates(text: Column) -> Column:
    """Return the leftmost non-overlapping matches for each of :data:`SPAN_KINDS`, in near-linear time.

    Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind`` index, the matched ``value``, a
    ``certain`` flag, and the context ``before`` and ``after`` it, truncated at the adjacent match of the same kind.
    Null text yields no spans.
    """

    def match_all_kinds(has_digit: Column) -> Column:
        # Most texts contain neither a digit nor an @, so these prefilters skip every pattern but one.
        prefilters = {"email": text.contains("@"), "person": text.isNotNull()}
        matches = (
            when(prefilters.get(kind.name, has_digit), _find_matches(text, index))
            for index, kind in enumerate(SPAN_KINDS)
        )
        return flatten(array_compact(array(*matches)))

    return let(text.rlike("[0-9]"), match_all_kinds)


def _find_matches(text: Column, kind_index: int) -> Column:
    """Find spans of one kind. Spark does not return match offsets, so they are summed from match and gap lengths."""
    kind = SPAN_KINDS[kind_index]

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            value = matches[index]
            return struct(
                (end - length(value)).alias("start"),
                lit(kind_index).alias("kind"),
                end.alias("end"),
                value.alias("value"),
                (kind.check(value) if kind.check else lit(False)).alias("certain"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = transform(
            matches, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, size(matches), operator.add), build_span
        )

    def locate_matches(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(split(text, kind.pattern), lambda gaps: build_spans(matches, gaps)),
        )

    return let(regexp_extract_all(text, lit(kind.pattern), 0), locate_matches)


def prefix_scan(
    values: Column, count: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, over ``count`` non-negative integers.

    Successive passes combine each element with the one 1, 2, 4, ... positions before it (Hillis-Steele scan).
    Appending results one at a time would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, index: combine(x, coalesce(get(acc, index - offset), lit(0)))
        )

    return aggregate(sequence(lit(0), log2(count + 1).cast("int")), values, scan_step)
