"""Clean and parse raw string fields. Nulls are preserved throughout."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    contains,
    expr,
    lit,
    regexp_like,
    regexp_replace,
    upper,
    when,
)

# Unicode whitespace, plus the four separator control characters U+001C to U+001F.
WHITE_SPACE = "".join(
    map(
        chr,
        (
            *range(0x09, 0x0E),
            *range(0x1C, 0x21),
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
# The same set for use in a regex character class. Java matches it many times faster than an explicit character list.
SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
ASCII_SPACE_CLASS = r"\s"

# Strings treated as missing values, as in pandas. Note that NA is also Namibia's country code.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")
# The regex for each supported date format field.
_DATE_PARTS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def is_one_of(expression: str, values: Sequence[str]) -> Column:
    """Check whether a SQL ``expression`` is in ``values``. Unlike ``isin``, this makes one JVM call for all values."""
    literals = (
        "'{}'".format(value.replace("\\", r"\\").replace("'", r"\'"))
        for value in values
    )
    return expr(f"{expression} IN ({', '.join(literals)})") if values else lit(False)


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace from ``text``, including Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace in ``text`` with a single space."""
    # Fast path: nearly all text is printable ASCII with single spaces, and checking that is cheaper than rewriting it.
    is_normalized = regexp_like(text, lit(r"\A[ -~]*+\z")) & ~contains(text, lit("  "))
    return coalesce(
        when(~is_normalized, regexp_replace(text, f"[{SPACE_CLASS}]+", " ")), text
    )


def clean_text(text: Column | str) -> Column:
    """Normalize free text for storage: collapse whitespace, trim and convert to uppercase."""
    return upper(F.trim(collapse_whitespace(text)))


def parse_flag(text: Column) -> Column:
    """Return true for exactly ``Y``, false for exactly ``N``, and null otherwise."""
    return when(text == "Y", True).when(text == "N", False)


def parse_date(text: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first of ``formats`` that succeeds. Other formats and invalid dates return null.

    A format must contain ``yyyy``, and may contain ``MM`` and ``dd`` for two digits or ``M`` and ``d`` for one or two.
    A missing month or day defaults to 1. Unlike Spark's built-in parser, this never fails a job on input that only
    partially matches a format.
    """
    trimmed = trim(text)
    return coalesce(
        *(_parse_date_with_format(trimmed, fmt) for fmt in formats),
        lit(None).cast("date"),
    )


def _parse_date_with_format(text: Column, fmt: str) -> Column:
    tokens = re.findall("y+|M+|d+|[^yMd]", fmt)
    fields = [token for token in tokens if token.isalpha()]
    group_refs = {field[0]: f"${index}" for index, field in enumerate(fields, start=1)}
    if (
        "y" not in group_refs
        or len(group_refs) < len(fields)
        or not _DATE_PARTS.keys() >= set(fields)
    ):
        raise ValueError(
            f"{fmt!r} is no date format of {', '.join(_DATE_PARTS)} and separators."
        )
    pattern_body = "".join(
        f"({_DATE_PARTS[token]})" if token in fields else re.escape(token)
        for token in tokens
    )
    pattern = rf"\A{pattern_body}\z"
    ymd_text = regexp_replace(
        text, pattern, "-".join(group_refs.get(field, "1") for field in "yMd")
    )
    return when(text.rlike(pattern), ymd_text.try_cast("date"))
