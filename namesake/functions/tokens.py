"""Tokenize names and addresses for matching.

Every tokenizer returns a non-null array of strings that preserves order and duplicates. The address functions
read the applicant columns ``street1``, ``street2``, ``city``, ``countrycode``, ``zipcode`` and ``postalcode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    try_element_at,
    when,
)

from namesake.functions.text import ASCII_SPACE_CLASS, SPACE_CLASS

# Suffixes that do not help identify a company or person.
LEGAL_SUFFIXES = ("corp", "inc", "llc", "co", "ltd", "gmbh")
PERSONAL_TITLES = ("phd", "md", "dds", "jr", "ii", "iii")


def extract_tokens(text: Column | str, char_class: str) -> Column:
    """Extract the runs of characters matching ``char_class``, a regex character class without the brackets."""
    return regexp_extract_all(coalesce(text, lit("")), lit(f"[{char_class}]+"), 0)


def words(text: Column | str, space_class: str = ASCII_SPACE_CLASS) -> Column:
    """Split ``text`` on whitespace, preserving case and punctuation."""
    return extract_tokens(text, f"^{space_class}")


def strip_suffix_token(tokens: Column, suffixes: Sequence[str]) -> Column:
    """Drop the last token if it is one of ``suffixes``, ignoring periods."""
    last_token = replace(try_element_at(tokens, lit(-1)), lit("."))
    return F.slice(
        tokens, 1, size(tokens) - when(last_token.isin(*suffixes), 1).otherwise(0)
    )


def name_tokens(
    name: Column | str = "applicant", space_class: str = ASCII_SPACE_CLASS
) -> Column:
    """Split a company name into lowercase tokens and drop its legal suffix."""
    return strip_suffix_token(words(lower(name), space_class), LEGAL_SUFFIXES)


def unicode_name_tokens(name: Column | str = "applicant") -> Column:
    """Tokenize like :func:`name_tokens`, but also split on Unicode whitespace such as non-breaking spaces."""
    return name_tokens(name, SPACE_CLASS)


def contact_tokens(contact: Column | str = "contact") -> Column:
    """Split a person's name into lowercase tokens, keeping only a-z and hyphens and dropping a trailing title."""
    normalized = regexp_replace(lower(contact), f"[^-a-z{SPACE_CLASS}]", "")
    return strip_suffix_token(words(normalized, SPACE_CLASS), PERSONAL_TITLES)


def postal_code() -> Column:
    """Return the five-digit ZIP code for US addresses, and the postal code if the country is different or unknown."""
    return when(col("countrycode") == "US", substring("zipcode", 1, 5)).otherwise(
        col("postalcode")
    )


def _address_parts() -> list[Column | str]:
    return ["street1", "street2", "city", postal_code()]


def address_line() -> Column:
    """Concatenate street, city and postal code into one lowercase string."""
    return lower(concat_ws(" ", *_address_parts()))


def address_tokens() -> Column:
    """Split street, city and postal code into lowercase tokens, preserving punctuation."""
    return words(address_line())


def plain_address_tokens() -> Column:
    """Extract lowercase ASCII alphanumeric tokens from street, city and postal code."""
    return extract_tokens(address_line(), "a-z0-9")


def legacy_name_tokens(name: Column | str = "applicant") -> Column:
    """Tokenize a name as in legacy results: surrounding whitespace yields empty tokens, and null yields ``none``."""
    return strip_suffix_token(
        split(coalesce(lower(name), lit("none")), f"[{SPACE_CLASS}]+"), LEGAL_SUFFIXES
    )


def legacy_address_tokens() -> Column:
    """Tokenize an address as in legacy results: leading or trailing punctuation yields an empty token."""
    return split(address_line(), "[^a-z0-9]+")


def legacy_words(text: Column) -> Column:
    """Split like Java's ``split``: an empty token is emitted for ``''`` and for whitespace before the first word."""
    has_leading_empty_token = text.rlike(
        rf"\A(?:\z|[{ASCII_SPACE_CLASS}]++[^{ASCII_SPACE_CLASS}])"
    )
    return when(has_leading_empty_token, array_prepend(words(text), "")).otherwise(
        words(text)
    )


def legacy_graph_name_tokens(name: Column | str = "applicant") -> Column:
    """Return :func:`name_tokens` as in legacy similarity tables, splitting with :func:`legacy_words`."""
    return strip_suffix_token(legacy_words(lower(name)), LEGAL_SUFFIXES)


def legacy_graph_address_tokens() -> Column:
    """Return :func:`address_tokens` as in legacy similarity tables, splitting each part with :func:`legacy_words`."""
    return concat(*(legacy_words(lower(part)) for part in _address_parts()))
