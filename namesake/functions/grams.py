"""Word n-grams and the Dice coefficient. An n-gram is represented as its tokens joined by a single space."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    size,
    zip_with,
)


def ngrams(tokens: Column | str, n: int, partial: bool = False) -> Column:
    """Return every sequence of ``n`` consecutive tokens, preserving order and duplicates.

    With ``partial``, a non-empty array of fewer than ``n`` tokens yields one shorter n-gram instead of none.
    """
    if n < 1:
        raise ValueError(f"An n-gram has at least one token, not {n}.")
    tokens = col(tokens) if isinstance(tokens, str) else tokens
    if n == 1:
        return tokens
    num_tokens = size(tokens)
    num_grams = greatest(
        num_tokens - (n - 1), least(num_tokens, lit(1)) if partial else lit(0)
    )
    grams = F.slice(tokens, 1, num_grams)
    for position in range(2, n + 1):
        grams = zip_with(
            grams,
            F.slice(tokens, position, num_grams),
            lambda gram, token: concat_ws(" ", gram, token),
        )
    return grams


def gram_set(
    tokens: Column | str, orders: Iterable[int] = (1, 2), partial: bool = False
) -> Column:
    """Return the distinct n-grams of all ``orders``, by default unigrams and bigrams."""
    grams = [ngrams(tokens, n, partial) for n in orders]
    return array_distinct(concat(*grams)) if grams else array().cast("array<string>")


def dice_from_counts(intersection_size: Column, size1: Column, size2: Column) -> Column:
    """Compute the Dice coefficient of two sets from their sizes and the size of their intersection."""
    return 2.0 * intersection_size / greatest(size1 + size2, lit(1))


def dice(grams1: Column | str, grams2: Column | str) -> Column:
    """Compute the Dice coefficient of two n-gram sets: 1 for equal sets, 0 for disjoint or empty ones."""
    return dice_from_counts(
        size(array_intersect(grams1, grams2)), size(grams1), size(grams2)
    )
