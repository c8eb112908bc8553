"""Word tokenization on ASCII whitespace, consistent with ``bytes.split``."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, lit, regexp_extract_all, sha2

from namesake.runtime import ship_to_executors

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def split_words(text: Column | str) -> Column:
    """Split a text into words without normalizing them. Null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def words_digest(text: Column | str) -> Column:
    """Return the SHA-256 of a text's words joined by single spaces, for whitespace-insensitive comparison."""
    return sha2(array_join(split_words(text), " "), 256)


@ship_to_executors
def remove_word_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove the words in each ``[start, end)`` span from ``text``, along with their trailing whitespace."""
    is_whitespace = _IS_WHITESPACE[np.frombuffer(b" " + text, np.uint8)]
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    segments, cursor = [], 0
    for start, end in sorted(spans):
        segments.append(text[cursor : offsets[start]])
        cursor = max(cursor, offsets[end])
    return b"".join([*segments, text[cursor:]])
