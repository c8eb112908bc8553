"""Null-safe multi-column hashes that treat null as a distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, sha2, struct, to_json


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns`` for estimates and filters.

    Plain ``xxhash64`` skips nulls, so (a, null) would collide with (null, a).
    """
    return expr(
        "xxhash64({})".format(", ".join(f"isnull({name}), {name}" for name in columns))
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a SHA-256 digest of ``columns``, collision-resistant enough to identify the row."""
    return sha2(to_json(struct(*columns)), 256)
