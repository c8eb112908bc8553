"""Assign surrogate keys to applicants, contacts and requests, reusing existing ids and generating new ones.

An initial load is the case with no existing rows. Ids depend only on the data, never on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unhex

from namesake.functions.hashing import fingerprint
from namesake.operators.joins import find_hot_keys, lookup_join
from namesake.operators.numbering import asc_nulls_last, next_id, add_sequential_ids
from namesake.runtime import checkpoint, run_concurrently, checkpoint_to_parquet
from namesake.tables import APPLICANT_COLUMNS, PERSON_COLUMNS, REQUEST, REQUEST_COLUMNS

_REQUEST_ORDER = tuple(
    dict.fromkeys(("decisiondate", "knumber", "contactid", *REQUEST_COLUMNS))
)
_DIGEST_COLUMN = "applicant_digest"
_CONTACT_KEY = (_DIGEST_COLUMN, "contact")


class LargeTable(NamedTuple):
    """A table that is too large to join in full."""

    like: Callable[[DataFrame], DataFrame]
    """Fetches the stored rows that match the given rows, including at least the oldest match for each."""
    next_id: int
    with_ids: Callable[[DataFrame], DataFrame] | None = None
    """Equivalent of :func:`with_existing_ids` for distinct rows, set when cheaper than fetching the stored rows."""


ExistingRows = DataFrame | LargeTable | None


def with_existing_ids(
    df: DataFrame, stored: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Add the smallest ``id_column`` of the ``stored`` rows that match on ``columns``, or null if none match."""
    return lookup_join(
        df, stored.groupBy(*columns).agg(F.min(id_column).alias(id_column)), columns
    )


def get_or_create(
    records: DataFrame,
    stored: ExistingRows,
    columns: Sequence[str],
    id_column: str,
    seen: str,
) -> DataFrame:
    """Return one row per natural key (``columns``) in ``records``, with ``id_column``, ``first_seen`` and ``is_new``.

    Keys found in ``stored`` get their smallest existing id. New keys get sequential ids after the largest existing
    one, ordered by ``first_seen`` (the minimum ``seen`` per key) and then by ``columns``. Key comparison is null-safe.
    """
    distinct_keys = records.groupBy(*columns).agg(F.min(seen).alias("first_seen"))

    def assign_new_ids(new_keys: DataFrame, start: int) -> DataFrame:
        numbered = add_sequential_ids(
            new_keys, asc_nulls_last("first_seen", *columns), id_column, start
        )
        return numbered.selectExpr(id_column, *new_keys.columns, "true AS is_new")

    if stored is None:
        return assign_new_ids(distinct_keys, next_id(stored, id_column))
    if isinstance(stored, LargeTable):
        distinct_keys, start = checkpoint(distinct_keys), stored.next_id
        if stored.with_ids:
            resolved = stored.with_ids(distinct_keys)
        else:
            resolved = with_existing_ids(
                distinct_keys, stored.like(distinct_keys), columns, id_column
            )
    else:
        resolved, start = with_existing_ids(
            distinct_keys, stored, columns, id_column
        ), next_id(stored, id_column)
    resolved = checkpoint_to_parquet(
        resolved.selectExpr(
            id_column, *distinct_keys.columns, f"{id_column} IS NULL AS is_new"
        )
    )
    return resolved.filter("NOT is_new").union(
        assign_new_ids(resolved.filter("is_new").select(*distinct_keys.columns), start)
    )


def assign_applicant_ids(
    records: DataFrame, stored: ExistingRows, seen: str
) -> DataFrame:
    return get_or_create(records, stored, APPLICANT_COLUMNS, "applicantid", seen)


@dataclass(frozen=True)
class KeyAssignment:
    """The applicants and contacts referenced by denormalised records, as returned by :func:`get_or_create`."""

    applicants: DataFrame
    contacts: DataFrame
    hot_people: DataFrame | None
    hot_applicants: DataFrame | None

    def attach(self, records: DataFrame) -> DataFrame:
        """Replace the applicant columns and ``contact`` with their surrogate keys, joining ``records`` only once."""
        applicants = _with_applicant_digest(self.applicants).select(
            "applicantid", _DIGEST_COLUMN
        )
        contacts = self.contacts.select("applicantid", "contactid", "contact")
        people = lookup_join(
            contacts, applicants, "applicantid", hot=self.hot_applicants
        )
        return lookup_join(
            _with_applicant_digest(records), people, _CONTACT_KEY, hot=self.hot_people
        ).drop(*_CONTACT_KEY)


def _with_applicant_digest(df: DataFrame) -> DataFrame:
    """Replace the applicant columns with their SHA-256 digest, for use as a compact join key."""
    # Cast to binary because JSON encoding would make distinct strings collide if they contain invalid UTF-8.
    as_bytes = df.withColumns(
        {name: col(name).cast("string").cast("binary") for name in APPLICANT_COLUMNS}
    )
    return as_bytes.withColumn(
        _DIGEST_COLUMN, unhex(fingerprint(APPLICANT_COLUMNS))
    ).drop(*APPLICANT_COLUMNS)


def assign_keys(
    records: DataFrame,
    seen: str,
    applicants: ExistingRows = None,
    contacts: ExistingRows = None,
) -> KeyAssignment:
    """Get or create the applicant and contact ids for denormalised ``records``. New ids are ordered by ``seen``."""
    people = checkpoint(
        records.groupBy(*PERSON_COLUMNS).agg(
            F.min(seen).alias(seen), count("*").alias("records")
        )
    )
    applicant_keys, hot_people, hot_digests = run_concurrently(
        records.sparkSession,
        partial(assign_applicant_ids, people, applicants, seen),
        partial(find_hot_keys, _with_applicant_digest(people), _CONTACT_KEY, "records"),
        partial(find_hot_keys, _with_applicant_digest(people), _DIGEST_COLUMN),
    )
    keyed_people = lookup_join(
        _with_applicant_digest(people),
        _with_applicant_digest(applicant_keys).select("applicantid", _DIGEST_COLUMN),
        _DIGEST_COLUMN,
        hot=hot_digests,
    )
    contact_keys = get_or_create(
        keyed_people, contacts, ("applicantid", "contact"), "contactid", seen
    )
    hot_applicants = (
        None if hot_digests is None else find_hot_keys(contact_keys, "applicantid")
    )
    return KeyAssignment(applicant_keys, contact_keys, hot_people, hot_applicants)


def assign_request_ids(requests: DataFrame, start: int = 1) -> DataFrame:
    """Add ``requestid`` to keyed requests, ordered by decision date, submission number and then all other columns."""
    return add_sequential_ids(
        requests, asc_nulls_last(*_REQUEST_ORDER), "requestid", start
    ).select(*REQUEST.columns)
