"""Apply the update feed to stored tables. Applying a feed is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from namesake.operators.cleaning import validate_feed
from namesake.operators.joins import balanced_lookup, salted_lookup_join
from namesake.operators.keys import KeyAssignment, assign_applicant_ids, get_or_create
from namesake.operators.numbering import next_id, add_sequential_ids
from namesake.operators.updates import merge_requests
from namesake.plans.load import append_new_keys, stored_keys
from namesake.runtime import checkpoint_to_parquet
from namesake.sources.stores import append_missing, upsert
from namesake.sources.warehouse import Warehouse
from namesake.tables import (
    APPLICANT,
    FEED_QUARANTINE,
    FLAT_APPLICANT,
    PERSON_COLUMNS,
    REQUEST,
    REQUEST_COLUMNS,
    Table,
)

# Lineage columns: the feed row that created a request, the last one merged into it, and the outcome of the last merge.
APPENDED_REQUEST = REQUEST.with_columns("feedid")
CORRECTED_REQUEST = APPENDED_REQUEST.with_columns("merged_feedid")
MERGED_REQUEST = CORRECTED_REQUEST.with_columns("outcome")
FLAT_REQUEST = Table(
    "flat_requests",
    ("feedid", *REQUEST_COLUMNS, "applicantid", "created"),
    key=("feedid",),
)
CREATED_FLAT_APPLICANT = FLAT_APPLICANT.with_columns("feedid")


def quarantine_invalid_deliveries(feed: DataFrame, target: Warehouse) -> DataFrame:
    """Quarantine invalid feed rows with their rejection reasons, and return the cleaned valid rows."""
    validated = validate_feed(feed).kept()
    append_missing(target, FEED_QUARANTINE, validated.rejected)
    return validated.accepted


def register_applicants(accepted: DataFrame, target: Warehouse) -> DataFrame:
    """Append the new applicants in the accepted feed rows, and return the keys of both new and existing ones."""
    keys = assign_applicant_ids(accepted, target.read(APPLICANT), "feedid")
    target.append(APPLICANT, keys.filter("is_new"))
    return keys


def register_contacts(accepted: DataFrame, target: Warehouse) -> KeyAssignment:
    """Like :func:`register_applicants`, but for both applicants and contacts."""
    keys = stored_keys(accepted, "feedid", target)
    append_new_keys(keys, target)
    return keys


def _filter_unapplied(accepted: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the feed rows not yet applied. Ids increase over time, so a range filter skips most of the Parquet data."""
    min_id, max_id = accepted.agg(F.min("feedid"), F.max("feedid")).first()
    return accepted.join(
        existing.select("feedid").filter(col("feedid").between(min_id, max_id)),
        "feedid",
        "left_anti",
    )


def append_feed(feed: DataFrame, target: Warehouse) -> None:
    """Append any new applicants and contacts, then one request per valid feed row in ``feedid`` order."""
    existing = target.read(APPENDED_REQUEST)
    accepted = _filter_unapplied(quarantine_invalid_deliveries(feed, target), existing)
    requests = register_contacts(accepted, target).attach(accepted)
    target.append(
        APPENDED_REQUEST,
        add_sequential_ids(
            requests, ["feedid"], "requestid", next_id(existing, "requestid")
        ),
    )


def merge_feed(feed: DataFrame, target: Warehouse) -> None:
    """Upsert the latest valid feed row for each submission number into the request table.

    Readers see the previous request table until the merged one is complete.
    """
    accepted = quarantine_invalid_deliveries(feed, target)
    updates = register_contacts(accepted, target).attach(accepted)
    target.overwrite(
        MERGED_REQUEST, merge_requests(target.read(MERGED_REQUEST), updates)
    )


def correct_requests(feed: DataFrame, target: Warehouse) -> DataFrame:
    """Upsert the same values as :func:`merge_feed`, and return the current state of the requests in the feed.

    No ``outcome`` is recorded, so only those requests are shuffled and only files with changed rows are rewritten.
    """
    accepted = quarantine_invalid_deliveries(feed, target)
    existing = target.read(CORRECTED_REQUEST)
    updates = checkpoint_to_parquet(
        register_contacts(accepted, target).attach(accepted)
    )
    knumbers = checkpoint_to_parquet(updates.select("knumber").distinct())
    matched = checkpoint_to_parquet(
        balanced_lookup(
            existing, knumbers, "knumber", "left_semi", salt_by=["requestid"]
        )
    )
    merged = checkpoint_to_parquet(
        merge_requests(matched, updates, next_id(existing, "requestid"))
    )
    upsert(target, CORRECTED_REQUEST, merged)
    return merged.select(*REQUEST.columns)


def insert_into_flat(feed: DataFrame, target: Warehouse) -> None:
    """Append one request per valid feed row in the flat layout, creating any missing flat applicants.

    ``created`` flags the feed row that created an applicant. The new applicant stores that row's ``feedid``, so the
    flag stays correct even if the job fails between its two writes.
    """
    accepted = _filter_unapplied(
        quarantine_invalid_deliveries(feed, target), target.read(FLAT_REQUEST)
    )
    keys = get_or_create(
        accepted, target.read(FLAT_APPLICANT), PERSON_COLUMNS, "applicantid", "feedid"
    )
    target.append(
        CREATED_FLAT_APPLICANT,
        keys.filter("is_new").withColumnRenamed("first_seen", "feedid"),
    )
    created_flags = target.read(CREATED_FLAT_APPLICANT).selectExpr(
        "feedid", "true AS created"
    )
    requests = salted_lookup_join(accepted, keys, PERSON_COLUMNS).join(
        created_flags, "feedid", "left"
    )
    target.append(FLAT_REQUEST, requests.fillna({"created": False}))
