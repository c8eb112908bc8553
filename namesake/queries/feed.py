"""Update feed queries: change previews, and dry runs that apply the feed to scratch copies of the stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.operators.cleaning import validate_feed
from namesake.operators.matching import find_best_matches, make_scan_fetcher
from namesake.operators.updates import pending_changes
from namesake.plans import feed as jobs
from namesake.plans.published import changes_since
from namesake.plans.refresh import keep_resolved, refresh_from_feed
from namesake.plans.resolve import UPDATED_LABELS, update_resolution
from namesake.runtime import checkpoint, run_concurrently
from namesake.sources.stores import Export
from namesake.sources.warehouse import Warehouse
from namesake.tables import (
    APPLICANT,
    APPLICANT_COLUMNS,
    CONTACT,
    FEED,
    FLAT_APPLICANT,
    REGISTRY,
    REQUEST,
    RESOLVED_REQUEST,
)


def _accepted(export: Export) -> DataFrame:
    return validate_feed(export.read(FEED)).accepted


def feed_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the column-level changes that merging the feed would make to the stored requests."""
    export = Export(spark, folder)
    return pending_changes(export.read(REQUEST), _accepted(export))


def match_feed_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Match each distinct feed applicant to the most similar stored applicant, or to null if none matches."""
    export = Export(spark, folder)
    feed_applicants = checkpoint(
        _accepted(export)
        .groupBy(*APPLICANT_COLUMNS)
        .agg(F.min("feedid").alias("first_feedid"))
    )
    matches = find_best_matches(
        feed_applicants, "first_feedid", make_scan_fetcher(export.read(APPLICANT))
    )
    return feed_applicants.select("first_feedid", "applicant").join(
        matches, "first_feedid"
    )


def assign_applicant_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing or newly assigned ID of each feed applicant, appending new ones to the applicant table."""
    export = Export(spark, folder)
    target = Warehouse.scratch(spark).copy_from(export, APPLICANT)
    return jobs.register_applicants(_accepted(export), target).withColumnRenamed(
        "first_seen", "first_feedid"
    )


def assign_contact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing or newly assigned ID of each feed contact, appending new ones after their applicants."""
    export = Export(spark, folder)
    target = Warehouse.scratch(spark).copy_from(export, APPLICANT, CONTACT)
    keys = jobs.register_contacts(_accepted(export), target)
    return keys.contacts.selectExpr(
        *CONTACT.columns, "first_seen AS first_feedid", "is_new"
    )


def append_feed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed and return the new requests, each with the ID of its source feed record."""
    export = Export(spark, folder)
    target = Warehouse.scratch(spark).copy_from(export, *REGISTRY)
    jobs.append_feed(export.read(FEED), target)
    appended = target.read(jobs.APPENDED_REQUEST).filter("feedid IS NOT NULL")
    return appended.select("requestid", "feedid", *REQUEST.columns[1:])


def upsert_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed by submission number and return the request table with each row's merge outcome."""
    export = Export(spark, folder)
    target = Warehouse.scratch(spark).copy_from(export, *REGISTRY)
    jobs.merge_feed(export.read(FEED), target)
    return target.read(jobs.MERGED_REQUEST).drop("feedid", "merged_feedid")


def insert_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the feed into the legacy flat schema and return the new requests with their existing or new applicants."""
    export = Export(spark, folder)
    target = Warehouse.scratch(spark).copy_from(export, FLAT_APPLICANT)
    jobs.insert_into_flat(export.read(FEED), target)
    return target.read(jobs.FLAT_REQUEST)


def incremental_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each applicant's company ID before and after incrementally resolving the feed's new applicants."""
    export = Export(spark, folder)
    target = Warehouse.scratch(spark).copy_from(export, APPLICANT)
    run_concurrently(
        spark,
        partial(update_resolution, export.read(APPLICANT), target),
        partial(jobs.register_applicants, _accepted(export), target),
    )
    update_resolution(target.read(APPLICANT), target)
    return target.read(UPDATED_LABELS).select(
        "applicantid", "old_uapplicantid", "uapplicantid"
    )


def publish_feed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return published requests the feed inserts, updates or reassigns via a company merge, with changed columns."""
    export = Export(spark, folder)
    target = Warehouse.scratch(spark).copy_from(export, *REGISTRY)
    keep_resolved(target)
    version = target.version(RESOLVED_REQUEST)
    refresh_from_feed(export.read(FEED), target)
    company_id_exprs = "old.uapplicantid AS old_uapplicantid", "new.uapplicantid"
    changes = changes_since(target, RESOLVED_REQUEST, version)
    return changes.selectExpr(
        "requestid", "new.knumber", "change", "changed_columns", *company_id_exprs
    )
