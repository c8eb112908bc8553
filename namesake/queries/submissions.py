"""Queries that inspect, clean and normalise the published archives and raw records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from namesake.operators import inspection
from namesake.operators.cleaning import (
    clean_records,
    deduplicate_records,
    nullify_missing_markers,
    count_unparsed_dates,
)
from namesake.operators.keys import (
    assign_applicant_ids,
    assign_keys,
    assign_request_ids,
)
from namesake.plans.load import screen_submissions
from namesake.runtime import checkpoint
from namesake.sources.stores import Export
from namesake.sources.warehouse import Warehouse
from namesake.tables import (
    APPLICANT,
    CONTACT,
    QUARANTINE,
    RAW_SUBMISSIONS,
    SOURCE_GROUPS,
    ZIP_ARCHIVES,
)

log = logging.getLogger(__name__)


def _read_raw_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return Export(spark, folder).read_as_delivered(RAW_SUBMISSIONS)


def source_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the archives, records and distinct records in each named source group."""
    export = Export(spark, folder)
    return inspection.count_source_groups(
        export.read(ZIP_ARCHIVES), export.read(SOURCE_GROUPS)
    )


def audit_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Report unreadable files, ragged records and invalid bytes in each archive, as a check before loading."""
    return inspection.audit_archives(Export(spark, folder).read(ZIP_ARCHIVES))


def translate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Map each header variant in the archives to its column name, to detect schema drift."""
    return inspection.audit_headers(Export(spark, folder).read(ZIP_ARCHIVES))


def clean_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and clean the raw records into a typed wide table, logging the number of unparseable dates."""
    raw_df = _read_raw_submissions(spark, folder)
    unparsed_counts = count_unparsed_dates(raw_df)
    log.log(
        logging.WARNING if any(unparsed_counts.values()) else logging.INFO,
        "Dates that could not be parsed: %s",
        unparsed_counts,
    )
    return clean_records(deduplicate_records(raw_df))


def reject_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw records against the schema and return the quarantined ones with all rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    screen_submissions(_read_raw_submissions(spark, folder), warehouse)
    return warehouse.read(QUARANTINE)


def submission_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls, missing-value markers, blanks and lengths of each raw column.

    This shows which values cleaning will discard and what the schema must accommodate.
    """
    return inspection.profile_columns(_read_raw_submissions(spark, folder))


def conflicting_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Find submission numbers with multiple records after deduplication, and list the columns that differ."""
    return inspection.find_conflicting_submissions(_read_raw_submissions(spark, folder))


def approx_table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many applicants, contacts and submissions a load will create, per country and in total."""
    return inspection.estimate_table_sizes(
        clean_records(nullify_missing_markers(_read_raw_submissions(spark, folder)))
    )


def normalize_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Build the applicant table from the raw records, assigning IDs in order of earliest decision date."""
    return assign_applicant_ids(
        clean_records(nullify_missing_markers(_read_raw_submissions(spark, folder))),
        None,
        "decisiondate",
    ).select(*APPLICANT.columns)


def normalize_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the contact table from the raw records, with applicant foreign keys and IDs by earliest decision date."""
    return assign_keys(
        clean_records(nullify_missing_markers(_read_raw_submissions(spark, folder))),
        "decisiondate",
    ).contacts.select(*CONTACT.columns)


def normalize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the request table from the raw records, replacing applicant and contact columns with foreign keys."""
    cleaned_df = checkpoint(
        clean_records(deduplicate_records(_read_raw_submissions(spark, folder)))
    )
    return assign_request_ids(
        assign_keys(cleaned_df, "decisiondate").attach(cleaned_df)
    )
