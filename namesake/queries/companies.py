"""Queries on companies (connected components of similar applicants): membership, match diagnostics and filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesake.operators import companies, diagnostics, filings, matching
from namesake.operators.companies import MatchGraph
from namesake.plans import resolve
from namesake.sources.stores import Export
from namesake.sources.warehouse import Warehouse
from namesake.tables import (
    APPLICANT,
    CANONICAL_APPLICANT,
    CONTACT,
    REQUEST,
    RESOLVED_REQUEST,
)


def _compute_labels(spark: SparkSession, folder: str) -> DataFrame:
    return companies.company_labels(Export(spark, folder).read(APPLICANT))


def resolve_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full resolution job and return the published requests, each labelled with its company."""
    target = Warehouse.scratch(spark)
    resolve.resolve_applicants(Export(spark, folder), target)
    return target.read(RESOLVED_REQUEST)


def applicant_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each applicant with its company id, ``uapplicantid``."""
    return companies.build_resolved_applicants(
        Export(spark, folder).read(APPLICANT), _compute_labels(spark, folder)
    )


def approx_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return company labels from approximate matching, which may split a few companies but adds no false merges."""
    return companies.compute_approximate_labels(Export(spark, folder).read(APPLICANT))


def canonical_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back the canonical applicant table, which has one name and address per company."""
    applicants = Export(spark, folder).read(APPLICANT)
    target = Warehouse.scratch(spark)
    target.overwrite(
        CANONICAL_APPLICANT,
        companies.build_canonical_applicants(
            applicants, _compute_labels(spark, folder)
        ),
    )
    return target.read(CANONICAL_APPLICANT)


def preferred_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's most frequently filed name and address, since its first spelling may be a typo."""
    return filings.select_preferred_spellings(
        Export(spark, folder).read(REQUEST), applicant_components(spark, folder)
    )


def component_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the members and distinct names of each company."""
    return filings.collect_company_members(applicant_components(spark, folder))


def resolution_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return resolution metrics: counts of applicants, zones, possible pairs, similarities, links and companies."""
    return diagnostics.compute_resolution_counts(Export(spark, folder).read(APPLICANT))


def resolve_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contact with its company and the oldest contact id that has the same company and name."""
    target = Warehouse.scratch(spark)
    resolve.resolve_contacts(
        Export(spark, folder).read(CONTACT), _compute_labels(spark, folder), target
    )
    return target.read(resolve.RESOLVED_CONTACT)


def similar_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return likely duplicate contacts within each company that differ in spelling or title."""
    return matching.find_similar_contacts(
        Export(spark, folder).read(CONTACT), _compute_labels(spark, folder)
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return link and company counts at thresholds from 0.5 to 1, to help choose one that avoids over-merging."""
    return diagnostics.sweep_thresholds(Export(spark, folder).read(APPLICANT))


def near_miss_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return company pairs that almost merged, with their best match and the number of affected requests."""
    export = Export(spark, folder)
    return diagnostics.find_near_misses(export.read(APPLICANT), export.read(REQUEST))


def component_cohesion(spark: SparkSession, folder: str) -> DataFrame:
    """Return cohesion metrics for each merged company, to detect transitive chains of weakly related applicants."""
    return diagnostics.compute_cohesion(Export(spark, folder).read(APPLICANT))


def merge_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Explain each applicant's membership with the shortest path of matches to its company's first applicant."""
    return diagnostics.find_merge_paths(Export(spark, folder).read(APPLICANT))


def bridge_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return bridge edges: matches that are the only link between two groups of applicants. Review these first."""
    return diagnostics.find_bridge_matches(
        MatchGraph.of(Export(spark, folder).read(APPLICANT))
    )


def company_request_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the filing history of each company across all spellings of its name."""
    return filings.summarize_requests(
        Export(spark, folder).read(REQUEST), _compute_labels(spark, folder)
    )


def company_alias_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names each company has filed under, when each was in use, and which is current."""
    return filings.build_alias_history(
        Export(spark, folder).read(REQUEST), applicant_components(spark, folder)
    )


def top_companies_per_committee(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five companies by request count for each review committee and decision year."""
    export = Export(spark, folder)
    return filings.rank_top_companies(
        export.read(REQUEST), export.read(APPLICANT), _compute_labels(spark, folder)
    )
