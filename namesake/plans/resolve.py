"""Resolve applicants into companies, and publish the result."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesake.indexes.tokens import TokenIndex
from namesake.operators import companies
from namesake.operators.diagnostics import summarize_resolution
from namesake.operators.joins import find_unprocessed_rows
from namesake.operators.matching import to_similarity_schema
from namesake.operators.profiles import Profiles
from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.plans.load import load_registry
from namesake.runtime import checkpoint, run_concurrently, checkpoint_to_parquet
from namesake.sources.database import Database
from namesake.sources.landing import SOURCE_GROUPS
from namesake.sources.stores import Edit, Source, Store, overwrite_all
from namesake.sources.warehouse import Warehouse
from namesake.tables import (
    APPLICANT,
    CANONICAL_APPLICANT,
    CONTACT,
    LABELS,
    REQUEST,
    RESOLVED_APPLICANT,
    RESOLVED_REQUEST,
    SIMILARITY,
    Table,
)

log = logging.getLogger(__name__)

RESOLVED_CONTACT = Table(
    "contact2", (*CONTACT.columns, "uapplicantid", "ucontactid"), key=("contactid",)
)
CANONICAL_CONTACT = Table(
    "ucontact", ("ucontactid", "contact", "uapplicantid"), key=("ucontactid",)
)
UPDATED_LABELS = LABELS.with_columns("old_uapplicantid")
RETIRED_COMPANIES = Table(
    "retired_companies", ("old_uapplicantid", "uapplicantid"), key=("old_uapplicantid",)
)

# Copy the current label to old_uapplicantid as the baseline for the next update.
_RESET_OLD_LABELS = Edit(
    select=lambda labels: labels.filter("NOT old_uapplicantid <=> uapplicantid"),
    apply=lambda labels: labels.withColumn("old_uapplicantid", labels["uapplicantid"]),
)


def resolve_applicants(
    source: Source, target: Store, rule: MatchRule = GRAPH_RULE, indexed: bool = False
) -> dict[str, int]:
    """Overwrite the similarity, canonical applicant, resolved applicant and resolved request tables.

    Returns the run's metrics. If the target is ``warehouse.for_run(name)``, an interrupted run restarted under the
    same name derives the companies from the stored similarities instead of rescoring pairs, and writes only the
    tables it had not completed. With ``indexed``, a warehouse also stores a token index for later refreshes.
    """
    applicants = source.read(APPLICANT)
    profiles = None
    if isinstance(source, Database):
        # The applicants are used several times. Checkpoint to query the database once and get a consistent snapshot.
        applicants = checkpoint(applicants)
    if target.is_written(RESOLVED_APPLICANT):
        labels = target.read(RESOLVED_APPLICANT).select(*LABELS.columns)
    elif target.is_written(SIMILARITY):
        labels = checkpoint(
            companies.labels_from_similarities(
                applicants, target.read(SIMILARITY), rule
            )
        )
    else:
        profiles = rule.profile(applicants).keeping_members()
        labels = _score_and_label(profiles, target)
    similarities = target.read(SIMILARITY)
    sync_label_tables(target, labels)
    results = {
        CANONICAL_APPLICANT: companies.build_canonical_applicants(applicants, labels),
        RESOLVED_APPLICANT: companies.build_resolved_applicants(applicants, labels),
        RESOLVED_REQUEST: companies.build_resolved_requests(
            source.read(REQUEST), labels
        ),
    }
    counts = summarize_resolution(
        applicants,
        similarities.selectExpr("value AS score", "1 AS pairs"),
        labels,
        rule,
    )
    metrics, _ = run_concurrently(
        source.spark, counts.first, partial(overwrite_all, target, results)
    )
    if indexed and profiles is not None:
        TokenIndex(target, RESOLVED_APPLICANT.name, rule).following(
            RESOLVED_APPLICANT
        ).build(profiles)
    log.info("Resolved applicants: %s", metrics.asDict())
    return metrics.asDict()


def _score_and_label(profiles: Profiles, target: Store) -> DataFrame:
    """Write the similarity table and return the company labels.

    Clustering runs on deduplicated profiles, so k duplicates cost k labels despite producing k^2/2 similarity rows.
    """
    links, duplicates = profiles.beside_repeats(partial(_materialize_links, profiles))
    edges = links.filter(profiles.scoring.passes_threshold(col("score")))
    labels, _ = run_concurrently(
        target.spark,
        lambda: checkpoint(companies.MatchGraph(profiles, edges).labels),
        lambda: target.overwrite(
            SIMILARITY,
            to_similarity_schema(
                duplicates.expand_both(profiles.with_self_pairs(links))
            ),
        ),
    )
    return labels


def _materialize_links(profiles: Profiles) -> DataFrame:
    """Checkpoint the profile pairs above the minimum Dice coefficients.

    In large blocks, pairs far outnumber input rows, so the Dice columns are dropped to keep the schema narrow.
    """
    return checkpoint_to_parquet(profiles.links(0).drop(*profiles.scoring.dice_columns))


def sync_label_tables(target: Store, labels: DataFrame) -> None:
    """Sync the label table of :func:`update_resolution`, if it exists, and the retired ids with newer ``labels``."""
    if not target.exists(LABELS):
        return
    historical_ids = target.read(LABELS).select("uapplicantid")
    if target.exists(RETIRED_COMPANIES):
        historical_ids = historical_ids.union(
            target.read(RETIRED_COMPANIES).select("old_uapplicantid")
        )
    retired = labels.join(
        historical_ids.toDF("applicantid").distinct(), "applicantid", "left_semi"
    )
    target.overwrite(
        RETIRED_COMPANIES,
        retired.filter("applicantid != uapplicantid").toDF(*RETIRED_COMPANIES.columns),
    )
    target.overwrite(LABELS, labels)


def resolve_in_database(
    spark: SparkSession, url: str, user: str, password: str
) -> dict[str, int]:
    """Resolve the applicants in a SQL database, and overwrite its four result tables."""
    database = Database(spark, url, user, password)
    return resolve_applicants(database, database)


def load_and_resolve_archives(
    landing: str,
    target: Store,
    group: str = "all",
    quarantine: Warehouse | None = None,
    groups: Mapping[str, Sequence[str]] = SOURCE_GROUPS,
) -> dict[str, int]:
    """Load a group of archives from the landing folder into ``target``, then resolve the applicants stored there."""
    load_registry(landing, group, target, quarantine, groups)
    return resolve_applicants(target, target)


def resolve_contacts(contacts: DataFrame, labels: DataFrame, target: Store) -> None:
    """Overwrite the resolved and canonical contact tables. Canonical contacts are unique by company and name."""
    resolved, canonical = companies.build_resolved_contacts(contacts, labels)
    overwrite_all(target, {RESOLVED_CONTACT: resolved, CANONICAL_CONTACT: canonical})


def update_resolution(
    applicants: DataFrame, target: Warehouse, rule: MatchRule = GRAPH_RULE
) -> None:
    """Incrementally label the ``applicants`` that have no stored label, scoring only the pairs that involve them.

    The stored labels, if any, come from the most recent update or full resolution. A new applicant can merge existing
    companies. Each id retired by a merge is mapped to its current id, and ``old_uapplicantid`` in the label table
    holds every existing applicant's label from before the update.

    Existing applicants are looked up in a token index, which is built if it is missing or stale. Only the label table
    files that contain changed rows are rewritten.
    """
    index = TokenIndex(target, LABELS.name, rule)
    if not target.exists(LABELS) and not target.exists(RESOLVED_APPLICANT):
        profiles = rule.profile(applicants)
        target.overwrite(
            UPDATED_LABELS,
            _RESET_OLD_LABELS.apply(companies.MatchGraph.connecting(profiles).labels),
        )
        index.following(LABELS).build(profiles)
        return
    if not target.exists(LABELS):
        target.overwrite(
            UPDATED_LABELS, _RESET_OLD_LABELS.apply(target.read(RESOLVED_APPLICANT))
        )
    labels = target.read(LABELS)
    if not index.follows(LABELS):
        index.following(LABELS).build(
            rule.profile(
                checkpoint(applicants.join(labels, "applicantid", "left_semi"))
            )
        )
    new_profiles = rule.profile(
        checkpoint(find_unprocessed_rows(applicants, labels, "applicantid"))
    )
    links = companies.find_incremental_links(
        new_profiles, index.near(new_profiles.distinct, rule.scoring)
    )
    new_labels, merges = companies.extend_resolution(new_profiles, links, labels)
    relabel = Edit.assign("uapplicantid", "uapplicantid", merges)
    retired_ids = merges.select("old_uapplicantid")
    # Write the retired id mapping first, so a run that fails between the writes finds the same new applicants on retry.
    target.revise(
        RETIRED_COMPANIES,
        Edit.remove("old_uapplicantid", retired_ids),
        relabel,
        added=merges,
    )
    target.revise(
        UPDATED_LABELS,
        _RESET_OLD_LABELS,
        relabel,
        added=new_labels.selectExpr("*", "NULL AS old_uapplicantid"),
    )
    index.following(LABELS).add(new_profiles)
