"""Resolve applicants into companies (connected components of the match graph) and add company ids to other tables.

A *labels* table maps each ``applicantid`` to ``uapplicantid``, the smallest ``applicantid`` in its company.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnan, least

from namesake.graph.components import connected_components
from namesake.operators.joins import (
    lookup_pair_columns,
    prefilter_by_keys,
    salted_lookup_join,
)
from namesake.operators.minhash import find_approximate_links
from namesake.operators.profiles import Profiles
from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.operators.similarity import SimilarityJoin
from namesake.operators.twins import EquivalenceClasses
from namesake.runtime import checkpoint
from namesake.tables import CANONICAL_APPLICANT, LABELS, RESOLVED_REQUEST


@dataclass(frozen=True)
class MatchGraph:
    """A graph over profiles whose checkpointed ``links`` give the same connected components as all matching pairs."""

    profiles: Profiles
    links: DataFrame

    @classmethod
    def connecting(cls, profiles: Profiles) -> MatchGraph:
        """Build the cheapest graph that preserves connectivity, for callers that only need the companies."""
        return cls(profiles, checkpoint(profiles.backbone().pairs))

    @classmethod
    def of(cls, applicants: DataFrame, rule: MatchRule = GRAPH_RULE) -> MatchGraph:
        """Build a graph that preserves both the connectivity and the bridges of the full match graph."""
        profiles = rule.profile(applicants)
        classes = EquivalenceClasses(profiles.distinct, profiles.scoring)
        return cls(
            profiles, checkpoint(classes.thinned(checkpoint(classes.links()), 2))
        )

    @cached_property
    def components(self) -> DataFrame:
        """The ``id`` and ``component`` of each profile with at least one link."""
        return checkpoint(connected_components(self.links))

    @cached_property
    def labels(self) -> DataFrame:
        return self.profiles.label_rows(self.components, "component").toDF(
            *LABELS.columns
        )


def company_labels(applicants: DataFrame, rule: MatchRule = GRAPH_RULE) -> DataFrame:
    """Compute the company label of every applicant."""
    return MatchGraph.connecting(rule.profile(applicants)).labels


def compute_approximate_labels(
    applicants: DataFrame, rule: MatchRule = GRAPH_RULE
) -> DataFrame:
    """Compute labels from MinHash links. Compared with exact labels, a few companies may split but none merge."""
    profiles = rule.profile(applicants)
    return MatchGraph(
        profiles, find_approximate_links(profiles, only_connect=True)
    ).labels


def labels_from_edges(applicants: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute labels from checkpointed ``edges`` between applicants."""
    components = connected_components(edges).withColumnRenamed("id", "applicantid")
    labelled = applicants.select("applicantid").join(components, "applicantid", "left")
    return labelled.selectExpr(
        "applicantid", "coalesce(component, applicantid) AS uapplicantid"
    )


def labels_from_similarities(
    applicants: DataFrame, similarities: DataFrame, rule: MatchRule = GRAPH_RULE
) -> DataFrame:
    """Compute labels from a stored similarity table without rescoring any pairs.

    Each applicant is first contracted into the smallest id among itself and its neighbours. This takes one aggregation
    and collapses duplicates into a single vertex, so connected components runs on the edges between those groups.
    """
    matches = similarities.filter(
        rule.scoring.passes_threshold(col("value")) & ~isnan("value")
    )
    links = matches.selectExpr("applicantid1 AS id1", "applicantid2 AS id2")
    min_neighbours = links.groupBy(col("id2").alias("id")).agg(
        F.min("id1").alias("group")
    )
    vertices = applicants.select(
        col("applicantid").alias("id"), rule.gate().alias("block")
    )
    groups = checkpoint(
        vertices.join(min_neighbours, "id", "left").withColumn(
            "group", least("group", "id")
        )
    )
    group_edges = (
        lookup_pair_columns(links, groups, "id")
        .filter("group1 != group2")
        .selectExpr("block1", "group1", "group2")
    )
    edges = (
        groups.filter("group != id")
        .select("block", "group", "id")
        .union(group_edges.distinct())
    )
    return labels_from_edges(applicants, checkpoint(edges.toDF("block", "id1", "id2")))


class ResolutionDelta(NamedTuple):
    """The changes to an existing resolution caused by adding new applicants."""

    labels: DataFrame
    """The labels of the new applicants."""
    merges: DataFrame
    """The ``old_uapplicantid`` to ``uapplicantid`` mapping for stored companies that were merged into another."""

    def relabel(self, stored_labels: DataFrame) -> DataFrame:
        """Apply the merges to stored labels, returning ``applicantid``, ``old_uapplicantid`` and ``uapplicantid``."""
        old_labels = stored_labels.withColumnRenamed("uapplicantid", "old_uapplicantid")
        merged = salted_lookup_join(old_labels, self.merges, "old_uapplicantid")
        return merged.withColumn(
            "uapplicantid", coalesce("uapplicantid", "old_uapplicantid")
        )

    def all_labels(self, stored_labels: DataFrame) -> DataFrame:
        """Return the updated ``stored_labels`` together with the labels of the new applicants."""
        return self.relabel(stored_labels).select(*LABELS.columns).union(self.labels)


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label for each applicant. Companies only ever merge, so the latest label is the smallest."""
    return labels.groupBy("applicantid").agg(
        F.min("uapplicantid").alias("uapplicantid")
    )


def find_incremental_links(
    new_profiles: Profiles, stored_profiles: DataFrame
) -> DataFrame:
    """Find enough links from new profiles (``id1``) to new and stored profiles to preserve connectivity."""
    join = SimilarityJoin.between(
        new_profiles.distinct, stored_profiles, new_profiles.scoring, among_probes=True
    )
    return checkpoint(join.backbone().pairs.select("block", "id1", "id2"))


def extend_resolution(
    new_profiles: Profiles, links: DataFrame, stored_labels: DataFrame
) -> ResolutionDelta:
    """Add applicants to a resolution using their stored ``links``. Each stored company is contracted to one vertex."""
    links = links.selectExpr("block", "id1", "id2 AS applicantid")
    linked_labels = get_latest_labels(
        prefilter_by_keys(stored_labels, links, ["applicantid"])
    )
    edges = salted_lookup_join(links, linked_labels, "applicantid").withColumn(
        "id2", coalesce("uapplicantid", "applicantid")
    )
    components = checkpoint(connected_components(checkpoint(edges)))
    merges = components.filter("component != id").join(
        new_profiles.distinct.select("id"), "id", "left_anti"
    )
    labels = new_profiles.label_rows(components, "component").toDF(*LABELS.columns)
    return ResolutionDelta(
        checkpoint(labels), checkpoint(merges.toDF("old_uapplicantid", "uapplicantid"))
    )


def build_resolved_applicants(applicants: DataFrame, labels: DataFrame) -> DataFrame:
    return applicants.join(labels, "applicantid")


def build_canonical_applicants(applicants: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per company, with the name and address of the applicant with the smallest id."""
    canonical_labels = labels.filter("applicantid = uapplicantid")
    return build_resolved_applicants(applicants, canonical_labels).select(
        *CANONICAL_APPLICANT.columns
    )


def _with_company_id(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``uapplicantid``. If ``applicantid`` has no match in ``labels``, both columns are null."""
    labelled = salted_lookup_join(rows, labels, "applicantid")
    return labelled.withColumn(
        "applicantid", expr("IF(uapplicantid IS NULL, NULL, applicantid)")
    )


def build_resolved_requests(requests: DataFrame, labels: DataFrame) -> DataFrame:
    return _with_company_id(requests, labels).select(*RESOLVED_REQUEST.columns)


def build_resolved_contacts(
    contacts: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all contacts with ``uapplicantid`` and ``ucontactid``, and the canonical contacts keyed by the latter.

    Contacts with an identical name in the same company get their smallest ``contactid`` as ``ucontactid``.
    """
    labelled = checkpoint(_with_company_id(contacts, labels))
    contact_key = ["contact", "uapplicantid"]
    canonical = (
        labelled.dropna(subset=contact_key)
        .groupBy(*contact_key)
        .agg(F.min("contactid").alias("ucontactid"))
    )
    return salted_lookup_join(labelled, canonical, contact_key), canonical.select(
        "ucontactid", *contact_key
    )
