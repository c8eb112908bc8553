"""Deduplicate a flat applicant table with greedy leader clustering.

Rows with identical applicant columns form one *entry*. Entries are processed in id order: each unassigned entry
becomes the leader of a company, and all later unassigned entries that match it become its followers. Unlike connected
components, this is not transitive: every member is similar to its company's leader.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, lit, sort_array

from namesake.functions.text import collapse_whitespace
from namesake.graph.leaders import assign_greedy_leaders
from namesake.operators.companies import MatchGraph
from namesake.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from namesake.operators.numbering import top_n_per_group
from namesake.operators.profiles import Profiles
from namesake.operators.rules import GREEDY_RULE, MatchRule
from namesake.operators.similarity import SpanningLinks, SimilarityJoin
from namesake.runtime import checkpoint, checkpoint_to_parquet
from namesake.tables import APPLICANT_COLUMNS


def assign_profile_leaders(
    profiles: Profiles, spanning_links: SpanningLinks
) -> DataFrame:
    """Return the ``id`` and ``leader`` of every follower profile. ``spanning_links.pairs`` must be checkpointed.

    Links between two followers do not affect the result, so it is final once every remaining spoke is a follower.
    Until then, each iteration adds all links of the first non-follower spokes per hub and quadruples the batch size.
    """
    links = spanning_links.pairs.select("block", "id1", "id2")
    spokes = spanning_links.spokes
    batch_size = 1
    if spokes is None:
        return assign_greedy_leaders(links)
    while True:
        followers = checkpoint_to_parquet(assign_greedy_leaders(links))
        candidate_leaders = top_n_per_group(
            spokes.join(followers, "id", "left_anti"), ["hub"], ["id"], batch_size
        )
        candidate_leaders = checkpoint_to_parquet(
            profiles.distinct.join(candidate_leaders, "id", "left_semi")
        )
        if candidate_leaders.isEmpty():
            return followers
        matches = (
            SimilarityJoin.between(
                candidate_leaders, profiles.distinct, profiles.scoring
            )
            .pairs()
            .filter("id1 != id2")
        )
        links = checkpoint_to_parquet(
            links.union(
                matches.selectExpr("block", "least(id1, id2)", "greatest(id1, id2)")
            )
        )
        spokes = checkpoint_to_parquet(
            spokes.join(candidate_leaders, "id", "left_anti")
        )
        batch_size = 4 * batch_size


@dataclass(frozen=True)
class GreedyClustering:
    """Greedy clustering of ``flat`` into companies. Results are computed lazily from shared intermediate steps.

    ``null_contact`` is the placeholder name for null contacts. Older stored results have ``None`` there.
    """

    flat: DataFrame
    rule: MatchRule = GREEDY_RULE
    null_contact: str | None = None

    @cached_property
    def _distinct_rows(self) -> DataFrame:
        grouped = self.flat.groupBy(*APPLICANT_COLUMNS)
        return checkpoint(
            grouped.agg(
                F.min("applicantid").alias("applicantid"), count("*").alias("row_count")
            )
        )

    @cached_property
    def _profiles(self) -> Profiles:
        return self.rule.profile(self._distinct_rows)

    @cached_property
    def _backbone(self) -> SpanningLinks:
        pairs, spokes = self._profiles.backbone()
        return SpanningLinks(checkpoint(pairs), spokes)

    @cached_property
    def entries(self) -> DataFrame:
        """The applicant columns, smallest ``applicantid``, ``row_count`` and ``companyid`` of every entry."""
        if not self.rule.scoring.accepts_equal_rows:
            return self._distinct_rows.withColumn("companyid", col("applicantid"))
        # All entries of a profile get the same leader as its first entry, which may itself be that leader.
        leaders = self._profiles.label_rows(
            assign_profile_leaders(self._profiles, self._backbone), "leader"
        )
        return checkpoint(
            self._distinct_rows.join(
                leaders.toDF("applicantid", "companyid"), "applicantid"
            )
        )

    @property
    def companies(self) -> DataFrame:
        """One row per company, with its leader's applicant columns and its entry and row counts."""
        counts = count("*").alias("entry_count"), F.sum("row_count").alias("row_count")
        leaders = self.entries.filter("applicantid = companyid").select(
            "companyid", *APPLICANT_COLUMNS
        )
        return leaders.join(self.entries.groupBy("companyid").agg(*counts), "companyid")

    @cached_property
    def _rows(self) -> DataFrame:
        hot_keys = find_hot_keys(self.entries, APPLICANT_COLUMNS, "row_count")
        rows = lookup_join(
            self.flat,
            self.entries.select("companyid", *APPLICANT_COLUMNS),
            APPLICANT_COLUMNS,
            hot=hot_keys,
        )
        contact = coalesce(collapse_whitespace("contact"), lit(self.null_contact))
        return checkpoint(
            rows.select("applicantid", contact.alias("contact"), "companyid")
        )

    @property
    def contacts(self) -> DataFrame:
        """The distinct contacts of each company. ``contactid`` is the smallest ``applicantid`` with that contact."""
        contacts = self._rows.groupBy("contact", "companyid").agg(
            F.min("applicantid").alias("contactid")
        )
        return contacts.select("contactid", "contact", "companyid")

    @property
    def mapping(self) -> DataFrame:
        """The ``applicantid``, ``contactid`` and ``companyid`` of every row in the flat table."""
        rows = salted_lookup_join(self._rows, self.contacts, ["contact", "companyid"])
        return rows.select("applicantid", "contactid", "companyid")

    @property
    def split_components(self) -> DataFrame:
        """The connected components of entries that greedy clustering splits into multiple companies."""
        components = MatchGraph(self._profiles, self._backbone.pairs).labels.toDF(
            "applicantid", "componentid"
        )
        company_sizes = (
            self.entries.join(components, "applicantid")
            .groupBy("componentid", "companyid")
            .count()
        )
        component_stats = company_sizes.groupBy("componentid").agg(
            F.sum("count").alias("entry_count"),
            sort_array(collect_list("companyid")).alias("leader_ids"),
            F.max("count").alias("largest_company"),
        )
        return component_stats.filter("size(leader_ids) > 1")
