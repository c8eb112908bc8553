"""Streaming job that incrementally updates company labels as applicants arrive."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from namesake.indexes.tokens import TokenIndex
from namesake.operators.companies import (
    get_latest_labels,
    extend_resolution,
    find_incremental_links,
)
from namesake.operators.joins import balanced_lookup
from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.runtime import checkpoint, run_concurrently
from namesake.sources.warehouse import Warehouse
from namesake.streaming.batches import Inbox, UpsertTable
from namesake.tables import APPLICANT, LABELS

LIVE_LABELS = UpsertTable(
    replace(LABELS, name="live_company_labels", partitioned_by="applicantid"),
    get_latest_labels,
)


def maintain_company_labels(
    inbox: Inbox, target: Warehouse, rule: MatchRule = GRAPH_RULE
) -> StreamingQuery:
    """Match each micro-batch of applicants against itself and all earlier batches, and upsert ``LIVE_LABELS``.

    A batch writes labels for its new applicants and relabels existing applicants whose companies it merges. Existing
    applicants are looked up in a token index, and the full label table is scanned only when companies merge.
    """

    def process_batch(batch_df: DataFrame, run: Warehouse) -> None:
        index = TokenIndex(run, LIVE_LABELS.table.name, rule)
        lookup_labels = partial(run.read_matching, LIVE_LABELS.table)
        new_df = batch_df.dropDuplicates(["applicantid"]).join(
            lookup_labels(batch_df), "applicantid", "left_anti"
        )
        new_profiles = rule.profile(checkpoint(new_df)).keeping_members()
        links_df = find_incremental_links(
            new_profiles, index.near(new_profiles.distinct, rule.scoring)
        )
        changes_df, merges_df = extend_resolution(
            new_profiles,
            links_df,
            lookup_labels(links_df.selectExpr("id2 AS applicantid")),
        )
        if not merges_df.isEmpty():
            # Superseded labels are never reused, so this join over all stored labels matches only current ones.
            old_labels_df = run.read_before_run(LIVE_LABELS.table).toDF(
                "applicantid", "old_uapplicantid"
            )
            relabeled_df = balanced_lookup(
                old_labels_df,
                merges_df,
                "old_uapplicantid",
                "inner",
                salt_by=["applicantid"],
            )
            changes_df = changes_df.union(relabeled_df.select(*LABELS.columns))
        run_concurrently(
            run.spark,
            partial(LIVE_LABELS.upsert, run, changes_df),
            partial(index.add, new_profiles),
        )

    return inbox.start(
        "companies", inbox.rows(target.spark, APPLICANT), target, process_batch
    )
