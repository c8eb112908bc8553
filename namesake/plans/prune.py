"""Delete expired requests and orphaned rows from a resolved registry, and republish its companies."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from namesake.operators import companies
from namesake.operators.joins import (
    balanced_lookup,
    lookup_pair_columns,
    prefilter_by_keys,
)
from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.plans.resolve import sync_label_tables
from namesake.runtime import checkpoint, run_concurrently
from namesake.sources.stores import Edit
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
)


def prune_registry(
    target: Warehouse, cutoff_date: datetime.date, rule: MatchRule = GRAPH_RULE
) -> None:
    """Delete requests decided before ``cutoff_date``, along with any contacts and applicants left unreferenced.

    Undecided requests are retained, and retained rows keep their ids and values. A company that loses an applicant has
    its connected components recomputed from the stored similarities, so it may split or change id. No pairs are
    rescored and other companies are not reprocessed. The result equals a full resolution of the retained rows.

    Child rows are deleted before their parents to preserve referential integrity. The resolved applicants are written
    last, so an interrupted run can be restarted safely, and pruning a second time writes nothing.
    """
    remove_expired = Edit.remove_where(col("decisiondate") < lit(cutoff_date))
    target.revise(REQUEST, remove_expired)
    requests = target.read(REQUEST)
    target.revise(
        CONTACT,
        Edit.remove(
            "contactid",
            _find_unreferenced_keys(target.read(CONTACT), "contactid", requests),
        ),
    )
    references = requests.select("applicantid").union(
        target.read(CONTACT).select("applicantid")
    )
    orphaned_ids = _find_unreferenced_keys(
        target.read(APPLICANT), "applicantid", references
    )
    target.revise(APPLICANT, Edit.remove("applicantid", orphaned_ids))

    removed_ids = _find_unreferenced_keys(
        target.read(RESOLVED_APPLICANT), "applicantid", target.read(APPLICANT)
    )
    unpublish_applicants(target, removed_ids, rule, [remove_expired])


def unpublish_applicants(
    target: Warehouse,
    removed_ids: DataFrame,
    rule: MatchRule,
    request_edits: Sequence[Edit] = (),
    for_good: bool = True,
) -> None:
    """Remove applicants from the resolution, splitting any companies that become disconnected.

    ``removed_ids`` is a materialised DataFrame with a single ``applicantid`` column. The caller handles the published
    requests of these applicants through ``request_edits``, which are applied in the same revision. If ``for_good`` is
    false, the removal is temporary: the label table and retired ids are left to the refresh that re-adds the applicants.
    """
    if removed_ids.isEmpty():
        target.revise(RESOLVED_REQUEST, *request_edits)
        return
    resolved = target.read(RESOLVED_APPLICANT)
    removed_applicants = balanced_lookup(
        resolved, removed_ids, "applicantid", "left_semi"
    )
    affected_companies = checkpoint(
        removed_applicants.select("uapplicantid").distinct()
    )
    members = balanced_lookup(
        resolved,
        affected_companies,
        "uapplicantid",
        "left_semi",
        salt_by=["applicantid"],
    )
    remaining = checkpoint(members.join(removed_ids, "applicantid", "left_anti"))
    labels = _recompute_labels(remaining, target.read(SIMILARITY), rule)
    canonical = companies.build_canonical_applicants(
        remaining.drop("uapplicantid"), labels
    )
    relabel = Edit.assign(
        "uapplicantid",
        "applicantid",
        checkpoint(labels.subtract(remaining.select(*LABELS.columns))),
    )
    remove_applicants = Edit.remove("applicantid", removed_ids)
    # An interrupted run may have already published the new canonical applicants.
    remove_canonical = Edit.remove(
        "uapplicantid", removed_ids.union(labels.select("applicantid"))
    )
    run_concurrently(
        target.spark,
        partial(
            target.revise,
            SIMILARITY,
            *(Edit.remove(id_column, removed_ids) for id_column in SIMILARITY.key),
        ),
        partial(target.revise, CANONICAL_APPLICANT, remove_canonical, added=canonical),
        partial(target.revise, RESOLVED_REQUEST, *request_edits, relabel),
    )
    if for_good and target.exists(LABELS):
        sync_label_tables(
            target,
            relabel.apply(remove_applicants.apply(resolved.select(*LABELS.columns))),
        )
    target.revise(RESOLVED_APPLICANT, remove_applicants, relabel)


def _find_unreferenced_keys(
    df: DataFrame, key: str, references: DataFrame
) -> DataFrame:
    return checkpoint(
        df.select(key).join(references.select(key).distinct(), key, "left_anti")
    )


def _recompute_labels(
    applicants: DataFrame, similarities: DataFrame, rule: MatchRule
) -> DataFrame:
    links = similarities.filter(rule.scoring.passes_threshold(col("value")))
    links = prefilter_by_keys(
        links, applicants.selectExpr("applicantid AS applicantid1"), ["applicantid1"]
    )
    internal_links = checkpoint(
        lookup_pair_columns(
            links, applicants.select("applicantid"), "applicantid", "left_semi"
        )
    )
    return checkpoint(
        companies.labels_from_similarities(applicants, internal_links, rule)
    )
