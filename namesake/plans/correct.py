"""Correct the names and addresses of stored applicants, and republish only the affected companies.

Entity resolution treats a correction as a delete followed by an insert. The applicant's former company is reclustered
from the stored similarities, and its new matches are looked up in the token index.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from namesake.operators.joins import balanced_lookup
from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.operators.zones import find_zone_corrections
from namesake.plans.prune import unpublish_applicants
from namesake.plans.refresh import refresh_resolution
from namesake.runtime import checkpoint_to_parquet
from namesake.sources.stores import upsert
from namesake.sources.warehouse import Warehouse
from namesake.tables import APPLICANT, RESOLUTION_TABLES, RESOLVED_APPLICANT

ZONE_CORRECTIONS = replace(APPLICANT, name="zone_corrections", exported_as=None)


def correct_applicants(
    corrections: DataFrame, target: Warehouse, rule: MatchRule = GRAPH_RULE
) -> None:
    """Replace stored applicants by id with the full rows in ``corrections``, and publish the result.

    Companies may split, merge or change ids; the published tables end up the same as after a full resolution.
    Contacts and requests keep their applicant, even if it becomes a duplicate of another. Values are stored as given.

    Identical corrections are deduplicated. Conflicting corrections for one id, or corrections for unknown ids, raise
    an error before anything is written. An interrupted run must be retried with the same corrections; until then the
    corrected applicants may be missing from the resolution. Rerunning a completed run writes nothing.
    """
    if not all(map(target.exists, RESOLUTION_TABLES)):
        raise ValueError(
            "The registry has to be resolved before its applicants can be corrected."
        )
    # Clear the run name: it allows only one write per table, and each published table is written twice.
    target = replace(target, run=None)
    corrected_rows = checkpoint_to_parquet(APPLICANT.conform(corrections).distinct())
    corrected_ids = corrected_rows.select("applicantid")
    _validate_correction_ids(corrected_ids, target.read(APPLICANT))
    upsert(target, APPLICANT, corrected_rows)
    published_rows = balanced_lookup(
        target.read(RESOLVED_APPLICANT), corrected_ids, "applicantid", "left_semi"
    )
    stale_rows = published_rows.select(*APPLICANT.columns).subtract(corrected_rows)
    unpublish_applicants(
        target,
        checkpoint_to_parquet(stale_rows.select("applicantid")),
        rule,
        for_good=False,
    )
    refresh_resolution(target, rule, among=corrected_ids)


def repair_zones(target: Warehouse, rule: MatchRule = GRAPH_RULE) -> None:
    """Apply :func:`~namesake.operators.zones.find_zone_corrections`, so that a wrong state no longer prevents a match.

    Corrections are persisted in ``ZONE_CORRECTIONS``. With a run name, an interrupted run reuses them when it resumes.
    """
    target.overwrite(ZONE_CORRECTIONS, find_zone_corrections(target.read(APPLICANT)))
    correct_applicants(target.read(ZONE_CORRECTIONS), target, rule)


def _validate_correction_ids(ids: DataFrame, applicants: DataFrame) -> None:
    total_count, distinct_count = ids.agg(
        count("*"), count_distinct("applicantid")
    ).first()
    if total_count > distinct_count:
        raise ValueError(
            f"{total_count - distinct_count} corrections contradict another one for the same applicant."
        )
    existing_ids = balanced_lookup(
        applicants.select("applicantid"),
        ids,
        "applicantid",
        "left_semi",
        count=total_count,
    )
    if unknown_count := ids.subtract(existing_ids).count():
        raise ValueError(
            f"{unknown_count} corrections are for applicants that are not stored."
        )
