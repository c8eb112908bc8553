"""Migrate the legacy flat layout to the applicant and contact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from namesake.operators.cleaning import validate_flat_applicants
from namesake.operators.joins import salted_lookup_join
from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.plans.load import append_new_keys, held_back, stored_keys
from namesake.plans.refresh import refresh_resolution
from namesake.plans.resolve import update_resolution
from namesake.runtime import checkpoint
from namesake.sources.stores import append_missing
from namesake.sources.warehouse import Warehouse
from namesake.tables import APPLICANT, FLAT_APPLICANT, LABELS, RESOLVED_APPLICANT, Table

FLAT_QUARANTINE = held_back(FLAT_APPLICANT)
MIGRATED_IDS = Table(
    "flat_applicant_map",
    ("flat_applicantid", "applicantid", "contactid", "uapplicantid", "reasons"),
    key=("flat_applicantid",),
)


def migrate_flat_applicants(
    flat_applicants: DataFrame, target: Warehouse, rule: MatchRule = GRAPH_RULE
) -> None:
    """Get or create the applicant and contact for each cleaned flat row, and write the old-to-new id mapping.

    Invalid rows are quarantined unmodified. They create no records, and the mapping lists their ``reasons`` instead of
    ids. New ids are assigned in flat id order. Companies are resolved across existing and new applicants; if the target
    is already resolved, only pairs involving a new applicant are scored. Existing rows are never modified, so
    rerunning an interrupted or completed migration creates no duplicates.
    """
    validated = checkpoint(
        validate_flat_applicants(flat_applicants).withColumnRenamed(
            "applicantid", "flat_applicantid"
        )
    )
    valid = validated.filter(size("reasons") == 0).drop("raw")
    invalid = validated.filter(size("reasons") > 0)
    append_missing(target, FLAT_QUARANTINE, invalid.select("raw.*", "reasons"))
    keys = stored_keys(valid, "flat_applicantid", target)
    append_new_keys(keys, target)
    id_mapping = salted_lookup_join(
        checkpoint(keys.attach(valid)), _get_labels(target, rule), "applicantid"
    )
    target.overwrite(
        MIGRATED_IDS, id_mapping.unionByName(invalid, allowMissingColumns=True)
    )


def _get_labels(target: Warehouse, rule: MatchRule) -> DataFrame:
    if target.exists(RESOLVED_APPLICANT):
        refresh_resolution(target, rule)
        return target.read(RESOLVED_APPLICANT).select(*LABELS.columns)
    update_resolution(target.read(APPLICANT), target, rule)
    return target.read(LABELS)
