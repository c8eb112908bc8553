"""Link external name and address records to published companies without loading them into the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from namesake.operators.joins import prefilter_by_keys, salted_lookup_join
from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.operators.similarity import SimilarityJoin
from namesake.plans.refresh import resolution_index
from namesake.runtime import checkpoint_to_parquet
from namesake.sources.stores import Source, Store
from namesake.tables import (
    APPLICANT_COLUMNS,
    FLAT_APPLICANT,
    LABELS,
    RESOLVED_APPLICANT,
    Table,
)

FLAT_LINKS = Table(
    "flat_applicant_links",
    ("flat_applicantid", "company_count", "uapplicantid", "applicantid", "value"),
    key=("flat_applicantid",),
)


def link_to_companies(
    records: DataFrame, key: str, registry: Store, rule: MatchRule = GRAPH_RULE
) -> DataFrame:
    """Return the number of matching companies and the best match for each record.

    ``records`` must have the applicant columns and a unique integer ``key``. The best match consists of an
    ``applicantid``, its company (``uapplicantid``) and its score (``value``). Ties go to the smaller id, and all three
    are null if nothing matches. A ``company_count`` above 1 needs manual review, because loading that record would
    merge the companies.

    ``rule`` must be the rule used for the resolution, though its threshold may differ. Only ``records`` is tokenised;
    stored applicants are read from the token index maintained by refreshes, which is brought up to date first.
    """
    if not registry.exists(RESOLVED_APPLICANT):
        raise ValueError(
            "The registry has to be resolved before records can be linked to it."
        )
    profiles = rule.profile(
        records.select(col(key).alias("applicantid"), *APPLICANT_COLUMNS)
    )
    candidates = resolution_index(registry, rule).near(profiles.distinct, rule.scoring)
    pairs = SimilarityJoin.between(profiles.distinct, candidates, rule.scoring).pairs()
    matches = checkpoint_to_parquet(
        pairs.selectExpr("id1 AS id", "id2 AS applicantid", "score AS value")
    )
    labels = prefilter_by_keys(
        registry.read(RESOLVED_APPLICANT).select(*LABELS.columns),
        matches,
        ["applicantid"],
    )
    best_matches = (
        salted_lookup_join(matches, labels, "applicantid", "inner")
        .groupBy("id")
        .agg(
            count_distinct("uapplicantid").alias("companies"),
            expr(
                "min_by(struct(uapplicantid, applicantid, value), struct(-value, applicantid)) AS best"
            ),
        )
    )
    linked = profiles.to_members(best_matches)
    return linked.select(
        col("member").alias(key),
        expr("coalesce(companies, 0) AS company_count"),
        "best.*",
    )


def link_flat_applicants(
    source: Source, registry: Store, rule: MatchRule = GRAPH_RULE
) -> None:
    """Overwrite the registry's ``FLAT_LINKS`` table with the company match for each flat applicant in ``source``."""
    flat_applicants = source.read(FLAT_APPLICANT).withColumnRenamed(
        "applicantid", FLAT_LINKS.id
    )
    registry.overwrite(
        FLAT_LINKS, link_to_companies(flat_applicants, FLAT_LINKS.id, registry, rule)
    )
