"""Inspect the applicant profiles that entity resolution compares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, sort_array

from namesake.functions.grams import gram_set
from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.sources.stores import Source
from namesake.tables import APPLICANT, ZONE_COLUMNS, Table


def profile_applicants(
    source: Source, table: Table = APPLICANT, rule: MatchRule = GRAPH_RULE
) -> DataFrame:
    """Return the sorted name and address n-grams and the zone columns for each applicant in ``table``."""
    return source.read(table).select(
        "applicantid",
        sort_array(gram_set(rule.name_tokens())).alias("name_grams"),
        sort_array(gram_set(rule.address_tokens())).alias("address_grams"),
        *ZONE_COLUMNS,
    )


def preview_profiles(
    profiles: DataFrame, first_id: int = 1, last_id: int = 10
) -> list[Row]:
    """Collect the profiles in a small id range, skipping missing ids. The range filter is pushed down to the scan."""
    return sorted(
        profiles.filter(col("applicantid").between(first_id, last_id)).collect()
    )
