"""Find applicants whose state or country differs from the majority at the same location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, nullif, struct

from namesake.functions.text import trim
from namesake.operators.joins import balanced_lookup
from namesake.runtime import checkpoint_to_parquet
from namesake.tables import APPLICANT, ZONE_COLUMNS

_PLACE_COLUMNS = ["place_city", "place_code"]


def find_zone_corrections(
    applicants: DataFrame, majority_percent: int = 66
) -> DataFrame:
    """Return corrected full rows for the applicants whose zone differs from the majority zone of their place.

    A place is a city plus a zip code, falling back to the postal code, ignoring case and padding. Its majority zone is
    the state and country shared by at least ``majority_percent`` of its applicants. Applicants missing a city or a code
    are skipped, and a correction never overwrites a value with null.
    """
    if not 50 < majority_percent <= 100:
        raise ValueError("A majority is above 50 and at most 100 percent.")
    place_keys = _normalize_text("city"), coalesce(
        _normalize_text("zipcode"), _normalize_text("postalcode")
    )
    with_place = (
        applicants.select(*APPLICANT.columns)
        .withColumns(dict(zip(_PLACE_COLUMNS, place_keys)))
        .dropna(subset=_PLACE_COLUMNS)
    )
    top_zones = (
        with_place.groupBy(*_PLACE_COLUMNS, *ZONE_COLUMNS)
        .count()
        .groupBy(*_PLACE_COLUMNS)
        .agg(
            F.max(struct("count", *ZONE_COLUMNS)).alias("winner"),
            F.sum("count").alias("total"),
        )
    )
    inconsistent_places = checkpoint_to_parquet(
        top_zones.filter(
            f"winner.count < total AND 100 * winner.count >= {majority_percent} * total"
        )
    )
    zone_differs = " OR ".join(f"NOT {name} <=> winner.{name}" for name in ZONE_COLUMNS)
    overwrites_with_null = " OR ".join(
        f"{name} IS NOT NULL AND winner.{name} IS NULL" for name in ZONE_COLUMNS
    )
    candidates = balanced_lookup(
        with_place,
        inconsistent_places,
        _PLACE_COLUMNS,
        "inner",
        salt_by=["applicantid"],
    )
    majority_zone = {name: col("winner")[name] for name in ZONE_COLUMNS}
    return (
        candidates.filter(f"({zone_differs}) AND NOT ({overwrites_with_null})")
        .withColumns(majority_zone)
        .select(*APPLICANT.columns)
    )


def _normalize_text(column_name: str) -> Column:
    return nullif(lower(trim(column_name)), lit(""))
