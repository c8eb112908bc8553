"""Diff the update feed against the stored requests, and upsert it into them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from namesake.operators.joins import lookup_join, salted_lookup_join
from namesake.operators.numbering import next_id, add_sequential_ids
from namesake.runtime import checkpoint
from namesake.tables import REQUEST, REQUEST_COLUMNS

_VERSION_COLUMNS = ("feedid", "merged_feedid")


def get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the row with the highest ``feedid`` for each ``knumber``, with the key's row count in ``versions``.

    If the input already has a ``versions`` column it is summed, so earlier results can be merged with later ones.
    """
    value_columns = [
        name for name in rows.columns if name not in ("knumber", "versions")
    ]
    version_count = F.sum("versions") if "versions" in rows.columns else count("*")
    latest = rows.groupBy("knumber").agg(
        max_by(struct(*value_columns), "feedid").alias("row"),
        version_count.alias("versions"),
    )
    return latest.select("knumber", "row.*", "versions")


def pending_changes(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per stored value that the valid ``feed`` rows would change, with old and new values as strings."""
    compared_columns = REQUEST_COLUMNS[1:]
    latest = get_latest_versions(feed.select("feedid", *REQUEST_COLUMNS))
    updates = latest.select(
        "knumber", "feedid", struct(*compared_columns).alias("sent")
    )
    matched = salted_lookup_join(requests, updates, "knumber", "inner")
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS STRING), CAST(sent.{name} AS STRING)"
        for name in compared_columns
    )
    return (
        matched.selectExpr(
            "*",
            f"stack({len(compared_columns)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .select(
            "requestid", "column_name", "knumber", "feedid", "old_value", "new_value"
        )
    )


def merge_requests(
    requests: DataFrame, keyed_feed: DataFrame, first_new_id: int | None = None
) -> DataFrame:
    """Upsert the latest feed row for each ``knumber`` into ``requests`` and return all requests.

    ``merged_feedid`` tracks the last feed row merged into a request, and ``feedid`` the one that created it. A feed
    row is only applied if it is newer than both, regardless of arrival order. The added ``outcome`` column is
    ``inserted``, ``updated`` or ``kept``. Extra columns of ``requests`` are preserved. If ``requests`` is only a subset
    of the stored table, pass the next unused id of the whole table as ``first_new_id``.
    """
    first_new_id = (
        next_id(requests, "requestid") if first_new_id is None else first_new_id
    )
    value_columns = REQUEST.columns[2:]
    missing_version_columns = {
        name: lit(None).cast("long")
        for name in _VERSION_COLUMNS
        if name not in requests.columns
    }
    requests = requests.withColumns(missing_version_columns).drop("outcome")
    latest = checkpoint(
        get_latest_versions(keyed_feed.select("feedid", "knumber", *value_columns))
    )
    unmatched = lookup_join(
        latest, requests.select("knumber").distinct(), "knumber", "left_anti"
    )
    inserted = add_sequential_ids(unmatched, ["feedid"], "requestid", first_new_id)
    updates = latest.select(
        "knumber",
        col("feedid").alias("sent_feedid"),
        struct(*value_columns).alias("sent"),
    )
    is_newer = f"coalesce(sent_feedid > greatest({', '.join(_VERSION_COLUMNS)}), sent IS NOT NULL)"
    merged = salted_lookup_join(requests, updates, "knumber").selectExpr(
        *(
            name
            for name in requests.columns
            if name not in (*value_columns, "merged_feedid")
        ),
        *(f"IF({is_newer}, sent.{name}, {name}) AS {name}" for name in value_columns),
        f"IF({is_newer}, sent_feedid, merged_feedid) AS merged_feedid",
        f"IF({is_newer} AND NOT sent <=> struct({', '.join(value_columns)}), 'updated', 'kept') AS outcome",
    )
    inserted = inserted.drop("versions").withColumn("outcome", lit("inserted"))
    return merged.unionByName(inserted, allowMissingColumns=True)
