"""Diff two snapshots of a table, for downstream consumers that replicate its rows or company ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, struct, when


def diff_rows(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the key, ``change``, ``changed_columns`` and the ``old`` and ``new`` structs of each changed row.

    ``key_columns`` must uniquely identify a row. ``change`` is ``inserted``, ``updated`` or ``deleted``. Values are
    compared null-safely, and a row missing from one side counts as all null there. Changed columns are listed in the
    column order of ``after``.
    """
    if not key_columns:
        raise ValueError("Only tables with a key can be compared row by row.")
    value_columns = after.drop(*key_columns).columns
    old = col("old")
    new = col("new")
    old_rows = before.select(*key_columns, struct(*value_columns).alias("old"))
    joined = old_rows.join(
        after.select(*key_columns, struct(*value_columns).alias("new")),
        list(key_columns),
        "full",
    )
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_columns = array_compact(
        array(*(when(~old[name].eqNullSafe(new[name]), name) for name in value_columns))
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *key_columns,
        change_type.alias("change"),
        changed_columns.cast("array<string>").alias("changed_columns"),
        old,
        new,
    )


def count_company_reassignments(changes: DataFrame) -> DataFrame:
    """Count the ``applicants`` reassigned from each ``old_uapplicantid`` to each ``uapplicantid`` in ``changes``.

    A company takes the id of its first applicant. ``move`` is therefore ``merged`` if the id decreased, and ``split``
    if it increased because that applicant or a link to it was removed. Applicants without an old id are ``added``,
    and those without a new id are ``removed``.
    """
    id_pairs = changes.selectExpr(
        "old.uapplicantid AS old_uapplicantid", "new.uapplicantid"
    )
    reassignments = (
        id_pairs.filter("NOT old_uapplicantid <=> uapplicantid")
        .groupBy(*id_pairs.columns)
        .count()
    )
    move_sql = """CASE WHEN old_uapplicantid IS NULL THEN 'added' WHEN uapplicantid IS NULL THEN 'removed'
        WHEN uapplicantid < old_uapplicantid THEN 'merged' ELSE 'split' END AS move"""
    return reassignments.selectExpr(*id_pairs.columns, move_sql, "count AS applicants")
