"""Delete index entries by appending retractions.

Indexes are hash-partitioned, so the entries of a few rows are spread over many files. Instead of rewriting those files,
a retraction is appended: an identical entry flagged ``withdrawn``. It has the same key as the original, so both are
always read together and cancel out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, unhex, when

from namesake.functions.hashing import fingerprint
from namesake.operators.joins import balanced_lookup
from namesake.runtime import checkpoint_to_parquet
from namesake.tables import WITHDRAWN


def to_changelog(df: DataFrame, withdrawn: bool = False) -> DataFrame:
    return df.withColumn(WITHDRAWN, lit(withdrawn))


def build_replacement_changelog(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Build a changelog that retracts ``old_df`` and inserts ``new_df``."""
    return to_changelog(old_df, withdrawn=True).union(
        to_changelog(new_df.select(*old_df.columns))
    )


def net_entry_count() -> Column:
    """Return an aggregate of inserts minus retractions. An entry with a null ``withdrawn`` flag counts as an insert."""
    return F.sum(when(col(WITHDRAWN), -1).otherwise(1))


def get_active_rows(changelog_df: DataFrame) -> DataFrame:
    """Apply retractions and return the remaining rows, each repeated according to its net count."""
    value_columns = changelog_df.drop(WITHDRAWN).columns
    active_df = (
        changelog_df.groupBy(*value_columns)
        .agg(net_entry_count().alias("_balance"))
        .filter("_balance > 0")
    )
    return active_df.withColumn("_copy", explode(sequence(lit(1), "_balance"))).select(
        *value_columns
    )


def net_changes(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Like :func:`build_replacement_changelog`, but omit keys whose rows are unchanged. Rows are compared by hash."""
    changelog_df = build_replacement_changelog(before_df, after_df)
    net_counts_df = changelog_df.groupBy(
        key, unhex(fingerprint(before_df.columns))
    ).agg(net_entry_count().alias("_balance"))
    changed_keys_df = checkpoint_to_parquet(
        net_counts_df.filter("_balance != 0").select(key).distinct()
    )
    return checkpoint_to_parquet(
        balanced_lookup(changelog_df, changed_keys_df, key, "left_semi")
    )
