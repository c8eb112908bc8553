"""Streaming jobs over the Parquet update feed. Records are deduplicated by ``feedid``, however late a duplicate is."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit
from pyspark.sql.streaming import StreamingQuery

from namesake.indexes.tokens import TokenIndex
from namesake.operators.cleaning import clean_records
from namesake.operators.joins import prefilter_by_keys, salted_lookup_join
from namesake.operators.keys import LargeTable, assign_applicant_ids
from namesake.operators.matching import find_best_matches
from namesake.operators.numbering import next_id
from namesake.operators.updates import get_latest_versions
from namesake.runtime import run_concurrently
from namesake.sources.stores import append_all
from namesake.sources.warehouse import Warehouse
from namesake.streaming.batches import Inbox, UpsertTable, new_deliveries
from namesake.tables import (
    APPLICANT,
    APPLICANT_COLUMNS,
    FEED,
    FEED_QUARANTINE,
    WIDE_COLUMNS,
    Table,
)

_INTAKE_KEY = ("decision_month", "reviewadvisecomm")
_INTAKE_COUNTS = ("row_count", "unknown_applicant_rows", "late_rows")


def _sum_intake_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_INTAKE_KEY).agg(
        *(F.sum(name).alias(name) for name in _INTAKE_COUNTS)
    )


ACCEPTED_FEED = Table(
    "accepted_feed", ("feedid", "arrived_at", *WIDE_COLUMNS), key=("feedid",)
)
LATEST_SUBMISSIONS = UpsertTable(
    Table(
        "latest_submissions", (*WIDE_COLUMNS, "feedid", "versions"), key=("knumber",)
    ),
    get_latest_versions,
)
# An applicant created by a stream stores the feedid of the record in which it first appeared.
CREATED_APPLICANT = APPLICANT.with_columns("feedid")
KEYED_FEED = Table(
    "keyed_feed",
    ("feedid", *APPLICANT_COLUMNS, "stored_applicantid", "applicantid"),
    key=("feedid",),
)
MATCHED_FEED = Table(
    "matched_feed", ("feedid", "knumber", "applicantid", "value"), key=("feedid",)
)
# There is only one row per month and committee, so rewriting the table on every batch is cheap.
MONTHLY_INTAKE = UpsertTable(
    Table("monthly_intake", _INTAKE_KEY + _INTAKE_COUNTS),
    _sum_intake_counts,
    compact_after=0,
)

_VERSIONED_DELIVERIES = Table("latest_submissions_deliveries", ("feedid",))
_COUNTED_DELIVERIES = Table("monthly_intake_deliveries", ("feedid",))


def clean_feed(inbox: Inbox, target: Warehouse) -> StreamingQuery:
    """Append cleaned valid records to ``ACCEPTED_FEED``, and quarantine invalid ones with their rejection reasons."""

    def process_batch(batch_df: DataFrame, run: Warehouse) -> None:
        validated = new_deliveries(
            batch_df,
            run.read_before_run(ACCEPTED_FEED),
            run.read_before_run(FEED_QUARANTINE),
        )
        append_all(
            run,
            {ACCEPTED_FEED: validated.accepted, FEED_QUARANTINE: validated.rejected},
        )

    return inbox.start(
        "clean-feed", inbox.rows(target.spark, FEED), target, process_batch
    )


def read_validated_feed(target: Warehouse) -> DataFrame:
    """Read all records processed by :func:`clean_feed`, cleaned, with an ``accepted`` flag and rejection ``reasons``."""
    accepted_df = target.read(ACCEPTED_FEED).withColumn("reasons", array())
    combined_df = accepted_df.unionByName(clean_records(target.read(FEED_QUARANTINE)))
    return combined_df.selectExpr(
        "feedid", *WIDE_COLUMNS, "size(reasons) = 0 AS accepted", "reasons"
    )


def upsert_latest_submissions(inbox: Inbox, target: Warehouse) -> StreamingQuery:
    """Upsert the valid record with the highest ``feedid`` per submission number into ``LATEST_SUBMISSIONS``."""

    def process_batch(batch_df: DataFrame, run: Warehouse) -> None:
        accepted_df = new_deliveries(
            batch_df, run.read_before_run(_VERSIONED_DELIVERIES)
        ).accepted
        run_concurrently(
            run.spark,
            partial(LATEST_SUBMISSIONS.upsert, run, get_latest_versions(accepted_df)),
            partial(run.append, _VERSIONED_DELIVERIES, accepted_df),
        )

    return inbox.start(
        "latest-submissions", inbox.rows(target.spark, FEED), target, process_batch
    )


def key_applicants(inbox: Inbox, target: Warehouse) -> StreamingQuery:
    """Append valid records with their ``applicantid`` to ``KEYED_FEED``, and new applicants to the applicant table.

    ``stored_applicantid`` is the same id for applicants that predate this stream, and null for those it created.
    """

    def process_batch(batch_df: DataFrame, run: Warehouse) -> None:
        accepted_df = new_deliveries(batch_df, run.read_before_run(KEYED_FEED)).accepted
        applicants_df = run.read_before_run(CREATED_APPLICANT)
        candidates_df = prefilter_by_keys(applicants_df, accepted_df, APPLICANT_COLUMNS)
        keys_df = assign_applicant_ids(
            accepted_df,
            LargeTable(lambda _: candidates_df, next_id(applicants_df, "applicantid")),
            "feedid",
        )
        run.append(
            CREATED_APPLICANT,
            keys_df.filter("is_new").withColumnRenamed("first_seen", "feedid"),
        )
        preexisting_df = candidates_df.filter("feedid IS NULL").selectExpr(
            "applicantid", "applicantid AS stored_applicantid"
        )
        run.append(
            KEYED_FEED,
            salted_lookup_join(
                accepted_df,
                keys_df.join(preexisting_df, "applicantid", "left"),
                APPLICANT_COLUMNS,
            ),
        )

    return inbox.start(
        "applicant-keys", inbox.rows(target.spark, FEED), target, process_batch
    )


def match_applicants(
    inbox: Inbox, applicant_index: TokenIndex, target: Warehouse
) -> StreamingQuery:
    """Append valid records to ``MATCHED_FEED``, each with its best match in the applicant index."""

    def process_batch(batch_df: DataFrame, run: Warehouse) -> None:
        accepted_df = new_deliveries(
            batch_df, run.read_before_run(MATCHED_FEED)
        ).accepted
        known_df, unknown_df = applicant_index.split_known(accepted_df, "feedid")
        matches_df = find_best_matches(
            unknown_df, "feedid", applicant_index.near, applicant_index.rule
        )
        run.append(
            MATCHED_FEED,
            accepted_df.join(
                known_df.union(matches_df.select(*known_df.columns)), "feedid"
            ),
        )

    return inbox.start(
        "match-applicants", inbox.rows(target.spark, FEED), target, process_batch
    )


def count_monthly_intake(
    inbox: Inbox, applicants_df: DataFrame, target: Warehouse, late_days: int = 60
) -> StreamingQuery:
    """Maintain counts of valid records per decision month and review committee in ``MONTHLY_INTAKE``.

    Additional columns count the records whose applicant is not in ``applicants_df``, and those that arrived more than
    ``late_days`` days after the decision.
    """

    def process_batch(batch_df: DataFrame, run: Warehouse) -> None:
        accepted_df = new_deliveries(
            batch_df, run.read_before_run(_COUNTED_DELIVERIES)
        ).accepted
        candidates_df = prefilter_by_keys(applicants_df, accepted_df, APPLICANT_COLUMNS)
        known_df = (
            candidates_df.select(*APPLICANT_COLUMNS)
            .distinct()
            .withColumn("known", lit(True))
        )
        counts_df = salted_lookup_join(
            accepted_df, known_df, APPLICANT_COLUMNS
        ).selectExpr(
            "trunc(decisiondate, 'month') AS decision_month",
            "reviewadvisecomm",
            "1L AS row_count",
            "IF(known, 0L, 1L) AS unknown_applicant_rows",
            f"IF(datediff(CAST(arrived_at AS DATE), decisiondate) > {late_days}, 1L, 0L) AS late_rows",
        )
        run_concurrently(
            run.spark,
            partial(MONTHLY_INTAKE.upsert, run, counts_df),
            partial(run.append, _COUNTED_DELIVERIES, accepted_df),
        )

    return inbox.start(
        "monthly-intake", inbox.rows(target.spark, FEED), target, process_batch
    )
