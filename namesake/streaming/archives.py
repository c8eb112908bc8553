"""Streaming ingestion of archives from the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from namesake.functions.hashing import fingerprint
from namesake.operators.cleaning import clean_records, deduplicate_records
from namesake.runtime import checkpoint
from namesake.sources.archives import PART_BYTES, Archives
from namesake.sources.landing import Landing, Ledger
from namesake.sources.stores import append_all
from namesake.sources.warehouse import Warehouse
from namesake.streaming.batches import Inbox, ticks
from namesake.tables import RAW_COLUMNS, REJECTED_INPUT, WIDE_COLUMNS, Table

# Deduplication is based on the raw record, so each cleaned row stores a digest of it.
LANDED_SUBMISSIONS = Table(
    "landed_submissions",
    (*WIDE_COLUMNS, "digest"),
    key=("digest",),
    partitioned_by="digest",
    filtered=True,
)
# The key includes the length, so a failed download that is retried under the same name is ingested again.
LANDED_FILES = Ledger(Table("landed_files", ("path", "length"), key=("path", "length")))


def ingest_archive_stream(
    inbox: Inbox, target: Warehouse, part_bytes: int = PART_BYTES
) -> StreamingQuery:
    """Deduplicate and clean the records of incoming archives, and append unseen ones to ``LANDED_SUBMISSIONS``.

    Unreadable archives (including empty files) and records with too many fields go to ``REJECTED_INPUT`` without
    failing the stream. Existing records are read only where their Bloom filters indicate a possible duplicate.

    Spark's file source would track all file names in one process and skip empty files. Instead, each trigger runs a
    distributed listing of the directory and processes the files that are not yet in ``LANDED_FILES``.
    """

    def ingest_new_files(_: DataFrame, __: Warehouse) -> None:
        listing_df = Landing(target.spark, inbox.folder).listing()
        for run, files_df in LANDED_FILES.batches(
            listing_df, target, inbox.files_per_batch
        ):
            archives = Archives.unpack(files_df, part_bytes=part_bytes)
            records_df = checkpoint(
                deduplicate_records(archives.records).withColumn(
                    "digest", fingerprint(RAW_COLUMNS)
                )
            )
            new_df = clean_records(
                records_df.join(
                    run.read_matching(LANDED_SUBMISSIONS, records_df),
                    "digest",
                    "left_anti",
                )
            )
            append_all(
                run, {LANDED_SUBMISSIONS: new_df, REJECTED_INPUT: archives.set_aside}
            )
            run.append(LANDED_FILES.table, files_df)

    return inbox.start("landing-sweeps", ticks(target.spark), target, ingest_new_files)
