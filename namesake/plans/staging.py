"""Load archive records from the landing folder into a staging table in resumable batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from namesake.sources.archives import Archives
from namesake.sources.landing import Landing, Ledger
from namesake.sources.stores import append_all
from namesake.sources.warehouse import Warehouse
from namesake.tables import RAW_COLUMNS, REJECTED_INPUT, Table

STAGED_RECORDS = Table(
    "staged_records",
    ("file_name", "member_no", "record_no", *RAW_COLUMNS),
    texts=RAW_COLUMNS,
)
STAGING_LEDGER = Table("staging_ledger", ("file_name", "status"), key=("file_name",))
STAGING_PLAN = Ledger(STAGING_LEDGER).plan

FILES_PER_BATCH = 10_000


def stage_archives(
    folder: str, target: Warehouse, files_per_batch: int = FILES_PER_BATCH
) -> int:
    """Stage every archive in the landing ``folder`` that is not yet in the ledger, and return the number staged.

    Records are staged exactly once even if a run is interrupted, and completed archives are never reopened.
    """
    landed_files = Landing(target.spark, folder).files()
    staged_count = 0
    for batch, files in Ledger(STAGING_LEDGER).batches(
        landed_files, target, files_per_batch
    ):
        archives = Archives.unpack(files)
        append_all(
            batch,
            {STAGED_RECORDS: archives.records, REJECTED_INPUT: archives.set_aside},
        )
        batch.append(STAGING_LEDGER, archives.statuses)
        staged_count += files.count()
    return staged_count


def build_staging_report(target: Warehouse) -> DataFrame:
    """Return the status, staged record count and distinct submission number count for each completed archive."""
    counts = (
        target.read(STAGED_RECORDS)
        .groupBy("file_name")
        .agg(
            count("*").alias("stored_records"),
            count_distinct("knumber").alias("stored_knumbers"),
        )
    )
    return target.read(STAGING_LEDGER).join(counts, "file_name", "left").fillna(0)
