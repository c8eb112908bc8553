"""Read a landing folder into a single DataFrame of string columns, quarantining unreadable input."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from namesake.sources.archives import ENCODING, Archives
from namesake.sources.landing import Landing
from namesake.sources.stores import append_missing
from namesake.sources.text_files import scan_text_files
from namesake.sources.warehouse import Warehouse
from namesake.tables import REJECTED_INPUT


def read_archives(
    folder: str,
    quarantine: Warehouse,
    series: Collection[str] | None = None,
    encoding: str = ENCODING,
) -> DataFrame:
    """Read records from all zip archives, or only the given ``series``, with their file, member and record number."""
    archives = Archives.unpack(
        Landing(quarantine.spark, folder, series).files(), encoding
    )
    append_missing(quarantine, REJECTED_INPUT, archives.set_aside)
    return archives.records


def read_text_files(
    folder: str, quarantine: Warehouse, encoding: str = ENCODING
) -> DataFrame:
    """Read records from all extracted text files, with their source file name."""
    lines = scan_text_files(quarantine.spark, folder, encoding)
    append_missing(quarantine, REJECTED_INPUT, lines.too_wide)
    return lines.records
