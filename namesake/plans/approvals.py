"""Load the approval archives, whose records have no submission number but include extra columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from namesake.functions.text import MISSING_MARKERS
from namesake.operators.cleaning import clean_records, nullify_missing_markers
from namesake.runtime import run_concurrently
from namesake.sources.archives import ENCODING, Archives
from namesake.sources.landing import SOURCE_GROUPS, Landing, series_of
from namesake.sources.stores import append_missing
from namesake.sources.warehouse import Warehouse
from namesake.tables import RAW_COLUMNS, REJECTED_INPUT, WIDE_COLUMNS, Table

APPROVAL = Table("approval", WIDE_COLUMNS)
MAX_COLUMNS = 10_000
# Prefix for extra columns whose name is empty or collides with a cleaned column. Underscores are stripped from
# header names, so no other column can start with it.
_EXTRA_COLUMN_PREFIX = "other_"


def load_approvals(
    landing_path: str,
    group: str,
    target: Warehouse,
    groups: Mapping[str, Sequence[str]] = SOURCE_GROUPS,
    encoding: str = ENCODING,
    max_columns: int = MAX_COLUMNS,
) -> Table:
    """Overwrite the approval table with the deduplicated records of a source ``group``, and return its definition.

    Known columns are cleaned, and no record is rejected for its values. Every other header becomes a string column,
    null for files that lack it. Unreadable archives and records with too many fields are quarantined. The schema must
    fit in a single process, so the job fails without writing if there are more than ``max_columns`` extra columns.
    """
    archives = Archives.unpack(
        Landing(target.spark, landing_path, series_of(group, groups)).files(), encoding
    )
    extra_keys = archives.further_keys(max_columns)
    extra_values = transform(
        "further", lambda value: when(~value.isin(*MISSING_MARKERS), value)
    ).alias("further")
    records = (
        nullify_missing_markers(archives.lines_with(extra_keys).records)
        .select(*RAW_COLUMNS, extra_values)
        .distinct()
    )
    extra_names = [
        _EXTRA_COLUMN_PREFIX + key if key in ("", *WIDE_COLUMNS) else key
        for key in extra_keys
    ]
    extra_columns = (
        get("further", index).alias(name) for index, name in enumerate(extra_names)
    )
    approvals = clean_records(records).select(*WIDE_COLUMNS, *extra_columns)
    table = replace(APPROVAL.with_columns(*extra_names), texts=tuple(extra_names))
    run_concurrently(
        target.spark,
        partial(append_missing, target, REJECTED_INPUT, archives.set_aside),
        partial(target.overwrite, table, approvals),
    )
    return table


def to_fixed_schema(approvals: DataFrame) -> DataFrame:
    """Convert approvals to a fixed schema: keep ``approvalnumber`` and pack other extra columns as ``name=value``."""
    row = struct("*")
    extra_columns = {
        name.removeprefix(_EXTRA_COLUMN_PREFIX): row[name]
        for name in approvals.columns
        if name not in WIDE_COLUMNS
    }
    approval_number = extra_columns.pop("approvalnumber", lit(None).cast("string"))
    other_fields = array(
        *(concat(lit(f"{name}="), value) for name, value in extra_columns.items())
    ).cast("array<string>")
    return approvals.select(
        approval_number.alias("approvalnumber"),
        *WIDE_COLUMNS,
        sort_array(array_compact(other_fields)).alias("other_fields"),
    )
