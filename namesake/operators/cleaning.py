"""Clean raw records into typed records and flag those that violate the database schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, expr, struct, when

from namesake.functions.text import (
    DATE_FORMATS,
    MISSING_MARKERS,
    clean_text,
    is_one_of,
    parse_date,
    parse_flag,
    trim,
)
from namesake.operators.joins import with_columns_no_pushdown
from namesake.runtime import checkpoint
from namesake.tables import (
    APPLICANT,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    MAX_LENGTHS,
    PERSON_COLUMNS,
    RAW_COLUMNS,
    REQUEST,
    WIDE_COLUMNS,
)

# Column renames beyond case and underscore normalization, the dropped column, and the free-text columns.
RENAMED_COLUMNS = {"zip": "zipcode", "type": "devicetype"}
DROPPED_COLUMN = "sspindicator"
FREE_TEXT_COLUMNS = (
    "applicant",
    "contact",
    "street1",
    "street2",
    "city",
    "devicetype",
    "devicename",
)

Markers = Sequence[str] | Mapping[str, Sequence[str]]
"""Missing-value markers, either shared by all raw columns or set per column. Unlisted columns use the defaults."""


def clean_column_name(raw_name: str) -> str:
    """Return the normalized name of a source column."""
    name = raw_name.lower().replace("_", "")
    return RENAMED_COLUMNS.get(name, name)


def nullify_missing_markers(
    raw_df: DataFrame, markers: Markers = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers in the raw columns with null. Raise ``ValueError`` if a raw column is absent."""
    missing_columns = [
        name for name in RAW_COLUMNS if name not in map(str.lower, raw_df.columns)
    ]
    if missing_columns:
        raise ValueError(
            f"The raw records lack these columns: {', '.join(missing_columns)}"
        )
    markers_by_column = (
        markers if isinstance(markers, Mapping) else dict.fromkeys(RAW_COLUMNS, markers)
    )
    if unknown_columns := markers_by_column.keys() - RAW_COLUMNS:
        raise ValueError(
            f"Markers are given for columns that no record has: {', '.join(sorted(unknown_columns))}"
        )
    is_missing = {
        name: is_one_of(name, markers_by_column.get(name, MISSING_MARKERS))
        for name in RAW_COLUMNS
    }
    return raw_df.withColumns(
        {name: when(~condition, expr(name)) for name, condition in is_missing.items()}
    )


def deduplicate_records(
    raw_df: DataFrame, markers: Markers = MISSING_MARKERS
) -> DataFrame:
    """Return the distinct raw records, treating missing-value markers as null."""
    return nullify_missing_markers(raw_df, markers).select(*RAW_COLUMNS).distinct()


def deduplicate_feed(feed: DataFrame, markers: Markers = MISSING_MARKERS) -> DataFrame:
    """Return one row per ``feedid``, with missing-value markers set to null. Redeliveries are exact duplicates."""
    return nullify_missing_markers(feed, markers).distinct()


def _clean_column(raw_name: str, date_formats: Sequence[str]) -> Column:
    name = clean_column_name(raw_name)
    if name in FREE_TEXT_COLUMNS:
        return clean_text(raw_name)
    if name in DATE_COLUMNS:
        return parse_date(raw_name, date_formats)
    if name in FLAG_COLUMNS:
        return parse_flag(col(raw_name))
    return col(raw_name) if name == "knumber" else trim(raw_name)


def clean_records(
    records: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Replace the raw columns with typed, cleaned columns. Other columns pass through unchanged."""
    extra_columns = [name for name in records.columns if name not in RAW_COLUMNS]
    source_columns = [name for name in RAW_COLUMNS if name != DROPPED_COLUMN]
    return records.select(
        *extra_columns,
        *(
            _clean_column(name, date_formats).alias(clean_column_name(name))
            for name in source_columns
        ),
    )


def count_unparsed_dates(raw_df: DataFrame) -> dict[str, int]:
    """Count distinct raw records with a non-blank, unparseable date, per column. Only those records are shuffled."""
    is_unparsed = {
        name: (trim(name) != "") & parse_date(name).isNull() for name in DATE_COLUMNS
    }
    candidates = deduplicate_records(raw_df.filter(reduce(or_, is_unparsed.values())))
    return (
        candidates.agg(
            *(count_if(check).alias(name) for name, check in is_unparsed.items())
        )
        .first()
        .asDict()
    )


def _validation_errors(columns: Sequence[str] = WIDE_COLUMNS) -> Column:
    required = (*APPLICANT.not_null, *REQUEST.not_null)
    checks = {
        f"missing:{name}": f"{name} IS NULL" for name in columns if name in required
    }
    checks |= {
        f"bad_date:{name}": f"{name} IS NULL AND {name}_given"
        for name in columns
        if name in DATE_COLUMNS
    }
    checks |= {
        f"too_long:{name}": f"length({name}) > {MAX_LENGTHS[name]}"
        for name in columns
        if name in MAX_LENGTHS
    }
    errors_sql = ", ".join(
        f"IF({check}, '{reason}', '')" for reason, check in sorted(checks.items())
    )
    return expr(f"array_remove(array({errors_sql}), '')")


@dataclass(frozen=True)
class ValidationResult:
    """Cleaned records with sorted validation errors in ``reasons`` and, if invalid, the original values in ``raw``."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("size(reasons) = 0").drop("raw", "reasons")

    @property
    def rejected(self) -> DataFrame:
        """The invalid records in raw form, with rejection reasons, so they can be corrected and resubmitted."""
        extra_columns = [
            name
            for name in self.rows.columns
            if name not in (*WIDE_COLUMNS, "raw", "reasons")
        ]
        return self.rows.filter("size(reasons) > 0").select(
            *extra_columns, "raw.*", "reasons"
        )

    def reason_counts(self) -> dict[str, int]:
        return dict(
            self.rows.select(explode("reasons").alias("reason"))
            .groupBy("reason")
            .count()
            .collect()
        )

    def kept(self) -> ValidationResult:
        """Checkpoint the result so that reading several views of it does not repeat the cleaning."""
        return ValidationResult(checkpoint(self.rows))


def validate_records(
    records: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> ValidationResult:
    """Clean raw ``records`` and validate them against the schema. Missing-value markers must already be null."""
    date_flags = {f"{name}_given": trim(name) != "" for name in DATE_COLUMNS}
    cleaned = clean_records(
        records.withColumns({"raw": struct(*RAW_COLUMNS), **date_flags}), date_formats
    )
    validated = with_columns_no_pushdown(cleaned, reasons=_validation_errors()).drop(
        *date_flags
    )
    return ValidationResult(
        validated.withColumn("raw", expr("IF(size(reasons) > 0, raw, NULL)"))
    )


def validate_feed(feed: DataFrame) -> ValidationResult:
    """Deduplicate, clean and validate the update feed."""
    return validate_records(deduplicate_feed(feed))


def validate_flat_applicants(flat_df: DataFrame) -> DataFrame:
    """Clean flat applicant rows, adding ``reasons`` and, if invalid, ``raw``. No missing-value markers are applied."""
    cleaned_columns = {
        name: clean_text(name) if name in FREE_TEXT_COLUMNS else trim(name)
        for name in PERSON_COLUMNS
    }
    validated = with_columns_no_pushdown(
        flat_df.withColumns({"raw": struct("*"), **cleaned_columns}),
        reasons=_validation_errors(PERSON_COLUMNS),
    )
    return validated.withColumn("raw", expr("IF(size(reasons) > 0, raw, NULL)"))
