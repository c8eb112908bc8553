"""Audit and profile archives and raw records before loading."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    size,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from namesake.functions.delimited import HEADER_KEYS, header_key, split_fields
from namesake.functions.hashing import fingerprint, row_hash
from namesake.functions.text import MISSING_MARKERS, is_one_of, trim
from namesake.operators.cleaning import (
    DROPPED_COLUMN,
    RENAMED_COLUMNS,
    clean_records,
    deduplicate_records,
    nullify_missing_markers,
)
from namesake.operators.joins import find_hot_keys, lookup_join
from namesake.runtime import single_row_df
from namesake.sources.archives import Archives
from namesake.tables import APPLICANT_COLUMNS, PERSON_COLUMNS, RAW_COLUMNS, WIDE_COLUMNS

# 2^15 registers per sketch give a standard error of 0.6%, and small sets are counted exactly.
_HLL_PRECISION = 15


def audit_archives(files: DataFrame) -> DataFrame:
    """Report each archive's readability, malformed record and byte counts, and first file with identical content."""
    field_counts = transform("lines", lambda line: size(split_fields(line)))
    header_field_count = size(split_fields(col("header")))
    blocks = Archives.unpack(files).blocks.withColumns(
        {"widths": field_counts, "width": header_field_count}
    )
    metric_exprs = {
        "members": "max(member_no)",
        "records": "sum(array_size(lines))",
        "wide_records": "sum(array_size(filter(widths, fields -> fields > width)))",
        "short_records": "sum(array_size(filter(widths, fields -> fields < width)))",
        "nul_bytes": "sum(nul_bytes)",
        "undefined_bytes": "sum(undefined_bytes)",
    }
    metrics = blocks.groupBy("file_name", "readable").agg(
        *(
            F.expr(f"IF(readable, coalesce({expr}, 0L), NULL) AS {name}")
            for name, expr in metric_exprs.items()
        )
    )
    digests = files.select("file_name", sha2("content", 256).alias("digest"))
    first_copies = digests.groupBy("digest").agg(F.min("file_name").alias("first_copy"))
    return metrics.join(
        lookup_join(digests, first_copies, "digest", "inner").drop("digest"),
        "file_name",
    )


def audit_headers(files: DataFrame) -> DataFrame:
    """Report the target column, treatment and archive member count for each series and raw header name."""
    headers = (
        Archives.unpack(files)
        .blocks.select("series", "file_name", "member_no", "header")
        .distinct()
    )
    raw_names = headers.select(
        "series", explode(array_distinct(split_fields(col("header")))).alias("raw_name")
    )
    key = header_key(col("raw_name"))
    rename_map = create_map(
        *(lit(name) for pair in RENAMED_COLUMNS.items() for name in pair)
    )
    treatment = (
        when(key == DROPPED_COLUMN, "dropped")
        .when(key.isin(*HEADER_KEYS), "kept")
        .otherwise("unknown")
    )
    return raw_names.groupBy("series", "raw_name").agg(
        coalesce(try_element_at(rename_map, key), key).alias("column_name"),
        treatment.alias("treatment"),
        count("*").alias("members"),
    )


def count_source_groups(files: DataFrame, source_groups: DataFrame) -> DataFrame:
    """Count the archives, records and distinct records in each source group.

    Each archive is unpacked once, even if it belongs to several groups, and only record digests are shuffled.
    """
    # Safe to broadcast: the groups are a small, fixed configuration table that does not grow with the data.
    groups = broadcast(source_groups.select("group_name", "series").distinct())
    files = lookup_join(files, groups.select("series"), "series", "left_semi")
    records = nullify_missing_markers(
        replace(Archives.unpack(files).lines, origin=("series",)).records
    )
    digests = lookup_join(
        records.select("series", fingerprint(RAW_COLUMNS).alias("digest")),
        groups,
        "series",
        "inner",
    )
    record_counts = digests.groupBy("group_name").agg(
        count("*").alias("records"), count_distinct("digest").alias("distinct_records")
    )
    series_counts = source_groups.distinct().join(
        files.groupBy("series").count(), "series", "left"
    )
    archive_counts = series_counts.groupBy("group_name").agg(
        F.sum("count").alias("archives")
    )
    return archive_counts.join(record_counts, "group_name", "left").fillna(0)


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute null, missing-value marker, blank and distinct counts and the maximum length for each raw column."""
    unpivoted = raw_df.unpivot(
        [], list(RAW_COLUMNS), "column_name", "value"
    ).withColumn("copies", lit(1))
    # A zero-weight null row per column keeps every column in the report when the input is empty.
    placeholders = single_row_df(raw_df.sparkSession).select(
        explode(lit(list(RAW_COLUMNS))), lit(None), lit(0)
    )
    value_counts = (
        unpivoted.union(placeholders)
        .groupBy("column_name", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    checks = {
        "null_rows": isnull("value"),
        "marker_rows": is_one_of("value", MISSING_MARKERS),
        "blank_rows": (col("value") != "") & (trim("value") == ""),
    }
    return value_counts.groupBy("column_name").agg(
        *(
            F.sum(when(check, col("copies")).otherwise(0)).alias(name)
            for name, check in checks.items()
        ),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
    )


def find_conflicting_submissions(raw_df: DataFrame) -> DataFrame:
    """Find submission numbers with multiple distinct raw records and list the cleaned columns that differ."""
    # Most submission numbers are unique. Filtering them out first avoids cleaning and three shuffles for those records.
    duplicate_keys = (
        nullify_missing_markers(raw_df)
        .groupBy("knumber")
        .count()
        .filter("count > 1 AND knumber IS NOT NULL")
    )
    records = lookup_join(
        raw_df, duplicate_keys, "knumber", "left_semi", find_hot_keys(raw_df, "knumber")
    )
    versions = (
        clean_records(deduplicate_records(records)).groupBy(*WIDE_COLUMNS).count()
    )
    diff_template = (
        "IF(min({0}) != max({0}) OR count({0}) NOT IN (0, count(*)), '{0}', '')"
    )
    diff_sql = ", ".join(map(diff_template.format, sorted(WIDE_COLUMNS[1:])))
    return (
        versions.groupBy("knumber")
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("versions"),
            F.expr(f"array_remove(array({diff_sql}), '') AS differing_columns"),
        )
        .filter("records > 1")
    )


def estimate_table_sizes(cleaned_df: DataFrame) -> DataFrame:
    """Estimate the distinct counts of applicants, contacts and submission numbers, per country and in total.

    HyperLogLog sketches are built in one pass and only the sketches are shuffled. Duplicates do not affect the result.
    """
    key_hashes = {
        "applicant": row_hash(APPLICANT_COLUMNS),
        "contact": row_hash(PERSON_COLUMNS),
    }
    key_hashes["knumber"] = when(isnotnull("knumber"), xxhash64("knumber"))
    per_country = cleaned_df.groupBy("countrycode").agg(
        *(
            hll_sketch_agg(key_hash, _HLL_PRECISION).alias(name)
            for name, key_hash in key_hashes.items()
        )
    )
    sketches = per_country.selectExpr(
        "stack(2, false, countrycode, true, NULL) AS (is_total, countrycode)",
        *key_hashes,
    )
    # Report the total even when the input is empty.
    total_row = single_row_df(cleaned_df.sparkSession).select(
        lit(True).alias("is_total")
    )
    return (
        sketches.unionByName(total_row, allowMissingColumns=True)
        .groupBy("is_total", "countrycode")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
                for name in key_hashes
            )
        )
    )
