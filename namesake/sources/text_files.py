"""Read extracted registry files, one record per line. Large files are split across tasks, and rows stay in the JVM."""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    decode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    struct,
    translate,
    when,
)

from namesake.functions.delimited import header_layout
from namesake.operators.joins import find_hot_keys, lookup_join
from namesake.runtime import checkpoint, escape_glob_path
from namesake.sources.archives import ENCODING
from namesake.sources.records import Lines

# The source file name of a row. Spark reports the path URL-encoded.
_FILE_NAME_EXPR = (
    "url_decode(replace(substring_index(_metadata.file_path, '/', -1), '+', '%2B'))"
)


def decode_single_bytes(content: Column, encoding: str) -> Column:
    """Decode a single-byte ``encoding`` that Spark does not support, dropping NULs.

    The content is decoded as Latin-1, then the characters that differ between the two encodings are translated.
    """
    char_map = {
        chr(byte): bytes([byte]).decode(encoding, errors="replace")
        for byte in range(1, 256)
    }
    replacements = {
        latin1_char: target_char
        for latin1_char, target_char in char_map.items()
        if latin1_char != target_char
    }
    return translate(
        decode(content, "ISO-8859-1"),
        "".join(replacements) + "\0",
        "".join(replacements.values()),
    )


def scan_text_files(
    spark: SparkSession, folder: str, encoding: str = ENCODING
) -> Lines:
    """Read the records of all files under ``folder``, using each file's first non-empty line as its header."""
    raw_df = spark.read.option("recursiveFileLookup", True).text(
        escape_glob_path(folder), lineSep="\n"
    )
    # Checkpoint so that header detection and record extraction see the same line IDs.
    lines_df = checkpoint(
        raw_df.select(
            expr(_FILE_NAME_EXPR).alias("file_name"),
            "_metadata.file_size",
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "place"
            ),
            octet_length("value").alias("bytes"),
            decode_single_bytes(col("value").cast("binary"), encoding).alias("text"),
        )
    )
    files_df = checkpoint(_describe_files(lines_df, encoding))
    joined_df = lookup_join(
        lines_df,
        files_df,
        "file_name",
        "inner",
        find_hot_keys(files_df, "file_name", "lines"),
        ["place"],
    )
    line = when(col("place") == col("unended_place"), col("text")).otherwise(
        _strip_trailing_cr("text")
    )
    return Lines(
        joined_df.withColumn("line", line).filter(
            "place > header_place AND line != ''"
        ),
        ("file_name",),
    )


def _strip_trailing_cr(text: Column | str) -> Column:
    return regexp_replace(text, r"\r\z", "")


def _describe_files(lines_df: DataFrame, encoding: str) -> DataFrame:
    """Return each file's line count, header position and ``layout``, and the position of any unterminated last line.

    Spark's reader strips a leading UTF-8 byte order mark (BOM), which is three characters of text in this encoding,
    and does not report whether the last line ends in LF. Both are inferred from the difference between the file size
    and the total size of its lines, counting one LF per line.
    """
    non_empty_position = when(_strip_trailing_cr("text") != "", col("place"))
    file_stats_df = lines_df.groupBy("file_name").agg(
        count("*").alias("lines"),
        expr("max(file_size) - sum(bytes + 1) AS unread"),
        F.max("place").alias("last_place"),
        min_by(struct("place", "text"), "place").alias("first"),
        min_by(struct("place", "text"), non_empty_position).alias("filled"),
    )
    bom_length = len(codecs.BOM_UTF8)
    has_bom = col("unread").isin(bom_length, bom_length - 1)
    is_unterminated = col("unread").isin(-1, bom_length - 1)
    first_line_with_bom = concat(
        decode_single_bytes(lit(codecs.BOM_UTF8), encoding), "first.text"
    )
    header = when(
        has_bom, col("first").withField("text", first_line_with_bom)
    ).otherwise(col("filled"))
    return file_stats_df.select(
        "file_name",
        "lines",
        header["place"].alias("header_place"),
        header_layout(_strip_trailing_cr(header["text"])).alias("layout"),
        when(is_unterminated, col("last_place")).alias("unended_place"),
    )
