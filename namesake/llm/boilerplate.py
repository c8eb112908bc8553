"""Remove the lines that a site repeats on many of its pages, such as menus, footers and banners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from namesake.llm.decisions import join_decisions, probe_index
from namesake.llm.rows import index_range, let, pack_rows, row_key, unpack_rows
from namesake.operators.joins import BROADCAST_ROWS, balanced_lookup
from namesake.runtime import checkpoint_to_parquet

_WHITESPACE_CHARS = " \t\r\v\f"
# Maximum repeated lines per host for the broadcast path, which checks each page against its host's whole list.
_MAX_BROADCAST_LINES = 1000
# A page is a near-duplicate if at least this percentage and number of its characters are in lines on other pages too.
NEAR_COPY_PERCENT, NEAR_COPY_CHARS = 80, 200


def remove_boilerplate(
    pages: DataFrame,
    host_column: str,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str | None = "lines_removed",
) -> DataFrame:
    """Return every row of ``pages``, removing the lines that appear on more than ``max_ratio`` of its host's pages.

    On a small site even a line on a single page exceeds the ratio, so a line must also appear on ``min_pages`` pages.
    Lines are split on LF, trimmed and compared by a 64-bit hash. Blank lines are always kept. The number of lines
    removed is added as ``count_column``, unless that is None.

    Exact duplicates within a host count as one page, so that they do not turn their own content into boilerplate.
    For the same reason, all near-duplicates within a host together count as one page, both in the host's total and in
    each line's page count. Duplicate rows are all kept, and have the same lines removed as any other page.

    A null or empty text counts as a page and is left unchanged. A null host is treated like any other host. A line
    counts once per page, and a page with all its lines removed has an empty text. Pages may have any length, empty
    input gives empty output, and other columns pass through.

    Only hashes are shuffled to find duplicates and to count lines. Texts are not shuffled if the repeated lines are
    few enough to broadcast. Otherwise the pages that may be affected are shuffled at most once.
    """
    key = row_key(id_column, host_column, text_column)
    trimmed = transform(
        _split_lines(text_column), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    line_hashes = transform(trimmed, lambda line: when(line != "", xxhash64(line)))
    distinct_lines = transform(
        array_distinct(trimmed),
        lambda line: struct(xxhash64(line), length(line).alias("chars")),
    )
    packed = pack_rows(
        pages,
        row_key=key,
        host=xxhash64(host_column),
        lines=line_hashes,
        held=distinct_lines,
    )
    hashed = checkpoint_to_parquet(packed.drop("row"))
    repeated_lines = _find_repeated_lines(hashed, max_ratio, min_pages)
    total_lines, max_per_host = (
        repeated_lines.groupBy("host")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if (total_lines or 0) <= BROADCAST_ROWS and (
        max_per_host or 0
    ) <= _MAX_BROADCAST_LINES:
        marked = _mark_lines_by_broadcast(packed, repeated_lines)
    else:
        marked = _mark_lines_by_join(
            packed.select("row", "row_key"), hashed, repeated_lines
        )

    text = col("row")[text_column]
    positions = col("cut")
    counts = (
        {count_column: coalesce(array_size(positions), lit(0))} if count_column else {}
    )
    return unpack_rows(
        marked,
        **{
            text_column: when(positions.isNull(), text).otherwise(
                _remove_lines(text, positions)
            )
        },
        **counts,
    )


def _find_repeated_lines(
    hashed: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    pages = hashed.select("host", "row_key.content_hash", "held").dropDuplicates(
        ["host", "content_hash"]
    )
    pages = checkpoint_to_parquet(
        pages.selectExpr(
            "*", "aggregate(held.chars, 0L, (sum, chars) -> sum + chars) AS page_chars"
        )
    )
    lines = pages.selectExpr(
        "host", "content_hash", "page_chars", "inline(held) AS (line, chars)"
    ).filter("chars > 0")
    shared_lines = checkpoint_to_parquet(
        lines.groupBy("host", "line").count().filter(col("count") >= min(2, min_pages))
    )
    near_duplicates = checkpoint_to_parquet(
        _find_near_duplicate_pages(lines, shared_lines.filter("count > 1"))
    )

    duplicate_lines = near_duplicates.select("host", explode("lines").alias("line"))
    line_counts = _discount_duplicates(
        shared_lines.filter(col("count") >= min_pages), duplicate_lines
    ).filter(col("count") >= min_pages)
    host_totals = _discount_duplicates(
        pages.groupBy("host").count(), near_duplicates.select("host")
    ).withColumnRenamed("count", "pages")
    line_stats = balanced_lookup(
        checkpoint_to_parquet(line_counts),
        checkpoint_to_parquet(host_totals),
        "host",
        "inner",
        salt_by=["line"],
    )
    return checkpoint_to_parquet(
        line_stats.filter(col("count") / col("pages") > max_ratio).select(
            "host", "line"
        )
    )


def _find_near_duplicate_pages(lines: DataFrame, shared_lines: DataFrame) -> DataFrame:
    """Return ``host`` and the shared ``lines`` of each page that consists mostly of lines shared with other pages."""
    site_line = xxhash64("host", "line").alias("site_line")
    hits = probe_index(
        lines.select("*", site_line),
        shared_lines.select(site_line),
        "site_line",
        salt_by=["content_hash"],
    )
    pages = hits.groupBy("host", "content_hash", "page_chars").agg(
        F.sum("chars").alias("chars"), collect_list("line").alias("lines")
    )
    return pages.filter(
        f"chars >= {NEAR_COPY_CHARS} AND 100 * chars >= {NEAR_COPY_PERCENT} * page_chars"
    )


def _discount_duplicates(counts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Adjust the page ``counts`` so that all ``duplicates`` with the same key count as one."""
    adjustments = duplicates.groupBy(*duplicates.columns).agg(
        (1 - count("*")).alias("count")
    )
    return (
        counts.union(adjustments)
        .groupBy(*duplicates.columns)
        .agg(F.sum("count").alias("count"))
    )


def _mark_lines_by_broadcast(packed: DataFrame, repeated_lines: DataFrame) -> DataFrame:
    """Add ``cut``, the positions of the lines to remove, by broadcasting each host's list of repeated lines."""

    def find_positions(lines: Column, matches: Column) -> Column:
        return F.filter(
            index_range(size(lines)),
            lambda position: array_contains(matches, lines[position]),
        )

    def find_lines_to_remove(lines: Column) -> Column:
        return let(
            array_intersect(lines, "listed"),
            lambda matches: when(size(matches) > 0, find_positions(lines, matches)),
        )

    lines_by_host = repeated_lines.groupBy("host").agg(
        collect_list("line").alias("listed")
    )
    return packed.join(broadcast(lines_by_host), "host", "left").withColumn(
        "cut", let(col("lines"), find_lines_to_remove)
    )


def _mark_lines_by_join(
    packed: DataFrame, hashed: DataFrame, repeated_lines: DataFrame
) -> DataFrame:
    """Add ``cut`` with a line-level join, which scales to any number of repeated lines."""
    site_line = struct("host", "line").alias("site_line")
    lines = hashed.select(
        "row_key", "host", posexplode("lines").alias("place", "line")
    ).filter("line IS NOT NULL")
    probes = lines.select("row_key", "place", site_line)
    hits = probe_index(
        probes, repeated_lines.select(site_line), "site_line", salt_by=["row_key"]
    )
    removals = checkpoint_to_parquet(
        hits.groupBy("row_key").agg(collect_set("place").alias("cut"))
    )
    return join_decisions(
        packed,
        removals,
        "row_key",
        size=removals.agg(F.sum(size("cut"))).first()[0] or 0,
    )


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _remove_lines(text: Column, positions: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(index_range(size(lines)), positions),
            lambda position: lines[position],
        )

    return array_join(let(_split_lines(text), filter_lines), "\n")
