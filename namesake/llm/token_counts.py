"""Count the tokens of each document in flat token files.

A token file holds only fixed-width token ids, with a separator after each document and no index. Files are split
into blocks by offset, so a large file is read by several tasks. Each block is searched for separators with one
vectorised comparison. A prefix scan then gives each block the number of documents that ended before it and the
start offset of its first document, which may lie any number of blocks earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    raise_error,
    when,
)

from namesake.llm.rows import index_range
from namesake.runtime import (
    escape_glob_path,
    ship_to_executors,
    compute_task_count,
    checkpoint_to_parquet,
)
from namesake.sources.files import resolve_filesystem

_BLOCKS_PER_TASK = 16
# The prefix scan runs within spans of this many blocks, then across spans, so no task handles all blocks of a file.
_BLOCKS_PER_SPAN = 4096
_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "block": pa.int64(),
        "is_last": pa.bool_(),
        "stop": pa.int64(),
        "ends": pa.list_(pa.int64()),
    }
)


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` and ``length`` of the files under ``directory`` without reading their content."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(escape_glob_path(directory)).select("path", "length")


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return each document's ``path``, zero-based ``document`` index, ``start`` token, ``n_tokens`` and ``terminated``.

    ``files`` has the ``path`` and ``length`` in bytes of files whose token ids have the NumPy type ``dtype``.
    Separators are not counted, so two consecutive separators delimit an empty document. Tokens after the last
    separator form an unterminated document. Empty files have no documents, duplicate files are read once, and rows
    with nulls are ignored. A truncated file (ending mid-token or before its stated length) fails the job.
    A document may span any number of blocks. Empty input gives empty output, and other columns are ignored.
    """
    token_bytes = np.dtype(dtype).itemsize
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"The separator {separator} is no value of the type {dtype}.")
    truncation_error = raise_error(concat("path", lit(" ends inside a token id.")))
    token_count = when(
        col("length") % token_bytes == 0, expr(f"length div {token_bytes}")
    ).otherwise(truncation_error)
    file_sizes = (
        files.select("path", "length")
        .dropna()
        .distinct()
        .select("path", token_count.alias("tokens"))
    )
    block_indices = index_range(
        expr(f"CAST((tokens + {block_tokens - 1}) div {block_tokens} AS INT)")
    )
    blocks = checkpoint_to_parquet(
        file_sizes.withColumn("block", explode(block_indices))
    )

    num_tasks = compute_task_count(files.sparkSession, blocks.count(), _BLOCKS_PER_TASK)
    scan_blocks = partial(
        _find_separators, separator=separator, dtype=dtype, block_tokens=block_tokens
    )
    schema = "path string, block long, is_last boolean, stop long, ends array<long>"
    scanned = checkpoint_to_parquet(
        blocks.repartition(num_tasks, "path", "block").mapInArrow(scan_blocks, schema)
    )
    return _split_into_documents(scanned.join(_prefix_scan(scanned), ["path", "block"]))


def _prefix_scan(scanned: DataFrame) -> DataFrame:
    """Compute the number of separators ``before`` each block in its file, and the offset of the ``previous`` one."""

    def exclusive_scan(
        df: DataFrame, partition_columns: list[str], order_column: str, suffix: str
    ) -> DataFrame:
        preceding = (
            Window.partitionBy(*partition_columns)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_count = coalesce(F.sum("found").over(preceding), lit(0)).alias(
            f"before{suffix}"
        )
        return df.select(
            *partition_columns,
            order_column,
            prior_count,
            F.max("last").over(preceding).alias(f"previous{suffix}"),
        )

    block_stats = scanned.selectExpr(
        "path",
        "block",
        f"block div {_BLOCKS_PER_SPAN} AS span",
        "size(ends) AS found",
        "array_max(ends) AS last",
    )
    span_stats = block_stats.groupBy("path", "span").agg(
        F.sum("found").alias("found"), F.max("last").alias("last")
    )
    within_spans = exclusive_scan(block_stats, ["path", "span"], "block", "1")
    across_spans = exclusive_scan(span_stats, ["path"], "span", "2")
    return within_spans.join(across_spans, ["path", "span"]).selectExpr(
        "path",
        "block",
        "before1 + before2 AS before",
        "coalesce(previous1, previous2, -1) AS previous",
    )


def _split_into_documents(blocks: DataFrame) -> DataFrame:
    """Emit one document per separator, plus one for any trailing tokens at the end of a file."""
    has_tail = "is_last AND coalesce(array_max(ends), previous) < stop - 1"
    with_tail = blocks.withColumn(
        "ends", expr(f"IF({has_tail}, array_append(ends, stop), ends)")
    )
    bounds = "arrays_zip(slice(array_prepend(ends, previous), 1, size(ends)), ends)"
    return with_tail.selectExpr(
        "path", "before", "stop", f"posexplode({bounds}) AS (place, bounds)"
    ).selectExpr(
        "path",
        "before + place AS document",
        "bounds.`0` + 1 AS start",
        "bounds.ends - bounds.`0` - 1 AS n_tokens",
        "bounds.ends < stop AS terminated",
    )


@ship_to_executors
def _find_separators(
    batches: Iterator[pa.RecordBatch], separator: int, dtype: str, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    token_bytes = np.dtype(dtype).itemsize
    for batch in batches:
        for block in batch.to_pylist():
            start = block["block"] * block_tokens
            stop = min(start + block_tokens, block["tokens"])
            file_system, file_path = resolve_filesystem(block["path"])
            with file_system.open_input_file(file_path) as file:
                content = file.read_at(
                    (stop - start) * token_bytes, start * token_bytes
                )
            if len(content) < (stop - start) * token_bytes:
                raise OSError(f"{block['path']} is shorter than its stated length.")
            separator_offsets = start + np.flatnonzero(
                np.frombuffer(content, dtype) == separator
            )
            row = {
                **block,
                "is_last": stop == block["tokens"],
                "stop": stop,
                "ends": separator_offsets,
            }
            yield pa.RecordBatch.from_pylist([row], _SCAN_SCHEMA)
