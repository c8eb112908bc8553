"""Physical layout of a warehouse write, designed so that selective key lookups can skip most files.

Rows are range-partitioned by key hash. The partition count scales with the size of each write, so small appends
remain single files. A write may also store a blocked Bloom filter, in which each key sets a few bits of one word.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_or, expr, lit, shiftrightunsigned, xxhash64

from namesake.operators.joins import is_small_key_set
from namesake.runtime import resolve_hadoop_path, escape_glob_path

# Opening a file costs as much as reading this many rows, so n rows get about sqrt(n / ROWS_PER_FILE_OPEN) partitions.
ROWS_PER_FILE_OPEN = 256
# These values cap the Bloom filter's false positive rate at about 0.1%.
_KEYS_PER_WORD, _BITS_PER_KEY = 2, 6
_KEYS_PER_PASS = 1000

_MANIFEST = "_manifest.json"
_FILTER = "_filter/words"
_PARTITION = "hash_range"


@dataclass(frozen=True)
class Manifest:
    """Metadata that readers need about a write. It is stored in the write's directory before the data files."""

    range_bits: int = 0
    """Number of leading key hash bits that determine a row's partition."""
    filter_bits: int | None = None
    """Number of leading key hash bits that select the Bloom filter word, or ``None`` if there is no filter."""
    replaces: Sequence[str] = ()
    """Files from earlier writes that this write supersedes."""
    rows: int = 0
    withdrawals: int = 0
    """Number of ``rows`` that retract another row. Both counts are tracked only for partitioned tables."""

    @classmethod
    def for_rows(cls, count: int, filtered: bool, withdrawals: int = 0) -> Manifest:
        filter_bits = (count // _KEYS_PER_WORD).bit_length() if filtered else None
        return cls(
            (count // ROWS_PER_FILE_OPEN).bit_length() // 2,
            filter_bits,
            rows=count,
            withdrawals=withdrawals,
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        file_system, path = resolve_hadoop_path(spark, f"{folder}/{_MANIFEST}")
        if not file_system.exists(path):
            return cls()
        stream = file_system.open(path)
        try:
            return cls(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, spark: SparkSession, folder: str) -> None:
        file_system, path = resolve_hadoop_path(spark, f"{folder}/{_MANIFEST}")
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(asdict(self)).encode())
        finally:
            stream.close()

    def writer(self, df: DataFrame, key: str | None) -> DataFrameWriter:
        """Return a writer for this layout. Adaptive execution splits a hot key's partition across tasks and files."""
        if not self.range_bits:
            return df.write
        partitioned_df = df.withColumn(
            _PARTITION, _hash_prefix(key, self.range_bits)
        ).hint("rebalance", _PARTITION)
        return partitioned_df.sortWithinPartitions(_PARTITION, key).write.partitionBy(
            _PARTITION
        )

    def write_filter(self, df: DataFrame, key: str, folder: str) -> None:
        bloom_df = df.groupBy(_hash_prefix(key, self.filter_bits).alias("word")).agg(
            bit_or(_bloom_mask(key)).alias("bits")
        )
        bloom_df.write.parquet(f"{folder}/{_FILTER}")


def find_candidate_partitions(
    keys_df: DataFrame, count: int, manifests: Mapping[str, Manifest]
) -> list[str]:
    """Return the partition paths in the given write directories that may contain any of the keys.

    ``keys_df`` must be materialized and hold ``count`` keys in a single column. A Bloom filter is skipped when there
    are so many keys that false positives alone would match most partitions.
    """
    spark = keys_df.sparkSession
    keys_df = keys_df.toDF("key")
    candidate_paths, candidate_dfs = [], []
    for folder, manifest in manifests.items():
        partition = _hash_prefix("key", manifest.range_bits).alias("partition")
        if manifest.filter_bits is not None and (
            is_small_key_set(count) or count < _KEYS_PER_PASS << manifest.range_bits
        ):
            bloom_df = spark.read.schema("word long, bits long").parquet(
                escape_glob_path(f"{folder}/{_FILTER}")
            )
            word_index = _hash_prefix("key", manifest.filter_bits).alias("word")
            probe_df = keys_df.select(
                word_index, _bloom_mask("key").alias("mask"), partition
            )
            joined_df = bloom_df.join(
                probe_df.hint("broadcast" if is_small_key_set(count) else "merge"),
                "word",
            )
            candidate_dfs.append(
                joined_df.filter("bits & mask = mask").select(lit(folder), "partition")
            )
        elif manifest.filter_bits is None and manifest.range_bits:
            candidate_dfs.append(keys_df.select(lit(folder), partition))
        else:
            candidate_paths.append(folder)
    for folder, partition_id in (
        reduce(DataFrame.union, candidate_dfs).distinct().collect()
        if candidate_dfs
        else ()
    ):
        partition = (
            f"{folder}/{_PARTITION}={partition_id}"
            if manifests[folder].range_bits
            else folder
        )
        file_system, path = resolve_hadoop_path(spark, partition)
        if file_system.exists(path):
            candidate_paths.append(partition)
    return candidate_paths


def _hash_prefix(key: str, num_bits: int) -> Column:
    return shiftrightunsigned(shiftrightunsigned(xxhash64(key), 1), 63 - num_bits)


def _bloom_mask(key: str) -> Column:
    bit_positions = (
        f"int((xxhash64(1, {key}) >> {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
