"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonhole blocking (Manku, Jain and Das Sarma 2007).

Two fingerprints within Hamming distance d differ in at most d blocks, however their bits are split into blocks.
Each distinct fingerprint is therefore assigned to one bucket per choice of d blocks to ignore, and is compared only
within its buckets. Oversized buckets are split by the same principle, using the bits that vary among their members.
No pair within the distance is missed, and no task has to hold an entire large cluster of near duplicates.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from namesake.graph.components import connected_components, find_component_roots
from namesake.llm.decisions import join_decisions
from namesake.llm.rows import pack_rows, row_key, unpack_rows
from namesake.operators.joins import balanced_lookup, salted_lookup_join
from namesake.runtime import ship_to_executors, checkpoint_to_parquet

_BITS, _SEED = 64, 42
_BUCKET_KEY = ["mask", "bits"]
_SHINGLES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and search settings. ``blocks`` and ``bucket_rows`` affect only performance, not the result.

    Six blocks give 20 buckets per fingerprint with keys of about 32 bits, so unrelated texts rarely collide.
    """

    shingle_words: int = 3
    max_distance: int = 3
    blocks: int = 6
    bucket_rows: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.blocks <= _BITS:
            raise ValueError(
                "There must be more blocks than bits that may differ, and at most 64."
            )
        if self.bucket_rows < 2**self.max_distance:
            raise ValueError(
                "A bucket of 2 ** max_distance fingerprints cannot always be split."
            )

    @property
    def masks(self) -> list[int]:
        """One signed 64-bit mask for each combination of blocks that must match."""
        block_masks = [
            sum(1 << bit for bit in range(first_bit, _BITS, self.blocks))
            for first_bit in range(self.blocks)
        ]
        masks = map(
            sum, itertools.combinations(block_masks, self.blocks - self.max_distance)
        )
        return [mask - (mask >> (_BITS - 1) << _BITS) for mask in masks]


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64 hash of more than
    half of the shingles, counting duplicates. A text shorter than ``shingle_words`` forms a single shingle. Null text
    and text with no words hash to zero.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ),
            pa.int64(),
        )

    return fingerprint_udf(
        (col(text) if isinstance(text, str) else text).cast("binary")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are preserved. Null ids
    sort last, so ``component_id`` is null only if every id in the group is null. Texts are never truncated, empty
    input yields empty output, and other columns are ignored.
    """
    groups = _assign_groups(documents, config, id_column, text_column)
    return groups.select(
        col("id").alias(id_column), "fingerprint", col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text. Among rows with the same
    id and text, an arbitrary one is kept.
    """
    groups = _assign_groups(documents, config, id_column, text_column)
    key_counts = groups.groupBy(
        "row_key", (col("row_key") == col("first.row_key")).alias("stays")
    ).count()
    duplicate_keys = checkpoint_to_parquet(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )
    packed_df = pack_rows(documents, row_key=row_key(id_column, text_column))
    deduplicated = join_decisions(packed_df, duplicate_keys, "row_key", "left_anti")
    retained_keys = duplicate_keys.filter("stays")
    if not retained_keys.isEmpty():
        deduplicated = deduplicated.union(
            join_decisions(
                packed_df, retained_keys, "row_key", "left_semi"
            ).dropDuplicates(["row_key"])
        )
    return unpack_rows(deduplicated)


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``id1``, ``id2``) that connect the distinct ``fingerprint`` values into near-duplicate groups.

    A sort-merge self-join checks Hamming distances within each bucket and keeps only a spanning forest of the matching
    pairs. This yields the same connected components as all pairs would, with an edge count linear in cluster size.
    """
    entries = _explode_to_buckets(
        fingerprints, array(*(lit(mask).cast("long") for mask in config.masks))
    )
    # A total order makes the spanning forest deterministic when a task is retried after executor loss.
    by_bucket = (
        _split_oversized_buckets(entries, config)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY, "fingerprint")
    )
    return by_bucket.mapInArrow(
        partial(_self_join_buckets, max_distance=config.max_distance),
        "id1 long, id2 long",
    )


def _assign_groups(
    documents: DataFrame, config: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``id``, ``row_key`` and ``fingerprint``, with its group's representative row in ``first``."""
    fingerprinted = checkpoint_to_parquet(
        documents.select(
            col(id_column).alias("id"),
            row_key(id_column, text_column).alias("row_key"),
            fingerprint(text_column, config.shingle_words).alias("fingerprint"),
        )
    )
    first_row = F.min(struct(isnull("id").alias("unnamed"), "id", "row_key")).alias(
        "first"
    )
    distinct_fingerprints = checkpoint_to_parquet(
        fingerprinted.groupBy("fingerprint").agg(first_row)
    )
    components = connected_components(
        checkpoint_to_parquet(
            find_near_duplicate_edges(distinct_fingerprints, config).distinct()
        )
    )
    clustered = checkpoint_to_parquet(
        distinct_fingerprints.join(
            components.withColumnRenamed("id", "fingerprint"), "fingerprint"
        )
    )
    representatives = clustered.groupBy("component").agg(F.min("first").alias("first"))
    singletons = distinct_fingerprints.join(clustered, "fingerprint", "left_anti")
    labels = (
        salted_lookup_join(clustered.drop("first"), representatives, "component")
        .drop("component")
        .unionByName(singletons)
    )
    return salted_lookup_join(fingerprinted, labels, "fingerprint")


def _explode_to_buckets(df: DataFrame, masks: Column | str) -> DataFrame:
    """Emit one row per fingerprint and mask. The bucket key is the ``mask`` and the masked fingerprint ``bits``."""
    return df.select("fingerprint", explode(masks).alias("mask")).withColumn(
        "bits", expr("fingerprint & mask")
    )


def _split_oversized_buckets(entries: DataFrame, config: SimHashConfig) -> DataFrame:
    """Split oversized buckets until none remain. Each pass adds bits to the bucket key, so few passes are needed."""
    num_blocks = config.max_distance + 1
    varying_bits_sql = (
        f"filter(sequence(0, {_BITS - 1}), bit -> getbit(varying, bit) = 1)"
    )
    block_sql = (
        f"filter({varying_bits_sql}, (bit, place) -> place % {num_blocks} = part)"
    )
    mask_sql = (
        f"aggregate({block_sql}, ~varying, (fixed, bit) -> fixed | shiftleft(1L, bit))"
    )
    split_masks_sql = (
        f"transform(sequence(0, {num_blocks - 1}), part -> {mask_sql}) AS finer"
    )
    finalized_dfs = []
    while True:
        bucket_stats = entries.groupBy(*_BUCKET_KEY).agg(
            count("*").alias("members"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized = checkpoint_to_parquet(
            bucket_stats.filter(f"members > {config.bucket_rows}").selectExpr(
                *_BUCKET_KEY, split_masks_sql
            )
        )
        num_oversized = oversized.count()
        if num_oversized == 0:
            return reduce(DataFrame.union, finalized_dfs, entries)
        joined = balanced_lookup(
            entries,
            oversized,
            _BUCKET_KEY,
            salt_by=["fingerprint"],
            count=num_oversized * num_blocks,
        )
        finalized_dfs.append(joined.filter("finer IS NULL").drop("finer"))
        entries = checkpoint_to_parquet(_explode_to_buckets(joined, "finer").distinct())


@ship_to_executors
def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, start, None) for start in range(width))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED))
    votes = np.zeros(_BITS, np.int64)
    while len(
        chunk := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), ">u8")
    ):
        votes += 2 * np.unpackbits(chunk.view(np.uint8)).reshape(-1, _BITS).sum(
            axis=0, dtype=np.int32
        ) - len(chunk)
    return int.from_bytes(np.packbits(votes > 0), "big", signed=True)


def _self_join_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join sorted entries by bucket. A batch's last bucket is carried over, as it may continue in the next."""
    carryover = np.empty((0, 3), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in (*_BUCKET_KEY, "fingerprint")]
        entries = np.concatenate([carryover, np.column_stack(columns)])
        buckets = np.cumsum(
            np.r_[True, (entries[1:, :2] != entries[:-1, :2]).any(axis=1)]
        )
        ids, roots = find_component_roots(
            _find_similar_pairs(buckets, entries[:, 2], max_distance)
        )
        yield pa.record_batch({"id1": roots[ids != roots], "id2": ids[ids != roots]})
        carryover = entries[buckets == buckets[-1]]


def _find_similar_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return same-bucket fingerprint pairs within ``max_distance`` bits, comparing entries at increasing offsets."""
    pairs = []
    num_following = (
        np.searchsorted(buckets, buckets, side="right") - np.arange(len(buckets)) - 1
    )
    indices = np.arange(len(buckets))
    for offset in range(1, num_following.max() + 2):
        indices = indices[num_following[indices] >= offset]
        left = fingerprints[indices]
        right = fingerprints[indices + offset]
        is_similar = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        pairs.append(np.column_stack([left[is_similar], right[is_similar]]))
    return np.concatenate(pairs)
