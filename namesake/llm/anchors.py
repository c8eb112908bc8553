"""Fixed-block anchors (Bentley and McIlroy 1999) for finding candidate positions of repeated passages.

Every text is split into non-overlapping blocks of b words, called anchors. A passage of 2b - 1 words contains a whole
anchor, so sliding a window of b words over any copy of the passage hits that anchor.

Anchors and probes are hash-partitioned into buckets, and one task indexes and probes each bucket. The bucket count
grows with the corpus, so a short fingerprint is enough within each. There may be false positives, but no false
negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from namesake.llm.packets import PACKET_SCHEMA, Probes, decode_packets, encode_packets
from namesake.llm.tasks import (
    iter_chunk_slices,
    positions_within_groups,
    run_start_mask,
)
from namesake.runtime import ship_to_executors

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The lowest bit of a fingerprint is not part of the hash. It flags the block as a hot key.
_HOT_KEY_FLAG = 1
_FINGERPRINT_MASK = 0xFFFFFFFE
_LOW_BITS_MASK = (1 << 21) - 1


def find_anchor_hits(
    texts: DataFrame, block_words: int, buckets: int, chunk_bytes: int, crowd: int
) -> DataFrame:
    """Return ``id`` and ``place`` of each window that hits an anchor, with the first as ``source``/``source_place``.

    ``texts`` has a unique ``id`` and a binary ``text``. The first window that hits an anchor is not itself returned.

    A block that occurs more than ``crowd`` times in one chunk is a hot key and is salted. Its windows in that chunk
    refer to the chunk's first occurrence, and only that one probes the unsalted bucket. The first window of a hot block
    is returned as its own source, because not all later windows refer to it.
    """

    def probe_bucket(packets: pa.Table) -> pa.Table:
        return _probe_bucket(decode_packets(packets), block_words)

    emit_packets = partial(
        _emit_probe_packets,
        block_words=block_words,
        buckets=buckets,
        chunk_bytes=chunk_bytes,
        crowd=crowd,
    )
    # Sort for determinism: a task retried after executor loss must salt the same blocks as its first attempt.
    packets = (
        texts.select("id", "text")
        .sortWithinPartitions("id")
        .mapInArrow(emit_packets, PACKET_SCHEMA)
    )
    by_bucket = packets.repartitionById(buckets, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        probe_bucket, "id long, place long, source long, source_place long"
    )


@ship_to_executors
def _emit_probe_packets(
    batches: Iterator[pa.RecordBatch],
    block_words: int,
    buckets: int,
    chunk_bytes: int,
    crowd: int,
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"], chunk_bytes)
    ):
        word_hashes = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, text.as_py().split()), np.uint64)
            for text in chunk["text"]
        ]
        word_counts = np.fromiter(map(len, word_hashes), np.int64)
        ids = np.repeat(chunk["id"].to_numpy(), word_counts)
        positions = positions_within_groups(word_counts)
        window_starts = np.flatnonzero(
            positions + block_words <= np.repeat(word_counts, word_counts)
        )
        if not len(window_starts):
            continue
        salt = np.uint64(xxhash.xxh3_64_intdigest(ids[:1].tobytes()))
        window_indices, hashes, is_hot = _salt_hot_hashes(
            _compute_block_hashes(np.concatenate(word_hashes), block_words)[
                window_starts
            ],
            crowd,
            salt,
        )
        fingerprints = hashes.astype(np.uint32) & _FINGERPRINT_MASK | is_hot
        probes = Probes(
            fingerprints,
            ids[window_starts[window_indices]],
            positions[window_starts[window_indices]],
        )
        yield encode_packets((hashes >> 32) * buckets >> 32, probes)


def _compute_block_hashes(word_hashes: np.ndarray, block_words: int) -> np.ndarray:
    hashes = np.zeros(len(word_hashes) - block_words + 1, np.uint64)
    for offset in range(block_words):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def _salt_hot_hashes(
    hashes: np.ndarray, crowd: int, salt: np.uint64
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Salt the hot hashes and return each probe's window index, hash and hot-key flag."""
    sorted_hashes = np.sort(hashes)
    is_hot = _isin_sorted(
        hashes, sorted_hashes[crowd:][sorted_hashes[crowd:] == sorted_hashes[:-crowd]]
    )
    first_indices = np.flatnonzero(is_hot)[
        np.unique(hashes[is_hot], return_index=True)[1]
    ]
    window_indices = np.append(np.arange(len(hashes)), first_indices)
    return (
        window_indices,
        np.append(np.where(is_hot, hashes ^ salt, hashes), hashes[first_indices]),
        is_hot[window_indices],
    )


def _probe_bucket(probes: Probes, block_words: int) -> pa.Table:
    block_hashes = probes.fingerprints >> 1
    is_hot = (probes.fingerprints & _HOT_KEY_FLAG).astype(bool)
    # Always index hot blocks, since one of their salted windows may be an anchor.
    index = np.sort(block_hashes[(probes.places % block_words == 0) | is_hot])
    hits = np.flatnonzero(_isin_sorted(block_hashes, index))
    hits = hits[np.lexsort((probes.places[hits], probes.ids[hits], block_hashes[hits]))]
    is_first = run_start_mask(block_hashes[hits])
    group_ids = np.cumsum(is_first) - 1
    output_mask = ~is_first | (np.bincount(group_ids, is_hot[hits]) > 0)[group_ids]
    hits, first_hits = hits[output_mask], hits[is_first][group_ids[output_mask]]
    return pa.table(
        {
            "id": probes.ids[hits],
            "place": probes.places[hits],
            "source": probes.ids[first_hits],
            "source_place": probes.places[first_hits],
        }
    )


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Test ``values`` for membership in ``sorted_keys``. A bitmap of the low bits avoids most binary searches."""
    distinct = sorted_keys[run_start_mask(sorted_keys)]
    bitmap = np.zeros(_LOW_BITS_MASK + 1, bool)
    bitmap[distinct & _LOW_BITS_MASK] = True
    found = bitmap[values & _LOW_BITS_MASK]
    candidates = np.flatnonzero(found)
    found[candidates] = (
        distinct[np.searchsorted(distinct, values[candidates], side="right") - 1]
        == values[candidates]
    )
    return found
