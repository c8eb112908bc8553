"""Compact encoding for shuffling one probe per corpus word: about six bytes each, versus over twenty as a row.

A packet is a single row holding all probes from one chunk of texts for one bucket. Ids and positions (``places``)
are delta-encoded and stored as varints.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from namesake.llm.tasks import positions_within_groups, run_start_mask
from namesake.runtime import ship_to_executors

PACKET_SCHEMA = "bucket int, fingerprints binary, ids binary, places binary"

# Each varint byte holds seven payload bits. The high bit marks the first byte of a value.
_DIGIT_BITS, _FIRST = 7, 0x80
_VARINT_LIMITS = np.array(
    [1 << bits for bits in range(_DIGIT_BITS, 64, _DIGIT_BITS)], np.uint64
)


class Probes(NamedTuple):
    fingerprints: np.ndarray
    """Unsigned 32-bit integers."""
    ids: np.ndarray
    places: np.ndarray


@ship_to_executors
def encode_packets(buckets: np.ndarray, probes: Probes) -> pa.RecordBatch:
    """Encode probes as one packet per bucket. The output is smallest when probes are sorted by id and position."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    buckets, (fingerprints, ids, positions) = buckets[order], (
        column[order] for column in probes
    )
    is_packet_start = run_start_mask(buckets)
    borders = np.append(np.flatnonzero(is_packet_start), len(is_packet_start))
    return pa.record_batch(
        {
            "bucket": buckets[is_packet_start].astype(np.int32),
            "fingerprints": _to_binary_array(fingerprints.astype("<u4"), 4 * borders),
            "ids": _varint_encode(_delta_encode(ids, is_packet_start), borders),
            "places": _varint_encode(
                _delta_encode(positions, is_packet_start | run_start_mask(ids)), borders
            ),
        }
    )


def decode_packets(packets: pa.Table) -> Probes:
    fingerprints, ids, positions = (
        packets[name].to_pylist() for name in Probes._fields
    )
    is_packet_start = (
        positions_within_groups(np.fromiter(map(len, fingerprints), np.int64) // 4) == 0
    )
    ids = _delta_decode(_varint_decode(b"".join(ids)), is_packet_start)
    positions = _delta_decode(
        _varint_decode(b"".join(positions)), is_packet_start | run_start_mask(ids)
    )
    return Probes(np.frombuffer(b"".join(fingerprints), "<u4"), ids, positions)


def _delta_encode(values: np.ndarray, restart_mask: np.ndarray) -> np.ndarray:
    return np.where(restart_mask, values, np.diff(values, prepend=0))


def _delta_decode(deltas: np.ndarray, restart_mask: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumsum(deltas)
    return (
        prefix_sums
        - (prefix_sums[restart_mask] - deltas[restart_mask])[
            np.cumsum(restart_mask) - 1
        ]
    )


def _varint_encode(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    unsigned = values.view(np.uint64)
    byte_lengths = 1 + np.searchsorted(_VARINT_LIMITS, unsigned, side="right")
    offsets = np.append(0, np.cumsum(byte_lengths))
    encoded = (
        np.repeat(unsigned, byte_lengths)
        >> (_DIGIT_BITS * positions_within_groups(byte_lengths)).view(np.uint64)
    ).astype(np.uint8)
    encoded &= _FIRST - 1
    encoded[offsets[:-1]] |= _FIRST
    return _to_binary_array(encoded, offsets[borders])


def _varint_decode(data: bytes) -> np.ndarray:
    encoded = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero(encoded >= _FIRST)
    shifts = _DIGIT_BITS * positions_within_groups(np.diff(starts, append=len(encoded)))
    return np.add.reduceat((encoded & (_FIRST - 1)).astype(np.int64) << shifts, starts)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
