"""Detect and collapse periodic runs of words, such as those produced by generation loops and spam.

A run of period q contains a long sequence of words that each equal the word q positions later. It is therefore enough
to probe a grid of positions spaced by that sequence's length, and compute the longest common extension in both
directions (:mod:`~namesake.llm.extensions`). The grid sizes over all periods form a harmonic sum, giving O(n log n)
positions for n words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import from_arrow_type

from namesake.llm.extensions import LongestCommonExtensionIndex
from namesake.llm.rows import pack_rows, unpack_rows
from namesake.llm.tasks import (
    iter_chunk_slices,
    positions_within_groups,
    run_start_mask,
)
from namesake.llm.words import remove_word_spans
from namesake.runtime import ship_to_executors

_CHUNK_BYTES = 1 << 20
_GRID_AT_ONCE = 1 << 18
_RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_RESULT_TYPE = pa.struct({"runs": pa.list_(_RUN_TYPE), "collapsed": pa.binary()})


@dataclass(frozen=True)
class PeriodicityConfig:
    """Thresholds for a run: it must span at least ``min_words`` words and at least ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run holds its period at least twice.")

    def least_length(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)


def collapse_runs(
    documents: DataFrame,
    periodicity: PeriodicityConfig = PeriodicityConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add a ``runs`` column and remove from each text the words that follow the first period of any run.

    Words are split on ASCII whitespace and compared exactly. Each run is maximal and is reported with its smallest
    ``period``, zero-based ``start`` and ``length``. Runs may overlap or nest, and are sorted by start and then period.
    Removing a word also removes its trailing whitespace.

    Rows are processed independently without a shuffle, so null ids and duplicate rows are supported. Null and empty
    texts have no runs and are unchanged, and empty input gives empty output. Texts of any length are searched in full
    for all periods, in near-linear memory. Other columns pass through, except that an existing ``runs`` is replaced.
    """

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def collapse_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[chunk_slice].fill_null(b"").to_pylist()
            for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [
                pa.array(_collapse_texts(chunk, periodicity), _RESULT_TYPE)
                for chunk in chunks
            ]
        )

    packed_df = pack_rows(
        documents, outcome=collapse_udf(col(text_column).cast("binary"))
    )
    text = coalesce(col("outcome.collapsed").cast("string"), col("row")[text_column])
    return unpack_rows(packed_df, **{text_column: text}, runs="outcome.runs")


@ship_to_executors
def _collapse_texts(
    texts: list[bytes], periodicity: PeriodicityConfig
) -> Iterator[tuple[list[tuple], bytes | None]]:
    """Yield each text's runs and its collapsed form, or None if it has no runs. All texts share one index."""
    symbols, word_counts = _symbols(texts)
    offsets = np.cumsum(word_counts + 1) - (word_counts + 1)
    runs = _find_runs(symbols, offsets, word_counts, periodicity)
    for text, offset, text_runs in zip(
        texts, offsets, np.split(runs, np.searchsorted(runs[:, 0], offsets[1:]))
    ):
        relative_runs = list(map(tuple, (text_runs - (offset, 0, 0)).tolist()))
        repeated_spans = [
            (start + period, start + length) for start, length, period in relative_runs
        ]
        yield relative_runs, (
            remove_word_spans(text, repeated_spans) if relative_runs else None
        )


def _symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary-encoded words, with a unique separator after each text, and each text's word count."""
    words = pa.array((text.split() for text in texts), pa.list_(pa.binary()))
    encoded = words.values.dictionary_encode()
    end_offsets = words.offsets.to_numpy()[1:]
    separators = len(encoded.dictionary) + np.arange(len(texts))
    return np.insert(encoded.indices.to_numpy(), end_offsets, separators), np.diff(
        end_offsets, prepend=0
    )


def _find_runs(
    symbols: np.ndarray,
    offsets: np.ndarray,
    word_counts: np.ndarray,
    periodicity: PeriodicityConfig,
) -> np.ndarray:
    forward_lce = LongestCommonExtensionIndex(symbols)
    backward_lce = LongestCommonExtensionIndex(symbols[::-1])
    run_batches = [np.empty((0, 3), np.int64)]
    for positions, periods in _generate_candidate_positions(
        offsets, word_counts, periodicity
    ):
        match_indices = np.flatnonzero(
            symbols[positions] == symbols[positions + periods]
        )
        positions = positions[match_indices]
        periods = periods[match_indices]
        left_extensions = backward_lce.lengths(
            len(symbols) - positions, len(symbols) - positions - periods
        )
        lengths = (
            left_extensions
            + periods
            + forward_lce.lengths(positions, positions + periods)
        )
        candidate_runs = np.column_stack(
            [positions - left_extensions, lengths, periods]
        )
        run_batches.append(
            _deduplicate_runs(
                candidate_runs[lengths >= periodicity.least_length(periods)]
            )
        )
    return _deduplicate_runs(np.concatenate(run_batches))


def _generate_candidate_positions(
    offsets: np.ndarray, word_counts: np.ndarray, periodicity: PeriodicityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the grid positions to probe and their periods, one batch of periods at a time."""
    max_periods = word_counts // periodicity.min_repeats
    periods = 1 + positions_within_groups(max_periods)
    origins = np.repeat(offsets, max_periods)
    strides = periodicity.least_length(periods) - periods
    counts = (np.repeat(word_counts, max_periods) - periods) // strides
    for start, end in itertools.pairwise(
        [*np.flatnonzero(run_start_mask(np.cumsum(counts) // _GRID_AT_ONCE)), None]
    ):
        origin, stride, period = (
            np.repeat(values[start:end], counts[start:end])
            for values in (origins, strides, periods)
        )
        yield origin + stride * (
            positions_within_groups(counts[start:end]) + 1
        ) - 1, period


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Sort and deduplicate runs, keeping the smallest period for each start and length.

    The same run can be found from several positions and at multiples of its period.
    """
    sorted_runs = runs[np.lexsort(runs.T[::-1])]
    return sorted_runs[
        run_start_mask(sorted_runs[:, 0]) | run_start_mask(sorted_runs[:, 1])
    ]
