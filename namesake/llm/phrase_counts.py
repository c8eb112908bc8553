"""Count all frequent phrases in a corpus with a single external sort (Berberich and Bedathur 2013).

Each word emits one record: the longest phrase that starts with it. After sorting, records that share a prefix are
adjacent, so a single scan counts phrases of every length and drops the infrequent ones before anything is
materialized. Skew is tolerated: a word that starts a third of all records simply spans more range partitions.
"""

from __future__ import annotations

import bisect
import itertools
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from namesake.llm.tasks import iter_chunk_slices, run_start_mask
from namesake.runtime import ship_to_executors, get_shuffle_partitions

# A phrase never spans any of these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(PHRASE_DELIMITERS),
)
_CHUNK_BYTES = 1 << 22
_RECORDS_PER_BLOCK = 1024
# Range boundaries come from a bounded sample of excerpts. They affect only partition balance, not the result.
_SAMPLES_PER_RANGE, _MOST_SAMPLES = 64, 1_000_000
_EXCERPT_BYTES = 96


def count_phrases(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    ``texts`` must have non-null ``lang`` and ``text`` columns. The result has ``lang``, ``words`` and ``count``. The
    count of the empty phrase is the total word count of its language.
    """
    texts, num_ranges = texts.select(
        "lang", col("text").cast("binary")
    ), get_shuffle_partitions(texts.sparkSession)
    borders = texts.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(texts, num_ranges)
    )
    sorted_runs = texts.mapInArrow(
        partial(_emit_sorted_runs, max_words=max_words, borders=borders),
        "range int, lang string, records array<binary>, counts array<long>",
    )
    records = sorted_runs.repartitionById(num_ranges, "range").selectExpr(
        "*", "posexplode(records) AS (place, record)"
    )
    sorted_records = records.selectExpr(
        "lang", "record", "counts[place] AS count"
    ).sortWithinPartitions("lang", "record")
    partial_counts = sorted_records.mapInArrow(
        partial(_count_prefixes, max_words=max_words, min_count=min_count),
        "lang string, record binary, length long, count long",
    )
    words = expr("slice(split(string(record), ' '), 1, int(length)) AS words")
    return (
        partial_counts.groupBy("lang", words)
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )


def _sample_range_boundaries(
    texts: DataFrame, num_ranges: int
) -> list[tuple[str, bytes]]:
    """Estimate range boundaries from text excerpts. Spark's own sampling would compute every record twice."""
    text_length = F.length("text").cast("long")
    sample_size = min(num_ranges * _SAMPLES_PER_RANGE, _MOST_SAMPLES)
    stride = lit(
        1 + (texts.agg(F.sum(text_length)).first()[0] or 0) // sample_size
    ).cast("long")
    with_offset = texts.withColumn(
        "first", 1 + pmod(xxhash64(monotonically_increasing_id()), stride)
    )
    starts = when(col("first") <= text_length, sequence("first", text_length, stride))
    excerpts = transform(
        starts, lambda start: substr("text", start.cast("int"), lit(_EXCERPT_BYTES))
    )
    sample = with_offset.select("lang", explode(excerpts)).collect()
    keys = sorted(
        (lang, b" ".join(bytes(excerpt).translate(_NORMALIZATION_TABLE).split()[1:]))
        for lang, excerpt in sample
    )
    return sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
    )


@ship_to_executors
def _emit_sorted_runs(
    batches: Iterator[pa.RecordBatch], max_words: int, borders: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order = pc.sort_indices(batch["lang"])
        lang_starts = np.flatnonzero(_change_mask(batch["lang"].take(order)))
        for start, end in itertools.pairwise([*lang_starts, len(batch)]):
            lang = batch["lang"][order[start].as_py()].as_py()
            texts = batch["text"].take(order[start:end])
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
                yield _aggregate_into_blocks(
                    lang,
                    _extract_phrase_records(
                        b"\n".join(texts[chunk].to_pylist()), max_words
                    ),
                    borders.value,
                )


def _aggregate_into_blocks(
    lang: str, records: pa.Array, borders: list[tuple[str, bytes]]
) -> pa.RecordBatch:
    """Sort ``records``, count duplicates, and split them into blocks that each fall within one range partition."""
    lang_start, lang_end = (
        bisect.bisect(borders, (name,)) for name in (lang, f"{lang}\0")
    )
    lang_borders = pa.array(
        [key for _, key in borders[lang_start:lang_end]], pa.binary()
    )
    order = pc.sort_indices(pa.concat_arrays([records, lang_borders])).to_numpy()
    is_record = order < len(records)
    records = records.take(order[is_record])
    distinct_indices = np.flatnonzero(_change_mask(records))
    range_ids = (lang_start + np.cumsum(~is_record))[is_record][distinct_indices]
    block_starts = np.flatnonzero(
        run_start_mask(range_ids)
        | (np.arange(len(range_ids)) % _RECORDS_PER_BLOCK == 0)
    )
    offsets = np.append(block_starts, len(range_ids)).astype(np.int32)
    return pa.record_batch(
        {
            "range": range_ids[block_starts].astype(np.int32),
            "lang": pa.repeat(lang, len(block_starts)),
            "records": pa.ListArray.from_arrays(
                offsets, records.take(distinct_indices)
            ),
            "counts": pa.ListArray.from_arrays(
                offsets, np.diff(distinct_indices, append=len(records))
            ),
        }
    )


def _extract_phrase_records(text: bytes, max_words: int) -> pa.Array:
    """Return the longest phrase of up to ``max_words`` words that starts at each word.

    Every word gets a trailing space. Otherwise a control character could sort between a word and its phrases.
    """
    segments = pc.split_pattern(
        pa.array(text.translate(_NORMALIZATION_TABLE).split(b"\n"), pa.binary()), " "
    )
    is_word = pc.greater(pc.binary_length(segments.values), 0)
    words = pc.binary_join_element_wise(segments.values.filter(is_word), b"", b" ")
    segment_ids = pc.list_parent_indices(segments).filter(is_word).to_numpy()
    positions = np.arange(len(words))
    remaining = np.searchsorted(segment_ids, segment_ids, side="right") - positions
    next_words = (
        words.take(pa.array(positions + step, mask=remaining <= step))
        for step in range(1, max_words)
    )
    return pc.binary_join_element_wise(words, *next_words, b"", null_handling="replace")


def _count_prefixes(
    batches: Iterator[pa.RecordBatch], max_words: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Count the frequent prefixes of sorted records, plus those at batch boundaries, whose counts may be partial."""
    for batch in filter(len, batches):
        words = pc.split_pattern(batch["record"], " ")
        offsets = words.offsets.to_numpy()
        counts = batch["count"].to_numpy()
        lengths = np.diff(offsets) - 1
        is_new_prefix = _change_mask(batch["lang"])
        for length in range(max_words + 1):
            if length:
                is_new_prefix |= _change_mask(
                    words.values.take(offsets[:-1] + np.minimum(length - 1, lengths))
                )
            starts = np.flatnonzero(is_new_prefix)
            totals = np.add.reduceat(counts, starts)
            keep_mask = totals >= min_count
            keep_mask[[0, -1]] = True
            keep_mask &= lengths[starts] >= length
            prefixes = batch.select(["lang", "record"]).take(starts[keep_mask])
            prefixes = prefixes.append_column(
                "length", pa.repeat(length, len(prefixes))
            )
            yield prefixes.append_column("count", pa.array(totals[keep_mask]))


def _change_mask(values: pa.Array) -> np.ndarray:
    changes = np.ones(len(values), bool)
    changes[1:] = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return changes
