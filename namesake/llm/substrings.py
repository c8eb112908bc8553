"""Exact substring deduplication: remove passages repeated verbatim, keeping the first occurrence of each.

1. Rolling windows probe an index of fixed blocks (:mod:`~namesake.llm.anchors`).
2. The hits of a text that align with one page of an earlier text form a *seed*. The surrounding words are fetched
   from that page, and the hits are extended in both directions while the words match.
3. A hit is only extended against the first occurrence of its block, so the number of comparisons is linear in the
   number of copies, not quadratic. However, two later occurrences may match each other beyond the point where they
   diverge from the first. Windows around a hit that no extension covers are therefore compared by 128-bit digest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from namesake.llm.anchors import find_anchor_hits
from namesake.llm.decisions import join_decisions, probe_index
from namesake.llm.rows import pack_rows, unpack_rows
from namesake.llm.tasks import (
    arrow_batch_limit,
    iter_chunk_slices,
    map_rows,
    positions_within_groups,
    run_start_mask,
)
from namesake.llm.words import remove_word_spans
from namesake.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from namesake.operators.numbering import asc_nulls_last, add_sequential_ids
from namesake.runtime import (
    ship_to_executors,
    get_shuffle_partitions,
    checkpoint_to_parquet,
)

_PAGE_KEY = ["source", "page"]
# Word i of the text ``id`` aligns with word i + ``shift`` of the text ``source``.
_ALIGNMENT_KEY = ["id", "source", "shift"]


@dataclass(frozen=True)
class AnchorConfig:
    """Settings for repeat detection. Only ``min_words`` affects the result; the rest tune performance.

    Attributes:
        min_words: minimum length of a repeat, in words.
        chunk_bytes: bytes of text that a task processes at a time.
        bucket_bytes: bytes of input text per index bucket.
        crowd: number of times a block may occur in a chunk before it is salted.
        page_words: size in words of the source page fetched to extend a seed.
    """

    min_words: int = 20
    chunk_bytes: int = 1 << 21
    bucket_bytes: int = 1 << 23
    crowd: int = 16
    page_words: int = 256

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("All settings must be at least 1.")

    @property
    def block_words(self) -> int:
        """The largest block size for which every window of ``min_words`` words contains a complete block."""
        return (self.min_words + 1) // 2

    def around(self, first: Column, last: Column) -> list[Column]:
        """Return the ``start`` and ``end`` spanning all windows with a block starting in ``[first, last]``."""
        start = greatest(first - (self.min_words - self.block_words), lit(0))
        return [start.alias("start"), (last + self.min_words).alias("end")]


class _Corpus(NamedTuple):
    rows: DataFrame
    """The packed documents, with a binary ``text`` and a unique ``id`` that preserves the order of ``given_id``."""
    text_bytes: int
    is_renumbered: bool


def find_repeats(
    documents: DataFrame,
    config: AnchorConfig = AnchorConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id, ``start``, ``length``, ``source_id`` and ``source_start`` of each repeat.

    The source is an earlier occurrence, and positions are zero-based word offsets. A repeat ends where it diverges
    from its source, or where another source takes over, so repeats may overlap. Together they cover exactly the
    words that :func:`remove_repeats` removes.
    """
    corpus = _build_ordered_corpus(documents, id_column, text_column)
    repeats = _merge_overlaps(_find_repeat_spans(corpus, config), _ALIGNMENT_KEY)
    for name in ("id", "source") if corpus.is_renumbered else ():
        id_mapping = corpus.rows.select(col("id").alias(name), "given_id")
        repeats = (
            salted_lookup_join(repeats, id_mapping, name)
            .drop(name)
            .withColumnRenamed("given_id", name)
        )
    span_exprs = (
        "start",
        "end - start AS length",
        "source AS source_id",
        "start + shift AS source_start",
    )
    return repeats.select(col("id").alias(id_column), *map(expr, span_exprs))


def remove_repeats(
    documents: DataFrame,
    config: AnchorConfig = AnchorConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``min_words`` words that also starts earlier, and count the words in ``n_removed``.

    All rows are returned. Words are split on ASCII whitespace and compared without normalization. "Earlier" means in
    a row with a smaller id, or at a lower offset in the same text. Windows are evaluated against the original input,
    and each word is removed along with its trailing whitespace.

    Null ids sort last and ties are broken by text, so a duplicate row is treated like any other repeat. Null, empty
    and short texts are unchanged, and empty input gives empty output. Each text is searched in full, using memory
    proportional to its length. Other columns pass through, unless they are named ``n_removed``.
    """
    corpus = _build_ordered_corpus(documents, id_column, text_column)
    merged_spans = _merge_overlaps(_find_repeat_spans(corpus, config), ["id"])
    with_spans = _join_span_lists(corpus.rows.select("row", "id"), merged_spans, "left")
    text = col("row")[text_column]
    spans = col("listed")
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    deduped_text = _remove_word_spans(when(spans.isNotNull(), text), spans)
    return unpack_rows(
        with_spans,
        **{text_column: coalesce(deduped_text, text)},
        n_removed=coalesce(n_removed, lit(0)),
    )


def _build_ordered_corpus(
    documents: DataFrame, id_column: str, text_column: str
) -> _Corpus:
    """Pack the documents and assign ordered ids. Unique integer ids are reused; other ids require a global sort."""
    packed = pack_rows(
        documents,
        given_id=id_column,
        text=coalesce(col(text_column).cast("binary"), lit(b"")),
    )
    row_count, id_count, text_bytes = packed.agg(
        count("*"), count_distinct("given_id"), F.sum(octet_length("text"))
    ).first()
    if row_count == id_count and isinstance(
        packed.schema["given_id"].dataType, IntegralType
    ):
        return _Corpus(
            packed.withColumn("id", col("given_id").cast("long")),
            text_bytes or 0,
            False,
        )
    return _Corpus(
        add_sequential_ids(packed, asc_nulls_last("given_id", "text"), "id"),
        text_bytes or 0,
        True,
    )


def _find_repeat_spans(corpus: _Corpus, config: AnchorConfig) -> DataFrame:
    """Return the alignment key, ``start`` and ``end`` of all repeated spans, without merging overlaps."""
    texts = corpus.rows.select("id", "text")
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(corpus.text_bytes / config.bucket_bytes),
    )
    hits = find_anchor_hits(
        texts, config.block_words, num_buckets, config.chunk_bytes, config.crowd
    )
    aligned = hits.selectExpr(
        "*",
        "source_place - place AS shift",
        f"source_place DIV {config.page_words} AS page",
    )
    with arrow_batch_limit(texts.sparkSession, config.chunk_bytes):
        seeds = checkpoint_to_parquet(
            aligned.groupBy(*_ALIGNMENT_KEY, "page").agg(
                *config.around(F.min("place"), F.max("place"))
            )
        )
        extended = checkpoint_to_parquet(_extend_seeds(seeds, texts, config))
    confirmed = extended.filter("digest IS NULL").drop("digest")
    return confirmed.unionByName(_verify_windows(extended.filter("digest IS NOT NULL")))


def _extend_seeds(
    seeds: DataFrame, texts: DataFrame, config: AnchorConfig
) -> DataFrame:
    """Extend seeds into repeats. Unresolved windows around the seeds are also returned, with a ``digest``."""
    page_start = col("page") * config.page_words
    page_spans = seeds.select(
        col("source").alias("id"),
        "page",
        *config.around(page_start, page_start + config.page_words - 1),
    )
    pages = map_rows(
        _join_span_lists(texts, page_spans, "inner"),
        _split_into_pages,
        "source long, page long, top long, words binary",
    )
    seeds_with_pages = lookup_join(
        seeds,
        pages,
        _PAGE_KEY,
        "inner",
        find_hot_keys(seeds, _PAGE_KEY),
        ["id", "start"],
        "merge",
    )
    # Every word in a page, including the first, is preceded by a space.
    prefix_sql = "binary(substring_index(string(words), ' ', int(greatest({} + shift - top, 0)) + 1))".format
    excerpt_sql = f"substring({prefix_sql('end')}, length({prefix_sql('start')}) + 2)"
    source_excerpt_sql = f"IF(source = id AND shift = 0, X'', {excerpt_sql}) AS facing"
    seed_lists = seeds_with_pages.groupBy("id").agg(
        expr(
            f"collect_list(struct(source, shift, start, end, {source_excerpt_sql})) AS seeds"
        )
    )
    seeded_texts = join_decisions(
        texts, checkpoint_to_parquet(seeds.select("id").distinct()), "id", "left_semi"
    )
    return seeded_texts.join(seed_lists.hint("merge"), "id").mapInArrow(
        partial(
            _extend_seed_batches,
            min_words=config.min_words,
            chunk_bytes=config.chunk_bytes,
        ),
        "id long, start long, end long, source long, shift long, digest binary",
    )


def _verify_windows(candidates: DataFrame) -> DataFrame:
    """Return the candidate windows that duplicate an earlier one. The first occurrence is always a candidate too."""
    windows = candidates.select("digest", "id", "start", "end")
    digest_counts = windows.groupBy("digest").agg(
        F.min(struct("id", "start")).alias("first"), count("*").alias("count")
    )
    first_occurrences = checkpoint_to_parquet(
        digest_counts.filter("count > 1").drop("count")
    )
    duplicates = probe_index(
        windows, first_occurrences, "digest", salt_by=["id", "start"]
    ).filter("struct(id, start) != first")
    return duplicates.selectExpr(
        "id", "first.id AS source", "first.start - start AS shift", "start", "end"
    )


def _merge_overlaps(spans: DataFrame, partition_columns: list[str]) -> DataFrame:
    window = Window.partitionBy(*partition_columns).orderBy("start", "end")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("after_gap", col("start") > max_prior_end)
    islands = flagged.withColumn("gaps", count_if("after_gap").over(window))
    return (
        islands.groupBy(*partition_columns, "gaps")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("gaps")
    )


def _join_span_lists(rows: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each row to its distinct ``spans`` as the array ``listed``. A text never has more spans than words."""
    span_struct = struct(*spans.drop("id").columns)
    span_lists = checkpoint_to_parquet(
        spans.groupBy("id").agg(collect_set(span_struct).alias("listed"))
    )
    return join_decisions(
        rows,
        span_lists,
        "id",
        how,
        size=span_lists.agg(F.sum(F.size("listed"))).first()[0] or 0,
    )


@ship_to_executors
def _split_into_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    for source, text, pages in rows:
        words = text.split()
        for page in pages:
            yield source, page["page"], page["start"], b" " + b" ".join(
                words[page["start"] : page["end"]]
            )


def _extend_seed_batches(
    batches: Iterator[pa.RecordBatch], min_words: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Extend seeds chunk by chunk over the concatenated texts. ``doc_offsets`` indexes each text's first word."""
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"], chunk_bytes)
    ):
        texts = pa.array(
            (b" ".join(text.as_py().split()) for text in chunk["text"]), pa.binary()
        )
        words, seeds = pc.split_pattern(texts, " "), chunk["seeds"].flatten()
        doc_offsets = words.offsets.to_numpy()
        doc_indices = np.repeat(np.arange(len(chunk)), chunk["seeds"].value_lengths())
        starts = doc_offsets[doc_indices] + seeds.field("start").to_numpy()
        ends = np.minimum(
            doc_offsets[doc_indices] + seeds.field("end").to_numpy(),
            doc_offsets[doc_indices + 1],
        )

        # Skip words that would align before the start of the source text.
        clipped_starts = np.maximum(
            starts, doc_offsets[doc_indices] - seeds.field("shift").to_numpy()
        )
        seed_indices, match_starts, lengths = _find_matching_spans(
            words.values, clipped_starts, ends, seeds.field("facing"), min_words
        )
        alignments = {
            name: seeds.field(name).take(seed_indices) for name in ("source", "shift")
        }
        yield _build_span_batch(
            chunk["id"], doc_offsets, match_starts, lengths, **alignments
        )

        near_hits = _coverage_mask(starts, ends - min_words + 1, doc_offsets[-1])
        unresolved = np.flatnonzero(
            near_hits
            & ~_coverage_mask(
                match_starts, match_starts + lengths - min_words + 1, doc_offsets[-1]
            )
        )
        content = b" ".join(texts.to_pylist())
        byte_offsets = np.append(
            0, np.cumsum(pc.binary_length(words.values).to_numpy() + 1)
        )
        windows = zip(
            byte_offsets[unresolved].tolist(),
            byte_offsets[unresolved + min_words].tolist(),
        )
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(content[start : end - 1])
                for start, end in windows
            ],
            pa.binary(),
        )
        yield _build_span_batch(
            chunk["id"], doc_offsets, unresolved, min_words, digest=digests
        )


def _find_matching_spans(
    words: pa.Array,
    starts: np.ndarray,
    ends: np.ndarray,
    source_excerpts: pa.Array,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the seed index, start and length of each run of at least ``min_words`` words matching its source."""
    source_words = pc.split_pattern(source_excerpts, " ")
    sizes = np.minimum(ends - starts, source_words.value_lengths().to_numpy())
    seed_indices = np.repeat(np.arange(len(sizes)), sizes)
    offsets = positions_within_groups(sizes)
    positions = starts[seed_indices] + offsets
    is_match = pc.equal(
        words.take(positions),
        source_words.values.take(
            source_words.offsets.to_numpy()[seed_indices] + offsets
        ),
    )
    is_match = is_match.to_numpy(zero_copy_only=False)
    run_starts = np.flatnonzero(run_start_mask(is_match) | (offsets == 0))
    lengths = np.diff(run_starts, append=len(is_match))
    is_repeat = is_match[run_starts] & (lengths >= min_words)
    return (
        seed_indices[run_starts[is_repeat]],
        positions[run_starts[is_repeat]],
        lengths[is_repeat],
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    max_ends = np.zeros(size, np.int64)
    np.maximum.at(max_ends, starts, ends)
    return np.maximum.accumulate(max_ends) > np.arange(size)


def _build_span_batch(
    ids: pa.Array,
    doc_offsets: np.ndarray,
    span_starts: np.ndarray,
    lengths: np.ndarray | int,
    **columns: pa.Array,
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(doc_offsets, span_starts, side="right") - 1
    starts = span_starts - doc_offsets[doc_indices]
    types = {"source": pa.int64(), "shift": pa.int64(), "digest": pa.binary()}
    null_columns = {
        name: pa.nulls(len(span_starts), dtype) for name, dtype in types.items()
    }
    return pa.record_batch(
        {"id": ids.take(doc_indices), "start": starts, "end": starts + lengths}
        | null_columns
        | columns
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        bounds_per_doc = (
            [(span["start"], span["end"]) for span in span_list.as_py() or ()]
            for span_list in span_lists
        )
        deduped_texts = (
            remove_word_spans(doc.as_py(), bounds) if bounds else None
            for doc, bounds in zip(texts, bounds_per_doc)
        )
        return pa.array(deduped_texts, pa.binary())

    return remove_spans_udf(text.cast("binary"), spans).cast("string")
