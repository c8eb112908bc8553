"""Compression-based language identification (Benedetto, Caglioti and Loreto 2002).

Each language is modelled by a text sample, which zstandard uses as a raw-content dictionary. A text is compressed
with every dictionary and assigned the language that gives the smallest compressed size.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnull,
    length,
    lit,
    min_by,
    pmod,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from namesake.llm.rows import pack_rows, unpack_rows
from namesake.llm.tasks import map_rows
from namesake.operators.joins import balanced_lookup
from namesake.runtime import ship_to_executors, checkpoint_to_parquet

UNDETERMINED = "und"
# Minimum number of texts per dictionary (if the label has that many), and characters per interleaved piece.
_LEAST_TEXTS, _PIECE_CHARS = 32, 256
# Expected candidate rows per sample slot. With distinct texts, about one slot in nine million stays empty.
_ROWS_PER_SLOT = 16
# Compress texts in independent chunks. Otherwise back-references within a long text would outweigh the dictionary.
_CHUNK_BYTES = 2048
_COMPRESSION_LEVEL = 5
# Number of dictionaries collected, broadcast and evaluated per pass.
DICTIONARIES_PER_BATCH = 256
_COMPRESSED_SIZES_TYPE = pa.list_(pa.struct({"size": pa.int64(), "lang": pa.string()}))


def train_dictionaries(
    labelled_df: DataFrame,
    sample_documents: int = 512,
    dictionary_bytes: int = 1 << 16,
    text_column: str = "text",
    label_column: str = "lang",
) -> DataFrame:
    """Build one dictionary per ``label``, with up to ``dictionary_bytes`` of ``content`` sampled from its texts.

    Texts are hashed into ``sample_documents`` slots, and the text with the smallest hash in each slot contributes an
    excerpt. The sample is therefore independent of partitioning, and duplicate texts count once. Rows with a null
    label or no letters are ignored; a label with no remaining rows gets no dictionary.

    Only a label's lowest hashes can be selected, so the rest are filtered out during the scan and the shuffle does
    not grow with the corpus. Labels left with an empty slot are resampled with a larger sampling fraction.
    """
    texts_df = labelled_df.select(
        col(label_column).cast("string").alias("label"), col(text_column).alias("text")
    )
    label_counts = texts_df.where("label IS NOT NULL").groupBy("label").count()
    fractions_df = checkpoint_to_parquet(
        label_counts.selectExpr(
            "label",
            f"{_ROWS_PER_SLOT * sample_documents} / count AS share",
            f"int(ceil({dictionary_bytes} / least(count, {min(sample_documents, _LEAST_TEXTS)}))) AS excerpt_chars",
        )
    )
    completed_dfs = []
    while not completed_dfs or not fractions_df.isEmpty():
        sampled_df = checkpoint_to_parquet(
            fractions_df.join(
                _sample_excerpts(texts_df, fractions_df, sample_documents),
                "label",
                "left",
            )
        )
        is_complete = expr(f"share >= 1 OR array_size(excerpts) <=> {sample_documents}")
        completed_dfs.append(
            sampled_df.where(is_complete).select("label", "excerpts").dropna()
        )
        fractions_df = (
            sampled_df.where(~is_complete)
            .withColumn("share", col("share") * _ROWS_PER_SLOT)
            .drop("excerpts")
        )

    def build_dictionaries(samples: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (label, _interleave(excerpts)[:dictionary_bytes])
            for label, excerpts in samples
        )

    return checkpoint_to_parquet(
        map_rows(
            reduce(DataFrame.union, completed_dfs),
            build_dictionaries,
            "label string, content binary",
        )
    )


def identify_languages(
    documents: DataFrame,
    dictionaries: DataFrame,
    min_margin: float = 0.02,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each row, based only on its full text.

    The score is a margin from 0 to 1: the fraction of bytes the best dictionary saves over the second best, or over
    dictionary-free compression if there is only one. Rows scoring below ``min_margin`` keep their prediction but are
    rejected. Ties score 0 and resolve to the label that sorts first. Texts that are null or contain no letters are
    labelled ``und`` and rejected. If there are no dictionaries, all other texts are also ``und`` but not rejected.

    Rows are classified independently, so null ids, duplicate rows and texts of any length are supported. Empty input
    gives empty output, and other columns pass through. The number of dictionaries is unlimited, but each additional
    batch of them costs another pass over the documents.
    """
    classified_df = _classify_documents(
        documents, dictionaries, min_margin, text_column
    )
    return unpack_rows(
        classified_df, lang_pred="lang_pred", score="score", rejected="rejected"
    )


def drop_unidentified(
    documents: DataFrame,
    dictionaries: DataFrame,
    min_margin: float = 0.02,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` rejects and return the rest unchanged."""
    return unpack_rows(
        _classify_documents(documents, dictionaries, min_margin, text_column).where(
            "NOT rejected"
        )
    )


def _sample_excerpts(
    texts_df: DataFrame, fractions_df: DataFrame, num_slots: int
) -> DataFrame:
    """Return an excerpt of the lowest-hash text in each slot, per label, within that label's sampling fraction."""
    text = col("text")
    text_hash = xxhash64("text")
    excerpt_chars = col("excerpt_chars")
    start = 1 + pmod(F.hash(text), greatest(length(text) - excerpt_chars + 1, lit(1)))
    joined_df = balanced_lookup(
        texts_df, fractions_df, "label", "inner", salt_by=["text"]
    )
    sampled_df = joined_df.where(
        (text_hash / 2.0**64 + 0.5 <= col("share")) & text.rlike(r"\p{L}")
    )
    excerpts_df = sampled_df.groupBy(
        "label", pmod(text_hash, lit(num_slots)).alias("slot")
    ).agg(min_by(substr(text, start, excerpt_chars), text_hash).alias("excerpt"))
    return excerpts_df.groupBy("label").agg(
        expr("sort_array(collect_list(struct(slot, excerpt))).excerpt AS excerpts")
    )


def _interleave(excerpts: Iterable[str]) -> bytes:
    """Interleave pieces of the excerpts round-robin, so that any prefix covers as many excerpts as possible."""
    pieces = (
        [
            text[offset : offset + _PIECE_CHARS]
            for offset in range(0, len(text), _PIECE_CHARS)
        ]
        for text in excerpts
    )
    return (
        "".join(
            itertools.chain.from_iterable(itertools.zip_longest(*pieces, fillvalue=""))
        )
        .lower()
        .encode()
    )


def _classify_documents(
    documents: DataFrame, dictionaries: DataFrame, min_margin: float, text_column: str
) -> DataFrame:
    """Return packed documents with predictions. ``best`` tracks the two smallest sizes across dictionary batches."""
    num_dictionaries = dictionaries.count()
    sc = documents.sparkSession.sparkContext
    packed_df = pack_rows(
        documents, best=array().cast(from_arrow_type(_COMPRESSED_SIZES_TYPE))
    )
    while True:
        batch = dictionaries.orderBy("label").limit(DICTIONARIES_PER_BATCH).collect()
        broadcast_batch = sc.broadcast(
            [(label, bytes(content)) for label, content in batch]
        )
        packed_df = packed_df.withColumn(
            "best",
            _two_smallest_compressed_sizes(
                col("row")[text_column],
                broadcast_batch,
                against_none=num_dictionaries == 1,
            ),
        )
        dictionaries = dictionaries.where(
            col("label") > lit(batch[-1].label if batch else None)
        )
        if len(batch) < DICTIONARIES_PER_BATCH or dictionaries.isEmpty():
            break
        packed_df = checkpoint_to_parquet(packed_df)
        broadcast_batch.destroy()
    best = get("best", 0)
    second_best = get("best", 1)
    score = greatest(1 - best["size"] / second_best["size"], lit(0.0))
    return packed_df.withColumns(
        {
            "lang_pred": coalesce(best["lang"], lit(UNDETERMINED)),
            "score": score,
            "rejected": isnull("best") | best.isNotNull() & (score < min_margin),
        }
    )


def _two_smallest_compressed_sizes(
    text: Column, dictionaries: Broadcast, against_none: bool
) -> Column:
    """Return ``best`` updated with this batch of dictionaries, or null if the text has no letters.

    Set ``against_none`` to compare a single dictionary against a dictionary-free baseline.
    """

    @arrow_udf(from_arrow_type(_COMPRESSED_SIZES_TYPE))
    def update_best_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        compressors = [
            (language, _build_compressor(content))
            for language, content in dictionaries.value
        ]
        baseline = _build_compressor(b"") if against_none else None
        for texts, best in batches:
            previous = (
                [(entry["size"], entry["lang"]) for entry in sizes or ()]
                for sizes in best.to_pylist()
            )
            updated = (
                _update_best_sizes(text.as_py() or b"", compressors, baseline, row_best)
                for text, row_best in zip(texts, previous)
            )
            yield pa.array(updated, _COMPRESSED_SIZES_TYPE)

    # Mark the UDF nondeterministic so the optimiser does not inline it into every expression that uses its result.
    return update_best_udf.asNondeterministic()(text.cast("binary"), "best")


@ship_to_executors
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that allows three-byte matches and minimises frame header overhead."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=1 << 16,
        min_match=3,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _update_best_sizes(
    text: bytes,
    compressors: Sequence[tuple[str, zstandard.ZstdCompressor]],
    baseline: zstandard.ZstdCompressor | None,
    previous_best: list[tuple[int, str]],
) -> list[tuple[int, str]] | None:
    decoded = text.decode(errors="replace")
    if not any(map(str.isalpha, decoded)):
        return None
    lowercased = decoded.lower().encode()
    chunks = [
        lowercased[offset : offset + _CHUNK_BYTES]
        for offset in range(0, len(lowercased), _CHUNK_BYTES)
    ]

    def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(map(len, map(compressor.compress, chunks)))

    best = heapq.nsmallest(
        2,
        [
            *previous_best,
            *(
                (compressed_size(compressor), language)
                for language, compressor in compressors
            ),
        ],
    )
    return (
        best if baseline is None else [*best, (compressed_size(baseline), UNDETERMINED)]
    )
