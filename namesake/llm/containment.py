"""Word shingling and exact containment: the fraction of a passage's shingles that occur in a document."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    regexp_extract_all,
    size,
    transform,
    upper,
    when,
    xxhash64,
)

from namesake.llm.bloom import BlockedBloomFilter
from namesake.llm.decisions import join_decisions
from namesake.llm.rows import index_range, let
from namesake.operators.joins import balanced_lookup

# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the Han character blocks.
_UNSPACED_SCRIPT_CLASS = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
_ALPHANUMERIC_CLASS = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = (
    rf"[{_ALPHANUMERIC_CLASS}&&[^{_UNSPACED_SCRIPT_CLASS}]]+|[{_ALPHANUMERIC_CLASS}]"
)


def words(text: Column | str) -> Column:
    """Tokenize text into upper-cased alphanumeric words. Unlike lower-casing, this makes ß match SS.

    In scripts written without spaces, each character is a separate token.
    """
    text = coalesce(text, lit(""))
    # Most texts have no code points as high as these scripts, so they can use the much faster simple pattern.
    script_aware_tokens, simple_tokens = (
        regexp_extract_all(upper(text), lit(pattern), 0)
        for pattern in (_WORD_PATTERN, f"[{_ALPHANUMERIC_CLASS}]+")
    )
    return when(text.rlike(r"[฀-\x{3FFFF}]"), script_aware_tokens).otherwise(
        simple_tokens
    )


def shingles(tokens: Column, width: int) -> Column:
    """Return all shingles of ``width`` words as strings, in order and including duplicates."""
    return _map_sliding_windows(tokens, width, lambda *window: concat_ws(" ", *window))


def shingle_hashes(tokens: Column, width: int) -> Column:
    """Return a 64-bit hash for each of the :func:`shingles`."""
    return _map_sliding_windows(tokens, width, xxhash64)


def _map_sliding_windows(
    tokens: Column, width: int, combine: Callable[..., Column]
) -> Column:
    def map_windows(token_array: Column) -> Column:
        starts = index_range(size(token_array) - (width - 1))
        return transform(
            starts,
            lambda start: combine(
                *(token_array[start + offset] for offset in range(width))
            ),
        )

    return let(tokens, map_windows)


def select_by_width(
    width: Column, widths: Sequence[int], build_expr: Callable[[int], Column]
) -> Column:
    """Return ``build_expr(w)`` for the ``w`` in ``widths`` that equals the row's ``width``."""
    return coalesce(*(when(width == w, build_expr(w)) for w in widths or [1]))


def verify(
    documents: DataFrame,
    candidates: DataFrame,
    passages: DataFrame,
    widths: Sequence[int],
    threshold: float,
) -> DataFrame:
    """Return the ``candidates`` whose document contains at least a ``threshold`` fraction of the passage's shingles.

    ``documents`` has ``row_key``, ``id`` and ``text``. ``passages`` has ``passage`` and its distinct ``shingles``,
    whose width is one of ``widths``. ``candidates`` is a materialized table of ``row_key`` and ``passage``. The result
    adds ``id``, ``containment``, ``found`` (hashes of the matched shingles) and the passage's other columns. Shingles
    are compared as strings, not by hash.

    Each candidate document is shingled once, and only shingles that pass a Bloom filter of the passage shingles are
    shuffled for the join. A document that contains an entire benchmark therefore has a cost linear in its word count,
    distributed across all tasks.
    """
    total_shingles = passages.agg(F.sum(size("shingles"))).first()[0] or 0
    pairs = balanced_lookup(
        candidates,
        passages,
        "passage",
        "inner",
        salt_by=["row_key"],
        count=total_shingles,
    )
    passage_shingles = (
        pairs.withColumn("size", size("shingles"))
        .withColumn("shingle", explode("shingles"))
        .drop("shingles")
    )

    candidate_docs = join_decisions(
        documents, candidates.select("row_key"), "row_key", "left_semi"
    )
    shingle_array = let(
        words("text"),
        lambda tokens: concat(*(shingles(tokens, width) for width in widths or [1])),
    )
    bloom_filter = BlockedBloomFilter.of(
        passages.select(explode("shingles").alias("shingle")), "shingle"
    )
    doc_shingles = bloom_filter.possible_hits(
        candidate_docs.select("row_key", "id", explode(shingle_array).alias("shingle")),
        "shingle",
    )

    matched_shingles = passage_shingles.join(
        doc_shingles.dropDuplicates(["row_key", "shingle"]).hint("merge"),
        ["row_key", "shingle"],
    )
    scored_pairs = matched_shingles.groupBy(
        *matched_shingles.drop("shingle").columns
    ).agg(
        (count("*") / col("size")).alias("containment"),
        collect_list(xxhash64("shingle")).alias("found"),
    )
    return scored_pairs.filter(col("containment") >= threshold).drop("size")
