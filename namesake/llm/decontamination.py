"""Detect benchmark items in documents using a size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so fixed-length signatures cannot
find it. As in LSH Ensemble (Zhu et al. 2016), the indexed sets are therefore partitioned by size, and each partition
is tuned for its largest member:

* An item's MinHash sketch is its k smallest shingle hashes (Broder 1997). A partition's k exceeds the number of
  shingles that may be missing from a match, so some of the k must be in the document. There are no false negatives.
  Shingles shared by many items, such as instructions, are selected last, since each would retrieve all those items.
* A document's sketch is all of its hashes up to the maximum hash in the partitions it is long enough to match. The
  sketch therefore grows with the document, as containment estimation requires.
* Candidate pairs whose sketches share enough hashes are verified against their full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    lit,
    log2,
    sort_array,
    when,
)

from namesake.llm.containment import (
    select_by_width,
    shingle_hashes,
    shingles,
    verify,
    words,
)
from namesake.llm.decisions import join_decisions, probe_index
from namesake.llm.rows import let, pack_rows, row_key, unpack_rows
from namesake.operators.joins import balanced_lookup
from namesake.runtime import checkpoint_to_parquet

# Number of hashes a match is guaranteed to share with an item's sketch, provided the item has enough hashes.
# A value of 1 would make every document with a single common phrase a candidate.
_MIN_GUARANTEED_HITS = 2
# A shingle is considered common if it occurs in more than this many items.
_COMMON_HASH_THRESHOLD = 8


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark item to a document.

    The document must contain at least a ``threshold`` fraction of the item's distinct ``shingle_words``-word shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def may_lack(self, size: Column) -> Column:
        """Return how many of an item's ``size`` shingles may be missing from a match. Rounding can only add one."""
        return floor(size * (1 - self.threshold) + 1e-6).cast("int")


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id, ``item_id`` and ``containment`` for each item found in a document.

    ``items`` has ``item_id`` and ``text``. Case and punctuation are ignored. An item shorter than a shingle must occur
    as a whole phrase. Null texts and texts without words never match. Null ids are preserved, and duplicate rows in
    either table are reported once. Texts are never truncated. If either table is empty, the result is empty. Other
    columns are ignored.
    """
    matches = _find_matches(documents, items, config, id_column, text_column)
    return matches.select(col("id").alias(id_column), "item_id", "containment")


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns and any duplicate clean rows.

    Items shorter than a shingle are only reported and never cause a drop, since such short phrases can match by chance.
    """
    eligible_items = items.filter(F.size(words("text")) >= config.shingle_words)
    contaminated_keys = checkpoint_to_parquet(
        _find_matches(documents, eligible_items, config, id_column, text_column)
        .select("row_key")
        .distinct()
    )
    packed_docs = pack_rows(documents, row_key=row_key(id_column, text_column))
    return unpack_rows(
        join_decisions(packed_docs, contaminated_keys, "row_key", "left_anti")
    )


def _find_matches(
    documents: DataFrame,
    items: DataFrame,
    config: OverlapConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    keyed_docs = pack_rows(
        documents,
        row_key=row_key(id_column, text_column),
        id=id_column,
        text=text_column,
    ).drop("row")
    index = checkpoint_to_parquet(_sketch_items(items, config))
    # Safe to collect: the size bound doubles with each partition, so there are at most a few dozen.
    partitions = (
        index.groupBy("width", "largest")
        .agg(
            F.max(array_max("sketch")).alias("last_hash"),
            F.min("required").alias("required"),
        )
        .collect()
    )
    postings = index.select("passage", "sure_hits", explode("sketch").alias("hash"))
    probes = keyed_docs.select(
        "row_key", explode(_sketch_document(col("text"), partitions)).alias("hash")
    )
    hits = probe_index(probes, postings, "hash", salt_by=["row_key"])
    hit_counts = hits.groupBy("row_key", "passage", "sure_hits").count()
    candidates = checkpoint_to_parquet(
        hit_counts.filter("count >= sure_hits").select("row_key", "passage")
    )
    widths = sorted({partition.width for partition in partitions})
    return verify(
        keyed_docs,
        candidates,
        index.select("passage", "item_id", "shingles"),
        widths,
        config.threshold,
    )


def _sketch_items(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compute each item's ``shingles``, ``sketch`` and partition key (``width`` and the size bound ``largest``)."""
    widths = range(1, config.shingle_words + 1)
    tokens = col("words")
    width = col("width")
    size = F.size("shingles")
    distinct_items = items.select("item_id", "text").distinct()
    tokenized = distinct_items.select(
        row_key("item_id", "text").alias("passage"),
        "item_id",
        words("text").alias("words"),
    )
    with_width = tokenized.withColumn(
        "width", least(F.size(tokens), lit(config.shingle_words))
    ).filter(width > 0)
    shingle_sets = checkpoint_to_parquet(
        with_width.select(
            "passage",
            "item_id",
            width,
            array_distinct(
                select_by_width(width, widths, lambda w: shingles(tokens, w))
            ).alias("shingles"),
            array_distinct(
                select_by_width(width, widths, lambda w: shingle_hashes(tokens, w))
            ).alias("hashes"),
        )
    )
    common_hashes = coalesce("common", array())
    ordered_hashes = concat(
        sort_array(array_except("hashes", common_hashes)), sort_array(common_hashes)
    )
    size_bound = F.pow(2, ceil(log2(size))).cast("long")
    sketch = F.slice(
        ordered_hashes, 1, config.may_lack(size_bound) + _MIN_GUARANTEED_HITS
    )
    return (
        shingle_sets.join(_find_common_hashes(shingle_sets), "passage", "left")
        .withColumns(
            {
                "largest": size_bound,
                "sketch": sketch,
                "required": size - config.may_lack(size),
                "sure_hits": F.size(sketch) - config.may_lack(size),
            }
        )
        .drop("hashes", "common")
    )


def _find_common_hashes(shingle_sets: DataFrame) -> DataFrame:
    postings = shingle_sets.select("passage", explode("hashes").alias("hash"))
    common_hashes = checkpoint_to_parquet(
        postings.groupBy("hash").count().filter(col("count") > _COMMON_HASH_THRESHOLD)
    )
    common_postings = balanced_lookup(
        postings, common_hashes, "hash", "left_semi", salt_by=["passage"]
    )
    return common_postings.groupBy("passage").agg(collect_list("hash").alias("common"))


def _sketch_document(text: Column, partitions: list[Row]) -> Column:
    def filter_by_cutoff(hashes: Column, width: int) -> Column:
        cutoffs = [
            when(F.size(hashes) >= partition.required, partition.last_hash)
            for partition in partitions
            if partition.width == width
        ]
        return let(
            array_max(array(*cutoffs)),
            lambda cutoff: F.filter(hashes, lambda value: value <= cutoff),
        )

    def build_sketch(tokens: Column, width: int) -> Column:
        return let(
            shingle_hashes(tokens, width),
            lambda hashes: array_distinct(filter_by_cutoff(hashes, width)),
        )

    widths = sorted({partition.width for partition in partitions})
    empty_array = array().cast("array<long>")
    return let(
        words(text),
        lambda tokens: concat(
            empty_array, *(build_sketch(tokens, width) for width in widths)
        ),
    )
