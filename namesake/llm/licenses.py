"""Detect licence notices using MinHash LSH over sliding windows, verified by exact shingle containment.

A notice is a tiny fraction of its document but a large fraction of the window that contains it. Documents are split
into overlapping windows of shingles, and templates into windows at every offset. A template becomes a candidate for
a document when any two of their windows collide in an LSH band. The band count and rows per band are not hand-tuned:
they are derived from the minimum similarity of a match and the target collision probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from namesake.llm.bloom import BlockedBloomFilter
from namesake.llm.containment import shingle_hashes, shingles, verify, words
from namesake.llm.decisions import probe_index
from namesake.llm.license_templates import TEMPLATES, Template
from namesake.llm.rows import index_range, let, pack_rows, row_key
from namesake.runtime import single_row_df, checkpoint_to_parquet


class LshBands(NamedTuple):
    rows: int
    count: int

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.count


@dataclass(frozen=True)
class ScanConfig:
    """Matching thresholds and LSH settings for the licence scan.

    A template matches a document that contains at least a ``threshold`` fraction of its distinct shingles. If they
    fall within a span no longer than the template, it is retrieved with at least ``probability``. ``window`` and
    ``stride`` are measured in shingles, which default to three words, the length of the shortest common notice.
    Bands use as many rows as ``max_hashes`` allows, to minimise false positive candidates.
    """

    shingle_words: int = 3
    threshold: float = 0.85
    probability: float = 0.999
    window: int = 8
    stride: int = 6
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.stride < self.window
            and 0 < self.threshold <= 1
            and 0 < self.probability < 1
        ):
            raise ValueError(
                "Windows must overlap, and threshold and probability must lie between 0 and 1."
            )

    def least_similarity(self, num_shingles: int, num_distinct: int) -> float:
        """Return a lower bound on the best Jaccard similarity between a match's windows and its template's."""
        covering_windows = 1 + math.ceil(
            max(0, num_shingles - (self.window - self.stride + 1)) / self.stride
        )
        min_overlap = math.ceil(
            math.ceil(self.threshold * num_distinct - 1e-9) / covering_windows
        )
        return min_overlap / (
            self.window + min(num_shingles, self.window) - min_overlap
        )

    def bands(self, num_shingles: int, num_distinct: int) -> LshBands:
        """Return the LSH bands needed to retrieve a template with the given total and distinct shingle counts."""
        similarity = self.least_similarity(num_shingles, num_distinct)

        def required_bands(rows: int) -> LshBands:
            return LshBands(
                rows,
                math.ceil(
                    math.log1p(-self.probability) / math.log1p(-(similarity**rows))
                ),
            )

        rows = 1
        while math.prod(required_bands(rows + 1)) <= self.max_hashes:
            rows += 1
        return required_bands(rows)


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    config: ScanConfig = ScanConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id, ``license`` and best template ``containment`` for each licence found in a document.

    Related licences share most of their text, and one notice may contain another. Where matches overlap, only the
    most specific is reported (see :func:`_is_superseded`). Tied matches are all reported.

    Case, punctuation and line breaks are ignored. Null texts and texts shorter than a shingle match nothing, and a
    template that short raises ``ValueError``. Null ids are preserved, and duplicate rows are reported once. Texts of
    any length are searched in full, empty input gives empty output, and other columns are ignored.
    """
    keyed_df = pack_rows(
        documents,
        row_key=row_key(id_column, text_column),
        id=id_column,
        text=text_column,
    ).drop("row")
    templates_df = checkpoint_to_parquet(
        _shingle_templates(documents.sparkSession, templates, config)
    )
    shingle_counts = (
        templates_df.orderBy("passage")
        .select(F.size("hashes"), F.size("shingles"))
        .collect()
    )
    if short_templates := [
        template.text
        for template, (length, _) in zip(templates, shingle_counts)
        if length == 0
    ]:
        raise ValueError(
            f"Templates need at least {config.shingle_words} words: {short_templates}"
        )
    template_bands = [config.bands(*counts) for counts in shingle_counts]
    all_bands = [
        LshBands(*max_bands) for max_bands in dict(sorted(template_bands)).items()
    ]

    windows_df = templates_df.select(
        "passage",
        explode(_sliding_windows(col("hashes"), config.window, 1)).alias("window"),
    )
    template_band_rows = lit([bands.rows for bands in template_bands]).cast(
        "array<int>"
    )[col("passage")]
    band_keys_df = _compute_band_keys(windows_df, all_bands, config).filter(
        col("rows") == template_band_rows
    )
    index_df = checkpoint_to_parquet(
        band_keys_df.select("band_key", "passage").distinct()
    )

    hashes = shingle_hashes(words("text"), config.shingle_words)
    windows_df = keyed_df.select(
        "row_key",
        explode(_sliding_windows(hashes, config.window, config.stride)).alias("window"),
    )
    probes_df = _compute_band_keys(
        _filter_candidate_windows(windows_df, templates_df), all_bands, config
    )
    collisions_df = probe_index(probes_df, index_df, "band_key", salt_by=["row_key"])
    candidates_df = checkpoint_to_parquet(
        collisions_df.select("row_key", "passage").distinct()
    )

    matches_df = verify(
        keyed_df,
        candidates_df,
        templates_df.drop("hashes"),
        [config.shingle_words],
        config.threshold,
    )
    # The collected list is bounded: a document has at most one match per template.
    grouped_df = matches_df.groupBy("row_key", "id").agg(
        expr("collect_list(struct(license, containment, found)) AS hits")
    )
    most_specific = F.filter(
        "hits",
        lambda hit: ~exists(
            "hits", lambda other: _is_superseded(hit, other, config.threshold)
        ),
    )
    best_df = (
        grouped_df.select("row_key", "id", inline(most_specific))
        .groupBy("row_key", "id", "license")
        .max("containment")
    )
    return best_df.drop("row_key").toDF(id_column, "license", "containment")


def _is_superseded(hit: Column, other: Column, threshold: float) -> Column:
    """Check whether ``other`` is a match for a different licence that supersedes ``hit``.

    It does if its shingles are a strict superset of those of ``hit``, or if it covers a ``threshold`` fraction of
    them with higher containment and is not a strict subset.
    """
    overlap = F.size(array_intersect(hit["found"], other["found"]))
    size = F.size(hit["found"])
    other_size = F.size(other["found"])
    is_strict_subset = (overlap == size) & (overlap < other_size)
    is_strict_superset = (overlap == other_size) & (overlap < size)
    is_weaker_match = (overlap / size >= threshold) & (
        hit["containment"] < other["containment"]
    )
    return (hit["license"] != other["license"]) & (
        is_strict_subset | is_weaker_match & ~is_strict_superset
    )


def _shingle_templates(
    spark: SparkSession, templates: Sequence[Template], config: ScanConfig
) -> DataFrame:
    template_array = array(
        *(struct(lit(license), lit(text)) for license, text in templates)
    )
    typed_array = template_array.cast("array<struct<license: string, text: string>>")
    tokens = words("template.text")
    return (
        single_row_df(spark)
        .select(posexplode(typed_array).alias("passage", "template"))
        .select(
            "passage",
            "template.license",
            array_distinct(shingles(tokens, config.shingle_words)).alias("shingles"),
            shingle_hashes(tokens, config.shingle_words).alias("hashes"),
        )
    )


def _sliding_windows(hashes: Column, length: int, stride: int) -> Column:
    """Return slices of ``length`` at every ``stride``, stopping at the first slice that reaches the end."""

    def slice_windows(values: Column) -> Column:
        start_limit = greatest(
            F.size(values) - length + stride, least(F.size(values), lit(1))
        )
        return transform(
            index_range(start_limit, stride),
            lambda start: F.slice(values, start + 1, length),
        )

    return let(hashes, slice_windows)


def _filter_candidate_windows(
    windows_df: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Return each window once for each of its shingles that passes a Bloom filter of the template shingles.

    Two MinHash values are equal only if they come from the same shingle, so the dropped windows cannot collide with
    a template in any band. Skipping their signatures leaves the candidate set unchanged.
    """
    bloom_filter = BlockedBloomFilter.of(
        templates_df.select(explode("hashes").alias("member")), "member"
    )
    return bloom_filter.possible_hits(
        windows_df.withColumn("member", explode("window")), "member"
    ).drop("member")


def _compute_band_keys(
    windows_df: DataFrame, all_bands: Sequence[LshBands], config: ScanConfig
) -> DataFrame:
    """Return one row per ``window`` and band, with the ``band_key`` and the band's number of ``rows``.

    Bands are exploded into rows and shingles expanded into columns, so the MinHash computation compiles to one short
    codegen loop. Array functions would be interpreted and many times slower. Short windows are padded with their
    first shingle.
    """
    shingle_columns = [f"shingle{position}" for position in range(config.window)]
    wide_df = windows_df.withColumns(
        {
            name: coalesce(get("window", position), get("window", 0), lit(0))
            for position, name in enumerate(shingle_columns)
        }
    ).drop("window")
    max_rows = max((bands.rows for bands in all_bands), default=1)
    rows_per_band = lit(
        [bands.rows for bands in all_bands for _ in range(bands.count)]
    ).cast("array<int>")

    def minhash(row: int) -> Column:
        permutation = (col("band") * max_rows + row).cast("long")
        permuted = (
            xxhash64(col(name).bitwiseXOR(permutation)) for name in shingle_columns
        )
        return when(col("rows") > row, least(*permuted))

    banded_df = wide_df.select("*", posexplode(rows_per_band).alias("band", "rows"))
    return banded_df.withColumn(
        "band_key", xxhash64(*map(minhash, range(max_rows)))
    ).drop("band", *shingle_columns)
