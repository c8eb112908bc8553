"""Mix sources to target weights by upsampling or downsampling their documents."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from namesake.llm.rows import index_range, pack_rows, unpack_rows
from namesake.operators.joins import balanced_lookup
from namesake.operators.numbering import asc_nulls_last, add_sequential_ids
from namesake.runtime import checkpoint_to_parquet

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source``."""

_RANDOM_BITS = 53


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in ``weights``, falling back to ``default``."""
    cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    weight = coalesce(*cases, lit(float(default)))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources sorted by name, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = add_sequential_ids(
            sources_df, asc_nulls_last("source"), "place", start=0
        )
        weight = lit(list(map(float, weights)))[
            (col("place") % len(weights)).cast("int")
        ]
        return numbered_df.withColumn("weight", weight).drop("place")

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    size: Column | str,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id",),
    source_column: str = "source",
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies``.

    ``size`` is any token count, such as :func:`word_count`. A total of ``budget`` times the corpus token count is
    allocated to sources by weight. Each target is capped at ``max_repeats`` times its source's size; the excess is
    redistributed to the other sources, or left unallocated if all are capped. With a sampling rate of target / size,
    a document gets floor(rate) copies, plus one more with probability equal to the fractional part. The random value
    is a hash of ``seed`` and ``key_columns``, so results are deterministic across reruns and task retries.

    Documents are sampled independently, with the same probability regardless of size. A source meets its target in
    expectation, with a typical error of at most the square root of the sum of its squared document sizes.

    Null or negative sizes and weights count as zero, and a source with zero size or weight gets no copies. Null is a
    valid source. Duplicate rows are all counted; rows with the same source and key get the same number of copies.
    Texts are only counted, so may be of any length. Empty input gives empty output, and other columns pass through.
    """
    token_count = greatest(size, lit(0)).cast("long")
    packed_df = pack_rows(
        documents, source=source_column, size=token_count, key=xxhash64(*key_columns)
    )
    sources_df = checkpoint_to_parquet(
        packed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted_df = checkpoint_to_parquet(
        weight_fn(sources_df).withColumn("weight", greatest("weight", lit(0.0)))
    )
    with_rates_df = balanced_lookup(
        packed_df,
        checkpoint_to_parquet(_with_sampling_rates(weighted_df, budget, max_repeats)),
        "source",
        salt_by=["key"],
    )
    random_value = (
        shiftrightunsigned(xxhash64("key", lit(seed).cast("long")), 64 - _RANDOM_BITS)
        / 2.0**_RANDOM_BITS
    )
    copies = floor("rate").cast("int") + (
        random_value < col("rate") - floor("rate")
    ).cast("int")
    return unpack_rows(
        with_rates_df,
        size="size",
        source_size="source_size",
        target="target",
        copies=copies,
    )


def emit_copies(plan_df: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``copies`` times, adding a zero-based ``copy`` index."""
    return plan_df.withColumn("copy", explode(index_range(col("copies"))))


def _with_sampling_rates(
    sources_df: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``target`` token count and sampling ``rate``."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_repeats)
    level = _solve_water_filling(
        sources_df.filter(weight > 0),
        cap,
        budget * (sources_df.agg(F.sum(size)).first()[0] or 0),
    )
    target = when(weight > 0, least(weight * level, cap)).otherwise(0.0)
    rate = least(coalesce(try_divide(target, size), lit(0.0)), lit(float(max_repeats)))
    return sources_df.select("source", size, target.alias("target"), rate.alias("rate"))


def _solve_water_filling(
    sources_df: DataFrame, cap: Column, total_tokens: float
) -> float:
    """Return the tokens per unit of weight at which the targets, each limited to ``cap``, sum to ``total_tokens``.

    Each iteration raises the level to redistribute the excess from capped sources. It collects only three
    aggregates, regardless of the number of sources.
    """
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * level >= cap
        aggregates = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        )
        num_capped, capped_tokens, uncapped_weight = sources_df.agg(*aggregates).first()
        if uncapped_weight is None:
            return math.inf
        if num_capped == prev_num_capped:
            return level
        level = max(level, (total_tokens - (capped_tokens or 0.0)) / uncapped_weight)
        prev_num_capped = num_capped
