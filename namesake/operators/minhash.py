"""Approximate matching with MinHash LSH (Broder 1997). Needs no token-count pass and joins without n-gram sets.

Each *band* samples one n-gram per field, using the same hash function for every row. Two rows become a candidate pair
if their samples agree in any band. Candidates are scored exactly, so there can be false negatives but no false
positives.

The number of bands depends on the threshold, not on the data. Missing a pair of heavily duplicated profiles would lose
all their row pairs at once, so profiles with duplicates are matched exactly and only unique rows go through LSH.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from namesake.functions.grams import dice, gram_set
from namesake.operators.joins import (
    broadcast_if_small,
    bucket_join,
    lookup_join,
    lookup_pair_columns,
)
from namesake.operators.profiles import Profiles
from namesake.operators.scoring import Scoring
from namesake.operators.signatures import BLOCK_HASH
from namesake.operators.similarity import PROFILES_PER_TASK, STRIPE_ROWS, SimilarityJoin
from namesake.runtime import checkpoint, run_concurrently, compute_task_count

# Larger buckets come from rows that sampled only common words. The exact join handles those far more cheaply.
SKEWED_BUCKET_ROWS = STRIPE_ROWS
# Skewed buckets are detected on a 1-in-N sample. Missing one costs time but loses no pairs.
_SAMPLE_ONE_IN = 10
# Keeps the miss probability of even the least similar pair this many times below the allowed loss.
_SAFETY_FACTOR = 5


def required_bands(scoring: Scoring, miss_probability: float) -> int:
    """Return the number of bands needed to miss the least similar accepted pair with at most ``miss_probability``.

    That pair is identical in every field but the lowest-weighted, whose Dice coefficient just reaches the threshold.
    """
    weights = [field.weight for field in scoring.fields]
    min_dice = 1 - (sum(weights) - scoring.threshold) / min(weights)
    if min_dice <= 0:
        raise ValueError(
            f"A threshold of {scoring.threshold} is too low for MinHash. Use the exact join."
        )
    jaccard = min_dice / (2 - min_dice)
    return (
        1
        if jaccard >= 1
        else math.ceil(math.log(miss_probability) / math.log(1 - jaccard))
    )


def find_approximate_links(
    profiles: Profiles,
    allowed_loss: float = 0.05,
    only_connect: bool = False,
    crowded_rows: int = SKEWED_BUCKET_ROWS,
) -> DataFrame:
    """Approximate ``profiles.links()``, missing at most about the fraction ``allowed_loss`` of the links.

    The result is deterministic and checkpointed. Pairs with identical n-gram sets are never missed. With
    ``only_connect``, a large cluster of near-duplicates gets just enough links to stay connected.
    """
    scoring = profiles.scoring
    singletons = profiles.distinct.filter("copies = 1")
    duplicated = profiles.distinct.filter("copies > 1")

    def find_exact_pairs(join: SimilarityJoin) -> DataFrame:
        pairs = join.backbone().pairs if only_connect else join.pairs()
        return pairs.selectExpr("least(id1, id2) AS id1", "greatest(id1, id2) AS id2")

    bands = range(required_bands(scoring, allowed_loss / _SAFETY_FACTOR))
    lsh_pairs, exact_pairs = run_concurrently(
        singletons.sparkSession,
        partial(
            _lsh_candidate_pairs,
            singletons,
            scoring,
            bands,
            crowded_rows,
            find_exact_pairs,
        ),
        lambda: find_exact_pairs(
            SimilarityJoin.between(duplicated, singletons, scoring, among_probes=True)
        ),
    )
    candidates = checkpoint(lsh_pairs.union(exact_pairs).distinct())
    pairs = lookup_pair_columns(candidates, profiles.distinct, "id").filter(
        "block1 = block2"
    )
    pairs = pairs.withColumns(
        {
            f"{name}{side}": gram_set(f"{name}{side}")
            for name in scoring.names
            for side in (1, 2)
        }
    )
    links = scoring.keep_accepted(
        pairs, [dice(f"{name}1", f"{name}2") for name in scoring.names]
    )
    columns = (
        "block1 AS block",
        "id1",
        "id2",
        "copies1",
        "copies2",
        *scoring.dice_columns,
        "score",
    )
    return checkpoint(links.selectExpr(*columns))


def _lsh_candidate_pairs(
    rows: DataFrame,
    scoring: Scoring,
    bands: range,
    crowded_rows: int,
    exactly: Callable[[SimilarityJoin], DataFrame],
) -> DataFrame:
    """Return the candidate pairs from all ``bands``. Rows in skewed buckets fall back to the exact join ``exactly``."""
    sketches = checkpoint(_build_sketches(rows, scoring.names, bands))
    tasks = compute_task_count(
        sketches.sparkSession, sketches.count(), PROFILES_PER_TASK
    )
    buckets = sketches.withColumn("bucket", explode("buckets")).drop("buckets")
    sample_counts = (
        buckets.filter(f"pmod(xxhash64(id), {_SAMPLE_ONE_IN}) = 0")
        .groupBy("bucket")
        .count()
    )
    skewed_buckets = checkpoint(
        sample_counts.filter(f"count * {_SAMPLE_ONE_IN} > {crowded_rows}").select(
            "bucket"
        )
    )
    num_skewed = skewed_buckets.count()
    if num_skewed == 0:
        return _bucket_candidate_pairs(buckets, scoring, tasks)
    skewed_buckets = broadcast_if_small(skewed_buckets, num_skewed)
    skewed_ids = (
        lookup_join(buckets, skewed_buckets, "bucket", "left_semi")
        .select("id")
        .distinct()
        .hint("merge")
    )
    exact_pairs = exactly(
        SimilarityJoin.within(
            checkpoint(rows.join(skewed_ids, "id", "left_semi")), scoring
        )
    )
    return _bucket_candidate_pairs(
        lookup_join(buckets, skewed_buckets, "bucket", "left_anti"), scoring, tasks
    ).union(exact_pairs)


def _build_sketches(
    rows: DataFrame, field_names: Sequence[str], bands: range
) -> DataFrame:
    """Compute each profile's LSH ``buckets``, one per band, and an n-gram count and 64-bit bitmap for each field.

    Repeated n-grams are not deduplicated. This does not affect the MinHash values and only loosens the upper bound on
    a pair's score.
    """
    unigram_hash = "xxhash64(block, token)"
    bigram_hash = "xxhash64(block, token, get(tokens, place + 1))"
    grams = (
        rows.selectExpr("id", f"{BLOCK_HASH} AS block", *field_names)
        .selectExpr(
            "id",
            "block",
            f"posexplode(array({', '.join(field_names)})) AS (field, tokens)",
        )
        .selectExpr("*", "posexplode(tokens) AS (place, token)")
        .selectExpr(
            "*",
            f"posexplode(array({unigram_hash}, {bigram_hash})) AS (further_tokens, gram)",
        )
        .filter("place + further_tokens < size(tokens)")
    )

    def aggregate_per_field(aggregate: str) -> list[str]:
        return [
            f"{aggregate} FILTER (WHERE field = {field_index})"
            for field_index in range(len(field_names))
        ]

    buckets = (
        f"xxhash64({', '.join(aggregate_per_field(f'min(xxhash64(gram, {band}))'))})"
        for band in bands
    )
    summaries = {"size": "count(*)", "bits": "bit_or(shiftleft(1L, int(gram & 63)))"}
    return grams.groupBy("id").agg(
        expr(f"array({', '.join(buckets)}) AS buckets"),
        *(
            expr(f"{field_expr} AS {name}_{suffix}")
            for suffix, aggregate in summaries.items()
            for name, field_expr in zip(field_names, aggregate_per_field(aggregate))
        ),
    )


def _bucket_candidate_pairs(
    buckets: DataFrame, scoring: Scoring, tasks: int
) -> DataFrame:
    """Return the pairs that share a bucket and whose upper-bound score is accepted.

    Each bit that differs between two bitmaps implies at least one n-gram that the rows do not share.
    """
    total_size = "({0}_size1 + {0}_size2)"
    dice_upper_bound = (
        f"({total_size} - bit_count({{0}}_bits1 ^ {{0}}_bits2)) / {total_size}"
    )
    may_match = scoring.accepts(
        [expr(dice_upper_bound.format(name)) for name in scoring.names]
    )
    return bucket_join(buckets, buckets, expr("id1 < id2") & may_match, tasks).select(
        "id1", "id2"
    )
