"""Blocking statistics for estimating the cost of matching and the distribution of match scores."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from namesake.functions.grams import gram_set
from namesake.operators.profiles import count_unordered_pairs
from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.operators.twins import EquivalenceClasses
from namesake.runtime import ship_to_executors


def compute_block_sizes(
    applicants: DataFrame, rule: MatchRule = GRAPH_RULE
) -> DataFrame:
    """Count the applicants and all-pairs comparisons in each ``block`` of the rule's blocking key."""
    sizes = applicants.groupBy(rule.gate().alias("block")).agg(
        count("*").alias("applicant_count")
    )
    return sizes.withColumn("pair_count", count_unordered_pairs("applicant_count"))


def count_block_gram_pairs(
    applicants: DataFrame, rule: MatchRule = GRAPH_RULE
) -> DataFrame:
    """Count the applicants and pairs for each n-gram shared by multiple applicants within a ``block``."""
    grams = rule.profile(applicants).grams()
    gram_counts = grams.groupBy("block", "gram_kind", "gram").agg(
        count("*").alias("applicant_count")
    )
    return gram_counts.filter("applicant_count > 1").withColumn(
        "pair_count", count_unordered_pairs("applicant_count")
    )


def find_frequent_grams(
    applicants: DataFrame,
    one_in: int = 200,
    error_one_in: int = 1000,
    rule: MatchRule = GRAPH_RULE,
) -> DataFrame:
    """Find n-grams that occur in at least ``1 / one_in`` of applicants, by lossy counting (Manku and Motwani 2002).

    Each batch prunes the n-grams that occur in at most ``1 / error_one_in`` of its rows, so the long tail is never
    shuffled. Counts are thus underestimated by at most that fraction of all applicants, and never overestimated.
    There are no false negatives, but n-grams below the threshold by less than the error bound may be reported too.
    """
    total = applicants.count()
    grams = rule.profile(applicants).rows.select(
        *(gram_set(name).alias(name) for name in rule.scoring.names)
    )
    count_batch = partial(_find_frequent_in_batch, one_in=error_one_in)
    counts = grams.mapInArrow(
        count_batch, "gram_kind string, gram string, holders long"
    )
    estimates = counts.groupBy("gram_kind", "gram").agg(
        F.sum("holders").alias("count_estimate")
    )
    return estimates.filter(
        col("count_estimate") >= max(2, total / one_in - total // error_one_in)
    )


@ship_to_executors
def _find_frequent_in_batch(
    batches: Iterator[pa.RecordBatch], one_in: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for gram_kind in batch.column_names:
            counts = pc.value_counts(batch[gram_kind].flatten())
            grams, frequencies = counts.filter(
                pc.greater(counts.field("counts"), len(batch) // one_in)
            ).flatten()
            yield pa.record_batch(
                {
                    "gram_kind": pa.repeat(gram_kind, len(grams)),
                    "gram": grams,
                    "holders": frequencies,
                }
            )


def score_quantiles(
    applicants: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
    rule: MatchRule = GRAPH_RULE,
) -> DataFrame:
    """Per country, count the pairs above the minimum similarities and compute score percentiles ``p<percent>``.

    Scores are sums of small fractions, so they have low cardinality. An exact histogram is as compact as a quantile
    sketch, and stores the pairs among duplicate or equivalent records as a single weighted entry.
    """
    classes = EquivalenceClasses(rule.profile(applicants).distinct, rule.scoring.at(0))
    histogram = (
        classes.scores(classes.links())
        .groupBy("block.countrycode", "score")
        .agg(F.sum("pairs").alias("pairs"))
    )
    country_window = Window.partitionBy("countrycode")
    running_total = F.sum("pairs").over(country_window.orderBy("score"))
    total = F.sum("pairs").over(country_window)
    cumulative = histogram.withColumns({"so_far": running_total, "total": total})
    return cumulative.groupBy("countrycode").agg(
        F.sum("pairs").alias("pair_count"),
        *(
            expr(
                f"min(IF(so_far * 100D >= total * {percent}D, score, NULL)) AS p{percent}"
            )
            for percent in percentiles
        ),
    )
