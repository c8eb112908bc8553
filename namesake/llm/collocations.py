"""Mine phrases whose parts rarely occur separately, from sorted streams of counts (as in Heafield et al. 2013).

A phrase is scored from the counts of its prefixes, its suffixes and its one-word extensions. Instead of hash table
lookups, the counts are read from two sorted streams:

* In prefix order a phrase comes after its prefixes and just before its right extensions.
* In suffix order, with the words reversed, it comes after its suffixes and just before its left extensions.

Phrases of all lengths are processed in the same pass, so a scan holds only one phrase of each length in memory. A
sort-merge join then combines the prefix and suffix statistics of each phrase.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    reverse,
    size,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from namesake.llm.phrase_counts import count_phrases
from namesake.llm.rows import index_range
from namesake.llm.tasks import map_rows
from namesake.operators.numbering import top_n_per_group
from namesake.runtime import ship_to_executors, checkpoint_to_parquet

UNKNOWN_LANGUAGE = "und"
# The score of a phrase whose parts never occur outside it.
MAX_SCORE = 1_000_000

_PHRASE_KEY = ["lang", "words"]
# Approximate ratio of input rows to output rows in each ranking task.
_RANKING_FAN_IN = 4


@dataclass(frozen=True)
class PhraseConfig:
    """Candidate phrases have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is a fragment if a longer candidate containing it has at least ``fragment_percent`` of its occurrences.
    """

    max_words: int = 4
    min_count: int = 30
    fragment_percent: int = 80

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1 or self.fragment_percent < 1:
            raise ValueError(
                "A phrase has at least two words, and the count and the percentage must be positive."
            )


def find_collocations(
    documents: DataFrame,
    config: PhraseConfig = PhraseConfig(),
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Find and score the candidate phrases in ``documents``.

    The result has ``lang``, ``phrase``, ``count``, ``left_count``, ``right_count``, ``lang_words`` and ``score``.

    A-Z is lower-cased, words are split on spaces and tabs, and no phrase spans punctuation or a line break. Each
    language is counted separately, including overlapping occurrences. The score is the Dice coefficient of a phrase's
    two parts in integer millionths, at the lowest-scoring split point (the first on a tie). Fragments are excluded.
    All arithmetic is exact.

    A null language becomes ``und``. Null and empty texts have no words, duplicate rows all count, and empty input gives
    empty output. Texts of any length are counted in full, using memory linear in their size. Other columns are ignored.
    """
    lang = coalesce(col(lang_column).cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = documents.select(
        lang.alias("lang"), coalesce(text_column, lit("")).alias("text")
    )
    return score_counts(
        checkpoint_to_parquet(count_phrases(texts, config.max_words, config.min_count)),
        config,
    )


def score_counts(counts: DataFrame, config: PhraseConfig = PhraseConfig()) -> DataFrame:
    """Like :func:`find_collocations`, from stored ``lang``, ``words`` and ``count`` rows including every subphrase."""
    by_prefix = _scan(counts).toDF(*_PHRASE_KEY, "beginnings", "extended_right")
    by_suffix = _reverse_words(_scan(_reverse_words(counts))).toDF(
        *_PHRASE_KEY, "endings", "extended_left"
    )
    joined = by_prefix.join(by_suffix.hint("merge"), _PHRASE_KEY).withColumn(
        "count", element_at("beginnings", -1)
    )
    count = "CAST(count AS DECIMAL(20))"
    left_count = "beginnings[cut]"
    right_count = "endings[size(words) - cut]"
    max_extension_count = "CAST(greatest(extended_left, extended_right) AS DECIMAL(20))"
    score = f"{2 * MAX_SCORE} * {count} DIV (CAST({left_count} AS DECIMAL(20)) + {right_count})"
    split_stats = f"struct({score} AS score, cut, {left_count} AS left_count, {right_count} AS right_count)"
    return (
        joined.filter(
            f"100 * {max_extension_count} < {config.fragment_percent} * {count}"
        )
        .withColumn(
            "weakest",
            expr(
                f"array_min(transform(sequence(1, size(words) - 1), cut -> {split_stats}))"
            ),
        )
        .selectExpr(
            "lang",
            "array_join(words, ' ') AS phrase",
            "count",
            "weakest.left_count",
            "weakest.right_count",
            "beginnings[0] AS lang_words",
            "weakest.score",
        )
    )


def top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows per language with a 1-based ``rank``, by score, then count, then phrase bytes.

    Phrases are ranked in stages over progressively fewer groups, so no task receives all the phrases of a language.
    """
    order = [desc("score"), desc("count"), "phrase"]
    candidates = checkpoint_to_parquet(collocations)
    num_groups = math.ceil(candidates.count() / top_n)
    while (num_groups := math.ceil(num_groups / _RANKING_FAN_IN)) > 1:
        grouped = candidates.withColumn(
            "group", pmod(xxhash64("phrase"), lit(num_groups))
        )
        candidates = top_n_per_group(grouped, ["lang", "group"], order, top_n).drop(
            "group", "place"
        )
    return (
        top_n_per_group(candidates, ["lang"], order, top_n)
        .withColumn("rank", col("place").cast("long"))
        .drop("place")
    )


def _reverse_words(stream: DataFrame) -> DataFrame:
    return stream.withColumn("words", reverse("words"))


def _scan(counts: DataFrame) -> DataFrame:
    """Return each multi-word phrase with its prefix counts (from empty to full) and its highest extension count.

    The stream is range-partitioned. Each range is scanned together with the prefixes of its first phrase, so ranges
    are independent, and phrases starting with the same frequent word can be spread over any number of tasks.
    """
    stream = checkpoint_to_parquet(
        counts.orderBy(*_PHRASE_KEY).withColumn("range", spark_partition_id())
    )
    first_phrases = (
        stream.groupBy("range")
        .agg(F.min(struct(*_PHRASE_KEY)).alias("first"))
        .select("range", "first.*")
    )
    prefixes = transform(
        index_range(size("words")), lambda length: F.slice("words", 1, length)
    )
    prefix_rows = first_phrases.withColumn("words", explode(prefixes)).join(
        stream.drop("range").hint("merge"), _PHRASE_KEY
    )
    ranges = (
        stream.unionByName(prefix_rows)
        .repartition("range")
        .sortWithinPartitions("range", *_PHRASE_KEY)
    )
    schema = "lang string, words array<string>, beginnings array<long>, extension long"
    scanned = map_rows(
        ranges.select(*_PHRASE_KEY, "count"), _traverse_sorted_phrases, schema
    ).filter("size(words) > 1")
    return scanned.groupBy(*_PHRASE_KEY).agg(F.max("beginnings"), F.max("extension"))


@ship_to_executors
def _traverse_sorted_phrases(stream: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each phrase once all its extensions are consumed. ``stack`` holds the latest phrase of each length."""
    stack: list[tuple] = []
    for lang, words, count in stream:
        while len(stack) > len(words):
            yield stack.pop()
        prefix_counts = []
        if stack:
            *parent_key, prefix_counts, max_extension_count = stack[-1]
            stack[-1] = *parent_key, prefix_counts, max(max_extension_count, count)
        stack.append((lang, words, [*prefix_counts, count], 0))
    yield from stack
