"""Tests for collocation mining against in-memory n-gram counts. All text is synthetic."""

import random
import re
from collections import Counter

import pytest

from namesake.llm import queries, queries_sql
from namesake.llm.collocations import (
    PhraseConfig,
    find_collocations,
    score_counts,
    top_collocations,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_final_plan,
    make_df,
    override_conf,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


def make_documents_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "lang string, text string", rows),
        "words",
        "phrase",
        "score",
        "range",
    )


def extract_ngrams(words: tuple, max_size: int) -> list[tuple]:
    return [
        words[start : start + size]
        for size in range(1, max_size + 1)
        for start in range(len(words) - size + 1)
    ]


def reference_collocations(rows: list[tuple], config: PhraseConfig) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            counts.update(
                (lang or "und", ngram)
                for ngram in extract_ngrams(words, config.max_words)
            )
            totals[lang or "und"] += len(words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    fragments = {
        (lang, ngram)
        for (lang, words), count in candidates.items()
        for ngram in extract_ngrams(words, len(words) - 1)
        if 100 * count >= config.fragment_percent * counts[lang, ngram]
    }
    collocations = []
    for lang, words in candidates.keys() - fragments:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        left, right = min(split_counts, key=lambda pair: 2_000_000 * count // sum(pair))
        collocations.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                totals[lang],
                2_000_000 * count // (left + right),
            )
        )
    return sorted(
        collocations, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())
    )


@pytest.mark.parametrize(
    "phrases",
    [
        PhraseConfig(min_count=3),
        PhraseConfig(max_words=5, min_count=1, fragment_percent=101),
    ],
)
def test_scores_and_ranks_are_independent_of_partition_boundaries(spark, phrases):
    rng = random.Random(1)
    words = ["the"] * 8 + [
        "A",
        "a",
        "a\x01",
        "ab",
        "É",
        "é",
        "Ａ",
        "\U0001f600",
        "new york city",
        "x\xa0y",
    ]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "?", "\n", "\v"]

    def random_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, 60))
        )

    rows = [(rng.choice(["en", "de", "und", None]), random_text()) for _ in range(50)]
    rows += [*rows[:5], ("en", None), (None, None), ("fr", ""), ("it", " . ")]
    expected = reference_collocations(rows, phrases)
    with override_conf(spark, SMALL_PARTITIONS_CONF):
        result_df = find_collocations(make_documents_df(spark, rows), phrases)
        assert to_multiset(result_df) == to_multiset(expected)
    top_by_language = (
        [row for row in expected if row[0] == lang][:7] for lang in ("en", "de", "und")
    )
    assert to_multiset(top_collocations(result_df, 7)) == to_multiset(
        (*row, rank)
        for top_rows in top_by_language
        for rank, row in enumerate(top_rows, 1)
    )


def test_scores_counts_near_int64_max_exactly_without_hash_join(spark):
    int64_max = 2**63 - 1
    counts = {
        "": int64_max,
        "a": int64_max,
        "b": int64_max - 2,
        "c": int64_max - 9,
        "a b": int64_max - 2,
        "b c": int64_max - 9,
        "a b c": int64_max // 5 * 4 - 3,
    }
    rows = [("en", phrase.split(), count) for phrase, count in counts.items()]
    scored_df = score_counts(
        make_df(spark, "lang string, words array<string>, count long", rows)
    )
    assert to_multiset(
        scored_df.select("phrase", "left_count", "right_count", "score")
    ) == to_multiset(
        [
            ("a b", int64_max, int64_max - 2, 999_999),
            ("a b c", int64_max, int64_max - 9, 799_999),
        ]
    )
    assert (
        "SortMergeJoin" in (plan := get_final_plan(scored_df))
        and "HashJoin" not in plan
    )


def test_handles_very_long_text_and_empty_input(spark):
    rows = [("en", "to and fro " * 200_000 + "at last. " * 30)]
    assert to_multiset(
        find_collocations(make_documents_df(spark, rows))
    ) == to_multiset(reference_collocations(rows, PhraseConfig()))
    assert (
        top_collocations(find_collocations(make_documents_df(spark, [])), 5).collect()
        == []
    )


def test_report_matches_sql(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        queries.best_collocations(spark, input_dir),
        queries_sql.BEST_COLLOCATIONS,
        input_dir,
    )
