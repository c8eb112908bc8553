"""Tests for the target sizes, sampling rates and copy counts of a data mix."""

import itertools
import math
from collections import Counter
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql.functions import col

from namesake.llm import queries
from namesake.llm.mixing import (
    emit_copies,
    plan_mix,
    weights_by_name,
    round_robin_weights,
    word_count,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_input_table,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

TOKEN_COUNT_SCHEMA = "doc_id long, source string, tokens long"


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle((5, 2, 1)),
        )
    )
    targets, excess = dict.fromkeys(sizes, Fraction()), Fraction(sizes.total())
    while excess:
        below_cap = [source for source in sizes if targets[source] < 3 * sizes[source]]
        for source in below_cap:
            targets[source] += (
                excess * weights[source] / sum(map(weights.get, below_cap))
            )
        excess = sum(max(targets[source] - 3 * sizes[source], 0) for source in sizes)
        targets = {
            source: min(target, 3 * sizes[source]) for source, target in targets.items()
        }
    return {source: float(target) for source, target in targets.items()}


def reference_copy_count(doc_id: int, rate: float) -> int:
    def hash_long(value: int, seed: int) -> int:
        return xxhash.xxh64_intdigest(value.to_bytes(8, "little"), seed)

    sample_hash = hash_long(0, hash_long(hash_long(doc_id, 42), 42))
    return math.floor(rate) + ((sample_hash >> 11) / 2**53 < rate % 1)


def test_redistributes_excess_budget_from_capped_sources(spark, either_join):
    sizes = Counter(
        {"B": 1, "a": 40, "b": 0, "é": 190, "\uffff": 700, "😀": 300, None: 150, "": 30}
    )
    df = make_df(
        spark,
        TOKEN_COUNT_SCHEMA,
        [
            (doc_id, *source_and_size)
            for doc_id, source_and_size in enumerate(sizes.items())
        ],
    )
    plan_df = plan_mix(
        with_conflicting_columns(df, "Size", "target"),
        round_robin_weights((5, 2, 1)),
        "tokens",
    )
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(
        reference_targets(sizes)
    )
    assert_conflicting_columns_preserved(emit_copies(plan_df))


def test_copy_count_uses_seeded_stochastic_rounding_of_rate(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id < 10000, 'up', 'down') AS source", "4 AS tokens"
    )
    weight_fn = weights_by_name({"up": 3, "down": 1})
    mix_df = emit_copies(plan_mix(df, weight_fn, "tokens"))
    counts = {
        row[:2]: row[2] for row in mix_df.groupBy("source", "copy").count().collect()
    }
    assert counts == pytest.approx(
        {("up", 0): 10_000, ("up", 1): 10_000, ("up", 2): 2500, ("down", 0): 7500},
        abs=200,
    )
    assert counts["up", 1] == 10_000
    assert to_multiset(
        emit_copies(plan_mix(df.repartition(7), weight_fn, "tokens"))
    ) == to_multiset(mix_df)
    assert to_multiset(
        emit_copies(plan_mix(df, weight_fn, "tokens", seed=99))
    ) != to_multiset(mix_df)


def test_sampling_probability_is_independent_of_document_length(spark):
    df = spark.range(42_000).selectExpr(
        "id AS doc_id", "id DIV 21 AS source", "IF(id % 21 = 0, 2000, 50) AS tokens"
    )
    mix_df = emit_copies(
        plan_mix(df, weights_by_name({}, default=1), "tokens", budget=0.2)
    )
    assert dict(mix_df.groupBy("tokens").count().collect()) == pytest.approx(
        {2000: 400, 50: 8000}, rel=0.14
    )


def test_handles_edge_case_rows_and_infeasible_budget(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "empty", -3),
        (3, "unwanted", 9),
        (4, None, 1),
    ]
    weight_fn = weights_by_name({"a": 1, "empty": 1, None: 1, "unwanted": -1})
    plan_df = plan_mix(
        make_df(spark, TOKEN_COUNT_SCHEMA, rows), weight_fn, "tokens", budget=10
    )
    assert to_multiset(
        plan_df.select("doc_id", "size", "source_size", "target", "copies")
    ) == to_multiset(
        [
            *[(1, 5, 10, 30.0, 3)] * 2,
            (None, 0, 10, 30.0, 3),
            (2, 0, 0, 0.0, 0),
            (3, 9, 9, 0.0, 0),
            (4, 1, 1, 3.0, 3),
        ]
    )
    assert (
        plan_mix(
            make_df(spark, TOKEN_COUNT_SCHEMA, []),
            round_robin_weights((5, 2, 1)),
            "tokens",
        ).collect()
        == []
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    expected = {
        None: 0,
        "": 0,
        " \t\n": 0,
        "a\x0bb\x0cc\rd": 4,
        "a\xa0b\x1fc": 1,
        "word " * 200_000: 200_000,
    }
    assert (
        dict(
            make_df(spark, "text string", zip(expected))
            .select("text", word_count(col("text")))
            .collect()
        )
        == expected
    )


def test_report_matches_reference(spark, data_dir):
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_input_table(data_dir / "sf0.1", "documents")
    }
    result_rows = queries.source_mix(spark, str(data_dir / "sf0.1")).collect()
    assert sorted(row[:2] for row in result_rows) == sorted(word_counts.items())
    sizes = Counter()
    sampled_sizes = Counter()
    variances = Counter()
    for row in result_rows:
        rate = row.target / row.source_size
        assert (
            row.taken
            == reference_copy_count(row.doc_id, rate) * row.size
            <= 3 * row.size
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        variances[row.source] += row.size**2 * (rate % 1) * (1 - rate % 1)
    targets = reference_targets(sizes)
    assert {row.source: row.target for row in result_rows} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - target) <= 4 * math.sqrt(variances[source])
        for source, target in targets.items()
    )
