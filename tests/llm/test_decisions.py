"""Tests for joining decision tables and indexes that are too large to broadcast."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from namesake.llm import decisions
from namesake.llm.bloom import BlockedBloomFilter
from namesake.llm.decisions import join_decisions, probe_index
from tests.support import to_multiset, make_df

ROWS = [(key, f"text {key}") for key in (*range(300), 3, 4, None)]
DECISIONS_BY_KEY = {key: f"verdict {key}" for key in (*range(0, 400, 3), None)}
EXPECTED_BY_JOIN_TYPE = {
    "left": [(*row, DECISIONS_BY_KEY.get(row[0])) for row in ROWS],
    "left_semi": [row for row in ROWS if row[0] in DECISIONS_BY_KEY],
    "left_anti": [row for row in ROWS if row[0] not in DECISIONS_BY_KEY],
}


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr("namesake.operators.joins.BROADCAST_ROWS", 0)


@pytest.mark.parametrize("how", EXPECTED_BY_JOIN_TYPE)
@pytest.mark.parametrize("most_keys", [0, 1000], ids=["no filter", "leaky filter"])
def test_join_is_exact_with_and_without_bloom_filter(
    spark, monkeypatch, how, most_keys
):
    monkeypatch.setattr(decisions, "MOST_USEFUL_KEYS", most_keys)
    monkeypatch.setattr(
        BlockedBloomFilter, "of", partial(BlockedBloomFilter.of, bits_per_key=2)
    )
    df = make_df(spark, "key long, text string", ROWS)
    decisions_df = make_df(spark, "key long, said string", DECISIONS_BY_KEY.items())
    assert to_multiset(join_decisions(df, decisions_df, "key", how)) == to_multiset(
        EXPECTED_BY_JOIN_TYPE[how]
    )


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the input row count of each exact join."""
    row_counts = []
    original_lookup = decisions.balanced_lookup

    def lookup_spy(df, *args):
        row_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(decisions, "balanced_lookup", lookup_spy)
    return row_counts


def test_most_unmatched_rows_skip_the_shuffle(spark, shuffled):
    decisions_df = spark.range(1000).select((col("id") * 100).alias("id"))
    assert (
        join_decisions(spark.range(100_000), decisions_df, "id", "left_anti").count()
        == 99_000
    )
    assert 1000 <= shuffled[0] < 1300


def test_probe_returns_all_matches_and_shuffles_few_misses(spark, shuffled):
    index_df = spark.range(2000).selectExpr("id div 2 * 100 AS key", "id AS entry")
    matches_df = probe_index(
        spark.range(100_000).selectExpr("id", "id AS key"),
        index_df,
        "key",
        salt_by=["id"],
    )
    assert to_multiset(matches_df.select("id", "entry")) == to_multiset(
        (entry // 2 * 100, entry) for entry in range(2000)
    )
    assert 1000 <= shuffled[0] < 1300
