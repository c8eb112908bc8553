"""Tests for periodic run detection against a brute-force search of all periods and offsets. All text is synthetic."""

import random
from fractions import Fraction
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from namesake.llm.extensions import COVER, MODULUS, LongestCommonExtensionIndex
from namesake.llm.periodic_runs import PeriodicityConfig, collapse_runs
from namesake.llm.queries import summarise_runs
from tests.llm.corpus import assert_conflicting_columns_preserved, random_words, texts
from tests.support import to_multiset, get_final_plan


def reference_runs(
    words: list, config: PeriodicityConfig = PeriodicityConfig()
) -> list[tuple]:
    period_by_span = {}
    for period in range(1, len(words) // config.min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            word == shifted_word for word, shifted_word in zip(words, words[period:])
        ):
            size = len(list(group))
            if is_match and size + period >= max(
                config.min_words, config.min_repeats * period
            ):
                period_by_span.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words: list, runs: list[tuple]) -> list:
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return [
        word for position, word in enumerate(words) if position not in dropped_positions
    ]


def reference_summary(words: list[bytes]) -> tuple:
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    hash_inputs = b"".join(b"%d,%d,%d\n" % run for run in runs), b" ".join(
        reference_collapse_runs(words, runs)
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (
        len(runs),
        *top_run_fields,
        *(sha256(content).hexdigest() for content in hash_inputs),
    )


def random_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate nested repeats over a three-word vocabulary, each truncated at a random position."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 4))
    unit = random_nested_repeats(rng, depth - 1)
    return (
        random_nested_repeats(rng, 0)
        + (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]
        + random_nested_repeats(rng, depth - 1)
    )


def test_difference_cover_generates_every_residue():
    assert {(first - second) % MODULUS for first in COVER for second in COVER} == set(
        range(MODULUS)
    )


@pytest.mark.parametrize("size", [1, MODULUS - 1, MODULUS, 4 * MODULUS, 3000])
def test_longest_common_extensions_match_reference(size):
    rng = np.random.default_rng(size)
    symbols = np.resize([0, 0, 256], size) + (rng.random(size) < 0.002)
    first, second = rng.integers(size + 1, size=(2, 2000))
    first, second, symbol_list = (
        first[first != second],
        second[first != second],
        symbols.tolist(),
    )
    expected = [
        len(commonprefix([symbol_list[i:], symbol_list[j:]]))
        for i, j in zip(first, second)
    ]
    assert (
        LongestCommonExtensionIndex(symbols).lengths(first, second).tolist() == expected
    )


@pytest.mark.parametrize(
    "periodicity", [PeriodicityConfig(), PeriodicityConfig(min_words=2, min_repeats=2)]
)
def test_nested_and_overlapping_runs_match_reference(spark, monkeypatch, periodicity):
    monkeypatch.setattr("namesake.llm.periodic_runs._CHUNK_BYTES", 5000)
    monkeypatch.setattr("namesake.llm.periodic_runs._GRID_AT_ONCE", 700)
    rng = random.Random(3)
    word_lists = [random_nested_repeats(rng, i % 5) for i in range(100)]
    result_rows = collapse_runs(
        texts(spark, enumerate(map(" ".join, word_lists))), periodicity
    ).collect()
    assert len(result_rows) == len(word_lists)
    for row in result_rows:
        assert row.runs == reference_runs(word_lists[row.doc_id], periodicity)
        assert row.text.split() == reference_collapse_runs(
            word_lists[row.doc_id], row.runs
        )


def test_handles_edge_case_rows(spark):
    cases = [
        (1, None, None, []),
        (2, "", "", []),
        (3, " \n", " \n", []),
        *[(4, "a a a a a", "a a a a a", [])] * 2,
        (None, "Go:\nha\tha ha\vha  ha ha\nend", "Go:\nha\tend", [(1, 6, 1)]),
        (5, "a A a a a a a\xa0a", "a A a a a a a\xa0a", []),
    ]
    result_df = collapse_runs(texts(spark, (case[:2] for case in cases)))
    assert to_multiset(result_df.select("doc_id", "text", "runs")) == to_multiset(
        (case[0], *case[2:]) for case in cases
    )
    assert_conflicting_columns_preserved(result_df)
    assert collapse_runs(texts(spark, [])).collect() == []


def test_handles_very_long_texts(spark):
    unit = random_words(1, 70_001)
    rows = [(1, " ".join(["START", *unit * 4, *unit[:5], "END"])), (2, "z " * 100_000)]
    result_df = collapse_runs(texts(spark, rows)).select("text", "runs")
    assert to_multiset(result_df) == to_multiset(
        [
            (" ".join(["START", *unit, "END"]), [(1, 280_009, 70_001)]),
            ("z ", [(0, 100_000, 1)]),
        ]
    )


def test_summary_breaks_ties_by_earliest_run(spark):
    rng = random.Random(4)
    documents = [
        None,
        "one two",
        "x y " * 6 + "z " * 6,
        *(" ".join(random_nested_repeats(rng, 3)) for _ in range(20)),
    ]
    result_df = summarise_runs(texts(spark, enumerate(documents)))
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *reference_summary((text or "").encode().split()))
        for doc_id, text in enumerate(documents)
    )
    assert (
        "Exchange" not in (plan := get_final_plan(result_df))
        and plan.count("collapse(") == 1
    )
