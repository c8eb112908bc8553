"""Test substring deduplication against a brute-force sliding-window reference. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from namesake.llm import queries, queries_sql
from namesake.llm.packets import Probes, decode_packets, encode_packets
from namesake.llm.substrings import AnchorConfig, find_repeats, remove_repeats
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_words,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset, make_df


def find_repeated_positions(rows: list[tuple], window_size: int) -> dict[int, set[int]]:
    seen, repeated_positions = set(), {}
    for doc_id, text in sorted(rows):
        words, repeated_positions[doc_id] = text.split(), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                repeated_positions[doc_id].update(range(start, start + window_size))
            seen.add(window)
    return repeated_positions


def random_overlapping_texts(seed: int, vocab_size: int) -> list[tuple]:
    """Generate texts from a small vocabulary and slices of each other, so matching blocks often diverge afterwards."""
    rng, documents = random.Random(seed), [[]]
    for _ in range(70):
        words = []
        for _ in range(rng.randint(0, 4)):
            source_words = rng.choice([*documents, words])
            start = rng.randint(0, len(source_words))
            words += source_words[start : start + rng.randint(5, 60)]
            words += [
                f"w{rng.randrange(vocab_size)}" for _ in range(rng.randint(0, 12))
            ]
        documents.append(words)
    return list(
        zip(rng.sample(range(-500, 500), len(documents)), map(" ".join, documents))
    )


def assert_matches_brute_force(spark, rows: list[tuple], config: AnchorConfig) -> None:
    words_by_id = {doc_id: text.split() for doc_id, text in rows}
    covered_positions = {doc_id: set() for doc_id, _ in rows}
    for doc_id, start, length, source_id, source_start in find_repeats(
        texts(spark, rows), config
    ).collect():
        assert (source_id, source_start) < (
            doc_id,
            start,
        ) and length >= config.min_words
        assert (
            words_by_id[doc_id][start : start + length]
            == words_by_id[source_id][source_start : source_start + length]
        )
        covered_positions[doc_id].update(range(start, start + length))
    assert covered_positions == find_repeated_positions(rows, config.min_words)


@pytest.mark.parametrize(
    ("vocabulary", "anchoring"),
    [
        (2, AnchorConfig()),
        (
            3,
            AnchorConfig(
                min_words=7, chunk_bytes=900, bucket_bytes=2000, crowd=2, page_words=5
            ),
        ),
        (400, AnchorConfig(min_words=1)),
    ],
)
def test_repeats_are_exact_and_cover_every_repeated_window(
    spark, vocabulary, anchoring
):
    assert_matches_brute_force(
        spark, random_overlapping_texts(vocabulary, vocabulary), anchoring
    )


@pytest.mark.parametrize("either_join", ["salted"], indirect=True)
def test_hash_collisions_and_salted_joins_do_not_affect_results(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr("namesake.llm.anchors._FINGERPRINT_MASK", 0xFE)
    assert_matches_brute_force(
        spark, random_overlapping_texts(5, 50), AnchorConfig(chunk_bytes=2000, crowd=3)
    )


def test_copied_passage_is_one_maximal_repeat_of_first_occurrence(spark):
    passage = random_words(1, 700)
    rows = [
        (
            offset,
            " ".join([*random_words(offset + 10, offset), *passage, f"end{offset}"]),
        )
        for offset in range(3, 15)
    ]
    assert to_multiset(find_repeats(texts(spark, rows))) == to_multiset(
        (offset, offset, 700, 3, 3) for offset in range(4, 15)
    )


def test_remove_repeats_handles_edge_cases(spark, either_join):
    first, second, third, short = (
        " ".join(random_words(seed, num_words))
        for seed, num_words in enumerate((20, 25, 30, 19))
    )
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, " \n", " \n", 0),
        (4, first, first, 0),
        (5, f"\tÄ\xa0b\n\n{first.replace(' ', '\v')}\r\nend ", "\tÄ\xa0b\n\nend ", 20),
        (6, first.upper(), first.upper(), 0),
        (7, second, second, 0),
        (7, second, "", 25),
        (8, f"b {third}", "b ", 30),
        (8, f"a {third}", f"a {third}", 0),
        (None, first, "", 20),
        (9, short, short, 0),
        (10, short, short, 0),
        (11, "x " * 50, "x ", 49),
    ]
    deduplicated_df = remove_repeats(
        with_conflicting_columns(
            make_df(spark, "doc_id long, text string", (case[:2] for case in cases)),
            "n_removed",
        )
    )
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "n_removed")
    ) == to_multiset((case[0], *case[2:]) for case in cases)
    assert_conflicting_columns_preserved(deduplicated_df)


def test_preserves_string_and_null_ids(spark):
    df = make_df(
        spark,
        "url string, body string",
        [(url, " ".join(random_words(1, 20))) for url in (None, "b", "a")],
    )
    assert to_multiset(
        find_repeats(df, id_column="url", text_column="body")
    ) == to_multiset((url, 0, 20, "a", 0) for url in ("b", None))


def test_handles_very_long_text_and_empty_input(spark):
    words = random_words(2, 300_000)
    rows = [
        (2**63 - 1, " ".join(words[-25:])),
        (-(2**63), " ".join(words + words[:100_000])),
    ]
    deduplicated_df = remove_repeats(texts(spark, rows)).selectExpr(
        "trim(text)", "n_removed"
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        [("", 25), (" ".join(words), 100_000)]
    )
    assert remove_repeats(texts(spark, [])).collect() == []


def test_packet_encoding_round_trips_probes():
    rng = np.random.default_rng(1)
    ids = rng.choice([-(2**63), -1, 0, 127, 128, 2**62, 2**63 - 1], 500)
    probes = Probes(
        rng.integers(2**32, size=500, dtype=np.uint32),
        ids,
        rng.integers(2**31, size=500),
    )
    packets = [
        encode_packets(rng.integers(num_buckets, size=500), probes)
        for num_buckets in (1, 7, 10**6)
    ]
    assert to_multiset(
        zip(*decode_packets(pa.Table.from_batches(packets)))
    ) == to_multiset(3 * list(zip(*probes)))


def test_texts_without_repeats_query_matches_sql(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        queries.texts_without_repeats(spark, input_dir),
        queries_sql.TEXTS_WITHOUT_REPEATS,
        input_dir,
    )
