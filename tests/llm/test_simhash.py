"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import itertools
import random

import pytest
import xxhash

from namesake.llm import queries
from namesake.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_input_table,
    random_words,
    texts,
)
from tests.support import to_multiset, make_df, override_conf


def reference_fingerprint(text: str | None) -> int:
    normalized = "".join(
        " " if "\t" <= char <= "\r" else char.lower() if char.isascii() else char
        for char in text or ""
    )
    words = list(filter(None, normalized.split(" ")))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (left, right)
        for left, right in pairs
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance
    ]
    return {key: key for key in fingerprints} | brute_force.components(edges)


def test_fingerprints_and_groups_match_reference_on_edge_cases(spark):
    long_text_words = random_words(1, 70_000)
    documents = [
        None,
        "",
        " \n",
        "A",
        "a",
        "a b",
        "É b",
        "é b",
        "a\xa0b",
        "A\tB\x0bC\r\nd",
        "a b c d",
        "a b c a b c",
    ]
    documents += [
        " ".join(long_text_words),
        " ".join([*long_text_words, "end"]),
        " ".join(long_text_words[:1000]),
    ]
    fingerprints = dict(enumerate(map(reference_fingerprint, documents)))
    actual = find_near_duplicate_groups(texts(spark, enumerate(documents))).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == reference_groups(
        fingerprints
    )


@pytest.mark.parametrize(
    "method",
    [
        SimHashConfig(),
        SimHashConfig(bucket_rows=40),
        SimHashConfig(max_distance=2, blocks=3, bucket_rows=40),
    ],
)
def test_edges_yield_same_components_as_brute_force(spark, method):
    rng = random.Random(2)

    def flip_bits(value: int, count: int, positions: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    centers = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        *centers,
        *(flip_bits(center, 2 + i % 3) for i, center in enumerate(centers)),
    }
    fingerprints |= {
        flip_bits(centers[0], rng.randint(1, 6), range(3, 64, 3)) for _ in range(400)
    }
    fingerprints |= set(itertools.accumulate([3] * 40, flip_bits, initial=centers[1]))
    signed_to_unsigned = {value - (value >> 63 << 64): value for value in fingerprints}
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        edges = find_near_duplicate_edges(
            make_df(spark, "fingerprint long", zip(signed_to_unsigned)), method
        ).collect()
    assert {key: key for key in signed_to_unsigned} | brute_force.components(
        edges
    ) == reference_groups(signed_to_unsigned, method.max_distance)


def test_keeps_exactly_one_row_per_group(spark, either_join):
    first, second, third, fourth = (
        " ".join(random_words(seed, 3000)) for seed in range(4)
    )
    rows = [
        (5, first),
        (3, f"{first} more"),
        (None, first),
        (7, second),
        (7, second),
        (7, third),
    ]
    rows += [(None, fourth), (None, fourth), (9, None), (8, "")]
    deduplicated_df = drop_near_duplicates(texts(spark, rows))
    expected = [(3, f"{first} more"), (7, second), (7, third), (None, fourth), (8, "")]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    groups_df = find_near_duplicate_groups(
        texts(spark, [(None, "a"), (2, "a"), (2, "a"), (None, "b")])
    )
    assert to_multiset(groups_df.drop("fingerprint")) == to_multiset(
        [(None, 2), (2, 2), (2, 2), (None, None)]
    )
    assert find_near_duplicate_groups(texts(spark, [])).collect() == []


def test_config_rejects_too_few_blocks():
    with pytest.raises(ValueError, match="more blocks"):
        SimHashConfig(max_distance=3, blocks=3)


def test_simhash_groups_query_matches_reference(spark, data_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_input_table(data_dir / "sf0.001", "documents")
    }
    expected = (
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_groups(fingerprints).items()
    )
    assert to_multiset(
        queries.simhash_groups(spark, str(data_dir / "sf0.001"))
    ) == to_multiset(expected)
