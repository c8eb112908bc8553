"""Tests for near-duplicate vector search against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from namesake.llm.embeddings import CellSearchConfig, find_near_duplicate_vectors
from namesake.llm.kmeans import fit_centroids
from tests import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to each unit vector in ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )


def reference_result(vectors: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = {
        vec_id: vec_id for vec_id in range(len(vectors))
    } | brute_force.components(np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def test_counts_each_edge_once_across_tiles_cores_and_shared_cells(spark, either_join):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(60, 16)))
    clusters = [
        rotate_to_cosine(base[[center] * 60], cosine, rng)
        for center, cosine in ((0, 0.975), (0, 0.995), (1, 0.999))
    ]
    borderline = [rotate_to_cosine(base, cosine, rng) for cosine in (0.9499, 0.9501)]
    vectors = np.concatenate(
        [base, base[:9], base[:3], 7 * base[5:8], *clusters, *borderline]
    )
    config = CellSearchConfig(probes=8, stripe_rows=40, iterations=2)
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), config
    )
    assert to_multiset(result_df) == to_multiset(reference_result(vectors))


@pytest.mark.parametrize(
    "stripe_rows", [50, 1000], ids=["several stripes", "one stripe"]
)
def test_chain_stays_connected_across_tile_blocks(spark, stripe_rows):
    angles = np.random.default_rng(5).permutation(
        np.r_[np.linspace(0, 2, 120), np.linspace(3, 5, 30)]
    )
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    config = CellSearchConfig(
        probes=8, stripe_rows=stripe_rows, block_rows=7, iterations=1
    )
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), config
    )
    assert to_multiset(result_df) == to_multiset(reference_result(vectors))


def test_average_cell_fits_one_stripe_up_to_memory_limit():
    config = CellSearchConfig()
    for num_vectors in (1, 10**4, 10**6, 10**9):
        assert config.rows_per_stripe(
            num_vectors, 64
        ) >= num_vectors * config.probes / config.cells(num_vectors, 64)
    assert 8 * 1024 * config.rows_per_stripe(10**11, 1024) == config.max_stripe_bytes


@pytest.mark.parametrize("cosine", [0.977, 0.995], ids=["loose", "tight"])
def test_finds_all_edges_in_large_skewed_cluster(spark, cosine):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(1400, 64)))
    vectors = np.concatenate([base, rotate_to_cosine(base[[0] * 700], cosine, rng)])
    assert to_multiset(
        find_near_duplicate_vectors(
            make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
        )
    ) == to_multiset(reference_result(vectors))


def test_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(3000, 64)))
    vectors = np.concatenate([base, rotate_to_cosine(base, 0.9501, rng)])
    duplicates = (
        find_near_duplicate_vectors(
            make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
        )
        .filter("NOT kept")
        .collect()
    )
    assert all(
        row.component_id == row.vec_id - 3000 and row.n_links == 1 for row in duplicates
    )
    assert len(duplicates) >= 0.99 * 3000


def test_cell_assignment_uses_all_dimensions_for_less_common_vector_lengths(spark):
    rng = np.random.default_rng(4)
    base = l2_normalize(rng.normal(size=(1000, 256)))
    near_duplicates = base.copy()
    near_duplicates[:, :16] = -base[:, :16] / 10
    base[:, :16] /= 10
    vectors = [
        *base.tolist(),
        *near_duplicates.tolist(),
        *rng.normal(size=(2100, 16)).tolist(),
    ]
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors))
    )
    assert (
        result_df.filter("vec_id < 2000 AND component_id = vec_id - 1000").count()
        >= 990
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [-1.0, -1.0]),
        (23, [1.0, 1.0, 0.0]),
    ]
    valid_rows += [
        (24, [2.0, 2.0, 0.1]),
        (25, [1.0, -9.0]),
        (25, [1.0, -9.0]),
        (26, [1.0, 1.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            make_df(spark, VECTOR_SCHEMA, [*enumerate(invalid_vectors), *valid_rows]),
            "kept",
        )
    )
    expected_linked = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (23, 1, 23, True),
        (24, 1, 23, False),
        *[(25, 1, 25, True)] * 2,
    ]
    assert to_multiset(result_df) == to_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 26, None)),
            *expected_linked,
        ]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [1.0])]], ids=["empty", "no vector", "one vector"]
)
def test_handles_empty_and_single_row_input(spark, rows):
    assert find_near_duplicate_vectors(
        make_df(spark, VECTOR_SCHEMA, rows)
    ).collect() == [(1, 0, 1, True)] * len(rows)


def test_centroids_converge_to_cluster_directions(spark):
    rows = [([9.0, 1.0], 0), ([1.0, 2.0], 1), ([0.9, -0.1], 2), ([-1.0, 2.0], 3)]
    centroids = fit_centroids(
        make_df(spark, "vector array<double>, draw long", rows),
        cells=2,
        dimensions=2,
        iterations=2,
    )
    assert centroids == pytest.approx(np.eye(2))
