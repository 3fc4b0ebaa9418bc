import math

import numpy as np
import pytest

from playmetrics.llm.embedding_dedup import find_embedding_duplicates, principal_axes
from tests.llm.support import (
    make_df,
    reference_connected_components,
    with_extra_columns,
)
from tests.support import sort_rows, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors, threshold):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= threshold) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = reference_connected_components(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(normalized))
    ]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "tile_rows"),
    [(24, 0.95, 100), (3, 0.995, None), (64, 0.8, 8192)],
)
def test_link_counts_and_groups_match_brute_force(
    spark, without_broadcasts, dimensions, threshold, tile_rows
):
    rng = np.random.default_rng(dimensions)
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
    base_vectors = (
        rng.normal(size=(500, dimensions)) * 0.8 ** np.arange(dimensions) @ rotation
    )
    noisy_copies = base_vectors[:200] + rng.normal(
        size=(200, dimensions)
    ) * 0.5 / math.sqrt(dimensions)
    cluster = base_vectors[0] + rng.normal(size=(300, dimensions)) * 0.01
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                noisy_copies,
                cluster,
                [base_vectors[1]] * 300,
                4 * base_vectors[:20],
            ]
        )
    )
    result = find_embedding_duplicates(
        make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())),
        threshold,
        tile_rows,
    )
    assert rows(result) == brute_force_dedup(vectors, threshold)


def test_first_principal_axis_matches_dominant_direction(spark):
    vectors = np.random.default_rng(0).normal([3, 0, 4], 0.2, (500, 3))
    axes = principal_axes(
        make_df(spark, VECTORS_SCHEMA, [*enumerate(vectors.tolist()), (-1, [1.0])])
    )
    assert axes.T @ axes == pytest.approx(np.eye(3))
    assert abs(axes[:, 0]) == pytest.approx([0.6, 0, 0.8], abs=0.01)


def test_handles_edge_case_vectors_ids_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    # Cosine similarity to the first vector is exactly 19 / 20 for the second and just below that for the third.
    boundary_rows = [
        (20, [1.0, 0, 0, 0, 0]),
        (21, [19.0, 5, 3, 2, 1]),
        (22, [19 - 1e-9, -5, -3, -2, -1]),
    ]
    extreme_rows = [
        (30, [1e300, 1e300]),
        (31, [1e-300, 1e-300]),
        (32, [1.0, 1.0, 0.0]),
        (33, [1.0] * 50_000),
    ]
    duplicate_and_null_ids = [(40, [-1.0]), (40, [-1.0]), (None, [-2.0]), (None, [5.0])]
    input_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [
            *enumerate(invalid_vectors),
            *boundary_rows,
            *extreme_rows,
            *duplicate_and_null_ids,
        ],
    )
    assert rows(
        find_embedding_duplicates(
            with_extra_columns(input_df, "digest", "n_links", "tile"), tile_rows=2
        )
    ) == sort_rows(
        [(n, 0, n, True) for n in (*range(12), 22, 32, 33)]
        + [(20, 1, 20, True), (21, 1, 20, False), (30, 1, 30, True), (31, 1, 30, False)]
        + [
            (40, 2, 40, True),
            (40, 2, 40, True),
            (None, 2, 40, False),
            (None, 0, None, True),
        ]
    )


def test_cluster_and_chain_spanning_many_blocks_match_brute_force(spark):
    rng = np.random.default_rng(0)
    # Each vector shifts a window of 30 ones by one position, so only adjacent vectors have similarity 29 / 30.
    chain = np.array(
        [np.roll(np.arange(400) < 30, shift) for shift in range(360)], float
    )
    cluster = rng.normal(size=400) + rng.normal(size=(1500, 400)) * 0.23
    vectors = rng.permutation(np.vstack([chain, cluster]))
    result = find_embedding_duplicates(
        make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())), tile_rows=1200
    )
    assert rows(result) == brute_force_dedup(vectors, 0.95)


def test_distinguishes_similarities_within_float32_error_of_threshold(spark):
    planes = np.linalg.qr(np.random.default_rng(0).normal(size=(300, 64, 2)))[0]
    cosines = 0.95 + np.resize([1e-12, -1e-12], (300, 1))
    vectors = np.vstack(
        [
            planes[..., 0],
            cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1],
        ]
    )
    result = find_embedding_duplicates(
        make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    )
    assert rows(result, "vec_id", "n_links") == [(n, 1 - n % 2) for n in range(600)]
