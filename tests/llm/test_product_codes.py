import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import write_tables
from tests.support import assert_rows, raw_rows
from trialtide.llm import jobs
from trialtide.llm.cover_tree import CoverTree
from trialtide.llm.product_codes import QuantizationConfig, compress_vectors

POINTS = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1, max_size=80
)


def brute_force_nearest(points, centroids):
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def brute_force_codes(rows):
    """Compute the expected job output using Lloyd's algorithm with brute-force assignment."""
    valid_rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    matrix = np.array(
        [[math.floor(4096 * x) for x in vector] for _, vector, _ in valid_rows]
    )
    codes, errors, components = [""] * len(valid_rows), 0, []
    for points in np.split(matrix, 8, axis=1):
        centroids = points[:16].copy()
        for _ in range(6):
            assignments, _ = brute_force_nearest(points, centroids)
            for cluster in set(assignments):
                centroids[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        assignments, sq_distances = brute_force_nearest(points, centroids)
        codes, errors = [
            f"{code}{cluster:02x}" for code, cluster in zip(codes, assignments)
        ], errors + sq_distances
        components += centroids.ravel().tolist()
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors.tolist()):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    return [
        (key, code, error, error_by_label[label], digest)
        for (key, _, label), code, error in zip(valid_rows, codes, errors.tolist())
    ]


@settings(max_examples=200)
@given(POINTS, POINTS, st.sampled_from([1, 4]))
def test_cover_tree_assignment_matches_brute_force(points, centroids, leaf_points):
    points, centroids = np.array(points), np.array(centroids[:5])
    tree = CoverTree.build(points, leaf_points)
    assignments, sq_distances = brute_force_nearest(points, centroids)
    assert np.array_equal(tree.nearest(centroids), (assignments, sq_distances))
    totals = [
        [(assignments == i).sum(), *points[assignments == i].sum(axis=0)]
        for i in range(len(centroids))
    ]
    assert tree.totals(centroids).tolist() == totals


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(
        np.random.default_rng(1).integers(-500, 500, (600, 3)), leaf_points=1
    )
    children = iter(tree.nodes[1:].tolist())
    for start, size, n_children, radius in tree.nodes.tolist():
        distances = np.linalg.norm(
            tree.points[start : start + size] - tree.points[start], axis=1
        )
        assert distances.max() == pytest.approx(radius)
        if n_children:
            starts, sizes, _, radii = zip(*(next(children) for _ in range(n_children)))
            assert starts[0] == start and sum(sizes) == size and max(radii) < radius
            centres = tree.points[list(starts)]
            pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert pairwise_distances[~np.eye(n_children, dtype=bool)].min() > max(
                radii
            )


def test_clusters_and_duplicates_are_assigned_as_whole_subtrees():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-4000, 4000, (16, 8))
    points = centroids[rng.integers(16, size=3000)] + rng.integers(-99, 99, (3000, 8))
    points[::3] = (centroids[0] + centroids[1]) // 2
    assignment = CoverTree.build(points).assign(np.vstack((centroids, centroids)))
    assert assignment.n_compared == 0 and len(assignment.starts) < 40


def test_job_matches_brute_force_kmeans(spark, sample_dir):
    rows = [
        (r["vec_id"], r["embedding"], r["label"])
        for r in raw_rows(sample_dir, "embeddings")
    ]
    assert_rows(jobs.compress_embeddings(spark, sample_dir), brute_force_codes(rows))


@pytest.mark.parametrize("n_sound", [3, 90])
def test_job_handles_invalid_embeddings_ties_and_null_labels(spark, tmp_path, n_sound):
    valid_vectors = np.random.default_rng(3).integers(-3, 4, (n_sound, 16)) / 8192
    rows = [
        (key - 5, vector, key % 3 or None)
        for key, vector in enumerate(valid_vectors.tolist())
    ]
    invalid_values = (None, math.nan, math.inf, -math.inf)
    rows += [
        (-9, None, 1),
        *((-10 - i, [x] + [0.5] * 15, 1) for i, x in enumerate(invalid_values)),
    ]
    result = jobs.compress_embeddings(spark, write_tables(tmp_path, embeddings=rows))
    assert_rows(result, brute_force_codes(rows))


def test_edge_case_rows_encode_consistently_across_block_sizes(table):
    rows = [
        *[(1, [0, 0, 9])] * 2,
        (2, [10, 10, -4]),
        (None, [13, 10, -1]),
        *(
            (3, vector)
            for vector in (None, [], [1, None, 1], [1] * 5000, [2**40, 0, 0])
        ),
    ]
    vectors = table(
        [(*row, "clash", "kept") for row in rows],
        "vec_id long, embedding array<long>, code string, row string",
    )
    for block_components in (1, 1000):
        config = QuantizationConfig(2, 3, 2, block_components)
        encoded, codebooks = compress_vectors(vectors, config, keep=["row", "code"])
        assert_rows(
            encoded.select("vec_id", "row", codebooks.decode("code"), "error"),
            [
                *[(1, "kept", [0, 0, 9], 0)] * 2,
                (2, "kept", [11, 10, -3], 2),
                (None, "kept", [11, 10, -3], 8),
                *[(3, "kept", None, None)] * 5,
            ],
        )


def test_fewer_dimensions_than_subspaces(table):
    encoded, _ = compress_vectors(
        table([(1, [5]), (2, [7])], "vec_id long, embedding array<long>")
    )
    assert_rows(encoded, [(1, bytes(8), 0), (2, b"\1" + bytes(7), 0)])


def test_empty_input(spark, tmp_path):
    assert jobs.compress_embeddings(spark, write_tables(tmp_path)).collect() == []
