import numpy as np
import pytest

from tests.llm.corpus import sql_rows, write_tables
from tests.support import assert_rows
from trialtide.llm import ball_tree, job_sql, jobs, vector_search
from trialtide.llm.vector_search import top_inner_products

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def unbounded_thresholds(queries):
    return np.full(len(queries), ball_tree.NO_SCORE)


@pytest.mark.parametrize("spread", [1, 3, 1000, 2**29])
def test_tree_search_matches_brute_force(spread):
    points = np.random.default_rng(spread).integers(-spread, spread + 1, (300, 4))
    inner_products = points[:20] @ points.T
    result = ball_tree.BallTree(points, 5).search(
        points[:20], unbounded_thresholds(points[:20]), k=7
    )
    assert (
        result.rows.tolist()
        == np.argsort(-inner_products, axis=1, kind="stable")[:, :7].tolist()
    )
    assert (
        result.scores.tolist()
        == np.take_along_axis(inner_products, result.rows, axis=1).tolist()
    )


def test_bounds_and_score_thresholds_prune_candidates():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.integers(-999, 999, (20, 8)), 100, 0) + rng.integers(
        0, 9, (2000, 8)
    )
    queries = points[::100]
    tree = ball_tree.BallTree(points, leaf_size=16)
    baseline = tree.search(queries, unbounded_thresholds(queries), k=5)
    with_thresholds = tree.search(queries, baseline.scores[:, -1], k=5)
    assert with_thresholds.rows.tolist() == baseline.rows.tolist()
    assert with_thresholds.n_scored < baseline.n_scored < len(points) * len(queries) / 2


def test_sharded_blockwise_search_matches_brute_force(table):
    points = dict(enumerate(np.random.default_rng(1).integers(-2, 3, (60, 3)).tolist()))
    points |= dict.fromkeys(range(60, 90), [2, 2, 2]) | {
        90: [],
        91: [5],
        92: [1, 1, 1, 9],
    }
    edge_cases = [
        (None, [9, 9, 9]),
        (93, None),
        (94, [9, None, 9]),
        (91, [6]),
        (0, points[0]),
    ]
    vectors = table(
        [(*row, "clash") for row in [*points.items(), *edge_cases]],
        f"{VECTORS_SCHEMA}, score string",
    )
    expected = []
    for query_id, query in points.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, points[vec_id]))
            for vec_id in points
        }
        top_ids = sorted(
            set(points) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_rows(
        top_inner_products(vectors, vectors, k=4, shard_rows=20, block_rows=40),
        expected,
    )


def test_low_norm_shard_is_pruned_at_root():
    points = np.random.default_rng(0).integers(-9, 10, (500, 32))
    queries = points[:10]
    unreachable_thresholds = (
        np.linalg.norm(queries, axis=1) * np.linalg.norm(points, axis=1).max() + 2
    )
    assert (
        ball_tree.BallTree(points)
        .search(queries, unreachable_thresholds.astype(int), 3)
        .n_scored
        == 0
    )


def test_each_vector_is_indexed_once_regardless_of_block_count(
    spark, table, monkeypatch
):
    n_indexed = spark.sparkContext.accumulator(0)

    class CountingSearch(vector_search._ShardSearch):
        def _shards(self, batches):
            for shard in super()._shards(batches):
                n_indexed.add(len(shard))
                yield shard

    monkeypatch.setattr(vector_search, "_ShardSearch", CountingSearch)
    points = np.random.default_rng(2).integers(-50, 51, (240, 5))
    vectors = table(enumerate(points.tolist()), VECTORS_SCHEMA)
    result = top_inner_products(
        vectors, vectors, 3, skip_own_id=False, shard_rows=20, block_rows=50
    )
    top_ids = np.argsort(-points @ points.T, axis=1, kind="stable")[:, :3].tolist()
    assert_rows(
        result.drop("score"),
        [
            (query_id, rank, vec_id)
            for query_id, ids in enumerate(top_ids)
            for rank, vec_id in enumerate(ids, 1)
        ],
    )
    assert n_indexed.value == len(points)


def test_job_skips_invalid_vectors_and_clamps_overflowing_scores(spark, tmp_path):
    vectors = [
        [1.0, -0.0001],
        [0.5, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [None, 1.0],
        None,
        [1e30, 0],
    ]
    result = jobs.nearest_embeddings(
        spark, write_tables(tmp_path, embeddings=enumerate(vectors))
    )
    assert_rows(result, [(0, 1, 6, 2**63 - 1), (0, 2, 1, 1024 * 512 - 1024)])


def test_job_matches_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, job_sql.NEAREST_EMBEDDINGS_SQL)
    assert_rows(jobs.nearest_embeddings(spark, sample_dir), expected)


def test_no_vectors(table):
    assert (
        top_inner_products(
            table([(1, [1])], VECTORS_SCHEMA), table([], VECTORS_SCHEMA)
        ).collect()
        == []
    )
