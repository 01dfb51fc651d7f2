import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, write_tables
from tests.support import assert_rows, raw_rows
from trialtide.llm import jobs
from trialtide.llm.boosted_trees import BoostingConfig, fit_forest
from trialtide.llm.quality import document_statistics, fit_quality_model, quality_score


def test_forest_learns_xor_and_vectorized_traversal_matches_reference():
    matrix = np.random.default_rng(0).normal(size=(3000, 3))
    labels = (matrix[:, 0] > 0.5) ^ (matrix[:, 1] > -0.3)
    forest = fit_forest(matrix[:2000], labels[:2000].astype(float))
    assert np.mean((forest.probabilities(matrix[2000:]) > 0.5) == labels[2000:]) > 0.98

    for row in matrix[:5]:
        margin, n_leaves = forest.base, 2**forest.depth
        for tree_offset in range(0, len(forest.leaves), n_leaves):
            node = 1
            while node < n_leaves:
                node += node + (
                    row[forest.features[tree_offset + node]]
                    > forest.thresholds[tree_offset + node]
                )
            margin += forest.leaves[tree_offset + node - n_leaves]
        assert forest.probabilities(row[None])[0] == pytest.approx(
            1 / (1 + np.exp(-margin))
        )


@pytest.mark.parametrize("seed", range(5))
def test_histogram_split_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(30, size=(200, 4)).astype(float)
    labels = rng.random(200) < 0.4
    prior = (labels.sum() + 1) / (len(labels) + 2)

    def score_leaf(leaf_labels):
        return (prior - leaf_labels).sum() ** 2 / (
            len(leaf_labels) * prior * (1 - prior) + 1
        )

    split_masks = [column <= value for column in matrix.T for value in set(column)]
    best_mask = max(
        split_masks,
        key=lambda is_left: score_leaf(labels[is_left]) + score_leaf(labels[~is_left]),
    )
    stump = fit_forest(matrix, labels.astype(float), BoostingConfig(n_trees=1, depth=1))
    assert np.array_equal(
        matrix[:, stump.features[1]] <= stump.thresholds[1], best_mask
    )


def test_document_statistics_match_known_values():
    statistics = document_statistics(pa.array(["Go go go go\n#12345", None, ""]))
    expected = {
        "n_words": 5,
        "digit_share": 5 / 18,
        "symbol_share": 1 / 18,
        "longest_word_bytes": 6,
        "top_word_share": 0.6,
        "distinct_word_share": 0.6,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1:].any() for values in statistics.values())


def test_training_and_scoring_handle_edge_case_rows(table):
    # The low-quality texts are synthetic: ordinary words with symbols appended.
    clean_texts = [generate_text(seed, 20 + seed) for seed in range(30)]
    noisy_texts = [text.replace(" ", "$$$ ") for text in clean_texts]
    rows = [
        *enumerate(clean_texts + noisy_texts),
        (0, clean_texts[0]),
        (None, clean_texts[1]),
        (60, None),
    ]
    labels = [(key, int(key < 30)) for key in range(62)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
    ]
    docs = table([(*row, "clash") for row in rows], f"{DOCUMENTS_SCHEMA}, label string")
    model = fit_quality_model(
        docs, table(labels, "doc_id long, quality int"), sample_rows=50
    )

    noisy_suffix_text = generate_text(1, 1000) + generate_text(2, 200_000).replace(
        " ", "$$$ "
    )
    texts = table(
        enumerate([generate_text(99, 40), noisy_suffix_text, None, ""]),
        DOCUMENTS_SCHEMA,
    )
    clean_score, noisy_score, null_score, empty_score = (
        row[0] for row in texts.select(quality_score("text", model)).collect()
    )
    assert (
        clean_score > 0.9 and noisy_score < 0.1 and 0 <= null_score == empty_score <= 1
    )


def test_held_out_labels_are_predicted(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in raw_rows(sample_dir, "labels")}
    rows = jobs.score_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_no_labels_and_no_documents(spark, tmp_path):
    unlabelled = jobs.score_quality(
        spark, write_tables(tmp_path, documents=[(1, "text")])
    )
    assert_rows(unlabelled.drop("held_out"), [(1, 0.5, 1)])
    assert jobs.score_quality(spark, write_tables(tmp_path)).collect() == []
