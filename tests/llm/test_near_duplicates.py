import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_words,
    generate_text,
    with_row_limit,
)
from tests.support import assert_rows, raw_rows
from trialtide.llm import jobs, near_duplicates, weighted_shingles
from trialtide.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from trialtide.llm.weighted_shingles import SketchConfig, compute_weighted_minhash


def brute_force_classes(texts: dict[int, str]) -> dict[int, int]:
    counts, inverted_index = {}, defaultdict(list)
    for key, text in texts.items():
        words = text.lower().split()
        counts[key] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in counts[key]:
            inverted_index[shingle].append(key)
    idf = {
        shingle: 1 + math.log(len(texts) / len(keys), len(texts))
        for shingle, keys in inverted_index.items()
    }
    totals = {
        key: sum(n * idf[shingle] for shingle, n in tf.items())
        for key, tf in counts.items()
    }
    classes = {key: key for key in texts}
    for a, b in {
        pair
        for keys in set(map(tuple, inverted_index.values()))
        for pair in combinations(keys, 2)
    }:
        shared = counts[a].keys() & counts[b].keys()
        overlap = sum(
            min(counts[a][shingle], counts[b][shingle]) * idf[shingle]
            for shingle in shared
        )
        if overlap / (totals[a] + totals[b] - overlap) >= 0.8:
            low, high = sorted((classes[a], classes[b]))
            classes = {
                key: low if class_id == high else class_id
                for key, class_id in classes.items()
            }
    return classes


@pytest.mark.parametrize("n_shingles", [3, 1500])
def test_minhash_collision_rate_approximates_weighted_jaccard(n_shingles):
    rng = np.random.default_rng(n_shingles)
    shingles = np.sort(rng.integers(0, 2**63, n_shingles).astype(np.uint64))
    weights_a, weights_b = rng.exponential(3, (2, n_shingles)).astype(np.float32)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    collisions = compute_weighted_minhash(
        shingles, weights_a, 4000
    ) == compute_weighted_minhash(shingles, weights_b, 4000)
    assert collisions.mean() == pytest.approx(similarity, abs=0.04)


def test_classes_match_brute_force_near_similarity_threshold(table):
    rng = random.Random(0)
    base = generate_text(1, 200)
    texts = [base] * 30 + [generate_text(seed, 200) for seed in range(2, 40)]
    for variant in range(40):
        edited_text = replace_words(
            base, *rng.sample(range(200), rng.randint(1, 6)), mark=f"v{variant}"
        )
        texts += [
            edited_text,
            replace_words(edited_text, rng.randrange(200), mark=f"w{variant}"),
        ]
    rng.shuffle(texts)
    expected = brute_force_classes(dict(enumerate(texts)))
    assert 45 < len(set(expected.values())) < 75
    docs = table(enumerate(texts), DOCUMENTS_SCHEMA)
    classes = near_duplicate_classes(
        docs, SketchConfig(chunk_bytes=20_000), tile_shingles=5000
    )
    assert_rows(classes, expected.items())


def test_deduplicates_edge_case_rows(table):
    long_text = generate_text(1, 100_000)
    rows = [
        (9, long_text, 8),
        (8, replace_words(long_text, 5, 99_000).upper(), 8),
        (7, f"{long_text[:300_000]} {generate_text(2, 60_000)}", 7),
        (1, None, 1),
        (2, None, 2),
        (3, "", 3),
        (4, " \n", 3),
        *[(5, "two words", 5)] * 2,
        (6, "Two\twords", 5),
        (10, "words two", 10),
        (None, "two words", None),
    ]
    docs = table(rows, f"{DOCUMENTS_SCHEMA}, class_id long")
    assert_rows(
        near_duplicate_classes(docs), [(key, class_id) for key, _, class_id in rows]
    )
    assert_rows(drop_near_duplicates(docs), {row for row in rows if row[0] == row[2]})


def test_id_with_multiple_texts_merges_their_classes(table):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in (1, 2, 3))
    rows = [
        (1, replace_words(text_a, 9)),
        (2, text_a),
        (3, text_b),
        (4, text_a),
        (4, text_b),
        (4, text_c),
    ]
    rows += [
        (5, text_b),
        (6, text_c),
        (7, replace_words(text_c, 9)),
        (8, replace_words(text_c, 9)),
    ]
    docs = table([*rows, (9, generate_text(4, 200))], DOCUMENTS_SCHEMA)
    assert_rows(near_duplicate_classes(docs), [*((key, 1) for key, _ in rows), (9, 9)])


def test_skewed_id_and_duplicate_rows_are_split_across_tasks(table, monkeypatch):
    for module, kernel in (
        (weighted_shingles, "_count_chunk"),
        (near_duplicates, "_link_tile"),
    ):
        monkeypatch.setattr(
            module, kernel, with_row_limit(getattr(module, kernel), 100)
        )
    base = generate_text(1, 300)
    rows = [(5, replace_words(base, position)) for position in range(300)] + [
        (7, generate_text(2, 300))
    ] * 300
    docs = table([*rows, (3, base), (8, generate_text(2, 300))], DOCUMENTS_SCHEMA)
    classes = near_duplicate_classes(
        docs, SketchConfig(chunk_bytes=50_000), tile_shingles=20_000
    )
    assert_rows(classes, [(3, 3), (8, 7), *[(5, 3), (7, 7)] * 300])


def test_job_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in raw_rows(sample_dir, "documents")}
    assert_rows(
        jobs.group_near_duplicates(spark, sample_dir),
        brute_force_classes(texts).items(),
    )


def test_empty_input(table):
    assert near_duplicate_classes(table([], DOCUMENTS_SCHEMA)).collect() == []
