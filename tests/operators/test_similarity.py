import math
import random
from collections import Counter

import pytest

from tests.support import assert_rows
from trialtide.operators import similarity
from trialtide.operators.joins import TILE_ROWS_SETTING
from trialtide.operators.similarity import top_matches

TEXTS_SCHEMA = "doc int, text string"


@pytest.mark.parametrize("min_score", [0.3, 0.8])
def test_top_matches_equal_the_full_cosine_of_every_pair(table, configure, min_score):
    configure({TILE_ROWS_SETTING: "5"})
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(80) for _ in range(20 // (n + 1) + 1)]
    base_docs = [rng.sample(vocabulary, 28) for _ in range(15)]
    queries, candidates = (
        [
            frozenset(rng.choice(base_docs) + rng.sample(vocabulary, n % 6))
            for n in range(60)
        ]
        for _ in range(2)
    )
    word_sets = {*queries, *candidates}
    assert min(map(len, word_sets)) >= 12
    doc_freq = Counter(word for word_set in word_sets for word in word_set)

    def sum_weights(words):
        return sum(
            math.ceil(math.log1p(len(word_sets) / doc_freq[word]) ** 2 * 1000)
            for word in words
        )

    expected = []
    for doc, query in enumerate(queries):
        cosine_scores = (
            sum_weights(query & c) / math.sqrt(sum_weights(query) * sum_weights(c))
            for c in candidates
        )
        ranked = sorted(
            (-score, match)
            for match, score in enumerate(cosine_scores)
            if score >= min_score
        )
        expected += [
            (doc, match, -score, rank)
            for rank, (score, match) in enumerate(ranked[:3], 1)
        ]
    input_dfs = (
        table(enumerate([*map(" ".join, docs), None, "?!"]), TEXTS_SCHEMA)
        for docs in (queries, candidates)
    )
    assert any(score == 1.0 for _, _, score, _ in expected)
    assert_rows(top_matches(*input_dfs, k=3, min_score=min_score), expected)


def test_common_word_cutoff_does_not_change_scores(table, configure, monkeypatch):
    monkeypatch.setattr(similarity, "_COMMON_WORDS", 10)
    test_top_matches_equal_the_full_cosine_of_every_pair(table, configure, 0.5)


def test_pairs_below_min_score_are_not_shuffled_or_written(table, traffic):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(80)]
    texts = [" ".join(rng.sample(vocabulary, 12)) for _ in range(1000)]
    input_dfs = (
        table(enumerate(docs), TEXTS_SCHEMA) for docs in (texts[:500], texts[499:])
    )
    with traffic() as metrics:
        assert_rows(top_matches(*input_dfs, k=3, min_score=0.8), [(499, 0, 1.0, 1)])
    assert metrics["shuffled_rows"] + metrics["written_rows"] < 40 * len(texts)
