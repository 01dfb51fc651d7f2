import math
import random
from collections import Counter

from pyspark.sql.functions import expr

from tests.support import assert_rows
from trialtide.operators.classification import tokens
from trialtide.operators.naive_bayes import fit_naive_bayes, predict_labels

EXAMPLES_SCHEMA = "id int, kind string, tokens array<string>"


def test_sparse_model_matches_brute_force_scoring(table):
    rng = random.Random(0)
    rows = [
        (i, rng.choice("aaaabbcd"), rng.sample("pqrstuvw", i % 4)) for i in range(200)
    ]
    label_counts = Counter(label for _, label, _ in rows[:60])
    token_counts = Counter(
        (token, label) for _, label, doc in rows[:60] for token in doc
    )

    def score_label(label, doc):
        prior = label_counts[label] / 60
        return prior * math.prod(
            (token_counts[token, label] + prior) / prior for token in doc
        )

    model = fit_naive_bayes(table(rows[:60], EXAMPLES_SCHEMA), "kind", smoothing=1)
    assert_rows(
        predict_labels(table(rows, EXAMPLES_SCHEMA), model, "id", "guess")[
            "id", "guess"
        ],
        [
            (i, max(sorted(label_counts), key=lambda label: score_label(label, doc)))
            for i, _, doc in rows
        ],
    )


def test_predicts_each_of_a_thousand_rare_labels(spark):
    label = expr("if(id < 5005, 'type ' || (id div 5), 'common')")
    features = dict.fromkeys(["journal", "link"], label)
    examples = spark.range(8000).select("id", label.alias("kind"), tokens([], features))
    model = fit_naive_bayes(examples, "kind")
    assert model.count() == 2 * 1002 + 1
    predictions = predict_labels(examples, model, "id", "guess")
    assert predictions.filter("guess = kind").count() == 8000


def test_empty_training_set_predicts_null(table):
    model = fit_naive_bayes(table([], EXAMPLES_SCHEMA), "kind")
    predictions = predict_labels(
        table([(1, None, ["p"])], EXAMPLES_SCHEMA), model, "id", "guess"
    )
    assert_rows(predictions.select("guess"), [(None,)])
