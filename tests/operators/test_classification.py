import pytest
from pyspark.sql.functions import count

from tests.support import assert_rows
from trialtide.operators.classification import (
    TokenClassifier,
    compute_class_metrics,
    tokens,
)


@pytest.fixture
def examples(table):
    rows = [("red apple", "fruit"), ("green leek", "vegetable")] * 10 + [
        (None, "fruit")
    ]
    return table(rows, "text string, kind string").select("kind", tokens(["text"], {}))


def test_classifier_predicts_correctly_after_save_and_load(spark, examples, tmp_path):
    TokenClassifier.fit(examples, "kind").save(str(tmp_path / "model"))
    restored = TokenClassifier.load(spark, str(tmp_path / "model"))
    assert (
        restored.with_prediction(examples, "guess").filter("guess = kind").count() == 21
    )


@pytest.mark.parametrize(
    ("training", "guess", "chance"),
    [("kind = 'fruit'", "fruit", 1.0), ("false", None, 0.5)],
)
def test_single_class_or_empty_training_set_predicts_constant(
    examples, training, guess, chance
):
    model = TokenClassifier.fit(examples.filter(training), "kind")
    scored = model.with_chance(
        model.with_prediction(examples, "guess"), "fruit", "chance"
    )
    assert_rows(scored.select("guess", "chance").distinct(), [(guess, chance)])


def test_precision_and_recall_per_class(table):
    df = table(
        [("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "kind string, guess string"
    )
    assert_rows(
        compute_class_metrics(df, "kind", "guess"),
        [("a", 2, 1, 1.0, 0.5), ("b", 1, 3, 1 / 3, 1.0), ("c", 1, 0, None, 0.0)],
    )


def test_fit_converges_and_rejects_more_than_two_labels(table, examples):
    assert TokenClassifier.fit(examples, "kind").fit_summary().first().converged
    with pytest.raises(ValueError, match="more than two"):
        TokenClassifier.fit(
            examples.union(table([("nut", [])], examples.schema)), "kind"
        )


def test_fit_and_predict_work_in_session_with_observed_metrics(examples, store):
    store.save("examples", examples, counts={"n_rows": count("*")})
    predictions = TokenClassifier.fit(examples, "kind").with_prediction(
        examples, "guess"
    )
    assert predictions.filter("guess = kind").count() == 21
