"""A binary bag-of-words classifier built on Spark ML, and its evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, concat_ws, count_if, expr, get, lit

from trialtide.functions.logic import typed_literal
from trialtide.operators.reshape import stack
from trialtide.sources.scratch import new_scratch_path
from trialtide.sources.small import literal_table

_N_FEATURES = 1 << 14
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 10_000
# The L2 penalty corresponds to a fixed prior, so `regParam` scales inversely with the row count.
_PRIOR_PRECISION = 3.0


def tokens(texts: Sequence[str], values: Mapping[str, Column]) -> Column:
    """Build `tokens` from the words in `texts` and from `values`, prefixed by their source name."""
    word_tokens = (
        expr(
            rf"""transform(regexp_extract_all(lower(coalesce({name}, '')), r'\p{{L}}+', 0),
                           word -> concat('{name}:', word))"""
        )
        for name in texts
    )
    value_tokens = (
        concat_ws("=", lit(name), col.cast("string")) for name, col in values.items()
    )
    return concat(array(*value_tokens), *word_tokens).alias("tokens")


def _add_hashed_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_N_FEATURES, binary=True, inputCol="tokens", outputCol="features"
    )
    return hashing_tf.transform(df)


@dataclass(frozen=True)
class TokenClassifier:
    """Logistic regression on hashed `tokens`. Classes are the training labels cast to strings.

    With fewer than two classes, no model is trained and `model` is None.
    """

    spark: SparkSession
    classes: list[str]
    model: LogisticRegressionModel | None
    n_iterations: int = 0

    @classmethod
    def fit(cls, examples: DataFrame, label_col: str) -> TokenClassifier:
        """Train to convergence on all rows, which must have `tokens` and a binary label.

        The model is dense, so use `naive_bayes` for multiclass problems.
        """
        label_str = F.col(label_col).cast("string")
        class_counts = dict(examples.groupBy(label_str).count().take(3))
        classes = sorted(class_counts)
        n_rows = sum(class_counts.values())
        if len(classes) > 2:
            raise ValueError(f"{label_col} has more than two values, such as {classes}")
        if len(classes) < 2:
            return cls(examples.sparkSession, classes, None)
        class_index = (label_str == classes[1]).cast("double")
        estimator = LogisticRegression(
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            regParam=_PRIOR_PRECISION / n_rows,
            standardization=False,
        )
        train_df = _add_hashed_features(
            examples.select("tokens", class_index.alias("label"))
        )
        fitted_model = estimator.fit(train_df)
        path = new_scratch_path(examples.sparkSession)
        # The training summary references the session, which is not serializable once it has
        # observed any metrics. Saving and reloading the model drops the summary.
        fitted_model.save(path)
        model = LogisticRegressionModel.load(path)
        return cls(
            examples.sparkSession, classes, model, fitted_model.summary.totalIterations
        )

    def fit_summary(self) -> DataFrame:
        """Return one row with a newly fitted model's class count, iterations and convergence."""
        row = len(self.classes), self.n_iterations, self.n_iterations < _MAX_ITERATIONS
        return literal_table(
            self.spark, [row], "n_classes int, n_iterations int, converged boolean"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TokenClassifier:
        """Load a classifier written by `save`."""
        classes = spark.read.parquet(f"{path}/classes").first()["classes"]
        model = (
            LogisticRegressionModel.load(f"{path}/model") if len(classes) > 1 else None
        )
        return cls(spark, classes, model)

    def save(self, path: str) -> None:
        """Save the classifier to a new directory."""
        classes = literal_table(self.spark, [(self.classes,)], "classes array<string>")
        classes.write.parquet(f"{path}/classes")
        if self.model:
            self.model.save(f"{path}/model")

    def with_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted class, or null if there were no training rows."""
        scored = self._scored(df) if self.model else df.withColumn("prediction", lit(0))
        predicted = get(
            typed_literal(self.classes, "array<string>"),
            F.col("prediction").cast("int"),
        )
        return scored.select(*df.columns, predicted.alias(output_col))

    def with_chance(
        self, df: DataFrame, target_class: str, output_col: str
    ) -> DataFrame:
        """Add the predicted probability of `target_class`, or 0.5 without any training rows."""
        if not self.model or target_class not in self.classes:
            default_probability = (
                float(target_class in self.classes) if self.classes else 0.5
            )
            return df.withColumn(output_col, lit(default_probability))
        probability = vector_to_array(F.col("probability"))[
            self.classes.index(target_class)
        ]
        return self._scored(df).select(*df.columns, probability.alias(output_col))

    def _scored(self, df: DataFrame) -> DataFrame:
        return self.model.transform(_add_hashed_features(df))


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row of `n_true`, `n_false` and `auc`. AUC is null unless both classes occur."""
    n_true, n_false = df.agg(count_if(label_col), count_if(~F.col(label_col))).first()
    auc = None
    if n_true and n_false:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol=label_col
        )
        auc = evaluator.evaluate(
            df.withColumn(label_col, F.col(label_col).cast("double"))
        )
    schema = "n_true bigint, n_false bigint, auc double"
    return literal_table(df.sparkSession, [(n_true, n_false, auc)], schema)


def compute_class_metrics(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the label count, prediction count, precision and recall for each class."""
    projections = [
        {label_col: F.col(label_col), "is_label": True},
        {label_col: F.col(prediction_col), "is_label": False},
    ]
    flagged = df.withColumn("is_right", F.col(label_col) == F.col(prediction_col))
    return (
        stack(flagged, projections, keep="is_right")
        .dropna(subset=label_col)
        .groupBy(label_col)
        .agg(
            expr("count_if(is_label) AS n_labelled"),
            expr("count_if(NOT is_label) AS n_predicted"),
            expr(
                "try_divide(count_if(is_right) / 2, count_if(NOT is_label)) AS precision"
            ),
            expr("try_divide(count_if(is_right) / 2, count_if(is_label)) AS recall"),
        )
    )
