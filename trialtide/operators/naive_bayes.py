"""A naive Bayes classifier that stores its model as a DataFrame to scale to any number of labels.

A label's score is its log frequency plus, for each token, the log ratio of the label's likelihood
with that token to its likelihood without it. The ratios are smoothed towards the label's prior
(Cestnik 1990), so an unseen token-label pair contributes zero and needs no row in the model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
)

from trialtide.operators.joins import lookup_join
from trialtide.operators.ranking import keep_first

# Added to every row at prediction time so that the majority label is always a candidate.
_BIAS_TOKEN = ""
# Fixed-point weights make sums and ties independent of Spark's aggregation order.
_WEIGHT_SCALE = 1_000_000


def _to_fixed_point(value: Column) -> Column:
    return F.round(value * _WEIGHT_SCALE).cast("long")


def fit_naive_bayes(
    training_df: DataFrame, label_col: str, smoothing: float = 10.0
) -> DataFrame:
    """Fit on rows with `tokens` and a label, returning the model as `token, label, prior, weight`.

    `smoothing` is the number of pseudo-observations in which a token is independent of the label.
    """
    examples = training_df.select(col(label_col).alias("label"), "tokens").dropna()
    label_counts = examples.groupBy("label").agg(count("*").alias("n_rows"))
    tokens = examples.select(explode(array_distinct("tokens")).alias("token"), "label")
    counts = lookup_join(
        tokens.groupBy("token", "label").count(), label_counts, "label"
    )
    top_label = label_counts.orderBy(desc("n_rows"), "label").limit(1)
    pseudocount = smoothing * col("n_rows") / max(examples.count(), 1)
    return counts.union(
        top_label.select(lit(_BIAS_TOKEN), "label", lit(0), "n_rows")
    ).select(
        "token",
        "label",
        _to_fixed_point(log("n_rows")).alias("prior"),
        _to_fixed_point(log1p(col("count") / pseudocount)).alias("weight"),
    )


def predict_labels(
    df: DataFrame, model: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add each row's highest-scoring label, or null if the model is empty.

    Rows must have `tokens` and a unique key. Ties are broken by ascending label.
    """
    tokens = df.select(
        key, explode(array_union("tokens", lit([_BIAS_TOKEN]))).alias("token")
    )
    score = F.max("prior") + F.sum("weight")
    scores = (
        lookup_join(tokens, model, "token", "inner")
        .groupBy(key, "label")
        .agg(score.alias("score"))
    )
    predictions = keep_first(scores, key, desc("score"), "label")
    return df.join(predictions.select(key, col("label").alias(output_col)), key, "left")
