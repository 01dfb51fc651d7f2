"""Language-agnostic quality classifier using boosted trees over document-level text statistics."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from trialtide.llm import text_arrays
from trialtide.llm.boosted_trees import BoostingConfig, Forest, fit_forest
from trialtide.llm.runtime import make_text_udf
from trialtide.llm.text_arrays import segment_value_counts, segment_reduce

_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "beyond_ascii": bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\n",
    "full_stop": b".",
    "sentence_mark": _PUNCTUATION.encode(),
    "symbol": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))).encode(),
}


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, character, word and repetition features per text; all 0 if null or empty."""
    data, bounds = text_arrays.byte_view(texts)
    histograms = np.zeros((len(texts), 256), np.int64)
    for histogram, (start, stop) in zip(histograms, pairwise(bounds.tolist())):
        histogram[:] = np.bincount(data[start:stop], minlength=256)
    n_bytes = np.maximum(np.diff(bounds), 1)
    byte_probs = histograms / n_bytes[:, None]

    words = text_arrays.split_words(texts)
    n_words = np.maximum(np.diff(words.bounds), 1)
    word_counts = segment_value_counts(words.hashes, words.bounds)
    trigrams, trigram_bounds = text_arrays.shingle_hashes(words, 3)
    n_distinct_trigrams = np.diff(segment_value_counts(trigrams, trigram_bounds).bounds)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_reduce(np.add, values, words.bounds) / n_words

    return {
        "n_bytes": np.diff(bounds),
        "n_words": np.diff(words.bounds),
        **{
            f"{name}_share": histograms[:, list(byte_values)].sum(axis=1) / n_bytes
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_probs * np.log2(np.where(byte_probs > 0, byte_probs, 1))
        ).sum(axis=1),
        "mean_word_bytes": average_over_words(words.lengths),
        "longest_word_bytes": segment_reduce(np.maximum, words.lengths, words.bounds),
        "short_word_share": average_over_words(words.lengths <= 3),
        "distinct_word_share": np.diff(word_counts.bounds) / n_words,
        "top_word_share": segment_reduce(
            np.maximum, word_counts.counts, word_counts.bounds
        )
        / n_words,
        "distinct_triple_share": n_distinct_trigrams
        / np.maximum(np.diff(trigram_bounds), 1),
    }


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = 50_000,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train the classifier on at most `sample_rows` labeled documents, sampled by id hash.

    Only the sampled ids are broadcast, and only their features are collected to the driver. Labels
    other than 0 and 1, labels without a matching document and null ids are ignored. Duplicate rows
    count once, and conflicting labels resolve to 0 (low quality). With no labeled rows, every score
    is 0.5.
    """
    texts = docs.select(id_column, text_column).toDF("id", "text")
    doc_labels = labels.select(id_column, col(label_column).cast("double")).toDF(
        "id", "label"
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    sort_keys = xxhash64("id"), "id"
    sampled_labels = (
        doc_labels.join(texts, "id", "semi").orderBy(*sort_keys).limit(sample_rows)
    )
    extract_features = make_text_udf(
        lambda batch: pa.array(list(_feature_matrix(batch))), "array<double>"
    )
    with_features = texts.join(broadcast(sampled_labels), "id").withColumn(
        "features", extract_features("text")
    )
    sample = (
        with_features.drop("text")
        .distinct()
        .orderBy(*sort_keys, "features")
        .limit(sample_rows)
    )
    table = sample.toArrow()
    n_features = _feature_matrix(pa.array([""])).shape[1]
    matrix = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return fit_forest(matrix, table["label"].to_numpy(), boosting_config)


def quality_score(text: Column | str, model: Forest) -> Column:
    """Return the non-null probability that a text is high quality, without a shuffle.

    Null text is scored as an empty string, long texts are not truncated, and identical texts get
    identical scores. The model has a fixed size and is serialized with the tasks. The result is a
    column expression, so it cannot collide with existing columns. Empty input produces no scores.
    """
    return make_text_udf(
        lambda texts: pa.array(model.probabilities(_feature_matrix(texts))), "double"
    )(text)
