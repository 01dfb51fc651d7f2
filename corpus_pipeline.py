"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return the columns of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from trialtide.llm import jobs, line_templates, mixing, near_duplicates, quality
from trialtide.llm.runtime import materialize_with_shuffle_cleanup
from trialtide.sources.scratch import release

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table in `sf_dir`.

    Null text is scored as an empty string, and duplicate rows get the same score. If there are no
    labels, all rows are kept.
    """
    score = quality.quality_score("text", jobs.quality_model(docs, sf_dir))
    return docs.select(DOCUMENT_COLUMNS).filter(score >= jobs.MIN_QUALITY)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring template lines from all but their first document and recompute `n_chars`.

    The same lines are removed from a document and its exact and near duplicates, so the next stage
    can still match them. Documents left blank by the removal are dropped. Null and empty texts
    pass through unchanged.
    """
    stripped_df = line_templates.drop_recurring_lines(
        docs.select(DOCUMENT_COLUMNS), keep_first=True
    )
    filtered_df = stripped_df.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per cluster of exact and near duplicates, plus rows with no ID or text."""
    return near_duplicates.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so each source meets its target share of words.

    A document sampled twice yields two identical rows. Null is treated as its own source, and a
    source with no words contributes no rows.
    """
    return mixing.mix_documents(
        docs.select(DOCUMENT_COLUMNS), jobs.source_weights(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences; `doc_offset` distinguishes copies of a document.

    Null or empty text is encoded as a single end-of-document token.
    """
    return jobs.training_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result in the shared directory.

    Every stage accepts texts of any length, drops input columns that are not in the `documents`
    schema, and returns an empty result for empty input.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
