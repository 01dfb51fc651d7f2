"""Jobs that run each operator on a directory of Parquet tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    get,
    lit,
    lower,
    sha2,
    try_sum,
)

from trialtide.llm import (
    best_fit,
    fill_in_middle,
    language_id,
    line_templates,
    mixing,
    near_duplicates,
    packing,
    product_codes,
    quality,
    url_filter,
    vector_search,
    warc,
)
from trialtide.llm.boosted_trees import Forest
from trialtide.llm.tokenization import Vocabulary
from trialtide.llm.url_filter import ALLOW, BLOCK, Rule
from trialtide.operators.joins import add_group_stats
from trialtide.operators.ranking import with_global_row_number
from trialtide.sources.files import escape_glob
from trialtide.sources.scratch import new_scratch_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, a single file or a directory of files, from `data_dir`."""
    return spark.read.parquet(f"{escape_glob(str(data_dir))}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, deduplicating payloads, and read back the record metadata."""
    warc_dir = out_dir or new_scratch_path(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    captures = warc.read_warc(spark, warc_dir, keep_payload=False, retry_reads=True)
    return warc.resolve_revisits(captures).select(
        col("source_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_id").cast("long").alias("refers_to"),
        "n_segments",
        "problem",
    )


def strip_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in 5+ documents and long lines repeated in 2+."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% and flagging the rest as `held_out`."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = language_id.fit_languages(docs.filter("NOT held_out"))
    predictions = language_id.identify_language(
        docs.select("doc_id", "held_out", "text"), model
    )
    return predictions.drop("text")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's token IDs and their CRC."""
    vocabulary = Vocabulary.load(
        "word_bpe_49k.json", end_id=1, by_word=True, folder=tokenizer_dir
    )
    return packing.pack_documents(docs, vocabulary).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_offset",
        "ids",
    )


def pack_corpus(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product of every 100th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", vector_search.quantize("embedding"))
    return vector_search.top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block decision and the matching rule for each page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, url_filter.RuleTrie(URL_RULES)).drop("url")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest ID in its cluster of exact and near duplicates."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def quality_model(docs: DataFrame, data_dir: str) -> Forest:
    """Train the quality classifier on two thirds of the labels, reserving the rest for testing."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.filter(~_in_fold(1, 3)))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality and flag the `held_out` fold.

    The `MIN_QUALITY` threshold is inclusive.
    """
    docs = read_table(spark, data_dir, "documents")
    score = quality.quality_score("text", quality_model(docs, data_dir))
    scored = docs.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources in code point order, nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight_index = ((col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return sources.select(
        "source", get(lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, source_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with output and restored text hashes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle.fill_in_middle(docs).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(fill_in_middle.restore("output", "form"), 256).alias("restored_sha256"),
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's 8-byte code, its quantization error and its label's total."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", vector_search.quantize("embedding", 4096))
    encoded, codebooks = product_codes.compress_vectors(vectors, keep=["label"])
    label_error = try_sum("error").alias("label_error")
    return add_group_stats(encoded.dropna(subset="code"), "label", label_error).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def pack_corpus_best_fit(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return best-fit packing positions, splitting only documents longer than 2048 tokens."""
    vocabulary = Vocabulary.load(
        "byte_bpe_50k.json",
        end_id=0,
        by_word=True,
        folder=tokenizer_dir,
        keeps_space=True,
    )
    return best_fit.pack_best_fit(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
