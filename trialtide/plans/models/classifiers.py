"""Classifiers trained on manual labels to rank the screening queue and pre-fill result types.

One fifth of the labelled rows is held out as a test set, which is scored but never trained on.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, log10, rint, year

from trialtide.functions.logic import ColumnOrName, as_column, first_match
from trialtide.functions.parsing import parse_number
from trialtide.operators.classification import (
    TokenClassifier,
    area_under_roc,
    compute_class_metrics,
    tokens,
)
from trialtide.operators.joins import lookup_join
from trialtide.operators.naive_bayes import fit_naive_bayes, predict_labels
from trialtide.plans.database.trials import deduplicate_by_trialid
from trialtide.sources.raw import RawTables
from trialtide.sources.scratch import materialize
from trialtide.sources.store import Store

SCREENING_MODEL = "models/manual_screening"
PUBLICATION_TYPE_MODEL = "models/publication_type"

_HOLDOUT_MODULUS = 5
_SCORE_DIGITS = 6


def _split(label_col: str, split_key: ColumnOrName) -> Column:
    is_test = as_column(split_key) % _HOLDOUT_MODULUS == 0
    return first_match(
        {"unlabelled": isnull(label_col), "test": is_test}, "train"
    ).alias("split")


def tokenize_record() -> Column:
    """Build the screening model's feature tokens from an export record."""
    return tokens(
        texts=["public_title"],
        values={
            "study_type": col("study_type"),
            "phase": col("phase"),
            "status": col("recruitment_status"),
            "register": col("source_register"),
            "year": year("date_registration"),
            "size": rint(log10(parse_number("target_enrollment"))),
        },
    )


def tokenize_publication() -> Column:
    """Build the publication type model's feature tokens from a publication."""
    identifiers = ("doi", "pmid", "cord_id")
    return tokens(
        ["title", "doi", "url"], {name: isnotnull(name) for name in identifiers}
    )


def score_records(model: TokenClassifier, records: DataFrame) -> DataFrame:
    """Add `score`, the probability that a record is a COVID-19 clinical trial given `tokens`."""
    scored = model.with_chance(records, "true", "score")
    return scored.withColumn("score", F.round("score", _SCORE_DIGITS))


def predict_manual_screening(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each trial's probability of passing manual screening; save the model and metrics."""
    raw = RawTables(spark, data_dir)
    store = Store(spark, out_dir)
    labels = deduplicate_by_trialid(raw.latest("manual_trials")).selectExpr(
        "trialid", "clinical_trial AND covid AS label"
    )
    records = deduplicate_by_trialid(raw.read("ictrp_trials")).join(
        labels, "trialid", "left"
    )
    examples = materialize(
        records.select("trialid", _split("label", "row_no"), "label", tokenize_record())
    )
    model = TokenClassifier.fit(examples.filter("split = 'train'"), "label")
    store.publish(SCREENING_MODEL, model.save)
    store.report("manual_screening_fit", model.fit_summary())

    scored = materialize(score_records(model, examples).drop("tokens"))
    store.report(
        "manual_screening",
        area_under_roc(scored.filter("split = 'test'"), "label", "score"),
    )
    return scored


def classify_publication_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the type of each verified publication; save the model and per-class metrics.

    Entries with the same DOI are assigned to the same split to prevent train/test leakage.
    """
    store = Store(spark, out_dir)
    publications = RawTables(spark, data_dir).latest("verified_results")
    first_row_by_doi = publications.groupBy("doi").agg(
        F.min("row_no").alias("first_row_no")
    )
    split = _split("pub_type", coalesce("first_row_no", "row_no"))
    examples = materialize(
        lookup_join(publications, first_row_by_doi, "doi").select(
            "row_no", split, "pub_type", tokenize_publication()
        )
    )
    train_set = examples.filter("split = 'train'")
    model = store.save(PUBLICATION_TYPE_MODEL, fit_naive_bayes(train_set, "pub_type"))
    predictions = predict_labels(examples, model, "row_no", "predicted_type")
    classified = materialize(predictions.drop("tokens"))
    test_set = classified.filter("split = 'test'")
    store.report(
        "publication_type",
        compute_class_metrics(test_set, "pub_type", "predicted_type"),
    )
    return classified
