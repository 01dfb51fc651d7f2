"""Diff, merge and sample snapshots of the manual screening sheet."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, max_by, struct, when

from trialtide.functions.logic import fill_missing, first_match
from trialtide.functions.text import as_text
from trialtide.operators.joins import add_group_stats, full_join_all
from trialtide.operators.ranking import keep_first
from trialtide.operators.reshape import stack, union_labelled
from trialtide.operators.sampling import stratified_sample
from trialtide.plans.database.trials import deduplicate_by_trialid
from trialtide.sources.key_ranges import RangeTable
from trialtide.sources.raw import RawTables
from trialtide.sources.scratch import materialize
from trialtide.sources.small import literal_table
from trialtide.sources.store import Store

VERDICTS = ("clinical_trial", "covid", "withdrawn", "scd", "rcd")
MERGED_REVIEWS_TABLE = "manual_reviews"

_MERGED_REVIEWS_SCHEMA = (
    "trialid string, clinical_trial boolean, covid boolean, withdrawn boolean, scd date, rcd date, "
    "first_snapshot date, last_snapshot date, is_current boolean"
)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots, returning added trials, removed trials and changed verdicts."""
    raw = RawTables(spark, data_dir)
    snapshots = raw.read("manual_trials")
    snapshot_dates = raw.snapshot_days("manual_trials")
    keys = ["snapshot_date", "trialid"]
    reviews = keep_first(snapshots.dropna(subset="trialid"), keys, "row_no")
    values = struct(
        *(
            as_text(snapshots.schema[name]).alias(name)
            for name in ("trialid", *VERDICTS)
        )
    )

    # Small enough to broadcast: at most one row per snapshot date.
    next_dates = broadcast(
        literal_table(spark, pairwise(snapshot_dates), "snapshot_date date, next date")
    )
    previous = reviews.join(next_dates, "snapshot_date").withColumn(
        "snapshot_date", col("next")
    )
    current = reviews.filter(col("snapshot_date").isin(snapshot_dates[1:]))
    diffs = full_join_all(
        [
            previous.select(*keys, values.alias("old")),
            current.select(*keys, values.alias("new")),
        ],
        keys,
    ).filter("NOT old <=> new")

    change_type = first_match(
        {"added": isnull("old"), "removed": isnull("new")}, "changed"
    )
    fields = (
        {
            "field": name,
            "change": change_type,
            "old_value": col(f"old.{name}"),
            "new_value": col(f"new.{name}"),
        }
        for name in ("trialid", *VERDICTS)
    )
    return stack(diffs, fields, keep=keys).filter(
        "NOT old_value <=> new_value AND (change = 'changed' OR field = 'trialid')"
    )


def merge_snapshot(
    existing: DataFrame, snapshot: DataFrame, latest_date: date
) -> DataFrame:
    """Merge a snapshot into the existing reviews, preferring incoming rows when dates tie."""
    incoming = deduplicate_by_trialid(snapshot).selectExpr(
        "trialid",
        *VERDICTS,
        "snapshot_date AS first_snapshot",
        "snapshot_date AS last_snapshot",
    )
    combined = union_labelled(
        {True: incoming, False: existing.select(incoming.columns)}, "is_new"
    )
    merged = combined.groupBy("trialid").agg(
        *(
            max_by(name, struct("last_snapshot", "is_new")).alias(name)
            for name in VERDICTS
        ),
        F.min("first_snapshot").alias("first_snapshot"),
        F.max("last_snapshot").alias("last_snapshot"),
    )
    return merged.withColumn("is_current", col("last_snapshot") == latest_date)


def _get_merged_snapshots(store: Store) -> dict[date, str]:
    labels = (
        version.label.partition("_") for version in store.versions(MERGED_REVIEWS_TABLE)
    )
    return {
        date.fromisoformat(snapshot_date): digest for snapshot_date, _, digest in labels
    }


def read_merged_reviews(store: Store) -> DataFrame:
    """Read the reviews table as of the snapshots merged so far.

    Current reviews are stored with a null `last_snapshot`, which is filled in on read. This avoids
    rewriting a row and its file when a snapshot repeats a review unchanged.
    """
    stored = RangeTable(
        store, MERGED_REVIEWS_TABLE, _MERGED_REVIEWS_SCHEMA, "trialid"
    ).read()
    latest_date = max(_get_merged_snapshots(store), default=None)
    return stored.withColumn(
        "last_snapshot", fill_missing("last_snapshot", latest_date)
    )


def _find_rejected_reviews(snapshot: DataFrame) -> DataFrame:
    reasons = {
        "missing_trialid": isnull("trialid"),
        "repeated_trialid": expr("row_no > _first"),
    }
    reviews = add_group_stats(snapshot, "trialid", F.min("row_no").alias("_first"))
    return (
        reviews.withColumn("reason", first_match(reasons))
        .dropna(subset="reason")
        .drop("_first")
    )


def upsert_manual_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert unprocessed snapshots into the reviews table, one at a time.

    Each merge creates a table version labelled with the snapshot's date and file digest, so a
    snapshot that gains a file is reprocessed. Reviews missing from a later snapshot are retained
    with `is_current` false. Only files with a new, changed or removed review are rewritten.
    """
    raw = RawTables(spark, data_dir)
    store = Store(spark, out_dir)
    table = RangeTable(store, MERGED_REVIEWS_TABLE, _MERGED_REVIEWS_SCHEMA, "trialid")
    processed = _get_merged_snapshots(store)
    end_date = when(~col("is_current"), col("last_snapshot"))
    for snapshot_date, digest in sorted(
        raw.snapshot_digests("manual_trials").items() - processed.items()
    ):
        snapshot = raw.read("manual_trials").filter(
            col("snapshot_date") == snapshot_date
        )
        store.quarantine(
            f"{MERGED_REVIEWS_TABLE}/{snapshot_date}", _find_rejected_reviews(snapshot)
        )
        processed[snapshot_date] = digest
        merged = merge_snapshot(read_merged_reviews(store), snapshot, max(processed))
        table.upsert(
            merged.withColumn("last_snapshot", end_date), f"{snapshot_date}_{digest}"
        )
    return read_merged_reviews(store)


def second_review_sample(
    spark: SparkSession, data_dir: str, share: float = 0.05, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of screened trials for second review, stratified by registry."""
    reviews = deduplicate_by_trialid(RawTables(spark, data_dir).latest("manual_trials"))
    population = materialize(reviews.select("trialid", "row_no", "source_register"))
    return stratified_sample(population, "source_register", "trialid", share, seed)
