"""Streaming join of verified publications with manual search results."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, explode, expr

from trialtide.operators.joins import lookup_join, tiled_join
from trialtide.operators.reshape import stack, union_labelled
from trialtide.sources.increments import AppendTable
from trialtide.sources.raw import RawTables
from trialtide.sources.small import collect_distinct_dates
from trialtide.sources.store import Store
from trialtide.streaming.runner import FILES_PER_BATCH, run_available_now

MATCH_WINDOW_DAYS = 90

_JOIN_KEYS = ["matched_on", "identifier"]
_MATCH_SCHEMA = "verified_row_no bigint, manual_row_no bigint, matched_on string, trialid string, trn_1 string"


def _unpivot_identifiers(entries: DataFrame) -> DataFrame:
    projections = (
        {"matched_on": k, "identifier": col(k).cast("string")} for k in ("doi", "pmid")
    )
    return stack(
        entries.selectExpr("*", "struct(*) AS entry"), projections, keep="entry"
    ).dropna()


def find_new_matches(
    history_df: DataFrame, new_df: DataFrame, window_days: int
) -> DataFrame:
    """Return the matches that have a new entry on at least one side."""
    new_df = _unpivot_identifiers(new_df)
    history_df = lookup_join(
        _unpivot_identifiers(history_df),
        new_df.select(_JOIN_KEYS).distinct(),
        _JOIN_KEYS,
        "semi",
    )
    entries = union_labelled({True: new_df, False: history_df}, "is_new")
    is_new_join_key = explode(
        expr("if(is_new, array(true, false), array(true))")
    ).alias("is_new")
    verified = entries.filter("entry.origin = 'verified'").select(
        *_JOIN_KEYS, is_new_join_key, expr("entry AS v")
    )
    manual = entries.filter("entry.origin = 'manual'").withColumnRenamed("entry", "m")
    return (
        tiled_join(verified, manual, [*_JOIN_KEYS, "is_new"])
        .filter("matched_on = 'doi' OR (v.doi = m.doi) IS NOT TRUE")
        .filter(datediff("m.snapshot_date", "v.snapshot_date").between(0, window_days))
        .selectExpr(
            "v.row_no AS verified_row_no",
            "m.row_no AS manual_row_no",
            "matched_on",
            "m.number AS trialid",
            "v.number AS trn_1",
        )
    )


def _get_days_in_window(days: list[date], window_days: int) -> list[date]:
    """Return all dates within `window_days` of any of the given dates, sorted."""
    offsets = range(-window_days, window_days + 1)
    return sorted({day + timedelta(offset) for day in days for offset in offsets})


def stream_verified_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    window_days: int = MATCH_WINDOW_DAYS,
) -> DataFrame:
    """Join verified and manual entries on DOI or PMID, appending each pair exactly once.

    The manual snapshot must be dated 0 to `window_days` days after the verified one, but either
    may arrive first and arbitrarily late. A stream-stream join would need unbounded state for
    both inputs, with one task per key. Instead, incoming entries are stored in a history table
    that each micro-batch is joined to, with skewed identifiers spread across many tasks. A pair
    is emitted by the batch in which its second entry arrives.
    """
    raw = RawTables(spark, data_dir)
    store = Store(spark, out_dir)
    sources = {
        "verified": ("verified_results", "trn_1"),
        "manual": ("manual_results", "trialid"),
    }
    streams = {
        origin: raw.stream(table, files_per_batch).select(
            "row_no", "snapshot_date", "doi", "pmid", col(trial_id_col).alias("number")
        )
        for origin, (table, trial_id_col) in sources.items()
    }
    entries = union_labelled(streams, "origin")
    history_table = AppendTable(store, "arrived_entries", entries.schema)
    matches_table = AppendTable(store, "verified_matches", _MATCH_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        days = collect_distinct_dates(batch_df, "snapshot_date")
        new_df = history_table.append(
            batch_df.sortWithinPartitions("snapshot_date"), batch_no, days
        )
        candidate_days = _get_days_in_window(days, window_days)
        in_window = col("snapshot_date").between(
            min(candidate_days, default=None), max(candidate_days, default=None)
        )
        history_df = history_table.read(batch_no, candidate_days).filter(in_window)
        matches_table.append(
            find_new_matches(history_df, new_df, window_days), batch_no
        )

    run_available_now(store, {"verified_matches": (entries, process_batch)})
    return matches_table.read()
