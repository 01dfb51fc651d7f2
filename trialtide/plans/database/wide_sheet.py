"""Build a denormalized wide table of all trials with results, for use in spreadsheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from trialtide.operators.columns import relocate_by_suffix
from trialtide.operators.joins import bloom_prefilter
from trialtide.operators.ranking import with_group_row_number
from trialtide.operators.reshape import pivot_wider

SLOTS_PER_ROW = 5

_SHEET_KEY = ["id", "sheet_row"]
_RESULT_FIELDS = [
    "pub_type",
    "doi",
    "pmid",
    "cord_id",
    "url",
    "date_publication",
    "date_completion",
    "comments_results",
]


def _pivot_into_slots(
    df: DataFrame, position_col: str, fields: list[str], slots: int
) -> DataFrame:
    with_slots = df.withColumns(
        {
            "sheet_row": expr(f"({position_col} - 1) div {slots} + 1"),
            "slot": expr(f"int(({position_col} - 1) % {slots}) + 1"),
        }
    )
    return pivot_wider(with_slots, _SHEET_KEY, "slot", range(1, slots + 1), fields)


def wide_sheet(
    trials: DataFrame,
    registrations: DataFrame,
    results: DataFrame,
    slots: int = SLOTS_PER_ROW,
) -> DataFrame:
    """Return each trial's columns followed by its pivoted registrations and results.

    A trial with more than `slots` registrations or results overflows into additional rows. This
    keeps the schema fixed without truncating data, however many results a trial has.
    """
    linked_results = results.dropna(subset="id").withColumnRenamed(
        "comments", "comments_results"
    )
    numbered_results = with_group_row_number(
        linked_results, "id", ["row_no"], "n_result"
    )
    result_counts = linked_results.groupBy("id").agg(count("*").alias("_n_results"))
    candidate_registrations = bloom_prefilter(registrations, linked_results, "id")
    registration_counts = registrations.groupBy("id").agg(
        F.max("n_trn").alias("_n_numbers")
    )
    # Generate the output rows first to avoid shuffling the final wide rows.
    row_count_expr = f"(greatest(_n_results, _n_numbers) - 1) div {slots} + 1"
    base_rows = (
        trials.join(result_counts, "id")
        .join(registration_counts, "id", "left")
        .select(
            "id",
            expr(f"explode(sequence(1L, {row_count_expr})) AS sheet_row"),
            *trials.drop("id").columns,
        )
    )
    wide_registrations = _pivot_into_slots(
        candidate_registrations, "n_trn", ["trn", "registry"], slots
    )
    wide_results = relocate_by_suffix(
        _pivot_into_slots(numbered_results, "n_result", _RESULT_FIELDS, slots)
    )
    return base_rows.join(wide_registrations, _SHEET_KEY, "left").join(
        wide_results, _SHEET_KEY, "left"
    )
