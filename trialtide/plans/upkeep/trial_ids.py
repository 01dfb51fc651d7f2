"""Assign surrogate trial IDs that remain stable across incremental loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trialtide.operators.ranking import assign_ids
from trialtide.plans.database.trials import ID_DIGITS, ID_PREFIX
from trialtide.sources.increments import AppendTable
from trialtide.sources.raw import RawTables
from trialtide.sources.store import Store

LOAD_BOUNDARIES = (date(2020, 4, 1), date(2020, 6, 1))


def get_id_table(store: Store) -> AppendTable:
    """Return the table of assigned IDs. Each load appends its new IDs atomically."""
    return AppendTable(store, "trial_ids", "trialid string, id string, round_no int")


def register_trials(id_table: AppendTable, export: DataFrame, load_no: int) -> None:
    """Assign the next available IDs to the export's new trials, in order of first appearance."""
    existing = id_table.read()
    incoming = export.groupBy("trialid").agg(F.min("row_no").alias("row_no")).dropna()
    new_trials = incoming.join(existing, "trialid", "anti")
    with_ids = assign_ids(
        new_trials, ["row_no"], ID_PREFIX, ID_DIGITS, after=existing.count()
    )
    id_table.append(with_ids.select("trialid", "id", lit(load_no).alias("round_no")))


def extend_trial_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boundaries: Sequence[date] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Load the export incrementally, preserving previously assigned trial IDs.

    Runs one load for the records registered before each boundary, then a final load of all records.
    """
    export = RawTables(spark, data_dir).read("ictrp_trials")
    id_table = get_id_table(Store(spark, out_dir))
    batches = [
        *(
            export.filter(col("date_registration") < boundary)
            for boundary in boundaries
        ),
        export,
    ]
    for load_no, batch in enumerate(batches, 1):
        register_trials(id_table, batch, load_no)
    return id_table.read()
