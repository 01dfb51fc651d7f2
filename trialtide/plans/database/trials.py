"""Build one row per trial with its export record, first scrape, manual review and flags."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, struct, when

from trialtide.functions.identifiers import scrape_key
from trialtide.functions.logic import is_in, is_true
from trialtide.functions.text import contains_any, prefix_pad
from trialtide.operators.checks import require_no_violations
from trialtide.operators.columns import derive_columns
from trialtide.operators.joins import (
    add_group_stats,
    left_join,
    lookup_join,
    bloom_prefilter,
)
from trialtide.operators.ranking import keep_first, with_global_row_number
from trialtide.plans.database.registries import RegistryDirectory
from trialtide.protocol import (
    INTERVENTION_TYPES,
    WITHDRAWN_STATUS,
    WITHDRAWN_TITLE_MARKERS,
    Protocol,
)
from trialtide.sources.scratch import materialize
from trialtide.sources.store import Store

ID_PREFIX = "tri"
ID_DIGITS = 5


def deduplicate_by_trialid(df: DataFrame) -> DataFrame:
    """Return the first row for each non-null `trialid`, as ordered by `row_no`."""
    return keep_first(df.dropna(subset="trialid"), "trialid", "row_no")


def find_rejected_records(export: DataFrame) -> DataFrame:
    """Return export records rejected for a missing or duplicate `trialid`, with a `reason`."""
    # Find the duplicate keys first to avoid shuffling the text columns of all other records.
    duplicate_keys = materialize(export.groupBy("trialid").count().filter("count > 1"))
    content = struct(*export.drop("row_no").columns)
    duplicates = add_group_stats(
        materialize(
            lookup_join(
                bloom_prefilter(export, duplicate_keys, "trialid"),
                duplicate_keys,
                "trialid",
                "semi",
            )
        ),
        "trialid",
        F.min("row_no").alias("_first_row_no"),
        min_by(content, "row_no").alias("_first"),
    ).filter("row_no > _first_row_no")
    reason = when(content == col("_first"), "repeated_record").otherwise(
        "repeated_trialid"
    )
    null_key_records = export.filter("trialid IS NULL").withColumn(
        "reason", lit("missing_trialid")
    )
    return duplicates.select(*export.columns, reason.alias("reason")).union(
        null_key_records
    )


def quarantine_records(
    export: DataFrame, store: Store, strict: bool, label: str = ""
) -> None:
    """Quarantine rejected records or, in strict mode, raise an error if there are any."""
    if strict:
        require_no_violations(
            find_rejected_records(export).select("row_no", "trialid", "reason"),
            "The trial export has records with a missing or repeated trialid",
        )
    else:
        store.quarantine("ictrp_trials", find_rejected_records(export), label)


def trial_ids(export: DataFrame) -> DataFrame:
    """Assign each `trialid` a database `id` based on the position of its first export record.

    Positions include rejected records, so fixing a record does not shift other ids. Only two
    columns go through the global sort.
    """
    numbered = with_global_row_number(
        export.select("row_no", "trialid"), ["row_no"], "position"
    )
    id_expr = prefix_pad(F.min("position"), ID_PREFIX, ID_DIGITS)
    return numbered.dropna(subset="trialid").groupBy("trialid").agg(id_expr.alias("id"))


def get_review_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the first review for each `trialid`, without its metadata columns."""
    return deduplicate_by_trialid(reviews).drop(
        "row_no", "snapshot_date", "source_register"
    )


def reviewed_trials(
    export: DataFrame, ids: DataFrame | None, reviews: DataFrame
) -> DataFrame:
    """Join each trial's first export record with its `id` and its manual review.

    If `ids` is None, `trialid` is used as the id.
    """
    # Derive the flag before the shuffle so jobs that do not otherwise need the title can prune it.
    records = deduplicate_by_trialid(
        export.withColumn("withdrawn_in_export", is_withdrawn_in_export())
    )
    # All inputs are already partitioned by trialid, so these joins add no shuffle.
    trials = records.join(get_review_verdicts(reviews), "trialid", "left")
    if ids is None:
        return trials.selectExpr("trialid AS id", "*")
    return trials.join(ids, "trialid", "left").selectExpr("id", *trials.columns)


def attach_scrapes(
    trials: DataFrame, scrapes: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Left join each reviewed trial with the first scrape of its registry page.

    Both inputs have completion dates: reviewed ones are suffixed `_manual`, scraped ones `_auto`.
    If `ids` is provided, the scrapes are joined to it first to avoid shuffling wide trial rows.
    """
    first_scrapes = keep_first(scrapes, "trial_id", "scrape_no").selectExpr(
        "trial_id",
        "trial_status",
        "pcd",
        "scd",
        "relevant_comp_date AS rcd",
        "tabular_results",
        "potential_other_results",
        "true AS registry_scraped",
    )
    suffixes = "_manual", "_auto"
    if ids is not None:
        matched = lookup_join(
            ids.select("trialid"),
            first_scrapes,
            {"trial_id": scrape_key("trialid")},
            "inner",
        )
        return left_join(trials, matched, "trialid", suffixes, unique=True)
    keyed_trials = trials.withColumn("_page", scrape_key("trialid"))
    return left_join(keyed_trials, first_scrapes, {"trial_id": "_page"}, suffixes).drop(
        "_page"
    )


def is_intervention() -> Column:
    """Return whether an export record has an interventional study type; never null."""
    return is_in("study_type", INTERVENTION_TYPES)


def is_withdrawn_in_export() -> Column:
    """Return whether an export record's status or title marks it as withdrawn.

    The result is null if the status is not withdrawn and the title is null.
    """
    has_withdrawn_status = is_in("recruitment_status", [WITHDRAWN_STATUS])
    return has_withdrawn_status | contains_any("public_title", WITHDRAWN_TITLE_MARKERS)


def shows_results() -> Column:
    """Return whether a scraped page has tabular results or other potential results."""
    return expr("tabular_results = 1 OR potential_other_results = 1")


def add_eligibility_flags(
    trials: DataFrame, protocol: Protocol, precomputed_flags: Iterable[str] = ()
) -> DataFrame:
    """Add the automated and manual screening flags, leaving `precomputed_flags` unchanged.

    Flags follow SQL three-valued logic, and no rows are filtered out.
    """
    is_withdrawn_in_scrape = is_in("trial_status", [WITHDRAWN_STATUS])
    criteria = {
        "is_intervention": is_intervention(),
        "is_reg_2020": col("date_registration") >= protocol.registered_from,
        "is_not_withdrawn": ~(col("withdrawn_in_export") | is_withdrawn_in_scrape),
        "is_rcd_cutoff_1": is_true(col("rcd_auto") <= protocol.completed_by),
        "has_auto_reg_results_cutoff_1": shows_results(),
        "is_clinical_trial_manual": col("clinical_trial"),
        "is_covid_manual": col("covid"),
        "is_not_withdrawn_manual": ~col("withdrawn"),
        "is_rcd_cutoff_1_manual": col("rcd_manual") <= protocol.completed_by,
    }
    automated_flags = {
        "is_eligible_study": expr(
            "is_intervention AND is_reg_2020 AND is_not_withdrawn"
        )
    }
    population_flags = {
        "is_searched_cutoff_1": expr(
            "is_eligible_study AND (is_rcd_cutoff_1 OR has_auto_reg_results_cutoff_1)"
        ),
        "is_analysis_pop_cutoff_1": expr(
            "is_eligible_study AND is_rcd_cutoff_1"
            " AND is_clinical_trial_manual AND is_covid_manual AND is_not_withdrawn_manual"
        ),
    }
    criteria |= {name: col(name) for name in precomputed_flags}
    return derive_columns(trials, criteria, automated_flags, population_flags)


def with_preference(trials: DataFrame, registries: RegistryDirectory) -> DataFrame:
    """Add `trialid_preference`, the preference rank of the registry that issued the `trialid`."""
    classified = registries.classify(trials, "trialid").drop("registry")
    return classified.withColumnRenamed("preference", "trialid_preference")
