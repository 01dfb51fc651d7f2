"""Build the results table, with one row per publication found for a trial."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from trialtide.functions.parsing import parse_partial_date
from trialtide.functions.text import contains_any
from trialtide.operators.columns import exclude_rows
from trialtide.operators.joins import anti_join_any, lookup_join
from trialtide.operators.reshape import union_labelled
from trialtide.protocol import ARTICLE, PREPRINT, REGISTRY_SUMMARY, Protocol
from trialtide.sources.schemas import FINDING_FIELDS

# Placeholder `trn` values for results that are linked to a trial or have no registration number.
LINKED_TRN = "see `trials`"
NO_TRN = "no TRN found"

ROUTE_TYPES = {"article": ARTICLE, "preprint": PREPRINT, "summary": REGISTRY_SUMMARY}

RESULT_COLUMNS = {
    "origin": "string",
    "row_no": "bigint",
    "id": "string",
    "trn": "string",
    **{
        name: data_type
        for name, data_type in FINDING_FIELDS.items()
        if name != "trialid"
    },
}


def is_main_type() -> Column:
    """Return whether a publication reports a trial's full results."""
    return ~contains_any("pub_type", ("other", "interim"))


def is_main_or_interim_type() -> Column:
    """Return whether a publication reports full or interim results."""
    return ~col("pub_type").contains("other")


def route_predicates() -> dict[str, Column]:
    """Return a full-results predicate for each publication route and for `any` route."""
    by_route = {
        route: col("pub_type") == pub_type for route, pub_type in ROUTE_TYPES.items()
    }
    return {"any": is_main_type(), **by_route}


def is_bad_record(protocol: Protocol) -> Column:
    """Return whether a result has a known incorrect completion date; can be null without a DOI."""
    return col("doi").isin(list(protocol.bad_dois)) & col("date_completion").isNotNull()


def combine_results(
    manual: DataFrame, verified: DataFrame, trial_ids: DataFrame, protocol: Protocol
) -> DataFrame:
    """Join manual results to their trial `id` and append verified results not found manually.

    Verified results with a registration number were already passed to the search team, so only
    those without one can be new.
    """
    valid_manual = exclude_rows(manual, is_bad_record(protocol), protocol.drop_unknown)
    manual_with_ids = lookup_join(
        valid_manual, trial_ids.select("trialid", "id"), "trialid"
    ).withColumn("trn", when(col("id").isNull(), col("trialid")).otherwise(LINKED_TRN))
    without_trn = verified.filter("trn_1 IS NULL")
    verified_only = anti_join_any(
        without_trn, valid_manual, ["doi", "pmid"], protocol.null_matches
    ).withColumns(
        {
            "trn": lit(NO_TRN),
            "search_type": lit("results_check"),
            "date_publication": parse_partial_date("date_publication"),
        }
    )
    return union_labelled(
        {"manual": manual_with_ids, "verified": verified_only}, "origin"
    ).select(*RESULT_COLUMNS)
