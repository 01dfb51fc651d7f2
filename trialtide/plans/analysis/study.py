"""Cohort definition and per-trial measures shared by all analyses."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from trialtide.functions.logic import is_true
from trialtide.functions.parsing import parse_number
from trialtide.operators.funnel import Criteria
from trialtide.operators.joins import fill_missing_groups, lookup_join
from trialtide.operators.reshape import stack
from trialtide.operators.survival import first_event_dates, time_to_event
from trialtide.plans.database.results import (
    ROUTE_TYPES,
    is_main_or_interim_type,
    is_main_type,
    route_predicates,
)
from trialtide.plans.database.tables import Database, open_database
from trialtide.protocol import Protocol
from trialtide.sources.scratch import materialize
from trialtide.sources.small import literal_table

ROUTES = ("any", "article", "preprint", "summary")
WITH_INTERIM = "any_w_interim"

SCREENING_FLAGS = (
    "is_reg_2020",
    "is_intervention",
    "is_not_withdrawn",
    "is_rcd_cutoff_1",
    "is_clinical_trial_manual",
    "is_covid_manual",
    "is_not_withdrawn_manual",
)
_COHORT_COLUMNS = (
    "source_register",
    "date_registration",
    "phase",
    "countries",
    "retrospective_registration",
    "target_enrollment",
    "rcd_auto",
    "scd_auto",
    "rcd_manual",
)


def screening_criteria() -> Criteria:
    """Return the inclusion criteria in the order they are applied."""
    return {
        **{flag: col(flag) for flag in SCREENING_FLAGS},
        "is_not_dupe": ~col("is_dupe"),
    }


def is_in_cohort() -> Column:
    """Return whether a trial meets all `screening_criteria`, or null if unknown."""
    return expr("is_analysis_pop_cutoff_1 AND NOT is_dupe")


def is_published_by(cutoff: date) -> Column:
    """Return whether a result was published on or before `cutoff`, or null if it has no date."""
    return col("date_publication") <= cutoff


def is_full_result_by(cutoff: date) -> Column:
    """Return whether a result is a full result published on or before `cutoff`."""
    return is_main_type() & is_published_by(cutoff)


def _timed_route_predicates() -> dict[str, Column]:
    return {**route_predicates(), WITH_INTERIM: is_main_or_interim_type()}


def aggregate_results_by_trial(results: DataFrame, protocol: Protocol) -> DataFrame:
    """Aggregate results to one row per `id` with all measures used by the analyses.

    Count columns are prefixed with `n_`. `first_<route>` is the earliest publication date,
    regardless of the cutoff. The three completion columns hold the latest completion date reported
    by included, followed-up and all results, respectively.
    """
    meets_cutoff = is_published_by(protocol.published_by)
    is_included = is_full_result_by(protocol.published_by)
    is_followed_up = is_full_result_by(protocol.followed_up_to)
    count_filters = {
        "results": is_included,
        "followed_up": is_followed_up,
        "interim": meets_cutoff & is_main_or_interim_type() & ~is_main_type(),
        **{route: meets_cutoff & route_predicates()[route] for route in ROUTE_TYPES},
    }
    event_filters = {
        f"first_{route}": cond for route, cond in _timed_route_predicates().items()
    }
    return results.groupBy("id").agg(
        *(count_if(cond).alias(f"n_{name}") for name, cond in count_filters.items()),
        *first_event_dates("date_publication", event_filters),
        F.max(when(is_included, col("date_completion"))).alias("published_completion"),
        F.max(when(is_followed_up, col("date_completion"))).alias(
            "followed_up_completion"
        ),
        F.max("date_completion").alias("stated_completion"),
    )


def unpivot_routes(times: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot times to publication into one `route, time, event` row per trial and route."""
    rows = (
        {
            "route": route,
            "time": col(f"time_publication_{route}"),
            "event": col(f"publication_{route}"),
        }
        for route in ROUTES
    )
    return stack(times, rows, id_cols)


def with_any_route_event(times: DataFrame) -> DataFrame:
    """Add `time` and `event` columns for the first publication by any route."""
    return times.selectExpr(
        "*", "time_publication_any AS time", "publication_any AS event"
    )


def fill_missing_routes(summary: DataFrame, zero: list[str]) -> DataFrame:
    """Add a row for each route missing from `summary`, filling the `zero` columns with 0."""
    routes = literal_table(summary.sparkSession, zip(ROUTES), "route string")
    return fill_missing_groups(summary, routes, zero)


class Study:
    """Cohort and outcome tables derived by applying a protocol to a database."""

    def __init__(self, database: Database, protocol: Protocol) -> None:
        self.database = database
        self.protocol = protocol
        self._measured_cohort: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, protocol: Protocol) -> Study:
        """The study of the raw tables, or of the finished build, in a folder."""
        return cls(open_database(spark, data_dir, protocol), protocol)

    @classmethod
    def for_totals(
        cls, spark: SparkSession, data_dir: str, protocol: Protocol
    ) -> Study:
        """Open a study without generating trial ids, for analyses that do not output them."""
        return cls(open_database(spark, data_dir, protocol, with_ids=False), protocol)

    def pin(self) -> None:
        """Materialize the aggregated results and their cohort join for reuse across analyses."""
        self.measures = materialize(self.measures)
        self._measured_cohort = materialize(
            self.cohort.join(self.measures, "id", "left")
        )

    @cached_property
    def measures(self) -> DataFrame:
        """Per-trial aggregates of all results, including trials outside the cohort."""
        return aggregate_results_by_trial(self.database.results, self.protocol)

    @cached_property
    def cohort(self) -> DataFrame:
        """Completed, eligible, manually verified trials, excluding duplicates."""
        trials = self.database.primary_trials(
            "is_analysis_pop_cutoff_1", *_COHORT_COLUMNS
        )
        return trials.withColumn("target_enrollment", parse_number("target_enrollment"))

    @cached_property
    def flagged_results(self) -> DataFrame:
        """Every result with its inclusion flags and its trial's `rcd_auto`."""
        trials = self.database.trials.select(
            "id", "rcd_auto", is_in_cohort().alias("_in_cohort")
        )
        cutoff = self.protocol.published_by
        flags = {
            "is_trial_included": is_true("_in_cohort"),
            "is_pub_date_cutoff_1": is_published_by(cutoff),
            "is_pub_main": is_main_type(),
            "is_included": is_true(col("_in_cohort") & is_full_result_by(cutoff)),
        }
        return (
            lookup_join(self.database.results, trials, "id")
            .withColumns(flags)
            .drop("_in_cohort")
        )

    @cached_property
    def results(self) -> DataFrame:
        """All results for cohort trials. May include results for other trials until joined."""
        return self.database.results_for(self.cohort)

    def cohort_with(self, result_filter: Column, *measure_cols: str) -> DataFrame:
        """Return the cohort with selected columns from `aggregate_results_by_trial`.

        `result_filter` must retain every result that `measure_cols` depend on. Results are
        aggregated per trial before the join to avoid skew from trials with many publications.
        """
        trials = self._measured_cohort
        if trials is None:
            per_trial = aggregate_results_by_trial(
                self.results.filter(result_filter), self.protocol
            )
            trials = self.cohort.join(per_trial, "id", "left")
        count_cols = [name for name in measure_cols if name.startswith("n_")]
        return trials.select(*self.cohort.columns, *measure_cols).fillna(
            0, subset=count_cols
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """The cohort with each trial's `n_results` as of the cutoff and a `has_results` flag."""
        is_included = is_full_result_by(self.protocol.published_by)
        trials = self.cohort_with(is_included, "n_results", "published_completion")
        return trials.withColumn("has_results", col("n_results") > 0)

    @cached_property
    def times(self) -> DataFrame:
        """The cohort with days from completion to first publication for each route.

        Uses the latest completion date in a trial's full results, falling back to the registry's.
        """
        return self._times_until(self.protocol.published_by, "published_completion")

    @cached_property
    def follow_up_times(self) -> DataFrame:
        """Same as `times`, but censored at the protocol's extended follow-up cutoff."""
        return self._times_until(self.protocol.followed_up_to, "followed_up_completion")

    def _times_until(self, cutoff: date, completion_col: str) -> DataFrame:
        date_cols = {
            f"publication_{route}": f"first_{route}"
            for route in _timed_route_predicates()
        }
        dates = self.cohort_with(
            is_published_by(cutoff), completion_col, *date_cols.values()
        ).select(
            *self.cohort.columns,
            coalesce(completion_col, "rcd_auto").alias("date_completion"),
            *(
                when(col(date_col) <= cutoff, col(date_col)).alias(f"date_{event}")
                for event, date_col in date_cols.items()
            ),
            lit(cutoff).alias("date_cutoff"),
        )
        return time_to_event(dates, "date_completion", list(date_cols), cutoff)
