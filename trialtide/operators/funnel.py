"""Filter rows by ordered criteria and count the attrition at each step."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit

from trialtide.functions.logic import first_match, is_true
from trialtide.operators.reshape import stack, summary_rows
from trialtide.sources.small import literal_table

Criteria = Mapping[str, Column]

_COUNT_COLUMNS = ("n_passed", "n_failed", "n_missing")


class Funnel(NamedTuple):
    """Rows that meet every criterion, and counts as `step, name, n_passed, n_failed, n_missing`."""

    survivors: DataFrame
    counts: DataFrame


def attrition_funnel(df: DataFrame, criteria: Criteria, total_label: str) -> Funnel:
    """Apply criteria in order, counting all steps in a single aggregation.

    Each step counts only the rows for which every earlier criterion is true, so both null and
    false exclude a row. Step 0, named `total_label`, includes all rows.
    """
    steps, passes_all = _steps(criteria, total_label)
    return Funnel(df.filter(passes_all), summary_rows(df, steps))


def write_funnel(
    df: DataFrame,
    criteria: Criteria,
    total_label: str,
    write: Callable[[DataFrame], DataFrame],
) -> Funnel:
    """Like `attrition_funnel`, but observe the counts and `write` the passing rows in one scan.

    `write` must not shuffle the rows. This keeps the metrics in the job's result stage, where
    Spark counts each task exactly once even if it is retried.
    """
    steps, passes_all = _steps(criteria, total_label)
    observation = Observation()
    metrics = (
        step[name].alias(f"{name}_{step['step']}")
        for step in steps
        for name in _COUNT_COLUMNS
    )
    passed_df = write(df.observe(observation, *metrics).filter(passes_all))
    counts = observation.get
    rows = (
        (
            step["step"],
            step["name"],
            *(counts[f"{name}_{step['step']}"] for name in _COUNT_COLUMNS),
        )
        for step in steps
    )
    schema = "step int, name string, " + ", ".join(
        f"{name} bigint" for name in _COUNT_COLUMNS
    )
    return Funnel(passed_df, literal_table(df.sparkSession, rows, schema))


def _steps(criteria: Criteria, total_label: str) -> tuple[list[dict], Column]:
    """Build each step's number, name and count aggregates, plus a predicate for passing all."""
    steps = []
    passes_previous = lit(True)
    for step, (name, predicate) in enumerate(
        {total_label: passes_previous, **criteria}.items()
    ):
        steps.append(
            {
                "step": step,
                "name": name,
                "n_passed": count_if(passes_previous & predicate),
                "n_failed": count_if(passes_previous & ~predicate),
                "n_missing": count_if(passes_previous & predicate.isNull()),
            }
        )
        passes_previous = passes_previous & predicate
    return steps, passes_previous


def outcome_counts(counts: DataFrame) -> DataFrame:
    """Unpivot funnel counts to one row per step and criterion `value`, omitting zero counts."""
    outcomes = {"n_passed": True, "n_failed": False, "n_missing": None}
    projections = (
        {"value": value, "n": col(count_col)} for count_col, value in outcomes.items()
    )
    return stack(counts, projections, keep=["step", "name"]).filter("n > 0")


def first_failure(criteria: Criteria) -> Column:
    """Return the name of a row's first false or null criterion, or null if it meets them all."""
    return first_match(
        {name: ~is_true(predicate) for name, predicate in criteria.items()}
    )
