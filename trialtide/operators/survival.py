"""Right-censored survival analysis at daily granularity.

Subjects are rows with a `time` in days and an `event` flag, false meaning censored. Every
estimator first aggregates subjects by group and day, so window size is bounded by the number of
calendar days rather than the number of subjects.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    product,
    sqrt,
    when,
)

from trialtide.functions.logic import Names, as_names, fill_missing
from trialtide.functions.numbers import sum_if, sum_or_zero
from trialtide.operators.reshape import stack

NegativeRule = Literal["drop", "clamp"]

# A product of fractions that should equal a threshold can miss it by a rounding error.
_THRESHOLD_TOLERANCE = 1e-9


def _time_window(by: Names) -> WindowSpec:
    return Window.partitionBy(as_names(by)).orderBy("time")


def _cumulative_window(by: Names) -> WindowSpec:
    return _time_window(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _at_risk(n_exits: Column, by: Names) -> Column:
    full_window = _time_window(by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        F.sum(n_exits).over(full_window)
        - F.sum(n_exits).over(_cumulative_window(by))
        + n_exits
    )


def first_event_dates(event_date: str, routes: Mapping[str, Column]) -> list[Column]:
    """Return one aggregate per named predicate: the earliest event date among matching rows."""
    return [
        F.min(when(cond, col(event_date))).alias(name) for name, cond in routes.items()
    ]


def time_to_event(
    df: DataFrame, origin: str, routes: Sequence[str], cutoff: date
) -> DataFrame:
    """Derive the event flag `<route>` and `time_<route>` from each route's first `date_<route>`.

    The time is the signed number of days from the origin to the event, or the cutoff if censored.
    """
    columns = {}
    for route in routes:
        event_date = col(f"date_{route}")
        columns[route] = event_date.isNotNull()
        columns[f"time_{route}"] = datediff(
            fill_missing(event_date, cutoff), origin
        ).cast("bigint")
    return df.withColumns(columns)


def daily_counts(
    subjects: DataFrame, by: Names = (), negative: NegativeRule = "drop"
) -> DataFrame:
    """Count `n_event` and `n_censor` by group and time. Drop negative times or clamp them to 0."""
    if negative not in ("drop", "clamp"):
        raise ValueError(f"negative must be 'drop' or 'clamp', not {negative!r}")
    if negative == "clamp":
        subjects = subjects.withColumn("time", expr("if(time < 0, 0, time)"))
    return (
        subjects.filter("time >= 0")
        .groupBy(*as_names(by), "time")
        .agg(
            count_if("event").alias("n_event"),
            count_if(~col("event")).alias("n_censor"),
        )
    )


def kaplan_meier(
    subjects: DataFrame, by: Names = (), negative: NegativeRule = "drop"
) -> DataFrame:
    """Compute the product-limit estimate: `n_event, n_censor, n_risk, survival` by group and time.

    A subject is still at risk on the day it is censored (Kaplan and Meier 1958).
    """
    n_risk = _at_risk(expr("n_event + n_censor"), by)
    return _product_limit(daily_counts(subjects, by, negative), n_risk, by)


def _product_limit(counts: DataFrame, n_risk: Column, by: Names) -> DataFrame:
    survival = product(expr("1 - n_event / n_risk")).over(_cumulative_window(by))
    return counts.withColumn("n_risk", n_risk).withColumn("survival", survival)


def daily_counts_with_entry(
    subjects: DataFrame, entry_col: str, by: Names = ()
) -> DataFrame:
    """Count `n_enter`, `n_event` and `n_censor` by group and time, allowing delayed entry.

    A negative or null entry day is treated as day 0. A subject whose time precedes its entry
    could never have been observed and is excluded.
    """
    clamped = subjects.withColumn(entry_col, greatest(entry_col, lit(0)))
    transitions = [
        {"time": col(entry_col), "enters": True, "event": None},
        {"time": col("time"), "enters": False, "event": col("event")},
    ]
    return (
        stack(
            clamped.filter(col("time") >= col(entry_col)).dropna(subset="event"),
            transitions,
            keep=by,
        )
        .groupBy(*as_names(by), "time")
        .agg(
            count_if("enters").alias("n_enter"),
            count_if("event").alias("n_event"),
            count_if(~col("event")).alias("n_censor"),
        )
    )


def delayed_entry_curve(
    subjects: DataFrame, entry_col: str, by: Names = ()
) -> DataFrame:
    """Compute `kaplan_meier` under left truncation (Tsai et al. 1987), adding `n_enter`.

    A subject is at risk from its entry day to its time, inclusive. Once survival reaches 0, later
    entries do not raise it. If all subjects enter on day 0, this is the standard estimate.
    """
    n_risk = _at_risk(expr("n_event + n_censor - n_enter"), by) + col("n_enter")
    return _product_limit(daily_counts_with_entry(subjects, entry_col, by), n_risk, by)


def cumulative_incidence(
    curve: DataFrame, by: Names = (), conf_level: float = 0.95
) -> DataFrame:
    """Add `incidence` and its log-scale confidence band (Greenwood 1926) to a survival curve.

    The band is null once survival reaches 0.
    """
    z = round(NormalDist().inv_cdf((1 + conf_level) / 2), 6)
    greenwood_term = expr("try_divide(n_event / n_risk, n_risk - n_event)")
    factor = exp(z * sqrt(F.sum(greenwood_term).over(_cumulative_window(by))))
    survival = col("survival")
    return curve.withColumns(
        {
            "incidence": 1 - survival,
            "incidence_lower": when(
                survival > 0, 1 - least(lit(1.0), survival * factor)
            ),
            "incidence_upper": when(survival > 0, 1 - survival / factor),
        }
    )


def risk_table(counts: DataFrame, by: Names, breaks: Sequence[int]) -> DataFrame:
    """Compute `n_risk, cum_events, cum_censored` from daily counts at each time in `breaks`.

    For input from `daily_counts_with_entry`, subjects are not at risk before they enter, and
    `cum_entered` is added.
    """
    day, break_time = col("_day"), col("time")
    sums = {
        "n_risk": sum_if(day >= break_time, expr("n_event + n_censor")),
        "cum_events": sum_if(day <= break_time, "n_event"),
        "cum_censored": sum_if(day <= break_time, "n_censor"),
    }
    if "n_enter" in counts.columns:
        sums["n_risk"] -= sum_if(day > break_time, "n_enter")
        sums["cum_entered"] = sum_if(day <= break_time, "n_enter")
    return (
        counts.withColumnRenamed("time", "_day")
        .withColumn("time", explode(lit(list(breaks)).cast("array<bigint>")))
        .groupBy(*as_names(by), "time")
        .agg(*(total.alias(name) for name, total in sums.items()))
    )


def curve_summary(curve: DataFrame, by: Names, horizon: int) -> DataFrame:
    """Return each curve's counts, first quartile, median and restricted mean to `horizon` days."""

    def first_time_at(survival: float) -> Column:
        return F.min(
            when(col("survival") <= survival + _THRESHOLD_TOLERANCE, col("time"))
        )

    survival_drop = lag("survival", default=1.0).over(_time_window(by)) - col(
        "survival"
    )
    days_lost = survival_drop * greatest(horizon - col("time"), lit(0))
    return (
        curve.withColumn("_days_lost", days_lost)
        .groupBy(as_names(by))
        .agg(
            F.max("n_risk").alias("n"),
            F.sum("n_event").alias("n_events"),
            first_time_at(0.75).alias("q1_days"),
            first_time_at(0.5).alias("median_days"),
            greatest(horizon - F.sum("_days_lost"), lit(0.0)).alias(
                "restricted_mean_days"
            ),
        )
    )


def logrank_test(subjects: DataFrame, exposure_col: str, by: Names = ()) -> DataFrame:
    """Run a log-rank test comparing subjects by the boolean flag `exposure_col`."""
    counts = (
        subjects.filter(col(exposure_col).isNotNull() & (col("time") >= 0))
        .groupBy(*as_names(by), "time")
        .agg(
            count("*").alias("leaving"),
            count_if(exposure_col).alias("leaving_exposed"),
            count_if("event").alias("events"),
            count_if(col("event") & col(exposure_col)).alias("events_exposed"),
        )
        .withColumn("n_risk", _at_risk(col("leaving"), by))
        .withColumn("share", _at_risk(col("leaving_exposed"), by) / col("n_risk"))
    )
    variance = expr(
        "try_divide(events * share * (1 - share) * (n_risk - events), n_risk - 1)"
    )
    sums = counts.groupBy(as_names(by)).agg(
        sum_or_zero("leaving").alias("n"),
        sum_or_zero("events_exposed").alias("observed"),
        sum_or_zero(expr("events * share")).alias("expected"),
        sum_or_zero(variance).alias("variance"),
    )
    return sums.selectExpr(
        "*", "try_divide(pow(observed - expected, 2), variance) AS chi_square"
    )


def competing_incidence(
    subjects: DataFrame, cause: str, causes: Sequence[str]
) -> DataFrame:
    """Estimate the cumulative `incidence` of each competing cause (Aalen and Johansen 1978).

    A subject's `cause` is null if it is censored. The result has one row per cause and time.
    """
    per_cause = array(*(count_if(col(cause) == name) for name in causes))
    counts = (
        subjects.filter("time >= 0")
        .groupBy("time")
        .agg(
            count("*").alias("leaving"),
            count(cause).alias("events"),
            per_cause.alias("each"),
        )
    )
    rows = ({cause: name, "n_event": col("each")[i]} for i, name in enumerate(causes))
    preceding_days = _time_window(cause).rowsBetween(Window.unboundedPreceding, -1)
    event_free = fill_missing(
        product(expr("1 - events / n_risk")).over(preceding_days), 1.0
    )
    return (
        stack(counts, rows, keep=["time", "leaving", "events"])
        .withColumn("n_risk", _at_risk(col("leaving"), cause))
        .withColumn("step", event_free * expr("n_event / n_risk"))
        .withColumn("incidence", F.sum("step").over(_cumulative_window(cause)))
        .select(cause, "time", "n_risk", "n_event", "incidence")
    )
