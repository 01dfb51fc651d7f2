"""Parity tests: every job expressible in SQL must return the same rows as its SQL model."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from tests.support import assert_matches_sql
from trialtide import sql_models
from trialtide.catalog import discover_jobs

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "data_dir" in inspect.signature(job).parameters
}
JOBS_WITH_SQL_MODELS = [name for name in JOBS if name in sql_models.names()]

_JOBS_REQUIRING_RAW_TABLES = {
    "reconcile_searches",
    "search_period",
    "search_strategy_yield",
    "searcher_agreement",
    "secondary_registry_completion",
    "sensitivity_cleaning_rules",
    "study_report_numbers",
}
_JOBS_WITH_GROUP_NUMBERING = [
    "deduplicate_registrations",
    "duplicate_trial_audit",
    "export_sorted_results",
    "registry_status_history",
    "trial_characteristics",
    "trials_with_results_wide",
]
# Expected row counts for jobs with a fixed set of output rows that no SQL model specifies.
_EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_publications": 1,
    "bootstrap_incidence_band": 4,
    "export_reporting_tables": 40,
    "forecast_reporting": 4,
    "publication_hazard_model": 4,
    "reporting_odds_model": 5,
    "sensitivity_cleaning_rules": 4,
}


def _supports_build_input(name):
    modules = ("trialtide.plans.analysis", "trialtide.plans.models.reporting")
    return (
        JOBS[name].__module__.startswith(modules)
        and name not in _JOBS_REQUIRING_RAW_TABLES
    )


@pytest.fixture(scope="module")
def runs(request, spark):
    """Return a future for each selected `(data, name)` case, run concurrently to save time.

    Analysis jobs read raw tables for the "awkward" dataset and a prebuilt database for the others.
    """

    def get_input_dir(data, name):
        suffix = "build" if data != "awkward" and _supports_build_input(name) else "dir"
        return request.getfixturevalue(f"{data}_{suffix}")

    def run_job(name, input_dir):
        result = JOBS[name](spark, input_dir)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        return SimpleNamespace(columns=result.columns, collect=result.collect().copy)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    input_dirs = {
        (case["data"], case["name"]): get_input_dir(**case) for case in selected_cases
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            case: pool.submit(run_job, case[1], path)
            for case, path in input_dirs.items()
        }


@pytest.mark.parametrize("data", ["awkward", "sample"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL_MODELS)
def test_job_matches_sql_model(request, runs, data, name):
    assert_matches_sql(
        runs[data, name].result(), request.getfixturevalue(f"{data}_dir"), name
    )


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(runs, empty_dir, data, name):
    result = runs[data, name].result()
    if name in JOBS_WITH_SQL_MODELS and name not in _EMPTY_INPUT_ROW_COUNTS:
        assert_matches_sql(result, empty_dir, name)
    else:
        assert len(result.collect()) == _EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", _JOBS_WITH_GROUP_NUMBERING)
def test_job_handles_groups_split_across_tasks(spark, awkward_dir, tiny_tasks, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, name)
