"""End-to-end tests on a synthetic six-trial study with manually calculated expected rows.

Trial 1 ranks below trials 2 and 3 in deduplication and is itself the primary of trial 4. Trial 3
has six results after deduplication. Trial 2 has one result with a completion date but no DOI, and
one published after the cutoff. Trial 5 has only an interim result and no manually verified
completion date. Trial 6 completes after the cutoff.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from types import SimpleNamespace

import pytest

from tests.support import add_file, assert_rows, final_plan, write_raw
from trialtide.catalog import discover_jobs
from trialtide.plans.analysis import routes, sensitivity, timing
from trialtide.plans.analysis.published import report_from_tables
from trialtide.plans.analysis.study import Study
from trialtide.protocol import ARTICLE, PREPRINT, REGISTRY_SUMMARY, Protocol

T1, T2, T3, T4, T5, T6 = (f"tri0000{n}" for n in range(1, 7))
JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)
RARE_REGISTRIES = "Registries with <3 trials"
RARE_COUNTRIES = "Countries with <5 trials"


def day(month, day_of_month):
    return date(2020, month, day_of_month)


def finding(
    row_no, trialid, pub_type, published_on, doi, completed_on=None, snapshot=JANUARY
):
    columns = "row_no trialid pub_type date_publication doi date_completion snapshot_date".split()
    return dict(
        zip(
            columns,
            (row_no, trialid, pub_type, published_on, doi, completed_on, snapshot),
        )
    )


def write_study(output_dir):
    trns = ["DRKS1", "ISRCTN2", "NCT3", "DRKS4", "NCT5", "NCT6"]
    survey_lines = [
        *["Searcher,Trial ID,Results found?,Finished,Progress"] * 3,
        *(
            "a,NCT3,Yes",
            "b,NCT3,No",
            "a,ISRCTN2,No",
            "a,NCT5,No",
            "a,NCT5,Yes",
            "a,NCT6,Yes",
        ),
    ]
    return write_raw(
        output_dir,
        registry_prefixes=[
            {"trn_prefix": prefix, "registry": prefix.lower(), "preference": preference}
            for preference, prefix in enumerate(["NCT", "ISRCTN", "DRKS"], 1)
        ],
        ictrp_trials=[
            {
                "row_no": row_no,
                "trialid": trn,
                "source_register": trn[:-1],
                "date_registration": day(3, 1),
                "study_type": "Interventional",
                "public_title": "A trial",
                "cross_registrations": {"DRKS1": "ISRCTN2; NCT3", "DRKS4": "DRKS1"}.get(
                    trn
                ),
                "phase": {"ISRCTN2": "II", "NCT3": "III"}.get(trn),
                "countries": "Peru, Chile" if trn == "NCT3" else "Peru",
                "target_enrollment": {"ISRCTN2": "100", "NCT3": "300"}.get(trn, "40"),
                "retrospective_registration": trn == "NCT3",
            }
            for row_no, trn in enumerate(trns)
        ],
        registry_scrapes=[
            {
                "scrape_no": scrape_no,
                "trial_id": trn,
                "relevant_comp_date": day(9 if trn == "NCT6" else 5, 1),
                "scd": day(12 if trn == "NCT5" else 5, 1),
            }
            for scrape_no, trn in enumerate(trns)
        ],
        manual_trials=[
            {"row_no": row_no, "snapshot_date": JANUARY, "trialid": trn}
            | {"clinical_trial": True, "covid": True, "withdrawn": False}
            | {"rcd": {"NCT3": day(5, 1), "ISRCTN2": day(7, 15)}.get(trn)}
            for row_no, trn in enumerate(trns)
        ],
        manual_results=[
            finding(10, "NCT3", PREPRINT, day(5, 3), "a"),
            finding(11, "NCT3", ARTICLE, day(6, 10), "b", day(5, 5)),
            finding(12, "DRKS1", REGISTRY_SUMMARY, day(7, 1), "c"),
            *(
                finding(i, "NCT3", "other", day(7, 1), doi)
                for i, doi in enumerate("def", 13)
            ),
            finding(16, "ISRCTN2", ARTICLE, day(6, 1), None, day(4, 1)),
            finding(17, "NCT5", "interim_results_preprint", day(5, 21), "g"),
            finding(18, "DRKS4", ARTICLE, day(6, 1), "h")
            | {"url": "link", "comments": "note"},
            finding(19, "ISRCTN2", ARTICLE, day(9, 1), "i"),
            finding(20, "NCT6", ARTICLE, None, "j"),
        ],
        verified_results=[
            {"row_no": 30, "snapshot_date": JANUARY, "doi": "z", "pub_type": ARTICLE}
        ],
        survey_csv_records=[
            {"file_name": "f", "record_no": i, "csv_text": text + ",true,100" * (i > 3)}
            for i, text in enumerate(survey_lines, 1)
        ],
    )


EXPECTED = {
    "integrate_trials": (
        "id trialid rcd_auto rcd_manual",
        [(T1, "DRKS1", day(5, 1), None), (T2, "ISRCTN2", day(5, 1), day(7, 15))]
        + [(T3, "NCT3", day(5, 1), day(5, 1)), (T4, "DRKS4", day(5, 1), None)]
        + [(T5, "NCT5", day(5, 1), None), (T6, "NCT6", day(9, 1), None)],
    ),
    "clean_trials": (
        "id is_analysis_pop_cutoff_1",
        [(T1, True), (T2, True), (T3, True), (T4, True), (T5, True), (T6, False)],
    ),
    "clean_registrations": (
        "id n_trn trn",
        [
            (T1, 1, "DRKS1"),
            (T1, 2, "ISRCTN2"),
            (T1, 3, "NCT3"),
            (T2, 1, "ISRCTN2"),
            (T3, 1, "NCT3"),
        ]
        + [(T4, 1, "DRKS4"), (T4, 2, "DRKS1"), (T5, 1, "NCT5"), (T6, 1, "NCT6")],
    ),
    "clean_results": (
        "row_no id",
        [(row_no, T3) for row_no in (10, 11, 13, 14, 15)]
        + [(12, T1), (17, T5), (18, T4), (19, T2), (20, T6)],
    ),
    "duplicate_trial_audit": (
        "trn id rank dupe_primary",
        [("DRKS1", T1, 1, None), ("DRKS1", T4, 2, T1), ("ISRCTN2", T2, 1, None)]
        + [("ISRCTN2", T1, 2, T2), ("NCT3", T3, 1, None), ("NCT3", T1, 2, T3)],
    ),
    "deduplicate_trials": (
        "id dupe_primary",
        [(T1, T3), (T2, None), (T3, None), (T4, T1), (T5, None), (T6, None)],
    ),
    "deduplicate_registrations": (
        "trn id n_trn",
        [("DRKS4", T1, 1), ("ISRCTN2", T2, 1), ("NCT3", T3, 1), ("DRKS1", T3, 2)]
        + [("NCT5", T5, 1), ("NCT6", T6, 1)],
    ),
    "deduplicate_results": (
        "row_no id",
        [(row_no, T3) for row_no in range(10, 16)]
        + [(17, T5), (18, T1), (19, T2), (20, T6)],
    ),
    "trials_with_results_wide": (
        "id sheet_row doi_1 doi_5 trn_2",
        [(T3, 1, "a", "e", "DRKS1"), (T3, 2, "f", None, None)]
        + [(trial, 1, doi, None, None) for trial, doi in zip((T5, T1, T2, T6), "ghij")],
    ),
    "screen_trials": ("step n_included", list(enumerate([6, 6, 6, 6, 5, 5, 5, 5, 3]))),
    "screening_counts": (
        "step value n",
        [(step, True, n) for step, n in enumerate([6, 6, 6, 6, 5, 5, 5, 5, 3])]
        + [(4, False, 1), (8, False, 2)],
    ),
    "analysis_cohort": ("id target_enrollment", [(T2, 100.0), (T3, 300.0), (T5, 40.0)]),
    "result_inclusion_flags": (
        "row_no is_trial_included is_included",
        [(row_no, True, True) for row_no in (10, 11, 12)]
        + [(row_no, True, False) for row_no in (13, 14, 15, 17, 19)]
        + [(18, False, False), (20, False, False)],
    ),
    "duplicate_clusters": (
        "*",
        [(trial, T3, 4, 4) for trial in (T1, T2, T3, T4)]
        + [(T5, T5, 1, 1), (T6, T6, 1, 1)],
    ),
    "resolve_primary_chains": ("*", [(T1, T3, T3, 1), (T4, T1, T3, 2)]),
    "trial_category_labels": (
        "*",
        [(trial, RARE_REGISTRIES, 1, RARE_COUNTRIES, 1) for trial in (T2, T3, T5)],
    ),
    "trial_characteristics_sheet": (
        "*",
        [
            ("countries", RARE_COUNTRIES, 1, "3 (100%)", "1 (100%)", "2 (100%)"),
            ("phase", "II", 1, "1 (50%)", "0 (0%)", "1 (100%)"),
            ("phase", "III", 2, "1 (50%)", "1 (100%)", "0 (0%)"),
            ("registry", RARE_REGISTRIES, 1, "3 (100%)", "1 (100%)", "2 (100%)"),
            (
                "target_enrollment",
                "all",
                1,
                "100 (70, 200)",
                "300 (300, 300)",
                "70 (55, 85)",
            ),
        ],
    ),
    "registry_results_report": ("*", [(1, "57", "drks and nct")]),
    "results_by_route": (
        "level route n_results",
        [
            (level, route, 1)
            for level in ("all", "Multinational", "Retrospective")
            for route in ("Full Preprint", "Full Journal Article", "Registry Results")
        ],
    ),
    "trial_route_sets": (
        "*",
        [(T3, "Preprint"), (T3, "Journal Article"), (T3, "Registry Results")],
    ),
    "screen_excluded_results": (
        "step n_passed",
        list(enumerate([10, 6, 3, 3, 3, 2, 2, 1])),
    ),
    "reporting_rate": (
        "n_trials n_results n_trials_with_results rate",
        [(3, 3, 1, 1 / 3)],
    ),
    "reporting_rate_by_registry": (
        "registry n_reg n_results",
        [("nct", 2, 1), ("isrctn", 1, 0), ("drks", 1, 1)],
    ),
    "time_to_publication": (
        "id time_publication_any time_publication_article time_publication_any_w_interim",
        [(T2, 106, 106, 106), (T3, -2, 36, -2), (T5, 106, 106, 20)],
    ),
    "time_to_publication_follow_up": (
        "id publication_any time_publication_any",
        [(T2, True, 123), (T3, True, -2), (T5, False, 153)],
    ),
    "latest_completion_dates": (
        "id latest_date_completion source",
        [(T2, day(7, 15), "manual"), (T3, day(5, 5), "publication")],
    ),
    "sensitivity_latest_completion": (
        "*",
        [("as_reported", 1, 1, 1, 1, 1.0), ("cohort_only", 1, 1, 2, 1, 0.5)],
    ),
    "sensitivity_reporting_rates": (
        "*",
        [("per_protocol", 3, 3, 0, 1, 1 / 3), ("study_completion", 2, 3, 0, 1, 0.5)]
        + [("interim", 3, 4, 1, 2, 2 / 3), ("follow_up", 3, 4, 0, 2, 2 / 3)],
    ),
    "sensitivity_cleaning_rules": (
        "*",
        [(True, True, 10, 0, 3, 1, 1 / 3, 0), (True, False, 10, 1, 3, 1, 1 / 3, 1)]
        + [(False, True, 11, 0, 4, 2, 2 / 3, 0), (False, False, 11, 1, 4, 2, 2 / 3, 1)],
    ),
    "completion_excluded_registrations": ("id trn", [(T6, "NCT6")]),
    "registry_speed_ranking": ("*", [("NCT", 1, 1, None, 1)]),
    "latest_trial_results": ("id row_no", [(T1, 18), (T2, 19), (T3, 12), (T6, 20)]),
    "route_combinations": (
        "combination n_routes n_trials display_order",
        [("Preprint + Journal Article + Registry Results", 3, 1, 1)],
    ),
    "early_publication_counts": (
        "route n_published n_negative pct_negative",
        [("any", 1, 1, 100.0), ("preprint", 1, 1, 100.0), ("article", 1, 0, 0.0)]
        + [("summary", 1, 0, 0.0)],
    ),
    "delayed_entry_curves": (
        "route time n_risk survival",
        [(route, time, 2, 1.0) for route in ("any", "preprint") for time in (0, 106)]
        + [
            ("article", 0, 3, 1.0),
            ("article", 36, 3, 2 / 3),
            ("article", 106, 2, 2 / 3),
        ]
        + [
            ("summary", 0, 3, 1.0),
            ("summary", 57, 3, 2 / 3),
            ("summary", 106, 2, 2 / 3),
        ],
    ),
    "registration_directory": (
        "trn id n_registrations n_results",
        [
            ("NCT3", T3, 2, 6),
            ("DRKS1", T3, 2, 6),
            ("ISRCTN2", T2, 1, 1),
            ("DRKS4", T1, 1, 1),
        ]
        + [("NCT5", T5, 1, 1), ("NCT6", T6, 1, 1)],
    ),
    "searcher_agreement": (
        "searcher n_pairs n_agree kappa",
        [("a", 1, 0, 0.0), ("b", 1, 0, 0.0)],
    ),
    "reconcile_searches": (
        "*",
        [(T1, "DRKS1", 0, 0, 1, "unsearched"), (T2, "ISRCTN2", 1, 0, 1, "overlooked")]
        + [(T3, "NCT3", 2, 1, 5, "conflict"), (T4, "DRKS4", 0, 0, 1, "unsearched")]
        + [(T5, "NCT5", 1, 1, 1, "settled")],
    ),
}


@pytest.fixture(scope="module")
def study_dir(tmp_path_factory):
    return write_study(tmp_path_factory.mktemp("study"))


@pytest.fixture(scope="module")
def outcomes(spark, study_dir):
    def run_job(name):
        rows = (
            discover_jobs()[name](spark, study_dir)
            .select(EXPECTED[name][0].split())
            .collect()
        )
        return SimpleNamespace(collect=rows.copy)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(outcomes, name):
    assert_rows(outcomes[name].result(), EXPECTED[name][1])


def test_pinned_study_returns_same_rows_without_recomputing_joins(spark, study_dir):
    study = Study.open(spark, study_dir, Protocol())
    study.pin()
    analyses = {
        "time_to_publication": timing.time_table,
        "time_to_publication_follow_up": timing.follow_up_table,
        "sensitivity_reporting_rates": sensitivity.scenario_rates,
        "results_by_route": routes.route_counts,
        "trial_route_sets": routes.route_sets,
    }
    for name, analysis in analyses.items():
        columns, expected = EXPECTED[name]
        actual_df = analysis(study).select(columns.split())
        assert_rows(actual_df, expected)
        assert "Join" not in final_plan(actual_df)


def test_uncollapsed_categories_follow_display_order(spark, study_dir):
    protocol = Protocol(min_registry_trials=1, min_country_trials=1)
    assert_rows(
        discover_jobs()["trial_category_labels"](spark, study_dir, protocol),
        [
            (T2, "isrctn", 2, "Peru", 1),
            (T3, "Cross-registered", 1, "Multinational", 2),
            (T5, "nct", 3, "Peru", 1),
        ],
    )


def test_invalid_cross_registrations_are_reported(spark, tmp_path):
    cross_regs = {
        "cross_reg_1": "NCT2",
        "cross_reg_2": "NCT3, NCT4",
        "cross_reg_3": "XYZ5",
    }
    data_dir = write_raw(
        tmp_path,
        registry_prefixes=[{"trn_prefix": "NCT", "registry": "nct", "preference": 1}],
        ictrp_trials=[
            {"row_no": 1, "trialid": "NCT1", "cross_registrations": "NCT6; ABC7"}
        ],
        manual_trials=[
            {"row_no": 1, "snapshot_date": JANUARY, "trialid": "NCT1", **cross_regs}
        ],
    )
    assert_rows(
        discover_jobs()["check_cross_registrations"](spark, data_dir).drop(
            "row_no", "trialid"
        ),
        [
            ("manual_trials", 2, "NCT3, NCT4", "stray_characters"),
            ("manual_trials", 3, "XYZ5", "unknown_registry"),
            ("ictrp_trials", 2, "ABC7", "unknown_registry"),
        ],
    )


def test_unexplained_results_include_url_and_comments(spark, study_dir, store):
    discover_jobs()["screen_excluded_results"](spark, study_dir, store.root)
    unexplained_df = store.load("unexplained_results").select(
        "row_no", "url", "comments"
    )
    assert_rows(unexplained_df, [(18, "link", "note")])


def test_report_metrics_are_reproducible_from_exported_tables(spark, study_dir, store):
    discover_jobs()["export_reporting_tables"](spark, study_dir, store.root)
    metrics = {
        row[:3]: row.value for row in report_from_tables(spark, store.root).collect()
    }
    assert metrics["reporting_rate", "all", "rate"] == 1 / 3
    assert metrics["screen_trials", "8", "n_excluded"] == 2
    assert metrics["route_venn_regions", "TRUE|TRUE|TRUE", "n_trials"] == 1
    assert metrics["route_lag_summary", "both|preprint_to_article", "median"] == 38
    assert metrics["sensitivity_reporting_rates", "follow_up", "n_results"] == 4


def test_refresh_is_idempotent_and_recomputes_only_affected_tables(
    spark, tmp_path, store, stop_before
):
    data_dir = write_study(tmp_path)
    refresh = discover_jobs()["refresh_study_database"]
    rate_job = discover_jobs()["reporting_rate"]
    log = [
        (T1, JANUARY, T3, False, 1, 0, None),
        (T2, JANUARY, None, True, 1, 0, None),
        (T3, JANUARY, None, True, 2, 3, day(5, 3)),
        (T4, JANUARY, T1, False, 0, 0, None),
        (T5, JANUARY, None, True, 1, 0, None),
        (T6, JANUARY, None, False, 1, 0, None),
    ]
    assert_rows(refresh(spark, data_dir, store.root), log)

    first_result, second_result = (
        finding(row_no, trial, ARTICLE, day(6, 10), "b", snapshot=FEBRUARY)
        for row_no, trial in ((40, "NCT3"), (41, "NCT5"))
    )
    add_file(tmp_path, "manual_results", [first_result])
    with stop_before(f"change_log/{FEBRUARY}"):
        refresh(spark, data_dir, store.root)
    assert rate_job(spark, store.root).first().n_results == 3

    add_file(tmp_path, "manual_results", [second_result])
    log += [
        (trial, FEBRUARY, None, True, n, 1, day(6, 10))
        for trial, n in ((T3, 2), (T5, 1))
    ]
    for _ in range(2):
        assert_rows(refresh(spark, data_dir, store.root), log)
    assert rate_job(spark, store.root).first().n_results == 2
    for name in (
        "deduplicate_trials",
        f"change_log/{JANUARY}",
        f"change_log/{FEBRUARY}",
    ):
        assert len(store.versions(name)) == 1
