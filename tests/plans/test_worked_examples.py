"""Tests for individual jobs, using small synthetic inputs and hand-calculated expected rows."""

from datetime import date, datetime

from tests.plans.test_small_study import T1, T2, T3, T4, T5, T6, day, finding
from tests.support import assert_rows, read_export, write_raw
from trialtide.plans.analysis.searches import search_period
from trialtide.plans.linkage.publications import publication_clusters
from trialtide.plans.linkage.study_records import merge_study_records
from trialtide.plans.quality.number_faults import (
    match_mistyped_numbers,
    validate_trial_numbers,
)
from trialtide.plans.upkeep.reviews import snapshot_changes
from trialtide.plans.upkeep.search_plan import plan_next_search_round
from trialtide.plans.upkeep.status_history import registry_status_history
from trialtide.protocol import ARTICLE, PREPRINT

PREFIXES = [
    {"trn_prefix": prefix, "registry": prefix.lower(), "preference": preference}
    for preference, prefix in enumerate(["NCT", "JPRN-UMIN", "JPRN"], 1)
]


def build_trial_records(*trials, **defaults):
    return [
        {"row_no": row_no, **defaults, **trial} for row_no, trial in enumerate(trials)
    ]


def build_findings(*trial_numbers):
    return [
        finding(row_no, trn, None, None, None)
        for row_no, trn in enumerate(trial_numbers)
    ]


def test_malformed_trial_number_with_known_prefix_has_no_registry(spark, tmp_path):
    data_dir = write_raw(
        tmp_path,
        registry_prefixes=PREFIXES,
        ictrp_trials=build_trial_records(
            {"trialid": "NCT12345678", "cross_registrations": "NCTjunk"}
        ),
        manual_results=build_findings(
            "NCT12345678\n", "JPRN-UMIN7", "JPRN-UMIN7", "JPRN-C12", "nct12345678"
        ),
    )
    assert_rows(
        validate_trial_numbers(spark, data_dir),
        [
            ("NCT12345678", "valid", "nct", "nct", 1),
            ("NCTjunk", "malformed", None, "nct", 1),
            ("NCT12345678\n", "malformed", None, "nct", 0),
            ("JPRN-UMIN7", "valid", "jprn-umin", "jprn-umin", 0),
            ("JPRN-C12", "valid", "jprn", "jprn", 0),
            ("nct12345678", "unknown", None, None, 0),
        ],
    )
    custom_pattern_df = validate_trial_numbers(spark, data_dir, {"NCT": "[a-z]+"})
    assert_rows(
        custom_pattern_df.filter("status = 'valid'").select("trn"), [("NCTjunk",)]
    )


def test_mistyped_number_is_ambiguous_only_if_it_matches_multiple_trials(
    spark, tmp_path
):
    data_dir = write_raw(
        tmp_path,
        ictrp_trials=build_trial_records(
            {"trialid": "NCT100", "cross_registrations": "NCT101"},
            {"trialid": "NCT200"},
        ),
        manual_results=build_findings(
            "nct100", "NCT10", "NCT10", "NCT300", "NCT010", "NCT200"
        ),
    )
    assert_rows(
        match_mistyped_numbers(spark, data_dir),
        [
            ("nct100", "NCT100", T1, 0, 1, 1, "unique"),
            ("NCT10", "NCT100", T1, 1, 2, 1, "unique"),
            ("NCT10", "NCT101", T1, 1, 2, 1, "unique"),
            ("NCT300", "NCT100", T1, 1, 1, 2, "ambiguous"),
            ("NCT300", "NCT200", T2, 1, 1, 2, "ambiguous"),
            ("NCT010", None, None, None, 1, 0, "none"),
        ],
    )


def test_study_merge_uses_first_non_null_value_per_field(spark, tmp_path, store):
    trials = build_trial_records(
        {
            "trialid": "X1",
            "phase": "III",
            "target_enrollment": "1e2",
            "public_title": "Last",
        },
        {
            "trialid": "JPRN2",
            "target_enrollment": "100",
            "date_registration": day(1, 5),
        },
        {
            "trialid": "NCT3",
            "phase": "II",
            "target_enrollment": "many",
            "public_title": "First",
        },
        cross_registrations="NCT3",
        date_registration=day(3, 1),
    )
    scrapes = [{"scrape_no": 1, "trial_id": "X1", "relevant_comp_date": day(6, 1)}]
    data_dir = write_raw(
        tmp_path,
        registry_prefixes=PREFIXES,
        ictrp_trials=trials,
        registry_scrapes=scrapes,
    )
    assert_rows(
        merge_study_records(spark, data_dir, store.root),
        [(T3, 3, day(1, 5), "First", "II", 100.0, None, day(6, 1), None, T1, "phase")],
    )
    assert_rows(
        store.load("study_conflicts"),
        [(T3, T3, "NCT3", "phase", "II", True), (T3, T1, "X1", "phase", "III", False)],
    )


def test_search_action_is_based_on_latest_scrape_per_trial(spark, tmp_path, store):
    early = datetime(2020, 7, 1)
    before_cutoff = datetime(2020, 9, 30, 23)
    at_cutoff = datetime(2020, 10, 1)
    scrapes = [
        *((trial, early, day(5, 1)) for trial in "ABCD"),
        ("A", before_cutoff, day(10, 1)),
        ("E", early, day(12, 1)),
        ("E", before_cutoff, day(9, 30)),
        ("F", early, day(12, 1)),
        ("F", at_cutoff, day(9, 1)),
    ]
    data_dir = write_raw(
        tmp_path,
        ictrp_trials=build_trial_records(
            *(
                {"trialid": trial, "cross_registrations": f"{trial}2"}
                for trial in "ABCDEF"
            ),
            study_type="Prevention",
            public_title="A trial",
            date_registration=day(3, 1),
        ),
        registry_scrapes=[
            {
                "scrape_no": i,
                "trial_id": trial,
                "scraped_at": scraped_at,
                "relevant_comp_date": rcd,
            }
            for i, (trial, scraped_at, rcd) in enumerate(scrapes)
        ],
        manual_results=[
            finding(1, "B", ARTICLE, None, "a"),
            finding(2, "C", PREPRINT, None, "b"),
        ],
    )
    assert_rows(
        plan_next_search_round(spark, data_dir, store.root)[
            "id", "rcd", "n_results", "action"
        ],
        [
            (T1, day(10, 1), 0, "drop"),
            (T2, day(5, 1), 1, "done"),
            (T3, day(5, 1), 1, "follow_up"),
            (T4, day(5, 1), 0, "search_again"),
            (T5, day(9, 30), 0, "first_search"),
        ],
    )
    assert [
        row["trn"] for row in read_export(store, "search_worklist")
    ] == "E E2 C C2 D D2".split()
    assert {row.n_trials for row in store.load("reports/search_actions").collect()} == {
        1
    }
    later_cutoff_df = plan_next_search_round(spark, data_dir, cutoff=date(2020, 10, 2))
    assert_rows(
        later_cutoff_df.filter("action = 'first_search'").select("id"), [(T5,), (T6,)]
    )


def test_search_period_uses_only_finished_searches(spark, tmp_path):
    lines = [
        *["StartDate,End Date,Progress,Finished"] * 3,
        "2020-10-02 09:00:00,2020-10-03 10:00:00,100,TRUE",
        "never,2020-11-05 23:59:59,100,true",
        "2020-01-01 00:00:00,2021-01-01 00:00:00,99,true",
    ]
    rows = [
        {"file_name": "f", "record_no": n, "csv_text": text}
        for n, text in enumerate(lines, 1)
    ]
    start = datetime(2020, 10, 2, 9)
    end = datetime(2020, 11, 5, 23, 59, 59)
    assert_rows(
        search_period(spark, write_raw(tmp_path, survey_csv_records=rows)),
        [(2, start, end, start.date(), end.date())],
    )


def test_publications_are_clustered_transitively_by_shared_identifiers(spark, tmp_path):
    manual = build_trial_records(
        {"doi": "10/A"}, {"cord_id": "c"}, {"cord_id": "7"}, snapshot_date=day(5, 1)
    )
    verified = [{"doi": " 10/a", "pmid": 7}, {"pmid": 7, "cord_id": "c"}]
    data_dir = write_raw(
        tmp_path,
        manual_results=manual,
        verified_results=build_trial_records(*verified, snapshot_date=day(5, 1)),
    )
    cluster = [
        (origin, i, "manual:0", 4) for origin in ("manual", "verified") for i in (0, 1)
    ]
    assert_rows(
        publication_clusters(spark, data_dir), [*cluster, ("manual", 2, "manual:2", 1)]
    )


def test_snapshot_diff_reports_added_removed_and_changed_reviews(spark, tmp_path):
    records = [
        (5, "A", True),
        (5, "B", True),
        (6, "A", None),
        (6, "A", True),
        (6, "C", True),
    ]
    reviews = (
        {"snapshot_date": day(month, 1), "trialid": trial, "covid": covid}
        for month, trial, covid in records
    )
    assert_rows(
        snapshot_changes(
            spark, write_raw(tmp_path, manual_trials=build_trial_records(*reviews))
        ),
        [
            (day(6, 1), "A", "covid", "changed", "TRUE", None),
            (day(6, 1), "B", "trialid", "removed", "B", None),
            (day(6, 1), "C", "trialid", "added", None, "C"),
        ],
    )


def test_postponed_then_reverted_completion_date_creates_three_versions(
    spark, tmp_path
):
    scrapes = [
        {"scrape_no": -i, "trial_id": "A", "scraped_at": datetime(2020, 7, i)}
        | {"relevant_comp_date": day(9, completion_day)}
        for i, completion_day in enumerate([1, 1, 11, 1], 1)
    ]
    history = registry_status_history(
        spark, write_raw(tmp_path, registry_scrapes=scrapes * 2)
    )
    assert_rows(
        history["version", "valid_to", "n_scrapes", "slip_days"],
        [
            (1, datetime(2020, 7, 3), 2, None),
            (2, datetime(2020, 7, 4), 1, 10),
            (3, None, 1, -10),
        ],
    )
