"""Tests for text-based link suggestions, evaluated against identifier-based links."""

import random
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from tests.support import assert_rows, model_rows, raw_rows, write_raw
from trialtide.operators.joins import TILE_ROWS_SETTING
from trialtide.plans.linkage.publications import link_preprints_to_articles
from trialtide.plans.linkage.suggestions import (
    find_similar_records,
    suggest_cross_registrations,
    suggest_trials_for_results,
)
from trialtide.protocol import ARTICLE, PREPRINT


def test_trial_suggestions_meet_minimum_hit_rate(spark, sample_dir, store):
    rows = suggest_trials_for_results(spark, sample_dir, store.root).collect()
    titled_ids = {
        t["trialid"]
        for t in model_rows(sample_dir, "trial_records")
        if t["public_title"]
    }
    known_links = {
        (row["row_no"], row["trn_1"])
        for row in model_rows(sample_dir, "latest_verified")
        if row["title"] and row["trn_1"] in titled_ids
    }
    hit_rate = len(known_links & {(row.row_no, row.trialid) for row in rows}) / len(
        known_links
    )
    assert hit_rate >= 0.8
    assert store.load("reports/trial_suggestions").first().hit_rate == pytest.approx(
        hit_rate
    )


def test_suggestions_depend_only_on_title_tokens(spark, awkward_dir, tmp_path):
    originals = raw_rows(awkward_dir, "verified_results")
    uppercase_copies = [
        row
        | {
            "row_no": row["row_no"] + 10**6,
            "title": row["title"].encode().upper().decode(),
        }
        for row in originals
        if row["title"]
    ]
    publications = originals + [row | {"trn_1": None} for row in uppercase_copies]
    trials = raw_rows(awkward_dir, "ictrp_trials")
    data_dir = write_raw(tmp_path, ictrp_trials=trials, verified_results=publications)

    suggestions_by_row = defaultdict(list)
    for row_no, *suggestion in sorted(
        suggest_trials_for_results(spark, data_dir).collect()
    ):
        suggestions_by_row[row_no].append(suggestion)
    assert suggestions_by_row
    for row_no, suggestions in list(suggestions_by_row.items()):
        ranks, trialids, scores = zip(*suggestions)
        assert ranks == (1, 2, 3)[: len(set(trialids))]
        assert [1, *scores, 0] == sorted([1, *scores, 0], reverse=True)
        assert row_no > 10**5 or suggestions_by_row[row_no + 10**6] == suggestions


def test_cross_registration_suggestions_meet_minimum_recall(spark, sample_dir, store):
    rows = suggest_cross_registrations(spark, sample_dir, store.root).collect()
    clusters = model_rows(sample_dir, "duplicate_clusters")
    cluster_by_id = {row["id"]: row["cluster_primary"] for row in clusters}
    pair_clusters = {row["cluster_primary"] for row in clusters if row["n_trials"] == 2}
    assert len({(row.id_a, row.id_b) for row in rows}) == len(rows)
    for row in rows:
        assert row.id_a < row.id_b and 0 <= row.score <= 1
        assert row.is_known == (cluster_by_id[row.id_a] == cluster_by_id[row.id_b])
    recall = len(
        pair_clusters & {cluster_by_id[row.id_a] for row in rows if row.is_known}
    ) / len(pair_clusters)
    assert recall >= 0.8 and sum(row.is_known for row in rows) >= 0.4 * len(rows)
    assert store.load(
        "reports/cross_registration_suggestions"
    ).first().recall == pytest.approx(recall)


def test_preprints_are_linked_by_strongest_evidence(spark, tmp_path):
    # The publications and their identifiers are synthetic.
    def build_publication(row_no, pub_type, day, **fields):
        publication_date = date(2020, 6, day) if day else None
        return {
            "row_no": row_no,
            "snapshot_date": date(2021, 1, 1),
            "pub_type": pub_type,
            "doi": f"10.5555/x{row_no}",
            "date_publication": publication_date,
            **fields,
        }

    manual = [
        build_publication(1, PREPRINT, 1, trialid="A", cord_id="c"),
        build_publication(2, ARTICLE, 21, trialid="A", cord_id="c"),
        build_publication(3, PREPRINT, 1, trialid="B"),
        build_publication(4, ARTICLE, 11, trialid=" b"),
        build_publication(5, ARTICLE, 12, trialid="B", doi="10.5555/X4"),
        build_publication(6, PREPRINT, 1, trialid="C"),
        build_publication(7, ARTICLE, 5, trialid="C"),
        build_publication(8, ARTICLE, 6, trialid="C"),
        build_publication(9, PREPRINT, 9, trialid="D"),
        build_publication(10, ARTICLE, 2, trialid="D"),
        build_publication(11, PREPRINT, None, doi=None),
        build_publication(12, ARTICLE, None, doi=None),
        *(build_publication(row_no, PREPRINT, 10) for row_no in (13, 15, 22)),
        *(build_publication(row_no, ARTICLE, 12) for row_no in (14, 16)),
        build_publication(17, PREPRINT, 10, cord_id="d"),
        build_publication(18, ARTICLE, 1, cord_id="d"),
        build_publication(19, ARTICLE, 13, cord_id="d"),
        build_publication(20, PREPRINT, 10, cord_id="e"),
        build_publication(21, ARTICLE, 1, cord_id="e"),
        build_publication(23, ARTICLE, 14, trialid="F"),
    ]
    long_title = "Effect of early pemovir on fever and cough in older adults at home"
    verified = [
        build_publication(6, None, None, title="Zorvimab for cough in Kelden"),
        build_publication(7, None, None, title="A cost study of masks"),
        build_publication(8, None, None, title="ZORVIMAB for cough in Kelden."),
        build_publication(13, None, None, title="A working title"),
        build_publication(14, None, None, title=long_title),
        build_publication(99, None, None, title=long_title, doi="10.5555/x13"),
        build_publication(
            15, None, None, title="Quaxolin dosing for asthma in children wearing masks"
        ),
        build_publication(16, None, None, title="Masks"),
        build_publication(22, None, None, trn_1="E", trn_2="F"),
    ]
    data_dir = write_raw(tmp_path, manual_results=manual, verified_results=verified)
    pairs = link_preprints_to_articles(spark, data_dir)
    assert_rows(
        pairs.select("preprint_id", "article_id", "evidence", "gap_days"),
        [
            ("manual:1", "manual:2", "cord_id", 20),
            ("manual:3", "manual:4", "trial", 10),
            ("manual:6", "manual:8", "title", 5),
            ("manual:13", "manual:14", "title", 2),
            ("manual:17", "manual:19", "cord_id", 3),
            ("manual:20", "manual:21", "cord_id", None),
            ("manual:22", "manual:23", "trial", 4),
        ],
    )
    assert_rows(pairs.filter("is_out_of_order").select("preprint_id"), [("manual:20",)])


def test_duplicate_titles_are_chained_and_each_matches_a_similar_title(
    spark, tiny_tasks
):
    trials = spark.range(51).selectExpr(
        "id AS doc",
        "'one two three four five six seven eight nine' || if(id = 50, ' ten', '') AS text",
        *(f"'1' AS {name}" for name in ("target_enrollment", "phase", "countries")),
        "date '2020-01-01' AS date_registration",
    )
    chain_pairs = {(n, n + 1) for n in range(49)}
    fuzzy_pairs = {(n, 50) for n in range(50)}
    matches = find_similar_records(trials, 0.7)
    assert_rows(matches.representative_pairs().drop("score"), chain_pairs | {(0, 50)})
    assert_rows(
        matches.all_pairs().drop("score"), {*combinations(range(50), 2), *fuzzy_pairs}
    )


def test_distinct_records_with_same_title_yield_linear_pair_count(spark):
    trials = spark.range(2000).selectExpr(
        "id AS doc",
        "'a common title' AS text",
        *(
            f"string(id) AS {name}"
            for name in ("target_enrollment", "phase", "countries")
        ),
        "date '2020-01-01' AS date_registration",
    )
    pairs = find_similar_records(trials, 0.7).representative_pairs()
    assert_rows(pairs.drop("score"), [(doc, doc + 1) for doc in range(1999)])


def test_all_records_with_identical_or_similar_titles_are_scored(table, configure):
    configure({TILE_ROWS_SETTING: "2"})
    # The titles' cosine similarity is 0.74, so they match only if enrollment is equal or missing.
    short_title = "one two three"
    long_title = "one two three four"
    records = [(short_title, n) for n in ("10", "20", "30", None)]
    records += [(long_title, n) for n in ("40", "30", None, "30")]
    trials = table(
        [
            (doc, *record, "1", "Kelden", date(2020, 1, 1))
            for doc, record in enumerate(records)
        ],
        "doc long, text string, target_enrollment string, phase string, countries string, "
        "date_registration date",
    )
    same_title_pairs = {*combinations(range(4), 2), *combinations(range(4, 8), 2)}
    null_enrollment_pairs = {(3, doc) for doc in range(4, 8)} | {
        (doc, 6) for doc in range(4)
    }
    pairs = find_similar_records(trials, 0.7).all_pairs()
    assert_rows(
        pairs.drop("score"), same_title_pairs | null_enrollment_pairs | {(2, 5), (2, 7)}
    )


def test_shuffled_and_written_rows_are_bounded_with_frequent_tokens(table, traffic):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(80)]
    titles = [" ".join(rng.sample(vocabulary, 12)) for _ in range(1000)]
    trials = table(enumerate([*titles, titles[0]]), "doc long, text string").selectExpr(
        "*",
        *(f"'1' AS {name}" for name in ("target_enrollment", "phase", "countries")),
        "date '2020-01-01' AS date_registration",
    )
    with traffic() as metrics:
        assert_rows(
            find_similar_records(trials, 0.9).representative_pairs(), [(0, 1000, 1.0)]
        )
    assert metrics["shuffled_rows"] + metrics["written_rows"] < 100 * len(titles)
