"""Tests for manual deduplication rulings.

In the small study dataset, trial 1 links to trials 3, 2 and 4, in that order.
"""

import pytest

from tests.plans.test_small_study import T1, T2, T3, T4, T5, T6, write_study
from tests.support import assert_rows, model_rows, read_export
from trialtide.operators.checks import DataQualityError
from trialtide.plans.analysis.rates import reporting_rate
from trialtide.plans.linkage.rulings import RULINGS_SCHEMA, apply_duplicate_rulings


def test_rulings_apply_transitively_and_conflicts_are_reported(
    spark, table, tmp_path, store
):
    (tmp_path / "rulings").mkdir()
    (tmp_path / "rulings" / "sheet.csv").write_text(
        f"id,other_id,ruling\n{T2},{T3},apart\n"
    )
    invalid = [
        ("apart", T5, T5),
        ("apart", T5, "tri99999"),
        ("primary", None, None),
        ("keep", T5, None),
    ]
    rulings_df = table(
        [("primary", T4, None), *[("primary", T1, None)] * 2, *invalid], RULINGS_SCHEMA
    )
    data_dir = write_study(tmp_path)
    assert_rows(
        apply_duplicate_rulings(
            spark, data_dir, store.root, rulings_df, str(tmp_path / "rulings")
        ),
        [
            (T1, T1, 3, 7, False, True),
            (T2, T2, 1, 1, False, True),
            (T3, T1, 3, 7, False, False),
            (T4, T1, 3, 7, True, False),
            (T5, T5, 1, 1, False, True),
            (T6, T6, 1, 1, False, False),
        ],
    )
    assert_rows(
        store.load("reports/overruled_rulings").select("id", "reason"),
        [
            (T4, "rival_primary"),
            (T5, "apart_from_itself"),
            (T5, "unknown_trial"),
            (None, "unknown_trial"),
            (T5, "unknown_ruling"),
        ],
    )
    assert_rows(store.load("reports/refused_links"), [(T2, T1, T2, T1)])
    assert [row["id"] for row in read_export(store, "duplicate_groups")] == [T1, T3, T4]
    registrations = [
        (T1, i, trn) for i, trn in enumerate(["NCT3", "ISRCTN2", "DRKS1", "DRKS4"], 1)
    ]
    registrations += [(T2, 1, "ISRCTN2"), (T5, 1, "NCT5"), (T6, 1, "NCT6")]
    assert_rows(
        store.load("deduplicate_registrations")["id", "n_trn", "trn"], registrations
    )
    assert_rows(reporting_rate(spark, store.root)["n_trials", "n_results"], [(3, 4)])
    with pytest.raises(DataQualityError, match="cannot be followed"):
        apply_duplicate_rulings(
            spark, data_dir, rulings=table(invalid, RULINGS_SCHEMA), strict=True
        )


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_groups_match_duplicate_clusters_without_rulings(request, spark, data):
    data_dir = request.getfixturevalue(data)
    assert_rows(
        apply_duplicate_rulings(spark, data_dir)["id", "group_primary", "n_trials"],
        [tuple(row.values())[:3] for row in model_rows(data_dir, "duplicate_clusters")],
    )
