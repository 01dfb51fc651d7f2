import re

from tests.support import final_plan
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.sources.raw import RawTables


def test_latest_snapshot_filter_is_pushed_down_to_scan(spark, sample_dir, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    plan = final_plan(
        RawTables(spark, sample_dir).latest("manual_results").select("doi")
    )
    assert re.search(r"DataFilters: \[[^]]*snapshot_date#\d+ = ", plan)


def test_unused_trial_columns_are_pruned(spark, sample_dir, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )
    trials = DerivedDatabase(spark, sample_dir, with_ids=False).cleaned_trials
    plan = final_plan(trials.filter("is_reg_2020").select("id"))
    read_schema = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert (
        "date_registration" in read_schema
        and "public_title" not in read_schema
        and "comments" not in read_schema
    )
