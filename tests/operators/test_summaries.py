from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import assert_rows
from trialtide.operators.categories import (
    Category,
    lump_rare,
    order_levels,
    order_levels_by,
)
from trialtide.operators.funnel import attrition_funnel, write_funnel
from trialtide.operators.sets import venn_regions
from trialtide.operators.summaries import quartile_summary, summary_table
from trialtide.sources.scratch import materialize, release

FLAG = st.sampled_from([True, True, False, None])


@given(st.lists(st.tuples(FLAG, FLAG, FLAG)))
def test_funnel_matches_sequential_filtering(table, rows):
    expected, remaining = [(0, "all", len(rows), 0, 0)], rows
    for i, name in enumerate("abc"):
        outcomes = Counter(row[i] for row in remaining)
        expected.append((i + 1, name, outcomes[True], outcomes[False], outcomes[None]))
        remaining = [row for row in remaining if row[i]]
    df = table(rows, "a boolean, b boolean, c boolean")
    filtered, counts = attrition_funnel(df, {name: col(name) for name in "abc"}, "all")
    assert_rows(counts, expected)
    assert_rows(filtered, remaining)


@given(
    st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["x", "y", "other", None])))
)
def test_venn_regions_partition_the_union(table, rows):
    x, y = ({key for key, label in rows if label == name} for name in "xy")
    regions = venn_regions(
        table(rows, "k int, s string"), "k", "s", {"in_x": "x", "in_y": "y"}
    )
    sizes = [
        (True, False, len(x - y)),
        (False, True, len(y - x)),
        (True, True, len(x & y)),
    ]
    assert_rows(
        regions, [(*row, row[2] / len(x | y) if x | y else None) for row in sizes]
    )


def test_quartiles_are_exact_when_group_spans_partitions(table, tiny_tasks):
    rng = np.random.default_rng(0)
    groups = {
        "one": [3.0],
        None: [0.0, 19, 30, 55],
        "many": rng.normal(size=400).round(1).tolist(),
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    assert_rows(
        quartile_summary(table(rows, "k string, v double"), "v", "k"),
        [
            (k, len(v), *np.percentile(v, [25, 50, 75]).tolist())
            for k, v in groups.items()
        ],
    )


def test_summary_table_includes_zero_count_cells(table):
    df = table(
        [("in", 4.0, "a"), ("in", None, None)], "arm string, size double, kind string"
    )
    cells = summary_table(df, "arm", ["in", "out"], "size", [Category("kind")])
    assert_rows(
        cells.select("stratum", "level", "n", "pct", "median"),
        [
            *((stratum, "a", 1, 100.0, None) for stratum in ("in", "Overall")),
            *((stratum, "all", 1, None, 4.0) for stratum in ("in", "Overall")),
            ("out", "a", 0, None, None),
            ("out", "all", 0, None, None),
        ],
    )


def test_rare_levels_are_lumped_and_explicit_order_overrides_frequency(table):
    category = Category(
        "c", min_count=2, other="rare", first=("p", "absent"), last=("rare",)
    )
    lumped = lump_rare(table(zip([*"aabbbppvwxyz", None]), "c string"), [category])
    assert_rows(
        lumped.groupBy("c").count(),
        [("a", 2), ("b", 3), ("p", 2), ("rare", 5), (None, 1)],
    )
    level_order = order_levels(lumped, [category]).drop("variable")
    assert_rows(level_order, [("p", 1), ("b", 2), ("a", 3), ("rare", 4)])


def test_levels_can_be_ordered_by_mean(table):
    df = table([("a", 9), ("a", 1), ("b", 4), ("c", None)], "c string, v int")
    assert_rows(
        order_levels_by(df, "c", "v"),
        [("b", 1, 4.0, 1), ("a", 2, 5.0, 2), ("c", 0, None, 3)],
    )


def test_write_funnel_computes_counts_without_rescanning_source(table, store):
    values = (True, False, None)
    df = table([(a, b) for a in values for b in values], "a boolean, b boolean")
    criteria = {name: col(name) for name in "ab"}
    source = materialize(df)
    results = write_funnel(
        source, criteria, "all", lambda filtered: store.save("kept", filtered)
    )
    release(source)
    for actual, expected in zip(results, attrition_funnel(df, criteria, "all")):
        assert actual.dtypes == expected.dtypes
        assert_rows(actual, expected.collect())
