import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, write_tables
from tests.support import assert_rows, final_plan, raw_rows
from trialtide.llm import jobs
from trialtide.llm.fenwick import FenwickTree
from trialtide.llm.fill_in_middle import (
    InfillConfig,
    fill_in_middle,
    find_split_points,
    restore,
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_text_reference(text, first_draw, second_draw):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    start, end = sorted((first_draw % (len(units) + 1), second_draw % (len(units) + 1)))
    return len(units), *map("".join, (units[:start], units[start:end], units[end:]))


def fill_in_middle_reference(doc_id, text):
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    first_draw, second_draw, fim_draw, spm_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    n_units, prefix, middle, suffix = split_text_reference(
        text, first_draw, second_draw
    )
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 90:
        return n_units, "plain", None, None, text
    if spm_draw % 100 < 20:
        return (
            n_units,
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        n_units,
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@settings(max_examples=100)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=70)
)
def test_fenwick_tree_matches_cumulative_sums(counts):
    tree = FenwickTree(np.array(counts))
    prefix_sums = np.cumsum([(0, 0), *counts], axis=0)
    assert (tree.before(np.arange(len(prefix_sums))) == prefix_sums).all()
    ranks = np.arange(prefix_sums[-1, 0] + 1)
    blocks, block_prefix_sums = tree.descend(0, ranks)
    assert (blocks == np.searchsorted(prefix_sums[1:, 0], ranks, "right")).all()
    assert (block_prefix_sums == prefix_sums[blocks]).all()


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.text("azAZ@[`{ \né語😀", max_size=30), *[st.integers(0, 2**32)] * 2
        ),
        min_size=1,
    ),
    st.sampled_from([1, 3, 8, 128]),
)
def test_split_points_match_reference(cases, block_bytes):
    texts, *draws = zip(*cases)
    actual = find_split_points(
        pa.array(texts), np.column_stack(draws), block_bytes
    ).to_pylist()
    reference_splits = (split_text_reference(*case) for case in cases)
    expected = [
        (n, len(prefix), len(middle)) for n, prefix, middle, _ in reference_splits
    ]
    assert [tuple(split.values()) for split in actual] == expected


def test_transforms_and_restores_edge_case_rows(table):
    texts = [None, "", "x", "<", "a<P", "S><", "has <M> inside", "é" * 9, "w" * 300_000]
    rows = [
        (doc_id, text) for text in texts for doc_id in (None, -7, 2**62, *range(12), 3)
    ]
    rows.append((5, generate_text(1, 150_000, "cc") + generate_text(2, 50_000)))
    docs = table(
        [(*row, "clash", "kept") for row in rows],
        f"{DOCUMENTS_SCHEMA}, form string, own string",
    )
    result_df = fill_in_middle(docs)
    assert result_df.columns[:4] == ["doc_id", "text", "own", "n_units"]
    assert_rows(
        result_df.withColumn("restored", restore("output", "form")),
        [
            (
                doc_id,
                text,
                "kept",
                *fill_in_middle_reference(doc_id, text or ""),
                text or "",
            )
            for doc_id, text in rows
        ],
    )
    assert "Exchange" not in final_plan(result_df)


def test_custom_sentinels_and_rates(table):
    config = InfillConfig(7, 100, 100, "[pre]", "[suf]", "[mid]")
    result_df = fill_in_middle(
        table([(1, "a <P> b"), (2, "[mid]")], DOCUMENTS_SCHEMA), config
    )
    assert_rows(
        result_df.select("form", restore("output", "form", config)),
        [("spm", "a <P> b"), ("plain", "[mid]")],
    )
    for invalid_sentinels in ({"prefix": "|P|"}, {"prefix": "<S>"}, {"middle": ""}):
        with pytest.raises(ValueError, match="overlap"):
            InfillConfig(**invalid_sentinels)


def test_sample_documents_match_reference(spark, sample_dir):
    expected = []
    for row in raw_rows(sample_dir, "documents"):
        *split_metadata, output = fill_in_middle_reference(
            row["doc_id"], row["text"] or ""
        )
        expected.append(
            (row["doc_id"], *split_metadata, sha256(output), sha256(row["text"] or ""))
        )
    assert_rows(jobs.infill_documents(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.infill_documents(spark, write_tables(tmp_path)).collect() == []
