import bisect
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, write_tables
from tests.support import assert_rows, raw_rows
from trialtide.llm import jobs
from trialtide.llm.best_fit import best_fit, pack_best_fit, plan_step
from trialtide.llm.packing import assemble_sequences
from trialtide.llm.tokenization import Vocabulary

ITEMS_SCHEMA = "key long, size long"
FRAGMENTS = [*"a1.'s \n\t\r\x1c\x85\xa0 ᠎  　é語😀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(
        "byte_bpe_50k.json", end_id=0, by_word=True, keeps_space=True
    )


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def count_sequences_reference(sizes, capacity):
    """Return the number of sequences used by sequential best-fit-decreasing packing."""
    gaps = []
    for size in sorted(sizes, reverse=True):
        index = bisect.bisect_left(gaps, size)
        bisect.insort(gaps, (gaps.pop(index) if index < len(gaps) else capacity) - size)
    return len(gaps)


def validate_and_get_sequence_sizes(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return its item sizes."""
    sequences = defaultdict(list)
    for sequence_id, offset, size in sorted(placements):
        sequences[sequence_id].append((offset, size))
    for items in sequences.values():
        offsets, sizes = zip(*items)
        assert list(offsets) == [0, *accumulate(sizes[:-1])] and sum(sizes) <= capacity
    return sorted([size for _, size in items] for items in sequences.values())


def packed(table, sizes, capacity):
    placements = best_fit(table(enumerate(sizes), ITEMS_SCHEMA), capacity).collect()
    assert sorted(placement.key for placement in placements) == list(range(len(sizes)))
    return validate_and_get_sequence_sizes(
        [(sequence_id, offset, sizes[key]) for key, sequence_id, offset in placements],
        capacity,
    )


def expected_chunks(doc_id, token_ids, capacity):
    ends = range(len(token_ids), 0, -capacity)[::-1]
    for i, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, i, start, end - start, zlib.crc32(
            np.array(token_ids[start:end], "<u4").tobytes()
        )


@settings(max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, encode, texts):
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == list(
        map(encode, texts)
    )


def test_best_fit_uses_smallest_gap_and_falls_back_on_conflict(table, tiny_tasks):
    sizes = [100, 90, 70, 60, 55, 30, 30, 10, 44, 50]
    assert packed(table, sizes, 100) == [
        [50],
        [55, 44],
        [60, 30],
        [70, 30],
        [90, 10],
        [100],
    ]


def test_plan_step_opens_sequences_only_when_no_gap_fits():
    chunk_counts = np.bincount([4] * 7 + [1] * 3, minlength=11)
    gap_counts = np.bincount([9, 3], minlength=11)
    assert plan_step(chunk_counts, gap_counts).n_opened == 3
    small_chunk_counts = np.bincount([10] * 8 + [1] * 90, minlength=81)
    assert (
        plan_step(small_chunk_counts, np.zeros_like(small_chunk_counts)).n_opened == 3
    )


@pytest.mark.parametrize(("low", "high"), [(1, 129), (20, 58), (7, 8)])
def test_sequence_count_is_within_tolerance_of_sequential_best_fit(table, low, high):
    sizes = np.random.default_rng(low).integers(low, high, 3000).tolist()
    assert len(packed(table, sizes, 128)) <= 1.002 * count_sequences_reference(
        sizes, 128
    )


def test_packs_and_assembles_edge_case_rows(table, vocabulary, encode):
    texts = [
        None,
        "",
        " ",
        "a" + " a" * 14,
        "a" + " a" * 15,
        generate_text(1, 20_000),
        generate_text(2, 3, "cc"),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, ""), (1, "same id")]
    docs = table(
        [(*row, "x", "y") for row in rows],
        f"{DOCUMENTS_SCHEMA}, key string, length string",
    )
    chunks_df = pack_best_fit(docs, vocabulary, 16)
    assert_rows(
        chunks_df.select("doc_id", "piece", "start", "length", "ids_crc32"),
        [
            chunk
            for doc_id, text in rows
            for chunk in expected_chunks(doc_id, encode(text), 16)
        ],
    )
    sequences = assemble_sequences(chunks_df, 16).collect()
    assert len(sequences) == len(
        validate_and_get_sequence_sizes(
            chunks_df["sequence_id", "offset", "length"].collect(), 16
        )
    )
    assert sum(row.n_tokens for row in sequences) == sum(
        len(encode(text)) for _, text in rows
    )


def test_packs_sample_corpus_efficiently_without_token_loss(spark, sample_dir, encode):
    rows = jobs.pack_corpus_best_fit(spark, sample_dir).collect()
    docs = raw_rows(sample_dir, "documents")
    expected = [
        chunk
        for doc in docs
        for chunk in expected_chunks(doc["doc_id"], encode(doc["text"]), 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequences = validate_and_get_sequence_sizes(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert (
        len(sequences)
        <= count_sequences_reference([row.length for row in rows], 2048) + 1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.pack_corpus_best_fit(spark, write_tables(tmp_path)).collect() == []
