import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text
from tests.support import raw_rows
from trialtide.llm import jobs
from trialtide.llm.packing import assemble_sequences, pack_documents
from trialtide.llm.tokenization import Vocabulary

EDGE_CASE_FRAGMENTS = [
    *"aΣİ1.'s \t\n\x0b\x1c\x85\xa0\u0301\u2003\0",
    "'ll",
    "<|endoftext|>",
    "ᄀ",
    "ᅡ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=1, by_word=True)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@settings(max_examples=200)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encoding_by_word_matches_reference_tokenizer(vocabulary, ids_of, texts):
    for vocab in (vocabulary, replace(vocabulary, by_word=False)):
        encoded = vocab.encode(pa.array(texts, pa.string())).to_pylist()
        assert list(map(unpack, encoded)) == list(map(ids_of, texts))


def test_edge_case_rows_round_trip_through_packed_sequences(table, vocabulary, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 20_000)),
        (None, "no id"),
        *[(4, "twice over")] * 2,
    ]
    docs = table(
        [(*row, "clash") for row in rows], f"{DOCUMENTS_SCHEMA}, ids string"
    ).repartition(9)
    segments = pack_documents(docs, vocabulary, sequence_length=50)
    sequences = (
        assemble_sequences(segments, 50, padding_id=7).orderBy("sequence_id").collect()
    )

    n_tokens = sum(len(ids_of(text)) for _, text in rows)
    token_stream = unpack(b"".join(sequence.ids for sequence in sequences))
    assert token_stream[n_tokens:] == [7] * (-n_tokens % 50)
    assert all(
        sum(b.length for b in sequence.boundaries) == sequence.n_tokens
        for sequence in sequences
    )
    actual = [
        (segment.doc_id, token_stream[segment.doc_offset :][: segment.doc_tokens])
        for segment in segments.filter("start = 0").collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((key, ids_of(text)) for key, text in rows), key=repr
    )


def test_job_fills_sequences_without_gaps(spark, sample_dir, ids_of):
    token_ids = {
        row["doc_id"]: ids_of(row["text"]) for row in raw_rows(sample_dir, "documents")
    }
    position, n_packed = 0, defaultdict(int)
    for segment in (
        jobs.pack_corpus(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    ):
        assert (segment.sequence_id, segment.offset) == divmod(position, 2048)
        assert 0 < segment.length <= 2048 - segment.offset
        assert (segment.start, segment.doc_tokens) == (
            n_packed[segment.doc_id],
            len(token_ids[segment.doc_id]),
        )
        expected_ids = token_ids[segment.doc_id][segment.start :][: segment.length]
        assert segment.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
        position += segment.length
        n_packed[segment.doc_id] += segment.length
    assert n_packed == {key: len(ids) for key, ids in token_ids.items()}


def test_empty_input(table, vocabulary):
    assert (
        assemble_sequences(
            pack_documents(table([], DOCUMENTS_SCHEMA), vocabulary)
        ).collect()
        == []
    )
