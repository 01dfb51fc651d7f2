from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from trialtide.llm import syncmers
from trialtide.llm.syncmers import (
    SyncmerConfig,
    fingerprint,
    fingerprint_texts,
    match_fingerprints,
)

PAIRS_SCHEMA = "one string, other string"


@settings(max_examples=200)
@given(
    st.lists(st.text("abé😀", max_size=40), min_size=1),
    st.integers(1, 4),
    st.integers(1, 6),
)
def test_anchors_are_closed_syncmers(texts, s, max_gap):
    hash_by_kmer = {}
    for text, packed in zip(
        texts, fingerprint_texts(pa.array(texts), SyncmerConfig(s + max_gap, s))
    ):
        expected = []
        for start in range(len(text) - s - max_gap + 1):
            kmer = np.array(
                [ord(char) for char in text[start:][: s + max_gap]], np.uint32
            )
            smer_hashes = syncmers.substring_hashes(kmer, s)
            expected += [start] * (
                smer_hashes.min() in (smer_hashes[0], smer_hashes[-1])
            )
        length, hashes, positions = syncmers.decode_fingerprint(packed.as_py())
        assert (length, sorted(positions)) == (len(text), expected or [0])
        assert np.diff(expected).max(initial=0) <= max_gap
        for kmer_hash, start in zip(hashes, positions if expected else []):
            assert (
                hash_by_kmer.setdefault(text[start:][: s + max_gap], kmer_hash)
                == kmer_hash
            )


@settings(max_examples=200)
@given(st.lists(st.text("ab😀", min_size=7, max_size=60), min_size=2, max_size=2))
def test_similarity_equals_multiset_jaccard_of_syncmers(texts):
    config = SyncmerConfig(5, 2)
    fingerprints = fingerprint_texts(pa.array(texts), config).to_pylist()
    counts_a, counts_b = (
        Counter(text[start:][:5] for start in syncmers.decode_fingerprint(packed)[2])
        for text, packed in zip(texts, fingerprints)
    )
    expected = (counts_a & counts_b).total() / (counts_a | counts_b).total()
    assert syncmers.match_pair(*fingerprints, config)["likeness"] == expected


def test_moved_passage_is_located_in_both_texts():
    passage = generate_text(1, 100, "cc")
    text_a = generate_text(2, 50) + passage + generate_text(3, 20)
    text_b = generate_text(4, 7, "bb") + passage
    match = syncmers.match_pair(
        *fingerprint_texts(pa.array([text_a, text_b])).to_pylist()
    )
    [(start_a, start_b, length)] = match["spans"]
    assert text_a[start_a:][:length] == text_b[start_b:][:length]
    assert (
        len(passage) - 48 <= length <= len(passage) and 0.4 < match["likeness"] < 0.75
    )


def test_matching_handles_edge_case_texts(table):
    long_text = generate_text(1, 200_000)
    cases = [
        (None, "", 1, 1),
        *[("short", "short", 1, 1)] * 2,
        ("short", "other", 0, 0),
        ("", long_text, 0, 0),
        (long_text, long_text, 1, 1),
        (long_text, long_text + generate_text(2, 20), 0.99, 0.99999),
        ("a" * 1031, "a" * 531, 0.5, 0.5),
    ]
    pairs = table(cases, f"{PAIRS_SCHEMA}, likeness double, spans double")
    match = match_fingerprints(fingerprint("one"), fingerprint("other"))
    for low, high, actual in pairs.select("likeness", "spans", match).collect():
        assert low <= actual.likeness <= high and bool(actual.spans) == (low > 0)


def test_null_fingerprints_and_empty_input(table):
    pair_with_null = table([("text", None)], "one string, other binary")
    assert (
        pair_with_null.select(match_fingerprints(fingerprint("one"), "other")).first()[
            0
        ]
        is None
    )
    assert table([], PAIRS_SCHEMA).select(fingerprint("one")).collect() == []
