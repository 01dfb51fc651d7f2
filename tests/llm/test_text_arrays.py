from collections import Counter
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from trialtide.llm import text_arrays
from trialtide.llm.runtime import slice_by_bytes

TEXTS = st.lists(
    st.none() | st.text("abé\0 \n\t", max_size=40) | st.text(max_size=20), min_size=1
)


def parts(values, offsets):
    return [values[start:stop].tolist() for start, stop in pairwise(offsets)]


def assert_hashes_one_to_one(hashes, values):
    assert [len(segment) for segment in hashes] == [len(segment) for segment in values]
    pairs = set(zip(sum(hashes, []), sum(values, [])))
    assert (
        len(pairs)
        == len({left for left, _ in pairs})
        == len({right for _, right in pairs})
    )


@settings(max_examples=200)
@given(TEXTS)
def test_word_and_shingle_hashes_are_one_to_one(texts):
    expected = [(text or "").encode().split() for text in texts]
    words = text_arrays.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert_hashes_one_to_one(parts(words.hashes, words.bounds), expected)
    assert words.lengths.tolist() == [
        len(word) for tokens in expected for word in tokens
    ]

    shingles = text_arrays.shingle_hashes(words, 3)
    ngrams = [
        list(zip(tokens, tokens[1:], tokens[2:])) or [tuple(tokens)] * bool(tokens)
        for tokens in expected
    ]
    assert_hashes_one_to_one(parts(*shingles), ngrams)

    values, counts, offsets = text_arrays.segment_value_counts(*shingles)
    actual = [
        dict(zip(*pair)) for pair in zip(parts(values, offsets), parts(counts, offsets))
    ]
    assert actual == [Counter(segment) for segment in parts(*shingles)]


@given(TEXTS)
def test_slices_contain_each_text_exactly_once(texts):
    assert (
        sum(
            (
                chunk.to_pylist()
                for chunk in slice_by_bytes(pa.array(texts, pa.string()), 16)
            ),
            [],
        )
        == texts
    )
