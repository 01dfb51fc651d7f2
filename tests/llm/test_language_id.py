import math
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, write_tables
from tests.support import assert_rows, raw_rows
from trialtide.llm import jobs
from trialtide.llm.language_id import fit_languages, identify_language
from trialtide.llm.suffix_automaton import SuffixAutomaton
from trialtide.llm.text_arrays import byte_view

LABELLED_SCHEMA = "text string, lang string"


def count_greedy_phrases(text, reference):
    n_phrases, start = 0, 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        n_phrases, start = n_phrases + 1, stop
    return n_phrases


@settings(max_examples=300)
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", max_size=40)),
    st.sampled_from([1, 20]),
)
def test_phrase_counts_match_greedy_substring_search(reference, texts, repeats):
    texts = ["", *texts] * repeats
    actual = SuffixAutomaton.of(reference.encode()).count_phrases(
        *byte_view(pa.array(texts))
    )
    assert actual.tolist() == [count_greedy_phrases(text, reference) for text in texts]


def test_long_text_predictions_match_full_greedy_parse(table):
    references = {lang: generate_text(0, 900, lang).encode() for lang in ("aa", "cc")}
    model = {
        lang: SuffixAutomaton.of(reference) for lang, reference in references.items()
    }
    texts = [
        generate_text(i, 300 + 9 * i, lang) for i in range(30) for lang in references
    ]
    expected = []
    for doc_id, text in enumerate(map(str.encode, texts)):
        bits, lang = min(
            (
                count_greedy_phrases(text, reference) * math.log2(len(reference) + 2),
                lang,
            )
            for lang, reference in references.items()
        )
        expected.append((doc_id, lang, bits / len(text)))
    predictions_df = identify_language(
        table(enumerate(texts), DOCUMENTS_SCHEMA).coalesce(1), model
    )
    assert_rows(predictions_df.select("doc_id", "lang_pred", "bits_per_byte"), expected)


def test_identifies_language_of_edge_case_texts(table):
    training_rows = [
        (generate_text(seed, 80, lang), lang)
        for lang in ("aa", "bb", "cc")
        for seed in range(5)
    ]
    training_rows += [
        (None, "dd"),
        ("123", "dd"),
        (generate_text(1, 50), None),
        training_rows[0],
    ]
    model = fit_languages(table(training_rows, LABELLED_SCHEMA), total_bytes=6000)
    assert {lang: automaton.n_bytes for lang, automaton in model.items()} == dict(
        aa=2000, bb=2000, cc=2000
    )

    mixed_language_text = (
        f"{generate_text(7, 50_000)} {generate_text(8, 150_000, 'cc')}"
    )
    cases = [
        (generate_text(10, 8), "aa"),
        (generate_text(10, 8), "aa"),
        (generate_text(11, 8, "bb").upper().replace(" ", "!! "), "bb"),
        (mixed_language_text, "cc"),
        *((text, "und") for text in (None, "", " \n", "12 + 34 → €")),
    ]
    docs = table(
        [(None, *case, "clash") for case in cases],
        f"{DOCUMENTS_SCHEMA}, own string, score string",
    )
    for row in identify_language(docs, model).collect():
        assert row.lang_pred == row.own
        assert row.score == 0 if row.own == "und" else 0.9 < row.score <= 1


def test_ties_resolve_alphabetically_and_empty_model_returns_undetermined(table):
    docs = table([(1, "hello")], DOCUMENTS_SCHEMA)
    tied_model = fit_languages(table([("hello", "y"), ("hello", "x")], LABELLED_SCHEMA))
    assert_rows(
        identify_language(docs, tied_model).select("lang_pred", "score"), [("x", 0.5)]
    )
    undetermined_df = identify_language(docs, fit_languages(table([], LABELLED_SCHEMA)))
    assert_rows(undetermined_df.select("lang_pred", "score"), [("und", 0.0)])


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in raw_rows(sample_dir, "documents")
    }
    rows = jobs.predict_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.predict_languages(spark, write_tables(tmp_path)).collect() == []
