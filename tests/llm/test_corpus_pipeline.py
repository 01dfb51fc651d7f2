from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import replace_words, generate_text, write_tables
from trialtide.llm import jobs
from trialtide.sources.scratch import materialize


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {
        i: f"{generate_text(i, 100 + i)}\nVisitor number {i} says hello"
        for i in range(40)
    }
    # Synthetic low-quality text: ordinary words with symbols appended.
    low_quality = {
        100 + i: generate_text(100 + i, 100 + i).replace(" ", "### ") for i in range(20)
    }
    duplicates = {
        200: texts[5],
        201: replace_words(texts[6], 50),
        202: generate_text(202, 50_000),
    }
    duplicates |= dict.fromkeys(range(300, 310), generate_text(300, 120))
    blank_texts = dict.fromkeys(range(400, 404)) | dict.fromkeys(range(404, 408), "")
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], len(text or ""))
        for doc_id, text in (texts | low_quality | duplicates | blank_texts).items()
    ]
    labels = [(row[0], int(row[0] not in low_quality)) for row in rows]
    data_dir = write_tables(tmp_path, documents=[*rows, rows[1]], labels=labels)

    docs = jobs.read_table(spark, data_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        conflicting_cols_df = docs.withColumns(
            dict.fromkeys(["id", "row", "score", "n_dropped"], lit("x"))
        )
        docs = materialize(stage(spark, conflicting_cols_df, data_dir))
        outputs.append(docs.collect())
    filtered, stripped, deduplicated, mixed, chunks = outputs

    assert all(
        list(output[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in outputs[:-1]
    )
    assert sorted(row.doc_id for row in filtered) == sorted(
        [1, *texts, *duplicates, *blank_texts]
    )
    assert [row.doc_id for row in stripped if "Visitor" in (row.text or "")] == [0]
    assert all(row.n_chars == len(row.text or "") for row in stripped)
    assert sorted(row.doc_id for row in deduplicated) == [
        *texts,
        202,
        300,
        *range(400, 405),
    ]
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    packed_doc_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in mixed)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []


def test_packed_output_excludes_fragments_of_duplicates(spark, tmp_path):
    def generate_article(seed):
        lines = (
            generate_text(seed, 90),
            generate_text(seed, 1, "bb"),
            generate_text(50 + seed, 120),
            generate_text(seed, 60, "cc"),
        )
        return "\n".join([*lines, "All rights reserved by the publisher"])

    texts = {i: generate_article(i) for i in range(12)}
    duplicates = {100 + i: texts[i] for i in range(6)}
    duplicates |= {200 + i: replace_words(texts[i], 20 * i + 9) for i in range(12)}
    rows = [
        (doc_id, text, None, "a", len(text))
        for doc_id, text in (texts | duplicates).items()
    ]
    chunks = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert {chunk.doc_id for chunk in chunks} == set(texts)
    assert min(chunk.doc_tokens for chunk in chunks) > 270
