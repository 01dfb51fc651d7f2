"""Language identification by cross-parsing entropy (Ziv and Merhav 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text.
Encoding a phrase costs log2(reference length) bits, and the lowest-cost language is predicted.
"""

import pickle
import zlib
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from trialtide.llm.runtime import (
    add_fields,
    prepare_workers,
    materialize_with_shuffle_cleanup,
    make_text_udf,
)
from trialtide.llm.suffix_automaton import SuffixAutomaton
from trialtide.llm.text_arrays import byte_view
from trialtide.operators.ranking import keep_first, top_per_group
from trialtide.sources.scratch import release

UNDETERMINED = "und"

LanguageModel = Mapping[str, SuffixAutomaton]

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_PASSAGE_BYTES = 256
_PASSAGE_END = b"\x01"
_SLICE_BYTES = 8 << 20
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)


def fit_languages(
    labelled_docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_rows: int = 500,
    reference_bytes: int = 65_536,
    total_bytes: int = 8 << 20,
) -> LanguageModel:
    """Build one suffix automaton per language, each in a separate task.

    A language's reference text consists of passages from up to `sample_rows` distinct texts,
    sampled by hash. Each reference is capped at `reference_bytes`, and all share a budget of
    `total_bytes`, which bounds the model size for any number of languages. Rows with a null label
    or no letters are ignored.
    """
    prepare_workers(labelled_docs.sparkSession)
    examples = labelled_docs.select(col(label_column).cast("string"), text_column).toDF(
        "lang", "text"
    )
    examples = (
        examples.dropna()
        .filter(col("text").rlike(_LETTER_PATTERN))
        .withColumn("key", xxhash64("text"))
    )
    join_keys = ["lang", "key"]
    sampled_keys = materialize_with_shuffle_cleanup(
        top_per_group(
            examples.select(join_keys).distinct(), "lang", ["key"], sample_rows
        )
    )
    n_languages = sampled_keys.filter("rank = 1").count()
    max_bytes = min(reference_bytes, total_bytes // max(n_languages, 1))
    sample = keep_first(
        examples.join(sampled_keys, join_keys, "semi"), join_keys, "text"
    )
    automata = sample.groupBy("lang").applyInArrow(
        lambda texts: _build_automaton(texts, max_bytes),
        "lang string, automaton binary",
    )
    model = {lang: pickle.loads(automaton) for lang, automaton in automata.collect()}
    release(sampled_keys)
    return model


def _build_automaton(sample: pa.Table, max_bytes: int) -> pa.Table:
    """Build an automaton from passages taken round-robin, so long texts do not dominate."""
    data, offsets = _normalize_texts(sample["text"].combine_chunks())
    ranked_passages = []
    for start, stop in pairwise(offsets.tolist()):
        spans = pairwise([*range(start, stop, _PASSAGE_BYTES), stop])
        passages = sorted(
            (zlib.crc32(data[a:b]), data[a:b].tobytes()) for a, b in spans
        )
        ranked_passages += enumerate(passages)
    reference = _PASSAGE_END.join(
        dict.fromkeys(passage for _, (_, passage) in sorted(ranked_passages))
    )
    automaton = SuffixAutomaton.of(reference[:max_bytes])
    return pa.table(
        {"lang": sample["lang"][:1], "automaton": [pickle.dumps(automaton)]}
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its `score` and the text's cross-entropy `bits_per_byte`, with no shuffle.

    The score is the predicted language's softmax probability, where each phrase saved multiplies
    a language's odds by e. Ties go to the language that sorts first. If the text is null or has no
    letters, or the model is empty, the result is `und` with score 0 and null entropy. Texts are
    never truncated, and identical texts get identical results. Existing columns with the same
    names are overwritten. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(model.items()))
    )
    predict_udf = make_text_udf(
        lambda texts: _predict(texts, broadcast_model.value),
        "lang_pred string, score double, bits_per_byte double",
        _SLICE_BYTES,
    )
    return add_fields(docs, predict_udf(text_column))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased UTF-8 bytes and offsets, collapsing ASCII non-letter runs to one space."""
    data, offsets = byte_view(pc.utf8_lower(texts))
    data = _BYTE_NORMALIZATION_TABLE[data]
    is_space = data == _SPACE
    follows_space = np.concatenate(([True], is_space))
    follows_space[offsets] = True
    is_extra_space = is_space & follows_space[:-1]
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    data, offsets = _normalize_texts(texts)
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
    is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(model)
    model = model or {UNDETERMINED: SuffixAutomaton.of(b"")}
    phrase_counts = np.array(
        [automaton.count_phrases(data, offsets) for automaton in model.values()]
    )
    bits_per_phrase = np.log2([automaton.n_bytes + 2 for automaton in model.values()])
    bits = phrase_counts * bits_per_phrase[:, None]
    best_index = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    score = 1 / np.exp((min_bits - bits) / bits_per_phrase[best_index]).sum(axis=0)
    languages = np.array([*model, UNDETERMINED], object)
    fields = {
        "lang_pred": pa.array(
            languages[np.where(is_classifiable, best_index, -1)], pa.string()
        ),
        "score": pa.array(score * is_classifiable),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(np.diff(offsets), 1), mask=~is_classifiable
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
