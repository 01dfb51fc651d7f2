"""Cosine similarity join for short texts, using prefix filtering to avoid a cross join.

A text is represented as a set of words, each weighted by its squared inverse document frequency.
Texts with the same word set are deduplicated into one `form` and matched once. Fixed-point weights
make sums, and therefore ties, independent of Spark's aggregation order.

Every form's words are sorted in one global order, by descending weight. A word's suffix fraction is
the fraction of the form's weight from that word onwards. Two forms have no overlap before their
first shared word, so their cosine reaches t only if the product of that word's two suffix fractions
is at least t squared. Joining only on words that can satisfy this bound loses no pairs and mostly
excludes frequent words, which sort last.

Each join row includes the form's word array, so a pair is scored within the join task, at its first
shared word. Pairs below the threshold are never shuffled or stored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    log1p,
    lower,
    map_from_arrays,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from trialtide.functions.logic import typed_literal
from trialtide.operators.joins import lookup_join, tiled_join
from trialtide.operators.ranking import top_per_group
from trialtide.operators.reshape import union_labelled
from trialtide.sources.scratch import materialize, release

_WEIGHT_SCALE = 1000
_ROUNDING_MARGIN = 1e-9
# Number of most frequent words whose weights are inlined as a literal. The rest are joined.
_COMMON_WORDS = 500
# Number of words after the join word checked for mismatches, to prune a pair before scoring it.
_PROBED_WORDS = 3
_SIDES = ("is_query", "is_candidate")


def with_forms(texts: DataFrame) -> DataFrame:
    """Replace `text` with hashed `words` and their `form`, materialize, and drop empty word sets."""
    tokens = regexp_extract_all(lower("text"), lit(r"[\p{L}0-9]+"), 0)
    words = sort_array(array_distinct(transform(tokens, lambda word: xxhash64(word))))
    hashed = (
        texts.withColumn("words", words)
        .withColumn("form", xxhash64("words"))
        .drop("text")
    )
    return materialize(hashed).filter("size(words) > 0")


def _build_vocabulary(forms: DataFrame) -> DataFrame:
    """Return each `word`, its `weight`, and `is_shared` (in a query and a different candidate)."""
    idf = log1p(forms.count() / count("*"))
    postings = forms.select(explode("words").alias("word"), *_SIDES)
    return postings.groupBy("word").agg(
        ceil(idf * idf * _WEIGHT_SCALE).cast("int").alias("weight"),
        expr("count(*) > 1 AND max(is_query) AND max(is_candidate) AS is_shared"),
    )


def _sum_weights(weights: Column) -> Column:
    return aggregate(weights, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _build_profiles(forms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each form's shared `words` and `weights` (descending), and its `total` word weight."""
    entries = vocabulary.select(
        "word", struct("weight", "word", "is_shared").alias("entry")
    )
    common_rows = entries.orderBy("entry.weight", "word").take(_COMMON_WORDS)
    entry_type = entries.schema["entry"].dataType.simpleString()
    common = typed_literal(
        [row.entry.asDict() for row in common_rows], f"array<{entry_type}>"
    )
    common_df = forms.sparkSession.range(1).select(
        explode(common["word"]).alias("word")
    )
    postings = forms.select("form", explode("words").alias("word"))
    weighted = lookup_join(
        postings.join(broadcast(common_df), "word", "anti"), entries, "word", "inner"
    )
    rare_by_form = weighted.groupBy("form").agg(collect_list("entry").alias("rare"))

    rare = coalesce("rare", array())
    common_map = map_from_arrays(common["word"], common)
    common_entries = transform(
        array_except("words", rare["word"]), lambda word: common_map[word]
    )
    sorted_entries = sort_array(concat(rare, common_entries), asc=False)
    return (
        forms.join(rare_by_form, "form", "left")
        .withColumn("all", sorted_entries)
        .withColumn("shared", F.filter("all", lambda entry: entry["is_shared"]))
        .withColumn("total", _sum_weights(col("all.weight")).cast("double"))
        .selectExpr(
            "form", *_SIDES, "total", "shared.word AS words", "shared.weight AS weights"
        )
    )


def _explode_prefix_words(profiles: DataFrame, threshold: float) -> DataFrame:
    """Emit a row per `word` that can be a pair's first shared word, with suffix weight `rest`."""

    def build_entry(word: Column, index: Column) -> Column:
        suffix_weight = _sum_weights(F.slice("weights", index + 1, size("weights")))
        return struct(
            word.alias("word"), index.alias("place"), suffix_weight.alias("rest")
        )

    prefix = F.filter(
        transform("words", build_entry),
        lambda entry: entry["rest"] / col("total") >= threshold**2,
    )
    words = profiles.select("*", inline(prefix))
    return words.withColumn("is_early", col("rest") / col("total") >= threshold)


def _score_candidate_pairs(prefix_words: DataFrame, threshold: float) -> DataFrame:
    """Score each query `form` against every other candidate `match` that may reach the threshold."""
    # Two suffix fractions below t cannot multiply to t squared, so one side must be `is_early`.
    early_flags = explode(expr("if(is_early, array(true, false), array(true))"))
    queries = prefix_words.filter("is_query").select(
        "word", early_flags.alias("is_early"), "form", "total", "rest", "words"
    )
    match_cols = (f"{name} AS match_{name}" for name in ("total", "rest", "words"))
    candidates = prefix_words.filter("is_candidate").selectExpr(
        "word", "is_early", "form AS match", *match_cols, "weights", "place"
    )

    def get_unmatched_weight(index: Column) -> Column:
        is_shared = array_contains("words", get("match_words", index))
        return when(~is_shared, get("weights", index)).otherwise(0)

    def get_matched_weight(word: Column, weight: Column) -> Column:
        return when(array_contains("words", word), weight).otherwise(0)

    norm = expr("sqrt(total * match_total)")
    unmatched_weight = sum(
        get_unmatched_weight(col("place") + i + 1) for i in range(_PROBED_WORDS)
    )
    cosine = _sum_weights(zip_with("match_words", "weights", get_matched_weight)) / norm
    pairs = (
        tiled_join(queries, candidates, ["word", "is_early"], eager=True)
        .filter(least("rest", "match_rest") / norm >= threshold)
        .filter((col("match_rest") - unmatched_weight) / norm >= threshold)
        .filter(
            "form != match AND NOT arrays_overlap(slice(match_words, 1, place), words)"
        )
    )
    # A generator is evaluated once per pair; a projection would be inlined into downstream filters.
    return pairs.select("form", "match", explode(array(cosine)).alias("score"))


def find_similar_forms(
    queries: DataFrame, candidates: DataFrame, min_score: float, k: int | None = None
) -> DataFrame:
    """Return all pairs of query `form` and candidate form `match` with `score` >= `min_score`.

    Both inputs come from `with_forms`. Word weights are computed over the forms of both, so a word
    that occurs on only one side still lowers the score. Identical forms score 1. If `k` is set,
    each form keeps its top `k` matches, including ties.
    """
    sides = {
        True: queries.select("form", "words"),
        False: candidates.select("form", "words"),
    }
    combined = union_labelled(sides, "is_query").withColumn(
        "is_candidate", ~col("is_query")
    )
    side_flags = (F.max(side).alias(side) for side in _SIDES)
    forms = materialize(combined.groupBy("form", "words").agg(*side_flags))
    vocabulary = materialize(_build_vocabulary(forms))
    threshold = max(min_score - _ROUNDING_MARGIN, 0.0)
    prefix_words = materialize(
        _explode_prefix_words(_build_profiles(forms, vocabulary), threshold)
    )

    identical = forms.filter("is_query AND is_candidate").selectExpr(
        "form", "form AS match", "1D"
    )
    pairs = (
        _score_candidate_pairs(prefix_words, threshold)
        .union(identical)
        .filter(col("score") >= min_score)
    )
    if k is not None:
        rank = F.rank().over(Window.partitionBy("form").orderBy(desc("score")))
        pairs = pairs.withColumn("rank", rank).filter(col("rank") <= k).drop("rank")
    matches = materialize(pairs)
    release(forms, vocabulary, prefix_words)
    return matches


def top_matches(
    queries: DataFrame, candidates: DataFrame, k: int, min_score: float
) -> DataFrame:
    """Return each query's top `k` matches of at least `min_score` as `doc, match, score, rank`.

    Both inputs need a unique `doc` and its `text`. Ties are broken by ascending candidate `doc`.
    """
    sides = {
        True: queries.select("doc", "text"),
        False: candidates.select("doc", "text"),
    }
    docs = with_forms(union_labelled(sides, "is_query"))
    queries = docs.filter("is_query")
    candidates = docs.filter("NOT is_query")
    top_docs = top_per_group(candidates, "form", ["doc"], k).select("form", "doc")
    scored = lookup_join(
        find_similar_forms(queries, candidates, min_score, k),
        top_docs,
        {"form": "match"},
    )
    ranked = top_per_group(scored, "form", [desc("score"), "doc"], k)
    matches = ranked.selectExpr("form", "doc AS match", "score", "rank")
    return lookup_join(queries.select("doc", "form"), matches, "form", "inner").drop(
        "form"
    )
