"""Title-based record linkage for records with no shared identifier, suggested for manual review."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    split,
    struct,
    when,
    xxhash64,
)

from trialtide.functions.logic import fill_missing
from trialtide.functions.parsing import parse_number
from trialtide.operators.joins import (
    add_group_stats,
    flag_exists,
    lookup_join,
    tiled_join,
)
from trialtide.operators.ranking import OrderedGroups, keep_first
from trialtide.operators.similarity import find_similar_forms, top_matches, with_forms
from trialtide.operators.summaries import rate_by_group
from trialtide.plans.database.tables import DerivedDatabase
from trialtide.plans.database.trials import deduplicate_by_trialid
from trialtide.plans.linkage.trial_clusters import with_cluster_primary
from trialtide.session import run_concurrently
from trialtide.sources.raw import RawTables
from trialtide.sources.scratch import materialize
from trialtide.sources.store import Store

# Weight of each field in the similarity score of a record pair.
FIELD_WEIGHTS = {
    "title": 0.7,
    "enrollment": 0.15,
    "phase": 0.05,
    "countries": 0.05,
    "date": 0.05,
}

_SCORED_FIELDS = ["enrollment", "phase", "countries", "date_registration"]
_ROUNDING_MARGIN = 1e-6


def _get_titled_trials(raw: RawTables) -> DataFrame:
    trials = deduplicate_by_trialid(raw.read("ictrp_trials")).dropna(
        subset="public_title"
    )
    return trials.withColumnsRenamed({"row_no": "doc", "public_title": "text"})


def suggest_trials_for_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_suggestions: int = 3,
    min_score: float = 0.5,
) -> DataFrame:
    """Suggest the best-matching trials for each verified publication by title similarity.

    The score is the cosine similarity over all words, and every trial scoring at least `min_score`
    is considered. The hit rate among publications that cite their trial is saved as a report.
    """
    raw = RawTables(spark, data_dir)
    trials = materialize(_get_titled_trials(raw).select("doc", "trialid", "text"))
    publications = raw.latest("verified_results").dropna(subset="title")
    matches = top_matches(
        publications.selectExpr("row_no AS doc", "title AS text"),
        trials,
        n_suggestions,
        min_score,
    )
    matched_trials = lookup_join(
        matches, trials.select("doc", "trialid"), {"doc": "match"}
    )
    suggestions = materialize(
        matched_trials.selectExpr("doc AS row_no", "rank", "trialid", "score")
    )

    known = lookup_join(
        publications.selectExpr("row_no", "trn_1 AS trialid"), trials, "trialid", "semi"
    )
    hits = rate_by_group(
        flag_exists(known, suggestions, known.columns, "is_hit"), [], "is_hit"
    )
    Store(spark, out_dir).report(
        "trial_suggestions", hits.toDF("n_known", "n_found", "hit_rate")
    )
    return suggestions


def _record_similarity_score() -> Column:
    """Return the weighted sum of the title `score` and the field similarities of `a` and `b`.

    A field that is null on either side has a similarity of 0.5.
    """
    similarities = {
        "title": col("score"),
        "enrollment": expr("double(a.enrollment = b.enrollment)"),
        "phase": expr("double(a.phase = b.phase)"),
        "countries": expr("double(arrays_overlap(a.countries, b.countries))"),
        "date": expr(
            "exp(-abs(datediff(a.date_registration, b.date_registration)) / 365)"
        ),
    }
    terms = (
        FIELD_WEIGHTS[name] * fill_missing(value, 0.5)
        for name, value in similarities.items()
    )
    return F.round(sum(terms), 6)


def _score_record_pairs(
    records: DataFrame, title_pairs: DataFrame, min_score: float
) -> DataFrame:
    """Expand title pairs into unique record pairs (`a`, `b`) that score at least `min_score`.

    When title similarity is too low to offset an enrollment mismatch, enrollment is used as a
    blocking key: records are compared only if their enrollments are equal or either is null.
    """
    threshold = min_score - _ROUNDING_MARGIN
    max_score = 1 - FIELD_WEIGHTS["title"] * (1 - col("score"))

    record_struct = struct("doc", *_SCORED_FIELDS)
    wildcard_key = lit("any")
    null_key = lit("missing")
    block_key = when(isnull("enrollment"), null_key).otherwise(
        xxhash64("enrollment").cast("string")
    )
    skip_blocking = (max_score - FIELD_WEIGHTS["enrollment"] >= threshold) | isnull(
        "enrollment"
    )
    probe_keys = when(skip_blocking, array(wildcard_key)).otherwise(
        array(block_key, null_key)
    )
    left = tiled_join(records, title_pairs, "form", eager=True).select(
        "form",
        "match",
        "score",
        record_struct.alias("a"),
        explode(probe_keys).alias("block"),
    )
    right = records.select(
        col("form").alias("match"),
        record_struct.alias("b"),
        explode(array(wildcard_key, block_key)).alias("block"),
    )
    pairs = tiled_join(materialize(left), right, ["match", "block"], eager=True)
    scored = pairs.filter("form != match OR a.doc < b.doc").withColumn(
        "score", _record_similarity_score()
    )
    return scored.filter(col("score") >= min_score)


def _ordered_pair_exprs(left: str, right: str) -> list[str]:
    return [
        f"least({left}, {right}) AS doc_a",
        f"greatest({left}, {right}) AS doc_b",
        "score",
    ]


class SimilarRecords(NamedTuple):
    """Compact representation of the record pairs that score at least `min_score`.

    `members` holds each record's scored fields, its title `form`, and `original`, the first record
    with identical values for all of these. `titles` holds the candidate pairs of similar forms.
    """

    members: DataFrame
    titles: DataFrame
    min_score: float

    def all_pairs(self) -> DataFrame:
        """Return every pair as `doc_a, doc_b, score`. Output is quadratic in records per title."""
        scored = _score_record_pairs(self.members, self.titles, self.min_score)
        return scored.selectExpr(*_ordered_pair_exprs("a.doc", "b.doc"))

    def representative_pairs(self) -> DataFrame:
        """Return adjacent pairs within a title and each original's best match per similar title."""
        title_pairs = self.titles
        if FIELD_WEIGHTS["title"] >= self.min_score:
            title_pairs = title_pairs.filter("form != match")
        scored = _score_record_pairs(
            self.members.filter("doc = original"), title_pairs, self.min_score
        )
        directions = "struct(a.doc, b.doc, match), struct(b.doc, a.doc, form AS match)"
        directed = scored.selectExpr(
            f"inline(array({directions})) AS (doc, other, form)", "score"
        )
        best_matches = keep_first(directed, ["doc", "form"], desc("score"), "other")

        records = self.members.withColumn("a", struct("doc", *_SCORED_FIELDS))
        title_groups = OrderedGroups.of(
            records, "form", ["enrollment", "original", "doc"]
        )
        lagged = title_groups.previous("a", "b").frame().withColumn("score", lit(1.0))
        adjacent_pairs = lagged.dropna(subset="b").withColumn(
            "score", _record_similarity_score()
        )
        pairs = adjacent_pairs.selectExpr(*_ordered_pair_exprs("a.doc", "b.doc"))
        pairs = pairs.union(
            best_matches.selectExpr(*_ordered_pair_exprs("doc", "other"))
        ).distinct()
        return materialize(pairs).filter(col("score") >= self.min_score)


def find_similar_records(trials: DataFrame, min_score: float) -> SimilarRecords:
    """Find trials that share a title word and have a record similarity of at least `min_score`."""
    records = with_forms(
        trials.select(
            "doc",
            "text",
            parse_number("target_enrollment").alias("enrollment"),
            "phase",
            split("countries", " *, *").alias("countries"),
            "date_registration",
        )
    )
    min_title_score = 1 - (1 - min_score + _ROUNDING_MARGIN) / FIELD_WEIGHTS["title"]
    title_pairs = find_similar_forms(records, records, min_title_score).filter(
        "form <= match"
    )
    original = F.min("doc").alias("original")
    members = add_group_stats(
        records.drop("words"), ["form", *_SCORED_FIELDS], original
    )
    return SimilarRecords(materialize(members), title_pairs, min_score)


def suggest_cross_registrations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_score: float = 0.7,
) -> DataFrame:
    """Suggest pairs of trials that describe the same study, without matching on trial numbers.

    `is_known` is true for pairs already linked by shared trial numbers; the rest are new
    candidates. Recall on the known two-trial clusters is saved as a report.

    Records with the same title are returned as adjacent pairs rather than all combinations. Use
    `SimilarRecords.all_pairs` on the saved `title_members` and `similar_titles` tables to
    reconstruct every pair.
    """
    database = DerivedDatabase(spark, data_dir)
    store = Store(spark, out_dir)

    def find_pairs() -> DataFrame:
        similar = find_similar_records(_get_titled_trials(database.raw), min_score)
        store.save("title_members", similar.members)
        store.save("similar_titles", similar.titles)
        return similar.representative_pairs()

    def cluster_trials() -> DataFrame:
        trials = database.reviewed.select("id", "row_no")
        return materialize(with_cluster_primary(trials, database.numbers))

    pairs, clusters = run_concurrently(spark, find_pairs, cluster_trials)
    for side in ("a", "b"):
        ids = clusters.selectExpr(
            "row_no", f"id AS id_{side}", f"cluster_primary AS study_{side}"
        )
        pairs = lookup_join(pairs, ids, {"row_no": f"doc_{side}"})
    pairs = materialize(pairs.withColumn("is_known", expr("study_a = study_b")))

    known_pairs = clusters.groupBy("cluster_primary").count().filter("count = 2")
    flagged = flag_exists(
        known_pairs,
        pairs.filter("is_known"),
        {"study_a": "cluster_primary"},
        "is_found",
    )
    recall = rate_by_group(flagged, [], "is_found").toDF(
        "n_known_pairs", "n_found", "recall"
    )
    store.report("cross_registration_suggestions", recall)
    return pairs.select("id_a", "id_b", "score", "is_known")
