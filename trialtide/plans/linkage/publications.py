"""Cluster entries from both result sources into publications, and link preprints to articles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from trialtide.functions.identifiers import doi_key, lenient_trn
from trialtide.functions.logic import is_true
from trialtide.functions.parsing import parse_partial_date
from trialtide.functions.text import null_if_empty, separate
from trialtide.operators.graph import connected_components
from trialtide.operators.joins import add_group_stats, lookup_join
from trialtide.operators.ranking import keep_first
from trialtide.operators.reshape import stack, union_labelled
from trialtide.operators.similarity import find_similar_forms, with_forms
from trialtide.sources.raw import RawTables
from trialtide.sources.scratch import materialize

# Evidence types for matching a preprint to an article, strongest first.
EVIDENCE = ("cord_id", "title", "trial")
MIN_TITLE_SCORE = 0.8


def _union_result_entries(raw: RawTables) -> DataFrame:
    verified = raw.latest("verified_results").withColumns(
        {
            "trialid": col("trn_1"),
            "date_publication": parse_partial_date("date_publication"),
        }
    )
    return union_labelled(
        {"manual": raw.latest("manual_results"), "verified": verified}, "origin"
    )


def _version_identifiers() -> dict[str, Column]:
    """Return the identifiers that are specific to a single version of a paper."""
    return {"doi": doi_key("doi"), "pmid": col("pmid").cast("string")}


def with_publication_id(
    entries: DataFrame, identifiers: Mapping[str, Column]
) -> DataFrame:
    """Add `publication_id`, the first entry in each connected component of shared identifiers."""
    keyed = entries.withColumn("entry", struct("origin", "row_no"))
    id_rows = (
        {"kind": id_type, "value": value} for id_type, value in identifiers.items()
    )
    roots = connected_components(
        stack(keyed, id_rows, keep="entry"), "entry", ["kind", "value"]
    )
    root = coalesce("root", "entry")
    return keyed.join(roots, "entry", "left").select(
        *entries.columns,
        concat_ws(":", root["origin"], root["row_no"]).alias("publication_id"),
    )


def publication_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each publication one id across both sources, matching on DOI, PMID or corpus id."""
    identifiers = {**_version_identifiers(), "cord_id": null_if_empty("cord_id")}
    entries = with_publication_id(
        _union_result_entries(RawTables(spark, data_dir)), identifiers
    )
    clustered = materialize(entries.select("origin", "row_no", "publication_id"))
    return add_group_stats(clustered, "publication_id", count("*").alias("n_entries"))


def _version_entries(entries: DataFrame) -> DataFrame:
    """Return preprint and article entries. Entries sharing a DOI or PMID get the same `doc` id."""
    normalized = with_publication_id(entries, _version_identifiers()).select(
        col("publication_id").alias("doc"),
        struct("origin", "row_no").alias("entry"),
        *separate("pub_type", {"own_kind": "string"}, "_"),
        doi_key("doi").alias("own_doi"),
        "date_publication",
        null_if_empty("cord_id").alias("cord_id"),
        col("title").alias("text"),
        array(
            *(null_if_empty(lenient_trn(name)) for name in ("trialid", "trn_2"))
        ).alias("trials"),
    )
    return add_group_stats(
        materialize(normalized),
        "doc",
        expr(
            "min_by(own_kind, entry) FILTER (WHERE own_kind IN ('preprint', 'article')) AS kind"
        ),
        expr("min_by(own_doi, entry) FILTER (WHERE own_doi IS NOT NULL) AS doi"),
        F.min("date_publication").alias("date"),
    ).dropna(subset="kind")


def _match_next_article(
    preprints: DataFrame, articles: DataFrame, join_key: str
) -> DataFrame:
    """Match each preprint on `join_key` to the earliest `article` dated on or after it.

    Falls back to an undated article, then to the latest one. Candidates are limited to one article
    per key and calendar day, which avoids a many-to-many join of preprints and articles.
    """
    candidates = (
        articles.groupBy(join_key, "date")
        .agg(F.min(struct("date", "doc", "doi")).alias("article"))
        .groupBy(join_key)
        .agg(sort_array(collect_list("article")).alias("articles"))
    )
    best_match = expr("""coalesce(get(filter(articles, a -> a.date >= date), 0),
                    get(filter(articles, a -> a.date IS NULL OR date IS NULL), 0),
                    element_at(articles, -1))""")
    return lookup_join(preprints, candidates, join_key, "inner").withColumn(
        "article", best_match
    )


def _split_preprints_and_articles(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter("kind = 'preprint'"), df.filter("kind = 'article'")


def _find_candidate_pairs(entries: DataFrame) -> dict[str, DataFrame]:
    """Return candidate preprint-article pairs by evidence type, matched on any of their entries."""
    output_cols = "doc", "doi", "date", "article"
    preprints, articles = _split_preprints_and_articles(
        with_forms(entries.dropna(subset="text"))
    )
    similar_titles = find_similar_forms(preprints, articles, MIN_TITLE_SCORE)
    matched = lookup_join(preprints, similar_titles, "form", "inner").withColumn(
        "form", col("match")
    )
    per_trial = (
        entries.select("doc", "kind", "doi", "date", explode("trials").alias("trial"))
        .dropna(subset="trial")
        .distinct()
        .groupBy("trial")
        .agg(
            count("*").alias("n"),
            expr(
                "max(if(kind = 'preprint', struct(date, doc, doi), NULL)) AS preprint"
            ),
            expr("max(if(kind = 'article', struct(date, doc, doi), NULL)) AS article"),
        )
    )
    one_to_one_pairs = per_trial.filter("n = 2 AND preprint.date <= article.date")
    return {
        "cord_id": _match_next_article(
            *_split_preprints_and_articles(entries), "cord_id"
        ).select(*output_cols),
        "title": _match_next_article(matched, articles, "form").select(
            *output_cols, "score"
        ),
        "trial": one_to_one_pairs.select("preprint.*", "article"),
    }


def link_preprints_to_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each preprint to its published article and compute the days between them.

    `evidence` is the strongest rule that matches: a shared corpus id, a similar title, or a trial
    with exactly one preprint and one subsequent article. An article dated before the preprint is
    used only as a last resort; the pair is then flagged `is_out_of_order` and `gap_days` is null.
    Unmatched preprints are omitted.
    """
    entries = materialize(
        _version_entries(_union_result_entries(RawTables(spark, data_dir)))
    )
    candidates = union_labelled(_find_candidate_pairs(entries), "evidence").withColumn(
        "is_out_of_order", is_true(expr("article.date < date"))
    )
    priority = array_position(lit(list(EVIDENCE)), col("evidence"))
    pairs = keep_first(
        candidates, "doc", "is_out_of_order", priority, desc("score"), "article"
    )
    return pairs.selectExpr(
        "doc AS preprint_id",
        "article.doc AS article_id",
        "evidence",
        "doi AS preprint_doi",
        "article.doi AS article_doi",
        "date AS preprint_date",
        "article.date AS article_date",
        "if(is_out_of_order, NULL, bigint(datediff(article.date, date))) AS gap_days",
        "is_out_of_order",
    )
