"""Remove lines whose template recurs across documents, using only built-in Spark functions.

Lines are parsed as in the Drain log parser (He et al. 2017). A fixed-depth tree routes a line by
its token count and then by its leading tokens to a leaf, where its variable fields become `<*>`.
Drain merges similar lines sequentially. Here they are merged in passes over the whole leaf, so the
result is order-independent and large leaves are aggregated map-side.

A line's core is the required fraction of its tokens, taking the most frequent ones in its leaf.
Lines with the same core are merged, and any position where they differ becomes variable, however
frequent its values are. The merged lines are the input to the next pass, until the leaf converges.
This finds rare templates whose field values look constant because of a more frequent template.

Duplicate documents are not boilerplate. Dropping their lines would empty them or leave fragments
that deduplication can no longer match. Identical texts therefore count as one document, as do the
first document with a template and its near duplicates.

Text is loaded only for the distinct lines of large leaves and for near-duplicate candidates. All
other steps operate on hashes.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from trialtide.functions.logic import fill_missing
from trialtide.llm.runtime import materialize_with_shuffle_cleanup
from trialtide.operators.joins import (
    add_group_stats,
    flag_exists,
    lookup_join,
    bloom_prefilter,
)
from trialtide.sources.scratch import release

WILDCARD = "<*>"

# Tokens that are variable at any position: those with a digit, email addresses and URLs.
_VARIABLE_FIELD_PATTERN = r"(?<!\S)\S*?(?:[\d@]|://)\S*"
_FIELD_MARKER_PATTERN = r"[\d@:]"
_IRREGULAR_WHITESPACE = ("  ", "\t", "\x0b", "\f", "\r")
# Sentinel for positions where merged lines differ. Never matches, as tokens contain no whitespace.
_MERGED_MARKER = "\t"
_SHAPE_KEY = ["leaf", "shape"]
# Number of evenly spaced byte substrings of one text to search for in another when comparing them.
_N_PROBES = 64
_PROBE_BYTES = 32


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for line routing, template mining and document frequency thresholds.

    Lines share a template only if all match on at least a `similarity` fraction of their tokens.
    Similar or short lines can occur by chance, so a template must appear in `min_documents`. A long
    line repeated verbatim needs only `min_documents_verbatim`. A line is long if it has at least
    `long_tokens` tokens or, to cover scripts without spaces, `long_chars` code points.

    Two documents are near duplicates if the estimated Jaccard similarity of their shingles (about
    five words each) reaches `copy_similarity`. A pair is compared only if the lines that would be
    dropped from one as repeats of the other make up at least `copy_share` of its bytes, which
    bounds the comparisons per document.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    min_documents_verbatim: int = 2
    long_tokens: int = 5
    long_chars: int = 30
    copy_similarity: float = 0.6
    copy_share: float = 0.02


def _mask_fields(text: Column) -> Column:
    return when(
        text.rlike(_FIELD_MARKER_PATTERN),
        regexp_replace(text, _VARIABLE_FIELD_PATTERN, WILDCARD),
    ).otherwise(text)


def _normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace within each line. Substring checks let most texts skip the regex."""
    needs_normalizing = reduce(or_, map(text.contains, _IRREGULAR_WHITESPACE))
    return when(needs_normalizing, regexp_replace(text, r"[^\S\n]+", " ")).otherwise(
        text
    )


def _route_lines(texts: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return one narrow row per non-blank line, with its hash, `leaf` and `line_bytes`."""
    # A generator is evaluated once per text; a projection would be repeated for each of its lines.
    with_size = texts.select(
        "*", inline(array(struct(octet_length("text").alias("size"))))
    )
    exploded_lines = posexplode(split(_normalize_whitespace(col("text")), "\n")).alias(
        "line_no", "line"
    )
    lines = with_size.select("id", "version", "size", exploded_lines).withColumn(
        "line", trim("line")
    )
    prefix = substring_index("line", " ", config.leading_tokens)
    n_tokens = octet_length("line") - octet_length(replace("line", lit(" "))) + 1
    is_long = (n_tokens >= config.long_tokens) | (length("line") >= config.long_chars)
    long_line_min_docs = min(config.min_documents_verbatim, config.min_documents)
    return lines.filter("line != ''").withColumns(
        {
            "leaf": xxhash64(n_tokens, _mask_fields(prefix)),
            "needed": when(is_long, long_line_min_docs).otherwise(config.min_documents),
            "line_bytes": octet_length("line"),
            "line": xxhash64("line"),
        }
    )


def _find_candidate_positions(
    lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return one position per distinct line in leaves that could contain a recurring template."""
    is_candidate = (count("*") >= config.min_documents) & (
        F.min("line") != F.max("line")
    )
    candidate_leaves = (
        lines.groupBy("leaf").agg(is_candidate.alias("is_crowded")).filter("is_crowded")
    )
    return (
        lookup_join(lines, candidate_leaves, "leaf", "semi")
        .groupBy("line", "leaf")
        .agg(
            F.min("version").alias("version"),
            min_by("line_no", "version").alias("line_no"),
        )
    )


def _load_candidate_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Load the `masked` text of each distinct `line` from `_find_candidate_positions`."""
    text = trim(_normalize_whitespace(col("text")))
    join_keys = ["version", "line_no"]
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "text")
    prefiltered = bloom_prefilter(texts, positions, "version").select(
        "version", exploded_lines
    )
    candidates = lookup_join(
        bloom_prefilter(prefiltered, positions, join_keys),
        positions,
        join_keys,
        "inner",
    ).withColumn("text", text)
    masked = candidates.select(
        "line", "leaf", _mask_fields(col("text")).alias("masked")
    )
    return masked.withColumn("shape", xxhash64("masked")).distinct()


def _with_line_texts(
    texts: DataFrame, entries_by_version: DataFrame, entries_column: str
) -> DataFrame:
    """Join on `version` and explode `entries_column`, adding each entry's line as `text`."""
    lines = explode(array(split("text", "\n")))
    with_lines = lookup_join(texts, entries_by_version, "version", "inner").withColumn(
        "lines", lines
    )
    entries_with_text = transform(
        entries_column,
        lambda entry: entry.withField("text", get("lines", entry["line_no"])),
    )
    return with_lines.select(*texts.drop("text").columns, inline(entries_with_text))


def _explode_tokens(shapes: DataFrame, *columns: Column | str) -> DataFrame:
    exploded_tokens = posexplode(split("masked", " ")).alias("position", "token")
    return shapes.select(*columns, "masked").select("*", exploded_tokens).drop("masked")


def _compute_core_hashes(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Compute the `core` hash of each shape that shares enough tokens with other shapes."""
    n_core = ceil(F.round(size(split("masked", " ")) * config.similarity, 6)).cast(
        "int"
    )
    tokens = _explode_tokens(shapes, *_SHAPE_KEY, n_core.alias("n_core"))
    tokens = tokens.withColumn("slot", xxhash64("leaf", "position", "token"))
    token_counts = (
        tokens.filter(col("token") != _MERGED_MARKER)
        .groupBy("slot")
        .count()
        .filter("count > 1")
    )
    by_frequency_desc = sort_array(
        collect_list(struct(-col("count"), "position", "slot"))
    )
    return (
        lookup_join(tokens, token_counts, "slot", "inner")
        .groupBy(*_SHAPE_KEY, "n_core")
        .agg(by_frequency_desc["slot"].alias("slots"))
        .filter("size(slots) >= n_core")
        .select(
            *_SHAPE_KEY,
            expr("xxhash64(leaf, sort_array(slice(slots, 1, n_core))) AS core"),
        )
    )


def _merge_shapes(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return shapes that have a core, with the tokens common to that core's shapes as `merged`."""
    with_core = materialize_with_shuffle_cleanup(
        shapes.join(_compute_core_hashes(shapes, config), _SHAPE_KEY)
    )
    merged_token = when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        _MERGED_MARKER
    )
    ordered_tokens = sort_array(
        collect_list(_positioned_token(col("position"), col("token")))
    )
    core_templates = (
        _explode_tokens(with_core, "core")
        .groupBy("core", "position")
        .agg(merged_token.alias("token"))
        .groupBy("core")
        .agg(array_join(ordered_tokens["token"], " ").alias("merged"))
    )
    merged = materialize_with_shuffle_cleanup(
        lookup_join(with_core, core_templates, "core", "inner").drop("core", "masked")
    )
    release(with_core)
    return merged


def _mine_templates(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the `template` of each distinct masked line. Omitted lines are their own template."""
    leaf_size = count("*").alias("n_shapes")
    pending = materialize_with_shuffle_cleanup(
        add_group_stats(shapes, "leaf", leaf_size).filter("n_shapes > 1")
    )
    passes = []
    while not pending.isEmpty():
        passes.append(_merge_shapes(pending, config))
        release(pending)
        remaining = passes[-1].selectExpr(
            "leaf",
            "xxhash64(merged) AS shape",
            "merged AS masked",
            "n_shapes AS n_before",
        )
        remaining = add_group_stats(remaining.distinct(), "leaf", leaf_size)
        pending = materialize_with_shuffle_cleanup(
            remaining.filter("n_shapes > 1 AND n_shapes < n_before")
        )

    templates = pending.select(*_SHAPE_KEY, col("masked").alias("template"))
    for merged in reversed(passes):
        resolved = lookup_join(
            merged, templates, {"leaf": "leaf", "shape": xxhash64("merged")}
        )
        templates = resolved.select(
            *_SHAPE_KEY, coalesce("template", "merged").alias("template")
        )
    with_wildcards = replace("template", lit(_MERGED_MARKER), lit(WILDCARD))
    templates = materialize_with_shuffle_cleanup(
        templates.withColumn("template", with_wildcards)
    )
    release(pending, *passes)
    return templates


def _positioned_token(position: Column, token: Column) -> Column:
    return struct(position.alias("position"), token.alias("token"))


def _assign_line_templates(
    texts: DataFrame, lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return the `template` of each distinct `line` with both variable and constant tokens.

    Lines with only variable fields, such as a row of numbers, are only matched verbatim.
    """
    positions = materialize_with_shuffle_cleanup(
        _find_candidate_positions(lines, config)
    )
    candidates = materialize_with_shuffle_cleanup(
        _load_candidate_lines(texts, positions)
    )
    mined_templates = _mine_templates(
        candidates.select(*_SHAPE_KEY, "masked").distinct(), config
    )
    template = coalesce("template", "masked")
    is_valid_template = template.contains(WILDCARD) & (
        trim(replace(template, lit(WILDCARD))) != ""
    )
    templated_lines = lookup_join(candidates, mined_templates, _SHAPE_KEY).filter(
        is_valid_template
    )
    templates = materialize_with_shuffle_cleanup(
        templated_lines.select("line", template.alias("template"))
    )
    release(positions, candidates, mined_templates)
    return templates


def _are_similar(left_bytes: Column, right_text: Column, min_jaccard: float) -> Column:
    """Check if Jaccard similarity, estimated from the probe match rate, reaches `min_jaccard`."""
    last_start = greatest(length(left_bytes) - _PROBE_BYTES, lit(0))

    def probe_matches(probe_index: Column) -> Column:
        start = (probe_index / (_N_PROBES - 1) * last_start).cast("int")
        return right_text.contains(
            substring(left_bytes, start + 1, _PROBE_BYTES).cast("string")
        )

    matched_probes = F.filter(sequence(lit(0), lit(_N_PROBES - 1)), probe_matches)
    overlap_bytes = array_size(matched_probes) / _N_PROBES * length(left_bytes)
    return overlap_bytes * (1 + min_jaccard) >= min_jaccard * (
        length(left_bytes) + octet_length(right_text)
    )


def _find_near_duplicate_pairs(
    texts: DataFrame, occurrences: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return the (`version`, `first_version`) pairs in `occurrences` that are near duplicates."""
    pair_columns = ["version", "first_version"]
    size_columns = ["size", "first_size"]
    size_filtered = occurrences.filter(
        least(*size_columns) >= config.copy_similarity * greatest(*size_columns)
    )
    overlap_ratios = size_filtered.groupBy(pair_columns).agg(
        (F.sum("line_bytes") / F.max("size")).alias("share")
    )
    candidate_pairs = materialize_with_shuffle_cleanup(
        overlap_ratios.filter(
            f"version != first_version AND share >= {config.copy_share}"
        )
    )
    candidate_versions = candidate_pairs.select(
        explode(array(pair_columns)).alias("version")
    )
    candidate_texts = materialize_with_shuffle_cleanup(
        bloom_prefilter(texts.drop("id"), candidate_versions, "version").distinct()
    )
    text_pairs = lookup_join(
        candidate_pairs,
        candidate_texts.withColumn("text", col("text").cast("binary")),
        "version",
    )
    text_pairs = lookup_join(
        text_pairs, candidate_texts.toDF("first_version", "first_text"), "first_version"
    )
    is_near_duplicate = _are_similar(
        col("text"), col("first_text"), config.copy_similarity
    )
    duplicate_pairs = materialize_with_shuffle_cleanup(
        text_pairs.filter(is_near_duplicate).select(pair_columns)
    )
    release(candidate_pairs, candidate_texts)
    return duplicate_pairs


def _find_shared_occurrences(
    lines: DataFrame, templates: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return one row per line and `key` (line or template hash) shared by enough distinct texts."""
    occurrence_columns = ["id", "version", "size", "line_no", "line_bytes"]
    template_keys = templates.select("line", xxhash64("template").alias("key"))
    templated_lines = lookup_join(
        bloom_prefilter(lines, template_keys, "line"), template_keys, "line", "inner"
    )
    verbatim_lines = lines.selectExpr(*occurrence_columns, "line AS key", "needed")
    occurrences = verbatim_lines.union(
        templated_lines.select(*occurrence_columns, "key", lit(config.min_documents))
    )
    first_doc = F.min(struct("id", "version", "size"))
    key_stats = occurrences.groupBy("key").agg(
        first_doc["version"].alias("first_version"),
        first_doc["size"].alias("first_size"),
        (count_distinct("version") >= F.min("needed")).alias("is_shared"),
    )
    return materialize_with_shuffle_cleanup(
        lookup_join(occurrences, key_stats.filter("is_shared"), "key", "inner")
        .drop("id")
        .distinct()
    )


def _filter_recurring_occurrences(
    texts: DataFrame, occurrences: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Keep occurrences whose key still meets its document frequency threshold.

    A key's first document and that document's near duplicates count as one.
    """
    duplicate_pairs = _find_near_duplicate_pairs(texts, occurrences, config)
    flagged = flag_exists(
        occurrences, duplicate_pairs, duplicate_pairs.columns, "is_copy"
    )
    flagged = flagged.withColumn("is_first", expr("is_copy OR version = first_version"))
    n_documents = expr("1 + count(DISTINCT if(is_first, NULL, version)) AS n_documents")
    frequent = add_group_stats(flagged, "key", n_documents).filter(
        "n_documents >= needed"
    )
    recurring = materialize_with_shuffle_cleanup(
        frequent["version", "line_no", "line_bytes", "key", "n_documents", "is_first"]
    )
    release(duplicate_pairs)
    return recurring


def _detect_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the texts with their hash as `version`, line templates and recurring occurrences."""
    texts = docs.select(id_column, xxhash64(text_column), text_column)
    texts = texts.toDF("id", "version", "text").dropna(subset="text")
    lines = materialize_with_shuffle_cleanup(_route_lines(texts, config))
    templates = _assign_line_templates(texts, lines, config)
    occurrences = _find_shared_occurrences(lines, templates, config)
    release(lines)
    recurring = _filter_recurring_occurrences(texts, occurrences, config)
    release(occurrences)
    return texts, templates, recurring


def recurring_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per recurring line in each input row.

    The output has the document's `id`, a zero-based `line_no`, the `template` (the line itself if
    it only recurs verbatim), its `n_documents`, and `is_first`, which is true for the lowest-ID
    document with the template and for that document's exact and near duplicates.
    """
    texts, templates, recurring = _detect_recurring_lines(
        docs, config, id_column, text_column
    )
    template_lookup = templates.select(
        xxhash64("template").alias("key"), "template"
    ).distinct()
    most_general_match = F.max(struct("template", "line_no", "n_documents", "is_first"))
    lines = (
        lookup_join(recurring, template_lookup, "key")
        .groupBy("version", "line_no")
        .agg(most_general_match.alias("line"))
    )
    entries_by_version = lines.groupBy("version").agg(
        collect_list("line").alias("found")
    )
    return _with_line_texts(texts, entries_by_version, "found").selectExpr(
        "id",
        "line_no",
        "coalesce(template, text) AS template",
        "n_documents",
        "is_first",
    )


def drop_recurring_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove recurring lines from each document and add `n_lines` and `n_dropped`.

    With `keep_first`, a template's lines are kept in the lowest-ID document and its duplicates.
    Otherwise they are kept there only if that document would lose over half of its bytes, which
    preserves texts that others quote. Lines are split on line feeds; retained lines are unchanged.

    Blank lines are always kept. A null text stays null and has no lines, an empty text has one
    line, and a text with all lines removed becomes empty. Rows with identical texts count as one
    document and get the same result. Null IDs sort first, and ties are broken by text hash. Texts
    and lines are never truncated. Other columns pass through, but existing `n_lines` and
    `n_dropped` columns are overwritten. Empty input returns an empty DataFrame.
    """
    _, templates, recurring = _detect_recurring_lines(
        docs, config, id_column, text_column
    )
    release(templates)
    lines = recurring.groupBy("version", "line_no", "line_bytes").agg(
        expr("min(is_first) AS own")
    )
    drop_candidates = lines.groupBy("version").agg(
        collect_list("line_no").alias("recurring"),
        collect_list(when(~col("own"), col("line_no"))).alias("borrowed"),
        F.sum("line_bytes").alias("recurring_bytes"),
    )
    row = col("row")
    text = row[text_column]
    joined = lookup_join(
        docs.select(struct("*").alias("row")),
        drop_candidates,
        {"version": xxhash64(text)},
    )
    should_keep_first = lit(keep_first) | (
        2 * col("recurring_bytes") > octet_length(text)
    )
    dropped_indices = when(should_keep_first, col("borrowed")).otherwise(
        col("recurring")
    )
    with_lines = joined.withColumns(
        {"lines": split(text, "\n"), "dropped": dropped_indices}
    )
    n_lines = array_size("lines")
    retained_indices = array_except(sequence(lit(0), n_lines - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda line_no: get("lines", line_no)), "\n"
    )
    row = (
        row.withField(
            text_column, when(isnull("dropped"), text).otherwise(cleaned_text)
        )
        .withField("n_lines", fill_missing(n_lines, 0))
        .withField("n_dropped", fill_missing(array_size("dropped"), 0))
    )
    return with_lines.select(row.alias("row")).select("row.*")
