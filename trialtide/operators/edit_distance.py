"""Fuzzy-match strings to known spellings within edit distance 1, without a cross join.

Two strings are one edit apart if and only if deleting a character from one, or the same position
from both, makes them equal (Mor and Fraenkel 1982). Each string is indexed by its deletion
variants, which are matched with a hash join. The join key includes the deleted position, so all
strings under a key are true matches, and their number is bounded by the alphabet size. This rules
out hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from trialtide.sources.scratch import materialize

# Sentinel position used to index the unmodified string.
_NO_DELETION = 0


def _delete_char_at(text: Column, position: Column) -> Column:
    """Delete the character at a 1-based position."""
    return when(position == _NO_DELETION, text).otherwise(
        overlay(text, lit(""), position, 1)
    )


def _explode_positions(text: Column, start: int, end_offset: int) -> Column:
    return explode(sequence(lit(start), length(text) + end_offset)).alias("position")


def build_deletion_index(vocabulary: DataFrame, column: str) -> DataFrame:
    """Index each `spelling` by a hash key, `entry`, for itself and for each deletion variant."""
    text = col("spelling")
    position = col("position")
    exploded = vocabulary.select(col(column).alias("spelling")).select(
        text, _explode_positions(text, _NO_DELETION, 0)
    )
    return exploded.select(
        xxhash64(_delete_char_at(text, position), position).alias("entry"), text
    )


def _build_probe_keys(queries: DataFrame) -> DataFrame:
    """Build the index keys that match each `text` to the spellings one edit away."""
    text, position = col("text"), col("position")
    probe_keys = array(
        xxhash64(_delete_char_at(text, position), position),
        xxhash64(_delete_char_at(text, position), lit(_NO_DELETION)),
        xxhash64(text, position),
    )
    exploded = queries.select(text, _explode_positions(text, 1, 1))
    return exploded.select(explode(probe_keys).alias("entry"), text)


def find_nearest_spellings(
    queries: DataFrame, vocabulary: DataFrame, column: str
) -> DataFrame:
    """Match each distinct `text` to the `spelling` at `distance` 0, or else to all at distance 1.

    An edit inserts, deletes or replaces one code point. Unmatched strings are omitted from the
    result, and nulls are ignored.
    """
    queries = queries.select(col(column).alias("text")).dropna().distinct()
    vocabulary = vocabulary.select(col(column).alias("spelling")).dropna().distinct()
    exact_lookup = materialize(
        queries.join(vocabulary, col("text") == col("spelling"), "left")
    )
    # Materialize the probes so Spark knows their size and can broadcast them when small.
    probes = materialize(_build_probe_keys(exact_lookup.filter("spelling IS NULL")))
    candidates = (
        build_deletion_index(vocabulary, "spelling")
        .join(probes, "entry")
        .select("text", "spelling")
    )
    pairs = exact_lookup.dropna().union(candidates.distinct())
    # The distance check also filters out hash collisions.
    return pairs.withColumn("distance", levenshtein("text", "spelling", 1)).filter(
        "distance >= 0"
    )
