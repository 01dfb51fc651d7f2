"""Skew-resistant equi-joins for when a hot key, or null, dominates the left side."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from trialtide.functions.logic import ColumnOrName, Names, as_column, as_names, is_true
from trialtide.sources.scratch import materialize

JoinKeys = Names | Mapping[str, ColumnOrName]

TILE_ROWS_SETTING = "spark.trialtide.joinTileRows"
DEFAULT_TILE_ROWS = 2000

# Bloom filter sizing: the maximum number of 64-bit words, and the bits each key sets in its word.
_FILTER_WORDS = 1 << 18
_BLOOM_BITS_PER_KEY = 3


def _normalize_join_keys(on: JoinKeys) -> dict[str, ColumnOrName]:
    return (
        dict(on) if isinstance(on, Mapping) else {name: name for name in as_names(on)}
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "left",
    null_matches: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    `on` names columns on both sides, or maps the lookup's key columns to expressions over
    `rows`, such as a normalized ID. The lookup's key columns are not returned.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join to an aggregate
    on the same key meets neither condition, so one task processes the hot key. A null-safe
    comparison shuffles on its own derived expressions, which meets both. Consecutive lookups on the
    same key would share that shuffle, so materialize the first or combine their lookup tables.
    """
    join_keys = _normalize_join_keys(on)
    aliases = {name: f"_key_{name}" for name in join_keys}
    if not null_matches:
        lookup = lookup.dropna(subset=list(join_keys))
    condition = [
        as_column(key).eqNullSafe(col(aliases[name])) for name, key in join_keys.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Names, eager: bool = False
) -> DataFrame:
    """Inner join with salting for keys that may be skewed on both sides. Keeps all matching pairs.

    AQE detects skew by input size, so it misses keys with small inputs but huge join output.
    These hot keys are salted into tiles of about `spark.trialtide.joinTileRows` rows per side,
    and the tiles are distributed across all partitions.

    With `eager`, the hot keys are computed and materialized immediately. Spark then knows how few
    there are and can look them up without an extra shuffle of each side.
    """
    keys, conf = as_names(on), left.sparkSession.conf
    tile_rows = int(conf.get(TILE_ROWS_SETTING, str(DEFAULT_TILE_ROWS)))
    sides = {"_left": left.dropna(subset=keys), "_right": right.dropna(subset=keys)}
    tagged_keys = (
        df.select(*keys, lit(side).alias("_side")) for side, df in sides.items()
    )
    n_salts = (
        ceil(count_if(col("_side") == side) / tile_rows).alias(side) for side in sides
    )
    hot_keys = (
        reduce(DataFrame.union, tagged_keys)
        .groupBy(keys)
        .agg(*n_salts)
        .filter("_left * _right > 1")
    )
    if eager:
        hot_keys = materialize(hot_keys)

    def add_salt(this_side: str, other: str) -> DataFrame:
        return (
            lookup_join(sides[this_side], hot_keys, keys)
            .fillna(1, subset=list(sides))
            .withColumn(
                this_side, pmod(xxhash64(*sides[this_side].columns), col(this_side))
            )
            .withColumn(other, explode(expr(f"sequence(0L, {other} - 1)")))
            .repartition(int(conf.get("spark.sql.shuffle.partitions")), *keys, *sides)
        )

    return (
        add_salt("_left", "_right")
        .join(add_salt("_right", "_left"), [*keys, *sides])
        .drop(*sides)
    )


def _bloom_index_and_mask(*key: ColumnOrName) -> tuple[Column, Column]:
    key_hash = xxhash64(*key)
    # `shiftleft` uses only the lowest six bits of the shift amount.
    shifts = (
        shiftrightunsigned(key_hash, 58 - 6 * i) for i in range(_BLOOM_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", expr("1L"), shift.cast("int")) for shift in shifts
    )
    return pmod(key_hash, lit(_FILTER_WORDS)), reduce(lambda a, b: a.bitwiseOR(b), bits)


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "semi"
) -> DataFrame:
    """Keep rows whose key may be in `lookup` or, with `anti`, all others, without shuffling them.

    This prunes wide rows that cannot match, and must be followed by an exact join. The Bloom
    filter has no false negatives, but its size is bounded, so the false positive rate rises
    beyond a few million keys. The keys must have the same types on both sides.
    """
    join_keys = _normalize_join_keys(on)
    word_index, mask = _bloom_index_and_mask(*join_keys)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_index_and_mask(*join_keys.values())
    all_bits_set = mask.bitwiseAND(bitwise_not("_bits")) == 0
    return rows.join(
        broadcast(bloom_filter), [word_index == col("_word"), all_bits_set], how
    )


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    suffixes: tuple[str, str],
    unique: bool = False,
) -> DataFrame:
    """Left join, disambiguating overlapping column names with a suffix for each side.

    Keys that are `unique` on the left cannot be skewed, so any partitioning by them is reused.
    """
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(
        _normalize_join_keys(on)
    )
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for side, suffix in zip((left, right), suffixes)
    )
    if unique:
        columns = dict.fromkeys(left.columns + right.columns)
        return left.join(right, as_names(on), "left").select(*columns)
    return lookup_join(left, right, on)


def full_join_all(dfs: Sequence[DataFrame], on: Names) -> DataFrame:
    """Full outer join several DataFrames that each have one row per key."""
    return reduce(lambda left, right: left.join(right, as_names(on), "full"), dfs)


def anti_join_any(
    rows: DataFrame, lookup: DataFrame, keys: Names, null_matches: bool = True
) -> DataFrame:
    """Drop the rows that match a row in `lookup` on any one of the keys.

    Uses one hash join per key, since a single OR condition would force a nested loop join.
    """
    for key in as_names(keys):
        rows = lookup_join(
            rows, lookup.select(key).distinct(), key, "anti", null_matches
        )
    return rows


def flag_exists(
    rows: DataFrame, other: DataFrame, on: JoinKeys, name: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key exists in `other`."""
    existing_keys = (
        other.select(*_normalize_join_keys(on)).distinct().withColumn(name, lit(True))
    )
    return lookup_join(rows, existing_keys, on).withColumn(name, is_true(name))


def update_rows(
    rows: DataFrame, updates: DataFrame, on: Names, unique: bool = False
) -> DataFrame:
    """Overwrite matched rows with values from `updates`, including nulls. No rows are inserted.

    `updates` must have one row per key. If the keys in `rows` are also `unique`, they cannot be
    skewed, and any existing bucketing by key is preserved.
    """
    keys = as_names(on)
    update_cols = [name for name in updates.columns if name not in keys]
    packed = updates.select(*keys, struct(*update_cols).alias("_new"))
    joined = (
        rows.join(packed, keys, "left") if unique else lookup_join(rows, packed, keys)
    )
    update = col("_new")
    values = {
        name: when(update.isNull(), col(name)).otherwise(update[name])
        for name in update_cols
    }
    return joined.withColumns(values).drop("_new")


def remap_keys(rows: DataFrame, mapping: DataFrame, key: str, target: str) -> DataFrame:
    """Replace each key found in `mapping` with its `target`, non-transitively."""
    joined = lookup_join(rows, mapping.select(key, col(target).alias("_target")), key)
    return joined.withColumn(key, coalesce("_target", key)).drop("_target")


def add_group_stats(rows: DataFrame, keys: Names, *stats: Column) -> DataFrame:
    """Add group-level aggregates to each row, treating null keys as a group.

    A window would shuffle a whole group to one task, so this aggregates map-side and joins back.
    """
    return lookup_join(
        rows, rows.groupBy(as_names(keys)).agg(*stats), keys, "inner", null_matches=True
    )


def fill_missing_groups(
    summary: DataFrame, grid: DataFrame, zero: Names = ()
) -> DataFrame:
    """Return a summary row for every row of `grid`, filling nulls in the `zero` columns with 0."""
    return grid.join(summary, grid.columns, "left").fillna(0, subset=as_names(zero))
