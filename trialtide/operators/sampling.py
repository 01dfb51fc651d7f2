"""Reproducible random sampling with exact sample sizes."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, xxhash64

from trialtide.functions.logic import Names, as_names
from trialtide.operators.joins import lookup_join
from trialtide.operators.ranking import with_group_row_number


def stratified_sample(
    df: DataFrame, strata: Names, id_col: str, share: float, seed: int
) -> DataFrame:
    """Sample `n_sampled` = ceil(share * `n_stratum`) rows per stratum, without replacement.

    Rows are ordered by a seeded hash of the unique `id_col`, so the sample does not depend on
    partitioning, input order or task retries.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    sizes = df.groupBy(as_names(strata)).agg(count("*").alias("n_stratum"))
    n_sampled = ceil(col("n_stratum") * lit(Decimal(str(share)))).cast("bigint")
    ranked = with_group_row_number(
        df, strata, [xxhash64(lit(seed), id_col), id_col], "_draw"
    )
    joined = lookup_join(
        ranked, sizes.withColumn("n_sampled", n_sampled), strata, null_matches=True
    )
    return joined.filter("_draw <= n_sampled").drop("_draw")
