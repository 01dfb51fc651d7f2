"""Look up the registry of a trial registration number (TRN) by its prefix."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    explode,
    expr,
    left,
    length,
    max_by,
    regexp_extract,
    try_element_at,
)

from trialtide.functions.logic import ColumnOrName, as_column, typed_literal
from trialtide.operators.joins import lookup_join
from trialtide.sources.small import collect_if_small

MAX_INLINE_PREFIXES = 1000


class RegistryDirectory:
    """Lookup table of `trn_prefix, registry, preference`; preference 1 ranks first among duplicates.

    There are only a few dozen registries, so the table is normally inlined as a map literal to
    avoid a join. Tables with more than `max_inline` prefixes fall back to a join.
    """

    def __init__(
        self, prefixes: DataFrame, max_inline: int = MAX_INLINE_PREFIXES
    ) -> None:
        entry_expr = "struct(trn_prefix, registry, preference) AS _entry"
        self._prefixes = prefixes.selectExpr("trn_prefix", entry_expr)
        self._inline = collect_if_small(self._prefixes, max_inline)

    def classify(self, df: DataFrame, trn_col: ColumnOrName) -> DataFrame:
        """Add `registry` and `preference` by longest prefix match, or nulls if none matches."""
        return self.with_prefix(df, trn_col).drop("trn_prefix")

    def with_prefix(self, df: DataFrame, trn_col: ColumnOrName) -> DataFrame:
        """Add the same columns as `classify`, plus the matched `trn_prefix`."""
        add_entry = self._joined if self._inline is None else self._matched
        return add_entry(df, trn_col).selectExpr("* EXCEPT (_entry)", "_entry.*")

    def classify_ranked(self, df: DataFrame, trn_col: ColumnOrName) -> DataFrame:
        """Apply `classify`, then set `registry` to null where it has no preference."""
        ranked_registry = expr("if(preference IS NOT NULL, registry, NULL)")
        return self.classify(df, trn_col).withColumn("registry", ranked_registry)

    def _matched(self, df: DataFrame, trn_col: ColumnOrName) -> DataFrame:
        entries = {prefix: entry.asDict() for prefix, entry in self._inline}
        prefix_pattern = "|".join(
            map(re.escape, sorted(entries, key=len, reverse=True))
        )
        fields = "trn_prefix: string, registry: string, preference: int"
        prefix_map = typed_literal(entries, f"map<string, struct<{fields}>>")
        prefix = regexp_extract(trn_col, rf"\A(?:{prefix_pattern})", 0)
        return df.withColumn("_entry", try_element_at(prefix_map, prefix))

    def _joined(self, df: DataFrame, trn_col: ColumnOrName) -> DataFrame:
        lengths = self._prefixes.agg(collect_set(length("trn_prefix"))).first()[0]
        trns = df.select(as_column(trn_col).alias("_number")).distinct()
        candidates = trns.withColumn(
            "_length", explode(typed_literal(lengths, "array<int>"))
        )
        matches = lookup_join(
            candidates,
            self._prefixes,
            {"trn_prefix": left("_number", "_length")},
            "inner",
        )
        longest_matches = matches.groupBy("_number").agg(
            max_by("_entry", "_length").alias("_entry")
        )
        return lookup_join(df, longest_matches, {"_number": trn_col})
