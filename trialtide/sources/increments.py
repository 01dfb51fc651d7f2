"""Incremental tables, where each batch writes only its own rows instead of the whole table."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from trialtide.operators.joins import lookup_join
from trialtide.operators.ranking import keep_last
from trialtide.sources.key_ranges import RangeTable
from trialtide.sources.small import collect_distinct_dates
from trialtide.sources.store import Store, Version

_BATCH_COLUMN = "_batch_no"


def _may_contain_days(batch: Version, days: Sequence[date] | None) -> bool:
    bounds = [date.fromisoformat(day) for day in batch.label.split("_")[1:]]
    return (
        days is None
        or not bounds
        or any(bounds[0] <= day <= bounds[-1] for day in days)
    )


class AppendTable:
    """An append-only table in which a retried batch replaces its previous attempt.

    A batch's label is its number, followed by its min and max date if `days` is given.
    """

    def __init__(self, store: Store, name: str, schema: StructType | str) -> None:
        self._store = store
        self._name = name
        self._schema = schema

    def _batches(self) -> dict[int, Version]:
        versions = self._store.versions(self._name)
        return {int(version.label.partition("_")[0]): version for version in versions}

    def append(
        self, df: DataFrame, batch_no: int | None = None, days: Sequence[date] = ()
    ) -> DataFrame:
        """Append a batch and return the stored rows. `batch_no` defaults to the next number."""
        if batch_no is None:
            batch_no = max(self._batches(), default=-1) + 1
        bounds = (min(days), max(days)) if days else ()
        return self._store.save(self._name, df, "_".join(map(str, (batch_no, *bounds))))

    def read(
        self, before: int | None = None, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read all batches, or only those numbered below `before` that may contain any of `days`."""
        batches = [
            batch
            for batch_no, batch in self._batches().items()
            if (before is None or batch_no < before) and _may_contain_days(batch, days)
        ]
        return self._store.read(*batches, schema=self._schema)


def append_deduplicated(
    store: Store, name: str, df: DataFrame, date_col: str, key_col: str, batch_no: int
) -> DataFrame:
    """Deduplicate by date and key, then append and return the rows not seen in earlier batches.

    Existing data is never rewritten, and batches outside this batch's dates are pruned. Rows are
    stored sorted by date, so the scan also skips irrelevant dates in the remaining batches. The
    history is filtered to this batch's keys before the anti join.
    """
    table = AppendTable(store, name, df.schema)
    keys = [date_col, key_col]
    days = collect_distinct_dates(df, date_col)
    history = table.read(batch_no, days).filter(col(date_col).isin(days))
    df = df.dropDuplicates(keys)
    existing_keys = lookup_join(history.select(keys), df.select(keys), keys, "semi")
    return table.append(
        lookup_join(df, existing_keys, keys, "anti").sortWithinPartitions(date_col),
        batch_no,
        days,
    )


def add_to_totals(
    store: Store,
    name: str,
    counts: DataFrame,
    keys: Sequence[str],
    batch_no: int,
    derived: Mapping[str, Column] | None = None,
) -> None:
    """Add a batch's counts to a small running totals table. A retry replaces the prior attempt."""
    prior_versions = [
        version for version in store.versions(name) if int(version.label) < batch_no
    ]
    sums = (F.sum(column).alias(column) for column in counts.drop(*keys).columns)
    totals = (
        counts.union(store.read(*prior_versions[-1:], schema=counts.schema))
        .groupBy(*keys)
        .agg(*sums)
    )
    store.save(name, totals.fillna(0).withColumns(dict(derived or {})), str(batch_no))


def read_totals(store: Store, name: str, schema: str) -> DataFrame:
    """Read the latest running totals written by `add_to_totals`."""
    return store.read(*store.versions(name)[-1:], schema=schema)


class KeyedTable:
    """A table that keeps the latest row per key by `newest_by`, with ties going to the last write.

    Batches are merged on read. To bound the read cost, every `max_batches` batches are compacted
    into a `RangeTable`, which rewrites only the files containing one of their keys.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_batches: int = 16,
    ) -> None:
        self._store = store
        self._name = name
        self._max_batches = max_batches
        self._schema = StructType([*schema, StructField(_BATCH_COLUMN, LongType())])
        self._keys = keys
        self._order = [*newest_by, _BATCH_COLUMN]
        self._folded_name = f"{name}_folded"
        self._folded = RangeTable(store, self._folded_name, self._schema, keys)

    def _pending(self) -> list[Version]:
        """Return the uncompacted batches. A compaction's label is the last version it includes."""
        last_compacted = max(
            (int(version.label) for version in self._store.versions(self._folded_name)),
            default=0,
        )
        return [
            version
            for version in self._store.versions(self._name)
            if version.number > last_compacted
        ]

    def _newest(self, *dfs: DataFrame) -> DataFrame:
        return keep_last(reduce(DataFrame.union, dfs), self._keys, *self._order)

    def upsert(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Upsert a batch idempotently and return its deduplicated rows."""
        batch_df = df.withColumn(_BATCH_COLUMN, lit(batch_no).cast("long"))
        stored_df = self._store.save(self._name, self._newest(batch_df))
        if len(pending := self._pending()) >= self._max_batches:
            batches = self._store.read(*pending, schema=self._schema)
            self._folded.merge(
                self._newest(batches), self._newest, str(pending[-1].number)
            )
        return stored_df.drop(_BATCH_COLUMN)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        pending = self._pending()
        batches = self._store.read(*pending, schema=self._schema)
        if len(pending) > 1 or self._folded.manifest():
            batches = self._newest(self._folded.read(), batches)
        return batches.drop(_BATCH_COLUMN)
