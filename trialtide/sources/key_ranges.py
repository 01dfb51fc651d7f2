"""A range-partitioned, copy-on-write table that rewrites only the files with changed rows.

Each file covers one key range. A version is a manifest that lists the files in key order, with
their min and max key. A write adds files to the new version's folder, and its manifest lists them
along with the unchanged files of earlier versions. Files are immutable, so an interrupted write
leaves the last manifest intact, and every earlier version stays readable.
"""

from collections.abc import Callable, Sequence
from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from trialtide.functions.logic import Names, as_names, typed_literal
from trialtide.operators.checks import DataQualityError
from trialtide.operators.joins import lookup_join, update_rows
from trialtide.sources.scratch import materialize, release
from trialtide.sources.store import Store, Version

ROWS_PER_FILE_SETTING = "spark.trialtide.rowsPerFile"
DEFAULT_ROWS_PER_FILE = 250_000

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_RUN_COLUMN = "_run"


class RangeTable:
    """A table with one row per key, compared null-safely. The manifest is held on the driver."""

    def __init__(
        self, store: Store, name: str, schema: StructType | str, keys: Names
    ) -> None:
        self._store = store
        self._name = name
        self._keys = as_names(keys)
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._schema = struct.toNullable()

    def manifest(self, version: Version | None = None) -> list[dict]:
        """Return each file's `path`, `low`, `high` and `n_rows` for a version (default: current)."""
        versions = [version] if version else self._store.versions(self._name)
        return self._store.facts(versions[-1])["files"] if versions else []

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (default: current). The result is empty if nothing has been written."""
        return self._read(self.manifest(version))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Look up rows by key, pruning files whose key range contains none of the keys."""
        manifest = self.manifest()
        keys_df = keys_df.select(self._keys)
        low, high = (
            get(self._ends(manifest, bound), "_file") for bound in ("low", "high")
        )
        keys_with_file = keys_df.withColumn("_file", self._owner(manifest))
        matched_files = (
            keys_with_file.filter(F.struct(*self._keys).between(low, high))
            .select("_file")
            .distinct()
        )
        candidates = self._read(
            [manifest[idx] for (idx,) in matched_files.collect()] if manifest else []
        )
        return lookup_join(candidates, keys_df, self._keys, "semi", null_matches=True)

    def upsert(self, df: DataFrame, label: str = "") -> Version:
        """Insert full rows, replacing any existing row with the same key."""
        return self.merge(df, lambda _, changes: changes, label)

    def update(self, updates: DataFrame, label: str = "") -> Version:
        """Overwrite the given columns of matching rows, even with nulls. Never inserts rows."""
        return self.merge(
            updates,
            lambda target, source: update_rows(target, source, self._keys),
            label,
        )

    def merge(
        self, changes: DataFrame, merge_fn: MergeFunction, label: str = ""
    ) -> Version:
        """Apply `merge_fn` to the matching existing rows and `changes`, and write the result.

        Rows identical to the existing ones do not count as changed, so repeating a merge rewrites
        no files. Conflicting rows for the same key raise an error and leave the table unchanged.
        """
        changes = materialize(changes)
        existing_df = self.rows_for(changes)
        merged_df = merge_fn(existing_df, changes).to(self._schema)
        existing_by_key = existing_df.select(
            *self._keys, F.struct("*").alias("_stored")
        )
        df = lookup_join(
            merged_df.distinct(), existing_by_key, self._keys, null_matches=True
        )
        is_changed = ~F.struct(*self._schema.names).eqNullSafe(col("_stored"))
        df = materialize(df.withColumn("_is_changed", is_changed).drop("_stored"))
        version = self._copy_on_write(df, label)
        release(changes, df)
        return version

    def _copy_on_write(self, df: DataFrame, label: str) -> Version:
        manifest = self.manifest()
        change_counts = self._changes_per_file(df, manifest)
        # Adjacent changed files are rewritten as one run, identified by its first file's index.
        run_by_file: dict[int, int] = {}
        for idx in sorted(change_counts):
            run_by_file[idx] = run_by_file.get(idx - 1, idx)
        replaced_files = [
            file for idx, file in enumerate(manifest) if idx in run_by_file
        ]
        changed_df = df.filter("_is_changed").drop("_is_changed")
        keys_df = changed_df.select(self._keys)
        output_df = lookup_join(
            self._read(replaced_files), keys_df, self._keys, "anti", True
        ).union(changed_df)
        run_ids = typed_literal(
            [run_by_file.get(idx) for idx in range(len(manifest) or 1)], "array<int>"
        )
        output_df = output_df.withColumn(
            _RUN_COLUMN, get(run_ids, self._owner(manifest))
        )
        n_rows = max(
            sum(file["n_rows"] for file in replaced_files), sum(change_counts.values())
        )

        def write(path: str) -> dict:
            file_groups = {
                idx: [file]
                for idx, file in enumerate(manifest)
                if idx not in run_by_file
            }
            if run_by_file:
                file_groups |= self._write_runs(output_df, n_rows, path)
            new_manifest = [
                file for idx in sorted(file_groups) for file in file_groups[idx]
            ]
            return {"columns": self._schema.toDDL(), "files": new_manifest}

        return self._store.publish(self._name, write, label)

    def _changes_per_file(
        self, df: DataFrame, manifest: Sequence[dict]
    ) -> dict[int, int]:
        counts = df.groupBy(self._owner(manifest).alias("_file")).agg(
            count_if("_is_changed"), count("*") - count_distinct(F.struct(*self._keys))
        )
        file_stats = counts.collect()
        if any(n_duplicates for _, _, n_duplicates in file_stats):
            raise DataQualityError(f"The changes to {self._name} disagree on some key")
        return {idx: n_changed for idx, n_changed, _ in file_stats if n_changed}

    def _write_runs(
        self, df: DataFrame, n_rows: int, path: str
    ) -> dict[int, list[dict]]:
        """Write files that overlap no unchanged file's key range; return manifest entries by run."""
        conf = self._store.spark.conf
        n_files = ceil(
            n_rows / int(conf.get(ROWS_PER_FILE_SETTING, str(DEFAULT_ROWS_PER_FILE)))
        )
        partitioned_df = df.repartitionByRange(n_files, *self._keys)
        writer = partitioned_df.sortWithinPartitions(_RUN_COLUMN, *self._keys).write
        writer.parquet(path, partitionBy=_RUN_COLUMN)

        key = F.struct(*self._keys)
        written_df = self._store.read_paths([path], self._schema)
        file_stats = (
            written_df.groupBy(
                substring_index("_metadata.file_path", "/", -3).alias("path")
            )
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                count("*").alias("n_rows"),
            )
            .orderBy("low")
        )
        entries = (row.asDict(recursive=True) for row in file_stats.collect())
        entries_by_run = groupby(
            entries, lambda file: int(file["path"].split("/")[1].partition("=")[2])
        )
        return {run_id: list(run_entries) for run_id, run_entries in entries_by_run}

    def _read(self, entries: Sequence[dict]) -> DataFrame:
        return self._store.read_listed(self._name, entries, self._schema)

    def _ends(self, manifest: Sequence[dict], bound: str) -> Column:
        key_type = StructType(
            [self._schema[name] for name in self._keys]
        ).simpleString()
        return typed_literal([file[bound] for file in manifest], f"array<{key_type}>")

    def _owner(self, manifest: Sequence[dict]) -> Column:
        """Binary search for the index of the last file with min key <= the row's key, else 0."""
        lower_bounds = self._ends(manifest, "low")
        key = F.struct(*self._keys)
        steps = lit([1 << bit for bit in range(len(manifest).bit_length(), -1, -1)])

        def advance(idx: Column, step: Column) -> Column:
            return when(get(lower_bounds, idx + step) <= key, idx + step).otherwise(idx)

        return aggregate(steps, lit(0), advance)
