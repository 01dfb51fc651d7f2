"""Readers for the raw input tables, each a Parquet file or folder named `<table>.parquet`.

A manually maintained sheet may be partitioned by `snapshot_date`, which is how the imports write
it. Reading one snapshot then skips the files of all other snapshots.
"""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from trialtide.sources.files import escape_glob, glob
from trialtide.sources.schemas import RAW_SCHEMAS, SchemaError, to_ddl
from trialtide.sources.small import collect_distinct_dates, literal_table
from trialtide.sources.snapshots import SNAPSHOT_DATE, list_snapshot_partitions
from trialtide.sources.store import fingerprint_sources

SNAPSHOT_TABLES = tuple(
    name for name, columns in RAW_SCHEMAS.items() if SNAPSHOT_DATE in columns
)


class RawTables:
    """Reads the raw tables with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._tables: dict[str | tuple, DataFrame] = {}
        self._layouts: dict[str, dict[date | None, list[str]]] = {}
        self._last_day = date.max

    def as_of(self, cutoff_date: date) -> RawTables:
        """Return a view of the same files in which `latest` ignores snapshots after the cutoff."""
        view = copy(self)
        view._last_day = cutoff_date
        return view

    def _path(self, name: str) -> str:
        return f"{escape_glob(self.folder)}/{name}.parquet"

    def _partitions(self, name: str) -> dict[date | None, list[str]]:
        if name in SNAPSHOT_TABLES and name not in self._layouts:
            self._layouts[name] = list_snapshot_partitions(
                self.spark, f"{self.folder}/{name}.parquet"
            )
        return self._layouts.get(name, {})

    def _listing_options(self, name: str) -> dict[str, object]:
        if self._partitions(name):
            return {"basePath": f"{self.folder}/{name}.parquet"}
        return {"recursiveFileLookup": True}

    def has(self, name: str) -> bool:
        """Return whether the table exists in the input folder."""
        return bool(glob(self.spark, self.folder, f"{name}.parquet"))

    def read(self, name: str) -> DataFrame:
        """Read a full table. The file listing is cached, so every read sees the same files."""
        if name not in self._tables:
            self._tables[name] = self.read_files(
                name, [f"{self.folder}/{name}.parquet"]
            )
        return self._tables[name]

    def location(self, name: str) -> str:
        """Return a table's fully qualified path, regardless of how the folder was specified."""
        return "".join(glob(self.spark, self.folder, f"{name}.parquet"))

    def files(self, name: str) -> set[str]:
        """Return the full paths of a table's files."""
        return set(map(unquote, self.read(name).inputFiles()))

    def read_files(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Read the given files or folders of a table."""
        schema = to_ddl(RAW_SCHEMAS[name])
        patterns = [*map(escape_glob, paths)]
        if not patterns:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).options(**self._listing_options(name))
        return self._declared(name, reader.parquet(*patterns))

    def _declared(self, name: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(*RAW_SCHEMAS[name]) if self._partitions(name) else df

    def snapshot_days(self, name: str) -> list[date]:
        """Return a sheet's snapshot dates, oldest first."""
        days = self._partitions(name) or collect_distinct_dates(
            self.read(name), SNAPSHOT_DATE
        )
        return sorted(day for day in days if day and day <= self._last_day)

    def snapshot_digests(self, name: str) -> dict[date, str]:
        """Return a hash per snapshot that changes when one of its files is added or modified."""
        if self._partitions(name):
            sheet = self.spark.read.load(self._path(name), "binaryFile")
        else:
            sheet = self.read(name)
        metadata_cols = (
            "_metadata.file_name",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        file_hashes = sheet.select(
            col(SNAPSHOT_DATE).cast("date"), xxhash64(*metadata_cols).alias("file")
        )
        digests = (
            file_hashes.dropna()
            .distinct()
            .groupBy(SNAPSHOT_DATE)
            .agg(F.hex(bit_xor("file")))
        )
        return dict(digests.collect())

    def _newest(self, name: str) -> list[str]:
        """Return the latest snapshot's partition paths, or an empty list if unpartitioned."""
        days = self.snapshot_days(name) if self._partitions(name) else []
        return self._partitions(name)[days[-1]] if days else []

    def latest(self, name: str) -> DataFrame:
        """Read the latest snapshot of a manually maintained sheet.

        For a partitioned sheet, the snapshot is found by folder name. Otherwise, the date column
        is scanned for the latest date, and the filter is pushed down to the scan of the rest.
        """
        if not self._partitions(name):
            sheet, day = self.read(name), col(SNAPSHOT_DATE)
            return sheet.filter(
                day == sheet.filter(day <= self._last_day).agg(F.max(day)).scalar()
            )
        folders = tuple(self._newest(name))
        if (name, folders) not in self._tables:
            self._tables[name, folders] = self.read_files(name, folders)
        return self._tables[name, folders]

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a streaming file source."""
        # By default, Spark skips files more than a week older than the newest file it has seen.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(to_ddl(RAW_SCHEMAS[name]))
        reader = reader.options(**options, **self._listing_options(name))
        # The file source accepts a single file only if its path is a glob pattern.
        return self._declared(
            name, reader.parquet(f"{escape_glob(self.folder)}/{{{name}.parquet}}")
        )

    def _stored_types(self, name: str) -> dict[str, str]:
        """Return the column types in a table's files, using the latest snapshot if partitioned."""
        if folders := self._newest(name):
            snapshot_df = self.spark.read.parquet(
                *map(escape_glob, folders), recursiveFileLookup=True
            )
            return dict(snapshot_df.dtypes) | {SNAPSHOT_DATE: "date"}
        if not self.read(name).inputFiles():
            return RAW_SCHEMAS[name]
        return dict(
            self.spark.read.parquet(self._path(name), recursiveFileLookup=True).dtypes
        )

    def check_schemas(self, *names: str) -> None:
        """Raise on missing or mistyped columns. Missing columns would otherwise be read as null."""
        errors = []
        for name in names:
            actual_types = self._stored_types(name)
            errors += [
                f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
                for column, expected_type in RAW_SCHEMAS[name].items()
                if actual_types.get(column) != expected_type
            ]
        if errors:
            raise SchemaError("; ".join(errors))

    def fingerprint(self, *names: str, settings: object = None) -> str:
        """Return a hash of the settings and the tables' file metadata.

        Only the latest snapshot of a partitioned sheet is included, so a late-arriving older
        snapshot does not change the hash.
        """
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        paths = (
            [*map(escape_glob, self._newest(name))] or self._path(name)
            for name in names
        )
        listing = reduce(DataFrame.union, map(reader.load, paths))
        digest = listing.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        return fingerprint_sources(digest, settings)
