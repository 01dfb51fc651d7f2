"""Versioned storage for a job's output tables, with atomic commits.

Every write of table `t` goes to a new folder (`t/v000001`, `t/v000002` and so on), and a commit
marker is added once Spark has finished. Readers use the highest committed version. A rerun
therefore replaces a table atomically, a failed run leaves the last good version in place, and
earlier output is never deleted. Only one job may write to a table at a time.

A version can have metadata (`facts`): a small JSON file with write metrics or a file manifest.
It is written before the commit marker, so it is never missing from a committed version.
"""

import hashlib
import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from trialtide.session import run_concurrently
from trialtide.sources import files
from trialtide.sources.csv_files import write_csv
from trialtide.sources.scratch import get_shared_folder
from trialtide.sources.small import literal_table

log = logging.getLogger(__name__)

Plans = Mapping[str, Callable[[], DataFrame]]

_MAX_LOGGED_ROWS = 20
_FACTS = "_FACTS.json"
_COMMIT_MARKER = "_FINISHED"
_COMMITTED_VERSION_PATTERN = re.compile(
    rf"(?P<path>.*/v(?P<number>\d+))/{_COMMIT_MARKER}-?(?P<label>[^/]*)"
)


def fingerprint_sources(*sources: object) -> str:
    """Hash a version's inputs into a label that changes whenever any of them does."""
    return hashlib.sha256(repr(sources).encode()).hexdigest()[:16]


class Version(NamedTuple):
    """A committed version of a table. The label identifies its inputs."""

    number: int
    path: str
    label: str


class Store:
    """Manages named Parquet tables, CSV exports and models under one root folder.

    `root` defaults to a new folder inside the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        root = root or f"{get_shared_folder(spark)}/trialtide-output-{uuid4().hex}"
        self.root = str(root).rstrip("/")

    def versions(self, name: str) -> list[Version]:
        """List the committed versions of a table, oldest first."""
        markers = files.glob(
            self.spark, f"{self.root}/{name}", f"v[0-9]*/{_COMMIT_MARKER}*"
        )
        matches = filter(None, map(_COMMITTED_VERSION_PATTERN.fullmatch, markers))
        return sorted(Version(int(m["number"]), m["path"], m["label"]) for m in matches)

    def current(self, name: str, label: str | None = None) -> Version:
        """Return the latest committed version of a table, optionally filtered by label."""
        versions = [
            version for version in self.versions(name) if label in (None, version.label)
        ]
        if not versions:
            raise FileNotFoundError(f"{self.root} holds no finished table {name}")
        return versions[-1]

    def is_current(self, name: str, label: str) -> bool:
        """Return whether the table's latest committed version has the given label."""
        return [version.label for version in self.versions(name)[-1:]] == [label]

    def has(self, name: str, label: str) -> bool:
        """Return whether any committed version of the table has the given label."""
        return any(version.label == label for version in self.versions(name))

    def facts(self, version: Version) -> dict:
        """Return a version's metadata, or an empty dict if it has none."""
        metadata_paths = files.glob(self.spark, version.path, _FACTS)
        return (
            json.loads(files.read_bytes(self.spark, metadata_paths[0]))
            if metadata_paths
            else {}
        )

    def publish(
        self, name: str, write_fn: Callable[[str], dict | None], label: str = ""
    ) -> Version:
        """Write a new version with `write_fn`, save any metadata it returns, and commit."""
        version_paths = files.glob(self.spark, f"{self.root}/{name}", "v[0-9]*")
        numbers = (path.rpartition("/v")[2] for path in version_paths)
        number = 1 + max(
            (int(number) for number in numbers if number.isdigit()), default=0
        )
        path = f"{self.root}/{name}/v{number:06d}"
        if metadata := write_fn(path):
            content = json.dumps(metadata, default=str).encode()
            files.write_bytes(self.spark, f"{path}/{_FACTS}", content)
        files.touch(
            self.spark,
            f"{path}/{_COMMIT_MARKER}-{label}" if label else f"{path}/{_COMMIT_MARKER}",
        )
        log.info("Stored %s", path)
        return Version(number, path, label)

    def read(
        self, *versions: Version, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given Parquet versions into a single DataFrame."""
        return self.read_paths([version.path for version in versions], schema)

    def read_paths(
        self, paths: Sequence[str], schema: StructType | str | None
    ) -> DataFrame:
        """Read all Parquet files at or under the given paths."""
        if not paths:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*map(files.escape_glob, paths), recursiveFileLookup=True)

    def read_listed(
        self, name: str, entries: Sequence[dict], schema: StructType | str
    ) -> DataFrame:
        """Read the given manifest entries, whose paths are relative to the table's folder."""
        return self.read_paths(
            [f"{self.root}/{name}/{file['path']}" for file in entries], schema
        )

    def load(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version of a Parquet table, using its manifest if it has one."""
        version = self.current(name)
        metadata = self.facts(version)
        schema = schema or metadata.get("columns")
        if "files" in metadata:
            return self.read_listed(name, metadata["files"], schema)
        return self.read(version, schema=schema)

    def save(
        self,
        name: str,
        df: DataFrame,
        label: str = "",
        counts: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Write a new version of a Parquet table and return the stored rows.

        `counts` are aggregate metrics observed during the write and saved as version metadata.
        """
        observation = Observation()
        if counts:
            df = df.observe(
                observation, *(expr.alias(metric) for metric, expr in counts.items())
            )

        def write(path: str) -> dict | None:
            df.write.parquet(path)
            return observation.get if counts else None

        return self.read(self.publish(name, write, label), schema=df.schema)

    def export(self, name: str, df: DataFrame, label: str = "") -> Version:
        """Write a new version of the CSV export `csv/<name>`."""
        return self.publish(f"csv/{name}", lambda path: write_csv(df, path), label)

    def deliver(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and its CSV export, computing the DataFrame only once."""
        stored_df = self.save(name, df)
        self.export(name, stored_df)
        return stored_df

    def quarantine(self, name: str, df: DataFrame, label: str = "") -> DataFrame:
        """Write rejected rows to `quarantine/<name>` and return the stored rows."""
        return self.save(f"quarantine/{name}", df, label)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write run metrics to `reports/<name>` and log the first few rows."""
        stored_df = self.save(f"reports/{name}", df)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s: %s",
                name,
                [row.asDict() for row in stored_df.take(_MAX_LOGGED_ROWS)],
            )
        return stored_df

    def reuse(self, name: str, label: str, plan: Callable[[], DataFrame]) -> DataFrame:
        """Read the version with this label, even if superseded. Compute and save it if missing."""
        if self.has(name, label):
            return self.read(self.current(name, label))
        return self.save(name, plan(), label)

    def stage_all(self, plans: Plans, label: str) -> dict[str, DataFrame]:
        """Write independent tables concurrently, reusing any whose current version has the label."""

        def stage(name: str) -> DataFrame:
            if self.is_current(name, label):
                return self.load(name)
            return self.save(name, plans[name](), label)

        return dict(
            zip(
                plans,
                run_concurrently(self.spark, *(partial(stage, name) for name in plans)),
            )
        )

    def export_all(self, tables: Mapping[str, DataFrame], label: str) -> None:
        """Export tables concurrently, skipping any whose current export has the label."""
        pending = [name for name in tables if not self.is_current(f"csv/{name}", label)]
        run_concurrently(
            self.spark,
            *(partial(self.export, name, tables[name], label) for name in pending),
        )
