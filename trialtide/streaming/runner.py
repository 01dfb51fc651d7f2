"""Helpers for running streaming queries into stored tables with the `availableNow` trigger."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trialtide.sources.increments import AppendTable
from trialtide.sources.store import Store

FILES_PER_BATCH = 1000

# Without a watermark, state grows with the number of keys, so default to off-heap RocksDB storage.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Sink = Callable[[DataFrame, int], Any]
Flows = Mapping[str, tuple[DataFrame, Sink]]


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for state store settings that are unset in the session."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(store: Store, flows: Flows) -> None:
    """Write each named stream to its sink in update mode until all available files are processed.

    Spark replays uncommitted micro-batches, so sinks must be idempotent.
    """
    with ExitStack() as cleanup:
        queries = []
        with _apply_state_defaults(store.spark):
            for name, (stream, sink) in flows.items():
                writer = stream.writeStream.outputMode("update").foreachBatch(sink)
                writer = writer.option(
                    "checkpointLocation", f"{store.root}/checkpoints/{name}"
                )
                queries.append(writer.trigger(availableNow=True).start())
                cleanup.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def quarantine_flow(store: Store, name: str, rejected_df: DataFrame) -> Flows:
    """Return a flow that appends a job's rejected rows to `quarantine/<name>`."""
    table = AppendTable(store, f"quarantine/{name}", rejected_df.schema)
    return {f"{name}_quarantine": (rejected_df, table.append)}
