"""Write and read WARC web archives, reassembling segmented records on read."""

import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote
from uuid import UUID

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    isnull,
    length,
    lit,
    max_by,
    sha2,
    size,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trialtide.functions.logic import fill_missing
from trialtide.llm import warc_format
from trialtide.llm.runtime import prepare_workers, materialize_with_shuffle_cleanup
from trialtide.operators.joins import lookup_join
from trialtide.sources import files
from trialtide.sources.scratch import release

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_GZIP_WBITS = 31
_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_METADATA_COLUMNS = [
    "file",
    "record_id",
    "record_type",
    "source_id",
    "url",
    "refers_to",
]
_FILES_SCHEMA = pa.schema({"file": pa.string()})
_CAPTURES_SCHEMA = pa.schema(
    dict.fromkeys(_METADATA_COLUMNS, pa.string())
    | {"n_segments": pa.int64(), "payload": pa.binary(), "payload_bytes": pa.int64()}
    | {"payload_digest": pa.string(), "problem": pa.string()}
)
_SEGMENTS_SCHEMA = pa.schema(
    dict.fromkeys([*_METADATA_COLUMNS, "declared_digest", "origin_id"], pa.string())
    | {
        "is_http": pa.bool_(),
        "number": pa.int64(),
        "total": pa.int64(),
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcLayout:
    """Size limits for record segments, HTTP chunks and archive files.

    A file rolls over after the record that brings it to `file_bytes`. Each task buffers one file
    in memory.
    """

    segment_bytes: int = 16_384
    chunk_bytes: int = 4_096
    file_bytes: int = 64 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    layout: WarcLayout = WarcLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one HTTP response per row to `.warc.gz` files in `folder`, which must not exist yet.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the lowest id is stored
    and the others become revisit records that refer to it. The id is written to `WARC-Source-ID`.

    A null payload is written as empty, and a null or empty URL as `about:blank`. Spaces and control
    characters in URLs are percent-encoded. Rows with a null id are always stored in full. Duplicate
    rows are each written under the same record id. Large payloads are split into segments, other
    columns are ignored, and empty input produces an archive with no records.

    Tasks write files directly through PyArrow. Rows are sorted within each partition, so retries
    are idempotent: a retried task produces the same files and writes only the missing ones. A
    `_SUCCESS` marker indicates that the archive is complete.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    files.make_new_folder(spark, folder)
    hashed_pages = pages.select(
        col(id_column).alias("id"),
        col(url_column).alias("url"),
        fill_missing(col(payload_column).cast("binary"), b"").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    dedup_keys = materialize_with_shuffle_cleanup(
        hashed_pages.where(length("payload") >= min_revisit_bytes).select(
            "id", "digest"
        )
    )
    originals = dedup_keys.groupBy("digest").agg(F.min("id").alias("original"))
    revisits = materialize_with_shuffle_cleanup(
        lookup_join(dedup_keys, originals, "digest").where("id > original").distinct()
    )
    records = lookup_join(hashed_pages, revisits, ["id", "digest"]).withColumns(
        {name: col(name).cast("string") for name in ("id", "original")}
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_partition = partial(
        _write_files, *files.resolve_worker_filesystem(spark, folder), layout, date
    )
    _map_partitions(
        records.sortWithinPartitions("id", "digest", "url"),
        write_partition,
        _FILES_SCHEMA,
    ).count()
    files.touch(spark, f"{folder}/_SUCCESS")
    release(dedup_keys, revisits)


def _write_files(
    file_system: FileSystem,
    folder: str,
    layout: WarcLayout,
    date: str,
    rows: Iterator[dict],
) -> Iterator[dict]:
    members = chain.from_iterable(_gzip_members(row, layout, date) for row in rows)
    for file_index, first_member in enumerate(members):
        content = bytearray(first_member)
        while len(content) < layout.file_bytes and (member := next(members, None)):
            content += member
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        files.write_atomic_if_absent(file_system, path, content)
        yield {"file": path}


def _record_id(source_id: str | None, digest: bytes) -> str:
    id_hash = hashlib.sha256(repr(source_id).encode() + digest).digest()
    return f"<{UUID(bytes=id_hash[:16], version=4).urn}>"


def _gzip_members(row: dict, layout: WarcLayout, date: str) -> Iterator[bytes]:
    url = _UNSAFE_IN_FIELD.sub(
        lambda match: quote(match[0]), row["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(
            url if row["id"] is None else row["id"], row["digest"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Source-ID": row["id"] and quote(row["id"]),
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(row['payload'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER
    if row["original"] is None:
        block += warc_format.encode_chunked(row["payload"], layout.chunk_bytes)
    else:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _record_id(row["original"], row["digest"])
    for record in warc_format.format_segments(fields, block, layout.segment_bytes):
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
        yield compressor.compress(record) + compressor.flush()


def read_warc(
    spark: SparkSession,
    folder: str,
    keep_payload: bool = True,
    retry_reads: bool = False,
) -> DataFrame:
    """Read a folder of `.warc` and `.warc.gz` files into one row per logical record.

    Each file is streamed once, record by record, so files may have any size. Continuation records
    are grouped by origin across files, ordered by segment number and validated against the total
    length. Only segmented records are shuffled. `payload`, included only with `keep_payload`, is
    the HTTP body with chunked encoding removed, or the raw block of a non-HTTP record.
    `payload_bytes` and `payload_digest` are computed from it. All three are null for revisit
    records; see `resolve_revisits`.

    Nothing is dropped silently. A corrupt record has a null payload and a `problem` code:
    `malformed_record`, `unreadable_file` (the rest of a truncated file, or a file that yields no
    records), `missing_segment`, `conflicting_segments`, `length_mismatch`, `bad_framing` or
    `digest_mismatch`. Duplicate records produce duplicate rows, but continuations are deduplicated.

    The reader cannot distinguish a corrupt file from a transient storage error. For files known to
    be valid, set `retry_reads` so that a read error fails the task and Spark retries it.
    """
    prepare_workers(spark)
    output_schema = (
        _CAPTURES_SCHEMA
        if keep_payload
        else _CAPTURES_SCHEMA.remove(_CAPTURES_SCHEMA.get_field_index("payload"))
    )
    archives = _scan(spark, folder, "binaryFile").select("file", "length")
    delimiter = warc_format.SPLIT_DELIMITER.decode()
    splits = _scan(
        spark, folder, "text", lineSep=delimiter, ignoreCorruptFiles=not retry_reads
    )
    splits = splits.select("file", col("value").cast("binary"))

    # A block may embed entire records, so record boundaries can only be found by reading from the
    # start of the file. Spark already treats gzip files as non-splittable.
    max_uncompressed_bytes = (
        archives.where(col("file").endswith(".warc")).agg(F.max("length")).first()[0]
    )
    parsed = materialize_with_shuffle_cleanup(
        _map_partitions(
            splits,
            _parse_captures_and_segments,
            pa.unify_schemas([output_schema, _SEGMENTS_SCHEMA]),
        ),
        (
            dict.fromkeys(_SPLIT_SETTINGS, max_uncompressed_bytes)
            if max_uncompressed_bytes
            else None
        ),
    )
    unsegmented = parsed.where("origin_id IS NULL").select(output_schema.names)
    reassembled = reassemble_segments(
        parsed.where("origin_id IS NOT NULL").select(_SEGMENTS_SCHEMA.names)
    )
    unreadable_files = archives.where("length > 0").join(
        parsed.select("file").distinct(), "file", "anti"
    )
    return unsegmented.union(
        _map_partitions(reassembled, partial(map, _build_capture), output_schema)
    ).unionByName(
        unreadable_files.select("file", lit("unreadable_file").alias("problem")),
        allowMissingColumns=True,
    )


def _scan(
    spark: SparkSession, folder: str, file_format: str, **options: str | bool
) -> DataFrame:
    reader = spark.read.format(file_format).options(
        pathGlobFilter="*.{warc,warc.gz}", **options
    )
    return reader.load(files.escape_glob(folder)).withColumn(
        "file", col("_metadata.file_path")
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each first segment with its continuations, reporting failures in `problem`.

    Segments have `origin_id`, `number`, `block` and `file`; the last also has the `total` length.
    Orphaned continuations, whose first segment is missing, produce one row per origin.
    """
    is_first = col("number").eqNullSafe(1)
    continuation_groups = segments.where(~is_first).groupBy(
        "origin_id", "number", "total", "block"
    )
    continuations = (
        continuation_groups.agg(F.min("file").alias("file"))
        .groupBy("origin_id")
        .agg(
            expr("listagg(block) WITHIN GROUP (ORDER BY number)").alias("tail"),
            count("*").alias("n_later"),
            size(collect_set("number")).alias("n_numbers"),
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
            max_by("total", "number").alias("declared_length"),
            F.min("file").alias("tail_file"),
        )
    )
    block = concat("block", "tail")
    is_complete = expr("number = 1 AND lowest = 2 AND highest = n_later + 1")
    problem = (
        when(col("n_numbers") < col("n_later"), "conflicting_segments")
        .when(
            ~fill_missing(is_complete, False) | isnull("declared_length"),
            "missing_segment",
        )
        .when(length(block) != col("declared_length"), "length_mismatch")
    )
    column_updates = {
        "problem": problem,
        "block": block,
        "record_id": col("origin_id"),
        "file": coalesce("file", "tail_file"),
        "n_segments": fill_missing("number", 0) + fill_missing("n_later", 0),
    }
    joined = (
        segments.where(is_first)
        .join(continuations, "origin_id", "full")
        .withColumns(column_updates)
    )
    return joined.drop("number", "total", *continuations.columns)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Populate each revisit's payload columns and `original_id` from its original record.

    If only size and digest are needed, read with `keep_payload=False` to avoid shuffling payloads.
    A revisit whose original is missing or corrupt is flagged as `missing_original`.
    """
    payload_columns = [name for name in captures.columns if name.startswith("payload")]
    captures = materialize_with_shuffle_cleanup(captures)
    is_revisit = col("record_type").eqNullSafe("revisit") & isnull("problem")
    non_revisits = captures.where(~is_revisit)
    originals = non_revisits.where("problem IS NULL").select(
        "record_id",
        col("source_id").alias("original_id"),
        lit(True).alias("found"),
        *payload_columns,
    )
    revisits = lookup_join(
        captures.where(is_revisit).drop(*payload_columns),
        originals.dropDuplicates(["record_id"]),
        {"record_id": "refers_to"},
    ).withColumn("problem", when(isnull("found"), "missing_original"))
    return non_revisits.unionByName(revisits.drop("found"), allowMissingColumns=True)


def _records(file: str, pieces: Iterable[bytes]) -> Iterator[dict]:
    for fields, block, problem in warc_format.parse_records(pieces):
        record_id = fields.get("warc-record-id")
        source_id = fields.get("warc-source-id")
        is_segment = "warc-segment-number" in fields and not problem
        yield {
            "file": file,
            "record_id": record_id,
            "record_type": fields.get("warc-type"),
            "source_id": source_id and unquote(source_id),
            "url": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"),
            "declared_digest": fields.get("warc-payload-digest"),
            "is_http": fields.get("content-type", "")
            .lower()
            .startswith("application/http"),
            "origin_id": (
                fields.get("warc-segment-origin-id", record_id) if is_segment else None
            ),
            "number": warc_format.parse_int_field(fields.get("warc-segment-number")),
            "total": warc_format.parse_int_field(
                fields.get("warc-segment-total-length")
            ),
            "n_segments": 1,
            "block": block,
            "problem": problem,
        }


def _parse_captures_and_segments(pieces: Iterator[dict]) -> Iterator[dict]:
    for file, file_splits in groupby(pieces, itemgetter("file")):
        for record in _records(file, map(itemgetter("value"), file_splits)):
            yield (
                _build_capture(record) | {"block": None}
                if record["origin_id"] is None
                else record
            )


def _build_capture(record: dict) -> dict:
    if record["problem"] or record["record_type"] == "revisit":
        return record
    payload = (
        warc_format.http_payload(record["block"])
        if record["is_http"]
        else record["block"]
    )
    if payload is None:
        return record | {"problem": "bad_framing"}
    digest = warc_format.sha1_base32(payload)
    algorithm, _, declared_digest = (
        (record["declared_digest"] or "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(declared_digest) == len(digest)
        and declared_digest != digest
    ):
        return record | {"problem": "digest_mismatch"}
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `transform` to each partition's row iterator, emitting size-limited Arrow batches."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        rows = (row for batch in batches for row in batch.to_pylist())
        for output_row in transform(rows):
            buffer.append(output_row)
            buffered_bytes += sum(
                len(value) for value in output_row.values() if isinstance(value, bytes)
            )
            if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(transform_batches, from_arrow_schema(schema))
