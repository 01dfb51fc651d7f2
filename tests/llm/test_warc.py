import base64
import gzip
import hashlib
import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, write_tables
from tests.support import assert_rows, raw_rows
from trialtide.llm import jobs, warc, warc_format
from trialtide.sources import files

CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
HTTP = "Content-Type: application/http; msgtype=response"


def record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"content-length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(record_id: str, block: bytes, *fields: str) -> bytes:
    return record(
        block, "WARC-Type: response", f"WARC-Record-ID: {record_id}", HTTP, *fields
    )


def continuation(
    origin_id: str, number: int, block: bytes, total_length: int | None = None
) -> bytes:
    fields = [
        f"WARC-Segment-Origin-ID:\r\n {origin_id}",
        f"WARC-Segment-Number: {number}",
    ]
    fields += [f"WARC-Segment-Total-Length: {total_length}"] if total_length else []
    return record(block, "WARC-Type: continuation", *fields)


@settings(max_examples=100)
@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_framing_round_trips(payload, chunk_bytes):
    encoded = warc_format.encode_chunked(payload, chunk_bytes)
    assert warc_format.decode_chunked(encoded) == payload
    assert warc_format.decode_chunked(encoded[:-5]) is None


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    # All records are synthetic, and most are deliberately corrupted.
    message = (
        CHUNKED_HTTP_HEADER
        + b"5;note=x\r\nhello\r\nA\r\n big world\r\n0\r\nTrailer: y\r\n\r\n"
    )
    first = message[:20]
    middle = message[20:60]
    last = message[60:]
    total_length = len(message)
    origin_ids = ["good", "gap", "no-last", "short", "conflict", "alone"]
    (tmp_path / "1.warc").write_bytes(
        continuation("good", 3, last, total_length)
        + b"".join(
            response(name, first, "WARC-Segment-Number: 1") for name in origin_ids
        )
        + b"stray text\r\nmore of it\r\n"
        + response("plain", b"HTTP/1.0 200 OK\r\n\r\n5\r\nas is")
        + response("framing", CHUNKED_HTTP_HEADER + b"FF\r\nshort\r\n0\r\n\r\n")
        + response("digest", message, "WARC-Payload-Digest: sha1:" + "A" * 32)
        + record(
            b"", "WARC-Type: revisit", "WARC-Record-ID: again", "WARC-Refers-To: good"
        )
        + record(
            b"", "WARC-Type: revisit", "WARC-Record-ID: lost", "WARC-Refers-To: gap"
        )
    )
    continuations = [
        *(
            continuation(name, 2, middle)
            for name in ("good", "good", "no-last", "short", "conflict")
        ),
        *(continuation(name, 3, last, total_length) for name in ("gap", "conflict")),
        continuation("short", 3, last[:-1], total_length),
        continuation("conflict", 2, middle.upper()),
        continuation("headless", 2, middle, total_length),
    ]
    truncated = gzip.compress(response("cut", message))[:12]
    (tmp_path / "2.warc.gz").write_bytes(
        b"".join(map(gzip.compress, continuations)) + truncated
    )

    captures = warc.resolve_revisits(warc.read_warc(spark, str(tmp_path)))
    assert_rows(
        captures.selectExpr("record_id", "string(payload)", "problem"),
        [
            ("good", "hello big world", None),
            ("again", "hello big world", None),
            ("plain", "5\r\nas is", None),
            *(
                (name, None, "missing_segment")
                for name in ("gap", "no-last", "alone", "headless")
            ),
            ("short", None, "length_mismatch"),
            ("conflict", None, "conflicting_segments"),
            ("framing", None, "bad_framing"),
            ("digest", None, "digest_mismatch"),
            ("lost", None, "missing_original"),
            (None, None, "malformed_record"),
            (None, None, "unreadable_file"),
        ],
    )


def test_reads_files_larger_than_split_and_batch_size_losslessly(
    spark, configure, tmp_path
):
    # Synthetic blocks containing line endings, invalid UTF-8 and embedded WARC records.
    rng = random.Random(0)
    parts = [b"\r", b"\n", b"\r\n\r\n", b"\xff\x00", response("quoted", b"x")]
    blocks = [b"".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(100)]
    records = [record(block, f"WARC-Record-ID: {i}") for i, block in enumerate(blocks)]
    (tmp_path / "plain file.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    captures = warc.read_warc(spark, str(tmp_path))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "5000"
    assert_rows(
        captures.selectExpr("record_id", "lower(hex(payload))", "problem"),
        [(str(i), block.hex(), None) for i, block in enumerate(blocks)] * 2,
    )


def test_truncated_file_keeps_complete_records_and_is_reported_unreadable(
    spark, tmp_path
):
    # Two synthetic records; each file is deliberately truncated inside the first or the second.
    first, second = (
        gzip.compress(
            record(generate_text(seed, 40).encode(), f"WARC-Record-ID: {seed}")
        )
        for seed in (1, 2)
    )
    offsets = [
        *range(5, len(first) - 20, 31),
        *range(len(first) + 5, len(first + second), 31),
    ]
    for offset in offsets:
        (tmp_path / f"{offset}.warc.gz").write_bytes((first + second)[:offset])
    captures = warc.read_warc(spark, str(tmp_path), keep_payload=False)
    assert "payload" not in captures.columns
    offset_expr = "int(regexp_extract(file, '([0-9]+).warc.gz'))"
    assert_rows(
        captures.filter("problem = 'unreadable_file'").selectExpr(offset_expr),
        zip(offsets),
    )
    assert_rows(
        captures.filter("record_id = '1' AND problem IS NULL").selectExpr(offset_expr),
        [(offset,) for offset in offsets if offset > len(first)],
    )


def test_read_error_fails_task_when_retry_reads_is_enabled(spark, tmp_path):
    # A synthetic record, deliberately truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record(generate_text(1, 400).encode()))[:-100]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warc.read_warc(spark, str(tmp_path), retry_reads=True)


def test_parse_records_consumes_input_lazily():
    fragments = iter((record(b"block") * 1000).split(warc_format.SPLIT_DELIMITER))
    assert next(warc_format.parse_records(fragments)).block == b"block"
    assert len(list(fragments)) > 1990


def test_edge_case_pages_round_trip_with_small_segments_and_files(
    spark, table, tmp_path
):
    long_text = generate_text(1, 3000, "cc")
    framing_text = "0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    rows = [
        (3, "http://a/x y\r\n", long_text, "clash"),
        (2, "http://b/é", long_text, "clash"),
        (4, None, None, None),
        (5, "", "", None),
        (6, "http://c/", framing_text, None),
        (6, "http://c/", framing_text, None),
        (None, "http://d/", framing_text, None),
    ]
    pages = table(rows, "page_id long, url string, html string, digest string")
    layout = warc.WarcLayout(segment_bytes=90, chunk_bytes=7, file_bytes=60_000)
    warc.write_warc(pages, str(tmp_path / "out"), min_revisit_bytes=1, layout=layout)

    archives = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(archives) > 3 and max(path.stat().st_size for path in archives) < 61_000
    assert all(
        gzip.decompress(path.read_bytes())[:8] in (b"WARC/1.1", b"")
        for path in archives
    )
    captures = warc.resolve_revisits(warc.read_warc(spark, str(tmp_path / "out")))
    assert_rows(
        captures.selectExpr(
            "source_id", "url", "string(payload)", "record_type", "original_id"
        ),
        [
            ("3", "http://a/x%20y%0D%0A", long_text, "revisit", "2"),
            ("2", "http://b/é", long_text, "response", None),
            ("4", "about:blank", "", "response", None),
            ("5", "about:blank", "", "response", None),
            ("6", "http://c/", framing_text, "response", None),
            ("6", "http://c/", framing_text, "response", None),
            (None, "http://d/", framing_text, "response", None),
        ],
    )


def test_job_reports_full_payloads_for_responses_and_revisits(spark, tmp_path):
    long_text = generate_text(2, 200_000, "bb")
    html = {10: long_text, 9: long_text, 100: long_text, 7: None, 8: "", 1: "<p>é</p>"}
    original_ids = {10: 9, 100: 9, 8: 7}
    data_dir = write_tables(
        tmp_path, pages=[(page_id, "http://a/", html[page_id]) for page_id in html]
    )
    payloads = {page_id: (text or "").encode() for page_id, text in html.items()}
    assert_rows(
        jobs.archive_pages(spark, data_dir).drop("n_segments"),
        [
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                "revisit" if page_id in original_ids else "response",
                original_ids.get(page_id),
                None,
            )
            for page_id, payload in payloads.items()
        ],
    )


def test_write_is_idempotent_on_task_retry(spark, table, tmp_path, monkeypatch):
    rows = [(i, f"http://a/{i}", generate_text(i % 30, 100)) for i in range(40)]
    options = {
        "layout": warc.WarcLayout(file_bytes=2000),
        "captured_at": datetime(2020, 1, 1),
    }

    def write_archive(name, page_rows):
        pages = table(page_rows, "page_id long, url string, html string").coalesce(1)
        warc.write_warc(pages, str(tmp_path / name), **options)
        return {
            path.name: path.read_bytes() for path in (tmp_path / name).glob("*.warc.gz")
        }

    expected_files = write_archive("whole", rows)
    with pytest.raises(FileExistsError):
        write_archive("whole", rows)

    # Simulate the output of a failed task attempt: some complete files and one partial file.
    (tmp_path / "resumed").mkdir()
    (tmp_path / "resumed" / ".lost.draft").write_bytes(b"half a file")
    for name in sorted(expected_files)[:3]:
        (tmp_path / "resumed" / name).write_bytes(expected_files[name])
    monkeypatch.setattr(files, "make_new_folder", files.make_folder)
    assert (
        len(expected_files) > 3
        and write_archive("resumed", rows[::-1]) == expected_files
    )
    assert warc.read_warc(spark, str(tmp_path / "resumed")).count() == len(rows)


def test_job_matches_reference_hashing_and_deduplication(spark, sample_dir):
    expected, first_id_by_payload = [], {}
    for page in sorted(raw_rows(sample_dir, "pages"), key=lambda page: page["page_id"]):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_original = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_original, None))
    assert_rows(jobs.archive_pages(spark, sample_dir).drop("n_segments"), expected)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert jobs.archive_pages(spark, write_tables(tmp_path)).collect() == []
