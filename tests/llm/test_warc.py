"""Tests for WARC round trips and recovery from corrupt records, using synthetic pages and corruption."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest

from tests.llm.corpora import collect_by_id, with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.warc import build_capture_index, read_warc, write_warc
from tickloom.llm.warc_format import (
    build_gzip_member,
    compute_warc_digest,
    read_records,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def member(payload=b"payload", **changes):
    uncompressed = gzip.decompress(
        build_gzip_member(
            {"WARC-Type": "resource", "WARC-Payload-Digest": None} | changes, payload
        )
    )
    return gzip.compress(uncompressed)


def patched_gzip_member(old, new):
    return gzip.compress(gzip.decompress(member()).replace(old, new))


def test_records_are_length_delimited_and_seekable_by_offset():
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        random.Random(0).randbytes(300_000),
        bytes(5_000_000),
    ]
    archive = b"".join(map(member, payloads))
    records = list(read_records(io.BytesIO(archive)))
    assert [(record.payload, record.problem) for record in records] == [
        (payload, None) for payload in payloads
    ]
    assert (
        next(read_records(io.BytesIO(archive[records[2].offset :]))).payload
        == payloads[2]
    )


@pytest.mark.parametrize(
    ("problem", "damaged"),
    [
        ("block digest", patched_gzip_member(b"payload\r", b"paylaod\r")),
        (
            "payload digest",
            member(**{"WARC-Payload-Digest": compute_warc_digest(b"other")}),
        ),
        ("length", patched_gzip_member(b"Length: 7", b"Length: 6")),
        ("length", patched_gzip_member(b"Length: 7", b"Length: 99999999999999")),
        ("header", patched_gzip_member(b"Length: 7", b"Length: -7")),
        ("header", gzip.compress(b"no record")),
        ("gzip", b"no gzip member at all"),
        ("gzip", member()[:-8] + bytes(8)),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_records_and_continues(problem, damaged):
    records = read_records(io.BytesIO(member() + damaged + member() + member()[:-20]))
    assert [record.problem for record in records] == [None, problem, None, "truncated"]


def test_pages_round_trip_and_deduplication_respects_min_revisit_bytes(spark, tmp_path):
    long_html = "<p>é😀</p>\r\n\r\n" * 200_000
    output_dir = str(tmp_path / "an archive 100%")
    rows = [
        (1, "u1", long_html),
        (3, "u\r\n3", long_html),
        (None, None, long_html),
        (4, "u", "ab"),
        (5, "u", "ab"),
        (5, "u", "ab"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "payload", "page"
    )
    assert (
        write_warc(
            pages_df,
            output_dir,
            min_revisit_bytes=3,
            captured_at=datetime(2026, 1, 2, tzinfo=UTC),
        )
        == 6
    )
    records_df = read_warc(spark, output_dir)
    response = records_df.filter("page_id = 3").first()
    assert (response.url, response.payload, response.captured_at) == (
        "u%0D%0A3",
        long_html.encode(),
        datetime(2026, 1, 2),
    )
    index_df = build_capture_index(records_df).select(
        "page_id", "record_type", "original_page_id", "payload_bytes", "problem"
    )
    payload_size = len(long_html.encode())
    assert sorted(map(tuple, index_df.collect()), key=str) == [
        (1, "revisit", 3, payload_size, None),
        (3, "response", None, payload_size, None),
        *[(page_id, "response", None, 2, None) for page_id in (4, 5, 5)],
        (None, "revisit", 3, payload_size, None),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_round_trip_query_treats_null_as_empty_payload(spark, run_on):
    pages_df = spark.createDataFrame(
        [(1, "a", None), (2, None, ""), (3, "c", "é")], PAGES_SCHEMA
    )
    empty_digest, accent_digest = (
        base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        for text in ("", "é")
    )
    result_df = run_on(queries.warc_round_trip, pages=pages_df)
    assert collect_by_id(
        result_df,
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "verified",
        key="page_id",
    ) == {
        1: (0, empty_digest, "revisit", 2, True),
        2: (0, empty_digest, "response", None, True),
        3: (2, accent_digest, "response", None, True),
    }


def test_skewed_duplicate_group_is_distributed_across_archives(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = session.range(900).selectExpr(
        "id AS page_id", "string(NULL) AS url", "string(greatest(id, 299)) AS html"
    )
    assert write_warc(pages_df, str(tmp_path)) == 900
    revisits_df = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    counts = [count for _, count in revisits_df.groupBy("path").count().collect()]
    assert sum(counts) == 299 and max(counts) < 100
