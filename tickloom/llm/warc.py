"""Write web pages to WARC archives and read archives back, one file per task.

Spark cannot write raw bytes and can only read a binary file in full, so tasks stream the files
through PyArrow's file systems: a mounted folder, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.arrays import split_batches
from tickloom.llm.corpus import materialize, null_to_empty
from tickloom.llm.warc_format import (
    build_gzip_member,
    compute_warc_digest,
    read_records,
)
from tickloom.sources.file_tree import open_location
from tickloom.sources.folders import Folder, new_staging_name

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 2**22

# Columns mapped directly from WARC headers. The page ID header is specific to this library.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per row of `pages(page_id, url, html)` and return the record count.

    `folder` must not already contain archives. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the highest ID is written as a response and the others as revisits of it.
    A null `html` becomes an empty payload, null IDs sort lowest, and the header for a null ID or URL
    is omitted. Duplicate rows produce duplicate records. Extra columns are ignored, and empty input
    writes no files. Each file is written atomically, and a retried task overwrites its own output.
    """
    target = Folder(pages.sparkSession, folder)
    if target.matching("*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives")
    target.create()
    payloads = pages.select(
        struct("page_id", "url").alias("page"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 used in the record headers has known collisions.
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    records = payloads.join(
        _find_revisits(payloads.where(length("payload") >= min_revisit_bytes)),
        ["page", "content"],
        "left",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_counts = records.mapInArrow(
        partial(_write_archive, folder=target.location, date=date), "records bigint"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read all `*.warc.gz` files under `location` into one row per record, verifying lengths and digests.

    Returns `path`, `offset`, `record_type`, `record_id`, `page_id`, `url`, `captured_at`, `refers_to`,
    `payload_digest`, `payload` and `problem`. A corrupt record does not fail the job: `problem` holds
    the error, and is null for valid records.
    """
    listing = spark.read.format("binaryFile").load(
        location, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    # With `content` pruned, the scan opens no files but still assigns them to partitions by size.
    records = listing.select("path").mapInArrow(
        _read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "captured_at": col("captured_at").try_cast("timestamp_ntz"),
        }
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return response and revisit records, replacing the payload with its full size as `payload_bytes`.

    A revisit gets `payload_bytes` and `original_page_id` from the response it refers to; both are
    null if that response is missing.
    """
    captures = records.where(col("record_type").isin("response", "revisit"))
    index = materialize(
        captures.withColumn("payload_bytes", length("payload")).drop("payload"),
        "warc-index",
    )
    response_lookup = (
        index.where("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(
            F.max("page_id").alias("original_page_id"),
            F.max("payload_bytes").alias("original_bytes"),
        )
    )
    resolved = index.join(
        materialize(response_lookup, "warc-responses"), "refers_to", "left"
    )
    responses = index.where("record_type = 'response'").withColumn(
        "original_page_id", lit(None)
    )
    revisits = resolved.where("record_type = 'revisit'").withColumn(
        "payload_bytes", col("original_bytes")
    )
    return responses.unionByName(revisits.drop("original_bytes")).withColumn(
        "payload_bytes", expr("bigint(payload_bytes)")
    )


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Map each duplicate `page` to its `original`, the maximum page with the same `content` digest.

    Only digests are shuffled by content. Payloads are joined by page, so a large duplicate group cannot skew one archive.
    """
    digests = materialize(payloads.select("page", "content"), "warc-digests")
    groups = digests.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    )
    duplicates = digests.join(
        materialize(groups.where("copies > 1").drop("copies"), "warc-originals"),
        "content",
    )
    return materialize(duplicates.where("page != original").distinct(), "warc-revisits")


def _make_record_id(page: dict, content_digest: bytes) -> str:
    name = f"{page['page_id']} {page['url']!r} {content_digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(row: dict, date: str) -> bytes:
    page = row["page"]
    payload = row["payload"]
    original = row["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, row["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": compute_warc_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, page):
        return build_gzip_member(headers, _HTTP_HEAD % len(payload) + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, row["content"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return build_gzip_member(headers | revisit_headers, _HTTP_HEAD % len(payload))


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in split_batches(batches, "payload") for row in batch.to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    filesystem, path = open_location(folder)
    staging_path = f"{path}/{new_staging_name()}"
    count = 0
    with filesystem.open_output_stream(
        staging_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for row in chain([first_row], rows):
            archive.write(_serialize_record(row, date))
            count += 1
    filesystem.move(
        staging_path, f"{path}/part-{TaskContext.get().partitionId():06}.warc.gz"
    )
    yield pa.record_batch({"records": [count]})


def _read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for location in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, path = open_location(location)
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            for record in read_records(archive):
                row = {
                    "path": location,
                    "offset": record.offset,
                    "payload": record.payload,
                    "problem": record.problem,
                }
                rows.append(
                    row
                    | {
                        column: record.headers.get(header)
                        for column, header in _HEADER_COLUMNS.items()
                    }
                )
                buffered_bytes += (
                    len(location)
                    + len(record.payload or b"")
                    + sum(map(len, record.headers.values()))
                )
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
