"""Queries that store, read, chunk and index text objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tickloom.functions.text import try_decode_utf8
from tickloom.jobs.documents import (
    INDEX_CHANGES,
    OBJECTS,
    current_chunks,
    current_objects,
    index_objects,
    index_puts,
    put_objects,
    reindex_puts,
)
from tickloom.operators.ranking import top_k_per_group
from tickloom.operators.spreading import spread
from tickloom.plans.inputs import create_store_from_input
from tickloom.plans.shared_sql import chunks_sql, hash_slots_sql, document_versions_sql
from tickloom.retrieval.chunks import (
    split_into_chunks,
    get_latest_puts,
    filter_successful_puts,
)
from tickloom.session import new_scratch_path
from tickloom.sources.catalog import CHUNKS
from tickloom.sources.file_tree import read_tree, write_tree
from tickloom.sources.store import scratch_store
from tickloom.sources.tables import load
from tickloom.streaming.runner import replay_through_step

_FILLED_SLOTS = "size(array_remove(embedding, 0F)) AS filled_slots"
_FILLED_SLOTS_SQL = f"list_unique({hash_slots_sql('content')})::INT AS filled_slots"


def document_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all puts to the object store and return each path's latest put, version count, size and digest."""
    store = scratch_store(spark, "objects")
    put_objects(store, load(spark, data_dir, "text_objects"))
    return store.read(OBJECTS)


DOCUMENT_PUT_SQL = """
SELECT path, put_no, put_at, count(*) OVER same_path AS versions,
       octet_length(body) AS size_bytes, sha256(body) AS sha256
FROM text_objects WHERE body IS NOT NULL WINDOW same_path AS (PARTITION BY path)
QUALIFY put_no = max(put_no) OVER same_path"""


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the objects to a directory tree and read them back as whole files, flagging invalid UTF-8."""
    export_dir = new_scratch_path(spark, "files")
    write_tree(get_latest_puts(load(spark, data_dir, "text_objects")), export_dir)
    decoded = read_tree(spark, export_dir).withColumn("text", try_decode_utf8("body"))
    return decoded.selectExpr(
        "path", "size_bytes", "text IS NOT NULL AS is_utf8", "text"
    )


DOCUMENT_SCAN_SQL = """
SELECT path, octet_length(body) AS size_bytes, try(decode(body)) IS NOT NULL AS is_utf8, try(decode(body)) AS text
FROM text_objects WHERE body IS NOT NULL QUALIFY put_no = max(put_no) OVER (PARTITION BY path)"""


def sentence_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document in the corpus into numbered sentence chunks."""
    return split_into_chunks(spread(load(spark, data_dir, "documents")))


SENTENCE_CHUNKS_SQL = f"SELECT doc_id, chunk_no, content FROM {chunks_sql('documents')}"


def document_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and reload the objects, append their embedded chunks to the vector table, and return the new rows."""
    store = create_store_from_input(spark, data_dir, "stored_chunks", CHUNKS)
    put_objects(store, load(spark, data_dir, "text_objects"))
    index_objects(store, current_objects(store.snapshot()))
    return (
        store.read(CHUNKS)
        .filter("path IS NOT NULL")
        .selectExpr("id", "path", "chunk_no", "content", _FILLED_SLOTS)
    )


DOCUMENT_INDEX_BUILD_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM stored_chunks) + row_number() OVER (ORDER BY put_no, chunk_no) AS id,
       path, chunk_no, content, {_FILLED_SLOTS_SQL}
FROM {chunks_sql(document_versions_sql(1))}"""


def document_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each document from its previous version to its latest; return the sentences added, removed and kept."""
    store = scratch_store(spark, "index")
    puts = load(spark, data_dir, "text_objects")
    with store.commit() as commit:
        index_puts(
            commit,
            top_k_per_group(
                filter_successful_puts(puts), ["path"], [desc("put_no")], 2
            ).filter("rank = 2"),
        )
    with store.commit() as commit:
        reindex_puts(commit, puts)
    return store.read(INDEX_CHANGES)


DOCUMENT_REINDEX_SQL = f"""
SELECT path, content, coalesce(before, 0)::INT AS old_count, coalesce(after, 0)::INT AS new_count,
       CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'kept' END AS action
FROM (SELECT path, content, count(*) AS before FROM {chunks_sql(document_versions_sql(2))} GROUP BY ALL)
FULL JOIN (SELECT path, content, count(*) AS after FROM {chunks_sql(document_versions_sql(1))} GROUP BY ALL)
     USING (path, content)"""


def stream_document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert documents from a stream of puts and return the current chunk index."""
    store = replay_through_step(
        load(spark, data_dir, "text_objects"),
        "put_no",
        index_puts,
        scratch_store(spark, "index"),
    )
    return current_chunks(store.snapshot()).selectExpr(
        "path", "chunk_no", "put_no", "content", _FILLED_SLOTS
    )


STREAM_DOCUMENT_INDEX_SQL = f"""
SELECT path, chunk_no, put_no, content, {_FILLED_SLOTS_SQL} FROM {chunks_sql(document_versions_sql(1))}"""
