"""Jobs for storing text objects and indexing their chunks.

Bodies and chunks are large, so their tables are append-only. Narrow metadata tables track the current
put for each path, so replacing a document never rewrites the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, explode, expr, lit

from tickloom.functions.text import sentences, try_decode_utf8
from tickloom.operators.ordered import with_exclusive_prefix_sum
from tickloom.operators.spreading import spread
from tickloom.retrieval.chunks import (
    diff_chunks,
    split_into_chunks,
    get_latest_puts,
    chunk_objects,
    filter_successful_puts,
    unreadable_objects,
)
from tickloom.retrieval.encoders import Encoder, hashed_words, with_embedding
from tickloom.retrieval.search import DEFAULT_TOP_K, find_nearest_chunks
from tickloom.retrieval.word_vectors import train_word_vectors, with_word_embedding
from tickloom.session import cut_lineage
from tickloom.sources.catalog import CHUNKS
from tickloom.sources.store import Commit, Snapshot, Store, Table

OBJECTS = Table(
    "objects",
    "path string, put_no bigint, put_at timestamp_ntz, versions bigint, size_bytes bigint, sha256 string",
)
OBJECT_BODIES = Table("object_bodies", "path string, put_no bigint, body binary")
APPLIED_PUTS = Table(
    "applied_puts", "path string, put_no bigint", spans={"puts": "put_no"}
)
UNREADABLE_OBJECTS = Table(
    "unreadable_objects", "path string, put_no bigint, body binary, reason string"
)

INDEXED_PUTS = Table("indexed_puts", "path string, put_no bigint")
INDEXED_CHUNKS = Table(
    "indexed_chunks",
    "path string, chunk_no int, put_no bigint, content string, embedding array<float>",
)
INDEX_CHANGES = Table(
    "index_changes",
    "path string, content string, old_count int, new_count int, action string",
)
WORD_VECTORS = Table("word_vectors", "word string, rarity double, vector array<float>")

_PUT_KEY = ["path", "put_no"]


def put_objects(store: Store, puts: DataFrame) -> None:
    """Upsert objects idempotently. Puts may arrive in any order; each path keeps the one with the highest `put_no`."""
    min_put_no, max_put_no = puts.selectExpr(
        "coalesce(min(put_no), 0)", "coalesce(max(put_no), 0)"
    ).first()
    with store.commit() as commit:
        existing = commit.read(OBJECTS)
        applied = commit.read(APPLIED_PUTS, puts=[range(min_put_no, max_put_no + 1)])
        new_puts = filter_successful_puts(puts).join(applied, _PUT_KEY, "left_anti")
        commit.append(APPLIED_PUTS, new_puts)
        metadata = new_puts.selectExpr(
            "*",
            "1 AS versions",
            "length(body) AS size_bytes",
            "sha2(body, 256) AS sha256",
        )
        merged = (
            existing.union(OBJECTS.conform(metadata))
            .groupBy("path")
            .agg(
                expr("max(struct(put_no, put_at, size_bytes, sha256)) AS last"),
                expr("sum(versions) AS versions"),
            )
        )
        commit.replace(OBJECTS, merged.select("path", "last.*", "versions"))
        commit.append(OBJECT_BODIES, get_latest_puts(new_puts))


def current_objects(snapshot: Snapshot) -> DataFrame:
    """Return the `path`, `put_no` and full `body` of the current version of each object."""
    return snapshot.read(OBJECT_BODIES).join(
        snapshot.read(OBJECTS), _PUT_KEY, "left_semi"
    )


def index_objects(
    store: Store,
    objects: DataFrame,
    encoder: Encoder = hashed_words,
    skip_indexed: bool = False,
) -> None:
    """Append the objects' chunks and embeddings to the chunk table, with IDs ordered by put and position.

    Reindexing an object appends duplicate chunks unless `skip_indexed` is set, which skips paths already
    in the table. IDs are derived from per-object chunk counts to avoid shuffling the chunks.
    """
    with store.commit() as commit:
        if skip_indexed:
            objects = objects.join(
                commit.read(CHUNKS).filter("chunk_no = 0"), "path", "left_anti"
            )
        commit.append_absent(UNREADABLE_OBJECTS, unreadable_objects(objects), _PUT_KEY)
        commit.append(
            CHUNKS, with_embedding(_chunk_objects_with_ids(commit, objects), encoder)
        )


def _chunk_objects_with_ids(snapshot: Snapshot, objects: DataFrame) -> DataFrame:
    """Split objects into chunks with consecutive `id`s, starting after the chunk table's high-water mark."""
    texts = objects.select(*_PUT_KEY, try_decode_utf8("body").alias("text"))
    counts = texts.select(
        *_PUT_KEY, coalesce(array_size(sentences("text")), lit(0)).alias("chunks")
    )
    offsets = cut_lineage(
        with_exclusive_prefix_sum(counts, "offset", "chunks", ["put_no", "path"])
    )
    chunks = split_into_chunks(spread(texts.join(offsets, _PUT_KEY), scan=offsets))
    return chunks.withColumn(
        "id",
        col("offset") + col("chunk_no") + ((snapshot.greatest_serial(CHUNKS) or 0) + 1),
    )


def search_indexed(
    store: Store,
    questions: DataFrame,
    encoder: Encoder = hashed_words,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the `k` nearest chunks for each question. The chunk table must have been built with the same encoder."""
    queries = with_embedding(questions, encoder, "question")
    return find_nearest_chunks(
        queries, store.read(CHUNKS), k, details=["path", "chunk_no", "content"]
    )


def train_and_index_objects(store: Store, objects: DataFrame) -> None:
    """Train word vectors on the objects, then overwrite the chunk table with their chunks embedded by that model."""
    with store.commit() as commit:
        commit.replace(
            WORD_VECTORS,
            train_word_vectors(
                objects.select("path", try_decode_utf8("body").alias("text"))
            ),
        )
    with store.commit() as commit:
        commit.append_absent(UNREADABLE_OBJECTS, unreadable_objects(objects), _PUT_KEY)
        commit.replace(
            CHUNKS,
            with_word_embedding(
                _chunk_objects_with_ids(commit, objects), commit.read(WORD_VECTORS)
            ),
        )


def search_with_trained_model(
    store: Store, questions: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `k` nearest chunks for each question from a store populated by `train_and_index_objects`."""
    snapshot = store.snapshot()
    queries = with_word_embedding(
        questions.select("question_id", "question"),
        snapshot.read(WORD_VECTORS),
        "question",
    )
    return find_nearest_chunks(
        queries, snapshot.read(CHUNKS), k, details=["path", "chunk_no", "content"]
    )


def current_chunks(snapshot: Snapshot) -> DataFrame:
    """Return the live index, which contains only the chunks of each path's latest indexed put."""
    latest_puts = (
        snapshot.read(INDEXED_PUTS).groupBy("path").agg(F.max("put_no").alias("put_no"))
    )
    return (
        snapshot.read(INDEXED_CHUNKS)
        .join(latest_puts, _PUT_KEY, "left_semi")
        .select(*INDEXED_CHUNKS.columns)
    )


def index_puts(
    commit: Commit, puts: DataFrame, encoder: Encoder = hashed_words
) -> None:
    """Apply new puts to the live index. No stored data is read, which makes this suitable for streaming."""
    objects = _upsert_current_puts(commit, get_latest_puts(puts))
    commit.append(
        INDEXED_CHUNKS,
        with_embedding(spread(chunk_objects(objects), scan=puts), encoder),
    )


def reindex_puts(
    commit: Commit, puts: DataFrame, encoder: Encoder = hashed_words
) -> None:
    """Apply puts like `index_puts`, but embed only each document's new sentences and record the changes."""
    indexed = (
        commit.read(INDEXED_PUTS)
        .groupBy("path")
        .agg(F.max("put_no").alias("indexed_no"))
    )
    newer_puts = (
        get_latest_puts(puts)
        .join(indexed, "path", "left")
        .filter("indexed_no IS NULL OR put_no > indexed_no")
    )
    objects = _upsert_current_puts(commit, newer_puts)
    old_chunks = current_chunks(commit).join(objects, "path", "left_semi")
    new_chunks = chunk_objects(objects)
    commit.replace(INDEX_CHANGES, diff_chunks(old_chunks, new_chunks))

    # Embed each distinct sentence once per document, and avoid shuffling the new embeddings.
    join_key = ["path", "content"]
    grouped = new_chunks.groupBy(*join_key).agg(
        expr("max(put_no) AS put_no"), expr("collect_list(chunk_no) AS places")
    )
    reused = grouped.join(
        old_chunks.select(*join_key, "embedding").dropDuplicates(join_key), join_key
    )
    added = with_embedding(
        spread(grouped.join(old_chunks, join_key, "left_anti"), scan=puts), encoder
    )
    commit.append(
        INDEXED_CHUNKS,
        reused.unionByName(added).withColumn("chunk_no", explode("places")),
    )


def _upsert_current_puts(commit: Commit, objects: DataFrame) -> DataFrame:
    """Record each put as current for its path. Unreadable puts are quarantined but still supersede earlier ones."""
    current_puts = cut_lineage(objects.select(*_PUT_KEY, "body"))
    commit.append(INDEXED_PUTS, current_puts)
    commit.append(UNREADABLE_OBJECTS, unreadable_objects(current_puts))
    return current_puts
