"""Queries that load, clean, quantize and analyze the vector table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import vectors
from tickloom.operators.spreading import spread
from tickloom.plans.inputs import create_store_from_input
from tickloom.plans.shared_sql import IS_USABLE_EMBEDDING, SLOT_COUNTS, hash_slots_sql
from tickloom.retrieval.search import select_searchable
from tickloom.sources.catalog import CHUNKS
from tickloom.sources.store import scratch_store
from tickloom.sources.tables import load


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed every stored chunk, e.g. after an encoder change, and read back the new table."""
    store = scratch_store(spark, "chunks")
    vectors.reembed_chunks(store, spread(load(spark, data_dir, "stored_chunks")))
    return store.read(CHUNKS).select("id", "embedding")


EMBED_CHUNKS_SQL = f"""
SELECT id, CASE WHEN content IS NOT NULL THEN {SLOT_COUNTS} END AS embedding
FROM (SELECT id, content, list_histogram({hash_slots_sql("content")}) AS counts FROM stored_chunks)"""


def vector_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending chunks to the vector table and return each chunk's sequential ID or rejection reason."""
    store = create_store_from_input(spark, data_dir, "stored_chunks", CHUNKS)
    vectors.append_chunks(store, load(spark, data_dir, "pending_chunks"))
    return store.read(vectors.CHUNK_RECEIPTS)


VECTOR_APPEND_SQL = """
SELECT entry_no, path, chunk_no,
       CASE WHEN len(embedding) != 384 THEN 'bad_length'
            WHEN len(list_filter(embedding, lambda value: isfinite(value))) != 384 THEN 'bad_value'
            ELSE 'stored' END AS status,
       CASE WHEN status = 'stored' THEN
            (SELECT coalesce(max(id), 0) FROM stored_chunks) + row_number() OVER (PARTITION BY status ORDER BY entry_no)
       END AS id
FROM pending_chunks"""


def vector_store_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the vector table without duplicates or unusable embeddings and return the action taken per row."""
    store = scratch_store(spark, "chunks")
    vectors.clean_chunks(store, load(spark, data_dir, "stored_chunks"))
    return store.read(vectors.CLEANUP_REPORT)


VECTOR_STORE_CLEANUP_SQL = f"""
SELECT id, CASE WHEN kept_id = id THEN 'keep' WHEN kept_id < id THEN 'duplicate' ELSE 'unusable' END AS action, kept_id
FROM (SELECT id, CASE WHEN {IS_USABLE_EMBEDDING} THEN min(id) OVER (PARTITION BY content, embedding) END AS kept_id
      FROM stored_chunks)"""


def vector_quantize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the stored vectors to one byte per dimension and read back the quantized table."""
    store = scratch_store(spark, "compact")
    vectors.write_quantized_vectors(store, load(spark, data_dir, "stored_chunks"))
    return store.read(vectors.QUANTIZED_VECTORS)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 16 clusters representing the corpus topics and return each chunk's cluster assignment."""
    chunks = load(spark, data_dir, "stored_chunks")
    model = vectors.fit_and_save_clusters(scratch_store(spark, "clusters"), chunks)
    return model.assign(select_searchable(chunks, "id")).drop("embedding")


def vector_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance explained by the top 32 principal components, to assess dimensionality reduction."""
    store = scratch_store(spark, "axes")
    vectors.fit_and_save_pca(store, load(spark, data_dir, "stored_chunks"))
    return store.read(vectors.PRINCIPAL_AXES).drop("direction")
