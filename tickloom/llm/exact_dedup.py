"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is the polynomial with its bytes as coefficients, evaluated at a fixed point modulo
a few primes (Karp and Rabin, 1987). Because H(AB) = H(A) + x^|A| H(B), the chunks of a large text can be
hashed in separate tasks, shifted by their offsets and summed. Fingerprints only identify candidates:
two texts are considered equal only after all their chunks have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit, sha2, struct

from tickloom.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    LEAST_ID,
    filter_documents_by_key,
    to_keyed_documents,
    materialize,
    lookup_by_key,
)
from tickloom.llm.salting import join_salted

CHUNK_BYTES = 2**16
# The two largest primes below 2^31, and the point at which the polynomials are evaluated.
PRIMES = (2_147_483_647, 2_147_483_629)
HASH_BASE = 1_103_515_245

# Up to this chunk size, the sum of byte * residue products fits in 64 bits.
_MAX_CHUNK_BYTES = 2**24
_COPIES_PER_SALT = 64


def exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Group identical texts and mark the document with the highest ID in each group as kept.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size` (rows with that text), `kept`
    and `text_sha256`, which can be used to check other corpora against this one. Null and empty texts
    are equal. A duplicate row counts towards `group_size` and shares its document's `kept`. A null ID
    is kept only if its group has no other ID. Extra columns are ignored; empty input gives empty output.
    """
    keyed_docs = to_keyed_documents(docs, LEAST_ID)
    representatives = _assign_representatives(keyed_docs, chunk_bytes, primes)
    assignments = materialize(
        keyed_docs.select(
            *DOC_KEY, "doc_id", sha2("text", 256).alias("text_sha256")
        ).join(representatives, DOC_KEY),
        "exact-rows",
    )
    group_sizes = materialize(
        assignments.groupBy("keeper").count().filter("count > 1"), "exact-sizes"
    )
    return assignments.join(group_sizes, "keeper", "left").select(
        "doc_id",
        expr("IF(keeper.id = id, doc_id, keeper.id)").alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        (col("keeper") == struct(*DOC_KEY)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Deduplicate by text, returning one row with all its columns for each document that `exact_duplicates` keeps."""
    representatives = _assign_representatives(
        to_keyed_documents(docs, LEAST_ID), chunk_bytes, PRIMES
    )
    return filter_documents_by_key(
        docs, representatives.filter(col("keeper") == struct(*DOC_KEY)), LEAST_ID
    )


def polynomial_fingerprints(
    keyed_docs: DataFrame, chunk_bytes: int, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Compute each document's `fingerprint`: its byte length and one residue per prime, independent of chunk size."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES or max(primes) >= 2**31:
        raise ValueError(
            f"Chunks hold 1 to {_MAX_CHUNK_BYTES} bytes, and primes lie below 2^31"
        )
    is_large = F.length("text") > chunk_bytes
    large_doc_chunks = _split_into_chunks(
        keyed_docs.filter(is_large), chunk_bytes
    ).repartition(*DOC_KEY, "offset")
    terms = (
        _split_into_chunks(keyed_docs.filter(~is_large), chunk_bytes)
        .unionByName(large_doc_chunks)
        .mapInArrow(
            partial(_shifted_hashes, chunk_bytes=chunk_bytes, primes=primes),
            f"{DOC_KEY_SCHEMA}, offset int, size bigint, terms array<bigint>",
        )
    )
    residues = [F.sum(col("terms")[i]) % prime for i, prime in enumerate(primes)]
    # Deduplicate so that the terms of repeated input rows are not summed twice.
    distinct_terms = terms.repartition(*DOC_KEY).distinct()
    return distinct_terms.groupBy(*DOC_KEY).agg(
        array(F.sum("size"), *residues).alias("fingerprint")
    )


def _split_into_chunks(keyed_docs: DataFrame, chunk_bytes: int) -> DataFrame:
    offsets = expr(
        f"explode(sequence(0, greatest(length(text) - 1, 0), {chunk_bytes})) AS offset"
    )
    chunk = expr(f"substring(text, offset + 1, {chunk_bytes}) AS chunk")
    return keyed_docs.select(*DOC_KEY, "text", offsets).select(
        *DOC_KEY, "offset", chunk
    )


def _shifted_hashes(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, primes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    def get_shift_factors(length: int) -> np.ndarray:
        return np.array([pow(HASH_BASE, length, prime) for prime in primes])

    moduli = np.array(primes)
    powers = np.ones((len(primes), 1), np.int64)
    while powers.shape[1] < chunk_bytes:
        powers = np.hstack(
            [
                powers,
                powers * get_shift_factors(powers.shape[1])[:, None] % moduli[:, None],
            ]
        )
    for batch in batches:
        chunks = [
            np.frombuffer(chunk.as_buffer(), np.uint8) for chunk in batch["chunk"]
        ]
        terms = [
            powers[:, : len(chunk)]
            @ chunk
            % moduli
            * get_shift_factors(offset)
            % moduli
            for chunk, offset in zip(chunks, batch["offset"].to_pylist())
        ]
        yield (
            batch.drop_columns("chunk")
            .append_column("size", pa.array(map(len, chunks), pa.int64()))
            .append_column("terms", pa.array(terms, pa.list_(pa.int64())))
        )


def _assign_representatives(
    keyed_docs: DataFrame, chunk_bytes: int, primes: Sequence[int]
) -> DataFrame:
    """Assign each document a representative (`keeper`): the highest key with identical text.

    Each document is compared only with the highest-keyed document that shares its fingerprint. Those that
    differ from it are hash collisions, and are regrouped and compared again among themselves.
    """
    fingerprints = materialize(
        polynomial_fingerprints(keyed_docs, chunk_bytes, primes), "exact-fingerprints"
    )
    candidates = _candidate_duplicates(fingerprints)
    chunks = materialize(
        _split_into_chunks(lookup_by_key(keyed_docs, candidates), chunk_bytes),
        "exact-chunks",
    )
    confirmed = []
    while not (collisions := _find_hash_collisions(candidates, chunks)).isEmpty():
        confirmed.append(candidates.join(collisions, DOC_KEY, "left_anti"))
        candidates = _candidate_duplicates(collisions)
    duplicates = reduce(DataFrame.unionByName, confirmed, candidates).select(
        *DOC_KEY, "keeper"
    )
    return fingerprints.join(duplicates, DOC_KEY, "left").select(
        *DOC_KEY, coalesce("keeper", struct(*DOC_KEY)).alias("keeper")
    )


def _candidate_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return the documents that share a fingerprint, with their group's `size` and its highest key as `keeper`."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.max(struct(*DOC_KEY)).alias("keeper"), count("*").alias("size")
    )
    candidate_groups = materialize(groups.filter("size > 1"), "exact-groups")
    return materialize(
        fingerprints.join(candidate_groups, "fingerprint"), "exact-claims"
    )


def _find_hash_collisions(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the candidates that differ from their representative. Chunks stream through the join one pair at a time."""
    candidate_chunks = candidates.join(chunks, DOC_KEY)
    is_representative = col("keeper") == struct(*DOC_KEY)
    join_keys = ["keeper", "size", "offset"]
    representative_chunks = candidate_chunks.filter(is_representative).select(
        *join_keys, col("chunk").alias("original")
    )
    pairs = join_salted(
        candidate_chunks.filter(~is_representative),
        representative_chunks,
        join_keys,
        col("size") / _COPIES_PER_SALT,
        spread_by=DOC_KEY,
    )
    return materialize(
        pairs.filter("chunk != original").select(*DOC_KEY, "fingerprint").distinct(),
        "exact-collisions",
    )
