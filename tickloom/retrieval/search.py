"""Exact search by cosine similarity. Rows whose `embedding` cannot be normalized are excluded."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tickloom.functions.vectors import is_valid_vector, to_unit_matrix
from tickloom.operators.groups import broadcast_if_small
from tickloom.operators.matching import Matcher
from tickloom.operators.ranking import quantize_scores, first_per_group
from tickloom.operators.spreading import spread
from tickloom.retrieval.chunks import get_latest_puts, chunk_objects
from tickloom.retrieval.encoders import Encoder, hashed_words, with_embedding
from tickloom.session import cut_lineage

DEFAULT_TOP_K = 2
CHUNK_KEY = ("path", "chunk_no")


def cosine(queries: pa.Table) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build a double-precision cosine similarity scorer. Embeddings on both sides must be valid."""
    query_vectors = to_unit_matrix(queries["embedding"])
    return lambda batch: query_vectors @ to_unit_matrix(batch["embedding"]).T


def select_searchable(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and `embedding` from rows with a valid embedding."""
    return df.filter(is_valid_vector()).select(*dict.fromkeys([*columns, "embedding"]))


def find_nearest_chunks(
    questions: DataFrame,
    chunks: DataFrame,
    k: int = DEFAULT_TOP_K,
    key_cols: Sequence[str] = ("id",),
    details: Sequence[str] = (),
) -> DataFrame:
    """Return each question's `k` most similar chunks with their `rank`, breaking ties by ascending `key_cols`."""
    matcher = Matcher(cosine, ["question_id"], key_cols, details)
    matches = matcher.best(
        select_searchable(questions, "question_id"),
        select_searchable(chunks, *key_cols, *details),
        k,
    )
    return matches.select("question_id", "rank", *key_cols, *details, "similarity")


def find_chunks_above_threshold(
    questions: DataFrame, chunks: DataFrame, min_similarity: float = 0.8
) -> DataFrame:
    """Return all question-chunk pairs with a similarity of at least `min_similarity`, with no result limit."""
    matcher = Matcher(cosine, ["question_id"], ["id"])
    return matcher.above(
        select_searchable(questions, "question_id"),
        select_searchable(chunks, "id"),
        min_similarity,
    )


def search_objects(
    questions: DataFrame,
    puts: DataFrame,
    encoder: Encoder = hashed_words,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Chunk the current objects, embed chunks and questions with the same encoder, and return the nearest chunks."""
    chunks = with_embedding(
        spread(chunk_objects(get_latest_puts(puts)), scan=puts), encoder
    )
    return find_nearest_chunks(
        with_embedding(questions, encoder, "question"),
        chunks,
        k,
        CHUNK_KEY,
        ["content"],
    )


def find_documents_with_context(
    questions: DataFrame, entries: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each question's top `k` documents, each with its best chunk and the chunks before and after it.

    If a chunk has multiple entries, the one with the highest `entry_no` is used.
    """

    def get_latest_entries(df: DataFrame) -> DataFrame:
        return first_per_group(df, CHUNK_KEY, [desc("entry_no")])

    matcher = Matcher(cosine, ["question_id"], CHUNK_KEY, ["content"])
    top_matches = matcher.best_groups(
        select_searchable(questions, "question_id"),
        select_searchable(get_latest_entries(entries), *CHUNK_KEY, "content"),
        k,
    )
    exploded_matches = cut_lineage(
        top_matches.withColumn(
            "neighbour_no", expr("explode(array(chunk_no - 1L, chunk_no + 1L))")
        )
    )
    neighbour_keys = broadcast_if_small(
        exploded_matches.selectExpr("path", "neighbour_no AS chunk_no")
    )
    neighbours = get_latest_entries(
        entries.join(neighbour_keys, list(CHUNK_KEY), "left_semi")
    ).selectExpr("path", "chunk_no AS neighbour_no", "content AS neighbour")
    return (
        exploded_matches.join(neighbours, ["path", "neighbour_no"], "left")
        .groupBy("question_id", "rank", *CHUNK_KEY, "content")
        .agg(
            expr(
                "max(neighbour) FILTER (WHERE neighbour_no < chunk_no) AS content_before"
            ),
            expr(
                "max(neighbour) FILTER (WHERE neighbour_no > chunk_no) AS content_after"
            ),
            expr("max(similarity) AS similarity"),
        )
    )


def select_mmr_chunks(
    questions: DataFrame,
    chunks: DataFrame,
    k: int = 5,
    num_candidates: int = 20,
    relevance_weight: float = 0.5,
) -> DataFrame:
    """Rerank each question's nearest chunks by maximal marginal relevance (Carbonell and Goldstein, 1998).

    Up to `k` chunks are selected, starting with the nearest. For the rest, `relevance_weight` trades off
    similarity to the question against the maximum similarity to any chunk already selected.
    """

    def rerank(nearest: pa.Table) -> pa.Table:
        nearest = nearest.sort_by("id")
        unit_vectors = to_unit_matrix(nearest["embedding"])
        similarity = nearest["similarity"].to_numpy()
        selected = [int(quantize_scores(similarity).argmax())]
        while len(selected) < min(k, len(nearest)):
            redundancy = (unit_vectors @ unit_vectors[selected].T).max(axis=1)
            mmr_scores = quantize_scores(
                relevance_weight * similarity - (1 - relevance_weight) * redundancy
            )
            mmr_scores[selected] = -np.inf
            selected.append(int(mmr_scores.argmax()))
        ranks = np.arange(1, len(selected) + 1, dtype=np.int32)
        return (
            nearest.select(["question_id", "id", "similarity"])
            .take(selected)
            .add_column(1, "pick_no", [ranks])
        )

    candidates = find_nearest_chunks(
        questions, chunks, num_candidates, details=["embedding"]
    )
    return candidates.groupBy("question_id").applyInArrow(
        rerank, "question_id bigint, pick_no int, id bigint, similarity double"
    )
