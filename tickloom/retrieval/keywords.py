"""BM25 keyword search, and hybrid search that fuses it with vector search."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, expr

from tickloom.functions.text import words
from tickloom.functions.vectors import parent_row_indices
from tickloom.operators.matching import Matcher
from tickloom.operators.ranking import score_desc, top_k_per_group
from tickloom.retrieval.search import find_nearest_chunks

# Standard values for BM25's k1 and b (Robertson and Zaragoza, 2009) and the rank constant of reciprocal
# rank fusion (Cormack, Clarke and Buettcher, 2009).
BM25_K1 = 1.2
BM25_B = 0.75
RRF_RANK_CONSTANT = 60


def keyword_search(questions: DataFrame, chunks: DataFrame, k: int) -> DataFrame:
    """Return each question's top `k` chunks by BM25 `score`, among those that share a word with it.

    Joining on the word would approach a cross join of questions and chunks because of common words.
    Instead, only document frequencies are shuffled and chunks are scored map-side.
    """
    tokenized = chunks.select("id", words("content").alias("words"))
    length_sql = "nullif(array_size(words), 0)"
    num_chunks, mean_length = tokenized.selectExpr(
        f"count({length_sql})", f"avg({length_sql})"
    ).first()
    query_terms = questions.select(
        "question_id", explode(array_distinct(words("question"))).alias("word")
    )
    chunk_terms = tokenized.selectExpr("explode(array_distinct(words)) AS word")
    doc_freqs = (
        chunk_terms.join(query_terms, "word", "left_semi").groupBy("word").count()
    )
    idf_sql = f"ln(1 + ({num_chunks} - count + 0.5D) / (count + 0.5D))"
    weighted_queries = (
        query_terms.join(doc_freqs, "word")
        .groupBy("question_id")
        .agg(
            expr(
                f"sort_array(collect_list(struct(word, {idf_sql} AS rarity))) AS terms"
            )
        )
    )
    matcher = Matcher(
        partial(_build_bm25_scorer, mean_length=mean_length),
        ["question_id"],
        ["id"],
        score="score",
    )
    return matcher.best(weighted_queries, tokenized, k)


def _build_bm25_scorer(
    queries: pa.Table, mean_length: float
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build a scorer for queries with IDF-weighted `terms`. It creates postings for those terms per chunk batch."""
    terms = pc.list_flatten(queries["terms"]).combine_chunks()
    dict_encoded = terms.field("word").dictionary_encode()
    query_terms = list(
        zip(
            parent_row_indices(queries["terms"]),
            dict_encoded.indices.to_pylist(),
            terms.field("rarity").to_pylist(),
        )
    )

    def score_batch(chunks: pa.RecordBatch) -> np.ndarray:
        lengths = pc.list_value_length(chunks["words"]).fill_null(0).to_numpy()
        term_ids = (
            pc.index_in(chunks["words"].flatten(), dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        occurrences = (term_ids * len(chunks) + parent_row_indices(chunks["words"]))[
            term_ids >= 0
        ]
        postings, term_freqs = np.unique(occurrences, return_counts=True)
        posting_term_ids, chunk_indices = np.divmod(postings, len(chunks))
        length_norms = BM25_K1 * (
            1 - BM25_B + BM25_B * lengths[chunk_indices] / mean_length
        )
        tf_weights = (BM25_K1 + 1) * term_freqs / (term_freqs + length_norms)

        offsets = np.searchsorted(
            posting_term_ids, np.arange(len(dict_encoded.dictionary) + 1)
        )
        scores = np.zeros((len(queries), len(chunks)))
        for query_idx, term_id, idf in query_terms:
            term_slice = slice(offsets[term_id], offsets[term_id + 1])
            scores[query_idx, chunk_indices[term_slice]] += idf * tf_weights[term_slice]
        return np.where(scores > 0, scores, -np.inf)

    return score_batch


def hybrid_matches(
    questions: DataFrame, chunks: DataFrame, k: int = 5, num_candidates: int = 20
) -> DataFrame:
    """Combine each question's top `num_candidates` keyword and vector matches using reciprocal rank fusion."""
    keyword_matches = keyword_search(questions, chunks, num_candidates).selectExpr(
        "question_id", "id", "rank AS keyword_rank"
    )
    vector_matches = find_nearest_chunks(questions, chunks, num_candidates).selectExpr(
        "question_id", "id", "rank AS vector_rank"
    )
    rank_cols = ("keyword_rank", "vector_rank")
    fused = (
        keyword_matches.unionByName(vector_matches, allowMissingColumns=True)
        .groupBy("question_id", "id")
        .agg(*(F.max(rank).alias(rank) for rank in rank_cols))
        .withColumn(
            "score",
            expr(
                " + ".join(
                    f"coalesce(1 / ({RRF_RANK_CONSTANT} + {rank}), 0)"
                    for rank in rank_cols
                )
            ),
        )
    )
    top_matches = top_k_per_group(
        fused, ["question_id"], [score_desc("score"), "id"], k
    )
    return top_matches.select("question_id", "rank", "id", *rank_cols, "score")
