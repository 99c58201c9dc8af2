"""Search queries that retrieve matching chunks for the saved questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickloom.jobs.documents import (
    index_objects,
    train_and_index_objects,
    search_indexed,
    search_with_trained_model,
)
from tickloom.jobs.vectors import search_cell_index, write_cell_index
from tickloom.operators.spreading import spread
from tickloom.plans.shared_sql import (
    IS_USABLE_EMBEDDING,
    SLOT_COUNTS,
    chunks_sql,
    hash_slots_sql,
    document_versions_sql,
    words_sql,
)
from tickloom.retrieval import search
from tickloom.retrieval.cell_index import find_related_chunks
from tickloom.retrieval.chunks import get_latest_puts
from tickloom.retrieval.encoders import onnx_encoder
from tickloom.retrieval.keywords import hybrid_matches
from tickloom.session import cut_lineage
from tickloom.sources.store import scratch_store
from tickloom.sources.tables import load
from tickloom.streaming.questions import ANSWERS, AnswerQuestions, with_first_sightings
from tickloom.streaming.runner import replay_through_step

MODEL_FOLDER_SETTING = "spark.tickloom.model.folder"


def _load_questions_and_corpus(
    spark: SparkSession, data_dir: str, corpus: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "search_questions"), load(spark, data_dir, corpus)


def _similarity_sql(chunks: str, questions: str = "search_questions") -> str:
    """Build a subquery for the cosine similarity of every question-chunk pair with usable embeddings."""
    return f"""(
    SELECT question_id, chunks.* EXCLUDE (embedding),
           list_cosine_similarity(questions.embedding, chunks.embedding) AS similarity, round(similarity, 9) AS grade
    FROM (SELECT question_id, embedding::DOUBLE[] AS embedding FROM {questions} WHERE {IS_USABLE_EMBEDDING}) questions,
         (SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM {chunks} WHERE {IS_USABLE_EMBEDDING}) chunks)"""


def _rank_sql(order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY question_id ORDER BY {order_by}))::INT"


def _encoded(relation: str, text_col: str) -> str:
    return f"""(
    SELECT * EXCLUDE (counts), {SLOT_COUNTS} AS embedding
    FROM (SELECT *, list_histogram({hash_slots_sql(text_col)}) AS counts FROM {relation}))"""


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed raw objects and questions with the same encoder and return the two nearest chunks per question."""
    return search.search_objects(
        *_load_questions_and_corpus(spark, data_dir, "text_objects")
    )


SEMANTIC_SEARCH_SQL = f"""
WITH sentences AS MATERIALIZED {_encoded(chunks_sql(document_versions_sql(1)), "content")},
asked AS MATERIALIZED {_encoded("(SELECT question_id, question FROM search_questions)", "question")}
SELECT question_id, {_rank_sql("grade DESC, path, chunk_no")} AS rank, path, chunk_no, content, similarity
FROM {_similarity_sql("sentences", "asked")} QUALIFY rank <= 2"""


def corpus_trained_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word embeddings on the corpus and return the two nearest chunks per question."""
    questions, puts = _load_questions_and_corpus(spark, data_dir, "text_objects")
    store = scratch_store(spark, "chunks")
    train_and_index_objects(
        store, cut_lineage(spread(get_latest_puts(puts), scan=puts))
    )
    return search_with_trained_model(store, questions)


def semantic_search_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the chunks with a pretrained sentence encoder and return the two nearest chunks per question.

    `spark.tickloom.model.folder` sets the ONNX model directory. No model ships with this package; if the
    setting is missing, the query falls back to `corpus_trained_search` and notes that in the `model` column.
    """
    model_dir = spark.conf.get(MODEL_FOLDER_SETTING, None)
    if not model_dir:
        return corpus_trained_search(spark, data_dir).withColumn(
            "model", lit("not pretrained: this corpus's words")
        )
    questions, puts = _load_questions_and_corpus(spark, data_dir, "text_objects")
    store = scratch_store(spark, "chunks")
    encoder = onnx_encoder(model_dir)
    index_objects(store, get_latest_puts(puts), encoder)
    return search_indexed(store, questions, encoder).withColumn("model", lit(model_dir))


def vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two stored chunks nearest to each question's embedding, with similarity rounded to four decimals."""
    matches = search.find_nearest_chunks(
        *_load_questions_and_corpus(spark, data_dir, "stored_chunks"),
        details=["content"],
    )
    return matches.withColumn("similarity", F.round("similarity", 4))


VECTOR_TOPK_SQL = f"""
SELECT question_id, {_rank_sql("grade DESC, id")} AS rank, id, content, round(similarity, 4) AS similarity
FROM {_similarity_sql("stored_chunks")} QUALIFY rank <= 2"""


def vector_range_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored chunk whose similarity to a question is at least 0.8."""
    return search.find_chunks_above_threshold(
        *_load_questions_and_corpus(spark, data_dir, "stored_chunks")
    )


VECTOR_RANGE_SEARCH_SQL = f"SELECT question_id, id, similarity FROM {_similarity_sql('stored_chunks')} WHERE grade >= 0.8"


def document_search_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two documents per question, with the matching sentence and its adjacent sentences."""
    return search.find_documents_with_context(
        *_load_questions_and_corpus(spark, data_dir, "pending_chunks")
    )


DOCUMENT_SEARCH_IN_CONTEXT_SQL = f"""
WITH kept AS (SELECT * FROM pending_chunks QUALIFY entry_no = max(entry_no) OVER (PARTITION BY path, chunk_no)),
best AS (
    SELECT * FROM {_similarity_sql("kept")}
    QUALIFY row_number() OVER (PARTITION BY question_id, path ORDER BY grade DESC, chunk_no) = 1)
SELECT question_id, {_rank_sql("grade DESC, path")} AS rank, path, chunk_no, content,
       (SELECT content FROM kept WHERE path = best.path AND chunk_no = best.chunk_no - 1) AS content_before,
       (SELECT content FROM kept WHERE path = best.path AND chunk_no = best.chunk_no + 1) AS content_after,
       similarity
FROM best QUALIFY rank <= 2"""


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine BM25 and vector rankings with reciprocal rank fusion, so questions with rare terms still match."""
    return hybrid_matches(*_load_questions_and_corpus(spark, data_dir, "stored_chunks"))


HYBRID_SEARCH_SQL = f"""
WITH worded AS (SELECT id, {words_sql("content")} AS words FROM stored_chunks WHERE len(words) > 0),
postings AS (
    SELECT id, word, length, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT id, unnest(words) AS word, len(words) AS length FROM worded) GROUP BY id, word, length),
scores AS (
    SELECT question_id, id, sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f
                                / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM (SELECT DISTINCT question_id, unnest({words_sql("question")}) AS word FROM search_questions)
    JOIN postings USING (word), (SELECT count(*) AS total, avg(len(words)) AS mean_length FROM worded)
    GROUP BY ALL),
fused AS (
    SELECT *, coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS score
    FROM (SELECT question_id, id, {_rank_sql("round(score, 9) DESC, id")} AS keyword_rank
          FROM scores QUALIFY keyword_rank <= 20)
    FULL JOIN (SELECT question_id, id, {_rank_sql("grade DESC, id")} AS vector_rank
               FROM {_similarity_sql("stored_chunks")} QUALIFY vector_rank <= 20) USING (question_id, id))
SELECT question_id, {_rank_sql("round(score, 9) DESC, id")} AS rank, id, keyword_rank, vector_rank, score
FROM fused QUALIFY rank <= 5"""


def diverse_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five matches per question by maximal marginal relevance (MMR), so duplicates do not dominate."""
    return search.select_mmr_chunks(
        *_load_questions_and_corpus(spark, data_dir, "stored_chunks")
    )


def stream_standing_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two matches per saved question, updated incrementally from a stream of embedded chunks."""
    questions, chunks = _load_questions_and_corpus(spark, data_dir, "pending_chunks")
    store = scratch_store(spark, "answers")
    return replay_through_step(
        chunks, "entry_no", AnswerQuestions(questions), store, with_first_sightings
    ).read(ANSWERS)


STREAM_STANDING_QUESTIONS_SQL = f"""
WITH counted AS (
    SELECT * FROM pending_chunks WHERE {IS_USABLE_EMBEDDING} QUALIFY entry_no = min(entry_no) OVER (PARTITION BY path, chunk_no))
SELECT question_id, {_rank_sql("grade DESC, entry_no")} AS rank, entry_no, path, chunk_no, content, similarity
FROM {_similarity_sql("counted")} QUALIFY rank <= 2"""


def approx_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reusable approximate nearest neighbor index and search it for the top ten chunks per question."""
    questions, chunks = _load_questions_and_corpus(spark, data_dir, "stored_chunks")
    store = scratch_store(spark, "cell-index")
    write_cell_index(store, chunks)
    return search_cell_index(store, questions)


def approx_related_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored chunk's five approximate nearest neighbors, excluding itself, as related passages."""
    return find_related_chunks(
        search.select_searchable(load(spark, data_dir, "stored_chunks"), "id")
    )
