"""Predefined corpus queries. Each takes a Spark session and the directory of input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tickloom.llm.corpus import WORD_PATTERN, load
from tickloom.llm.exact_dedup import exact_duplicates
from tickloom.llm.jaccard_join import near_duplicates
from tickloom.llm.mixing import mix_sources
from tickloom.llm.pii import detect_pii
from tickloom.llm.quality import (
    MIN_SCORE,
    is_held_out,
    train_quality_model,
    with_quality,
)
from tickloom.llm.rule_ensemble import RuleEnsemble
from tickloom.llm.substring_dedup import remove_repeated_words
from tickloom.llm.suffix_dedup import remove_repeated_bytes
from tickloom.llm.tokenization import PieceTokenizer, with_token_ids
from tickloom.llm.warc import build_capture_index, read_warc, write_warc
from tickloom.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"

_COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = load(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(load(spark, data_dir, "documents"), labels)


def load_piece_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> PieceTokenizer:
    """Load the `PIECE_MODEL` tokenizer from `folder`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return PieceTokenizer(
        spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's removed byte and span counts and a hash of the rest."""
    return remove_repeated_bytes(
        load(spark, data_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, quality score and predicted label."""
    scored = with_quality(
        load(spark, data_dir, "documents").select("doc_id", "text"),
        quality_model(spark, data_dir),
    )
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs, token count, and whether the IDs decode to the original text."""
    encoded = with_token_ids(
        load(spark, data_dir, "documents"), load_piece_tokenizer(spark)
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training schedule with rebalanced sources, one row per document and epoch."""
    mixed = mix_sources(load(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "epoch", "position", "n_tokens", "weight")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count (Jaccard >= 0.9 on three-word shingles)."""
    return near_duplicates(
        load(spark, data_dir, "documents"), shingle_words=3, similarity=0.9
    )


JACCARD_JOIN_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda place: array_to_string(words[place:place + 2], ' '))) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) WHERE one.doc_id != other.doc_id GROUP BY ALL),
links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = partner
    WHERE 100 * common >= 90 * (one.size + other.size - common)),
reached AS (
    SELECT doc_id, doc_id AS origin FROM texts
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, size AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone number counts, plus all detected PII spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return detect_pii(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_PII_KINDS
        ),
        sha2(format_spans(filter_by_kind(*_COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("pii").alias("spans"),
        array_max("pii.score").alias("top_score"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences seen in earlier documents; return per-document word counts and a hash of the rest."""
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_words(
        load(spark, data_dir, "documents"), min_words=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
words AS (SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS digest
    FROM words),
judged AS (SELECT *, place + 49 <= size AND doc_id > min(doc_id) OVER (PARTITION BY digest) AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, storing duplicates as revisit records, then read back each page's record metadata."""
    folder = new_scratch_path(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    return build_capture_index(read_warc(spark, folder)).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "original_page_id AS refers_to",
        "problem IS NULL AS verified",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    return exact_duplicates(load(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
