"""Split uploaded objects into numbered sentence chunks, and validate chunks with embeddings.

Paths are compared exactly: case, whitespace and Unicode normalization form all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    desc,
    expr,
    isnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

from tickloom.functions.checks import Rules
from tickloom.functions.text import sentences, try_decode_utf8
from tickloom.functions.vectors import DIMENSIONS, has_finite_values, is_valid_vector
from tickloom.operators.groups import broadcast_if_small, with_group_aggregates
from tickloom.operators.ranking import first_per_group
from tickloom.session import cut_lineage


def filter_successful_puts(puts: DataFrame) -> DataFrame:
    """Return the successful puts. A null body marks a failed put, which has no effect."""
    return puts.filter("body IS NOT NULL")


def get_latest_puts(puts: DataFrame) -> DataFrame:
    """Return the latest successful put for each path."""
    return first_per_group(filter_successful_puts(puts), ["path"], [desc("put_no")])


def unreadable_objects(objects: DataFrame) -> DataFrame:
    """Return the objects whose body is not valid UTF-8, with a `reason` column."""
    return objects.filter(try_decode_utf8("body").isNull()).withColumn(
        "reason", lit("invalid_utf8")
    )


def split_into_chunks(documents: DataFrame) -> DataFrame:
    """Explode `text` into one row per sentence, replacing it with a zero-based `chunk_no` and `content`."""
    return documents.select(
        "*", posexplode(sentences("text")).alias("chunk_no", "content")
    ).drop("text")


def chunk_objects(objects: DataFrame) -> DataFrame:
    """Split each object into chunks, keeping `path` and `put_no`. Unreadable objects produce no chunks."""
    return split_into_chunks(
        objects.select("path", "put_no", try_decode_utf8("body").alias("text"))
    )


def diff_chunks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each path's distinct sentences in both versions and label them 'added', 'removed' or 'kept'."""
    combined = old.selectExpr("path", "content", "false AS is_new").union(
        new.selectExpr("path", "content", "true")
    )
    counts = combined.groupBy("path", "content").agg(
        expr("int(count_if(NOT is_new)) AS old_count"),
        expr("int(count_if(is_new)) AS new_count"),
    )
    action_sql = "CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'kept' END"
    return counts.withColumn("action", expr(action_sql))


def vector_rules(dimensions: int = DIMENSIONS) -> Rules:
    """Return the chunk table's embedding validation rules. Null and all-zero embeddings are allowed."""
    is_null = isnull("embedding")
    return {
        "bad_length": is_null | (array_size("embedding") == dimensions),
        "bad_value": is_null | has_finite_values(),
    }


def plan_cleanup_actions(chunks: DataFrame) -> DataFrame:
    """Return each chunk's `id`, its `action` ('keep', 'duplicate' or 'unusable') and its canonical `kept_id`.

    Duplicates have equal content and numerically equal vectors; the lowest ID is kept. Rows are
    grouped by hash first, so only rows with matching hashes are shuffled with their vectors and compared.
    """
    hashed = cut_lineage(
        chunks.select(
            "id",
            when(is_valid_vector(), xxhash64("content", "embedding")).alias(
                "fingerprint"
            ),
        )
    )
    hash_counts = with_group_aggregates(
        hashed.dropna(), ["fingerprint"], [expr("count(*) AS alike")], spread_by="id"
    )
    candidate_ids = broadcast_if_small(hash_counts.filter("alike > 1").select("id"))
    candidates = chunks.join(candidate_ids, "id", "left_semi").selectExpr(
        "id", "struct(content, embedding) AS whole"
    )
    canonical_ids = with_group_aggregates(
        candidates, ["whole"], [expr("min(id) AS first_id")], spread_by="id"
    )
    return hashed.join(canonical_ids, "id", "left").selectExpr(
        "id",
        "CASE WHEN fingerprint IS NULL THEN 'unusable' WHEN first_id < id THEN 'duplicate' ELSE 'keep' END AS action",
        "IF(fingerprint IS NULL, NULL, coalesce(first_id, id)) AS kept_id",
    )
