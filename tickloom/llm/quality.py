"""Document quality classifier: a sparse rule ensemble whose features are computed from the text alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

from tickloom.llm.corpus import materialize
from tickloom.llm.rule_ensemble import RuleEnsemble, fit_rules
from tickloom.llm.text_statistics import STATISTICS, text_statistics

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.3


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether an ID is in the deterministic 20% holdout set. Null IDs are never held out."""
    return coalesce(crc32(col(id_col).cast("string")) % 5 == 0, lit(False))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Train a model to predict `labels(doc_id, quality)` from the text in `docs`.

    Samples up to `max_rows` labelled rows by lowest ID hash, computes their features on the executors and
    fits on the driver. Labels other than 0 or 1 and labels with no matching document are ignored, and
    duplicate labels count once. With a single class or no labels, the model predicts a constant score.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id", "quality"]
    valid_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .distinct()
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    stats = materialize(
        texts.select("doc_id", "quality", text_statistics("text").alias("of")),
        "quality-sample",
    )
    sample = (
        stats.orderBy(*sort_keys, "of")
        .limit(max_rows)
        .select("quality", "of.*")
        .toArrow()
    )
    features = np.column_stack([sample[name].to_numpy() for name in STATISTICS])
    return fit_rules(features, sample["quality"].to_numpy(), STATISTICS)


def with_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a `score` column with the probability that `text` is high quality. Does not shuffle.

    Null text is scored as an empty string. All rows are kept, including duplicates. Other columns pass
    through; an existing `score` column is replaced.
    """
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.columns if name.lower() != "score"
    ]
    return _score_documents(docs, model).select(*passthrough_cols, "score")


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows scoring at least `min_score`, with their columns unchanged."""
    return (
        _score_documents(docs, model).filter(col("score") >= min_score).select("row.*")
    )


def _score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    stats = docs.select(
        struct("*").alias("row"), text_statistics("text").alias("statistics")
    )
    return stats.select("row", model.probability("statistics").alias("score"))
