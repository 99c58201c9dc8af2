"""Tests for text statistics, the rule ensemble and classifier accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, struct, when

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.corpus import load
from tickloom.llm.quality import (
    drop_low_quality,
    is_held_out,
    train_quality_model,
    with_quality,
)
from tickloom.llm.rule_ensemble import RuleEnsemble, fit_rules
from tickloom.llm.text_statistics import text_statistics


def test_text_statistics_match_hand_computed_values(spark):
    stats_df = (
        documents(spark, ["Éa b b.\n#1 B", None])
        .select(text_statistics("text").alias("of"))
        .select("of.*")
    )
    text_stats, null_stats = (row.asDict() for row in stats_df.collect())
    expected = {
        "words": 5,
        "word_length": 8 / 5,
        "words_per_line": 5 / 2,
        "capital_share": 2 / 12,
        "symbol_share": 1 / 12,
        "digit_share": 1 / 12,
        "top_word_share": 2 / 5,
        "distinct_word_share": 4 / 5,
        "finished_line_share": 1 / 2,
    }
    assert {name: text_stats[name] for name in expected} == pytest.approx(expected)
    assert set(null_stats.values()) == {0}


def test_sparse_ensemble_learns_noisy_conjunction_and_scores_in_spark(spark):
    rng = np.random.default_rng(0)
    features = rng.random((6000, 4))
    labels = (features[:, 0] > 0.3) & (features[:, 2] <= 0.6)
    model = fit_rules(
        features[:5000], (labels ^ (rng.random(6000) < 0.05))[:5000].astype(int), "abcd"
    )
    assert 0 < len(model.weights) < 40
    assert RuleEnsemble.from_json(model.to_json()) == model
    test_df = spark.createDataFrame(features[5000:].tolist(), list("abcd")).select(
        struct("*").alias("of")
    )
    scores = np.array(
        [row[0] for row in test_df.select(model.probability("of")).collect()]
    )
    assert np.mean((scores > 0.5) == labels[5000:]) > 0.98


def test_held_out_recall_exceeds_minimum_for_each_class(spark, data_dir):
    predictions_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(load(spark, data_dir, "labels"), "doc_id")
    )
    recall_by_class = dict(
        predictions_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recall_by_class[1] > 0.95 and recall_by_class[0] > 0.8


def test_held_out_labels_do_not_leak_into_training(spark, tiny_data_dir, run_on):
    docs, labels_df = (
        load(spark, tiny_data_dir, table) for table in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "quality", when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    assert run_on(
        queries.quality_model, documents=docs, labels=flipped_df
    ) == queries.quality_model(spark, tiny_data_dir)


def test_scores_edge_cases_and_drops_low_quality_rows(spark, data_dir):
    model = queries.quality_model(spark, data_dir)
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "spam " * 400_000]), "score", "statistics"
    )
    scores = collect_by_id(with_quality(docs, model), "score")
    assert (
        all(0 <= score <= 1 for (score,) in scores.values()) and scores[0] == scores[1]
    )
    filtered_df = drop_low_quality(docs.union(docs), model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        2 * [doc_id for doc_id in scores if scores[doc_id] >= (0.3,)]
    )
    assert scores[len(EDGE_CASE_TEXTS)] < (0.3,)


def test_model_is_constant_when_valid_labels_have_one_class(spark):
    labels_df = spark.createDataFrame(
        [(0, 1), (0, 1), (1, None), (None, 0), (99, 0), (2, 7)],
        "doc_id long, quality int",
    )
    assert train_quality_model(documents(spark, "abc"), labels_df) == RuleEnsemble(
        float(np.log(2)), {}
    )
