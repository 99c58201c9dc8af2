"""Tests for temperature-based source mixing: weights, quotas and ordering."""

import math
from collections import Counter

import pytest

from tests.llm.corpora import with_conflicting_columns
from tickloom.llm.mixing import MixTarget, mix_sources, resample_sources, source_weights

SOURCE_TOKEN_COUNTS = {"web": 90_000, "books": 9_000, None: 1_000}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        source
        for source, n_tokens in SOURCE_TOKEN_COUNTS.items()
        for _ in range(n_tokens // 20)
    ]
    rows = [
        (doc_id, "word " * (10 + doc_id % 2 * 20), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        [*rows, (None, None, "hollow")], "doc_id long, text string, source string"
    ).coalesce(2)


def collect_source_weights(spark, **target_kwargs):
    sources_df = spark.createDataFrame(
        list(SOURCE_TOKEN_COUNTS.items()), "source string, tokens long"
    ).coalesce(1)
    return {
        row.source: row
        for row in source_weights(sources_df, MixTarget(**target_kwargs)).collect()
    }


def test_exponent_achieves_target_entropy(spark):
    rows = collect_source_weights(spark, entropy_bits=1.2, max_epochs=100).values()
    assert -sum(row.weight * math.log2(row.weight) for row in rows) == pytest.approx(
        1.2, abs=1e-5
    )
    raw_weights = [row.tokens**row.exponent for row in rows]
    assert [row.weight for row in rows] == pytest.approx(
        [weight / sum(raw_weights) for weight in raw_weights]
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    assert collect_source_weights(spark, entropy_bits=1.5, max_epochs=3)[
        None
    ].quota == pytest.approx(3_000, rel=1e-5)
    assert collect_source_weights(spark, evenness=1, max_epochs=100)[
        None
    ].weight == pytest.approx(1 / 3, abs=1e-4)
    assert collect_source_weights(spark, entropy_bits=0)[None].exponent == 1
    with pytest.raises(ValueError, match="cannot fill"):
        collect_source_weights(spark, max_epochs=2, budget=200_001)


def test_each_source_fills_quota_with_full_epochs_first(spark, docs):
    rows = mix_sources(
        with_conflicting_columns(docs, "epoch"),
        MixTarget(max_epochs=5.5),
        block_tokens=900,
    ).collect()
    assert {row.source for row in rows} == set(SOURCE_TOKEN_COUNTS)
    for source, allocation in collect_source_weights(spark, max_epochs=5.5).items():
        source_rows = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.position
        )
        assert abs(sum(row.n_tokens for row in source_rows) - allocation.quota) <= 15
        assert (
            abs(
                sum(row.n_tokens for row in source_rows if row.position <= 0.5)
                - allocation.quota / 2
            )
            <= 15
        )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )
        epochs = allocation.quota / allocation.tokens
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            math.floor(epochs),
            math.ceil(epochs),
        }
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in source_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def count_sampled_ids(df, seed):
        return Counter(row.doc_id for row in resample_sources(df, seed=seed).collect())

    assert (
        count_sampled_ids(docs.repartition(5), 1)
        == count_sampled_ids(docs, 1)
        != count_sampled_ids(docs, 2)
    )


def test_single_source_is_unchanged_including_duplicate_empty_and_long_rows(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, None, "s"),
        (2, "", "s"),
        (3, "word " * 300_000, "s"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), "weight"
    )
    assert Counter(resample_sources(docs).collect()) == Counter(docs.collect())
