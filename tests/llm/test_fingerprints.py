"""Tests for MinHash fingerprints against exact Jaccard similarity."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    word_shingles,
    with_conflicting_columns,
)
from tickloom.llm.fingerprints import MinHasher, as_hex, with_fingerprints


@pytest.mark.parametrize(
    ("hasher", "spread"), [(MinHasher(), 0.045), (MinHasher(bins=512, bits=1), 0.055)]
)
def test_estimates_are_unbiased_for_short_and_long_texts(spark, hasher, spread):
    rng = random.Random(0)
    for length in (20, 100, 2000):
        pairs = [
            (
                text := random_text(rng, length),
                apply_random_edits(rng, text, length // 20),
            )
            for _ in range(200)
        ]
        pairs_df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
        fingerprints_df = pairs_df.select(
            *(hasher.fingerprint(name).alias(name) for name in pairs_df.columns)
        )
        estimates = [
            row[0]
            for row in fingerprints_df.select(
                hasher.similarity("one", "other")
            ).collect()
        ]
        shingle_sets = [
            (word_shingles(left, 5), word_shingles(right, 5)) for left, right in pairs
        ]
        errors = np.array(estimates) - [
            len(left & right) / len(left | right) for left, right in shingle_sets
        ]
        assert abs(errors.mean()) < 0.012 and errors.std() < spread


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    hasher = MinHasher()
    pairs_df = spark.range(300, numPartitions=1).selectExpr(
        "'a' || id AS one", "IF(id = 0, '', 'b' || id) AS other"
    )
    fingerprints_df = pairs_df.select(
        *(hasher.fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    assert (
        max(
            row[0]
            for row in fingerprints_df.select(
                hasher.similarity("one", "other")
            ).collect()
        )
        < 0.1
    )


def test_fingerprint_depends_only_on_normalized_words(spark):
    long_text = random_text(random.Random(1), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "One two",
        "one\ttwo ",
        long_text,
        *reversed(EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "fingerprint"
    )
    fingerprints = [
        row[0]
        for row in with_fingerprints(docs).select(as_hex("fingerprint")).collect()
    ]
    assert fingerprints == fingerprints[::-1] and {
        len(fingerprint) for fingerprint in fingerprints
    } == {256}
    assert len(set(fingerprints[:3])) == 1 and len(set(fingerprints)) == len(
        EDGE_CASE_TEXTS
    )
