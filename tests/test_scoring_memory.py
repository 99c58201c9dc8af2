"""Tests that per-task matrix sizes stay bounded regardless of Arrow batch size."""

import numpy as np
import pyarrow as pa

from tests.build import collect_sorted_rows
from tickloom.functions import vectors
from tickloom.operators.matching import Matcher

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_large_batch_is_scored_in_slices_and_preserves_global_top_k(spark, request):
    original_batch_size = spark.conf.get(ARROW_BATCH_SIZE_KEY)
    request.addfinalizer(
        lambda: spark.conf.set(ARROW_BATCH_SIZE_KEY, original_batch_size)
    )
    spark.conf.set(ARROW_BATCH_SIZE_KEY, 100_000)
    oversized_slices = spark.sparkContext.accumulator(0)

    def make_distance_scorer(queries):
        def score(items):
            oversized_slices.add(int(len(items) > 2000))
            return -np.abs(
                queries["query"].to_numpy()[:, None] + 0.25 - items["id"].to_numpy()
            )

        return score

    queries_df = spark.range(50, 30_000, 100).toDF("query")
    items_df = spark.range(30_000, numPartitions=1)
    matches_df = Matcher(make_distance_scorer, ["query"], ["id"]).best(
        queries_df, items_df, 21
    )
    expected = [
        (query, query + offset)
        for query in range(50, 30_000, 100)
        for offset in range(-10, 11)
    ]
    assert collect_sorted_rows(matches_df, "query", "id") == expected
    assert oversized_slices.value == 0


def test_slices_are_bounded_and_cover_all_rows_in_order():
    values = pa.array([[i] * (i % 3) for i in range(5000)])
    slice_lengths = []

    def record_length(array_slice):
        slice_lengths.append(len(array_slice))
        return array_slice

    assert (
        vectors.apply_in_slices(record_length, values) == values
        and max(slice_lengths) < 1000
    )
    assert vectors.apply_in_slices(record_length, values[:0]) == values[:0]
