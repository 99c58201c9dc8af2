"""Distributed summation of fixed-size matrices over a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def tree_sum_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `batch_fn` to each non-empty Arrow batch of `df` and sum the results.

    Each task sums its own partition, and the partial sums are tree-aggregated on the executors, so
    the amount of data collected to the driver does not grow with the table.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, filter(len, batches)), np.zeros(shape))
        yield pa.record_batch({"total": [total.tobytes()]})

    partials = df.mapInArrow(sum_partition, "total binary").rdd.map(
        lambda row: np.frombuffer(row.total).reshape(shape)
    )
    return partials.treeAggregate(
        0.0, np.add, np.add, depth=_tree_depth(partials.getNumPartitions())
    ) + np.zeros(shape)


def _tree_depth(num_partitions: int) -> int:
    """Return the `treeAggregate` depth, adding one level per factor of 64 in the partition count."""
    return num_partitions.bit_length() // 6 + 1
