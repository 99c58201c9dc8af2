"""Check that vectorizing a large batch of words uses little memory beyond the output."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tests.build import directions
from tickloom.functions.vectors import DIMENSIONS, to_matrix
from tickloom.retrieval.word_vectors import _unit_vectors_in_slices


def test_word_vectorization_does_not_copy_entire_batch():
    sums = np.random.default_rng(0).normal(size=(10_000, DIMENSIONS))
    slots = np.tile(np.arange(DIMENSIONS, dtype=np.int32), len(sums))
    entries = pa.StructArray.from_arrays([slots, sums.ravel()], ["slot", "value"])
    sparse_vectors = pa.ListArray.from_arrays(
        np.arange(len(sums) + 1, dtype=np.int32) * DIMENSIONS, entries
    )
    tracemalloc.start()
    try:
        unit_vectors = _unit_vectors_in_slices(sparse_vectors)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * unit_vectors.nbytes
    np.testing.assert_allclose(to_matrix(unit_vectors), directions(sums), atol=1e-6)
