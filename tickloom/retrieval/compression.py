"""Compress valid embeddings by scalar quantization or PCA dimensionality reduction."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tickloom.functions.vectors import (
    DIMENSIONS,
    from_matrix,
    to_matrix,
    to_unit_matrix,
)
from tickloom.operators.totals import tree_sum_batches

_MAX_CODE = 127
_MIN_VARIANCE = 1e-9


def quantize(vectors: DataFrame) -> DataFrame:
    """Replace `embedding` with its `norm`, a `step` and int8 `codes`; step * code is accurate to half a step."""

    def quantize_batch(embeddings: pa.Array) -> pa.Array:
        values = to_matrix(embeddings)
        steps = np.abs(values).max(axis=1) / _MAX_CODE
        codes = from_matrix(np.rint(values / steps[:, None]).astype(np.int8))
        return pa.StructArray.from_arrays(
            [np.linalg.norm(values, axis=1), steps, codes], ["norm", "step", "codes"]
        )

    quantized = arrow_udf(
        quantize_batch, "struct<norm double, step double, codes array<tinyint>>"
    )("embedding")
    return vectors.withColumn("embedding", quantized).selectExpr(
        "* EXCEPT (embedding)", "embedding.*"
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """A PCA model of unit vectors: `mean`, components (rows of `directions`), and explained and total variance."""

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def coordinates(self) -> Column:
        """Project each row's `embedding` onto the principal components."""

        def project(embeddings: pa.Array) -> pa.Array:
            return from_matrix(
                ((to_unit_matrix(embeddings) - self.mean) @ self.directions.T).astype(
                    np.float32
                )
            )

        return arrow_udf(project, "array<float>")("embedding")


def fit_pca(vectors: DataFrame, num_components: int = 32) -> PrincipalComponents:
    """Fit up to `num_components` principal components with nonzero variance, summing second moments in one pass."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        # Prepend a column of ones so the same product also yields the row count and column sums.
        augmented = np.column_stack(
            [np.ones(len(batch)), to_unit_matrix(batch["embedding"])]
        )
        return augmented.T @ augmented

    moments = tree_sum_batches(
        vectors.select("embedding"), compute_moments, (DIMENSIONS + 1, DIMENSIONS + 1)
    )
    num_rows = moments[0, 0]
    mean = moments[0, 1:] / max(num_rows, 1)
    covariance = (moments[1:, 1:] - num_rows * np.outer(mean, mean)) / max(
        num_rows - 1, 1
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(variances >= _MIN_VARIANCE)[::-1][:num_components]
    components = eigenvectors.T[top_indices]
    # An eigenvector's sign is arbitrary; making its largest entry positive keeps runs comparable.
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return PrincipalComponents(
        mean, components * signs, variances[top_indices], float(np.trace(covariance))
    )
