"""K-means clustering of valid embeddings, normalized to unit length."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc

from tickloom.functions.vectors import (
    DIMENSIONS,
    from_matrix,
    to_matrix,
    to_unit_matrix,
)
from tickloom.operators.totals import tree_sum_batches

# Unit vectors closer than this differ only by floating-point rounding error.
_SAME_DIRECTION_TOLERANCE = 1e-6

# A cluster is oversized if it exceeds this multiple of the mean cluster size.
_OVERSIZED_CLUSTER_FACTOR = 1.5

_SAMPLE_ITERATIONS = 25
_MAX_ITERATIONS = 200


def _squared_distances(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distances between unit vectors (rows) and centroids (columns)."""
    return (
        1 + np.einsum("ij,ij->i", centroids, centroids) - 2 * unit_vectors @ centroids.T
    )


def _sum_by_cluster(
    unit_vectors: np.ndarray, labels: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    membership = labels == np.arange(num_clusters)[:, None]
    return membership @ unit_vectors, membership.sum(axis=1)


def _fit_local_kmeans(
    unit_vectors: np.ndarray, num_clusters: int, even: bool
) -> np.ndarray:
    """Fit up to `num_clusters` centroids to an in-memory sample by seeding and running Lloyd's algorithm.

    k-means++ weights seeds by distance, so a dense region gets only one. With `even`, seeds are sampled
    uniformly from the distinct unit vectors, and oversized clusters are split after each iteration.
    """
    if even:
        unit_vectors = unit_vectors[
            np.unique(
                np.rint(unit_vectors / _SAME_DIRECTION_TOLERANCE),
                axis=0,
                return_index=True,
            )[1]
        ]
    rng = np.random.default_rng(0)
    seeds = []
    min_sq_distances = np.full(len(unit_vectors), 4.0)
    while (
        len(seeds) < num_clusters
        and (
            weights := min_sq_distances
            * (min_sq_distances > _SAME_DIRECTION_TOLERANCE**2)
        ).any()
    ):
        weights = np.sign(weights) if even else weights
        seeds.append(rng.choice(len(unit_vectors), p=weights / weights.sum()))
        min_sq_distances = np.minimum(
            min_sq_distances,
            _squared_distances(unit_vectors, unit_vectors[seeds[-1:]])[:, 0],
        )
    centroids, prev_labels = unit_vectors[seeds], None
    for _ in range(_SAMPLE_ITERATIONS):
        labels = _squared_distances(unit_vectors, centroids).argmin(axis=1)
        if np.array_equal(labels, prev_labels):
            break
        sums, sizes = _sum_by_cluster(unit_vectors, labels, len(centroids))
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
        prev_labels = labels
        if even:
            _split_oversized_clusters(
                centroids, unit_vectors, np.unique(labels, return_inverse=True)[1], rng
            )
    return centroids[
        np.unique(_squared_distances(unit_vectors, centroids).argmin(axis=1))
    ]


def _split_oversized_clusters(
    centroids: np.ndarray,
    unit_vectors: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Bisect each oversized cluster in place, reassigning the centroid of one of the smallest clusters."""
    sizes = np.bincount(labels)
    order = sizes.argsort(kind="stable")
    for small, large in zip(
        order, order[sizes[order] > _OVERSIZED_CLUSTER_FACTOR * sizes.mean()]
    ):
        members = unit_vectors[labels == large]
        point_a, point_b = rng.choice(members, 2, replace=False)
        halves = np.array_split(members[(members @ (point_a - point_b)).argsort()], 2)
        centroids[[small, large]] = [half.mean(axis=0) for half in halves]


def hash_fraction_sql(columns: str) -> str:
    """Return SQL that hashes the columns to a deterministic pseudo-random number in [0, 1)."""
    return f"shiftrightunsigned(xxhash64({columns}), 11) / pow(2, 53)"


def sample_cells(df: DataFrame, samples_per_centre: int) -> DataFrame:
    """Sample the rows that `fit_cell_centroids` clusters. Sampling does not need the `embedding` column."""
    return df.filter(
        f"{hash_fraction_sql('id, cell')} * cell_size < wanted * {samples_per_centre}"
    )


def fit_cell_centroids(
    vectors: DataFrame, samples_per_centre: int, even: bool = False
) -> DataFrame:
    """Cluster a bounded sample of each cell, returning one `centre` per `cell` and `centre_no`.

    Input rows need `id`, `embedding`, `cell`, `cell_size` and `wanted` (the cell's target number of
    centroids). Sampling is hash-based, so a retried task selects the same rows.
    Set `even` to favour balanced cluster sizes over minimum variance.
    """

    def fit_cell(cell_sample: pa.Table) -> pa.Table:
        unit_vectors = to_unit_matrix(cell_sample.sort_by("id")["embedding"])
        centroids = _fit_local_kmeans(
            unit_vectors, cell_sample["wanted"][0].as_py(), even
        )
        cell_ids = np.full(len(centroids), cell_sample["cell"][0].as_py(), np.int64)
        return pa.table(
            {
                "cell": cell_ids,
                "centre_no": np.arange(len(centroids)),
                "centre": from_matrix(centroids),
            }
        )

    sample = sample_cells(vectors, samples_per_centre)
    return sample.groupBy("cell").applyInArrow(
        fit_cell, "cell bigint, centre_no bigint, centre array<double>"
    )


def find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` nearest centroids for each unit vector, nearest first."""
    return np.argsort(
        _squared_distances(unit_vectors, centroids), axis=1, kind="stable"
    )[:, :k]


@dataclass(frozen=True)
class Clustering:
    """A k-means model. Vectors are assigned to the nearest of `dividers`; `centres` are the resulting cluster means."""

    dividers: np.ndarray
    centres: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add each valid vector's `cluster_no` and its `distance` from that cluster's centroid."""

        def assign_batch(embeddings: pa.Array) -> pa.Array:
            unit_vectors = to_unit_matrix(embeddings)
            labels = (
                _squared_distances(unit_vectors, self.dividers)
                .argmin(axis=1)
                .astype(np.int32)
            )
            distances = np.linalg.norm(unit_vectors - self.centres[labels], axis=1)
            return pa.StructArray.from_arrays(
                [labels, distances], ["cluster_no", "distance"]
            )

        assignment = arrow_udf(assign_batch, "struct<cluster_no int, distance double>")(
            "embedding"
        )
        return vectors.withColumn("_place", assignment).select(
            *vectors.columns, "_place.*"
        )


def fit_clusters(
    vectors: DataFrame, num_clusters: int = 16, tolerance: float = 0.01
) -> Clustering:
    """Run Lloyd's algorithm on all valid vectors until the fraction changing cluster is at most `tolerance`.

    Centroids are initialized from a sample, so few iterations are needed. A missing or empty cluster
    is reinitialized at the vector farthest from any centroid.
    """
    single_cell = vectors.selectExpr(
        "id",
        "embedding",
        "0L AS cell",
        f"{vectors.count()} AS cell_size",
        f"{num_clusters} AS wanted",
    )
    seeds = fit_cell_centroids(single_cell, samples_per_centre=128).toArrow()["centre"]
    if not len(seeds):
        return Clustering(np.zeros((0, DIMENSIONS)), np.zeros((0, DIMENSIONS)))

    centroids, prev_centroids = to_matrix(seeds), None
    for _ in range(_MAX_ITERATIONS):
        if prev_centroids is None:
            centroids = _fill_missing_centroids(vectors, centroids, num_clusters)
        sums, sizes, num_reassigned = _run_lloyd_iteration(
            vectors, centroids, centroids if prev_centroids is None else prev_centroids
        )
        if prev_centroids is not None and num_reassigned <= tolerance * sizes.sum():
            return Clustering(prev_centroids, centroids)
        prev_centroids = centroids if sizes.all() else None
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes")


def _fill_missing_centroids(
    vectors: DataFrame, centroids: np.ndarray, num_clusters: int
) -> np.ndarray:
    while len(centroids) < num_clusters:
        farthest = (
            Clustering(centroids, centroids)
            .assign(vectors)
            .orderBy(desc("distance"), "id")
            .limit(1)
            .toArrow()
        )
        if farthest["distance"][0].as_py() <= _SAME_DIRECTION_TOLERANCE:
            break
        centroids = np.vstack([centroids, to_unit_matrix(farthest["embedding"])])
    return centroids


def _run_lloyd_iteration(
    vectors: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-cluster vector sums and sizes, and the number of vectors reassigned since `prev_centroids`."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = to_unit_matrix(batch["embedding"])
        labels, prev_labels = (
            _squared_distances(unit_vectors, points).argmin(axis=1)
            for points in (centroids, prev_centroids)
        )
        reassigned_counts = np.bincount(
            labels[labels != prev_labels], minlength=len(centroids)
        )
        return np.column_stack(
            [*_sum_by_cluster(unit_vectors, labels, len(centroids)), reassigned_counts]
        )

    totals = tree_sum_batches(
        vectors.select("embedding"),
        aggregate_batch,
        (len(centroids), centroids.shape[1] + 2),
    )
    return totals[:, :-2], totals[:, -2], totals[:, -1].sum()
