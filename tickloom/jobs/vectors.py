"""Jobs for loading and maintaining the chunk table and the tables derived from its embeddings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.checks import passes_all_rules, get_rejected_rows
from tickloom.functions.vectors import from_matrix, to_matrix
from tickloom.operators.groups import broadcast_if_small
from tickloom.operators.ordered import with_row_numbers
from tickloom.retrieval.cell_index import CellIndex, build_index, top_k_by_similarity
from tickloom.retrieval.chunks import plan_cleanup_actions, vector_rules
from tickloom.retrieval.clusters import Clustering, fit_clusters
from tickloom.retrieval.compression import fit_pca, quantize
from tickloom.retrieval.encoders import Encoder, hashed_words, with_embedding
from tickloom.retrieval.search import select_searchable
from tickloom.session import cut_lineage
from tickloom.sources.catalog import CHUNKS, build_quarantine_table
from tickloom.sources.store import Snapshot, Store, Table

REJECTED_CHUNKS = build_quarantine_table("pending_chunks")
CHUNK_RECEIPTS = Table(
    "chunk_receipts",
    "entry_no bigint, path string, chunk_no int, status string, id bigint",
)
CLEANUP_REPORT = Table("cleanup_report", "id bigint, action string, kept_id bigint")
QUANTIZED_VECTORS = Table(
    "compact_vectors", "id bigint, norm double, step double, codes array<tinyint>"
)
CLUSTER_CENTROIDS = Table("cluster_centres", "cluster_no int, centre array<double>")
VECTOR_MEAN = Table("vector_mean", "mean array<double>")
PRINCIPAL_AXES = Table(
    "principal_axes",
    "component_no int, variance double, variance_share double, cumulative_share double, direction array<double>",
)
REDUCED_VECTORS = Table("short_vectors", "id bigint, coordinates array<float>")

INDEX_CENTROIDS = Table(
    "index_centres", "level int, cell bigint, child bigint, embedding array<double>"
)
INDEX_MEMBERS = Table(
    "index_members", "cell bigint, id bigint, embedding array<float>", sort_by=("cell",)
)
_INDEX_MARKER = "cell_index"


def with_serial_ids(
    snapshot: Snapshot, chunks: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add consecutive `id`s ordered by `order_by`, starting after the chunk table's high-water mark."""
    max_id = snapshot.greatest_serial(CHUNKS)
    return with_row_numbers(
        chunks, "id", order_by, first=1 if max_id is None else max_id + 1
    )


def append_chunks(store: Store, entries: DataFrame) -> None:
    """Append embedded chunks in `entry_no` order and quarantine those with an invalid vector.

    Each entry's status and ID are recorded in `CHUNK_RECEIPTS`. Entries already recorded there are skipped.
    """
    with store.commit() as commit:
        new_entries = entries.join(commit.read(CHUNK_RECEIPTS), "entry_no", "left_anti")
        rejected = commit.cache(get_rejected_rows(new_entries, vector_rules()))
        commit.append(REJECTED_CHUNKS, rejected)
        accepted = with_serial_ids(
            commit, new_entries.filter(passes_all_rules(vector_rules())), ["entry_no"]
        )
        commit.append(CHUNKS, accepted)
        processed = accepted.unionByName(rejected, allowMissingColumns=True)
        commit.append(
            CHUNK_RECEIPTS,
            processed.withColumn("status", expr("coalesce(reason, 'stored')")),
        )


def reembed_chunks(
    store: Store, chunks: DataFrame, encoder: Encoder = hashed_words
) -> None:
    """Recompute the embeddings of `chunks` and overwrite the chunk table. Required after changing the encoder."""
    with store.commit() as commit:
        commit.replace(CHUNKS, with_embedding(chunks, encoder))


def clean_chunks(store: Store, chunks: DataFrame) -> None:
    """Overwrite the chunk table with the valid, deduplicated `chunks`, and report the action taken for each row."""
    with store.commit() as commit:
        report = cut_lineage(plan_cleanup_actions(chunks))
        commit.replace(CLEANUP_REPORT, report)
        dropped_ids = broadcast_if_small(report.filter("action != 'keep'").select("id"))
        commit.replace(CHUNKS, chunks.join(dropped_ids, "id", "left_anti"))


def write_quantized_vectors(store: Store, chunks: DataFrame) -> None:
    """Quantize the valid vectors to one byte per dimension and save them."""
    with store.commit() as commit:
        commit.replace(QUANTIZED_VECTORS, quantize(select_searchable(chunks, "id")))


def fit_and_save_clusters(
    store: Store, chunks: DataFrame, num_clusters: int = 16
) -> Clustering:
    """Cluster the valid vectors and save the centroids."""
    clustering = fit_clusters(select_searchable(chunks, "id"), num_clusters)
    centroids = pa.table(
        {
            "cluster_no": np.arange(len(clustering.centres)),
            "centre": from_matrix(clustering.centres),
        }
    )
    with store.commit() as commit:
        commit.replace(CLUSTER_CENTROIDS, store.spark.createDataFrame(centroids))
    return clustering


def load_clustering(store: Store) -> Clustering:
    """Load a clustering that assigns new vectors to the nearest saved centroid."""
    centroids = to_matrix(
        store.read(CLUSTER_CENTROIDS).toArrow().sort_by("cluster_no")["centre"]
    )
    return Clustering(centroids, centroids)


def fit_and_save_pca(store: Store, chunks: DataFrame, num_components: int = 32) -> None:
    """Fit PCA on the valid vectors and save the mean, the principal components and the projected vectors."""
    vectors = select_searchable(chunks, "id")
    pca = fit_pca(vectors, num_components)
    variance_ratios = pca.variances / pca.total_variance
    components = {
        "component_no": np.arange(1, len(variance_ratios) + 1),
        "variance": pca.variances,
        "variance_share": variance_ratios,
        "cumulative_share": np.cumsum(variance_ratios),
        "direction": from_matrix(pca.directions),
    }
    with store.commit() as commit:
        commit.replace(
            REDUCED_VECTORS, vectors.withColumn("coordinates", pca.coordinates())
        )
        for table, columns in (
            (PRINCIPAL_AXES, components),
            (VECTOR_MEAN, {"mean": [pca.mean]}),
        ):
            commit.replace(
                table, store.spark.createDataFrame(pa.table(columns)).coalesce(1)
            )


def write_cell_index(
    store: Store,
    chunks: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    **index_params: int,
) -> None:
    """Build and save a cell index, with the beam width tuned for a recall@k of about `target_recall`."""
    index = build_index(select_searchable(chunks, "id"), **index_params)
    with store.commit() as commit:
        commit.replace(INDEX_CENTROIDS, index.centres)
        commit.replace(INDEX_MEMBERS, index.members)
        commit.marks[_INDEX_MARKER] = {
            "depth": index.depth,
            "beam": index.beam_for(k, target_recall),
        }


def search_cell_index(store: Store, questions: DataFrame, k: int = 10) -> DataFrame:
    """Return the approximate `k` nearest chunks for each valid question, using the saved index."""
    snapshot = store.snapshot()
    settings = snapshot.marks[_INDEX_MARKER]
    index = CellIndex(
        snapshot.read(INDEX_CENTROIDS), snapshot.read(INDEX_MEMBERS), settings["depth"]
    )
    queries = select_searchable(questions, "question_id").withColumnRenamed(
        "question_id", "query_id"
    )
    matches = top_k_by_similarity(index.search(queries, k, settings["beam"]), k)
    return matches.selectExpr("query_id AS question_id", "rank", "id", "similarity")
