"""Connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tickloom.session import cut_lineage


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 of an in-memory graph with the smallest node ID in their component."""
    labels = np.arange(num_nodes)
    while not np.array_equal(src_labels := labels[src], dst_labels := labels[dst]):
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def connected_components(
    edges: DataFrame, max_local_edges: int = 1_000_000
) -> DataFrame:
    """Return one row per `node` in `edges(node, neighbour)`, with a representative node as its `component`.

    Each iteration contracts every node into its minimum-hash neighbour, which shrinks even a long
    chain by a constant factor (Lacki, Mirrokni and Wlodarczyk, 2018). Once at most `max_local_edges`
    edges remain, a single task processes them in memory.
    """
    graph = cut_lineage(
        edges.select("node", "neighbour")
        .union(edges.select("neighbour", "node"))
        .distinct()
    )
    labels = graph.selectExpr("node", "node AS component").distinct()
    step = 0
    while graph.count() > max_local_edges:
        step += 1
        reachable = graph.selectExpr(
            "node", "explode(array(node, neighbour)) AS target"
        )
        mapping = cut_lineage(
            reachable.groupBy("node").agg(
                expr(
                    f"min_by(target, struct(xxhash64(target, {step}), target)) AS target"
                )
            )
        )
        contracted = _relabel_nodes(
            _relabel_nodes(graph, "node", mapping), "neighbour", mapping
        )
        graph = cut_lineage(contracted.filter("node != neighbour").distinct())
        labels = cut_lineage(_relabel_nodes(labels, "component", mapping))
    final_mapping = (
        graph.repartition(1)
        .mapInArrow(_merge_in_memory, graph.schema)
        .toDF("node", "target")
    )
    return _relabel_nodes(labels, "component", final_mapping)


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("target", column)).select(*df.columns)


def _merge_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = list(batches)
    if edges:
        nodes = pa.concat_arrays(
            [batch[col] for col in ("node", "neighbour") for batch in edges]
        ).dictionary_encode()
        labels = local_connected_components(
            len(nodes.dictionary), *np.split(nodes.indices.to_numpy(), 2)
        )
        yield pa.record_batch(
            {"node": nodes.dictionary, "neighbour": nodes.dictionary.take(labels)}
        )
