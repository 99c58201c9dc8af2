"""Approximate nearest neighbour search using a hierarchical k-means tree.

The tree gains a level whenever the corpus grows by a factor of its fan-out, so a leaf holds about a
thousand vectors at any scale. Beam search follows the `beam` nearest cells at each level and scores
only the members of the leaves it reaches. `beam_for` tunes the beam width on the corpus to meet a
target recall.

The upper levels are broadcast, up to a fixed number of centroids, so they are traversed map-side.
Only the lower levels require a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, desc, expr

from tickloom.functions.vectors import DIMENSIONS, apply_in_slices, to_unit_matrix
from tickloom.operators.groups import broadcast_if_small, with_group_aggregates
from tickloom.operators.matching import Matcher
from tickloom.operators.ranking import top_k_per_row, top_k_per_group
from tickloom.retrieval.clusters import (
    sample_cells,
    hash_fraction_sql,
    find_nearest_centroids,
    fit_cell_centroids,
)
from tickloom.retrieval.search import cosine
from tickloom.session import cut_lineage

# Cell ID = parent ID * _MAX_CHILDREN + sibling index. The root is cell 1.
_MAX_CHILDREN = 1024
_ROOT = 1

_SAMPLES_PER_CENTRE = 32
_BROADCAST_CENTRES = 16_384
# A query is shuffled once per block of sibling leaves, however many of them it probes. A shard is sized
# for twice the typical row count of a block.
_LEAVES_PER_BLOCK = 32
_SHARD_ROWS = 65_536
_TRIAL_QUERIES = 400
# A match counts towards recall if its similarity is within this tolerance of a true neighbour's.
_TOLERANCE = 1e-6
# Unit vectors that round to the same multiples of this step in every dimension count as duplicates.
_COPY_GRID = 1e-5


@dataclass(frozen=True)
class CellIndex:
    """A k-means tree: `depth` levels of `centres(level, cell, child, embedding)` and `members(cell, id, embedding)`."""

    centres: DataFrame
    members: DataFrame
    depth: int

    def search(
        self, queries: DataFrame, k: int, beam: int, in_bulk: bool = False
    ) -> DataFrame:
        """Return the approximate top `k` members, with exact similarities, per `query_id` and valid `embedding`.

        Leaves are never empty, so a beam width of at least `k` finds `k` members if that many exist.
        Set `in_bulk` to skip the broadcast size check for large query sets.
        """
        probes = self._tree.probes(queries, max(beam, k))
        matcher = Matcher(
            cosine,
            ["query_id"],
            ["id"],
            cell="cell",
            block_cells=_LEAVES_PER_BLOCK,
            shard_rows=_SHARD_ROWS,
        )
        return (replace(matcher, broadcast_rows=0) if in_bulk else matcher).best(
            probes, self.members, k
        )

    def beam_for(self, k: int, target_recall: float) -> int:
        """Find a small beam width that reaches `target_recall` at `k` on a sample of the indexed vectors.

        Recall is measured by similarity rather than by ID, so a large group of interchangeable
        near-duplicates does not inflate the beam width.
        """
        sample = self.members.where(
            f"{hash_fraction_sql('id')} * {self.members.count()} < {_TRIAL_QUERIES}"
        )
        sample_queries = cut_lineage(
            sample.selectExpr("id AS query_id", "embedding").repartition(1)
        )

        def collect_similarities(matches: DataFrame) -> pd.Series:
            return matches.toArrow().to_pandas().set_index("query_id")["similarity"]

        exact = collect_similarities(
            Matcher(cosine, ["query_id"], ["id"]).best(
                sample_queries, self.members, k + 1
            )
        )
        thresholds = exact.groupby("query_id").min() - _TOLERANCE
        # Exclude self-matches and duplicates: they share the query's leaf, so do not reflect recall on new queries.
        allowed_misses = (1 - target_recall) * (exact < 1 - _TOLERANCE).sum()
        beam = k + 1
        while True:
            approx = collect_similarities(self.search(sample_queries, k + 1, beam))
            if (
                len(exact)
                - (approx.to_numpy() >= thresholds[approx.index].to_numpy()).sum()
                <= allowed_misses
            ):
                return beam
            beam *= 2

    @cached_property
    def _tree(self) -> _CentroidTree:
        return _CentroidTree(self.centres, self.depth)


@dataclass(frozen=True)
class _TreeLevel:
    """One level's cell IDs (`children`), sorted so siblings are contiguous, and normalized centroids (`directions`)."""

    children: np.ndarray
    directions: np.ndarray

    def follow(
        self, queries: np.ndarray, rows: np.ndarray, cells: np.ndarray, beam: int
    ) -> tuple[np.ndarray, ...]:
        """Advance sorted (query row, cell) pairs by one level, keeping each query's `beam` nearest children."""
        starts, ends = (
            np.searchsorted(self.children, (cells + offset) * _MAX_CHILDREN)
            for offset in (0, 1)
        )
        beam_positions = np.arange(len(rows)) - np.searchsorted(rows, rows)
        max_children = (ends - starts).max()
        scores = np.full(
            (len(queries), beam_positions.max() + 1, max_children), -np.inf
        )
        for probe_idx in np.unique(cells, return_index=True)[1]:
            siblings = self.directions[starts[probe_idx] : ends[probe_idx]]
            in_cell = cells == cells[probe_idx]
            scores[rows[in_cell], beam_positions[in_cell], : len(siblings)] = (
                queries[rows[in_cell]] @ siblings.T
            )
        top_rows, top_cols = top_k_per_row(scores.reshape(len(queries), -1), beam)
        return (
            top_rows,
            self.children[
                starts[np.searchsorted(rows, top_rows) + top_cols // max_children]
                + top_cols % max_children
            ],
        )


@dataclass(frozen=True)
class _CentroidTree:
    """A centroid tree with `depth` levels that routes vectors to cells in its last level."""

    centres: DataFrame
    depth: int

    def probes(self, queries: DataFrame, beam: int) -> DataFrame:
        """Return each query with a `cells` array of the cells to probe."""
        upper_depth, broadcast_levels = self._upper_levels

        def search_upper_levels(embeddings: pa.Array) -> pa.Array:
            return apply_in_slices(
                lambda batch: _beam_search_cells(batch, broadcast_levels.value, beam),
                embeddings,
            )

        probes = queries.select(
            "query_id",
            "embedding",
            arrow_udf(search_upper_levels, "array<bigint>")("embedding").alias("cells"),
        )
        for level in range(upper_depth + 1, self.depth + 1):
            probes = _route_queries_to_children(
                queries, probes, self.centres.where(f"level = {level}"), beam
            )
        return probes

    @cached_property
    def _upper_levels(self) -> tuple[int, Broadcast]:
        """The upper levels' depth and broadcast. Level 1 has at most `_MAX_CHILDREN` cells and is always included."""
        depth = self.depth
        while (
            depth > 1
            and self.centres.where(f"level <= {depth}").count() > _BROADCAST_CENTRES
        ):
            depth -= 1
        tables = (
            self.centres.where(f"level = {level}").toArrow().sort_by("child")
            for level in range(1, depth + 1)
        )
        levels = [
            _TreeLevel(table["child"].to_numpy(), to_unit_matrix(table["embedding"]))
            for table in filter(len, tables)
        ]
        return depth, self.centres.sparkSession.sparkContext.broadcast(levels)


def build_index(
    vectors: DataFrame, leaf_size: int = 1024, fan_out: int = 256
) -> CellIndex:
    """Build the tree level by level from valid (`id`, `embedding`) rows. A small corpus gets smaller leaves."""
    num_vectors = vectors.count()
    target_leaf_size = max(min(math.sqrt(num_vectors), leaf_size), 1)
    depth = max(math.ceil(math.log(max(num_vectors / target_leaf_size, 1), fan_out)), 1)
    queries = vectors.selectExpr("id AS query_id", "embedding")

    assigned = vectors.selectExpr(
        "id", "embedding", f"{_ROOT}L AS cell", f"{num_vectors}L AS cell_size"
    )
    levels = []
    for level in range(1, depth + 1):
        # Larger cells get more children, which keeps leaf sizes balanced.
        num_children_sql = f"least(ceil(pow(cell_size / {target_leaf_size}D, 1 / {depth - level + 1})), {_MAX_CHILDREN}) AS wanted"
        sample = sample_cells(
            assigned.selectExpr("*", num_children_sql), _SAMPLES_PER_CENTRE
        )
        levels.append(
            _split_cells(
                (
                    sample
                    if level == 1
                    else vectors.join(broadcast_if_small(sample), "id")
                ),
                level,
            )
        )
        tree = _CentroidTree(reduce(DataFrame.union, levels), level)
        members = tree.probes(queries, 1).selectExpr(
            "query_id AS id", "embedding", "cells[0] AS cell"
        )
        if level < depth:
            cell_assignments = cut_lineage(members.drop("embedding"))
            assigned = with_group_aggregates(
                cell_assignments,
                ["cell"],
                [expr("count(*) AS cell_size")],
                spread_by="id",
            )
    return CellIndex(
        tree.centres,
        cut_lineage(members.hint("rebalance", "cell").sortWithinPartitions("cell")),
        depth,
    )


def _split_cells(sample: DataFrame, level: int) -> DataFrame:
    """Fit the centroids of each cell's children."""
    centroids = fit_cell_centroids(sample, _SAMPLES_PER_CENTRE, even=True)
    child_id_sql = f"cell * {_MAX_CHILDREN} + centre_no AS child"
    return cut_lineage(
        centroids.selectExpr(
            f"{level} AS level", "cell", child_id_sql, "centre AS embedding"
        )
    )


def _beam_search_cells(
    embeddings: pa.Array, levels: list[_TreeLevel], beam: int
) -> pa.Array:
    """Run beam search from the root and return each embedding's cells in the last of `levels`."""
    queries = to_unit_matrix(embeddings)
    first_level_cells = levels[0].children[
        np.sort(find_nearest_centroids(queries, levels[0].directions, beam))
    ]
    rows = np.repeat(np.arange(len(queries)), first_level_cells.shape[1])
    cells = first_level_cells.ravel()
    for level in levels[1:]:
        rows, cells = level.follow(queries, rows, cells, beam)
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(queries) + 1)).astype(np.int32), cells
    )


def _route_queries_to_children(
    queries: DataFrame, probes: DataFrame, centroids: DataFrame, beam: int
) -> DataFrame:
    parent_probes = probes.select("query_id", "embedding", "cells")
    nearest = Matcher(
        cosine, ["query_id"], ["child"], cell="cell", broadcast_rows=0
    ).best(parent_probes, centroids, beam)
    return queries.join(
        cut_lineage(
            nearest.groupBy("query_id").agg(collect_list("child").alias("cells"))
        ),
        "query_id",
    )


def top_k_by_similarity(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` matches per query, ranked by unrounded similarity."""
    return top_k_per_group(matches, ["query_id"], [desc("similarity"), "id"], k)


def _hash_directions(embeddings: pa.Array) -> pa.Array:
    coefficients = np.random.default_rng(0).integers(2**63, size=DIMENSIONS)
    return pa.array(
        np.rint(to_unit_matrix(embeddings) / _COPY_GRID).astype(np.int64) @ coefficients
    )


def find_related_chunks(
    vectors: DataFrame, k: int = 5, target_recall: float = 0.95
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of every valid vector, excluding itself.

    Every vector is queried, but at most k + 1 duplicates of each unit vector are indexed: no result
    needs more, and a large group of duplicates would otherwise be scored pairwise.
    """
    direction_hash = arrow_udf(
        lambda embeddings: apply_in_slices(_hash_directions, embeddings), "bigint"
    )("embedding")
    hashed = cut_lineage(vectors.select("id", direction_hash.alias("direction")))
    excess_duplicates = hashed.join(
        top_k_per_group(hashed, ["direction"], ["id"], k + 1), "id", "left_anti"
    ).select("id")
    index = build_index(
        vectors.join(broadcast_if_small(excess_duplicates), "id", "left_anti")
    )
    queries = vectors.selectExpr("id AS query_id", "embedding")
    matches = index.search(
        queries, k + 1, index.beam_for(k, target_recall), in_bulk=True
    )
    neighbours = top_k_by_similarity(matches.where("id != query_id"), k)
    return neighbours.selectExpr(
        "query_id AS id", "rank", "id AS related_id", "similarity"
    )
