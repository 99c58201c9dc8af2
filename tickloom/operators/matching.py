"""Exact scoring of queries against items without materializing a cross join.

Each task computes a score matrix for a block of queries and a batch of items, and keeps only the matches.
Queries that pass a size check are broadcast, so the items are scanned without a shuffle. Otherwise both
sides are hash-partitioned into shards of bounded size, and each pair of shards is cogrouped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tickloom.functions.vectors import parent_row_indices
from tickloom.operators.groups import broadcast_if_small
from tickloom.operators.ranking import (
    score_desc,
    top_k_per_row,
    quantize_scores,
    first_per_group,
    top_k_per_group,
)
from tickloom.operators.sizes import estimate_row_bytes

# Takes a block of queries and returns a function that maps a batch of items to a (queries x items) score matrix.
Scorer = Callable[[pa.Table], Callable[[pa.RecordBatch], np.ndarray]]

_MatchSelector = Callable[[np.ndarray, pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
_Kernel = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Cap the score matrix dimensions, regardless of shard size or the session's Arrow batch size.
_QUERY_BLOCK = 512
_ITEM_BATCH = 1536
_BROADCAST_BYTES = 64 << 20
# Bytes of hits to buffer, in addition to the current top k, before ranking them.
_UNRANKED_BYTES = 1 << 20


@dataclass(frozen=True)
class Matcher:
    """Scores queries against items and returns the matches with the configured columns.

    The first of `query_columns` identifies a query. `item_key` identifies an item and breaks score
    ties. Up to `broadcast_rows` queries are broadcast; set it to 0 to skip the size check when the
    query table is known to be large.

    If `cell` names an integer column of the items, each query probes only the cells in its `cells` array,
    which must be distinct. A query is shuffled once per block of `block_cells` consecutive cells it probes.
    """

    scorer: Scorer
    query_columns: Sequence[str]
    item_key: Sequence[str]
    item_details: Sequence[str] = ()
    score: str = "similarity"
    cell: str | None = None
    block_cells: int = 1
    broadcast_rows: int = 16_384
    shard_rows: int = 16_384

    def best(self, queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
        """Return the top `k` items for each query, with their `rank`."""
        candidates = self._run(
            queries,
            items,
            self._top_kernel(k, lambda scores, _: top_k_per_row(scores, k)),
        )
        return top_k_per_group(candidates, self.query_columns[:1], self._ranking(), k)

    def best_groups(self, queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
        """Like `best`, but rank only the highest-scoring item for each value of the first `item_key` column."""
        group_col = self.item_key[0]

        def select_matches(
            scores: np.ndarray, batch: pa.RecordBatch
        ) -> tuple[np.ndarray, np.ndarray]:
            return top_k_per_row(
                _keep_best_per_group(
                    scores, batch[group_col].dictionary_encode().indices.to_numpy()
                ),
                k,
            )

        candidates = self._run(
            queries, items, self._top_kernel(k, select_matches, group_col)
        )
        best_per_group = first_per_group(
            candidates, [self.query_columns[0], group_col], self._ranking()
        )
        return top_k_per_group(
            best_per_group, self.query_columns[:1], self._ranking(), k
        )

    def above(
        self, queries: DataFrame, items: DataFrame, min_score: float
    ) -> DataFrame:
        """Return all query-item pairs that score at least `min_score`."""

        def select_matches(
            scores: np.ndarray, _: pa.RecordBatch
        ) -> tuple[np.ndarray, np.ndarray]:
            return np.nonzero(quantize_scores(scores) >= quantize_scores(min_score))

        def kernel(
            query_table: pa.Table, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for hits in self._hits(query_table, batches, select_matches):
                yield from self._named(query_table, hits)

        return self._run(queries, items, kernel)

    def _ranking(self) -> list[Column | str]:
        return [score_desc(self.score), *self.item_key]

    def _top_kernel(
        self, k: int, selector: _MatchSelector, group_col: str | None = None
    ) -> _Kernel:
        """Build a kernel that maintains each query's top `k` hits across batches and emits them at the end."""

        def kernel(
            query_table: pa.Table, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            buffer, remaining_bytes = [], _UNRANKED_BYTES
            for hits in self._hits(query_table, batches, selector):
                buffer.append(hits)
                remaining_bytes -= hits.nbytes
                if remaining_bytes < 0:
                    buffer = [self._leading(buffer, k, group_col)]
                    remaining_bytes = buffer[0].nbytes + _UNRANKED_BYTES
            if buffer:
                yield from self._named(query_table, self._leading(buffer, k, group_col))

        return kernel

    def _batches(self, items: pa.Table) -> Iterator[pa.RecordBatch]:
        """Split items into bounded batches for a kernel, each sorted by `item_key` and limited to one cell."""
        partitions = [items]
        if self.cell:
            partitions = (
                items.filter(pc.equal(items[self.cell], cell))
                for cell in pc.unique(items[self.cell])
            )
        for partition in partitions:
            for batch in filter(
                len, partition.combine_chunks().to_batches(_ITEM_BATCH)
            ):
                yield batch.sort_by([(name, "ascending") for name in self.item_key])

    def _hits(
        self,
        queries: pa.Table,
        batches: Iterable[pa.RecordBatch],
        selector: _MatchSelector,
    ) -> Iterator[pa.Table]:
        """Yield the selected items, with their scores and query row indices, per item batch and query block."""

        def iter_query_blocks(
            indices: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, Callable]]:
            for start in range(0, len(indices), _QUERY_BLOCK):
                block = indices[start : start + _QUERY_BLOCK]
                yield block, self.scorer(queries.take(block))

        if self.cell:
            cells = pc.list_flatten(queries["cells"]).to_numpy()
            query_indices = parent_row_indices(queries["cells"])
        else:
            blocks = list(iter_query_blocks(np.arange(len(queries))))
        for batch in batches:
            if self.cell:
                blocks = iter_query_blocks(
                    query_indices[cells == batch[self.cell][0].as_py()]
                )
            item_table = pa.Table.from_batches(
                [batch.select([*self.item_key, *self.item_details])]
            )
            for block, score_fn in blocks:
                scores = score_fn(batch)
                rows, columns = selector(scores, batch)
                hits = item_table.take(columns).append_column(
                    self.score, [scores[rows, columns]]
                )
                yield hits.append_column("_query", [block[rows]])

    def _leading(
        self, hit_tables: list[pa.Table], k: int, group_col: str | None
    ) -> pa.Table:
        hits = pa.concat_tables(hit_tables)
        with_sort_key = hits.append_column(
            "_worse", [-quantize_scores(hits[self.score].to_numpy())]
        )
        ranked = with_sort_key.sort_by(
            [(name, "ascending") for name in ("_query", "_worse", *self.item_key)]
        )
        if group_col:
            ranked = ranked.filter(
                ~ranked.select(["_query", group_col])
                .to_pandas()
                .duplicated()
                .to_numpy()
            )
        query_idx = ranked["_query"].to_numpy()
        return ranked.filter(
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ).drop_columns("_worse")

    def _named(self, queries: pa.Table, hits: pa.Table) -> list[pa.RecordBatch]:
        query_rows = queries.select(list(self.query_columns)).take(hits["_query"])
        matches = hits.drop_columns("_query")
        return pa.table(
            query_rows.columns + matches.columns,
            query_rows.column_names + matches.column_names,
        ).to_batches()

    def _run(self, queries: DataFrame, items: DataFrame, kernel: _Kernel) -> DataFrame:
        schema = StructType(
            [
                *queries.select(*self.query_columns).schema,
                *items.select(*self.item_key, *self.item_details).schema,
                StructField(self.score, DoubleType()),
            ]
        ).toNullable()
        if self.broadcast_rows:
            query_table = _collect_if_small(queries, self.broadcast_rows)
            if query_table is not None:
                return self._scan(query_table, items, kernel, schema)

        arrow_schema = to_arrow_schema(schema)

        def match_shards(query_shard: pa.Table, item_shard: pa.Table) -> pa.Table:
            item_batches = list(self._batches(item_shard))
            query_chunks = (
                pa.Table.from_batches([chunk]) for chunk in query_shard.to_batches()
            )
            matches = (
                batch for chunk in query_chunks for batch in kernel(chunk, item_batches)
            )
            return pa.Table.from_batches(
                [batch.cast(arrow_schema) for batch in matches], arrow_schema
            )

        query_shards, item_shards = self._sharded(queries, items)
        return query_shards.cogroup(item_shards).applyInArrow(match_shards, schema)

    def _scan(
        self, queries: pa.Table, items: DataFrame, kernel: _Kernel, schema: StructType
    ) -> DataFrame:
        """Broadcast the queries and scan the items. Filtering on probed cells prunes a table sorted by cell."""
        broadcast_queries = items.sparkSession.sparkContext.broadcast(queries)
        if self.cell:
            probed_cells = (
                ", ".join(
                    map(str, pc.unique(pc.list_flatten(queries["cells"])).to_pylist())
                )
                or "NULL"
            )
            items = items.where(f"{self.cell} IN ({probed_cells})")

        def match_partition(
            chunks: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_batches = (
                batch
                for chunk in chunks
                for batch in self._batches(pa.Table.from_batches([chunk]))
            )
            return kernel(broadcast_queries.value, item_batches)

        return items.mapInArrow(match_partition, schema)

    def _in_blocks(self, queries: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
        """Add `_block` to both sides, exploding each query into one row per block with the `cells` it probes there."""
        if self.cell is None:
            return {
                "query": queries.withColumn("_block", lit(0)),
                "item": items.withColumn("_block", lit(0)),
            }
        blocks = expr(
            f"explode(array_distinct(transform(cells, visited -> visited div {self.block_cells})))"
        )
        cells_in_block = expr(
            f"filter(cells, visited -> visited div {self.block_cells} = _block)"
        )
        return {
            "query": queries.withColumn("_block", blocks).withColumn(
                "cells", cells_in_block
            ),
            "item": items.withColumn(
                "_block", expr(f"{self.cell} div {self.block_cells}")
            ),
        }

    def _sharded(self, queries: DataFrame, items: DataFrame) -> list[GroupedData]:
        """Group both sides by block and shard pair. Only oversized blocks have more than one shard pair."""
        # `toDF` gives the columns new expression IDs, which avoids ambiguity when matching a table against itself.
        sides = self._in_blocks(
            queries.toDF(*queries.columns), items.toDF(*items.columns)
        )
        tagged = [
            df.selectExpr("_block", f"'{side}' AS side") for side, df in sides.items()
        ]
        oversized_blocks = broadcast_if_small(
            tagged[0]
            .union(tagged[1])
            .groupBy("_block")
            .agg(
                *(
                    expr(
                        f"ceil(count_if(side = '{side}') / {self.shard_rows}) AS _{side}_shards"
                    )
                    for side in sides
                )
            )
            .where("_query_shards > 1 OR _item_shards > 1")
        )
        shard_keys = {"query": self.query_columns[0], "item": ", ".join(self.item_key)}
        return [
            sides[this_side]
            .join(oversized_blocks, "_block", "left")
            .selectExpr(
                "* EXCEPT (_query_shards, _item_shards)",
                f"pmod(xxhash64({shard_keys[this_side]}), greatest(_{this_side}_shards, 1)) AS _{this_side}_shard",
                f"explode(sequence(0, greatest(_{other_side}_shards, 1) - 1)) AS _{other_side}_shard",
            )
            .groupBy("_block", "_query_shard", "_item_shard")
            for this_side, other_side in (("query", "item"), ("item", "query"))
        ]


def _collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df`, or return None if it exceeds the row or byte limit. Executors stop at the first excess row."""
    window = Window.partitionBy(spark_partition_id()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_size = df.limit(max_rows + 1).withColumn("_own", estimate_row_bytes(df))
    with_running_total = with_size.withColumn("_total", F.sum("_own").over(window))
    table = with_running_total.where(
        col("_total") - col("_own") <= _BROADCAST_BYTES
    ).toArrow()
    within_limits = (
        len(table) <= max_rows
        and (pc.max(table["_total"]).as_py() or 0) <= _BROADCAST_BYTES
    )
    return (
        table.drop_columns(["_own", "_total"]).combine_chunks()
        if within_limits
        else None
    )


def _keep_best_per_group(scores: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Keep each row's first maximum in every column group and mask the other scores with `-inf`.

    Groups must be contiguous, and `group_ids` must number them consecutively from 0.
    """
    group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    quantized = quantize_scores(scores)
    columns = np.arange(len(group_ids))
    is_best = (
        quantized == np.maximum.reduceat(quantized, group_starts, axis=1)[:, group_ids]
    )
    first_best = np.minimum.reduceat(
        np.where(is_best, columns, len(group_ids)), group_starts, axis=1
    )
    return np.where(first_best[:, group_ids] == columns, scores, -np.inf)
