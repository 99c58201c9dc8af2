"""Window computations over series that are too large for one task.

A plain window shuffles all rows of a key to one task. These operators split each series into
*blocks*, evaluate the window within the blocks in parallel, and propagate only a summary of each
block across the series. The caller supplies the block ID: any expression that is non-decreasing in
the sort order, such as the date of a timestamp, or `balanced_block_id` when that would leave block
sizes unbounded. Keys and block IDs must not be null.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tickloom.session import cut_lineage

# `monotonically_increasing_id` stores the row offset in this many low bits and the partition ID above them.
_ROW_OFFSET_BITS = 33

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 16_384
_SAMPLES_PER_BLOCK = 8
# The number of distinct values of a bigint's top 12 bits.
_MAX_RANGES = 4096


def balanced_block_id(
    df: DataFrame, series_col: str, order_by: Sequence[Column | str]
) -> Column:
    """Return a block ID that splits each large series into similarly sized blocks, regardless of time skew.

    `order_by` defines the order within a series and must be numeric and non-null. Block boundaries come
    from a fixed-size sample, drawn in one pass by taking the minimum-hash row of each hash bucket. A series
    with fewer than two boundaries is small and is not split; other rows are assigned by binary search.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(num_partitions * _BLOCKS_PER_PARTITION, _MAX_BLOCKS) * _SAMPLES_PER_BLOCK
    )
    sort_key = struct(xxhash64(series_col), *order_by)
    hashed = df.select(sort_key.alias("position")).selectExpr(
        "position", "xxhash64(position) AS hash"
    )
    sort_key_type = hashed.schema["position"].dataType
    sample = (
        hashed.groupBy(expr(f"pmod(hash, {sample_size})"))
        .agg(*(min_by(f"position.{field}", "hash") for field in sort_key_type.names))
        .collect()
    )
    boundaries = sorted(row[1:] for row in sample)[::_SAMPLES_PER_BLOCK]
    large_series = {
        f"{lower[0]}L" for lower, upper in pairwise(boundaries) if lower[0] == upper[0]
    }
    if not large_series:
        return lit(0)
    boundaries_json = json.dumps(
        [dict(zip(sort_key_type.names, boundary)) for boundary in boundaries]
    )
    block = bucket_index(
        sort_key,
        from_json(lit(boundaries_json), ArrayType(sort_key_type)),
        len(boundaries),
    )
    return coalesce(
        when(expr(f"xxhash64({series_col}) IN ({', '.join(large_series)})"), block),
        lit(0),
    )


def bucket_index(value: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the sorted `boundaries` that are less than or equal to `value`, using binary search."""
    steps = lit([2**bit for bit in reversed(range(num_boundaries.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                target >= get(boundaries, index + step - 1), index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    # Wrap the value in a one-element array so it is evaluated once rather than at every step.
    return transform(array(value), binary_search)[0]


def with_running_max(
    df: DataFrame,
    values: Mapping[str, Column | str],
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    exclusive: bool = False,
) -> DataFrame:
    """Add the running maximum of each named value within its series, ignoring nulls.

    By default, the window frame includes rows that tie in `order_by`. With `exclusive`, it includes
    only preceding rows, and `order_by` must be unique within a series.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    if exclusive:
        block_window = block_window.rowsBetween(*preceding_frame)
    series_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )

    with_block = df.withColumn("_block", block)
    prior_blocks_max = (
        with_block.groupBy(*keys, "_block")
        .agg(*(F.max(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            "_block",
            struct(*(F.max(c).over(series_window).alias(c) for c in values)).alias(
                "_carried"
            ),
        )
    )
    return (
        with_block.withColumns(
            {name: F.max(value).over(block_window) for name, value in values.items()}
        )
        .join(prior_blocks_max, [*keys, "_block"], "left")
        .withColumns({name: greatest(name, f"_carried.{name}") for name in values})
        .drop("_block", "_carried")
    )


def with_bounded_window_columns(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    before: int = 1,
    after: int = 0,
) -> DataFrame:
    """Add window columns that depend on at most `before` preceding and `after` following rows.

    `build_columns` receives the ordered window and returns the new columns by name. Interior rows are
    computed within their block. Only rows near a block boundary are shuffled again, to a second window
    over the boundary rows of the whole series. `order_by` must be unique within a series.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    series_window = Window.partitionBy(*keys).orderBy(*order_by)

    def is_near_boundary(head: int, tail: int) -> Column:
        return (row_number().over(block_window) <= head) | lead("_block", tail).over(
            block_window
        ).isNull()

    block_cols = build_columns(block_window)
    flagged = df.withColumn("_block", block).withColumns(
        {
            **block_cols,
            "_cut_short": is_near_boundary(before, after),
            "_edge": is_near_boundary(before + after, before + after),
        }
    )
    recomputed = (
        flagged.filter("_edge")
        .drop(*block_cols)
        .withColumns(build_columns(series_window))
        .filter("_cut_short")
    )
    return (
        flagged.filter("NOT _cut_short")
        .unionByName(recomputed)
        .drop("_block", "_cut_short", "_edge")
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a bigint array literal that stays a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def with_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at `first`, sorted by `order_by`, which must be unique."""
    numbered, _ = with_group_row_numbers(
        df.withColumn("_lane", lit(0)), output_col, order_by, col("_lane"), [first]
    )
    return numbered.drop("_lane")


def with_group_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_id: Column,
    starts: Sequence[int],
) -> tuple[DataFrame, list[int]]:
    """Add consecutive row numbers within each of a small number of groups; group i starts at `starts[i]`.

    The rows are range-partitioned by `order_by`, sorted and checkpointed so that a retried task
    reads the same rows. Only one count per partition and group is collected. Returns the numbered
    DataFrame and the next unused row number for each group.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(
        group_id, *order_by
    )
    indexed = cut_lineage(
        partitioned.withColumn(output_col, monotonically_increasing_id())
    )
    segment = (shiftright(output_col, _ROW_OFFSET_BITS) * len(starts) + group_id).cast(
        "int"
    )
    offsets, next_numbers = [], list(starts)
    for segment_id, min_id, count in sorted(
        indexed.groupBy(segment).agg(F.min(output_col), F.count("*")).collect()
    ):
        offsets += [0] * (segment_id - len(offsets)) + [
            next_numbers[segment_id % len(starts)] - min_id
        ]
        next_numbers[segment_id % len(starts)] += count
    return (
        indexed.withColumn(
            output_col, col(output_col) + get(long_array(offsets), segment)
        ),
        next_numbers,
    )


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the sum of `column` over all preceding rows, sorted by `order_by`, which must be unique."""
    with_block = cut_lineage(
        df.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())
    )
    totals = dict(with_block.groupBy("_block").agg(F.sum(column)).collect())
    offsets = list(
        accumulate(
            (totals.get(block, 0) for block in range(max(totals, default=0))), initial=0
        )
    )
    local_prefix_sum = F.sum(column).over(
        Window.partitionBy("_block").orderBy(*order_by)
    ) - col(column)
    return with_block.withColumn(
        output_col, get(long_array(offsets), "_block") + local_prefix_sum
    ).drop("_block")


def compute_covering_ranges(
    df: DataFrame, column: str, min_shift_bits: int, most: int = 32
) -> list[range]:
    """Return up to `most` ranges that cover all values of a bigint column and exclude its widest gaps.

    Values are bucketed by dropping their lowest `min_shift_bits` bits, or more if that yields too many buckets.
    """
    for bits in (*range(min_shift_bits, 52, 6), 52):
        buckets = (
            df.dropna(subset=column)
            .groupBy(shiftright(column, bits))
            .agg(F.min(column), F.max(column))
        )
        bounds = sorted(row[1:] for row in buckets.limit(_MAX_RANGES + 1).collect())
        if len(bounds) <= _MAX_RANGES:
            break
    gap_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )[: most - 1]
    split_points = [0, *sorted(gap_indices), len(bounds)] if bounds else []
    return [
        range(bounds[start][0], bounds[end - 1][1] + 1)
        for start, end in pairwise(split_points)
    ]
