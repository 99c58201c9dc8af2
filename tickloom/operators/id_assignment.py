"""Assignment of unique, time-ordered IDs without a shared counter or a wall clock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tickloom.functions.ids import pack_id
from tickloom.operators.ordered import with_row_numbers, with_running_max

PRODUCER = ("datacenter_id", "machine_id")

_BLOCK_ROWS = 100_000


def with_time_ordered_ids(
    df: DataFrame,
    output_col: str,
    earliest_slot: Column,
    order_by: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Add deterministic IDs as `output_col` to a DataFrame with `datacenter_id` and `machine_id` columns.

    Each producer's rows are sorted by `order_by`, which must be unique. A row's slot is the greater
    of its `earliest_slot` and the previous row's slot + 1. This recurrence equals the row number
    plus the running maximum of (earliest slot - row number), so IDs are assigned in parallel even
    for a producer whose clock is stuck.

    Pass a known upper bound on the row count as `max_rows` to skip extra passes when the batch fits in one block.
    """
    row_number = col("_number")
    if max_rows is not None and max_rows <= _BLOCK_ROWS:
        producer_window = Window.partitionBy(*PRODUCER).orderBy(*order_by)
        numbered = df.withColumn("_number", F.row_number().over(producer_window))
        with_offset = numbered.withColumn(
            "_lead", F.max(earliest_slot - row_number).over(producer_window)
        )
    else:
        numbered = with_row_numbers(df, "_number", [*PRODUCER, *order_by])
        block = expr(f"_number div {_BLOCK_ROWS}")
        with_offset = with_running_max(
            numbered,
            {"_lead": earliest_slot - row_number},
            PRODUCER,
            block,
            [row_number],
        )
    packed_id = pack_id(row_number + col("_lead"), *map(col, PRODUCER))
    return with_offset.withColumn(output_col, packed_id).drop("_number", "_lead")
