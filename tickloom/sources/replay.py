"""Replay an archived table as a stream, ordered by a given column."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx

from tickloom.functions.clock import epoch_micros
from tickloom.operators.ordered import bucket_index, long_array
from tickloom.operators.sizes import estimate_row_bytes
from tickloom.session import new_scratch_path
from tickloom.sources.folders import Folder

BYTES_PER_DELIVERY = 8 << 30


class Replay:
    """A file stream that replays rows in ascending slices of `order_col`, a timestamp or numeric column.

    Rows with the same `order_col` value are delivered together. `deliveries` is the target number of
    slices. It defaults to one per `BYTES_PER_DELIVERY` of data, with a minimum of two.
    """

    def __init__(self, df: DataFrame, order_col: str, deliveries: int | None = None):
        spark = df.sparkSession
        self._rows = df
        self._position = (
            epoch_micros(order_col)
            if dict(df.dtypes)[order_col] == "timestamp_ntz"
            else col(order_col)
        )
        self._deliveries = deliveries
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        Folder(spark, self._folder / "inbox").create()
        self.stream = spark.readStream.schema(df.schema).parquet(
            self._folder / "inbox", recursiveFileLookup=True
        )

    def deliver(self) -> Iterator[int]:
        """Publish one slice to the stream's input directory per iteration and yield its number."""
        self._rows.withColumn("slice", self._slice_no()).write.parquet(
            self._folder / "waiting", partitionBy="slice"
        )
        for slice_no in sorted(
            int(name.rpartition("=")[2])
            for name in self._folder.matching("waiting/slice=*")
        ):
            self._folder.publish(f"waiting/slice={slice_no}", f"inbox/{slice_no}")
            yield slice_no

    def _slice_no(self) -> Column:
        num_slices = self._deliveries
        if num_slices is None:
            total_bytes = (
                self._rows.agg(F.sum(estimate_row_bytes(self._rows))).first()[0] or 0
            )
            num_slices = max(math.ceil(total_bytes / BYTES_PER_DELIVERY), 2)
        probabilities = expr(
            f"array({', '.join(f'{i / num_slices}D' for i in range(num_slices))})"
        )
        quantiles = self._rows.agg(
            percentile_approx(self._position, probabilities, max(1000, 10 * num_slices))
        ).first()[0]
        boundaries = sorted(set((quantiles or [])[1:]))
        return (
            bucket_index(self._position, long_array(boundaries), len(boundaries))
            if boundaries
            else lit(0)
        )
