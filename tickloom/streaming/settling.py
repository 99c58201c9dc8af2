"""Buffers that restore a streaming source's arrival order before a step processes it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from tickloom.functions.clock import MICROSECOND, epoch_micros, epoch_micros_sql
from tickloom.market.progress import IDLE_TIMEOUT
from tickloom.sources.store import SERIAL, Commit, Store, Table, below
from tickloom.sources.tables import SCHEMAS
from tickloom.sources.topics import TOPIC_PARTITIONS
from tickloom.streaming.runner import Step


@dataclass(frozen=True)
class Settled:
    """Wrap a step so it receives batches in arrival order, with rows of the same arrival time kept together.

    The source may split or interleave these rows across micro-batches. Rows of input table `source`
    are buffered in the store until a row is read whose `arrival` time is more than `wait` later.
    Rows that remain buffered are not reread or rewritten.
    """

    step: Step
    source: str
    arrival: str
    wait: timedelta = timedelta(0)

    @property
    def _waiting(self) -> Table:
        return Table(
            f"waiting_{self.source}",
            SCHEMAS[self.source],
            spans={SERIAL: epoch_micros_sql(self.arrival)},
        )

    def __call__(self, commit: Commit, batch_df: DataFrame) -> None:
        progress_micros = self._reached(commit, commit.cache(batch_df))
        if progress_micros is None:
            commit.append(self._waiting, batch_df)
            return
        watermark = progress_micros - self.wait // MICROSECOND
        candidates_df = commit.read(self._waiting, serial=below(watermark)).unionByName(
            batch_df
        )
        commit.replace(
            self._waiting,
            candidates_df.filter(epoch_micros(self.arrival) >= watermark),
            serial=below(watermark),
        )
        self.step(commit, candidates_df.filter(epoch_micros(self.arrival) < watermark))

    def flush(self, store: Store) -> None:
        """Process all remaining buffered rows. Call only after the input has permanently ended."""

        def drain_buffer(commit: Commit) -> None:
            if commit.folders(self._waiting):
                buffered_df = commit.read(self._waiting)
                commit.replace(self._waiting, buffered_df.limit(0))
                self.step(commit, buffered_df)

        store.apply(drain_buffer)

    def _reached(self, commit: Commit, batch_df: DataFrame) -> int | None:
        """Return the arrival time, in epoch microseconds, up to which the source has been read."""
        max_buffered_time = lit(commit.greatest_serial(self._waiting))
        return batch_df.agg(
            greatest(F.max(epoch_micros(self.arrival)), max_buffered_time)
        ).first()[0]


@dataclass(frozen=True)
class PartitionAlignedBuffer(Settled):
    """An `Settled` that buffers a topic's records until its slowest partition catches up.

    A partition, including any of the expected `partitions` not yet seen, stops holding back the
    watermark once the others advance by more than `idle` without a record from it. It is never
    treated as idle until it has been read up to its offset in `ends`.
    """

    source: str = "tick_records"
    arrival: str = "record_time"
    partitions: int = TOPIC_PARTITIONS
    idle: timedelta = IDLE_TIMEOUT
    ends: Mapping[int, int] = field(default_factory=dict)

    def _reached(self, commit: Commit, batch_df: DataFrame) -> int | None:
        batch_progress = (
            batch_df.groupBy("partition_no")
            .agg(F.max(epoch_micros(self.arrival)), F.max("record_offset"))
            .collect()
        )
        if not batch_progress:
            return None
        partition_states = commit.marks.setdefault("partitions_read", {})
        for partition_no, arrival_time, offset in batch_progress:
            previous_state = partition_states.get(str(partition_no), {})
            partition_states[str(partition_no)] = {
                "time": max(arrival_time, previous_state.get("time", arrival_time)),
                "offset": offset,
            }
        max_arrival_time = max(
            state["time"] for state in partition_states.values() if "time" in state
        )
        for partition_no in (
            *range(self.partitions),
            *self.ends,
            *list(partition_states),
        ):
            partition_states.setdefault(str(partition_no), {"offset": -1}).setdefault(
                "heard", max_arrival_time
            )
        active_partition_times = [
            state.get("time")
            for partition_no, state in partition_states.items()
            if max_arrival_time - state["heard"] <= self.idle // MICROSECOND
            or state["offset"] < self.ends.get(int(partition_no), -1)
        ]
        return None if None in active_partition_times else min(active_partition_times)
