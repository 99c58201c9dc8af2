"""Helpers for starting streaming queries.

Append-only jobs use Spark's file sink. Jobs that update tables are written as a `Step`: a function
that stages one micro-batch's changes, including its own state, in a store commit. The batch ID is
saved in the same commit, so a batch that Spark replays after a failure is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.clock import HOUR, MILLISECOND
from tickloom.session import new_scratch_path
from tickloom.sources.folders import Folder
from tickloom.sources.replay import Replay
from tickloom.sources.store import Commit, Store

Step = Callable[[Commit, DataFrame], None]

# Number of micro-batches between compactions of the small folders they write.
COMPACT_EVERY = 120
# How long a running stream retains replaced folders, so readers of older snapshots can finish.
READER_GRACE_PERIOD = 6 * HOUR


def _build_writer(
    stream_df: DataFrame,
    checkpoint_path: str,
    trigger_interval: timedelta | None = None,
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every `trigger_interval`, or uses `availableNow` if it is None."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    if trigger_interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{trigger_interval // MILLISECOND} milliseconds"
    )


def start_appending(
    stream_df: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: timedelta | None = None,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start a query that appends a stream to `output_path` with exactly-once semantics."""
    return (
        _build_writer(stream_df, checkpoint_path, trigger_interval)
        .partitionBy(*partition_by)
        .start(output_path, file_format)
    )


def start_step(
    stream_df: DataFrame,
    step: Step,
    store: Store,
    checkpoint_path: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that applies `step` to the store exactly once per micro-batch, even with concurrent writers."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint: it survives restarts, and a new checkpoint resets progress.
        progress_key = f"last_batch:{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id <= store.snapshot().marks.get(progress_key, -1):
            # Already committed, but the batch must still be evaluated so Spark updates any streaming state.
            batch_df.write.format("noop").mode("append").save()
            return

        def stage_batch(commit: Commit) -> None:
            step(commit, batch_df)
            commit.marks[progress_key] = batch_id

        store.apply(stage_batch)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            store.compact()
            store.free_replaced(READER_GRACE_PERIOD)

    return (
        _build_writer(stream_df, checkpoint_path, trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )


def replay_through_step(
    df: DataFrame,
    order_by: str,
    step: Step,
    store: Store,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> Store:
    """Replay an archived table through `transform` and `step`, restarting from the checkpoint for each input batch."""
    replay = Replay(df, order_by)
    checkpoint_path = new_scratch_path(store.spark, "checkpoint")
    stream_df = transform(replay.stream) if transform else replay.stream
    for _ in replay.deliver():
        start_step(stream_df, step, store, checkpoint_path).awaitTermination()
    return store


def append_all(
    stream_df: DataFrame,
    input_batches: Iterable[int] = (0,),
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Append a stream to a scratch folder, restarting for each of `input_batches`, and read back the output."""
    spark = stream_df.sparkSession
    output_folder = Folder(spark, new_scratch_path(spark, "appended"))
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    output_folder.create()
    for _ in input_batches:
        start_appending(
            stream_df,
            output_folder.location,
            checkpoint_path,
            None,
            partition_by,
            file_format,
        ).awaitTermination()
    return spark.read.load(output_folder.location, file_format, stream_df.schema)
