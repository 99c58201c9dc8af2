"""Tests for streaming jobs with late data, arbitrary batch boundaries, failures and restarts."""

import itertools
import json
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.build import (
    make_arrow_table,
    at,
    make_df,
    at_minute,
    collect_sorted_rows,
    tick,
)
from tickloom.jobs.bars import apply_emissions
from tickloom.sources.replay import Replay
from tickloom.sources.tables import load_stream
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.feed import (
    ARCHIVE_PARTITIONS,
    with_record_date,
)
from tickloom.streaming.runner import append_all, start_appending


def test_archive_writes_records_exactly_once_across_restart(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    archive_dir = str(tmp_path / "archive")
    checkpoint_dir = str(tmp_path / "checkpoint")
    # The payload is synthetic and deliberately invalid UTF-8.
    records = [
        (None, None, offset, b"A", b"\xff", at_minute(1440 * offset))
        for offset in range(3)
    ]

    query = start_appending(
        with_record_date(topic.stream()),
        archive_dir,
        checkpoint_dir,
        timedelta(seconds=1),
        ARCHIVE_PARTITIONS,
    )
    for record in records[:2]:
        topic.write(make_df("tick_records", [record]), ties=["record_offset"])
        query.processAllAvailable()
    query.stop()
    topic.write(make_df("tick_records", records[2:]), ties=["record_offset"])
    start_appending(
        with_record_date(topic.stream()),
        archive_dir,
        checkpoint_dir,
        None,
        ARCHIVE_PARTITIONS,
    ).awaitTermination()

    archived_rows = collect_sorted_rows(
        spark.read.parquet(archive_dir),
        "day(record_date)",
        "record_key",
        "record_value",
    )
    assert archived_rows == [(day, b"A", b"\xff") for day in (10, 11, 12)]


def test_replay_delivers_all_rows_in_order_with_ties_in_same_batch(tmp_path):
    positions = [*[7] * 30, *range(60)]
    replay = Replay(
        make_df("position bigint", [(value,) for value in positions]),
        "position",
        deliveries=4,
    )
    batches = []
    for _ in replay.deliver():
        writer = replay.stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path)
        ).awaitTermination()
    assert len(batches) == 4
    assert [value for batch in batches for (value,) in batch] == sorted(positions)
    assert all(
        prev_batch[-1] < next_batch[0]
        for prev_batch, next_batch in itertools.pairwise(batches)
    )


def test_replay_delivers_requested_number_of_batches(spark):
    assert (
        len(
            list(
                Replay(
                    spark.range(900, numPartitions=1), "id", deliveries=300
                ).deliver()
            )
        )
        == 300
    )


def test_load_stream_ignores_same_named_files_in_subfolders(spark, tmp_path):
    (tmp_path / "backup").mkdir()
    for folder in (tmp_path, tmp_path / "backup"):
        pq.write_table(
            make_arrow_table("ticks", [tick(1, folder.name, 1.0, "13:00")]),
            folder / "ticks.parquet",
        )
    assert collect_sorted_rows(
        append_all(load_stream(spark, str(tmp_path), "ticks")), "symbol"
    ) == [(tmp_path.name,)]
