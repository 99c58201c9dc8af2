"""Store maintenance jobs. They are safe to run while a stream writes to the store."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lit,
    pmod,
    regexp_extract,
)

from tickloom.functions.clock import datetime_to_micros, timestamp_literal
from tickloom.jobs.documents import (
    INDEXED_CHUNKS,
    OBJECT_BODIES,
    current_chunks,
    current_objects,
)
from tickloom.market.bars import BAR_KEY
from tickloom.sources.catalog import ANOMALIES, BARS
from tickloom.sources.store import Commit, Store, Table, below

TARGET_FILE_BYTES = 128 << 20


class DayFileStats(NamedTuple):
    """File count and total size in bytes of one day partition."""

    count: int
    size: int

    def wanted(self, target_bytes: int) -> int:
        """Return the target file count, or the current count if the mean size is within a factor of 2 of the target."""
        ideal_count = self.size / target_bytes
        return (
            self.count
            if math.ceil(ideal_count / 2) <= self.count <= math.ceil(2 * ideal_count)
            else math.ceil(ideal_count)
        )


def day_partition_column(table: Table) -> str:
    """Return the name of the table's day partition column."""
    return next(iter(table.partitions))


def file_stats_by_day(store: Store, table: Table) -> dict[str, DayFileStats]:
    """Return file statistics for each day partition by listing the table's current folders."""
    folders = [
        store.root / folder for folder in store.snapshot().written_folders(table)
    ]
    if not folders:
        return {}
    day_col = regexp_extract("path", f".*/{day_partition_column(table)}=([^/]*)/", 1)
    daily_stats = (
        store.spark.read.format("binaryFile")
        .load(folders)
        .groupBy(day_col)
        .agg(F.count("*"), F.sum("length"))
    )
    return {
        day: DayFileStats(count, size) for day, count, size in daily_stats.collect()
    }


def compact_days(store: Store, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the bar and anomaly day partitions whose file sizes are far from the target. Rows are unchanged.

    Merged files compress better, so each rewritten partition is measured again and may be compacted further.
    """
    for table in (BARS, ANOMALIES):
        daily_stats = file_stats_by_day(store, table).items()
        plan = {
            day: stats.wanted(target_bytes)
            for day, stats in daily_stats
            if stats.wanted(target_bytes) != stats.count
        }
        while plan:
            _rewrite_days(store, table, plan)
            daily_stats = [
                (day, stats)
                for day, stats in file_stats_by_day(store, table).items()
                if day in plan
            ]
            plan = {
                day: stats.wanted(target_bytes)
                for day, stats in daily_stats
                if stats.wanted(target_bytes) < plan[day]
            }


def _rewrite_days(store: Store, table: Table, file_counts: dict[str, int]) -> None:
    partition_col = day_partition_column(table)
    day_index = (
        array_position(
            lit(list(file_counts)), expr(table.partition_sql(partition_col))
        ).cast("int")
        - 1
    )
    offsets = list(accumulate(file_counts.values(), initial=0))
    partition_id = get(lit(offsets), day_index) + pmod(
        F.hash(*table.columns), get(lit(list(file_counts.values())), day_index)
    )

    def repartition_by_file(df: DataFrame) -> DataFrame:
        return df.repartitionById(offsets[-1], partition_id)

    store.apply(
        lambda commit: commit.merge(
            table,
            commit.written_folders(table, **{partition_col: file_counts.keys()}),
            repartition_by_file,
        )
    )


def expire_bars(live: Store, archive: Store, cutoff: datetime) -> None:
    """Move bars and anomalies whose window starts before `cutoff` to an archive store.

    The archive is committed first, then bars and anomalies are deleted from the live store atomically.
    If the job fails between the two commits, a rerun finds the rows already archived and only deletes them.
    """
    if live.root.location == archive.root.location:
        raise ValueError("The archive must be another store")
    time_filter = {"bar_time": below(datetime_to_micros(cutoff))}
    is_expired = col("window_start") < timestamp_literal(cutoff)

    def archive_expired(commit: Commit) -> None:
        if commit.folders(BARS, **time_filter) or commit.folders(
            ANOMALIES, **time_filter
        ):
            bars = commit.read(BARS, **time_filter)
            anomalies = commit.read(ANOMALIES, **time_filter)
            archive.apply(
                lambda archive_commit: _write_to_archive(
                    archive_commit,
                    bars.filter(is_expired),
                    anomalies.filter(is_expired),
                )
            )
            commit.replace(BARS, bars.filter(~is_expired), **time_filter)
            commit.replace(ANOMALIES, anomalies.filter(~is_expired), **time_filter)

    live.apply(archive_expired)


def _write_to_archive(archive: Commit, bars: DataFrame, anomalies: DataFrame) -> None:
    """Upsert bars and insert missing anomalies. A bar rebuilt after it expired replaces its archived version."""
    days = BARS.partitions_of(bars, "bar_day")
    unchanged_bars = archive.read(BARS, bar_day=days).join(
        bars, list(BAR_KEY), "left_anti"
    )
    archive.replace(BARS, unchanged_bars.unionByName(bars), bar_day=days)
    archive.append_absent(
        ANOMALIES,
        anomalies,
        ["id"],
        detected_day=ANOMALIES.partitions_of(anomalies, "detected_day"),
    )


def drop_replaced_documents(store: Store) -> None:
    """Rewrite the object bodies and the live index to remove versions superseded by later puts."""

    def rewrite(commit: Commit) -> None:
        for table, read_current in (
            (OBJECT_BODIES, current_objects),
            (INDEXED_CHUNKS, current_chunks),
        ):
            if commit.has(table):
                commit.replace(table, read_current(commit))

    store.apply(rewrite)


def find_unreferenced_folders(store: Store) -> list[str]:
    """Return the folders that the latest commit does not reference.

    Nothing is deleted: only the store's owner knows when all readers of older commits have finished,
    and whether a job is still writing to one of these folders.
    """
    snapshot = store.snapshot()
    referenced = {
        "/".join(folder.split("/")[:2])
        for table in snapshot.tables()
        for folder in snapshot.folders(table)
    }
    existing = (
        folder
        for table in snapshot.tables()
        for folder in store.root.matching(f"{table.name}/*")
    )
    return [store.root / folder for folder in existing if folder not in referenced]
