"""Tests for compaction, retention, and data skipping in lookups and batches over a long history."""

from pathlib import Path

import pytest

from tests.build import bars, make_df, collect_sorted_rows
from tickloom.jobs.bars import apply_emissions, backfill
from tickloom.jobs.maintenance import compact_days, expire_bars
from tickloom.jobs.setup import initialize_store
from tickloom.operators.ordered import compute_covering_ranges
from tickloom.plans.upkeep import store_compaction
from tickloom.sources.tables import load

DAY = 24 * 60


def test_compaction_writes_one_file_per_day_and_preserves_rows(spark, data_dir):
    result_df = store_compaction(spark, data_dir)
    assert collect_sorted_rows(
        result_df, "max(files_after)", "max(files_before) > 1", "min(day_bytes) > 0"
    ) == [(1, True, True)]
    for name, time_col in (("bars", "created_at"), ("anomalies", "detected_at")):
        source_df = load(spark, data_dir, f"stored_{name}")
        compacted_df = result_df.filter(result_df.table_name == name).withColumnRenamed(
            "written_at", time_col
        )
        assert collect_sorted_rows(
            compacted_df, *source_df.columns
        ) == collect_sorted_rows(source_df)


def test_covering_ranges_exclude_largest_gaps(spark):
    values_df = make_df(
        "value bigint",
        [(value,) for value in (-(2**63), 0, 5, 900, 1000, None, 2**63 - 1)],
    )
    ranges = compute_covering_ranges(values_df, "value", 4, most=3)
    assert ranges == [range(-(2**63), 1 - 2**63), range(1001), range(2**63 - 1, 2**63)]
    assert compute_covering_ranges(spark.range(10_000), "id", 0, most=1) == [
        range(10_000)
    ]
