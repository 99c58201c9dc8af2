"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from tickloom.operators.groups import broadcast_if_small
from tickloom.plans import all_queries


@pytest.fixture
def plan_of(spark, tiny_data_dir, capsys):
    def explain(name):
        all_queries()[name](spark, tiny_data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_bars_use_pruned_scan_partial_aggregation_and_single_shuffle(plan_of):
    plan = plan_of("anomaly_detect")
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "partial_min" in plan
    assert re.search(r"PushedFilters: .*LessThan\(price", plan)
    assert "volume" not in plan and "Python" not in plan


def test_search_encodes_each_chunk_once(plan_of):
    assert len(re.findall(r"\) ArrowEvalPython", plan_of("semantic_search"))) == 1


def test_range_filter_is_pushed_down_to_both_scans(plan_of):
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(window_start",
                plan_of("bar_range_scan"),
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["latest_bars", "latest_anomalies", "dashboard_refresh"]
)
def test_latest_row_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["vector_topk", "semantic_search", "hybrid_search"])
def test_top_k_limits_rows_before_shuffle_and_avoids_joins(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"row_number\(\), \d+, Partial", plan)
    assert "Join" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["bad_tick_spikes"])
def test_block_boundaries_reuse_block_shuffle(spark, tiny_data_dir, capsys, name):
    result_df = all_queries()[name](spark, tiny_data_dir)
    result_df.collect()
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_broadcast_hint_is_applied_only_within_size_limit(spark, capsys):
    for width, expect_broadcast in ((10, True), (1000, False)):
        df = spark.range(10).selectExpr("id", f"array(repeat('x', {width})) AS texts")
        broadcast_if_small(df, max_bytes=1000).explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast
