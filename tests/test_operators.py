"""Tests comparing the skew-resistant operators with naive reference implementations."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from tests.build import clustered_vectors, directions, make_df, collect_sorted_rows
from tickloom.operators.components import connected_components
from tickloom.operators.groups import (
    exact_median,
    salted_left_join,
    with_group_aggregates,
)
from tickloom.operators.id_assignment import with_time_ordered_ids
from tickloom.operators.matching import Matcher
from tickloom.operators.ordered import (
    balanced_block_id,
    with_bounded_window_columns,
    with_row_numbers,
    with_running_max,
)
from tickloom.operators.totals import tree_sum_batches
from tickloom.retrieval.search import cosine

SERIES_WINDOW_SQL = "OVER (PARTITION BY key ORDER BY place"


@pytest.fixture(scope="module")
def series():
    """Build a skewed DataFrame of one long series and several short ones, with gaps, nulls and duplicate values."""
    rng = random.Random(1)
    lengths = {"hot": 600, "thin": 25, "pair": 2, "single": 1}
    rows = [
        (
            key,
            position,
            rng.choice([None, 5.0, rng.gauss(position / 100, 2), rng.gauss(0, 9)]),
        )
        for key, length in lengths.items()
        for position in rng.sample(range(-500, 500), length)
    ]
    return make_df("key string, place bigint, value double", rows)


def test_running_max_spans_block_boundaries(series):
    block_id = expr("floor(place / 40)")
    exclusive_df = with_running_max(
        series, {"top": "value"}, ["key"], block_id, ["place"], exclusive=True
    )
    reference_sql = f"max(value) {SERIES_WINDOW_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    assert collect_sorted_rows(
        exclusive_df, "key", "place", "top"
    ) == collect_sorted_rows(series, "key", "place", reference_sql)

    tied_df = series.withColumn("place", expr("floor(place / 8)"))
    inclusive_df = with_running_max(
        tied_df, {"top": "value"}, ["key"], block_id, ["place"]
    )
    assert collect_sorted_rows(
        inclusive_df, "key", "place", "top"
    ) == collect_sorted_rows(
        tied_df, "key", "place", f"max(value) {SERIES_WINDOW_SQL})"
    )


@pytest.mark.parametrize(
    ("before", "after", "block_size"), [(1, 0, 50), (3, 2, 4), (3, 2, 15), (0, 4, 60)]
)
def test_bounded_window_spans_block_boundaries(series, before, after, block_size):
    def build_window_columns(window):
        return {
            "nearby": collect_list("place").over(window.rowsBetween(-before, after))
        }

    result_df = with_bounded_window_columns(
        series,
        build_window_columns,
        ["key"],
        expr(f"floor(place / {block_size})"),
        ["place"],
        before,
        after,
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        series.withColumns(
            build_window_columns(Window.partitionBy("key").orderBy("place"))
        )
    )


def test_balanced_blocks_split_hot_key_with_identical_timestamps(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 100) AS key", "IF(id % 3 = 0, 7, id) AS time", "id"
    )
    blocked_df = df.withColumn("block", balanced_block_id(df, "key", ["time", "id"]))
    assert (
        max(size for *_, size in blocked_df.groupBy("key", "block").count().collect())
        < 3000
    )
    order_check_df = blocked_df.selectExpr(
        "block < lag(block) OVER (PARTITION BY key ORDER BY time, id) AS falls"
    )
    assert order_check_df.filter("falls").count() == 0


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(0, 900_000, 3).selectExpr("id", "xxhash64(id) AS ballast")
    numbered_df = with_row_numbers(df, "number", ["id"], first=-2)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(
        numbered_df, "count(*)", "count_if(number != id / 3 - 2)"
    ) == [(300_000, 0)]
    assert with_row_numbers(df.limit(0), "number", ["id"]).collect() == []


def test_group_aggregates_are_joined_to_every_row(series):
    expected = collect_sorted_rows(series, "*", "min(place) OVER (PARTITION BY key)")
    min_position = F.min("place").alias("first")
    assert (
        collect_sorted_rows(
            with_group_aggregates(series, ["key"], [min_position], "place")
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            salted_left_join(
                series, series.groupBy("key").agg(min_position), ["key"], "place"
            )
        )
        == expected
    )


def test_medians_are_exact_beyond_sketch_accuracy():
    rng = random.Random(2)
    groups = {
        size: [rng.expovariate(1) for _ in range(size)]
        for size in (1, 2, 3, 4, 9_999, 60_000)
    }
    groups[0] = [1.0, 1.0, 1.0, 7.0]
    df = make_df(
        "key int, value double",
        [(key, value) for key, values in groups.items() for value in [*values, None]],
    )
    medians = dict(
        collect_sorted_rows(
            exact_median(df, "median", "value", ["key"], spread_by="value")
        )
    )
    assert medians == pytest.approx(
        {key: statistics.median(values) for key, values in groups.items()}, rel=1e-15
    )


@pytest.mark.parametrize("at_most", [None, 6000], ids=["in blocks", "in one window"])
def test_id_sequence_overflows_into_next_millisecond(at_most):
    milliseconds = [0] * 5000 + [1] * 10 + [5]
    rows = [(1, 1, ms, number) for number, ms in enumerate(milliseconds)] + [
        (31, 2, 0, -1)
    ]
    quotes_df = make_df(
        "datacenter_id int, machine_id int, ms bigint, number int", rows
    )
    result_df = with_time_ordered_ids(
        quotes_df, "id", col("ms") * 4096, ["ms", "number"], at_most
    )
    slots = [*range(5010), 5 * 4096]
    expected = [
        (number, (slot // 4096 << 22) + (1 << 17) + (1 << 12) + slot % 4096)
        for number, slot in enumerate(slots)
    ]
    assert collect_sorted_rows(result_df, "number", "id") == [
        (-1, (31 << 17) + (2 << 12)),
        *expected,
    ]


@pytest.mark.parametrize(
    "task_edges", [60, 10_000], ids=["contracted first", "in one task"]
)
def test_connected_components_handles_long_chains(task_edges):
    chain = random.Random(3).sample(range(100), 100)
    star = range(200, 240)
    edges = [
        *zip(chain, chain[1:]),
        *((220, node) for node in star),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        make_df("node int, neighbour int", edges), task_edges
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(chain),
        set(star),
        {300, 301},
        {400},
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, {"broadcast_rows": 5, "shard_rows": 250}],
    ids=["broadcast", "sharded"],
)
def test_matcher_agrees_with_brute_force_scoring(limits):
    item_vectors = clustered_vectors(900, 5)
    query_vectors = clustered_vectors(520, 5, seed=1)
    item_vectors[::3] = query_vectors[0]
    items_df = make_df(
        "doc int, id int, embedding array<float>",
        [(i % 7, i, embedding) for i, embedding in enumerate(item_vectors)][::-1],
    )
    probed_cells = [
        list(range(i % 9, 9, i % 4 + 1))[: i % 5] for i in range(len(query_vectors))
    ]
    queries_df = make_df(
        "query int, embedding array<float>, cells array<int>",
        list(zip(range(len(query_vectors)), query_vectors, probed_cells)),
    )
    scores = np.round(directions(query_vectors) @ directions(item_vectors).T, 9)
    item_ids = np.arange(len(item_vectors))

    def build_expected_top_k(rank_items):
        return [
            (query, rank, item_id)
            for query in range(len(query_vectors))
            for rank, item_id in enumerate(rank_items(query)[:3], start=1)
        ]

    def get_best_item_per_doc(query):
        order = np.lexsort((item_ids, item_ids % 7, -scores[query]))
        return order[np.sort(np.unique(order % 7, return_index=True)[1])]

    matcher = Matcher(cosine, ["query"], ["id"], **limits)
    ranked_ids = np.argsort(-scores, axis=1, kind="stable")
    assert collect_sorted_rows(
        matcher.best(queries_df, items_df, 3), "query", "rank", "id"
    ) == build_expected_top_k(ranked_ids.__getitem__)
    assert collect_sorted_rows(
        matcher.above(queries_df, items_df, 0.97), "query", "id"
    ) == list(zip(*np.nonzero(scores >= 0.97)))
    doc_matches_df = Matcher(cosine, ["query"], ["doc", "id"], **limits).best_groups(
        queries_df, items_df, 3
    )
    assert collect_sorted_rows(
        doc_matches_df, "query", "rank", "id"
    ) == build_expected_top_k(get_best_item_per_doc)
    expected_cell_matches = build_expected_top_k(
        lambda query: ranked_ids[query][
            np.isin(ranked_ids[query] % 7, probed_cells[query])
        ]
    )
    for cells_per_block in (1, 3):
        cell_matches_df = Matcher(
            cosine, ["query"], ["id"], cell="doc", block_cells=cells_per_block, **limits
        ).best(queries_df, items_df, 3)
        assert (
            collect_sorted_rows(cell_matches_df, "query", "rank", "id")
            == expected_cell_matches
        )


def test_sharded_matcher_supports_self_join():
    items_df = make_df(
        "id int, embedding array<float>", list(enumerate(clustered_vectors(40, 5)))
    ).checkpoint()
    matcher = Matcher(cosine, ["query"], ["id"], broadcast_rows=0, shard_rows=25)
    matches_df = matcher.best(items_df.withColumnRenamed("id", "query"), items_df, 1)
    assert collect_sorted_rows(matches_df, "query", "id") == [(i, i) for i in range(40)]


def test_tree_sum_handles_many_partitions_and_empty_input(spark):
    def count_and_sum(batch):
        return np.array([[len(batch), batch["id"].to_numpy().sum()]])

    assert tree_sum_batches(
        spark.range(0, 50, 1, 40), count_and_sum, (1, 2)
    ).tolist() == [[50, 1225]]
    assert tree_sum_batches(spark.range(0), count_and_sum, (1, 2)).tolist() == [[0, 0]]
