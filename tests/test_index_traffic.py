"""Tests for how often the cell index shuffles and materializes each vector."""

import pytest

from tests.build import (
    clustered_vectors,
    collect_sorted_rows,
    make_df_with_invalid_vectors,
)
from tickloom.operators.matching import Matcher
from tickloom.retrieval import cell_index
from tickloom.retrieval.search import select_searchable
from tickloom.session import cut_lineage

EMBEDDINGS = clustered_vectors(1000, subjects=20)


@pytest.fixture(scope="module")
def vectors():
    return select_searchable(
        make_df_with_invalid_vectors("stored_chunks", EMBEDDINGS), "id"
    )


def search_neighbours(index, vectors):
    neighbours_df = index.search(
        vectors.withColumnRenamed("id", "query_id"), k=3, beam=6, in_bulk=True
    )
    return collect_sorted_rows(neighbours_df, "query_id", "rank", "id")


def test_query_is_shuffled_per_sibling_leaf_group_not_per_probed_cell(
    vectors, monkeypatch
):
    original_in_blocks = Matcher._in_blocks
    shuffled_counts = []

    def spy_in_blocks(*args):
        sides = original_in_blocks(*args)
        shuffled_counts.append(sides["query"].count())
        return sides

    monkeypatch.setattr(Matcher, "_in_blocks", spy_in_blocks)
    neighbours = search_neighbours(
        cell_index.build_index(vectors, leaf_size=12, fan_out=10), vectors
    )
    assert len(neighbours) == 3 * len(EMBEDDINGS)
    assert sum(shuffled_counts) < 3 * len(EMBEDDINGS)


def test_find_related_chunks_materializes_vectors_once(vectors, monkeypatch):
    materialized_dfs = []

    def spy_cut_lineage(df):
        materialized_dfs.append(cut_lineage(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(cell_index, "cut_lineage", spy_cut_lineage)
    assert cell_index.find_related_chunks(vectors).count() == 5 * len(EMBEDDINGS)
    assert sum(
        df.count() for df in materialized_dfs if "embedding" in df.columns
    ) < 2 * len(EMBEDDINGS)


def test_levels_above_broadcast_threshold_return_same_neighbours(vectors, monkeypatch):
    index = cell_index.build_index(vectors, leaf_size=12, fan_out=5)
    expected = search_neighbours(index, vectors)
    monkeypatch.setattr(
        cell_index, "_BROADCAST_CENTRES", index.centres.filter("level <= 2").count()
    )
    assert index.depth == 3
    assert (
        search_neighbours(
            cell_index.build_index(vectors, leaf_size=12, fan_out=5), vectors
        )
        == expected
    )
