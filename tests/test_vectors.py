"""Check approximate and model-based vector jobs against brute-force results."""

import numpy as np
import pytest

from tests.build import (
    clustered_vectors,
    directions,
    collect_sorted_rows,
    vector,
    make_df_with_invalid_vectors,
)
from tickloom.functions.vectors import DIMENSIONS
from tickloom.plans.search import (
    approx_related_chunks,
    approx_vector_search,
    diverse_search,
)
from tickloom.plans.vectors import vector_clusters, vector_pca, vector_quantize
from tickloom.retrieval.cell_index import build_index
from tickloom.retrieval.search import find_nearest_chunks, select_searchable


@pytest.fixture(scope="module")
def embeddings():
    """Return a corpus in which a third of the rows are duplicates of one vector."""
    vectors = clustered_vectors(1200, subjects=20)
    vectors[::3] = vectors[0]
    return vectors


@pytest.fixture(scope="module")
def chunks(embeddings):
    return make_df_with_invalid_vectors("stored_chunks", embeddings)


def recall_at_k(rows, scores, k):
    """Validate the result rows and return the fraction that are in their query's exact top k."""
    query_ids, ranks, ids, similarities = (
        np.reshape(column, (len(scores), k)) for column in zip(*rows)
    )
    assert (query_ids.T == np.arange(len(scores))).all() and (
        ranks == np.arange(1, k + 1)
    ).all()
    assert (np.diff(similarities) <= 0).all() and (np.diff(np.sort(ids)) > 0).all()
    np.testing.assert_allclose(similarities, scores[query_ids, ids], atol=1e-12)
    return (similarities >= np.sort(scores)[:, [-k]] - 1e-6).mean()


def test_similarity_ignores_magnitude_and_breaks_ties_by_lowest_id():
    vectors = np.array(
        [vector(-1), vector(2), vector(1), vector(1, 1), vector(0, 1)], np.float32
    )
    result_df = find_nearest_chunks(
        make_df_with_invalid_vectors("search_questions", vectors[[2]]),
        make_df_with_invalid_vectors("stored_chunks", vectors),
        k=9,
    )
    assert collect_sorted_rows(result_df, "rank", "id", "round(similarity, 4)") == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 0.7071),
        (4, 4, 0),
        (5, 0, -1),
    ]


def test_diverse_search_matches_greedy_mmr_reference(run_on, embeddings, chunks):
    query_vectors = np.vstack(
        [clustered_vectors(15, subjects=20, seed=1), embeddings[0] + 0.1]
    )
    unit_vectors = directions(embeddings)
    expected = []
    for question_id, scores in enumerate(directions(query_vectors) @ unit_vectors.T):
        nearest_id, *candidates = sorted(
            range(len(unit_vectors)), key=lambda i: (-round(scores[i], 9), i)
        )[:20]
        selected = [nearest_id]
        for _ in range(4):
            mmr_scores = {
                i: round(
                    scores[i] / 2 - max(unit_vectors[selected] @ unit_vectors[i]) / 2, 9
                )
                for i in sorted({*candidates} - {*selected})
            }
            selected.append(max(mmr_scores, key=mmr_scores.get))
        expected += [
            (question_id, rank, i, pytest.approx(scores[i]))
            for rank, i in enumerate(selected, start=1)
        ]
    questions_df = make_df_with_invalid_vectors("search_questions", query_vectors)
    assert (
        collect_sorted_rows(
            run_on(diverse_search, search_questions=questions_df, stored_chunks=chunks)
        )
        == expected
    )


def test_approx_search_meets_recall_target_for_unseen_queries(
    run_on, embeddings, chunks
):
    query_vectors = clustered_vectors(60, subjects=20, seed=2)
    questions_df = make_df_with_invalid_vectors("search_questions", query_vectors)
    rows = collect_sorted_rows(
        run_on(
            approx_vector_search, search_questions=questions_df, stored_chunks=chunks
        )
    )
    assert (
        recall_at_k(rows, directions(query_vectors) @ directions(embeddings).T, k=10)
        >= 0.9
    )


def test_related_chunks_meet_recall_target_with_duplicates(run_on, embeddings, chunks):
    scores = directions(embeddings) @ directions(embeddings).T
    np.fill_diagonal(scores, -np.inf)
    assert (
        recall_at_k(
            collect_sorted_rows(run_on(approx_related_chunks, stored_chunks=chunks)),
            scores,
            k=5,
        )
        >= 0.9
    )


def test_near_duplicates_split_across_leaves_without_increasing_beam_width(run_on):
    skewed_vectors = clustered_vectors(2400, subjects=20)
    skewed_vectors[::3] = directions(skewed_vectors[:1]) + np.random.default_rng(
        7
    ).normal(scale=7e-5, size=(800, DIMENSIONS))
    chunks_df = make_df_with_invalid_vectors("stored_chunks", skewed_vectors)
    index = build_index(select_searchable(chunks_df, "id"))
    assert (
        max(
            size
            for _, size in collect_sorted_rows(index.members.groupBy("cell").count())
        )
        < 4 * 2400**0.5
    )
    assert index.beam_for(5, 0.95) == 6
    scores = directions(skewed_vectors) @ directions(skewed_vectors).T
    np.fill_diagonal(scores, -np.inf)
    assert (
        recall_at_k(
            collect_sorted_rows(run_on(approx_related_chunks, stored_chunks=chunks_df)),
            scores,
            k=5,
        )
        >= 0.9
    )


def test_related_chunks_include_all_pairs_for_small_corpus(run_on, embeddings):
    result_df = run_on(
        approx_related_chunks,
        stored_chunks=make_df_with_invalid_vectors("stored_chunks", embeddings[:3]),
    )
    assert collect_sorted_rows(result_df, "id", "related_id") == [
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 2),
        (2, 0),
        (2, 1),
    ]


def test_quantization_error_is_within_half_a_percent(run_on, embeddings):
    vectors = np.vstack(
        [embeddings[:50], np.array([vector(3e38, -1.0), vector(-1e-44)], np.float32)]
    )
    quantized_df = run_on(
        vector_quantize,
        stored_chunks=make_df_with_invalid_vectors("stored_chunks", vectors),
    )
    _, norms, scales, codes = map(np.array, zip(*collect_sorted_rows(quantized_df)))
    expected = vectors.astype(np.float64)
    np.testing.assert_allclose(norms, np.linalg.norm(expected, axis=1))
    assert (scales > 0).all() and np.abs(codes).max() == 127
    assert (
        np.abs(codes * scales[:, None] - expected).max(axis=1)
        <= 0.005 * np.abs(expected).max(axis=1)
    ).all()


def test_clustering_converges_and_reports_distances_to_centroids(run_on, embeddings):
    full_corpus = np.vstack([embeddings, clustered_vectors(3000, subjects=40, seed=4)])
    assignments_df = run_on(
        vector_clusters,
        stored_chunks=make_df_with_invalid_vectors("stored_chunks", full_corpus),
    )
    _, labels, distances = map(np.array, zip(*collect_sorted_rows(assignments_df)))
    unit_vectors = directions(full_corpus)
    centroids = np.array(
        [unit_vectors[labels == label].mean(axis=0) for label in range(16)]
    )
    centroid_distances = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(unit_vectors)), labels], atol=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.99 and len(
        set(labels[: len(embeddings) : 3])
    ) == 1


def test_pca_returns_one_component_for_two_vectors_and_none_for_one(run_on):
    opposite_vectors = np.array([vector(1), vector(-5)], np.float32)
    single_df, pair_df = (
        run_on(
            vector_pca,
            stored_chunks=make_df_with_invalid_vectors(
                "stored_chunks", opposite_vectors[:n]
            ),
        )
        for n in (1, 2)
    )
    assert (collect_sorted_rows(single_df), collect_sorted_rows(pair_df)) == (
        [],
        [pytest.approx((1, 2, 1, 1))],
    )
