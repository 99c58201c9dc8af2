"""Check search queries against hand-computed results. All texts, including the malformed one, are synthetic."""

from pytest import approx

from tests.build import make_df, at_minute, collect_sorted_rows, vector
from tickloom.plans import search


def test_semantic_search_uses_only_current_valid_texts_and_breaks_ties_by_path_and_position(
    run_on,
):
    uploads = [
        ("A", b"red"),
        ("A", b"red\xff"),
        ("a", b"Red"),
        ("B", b" . red fox .RED. red"),
        ("B", None),
    ]
    objects_df = make_df(
        "text_objects", [(i, *upload, at_minute(0)) for i, upload in enumerate(uploads)]
    )
    questions_df = make_df(
        "search_questions", [(1, "red?"), (2, "FOX"), (3, "?"), (4, None)]
    )
    assert collect_sorted_rows(
        run_on(
            search.semantic_search,
            text_objects=objects_df,
            search_questions=questions_df,
        )
    ) == [
        (1, 1, "B", 1, "RED", 1),
        (1, 2, "B", 2, "red", 1),
        (2, 1, "B", 0, "red fox", approx(0.5**0.5)),
        (2, 2, "B", 1, "RED", 0),
    ]


def test_hybrid_search_sums_reciprocal_ranks_and_keeps_hits_from_either_ranking(run_on):
    chunks = [
        (1, "fox and many other words", vector(1.0)),
        (2, "Fox", vector(1.0, 1.0)),
        (3, None, vector(-1.0)),
    ]
    chunks += [(4, "fox and many other long words", None), (5, "hen", vector())]
    questions_df = make_df(
        "search_questions",
        [(1, "fox fox", vector(1.0)), (2, "hen", None), (3, None, None)],
    )
    result_df = run_on(
        search.hybrid_search,
        stored_chunks=make_df("stored_chunks", chunks),
        search_questions=questions_df,
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1, 2, 1, approx(1 / 61 + 1 / 62)),
        (1, 2, 2, 1, 2, approx(1 / 61 + 1 / 62)),
        (1, 3, 3, None, 3, approx(1 / 63)),
        (1, 4, 4, 3, None, approx(1 / 63)),
        (2, 1, 5, 1, None, approx(1 / 61)),
    ]


def test_document_search_returns_best_chunk_per_document_with_latest_context(run_on):
    entries = [
        ("a", 0, "replaced", vector(1.0)),
        ("a", 0, "before", None),
        ("a", 1, "best", vector(3.0, 4.0)),
        ("a", 2, "as good", vector(6.0, 8.0)),
        ("B", 5, "alone", vector(3.0, -4.0)),
        ("c", 0, "worse", vector(-1.0)),
    ]
    pending_df = make_df(
        "pending_chunks", [(i, *entry) for i, entry in enumerate(entries)]
    )
    questions_df = make_df(
        "search_questions", [(1, None, vector(2.0)), (2, "no vector", None)]
    )
    assert collect_sorted_rows(
        run_on(
            search.document_search_in_context,
            pending_chunks=pending_df,
            search_questions=questions_df,
        )
    ) == [
        (1, 1, "B", 5, "alone", None, None, approx(0.6)),
        (1, 2, "a", 1, "best", "before", "as good", approx(0.6)),
    ]
