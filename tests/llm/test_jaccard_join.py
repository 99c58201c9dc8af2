"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    random_text,
    word_shingles,
    with_conflicting_columns,
)
from tickloom.llm import jaccard_join
from tickloom.llm.arrays import RaggedArray, sizes_to_bounds
from tickloom.llm.jaccard_join import drop_near_duplicates, near_duplicates
from tickloom.llm.set_join import JaccardThreshold, find_similar_sets
from tickloom.llm.shingle_sets import signatures

COLUMNS = ("n_shingles", "component_id", "n_links")


def brute_force_neighbours(sets, percent):
    return [
        [
            i
            for i, right in enumerate(sets)
            if left and 100 * len(left & right) >= percent * len(left | right)
        ]
        for left in sets
    ]


def expected_rows(texts, width, percent):
    sets = [word_shingles(text, width) for text in texts]
    adjacency, labels = brute_force_neighbours(sets, percent), list(range(len(sets)))
    while labels != (
        new_labels := [
            min(labels[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    ):
        labels = new_labels
    return {
        i: (len(sets[i]), labels[i], max(len(neighbours) - 1, 0))
        for i, neighbours in enumerate(adjacency)
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=4),
    st.lists(
        st.tuples(st.integers(0, 3), st.sets(st.integers(0, 45), max_size=5)),
        max_size=25,
    ),
    st.sampled_from([30, 50, 80, 90, 100]),
)
def test_candidate_pruning_keeps_all_similar_pairs(base_sets, edits, percent):
    sets = [
        edited
        for index, toggled in edits
        if (edited := base_sets[index % len(base_sets)] ^ toggled)
    ] + base_sets
    token_lists = RaggedArray(
        np.array([token for tokens in sets for token in sorted(tokens)]),
        sizes_to_bounds(list(map(len, sets))),
    )
    actual = sorted(
        (i, neighbours.tolist())
        for i, neighbours in find_similar_sets(
            token_lists, JaccardThreshold.of(percent / 100)
        )
    )
    assert actual == list(enumerate(brute_force_neighbours(sets, percent)))


@pytest.mark.parametrize("percent", [40, 80, 90, 100])
def test_sets_at_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 400), 5000]:
        tokens = rng.integers(2**63, size=union_size)
        max_diff = union_size * (100 - percent) // 100
        for n_right_only in {0, max_diff // 2}:
            left = tokens[: union_size - n_right_only]
            right = tokens[max_diff - n_right_only :]
            pair = RaggedArray(
                np.concatenate([left, right]), sizes_to_bounds([len(left), len(right)])
            )
            pair_signatures = signatures(pair, JaccardThreshold.of(percent / 100))
            assert set(pair_signatures.at(0)) & set(pair_signatures.at(1))


@pytest.mark.parametrize(
    ("width", "percent", "block_tokens"), [(3, 90, 2**18), (3, 90, 3000), (5, 80, 2000)]
)
def test_components_and_link_counts_are_exact_for_any_block_size(
    spark, width, percent, block_tokens
):
    rng = random.Random(width)
    texts = [*EDGE_CASE_TEXTS, "One Two", "one  two", "one two three", "É", "é"]
    for length in (12, 40, 100, 300):
        base_text = random_text(rng, length)
        texts += [
            apply_random_edits(rng, base_text, rng.choice([0, 1, 1, 2, 4]))
            for _ in range(45)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    rng.shuffle(texts)
    docs = with_conflicting_columns(documents(spark, texts), "least")
    expected = expected_rows(texts, width, percent)
    assert (
        collect_by_id(
            near_duplicates(docs, width, percent / 100, block_tokens), *COLUMNS
        )
        == expected
    )
    deduped_df = drop_near_duplicates(docs, width, percent / 100, block_tokens)
    assert set(collect_by_id(deduped_df)) == {
        component for _, component, _ in expected.values()
    }


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = random_text(random.Random(1), 102).split()
    long_text = random_text(random.Random(2), 100_000)
    texts = [
        " ".join(words),
        " ".join(words[:92]),
        " ".join(words[11:]),
        long_text,
        long_text[:-9000],
        long_text[:400_000],
    ]
    expected = expected_rows(texts, 3, 90)
    assert [component for _, component, _ in expected.values()] == [0, 0, 2, 3, 3, 5]
    assert (
        collect_by_id(near_duplicates(documents(spark, texts), 3, 0.9), *COLUMNS)
        == expected
    )


def test_dense_near_duplicate_cluster_is_counted_without_block_comparisons(
    spark, monkeypatch
):
    block_dfs = []
    original_blocks = jaccard_join._blocks
    monkeypatch.setattr(
        jaccard_join,
        "_blocks",
        lambda *args: block_dfs.append(original_blocks(*args)) or block_dfs[-1],
    )
    base_text = random_text(random.Random(3), 200)
    result_df = near_duplicates(
        documents(spark, [f"{base_text} page{i}" for i in range(600)]), 3, 0.9, 10_000
    )
    assert set(collect_by_id(result_df, *COLUMNS).values()) == {(199, 0, 599)}
    assert block_dfs[0].count() == 0


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = with_conflicting_columns(
        documents(
            spark, ["a b", "a b", "A b", "c", "", "", None], [4, 4, None, None, 5, 5, 6]
        )
    )
    actual = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert actual == [
        *[(4, 1, 4, 2)] * 2,
        *[(5, 0, 5, 0)] * 2,
        (6, 0, 6, 0),
        (None, 1, 4, 2),
        (None, 1, None, 0),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_by_id(deduped_df, "text") == {
        4: ("a b",),
        None: ("c",),
        5: ("",),
        6: (None,),
    }
