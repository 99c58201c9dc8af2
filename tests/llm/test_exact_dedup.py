"""Tests for exact deduplication and polynomial fingerprints."""

import random

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    sha256,
    with_conflicting_columns,
)
from tickloom.llm.corpus import to_keyed_documents
from tickloom.llm.exact_dedup import (
    HASH_BASE,
    PRIMES,
    drop_exact_duplicates,
    exact_duplicates,
    polynomial_fingerprints,
)

COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def expected_groups(texts):
    texts = [text or "" for text in texts]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    return {
        doc_id: (
            max_id_by_text[text],
            texts.count(text),
            max_id_by_text[text] == doc_id,
            sha256(text.encode()),
        )
        for doc_id, text in enumerate(texts)
    }


def test_fingerprints_match_polynomial_hash_for_any_chunk_size(spark):
    def polynomial_hash(data):
        return [
            len(data),
            *(
                sum(byte * pow(HASH_BASE, i, p) for i, byte in enumerate(data)) % p
                for p in PRIMES
            ),
        ]

    expected = {
        doc_id: (polynomial_hash((text or "").encode()),)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    docs = to_keyed_documents(documents(spark, EDGE_CASE_TEXTS))
    for chunk_bytes in (1, 7, 4096):
        assert (
            collect_by_id(
                polynomial_fingerprints(docs.union(docs), chunk_bytes),
                "fingerprint",
                key="id",
            )
            == expected
        )


def test_groups_only_identical_texts_and_keeps_highest_id(spark):
    long_text = random_text(random.Random(0), 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "Same",
        "same",
        "same ",
        "same",
        "é",
        "é",
        long_text,
        long_text[:-1] + "!",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    assert collect_by_id(
        exact_duplicates(with_conflicting_columns(documents(spark, texts), "keeper")),
        *COLUMNS,
    ) == expected_groups(texts)


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    texts = [f"same start, {letter}" for letter in "aceacebb"]
    result_df = exact_duplicates(documents(spark, texts), chunk_bytes=4, primes=[2])
    assert collect_by_id(result_df, *COLUMNS) == expected_groups(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a", "a", "a", "b", "c"], [1, 1, None, None, 1])
    )
    actual = sorted(
        (tuple(row)[:4] for row in exact_duplicates(docs).collect()), key=str
    )
    assert actual == [
        (1, 1, 1, True),
        (1, 1, 3, True),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (None, None, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.text, row.doc_id) for row in deduped_df.collect()) == [
        ("a", 1),
        ("b", None),
        ("c", 1),
    ]
