"""Tests for suffix arrays and byte- and word-level substring deduplication against naive implementations."""

import random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    documents,
    overlapping_texts,
    random_text,
    sha256,
    with_conflicting_columns,
    words_of,
)
from tickloom.llm import queries
from tickloom.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_words
from tickloom.llm.suffix_array import build_suffix_arrays
from tickloom.llm.suffix_dedup import remove_repeated_bytes
from tickloom.llm.texts import Texts


def reference_byte_dedup(texts, length):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        yield len(data), (b"\0" + removed).count(b"\0\1"), bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )


def reference_word_dedup(texts, length):
    seen = set()
    for words in map(words_of, texts):
        windows = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(length)
        }
        seen.update(windows)
        yield len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def run_byte_dedup(docs, *args):
    rows_by_id = collect_by_id(
        remove_repeated_bytes(docs, *args), "n_bytes", "removed", "kept"
    )
    return [
        (n_bytes, len(spans), bytes(kept_bytes))
        for _, (n_bytes, spans, kept_bytes) in sorted(rows_by_id.items())
    ]


def run_word_dedup(docs, *args):
    rows_by_id = collect_by_id(
        remove_repeated_words(docs, *args), "n_words", "n_removed", "text"
    )
    return [
        (n_words, n_removed, words_of(text))
        for _, (n_words, n_removed, text) in sorted(rows_by_id.items())
    ]


short_byte_strings = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=25).map(bytes)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.builds(
            lambda pattern, repeats, suffix: pattern * repeats + suffix,
            short_byte_strings,
            st.integers(0, 4),
            short_byte_strings,
        )
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    batch = Texts.of(pa.array([b"x", *texts], pa.binary()))
    expected = [
        start + offset
        for text, start in zip([b"x", *texts], batch.bounds)
        for offset in sorted(range(len(text)), key=lambda offset: text[offset:])
    ]
    assert build_suffix_arrays(batch).tolist() == expected


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, 2**20), (100, 1500), (23, 700), (3, 4000)]
)
def test_byte_dedup_matches_reference_regardless_of_shard_salting(
    spark, length, shard_bytes
):
    texts = overlapping_texts(length, 90)
    assert run_byte_dedup(
        with_conflicting_columns(documents(spark, texts)), length, shard_bytes
    ) == list(reference_byte_dedup(texts, length))


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 2**20), (50, 2500), (12, 2**20), (1, 4000)]
)
def test_word_dedup_matches_reference_regardless_of_shard_salting(
    spark, length, shard_bytes
):
    texts = overlapping_texts(length, 160)
    assert run_word_dedup(
        with_conflicting_columns(documents(spark, texts)), length, shard_bytes
    ) == list(reference_word_dedup(texts, length))


def test_long_texts_are_compared_in_full(spark):
    long_text = random_text(random.Random(1), 60_000)
    texts = [
        long_text,
        "z" * 200_000,
        "start " + long_text[1000:] + " end",
        "la " * 50_000,
        "la " * 60,
    ]
    assert run_byte_dedup(documents(spark, texts)) == list(
        reference_byte_dedup(texts, 100)
    )
    assert run_word_dedup(documents(spark, texts)) == list(
        reference_word_dedup(texts, 50)
    )


def test_identical_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text_a = random_text(random.Random(2), 60)
    text_b = random_text(random.Random(3), 60)
    docs = documents(
        spark, [text_a, text_a, text_a, text_b, text_b + " more"], [None, -5, -5, 7, 7]
    )
    for deduplicate in (remove_repeated_bytes, remove_repeated_words):
        rows = deduplicate(docs).collect()
        assert [row.text for row in rows if row.doc_id == -5] == [text_a, text_a]
        assert [row.text for row in rows if row.doc_id is None] == [""]
        assert sorted(bool(row.removed) for row in rows if row.doc_id == 7) == [
            False,
            True,
        ]


def test_splitting_multibyte_character_yields_exact_bytes_and_valid_text(spark):
    row = (
        remove_repeated_bytes(documents(spark, ["abcdé", "abcdè!"]), 4)
        .filter("doc_id = 1")
        .first()
    )
    assert (bytes(row.kept), row.text, [tuple(span) for span in row.removed]) == (
        b"\xa8!",
        "�!",
        [(0, 5)],
    )


def test_suffix_dedup_query_matches_reference(spark, tiny_data_dir):
    ids, texts = zip(
        *duckdb.sql(
            f"SELECT doc_id, text FROM '{tiny_data_dir}/documents.parquet' ORDER BY 1"
        ).fetchall()
    )
    expected = [
        (n_bytes, n_bytes - len(kept_bytes), n_spans, sha256(kept_bytes))
        for n_bytes, n_spans, kept_bytes in reference_byte_dedup(texts, 100)
    ]
    actual = collect_by_id(
        queries.suffix_dedup(spark, tiny_data_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == dict(zip(ids, expected))
