"""Tests for document storage, export, encoding and indexing. All texts, including corrupt ones, are synthetic."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array_repeat, lit

from tests.build import make_df, at_minute, collect_sorted_rows, vector
from tests.toy_model import write_toy_model
from tickloom.functions.vectors import DIMENSIONS
from tickloom.jobs import documents
from tickloom.jobs.maintenance import drop_replaced_documents
from tickloom.jobs.setup import initialize_store
from tickloom.plans.search import (
    MODEL_FOLDER_SETTING,
    corpus_trained_search,
    semantic_search_pretrained,
)
from tickloom.retrieval.encoders import hashed_words, onnx_encoder, with_embedding
from tickloom.retrieval.word_vectors import train_word_vectors, with_word_embedding
from tickloom.sources import file_tree
from tickloom.sources.file_tree import read_tree, write_tree


def puts(*objects, start=1):
    return make_df(
        "text_objects",
        [
            (i, path, body, at_minute(i))
            for i, (path, body) in enumerate(objects, start)
        ],
    )


def encode_texts(encoder, texts):
    embedded_df = with_embedding(
        make_df("number int, content string", enumerate(texts)), encoder
    )
    return [
        embedding
        for _, embedding in collect_sorted_rows(embedded_df, "number", "embedding")
    ]


def constant_encoder(value, length=DIMENSIONS):
    return lambda _: array_repeat(lit(value).cast("float"), length)


def test_file_tree_round_trips_arbitrary_paths(spark, tmp_path):
    paths = [
        "Q1 reports/résumé.txt",
        "Q1 reports/résumé.TXT",
        "a",
        "a/b",
        "a.b",
        "a.b/c",
        "../up",
        "/root",
        "x//y/",
        ".",
        "..",
    ]
    paths += [
        "",
        "_hidden/.file",
        "50%25 [a]*:?.gz",
        "tab\t\0\\",
        "%_",
        "ж" * 300 + "/" + "." * 300,
    ]
    paths += [f"wide/{i}/deep/file.txt" for i in range(80)]
    objects = sorted(
        (path, [b"", b"\xff\xfe", path.encode()][i % 3]) for i, path in enumerate(paths)
    )
    write_tree(make_df("path string, body binary", objects), str(tmp_path / "tree"))

    assert collect_sorted_rows(read_tree(spark, str(tmp_path / "tree"))) == [
        (path, len(body), body) for path, body in objects
    ]
    assert (tmp_path / "tree" / "Q1 reports" / "résumé.txt").is_file()
    assert [entry.name for entry in tmp_path.iterdir()] == ["tree"]
    with pytest.raises(FileExistsError):
        write_tree(make_df("path string, body binary", []), str(tmp_path / "tree"))


def test_read_tree_preserves_names_of_externally_written_files(spark, tmp_path):
    names = ["100%41.txt", "README", "v1.2/notes"]
    (tmp_path / "v1.2").mkdir()
    for name in names:
        (tmp_path / name).write_text(name)
    assert collect_sorted_rows(
        read_tree(spark, str(tmp_path)), "path", "string(body)"
    ) == [(name, name) for name in names]


def test_read_tree_flags_invalid_entries_and_paginates_flat_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_tree, "_ENTRIES_PER_PAGE", 2)
    for name in (b"a.txt", b"b.txt", b"caf\xe9.txt"):
        (tmp_path / os.fsdecode(name)).write_text("ok")
    (tmp_path / "dangling.txt").symlink_to("nowhere")
    (tmp_path / "loop.txt").symlink_to("loop.txt")
    assert collect_sorted_rows(read_tree(spark, str(tmp_path))) == [
        *((name, 2, b"ok") for name in ("a.txt", "b.txt", r"caf\xe9.txt")),
        *((name, None, None) for name in ("dangling.txt", "loop.txt")),
    ]


def test_hashed_words_counts_words_per_hash_bucket():
    expected = np.zeros(DIMENSIONS)
    for word in ("año", "año", "7"):
        expected[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % DIMENSIONS] += 1
    texts = [None, "AÑO, 7 año", "?", None, "7 año año", None]
    assert encode_texts(hashed_words, texts) == [
        None,
        expected.tolist(),
        vector(),
        None,
        expected.tolist(),
        None,
    ]
    assert encode_texts(hashed_words, [None]) == [None]


def test_wrong_embedding_dimension_fails_job():
    with pytest.raises(PySparkException, match="384 values"):
        encode_texts(constant_encoder(1, length=3), ["text"])


def test_pretrained_model_pools_all_tokens_of_long_text(tmp_path):
    token_vectors = write_toy_model(tmp_path, ["up", "down"])
    short_embedding, long_embedding, null_embedding = encode_texts(
        onnx_encoder(str(tmp_path), max_tokens=5, batch_size=2),
        ["Up", "up " * 9 + "down", None],
    )
    for embedding, vector_sum in (
        (short_embedding, token_vectors["up"] + token_vectors["[CLS]"]),
        (
            long_embedding,
            9 * token_vectors["up"]
            + token_vectors["down"]
            + 3 * token_vectors["[CLS]"],
        ),
    ):
        np.testing.assert_allclose(
            embedding, vector_sum / np.linalg.norm(vector_sum), atol=1e-6
        )
    assert null_embedding is None


def test_trained_model_matches_rare_words_to_topics_in_large_vocabulary(run_on):
    rng = random.Random(9)
    topics = [[f"w{topic}x{word}" for word in range(12)] for topic in range(8)]
    texts = {
        f"{i}/{sample}": rng.sample(words, 7)
        for i, words in enumerate(topics)
        for sample in range(15)
    }
    texts |= {f"{i}/rare": [f"zrare{i}.", *words[:3]] for i, words in enumerate(topics)}
    texts |= {
        f"filler/{i}": [f"f{i // 2}x{word}" for word in range(2000)] for i in range(40)
    }
    objects_df = puts(
        *((path, " ".join(words).encode()) for path, words in texts.items()),
        ("bad", b"\xff"),
    )
    questions_df = make_df(
        "search_questions", [*((i, f"zrare{i}") for i in range(8)), (8, "?"), (9, None)]
    )
    matches_df = run_on(
        corpus_trained_search, text_objects=objects_df, search_questions=questions_df
    )
    assert collect_sorted_rows(
        matches_df, "question_id", "rank", "left(path, 1)", "content LIKE '%rare%'"
    ) == [(i, rank, str(i), rank == 1) for i in range(8) for rank in (1, 2)]


def test_out_of_vocabulary_word_matches_itself():
    model = train_word_vectors(
        make_df("path string, text string", [("a", "known words")])
    )
    texts_df = make_df(
        "number int, content string",
        enumerate(["Stranger", "stranger!", "other", None]),
    )
    first, second, third, null_embedding = (
        row[-1] for row in collect_sorted_rows(with_word_embedding(texts_df, model))
    )
    assert first == second != third and any(first) and null_embedding is None


def test_search_uses_model_from_session_config(spark, tmp_path, request):
    write_toy_model(tmp_path, ["up", "down"])
    puts(("a", b"Down down. Up up."), ("empty", b"")).write.parquet(
        str(tmp_path / "text_objects.parquet")
    )
    make_df("search_questions", [(1, "UP"), (2, None)]).write.parquet(
        str(tmp_path / "search_questions.parquet")
    )
    spark.conf.set(MODEL_FOLDER_SETTING, str(tmp_path))
    request.addfinalizer(lambda: spark.conf.unset(MODEL_FOLDER_SETTING))
    actual = collect_sorted_rows(
        semantic_search_pretrained(spark, str(tmp_path)),
        "question_id",
        "rank",
        "content",
        "model",
    )
    assert actual == [
        (1, 1, "Up up", str(tmp_path)),
        (1, 2, "Down down", str(tmp_path)),
    ]
