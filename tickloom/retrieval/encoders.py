"""Encoders that map a text column to an embedding column. Null text produces a null embedding."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from tickloom.functions.text import words
from tickloom.functions.vectors import DIMENSIONS, from_matrix, parent_row_indices

Encoder = Callable[[Column], Column]

# A loaded model maps texts to a matrix with one embedding per row.
Model = Callable[[Sequence[str]], np.ndarray]


def with_embedding(
    df: DataFrame, encoder: Encoder, text: str = "content", dimensions: int = DIMENSIONS
) -> DataFrame:
    """Compute `embedding` from a text column. The job fails if the encoder returns vectors of the wrong length."""
    length_check_sql = f"""IF(array_size(embedding) != {dimensions},
                     raise_error('The encoder must return vectors of {dimensions} values'), embedding)"""
    return df.withColumn("embedding", encoder(col(text))).withColumn(
        "embedding", expr(length_check_sql)
    )


def embedding_udf(function: Callable) -> Callable[[Column], Column]:
    """Create an Arrow UDF that returns embeddings and is evaluated once per row.

    The UDF is marked nondeterministic, as Spark would otherwise re-evaluate it for a filter on its result.
    """
    return arrow_udf(function, "array<float>").asNondeterministic()


def hashed_words(text: Column) -> Column:
    """Encode text by feature hashing, counting words in buckets chosen by the first four bytes of their MD5.

    This default encoder needs no model, but captures only lexical overlap, not semantic similarity.
    """
    return embedding_udf(_count_by_bucket)(words(text))


def hash_word_buckets(tokens: pa.Array) -> np.ndarray:
    """Return the hash bucket of each word. Each distinct word is hashed only once."""
    dict_encoded = tokens.cast(pa.binary()).dictionary_encode()
    digests = (
        hashlib.md5(word, usedforsecurity=False).digest()
        for word in dict_encoded.dictionary.to_pylist()
    )
    buckets = np.array(
        [int.from_bytes(digest[:4], "big") % DIMENSIONS for digest in digests],
        dtype=np.int64,
    )
    return buckets[dict_encoded.indices.to_numpy()]


def _count_by_bucket(word_lists: pa.Array) -> pa.Array:
    non_null = word_lists.drop_null()
    counts = np.zeros((len(non_null), DIMENSIONS), np.float32)
    np.add.at(
        counts, (parent_row_indices(non_null), hash_word_buckets(non_null.flatten())), 1
    )
    return restore_null_positions(word_lists, counts)


def restore_null_positions(inputs: pa.Array, vectors: np.ndarray) -> pa.Array:
    """Align the vectors of the non-null inputs with `inputs`, inserting a null for each null input."""
    embeddings = from_matrix(np.asarray(vectors, dtype=np.float32))
    if not inputs.null_count:
        return embeddings
    is_valid = inputs.is_valid().to_numpy(zero_copy_only=False)
    return embeddings.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))


def model_encoder(load_model: Callable[[], Model]) -> Encoder:
    """Wrap a model as an encoder. `load_model` runs once per task, and duplicate texts in a batch are encoded once."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            dict_encoded = texts.drop_null().dictionary_encode()
            vectors = (
                model(dict_encoded.dictionary.to_pylist())
                if len(dict_encoded)
                else np.zeros((0, DIMENSIONS))
            )
            yield restore_null_positions(
                texts, vectors[dict_encoded.indices.to_numpy()]
            )

    return lambda text: embedding_udf(encode)(text)


def onnx_encoder(folder: str, max_tokens: int = 256, batch_size: int = 32) -> Encoder:
    """A pretrained sentence model from `model.onnx` and `tokenizer.json` in a folder that executors can read.

    A text's embedding is the mean of its token vectors at unit length. A text longer than
    `max_tokens` is run in several pieces, so that all of it counts.
    """

    def load_model() -> Model:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(f"{folder}/model.onnx", options)

        def tokenize_segments(text: str) -> list[list[int]]:
            tokens = tokenizer.encode(text, add_special_tokens=False)
            tokens.truncate(max_tokens - tokenizer.num_special_tokens_to_add(False))
            encoding = tokenizer.post_process(tokens)
            return [segment.ids for segment in (encoding, *encoding.overflowing)]

        def sum_token_vectors(segments: Sequence[list[int]]) -> np.ndarray:
            lengths = np.array([len(segment) for segment in segments])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.zeros(mask.shape, np.int64)
            ids[mask] = np.concatenate(segments)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            hidden_states = session.run(
                None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
            )[0]
            return (hidden_states * mask[:, :, None]).sum(axis=1)

        def embed_texts(texts: Sequence[str]) -> np.ndarray:
            # Batch segments of similar length together to minimize padding.
            indexed_segments = (
                (row, segment)
                for row, text in enumerate(texts)
                for segment in tokenize_segments(text)
            )
            row_indices, segments = zip(
                *sorted(indexed_segments, key=lambda pair: len(pair[1]))
            )
            sums = np.vstack(
                [
                    sum_token_vectors(segments[start : start + batch_size])
                    for start in range(0, len(segments), batch_size)
                ]
            )
            vectors = np.zeros((len(texts), sums.shape[1]))
            np.add.at(vectors, list(row_indices), sums)
            return vectors / np.maximum(
                np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
            )

        return embed_texts

    return model_encoder(load_model)
