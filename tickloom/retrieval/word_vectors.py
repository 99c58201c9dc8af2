"""A sentence embedding model trained on the corpus, for when no pretrained model is available for its language.

It uses random indexing (Kanerva, Kristoferson and Holst, 2000). Every document gets a sparse random
signature, and a word's vector is the sum of the signatures of the documents that contain it. Words on
the same topic therefore get similar vectors, and two sentences can be similar without sharing a word.

There is no minimum word frequency, so the model grows with the corpus and is applied as a table join.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    ln,
    octet_length,
    pmod,
    xxhash64,
)

from tickloom.functions.text import words
from tickloom.functions.vectors import (
    DIMENSIONS,
    from_matrix,
    apply_in_slices,
    parent_row_indices,
)
from tickloom.retrieval.encoders import (
    restore_null_positions,
    embedding_udf,
    hash_word_buckets,
)

_SIGNATURE_SLOTS = 4
# A block has at most half as many distinct words as bytes, which bounds the word vectors held by one task.
_BLOCK_BYTES = 2**18


def train_word_vectors(documents: DataFrame) -> DataFrame:
    """Train on each document's `path` and `text`, returning every `word` with its IDF (`rarity`) and unit `vector`."""
    tokenized = documents.select(
        "path", array_distinct(words("text")).alias("words")
    ).filter("size(words) > 0")
    signatures = tokenized.selectExpr(
        "*", f"explode(sequence(1, {_SIGNATURE_SLOTS})) AS draw"
    ).selectExpr(
        "words",
        f"int(pmod(xxhash64(path, draw), {DIMENSIONS})) AS slot",
        "IF(xxhash64(draw, path) < 0, -1, 1) / sqrt(size(words)) AS value",
    )
    idf = ln((documents.count() + 1) / col("documents"))
    return (
        signatures.withColumn("word", explode("words"))
        .groupBy("word", "slot")
        .agg(
            expr("sum(value) AS value"),
            expr(f"count(*) / {_SIGNATURE_SLOTS} AS documents"),
        )
        .groupBy("word")
        .agg(
            expr("collect_list(struct(slot, value)) AS cells"),
            expr("sum(documents) AS documents"),
        )
        .select(
            "word",
            idf.alias("rarity"),
            embedding_udf(_unit_vectors_in_slices)("cells").alias("vector"),
        )
    )


def with_word_embedding(
    df: DataFrame, model: DataFrame, text: str = "content"
) -> DataFrame:
    """Add `embedding`, the IDF-weighted sum of the text's word vectors. Null text produces a null embedding.

    Rows are hashed into blocks, and each block looks up each of its words once, so frequent words do not
    become hot keys. Out-of-vocabulary words fall back to feature hashing, weighted by the maximum IDF.
    """
    total_bytes = (
        df.agg(F.sum(coalesce(octet_length(text), lit(0)) + 16)).first()[0] or 1
    )
    max_idf = model.agg(F.max("rarity")).first()[0] or 1.0
    block_id = pmod(xxhash64(*df.columns), lit(math.ceil(total_bytes / _BLOCK_BYTES)))
    tokenized = df.withColumns({"_block": block_id, "_words": words(text)})
    block_vocab = (
        df.select(block_id.alias("_block"), explode(words(text)).alias("word"))
        .distinct()
        .join(model, "word")
    )

    def encode_block(texts: pa.Table, vocab: pa.Table) -> pa.Table:
        embedding = _weighted_sums(texts["_words"].combine_chunks(), vocab, max_idf)
        return texts.drop_columns(["_block", "_words"]).append_column(
            "embedding", embedding
        )

    schema = df.withColumn("embedding", lit(None).cast("array<float>")).schema
    return (
        tokenized.groupBy("_block")
        .cogroup(block_vocab.groupBy("_block"))
        .applyInArrow(encode_block, schema)
    )


def _unit_vectors_in_slices(cell_lists: pa.Array) -> pa.Array:
    return apply_in_slices(_unit_vectors, cell_lists)


def _unit_vectors(cell_lists: pa.Array) -> pa.Array:
    sparse_entries = cell_lists.flatten()
    vectors = np.zeros((len(cell_lists), DIMENSIONS), np.float32)
    vectors[parent_row_indices(cell_lists), sparse_entries.field("slot").to_numpy()] = (
        sparse_entries.field("value")
    )
    return from_matrix(
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    )


def _weighted_sums(word_lists: pa.Array, vocab: pa.Table, oov_idf: float) -> pa.Array:
    word_vectors = pc.list_flatten(vocab["vector"]).to_numpy().reshape(-1, DIMENSIONS)
    idfs = vocab["rarity"].to_numpy()
    non_null = word_lists.drop_null()
    tokens = non_null.flatten()
    row_indices = parent_row_indices(non_null)
    word_ids = (
        pc.index_in(tokens, vocab["word"].combine_chunks()).fill_null(-1).to_numpy()
    )
    in_vocab = word_ids >= 0
    sums = np.zeros((len(non_null), DIMENSIONS), np.float32)
    np.add.at(
        sums,
        (row_indices[~in_vocab], hash_word_buckets(tokens.filter(~in_vocab))),
        oov_idf,
    )
    text_offsets = np.searchsorted(row_indices[in_vocab], np.arange(1, len(sums)))
    for text_sum, text_word_ids in zip(
        sums, np.split(word_ids[in_vocab], text_offsets)
    ):
        unique_ids, counts = np.unique(text_word_ids, return_counts=True)
        text_sum += (counts * idfs[unique_ids]) @ word_vectors[unique_ids]
    return restore_null_positions(word_lists, sums)
