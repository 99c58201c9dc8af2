"""A toy ONNX sentence embedding model consisting of a single token embedding lookup.

The `onnx` package is not a dependency, so the few protobuf messages needed are encoded by hand. Field
numbers come from the ONNX schema.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

from tickloom.functions.vectors import DIMENSIONS

FLOAT, INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_value_info(name: bytes, element_type: int) -> bytes:
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, element_type))
    )


def write_toy_model(folder: Path, words: list[str]) -> dict[str, np.ndarray]:
    """Write `model.onnx` and `tokenizer.json`, and return each token's vector."""
    tokens = ["[UNK]", "[CLS]", *words]
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(tokens)}, "[UNK]"
        )
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(folder / "tokenizer.json"))

    embeddings = (
        np.random.default_rng(0).normal(size=(len(tokens), DIMENSIONS)).astype("<f4")
    )
    shape = _encode_field(1, len(tokens)) + _encode_field(1, DIMENSIONS)
    weights = (
        shape
        + _encode_field(2, FLOAT)
        + _encode_field(8, b"table")
        + _encode_field(9, embeddings.tobytes())
    )
    gather_node = (
        _encode_field(1, b"table")
        + _encode_field(1, b"input_ids")
        + _encode_field(2, b"states")
        + _encode_field(4, b"Gather")
    )
    graph_io = _encode_field(
        11, _encode_value_info(b"input_ids", INT64)
    ) + _encode_field(12, _encode_value_info(b"states", FLOAT))
    graph = (
        _encode_field(1, gather_node)
        + _encode_field(2, b"toy")
        + _encode_field(5, weights)
        + graph_io
    )
    (folder / "model.onnx").write_bytes(
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 13))
    )
    return dict(zip(tokens, embeddings))
