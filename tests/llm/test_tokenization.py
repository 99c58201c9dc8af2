"""Tests comparing the tokenizer transducer with the SentencePiece reference implementation."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.corpus import load
from tickloom.llm.tokenization import compile_model, with_token_ids


@pytest.fixture
def model():
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL).read_bytes()
    )


def make_fuzz_texts(model):
    rng = random.Random(0)
    pieces = [piece.piece.replace("▁", " ") for piece in model.pieces]
    edge_cases = [*" \t\n\r\x00▁=-.aeß😀𓀀", "  ", " " * 17, "<s>", "�"]
    samples = (
        rng.choices(rng.choice([pieces, pieces[:900], edge_cases]), k=rng.randrange(30))
        for _ in range(3000)
    )
    return (
        [text or "" for text in EDGE_CASE_TEXTS]
        + ["".join(parts) for parts in samples]
        + ["=" * 3000, "ab" * 3000]
    )


def build_codec_and_reference(model):
    return compile_model(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


def assert_matches_sentencepiece(model, texts):
    codec, reference = build_codec_and_reference(model)
    encoded = codec.encode(pa.array(texts))
    expected = reference.encode(texts, num_threads=1)
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids) for ids in expected
    ]


def test_shortest_path_encoding_matches_bpe_merges(model):
    assert_matches_sentencepiece(model, make_fuzz_texts(model))
    assert_matches_sentencepiece(model, [""])


def test_long_runs_without_split_points_match_sentencepiece(model):
    rng = random.Random(3)
    runs = [
        "a" * 200_001,
        " " * 40_000,
        "".join(rng.choices("aenrst", k=50_000)),
        "он" * 20_000,
        "─" * 20_000,
    ]
    assert_matches_sentencepiece(
        model, ["short", *runs, "between", "=" * 1024, "=" * 1025]
    )
    assert_matches_sentencepiece(model, ["e" * 5000])


def convert_to_unigram(model, rng):
    # Synthetic scores, quantized so that float32 addition is exact.
    del model.pieces[3:259]
    for piece in model.pieces[3:]:
        piece.score = -rng.randrange(2**14, 2**16) / 2**13
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )


def test_unigram_model_with_whitespace_collapsing_and_no_byte_fallback(model):
    rng = random.Random(1)
    convert_to_unigram(model, rng)
    model.normalizer_spec.remove_extra_whitespaces = True
    words = [
        piece.piece.replace("▁", " ")
        for piece in model.pieces
        if len(set(piece.piece)) > 3
    ]
    texts = [
        "".join(rng.choices([*words[:40], "  ", "𓀀"], k=3) + rng.choices(words, k=4))
        for _ in range(1000)
    ]
    assert_matches_sentencepiece(model, ["", "   ", " a  b ", "𓀀𓀀 𓀀", "𓀀", *texts])


def test_decoding_arbitrary_ids_matches_sentencepiece(model):
    rng = random.Random(2)
    codec, reference = build_codec_and_reference(model)
    sequences = [
        [1, 272, 2],
        [],
        [0, 272],
        *([rng.randrange(3, 400) for _ in range(8)] for _ in range(500)),
    ]
    assert codec.decode(pa.array(sequences)).to_pylist() == [
        reference.decode(ids) for ids in sequences
    ]
    assert codec.decode(pa.array([[-1, None, 32_000], None])).to_pylist() == [
        reference.decode([0, 0, 0]),
        "",
    ]


def use_character_map(model, rule):
    normalizer_proto = ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        normalizer_proto.normalizer_spec.precompiled_charsmap
    )


def test_character_map_normalization_matches_sentencepiece(model):
    use_character_map(model, "nmt_nfkc_cf")
    assert_matches_sentencepiece(
        model,
        ["ﬁne ①②", "e\u0301 E\u0323\u0302", "\u0301ｶﾞ\u200b", *make_fuzz_texts(model)],
    )


def texts_with_symbols(model, symbols):
    for symbol in symbols:
        model.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    rng = random.Random(4)
    parts = [
        *symbols,
        *(symbol.replace("▁", " ") for symbol in symbols),
        "<",
        "<Ma",
        " the",
        "ing",
        " ",
        "\n",
        "ﬁ",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)]


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc_cf"])
def test_user_defined_pieces_are_not_normalized_or_split(model, rule):
    use_character_map(model, rule)
    symbols = [
        "<Mask>",
        "<Mask>>",
        "k><",
        "\n\n",
        "\n\n\n",
        "▁<Sep>",
        "ingthe",
        "𓀀",
        "①",
    ]
    assert_matches_sentencepiece(model, ["", *texts_with_symbols(model, symbols)])


def test_unigram_model_supports_user_defined_pieces(model):
    convert_to_unigram(model, random.Random(5))
    assert_matches_sentencepiece(
        model, texts_with_symbols(model, ["<Mask>", "<extra_0>", "𓀀"])
    )


def test_rejects_unused_pieces(model):
    model.pieces[300].type = ModelProto.SentencePiece.UNUSED
    with pytest.raises(ValueError, match="Unused"):
        compile_model(model.SerializeToString())


def test_edge_case_and_very_long_texts_round_trip(spark):
    tokenizer = queries.load_piece_tokenizer(spark)
    texts = [*EDGE_CASE_TEXTS, "a long text. " * 200_000, "x"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "ids"
    )
    rows = (
        with_token_ids(docs_df, tokenizer)
        .select("ids", tokenizer.decode("ids"))
        .collect()
    )
    assert [text for _, text in rows] == [text or "" for text in texts]
    assert rows[0].ids == []


def test_piece_encoding_query_matches_sentencepiece(spark, tiny_data_dir, model):
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = collect_by_id(load(spark, tiny_data_dir, "documents"), "text")
    actual = collect_by_id(
        queries.piece_encoding(spark, tiny_data_dir), "ids", "round_trip"
    )
    assert actual == {
        doc_id: (reference.encode(text), True) for doc_id, (text,) in texts.items()
    }
