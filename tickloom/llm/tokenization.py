"""Encode and decode text with a SentencePiece model, without a shuffle.

The model is compiled once and broadcast; its size scales with the vocabulary. Wherever a pair of
adjacent characters occurs in no piece, every lattice path passes through the root. Each batch is split
at those positions, and each distinct segment is run through the transducer only once.
"""

from __future__ import annotations

import codecs
import pickle
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tickloom.llm.arrays import RaggedArray, sizes_to_bounds, concat_ranges, iter_slices
from tickloom.llm.corpus import null_to_empty
from tickloom.llm.piece_normalizer import SPACE_MARK, Normalizer, UserDefinedSymbols
from tickloom.llm.piece_transducer import PieceTransducer, Vocabulary
from tickloom.llm.texts import Texts

# Larger batches contain more duplicate segments, which are encoded only once.
_BATCH_BYTES = 2**22
_LATTICE_BYTES = 2**16
_REPLACE_EACH_BYTE_HANDLER = "tickloom.replace-each-byte"


class PieceTokenizer:
    """A unigram or BPE tokenizer whose IDs and decoded text match the SentencePiece library.

    The model file is read on the driver. User-defined pieces are never split and use leftmost-longest
    matching; the library may differ only where they overlap under a unigram model. Models with pieces
    marked as unused are rejected.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._codec = spark.sparkContext.broadcast(
            _PickledByValue(compile_model(Path(model_path).read_bytes()))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as piece IDs, without BOS or EOS tokens. Null or empty text gives an empty array."""
        codec = self._codec

        def encode_pieces(texts: pa.Array) -> pa.Array:
            return codec.value.encode(texts)

        return arrow_udf(encode_pieces, "array<int>")(
            make_valid_utf8(null_to_empty(text))
        )

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of the `ids` from `encode` and a `round_trip` flag, true if they decode back to the text."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            is_lossless = pc.equal(codec.value.decode(ids), texts)
            return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "round_trip"])

        return arrow_udf(encode_and_decode, "ids array<int>, round_trip boolean")(
            make_valid_utf8(null_to_empty(text))
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode piece IDs to text. Null is treated as empty, and out-of-vocabulary IDs map to the unknown piece.

        Decoding reverses encoding, except that U+2581, the SentencePiece space marker, becomes a space.
        """
        codec = self._codec

        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return codec.value.decode(id_lists)

        return arrow_udf(decode_pieces, "string")(ids)


def with_token_ids(docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Tokenize `text`, adding the piece `ids`, their count `n_tokens`, and `round_trip` (whether decoding restores it).

    Null or empty text has no pieces. All rows are kept, including duplicates. Existing columns with
    these three names are overwritten, and all others pass through.
    """
    return docs.withColumn("ids", tokenizer.encode_checked("text")).withColumns(
        {
            "ids": col("ids.ids"),
            "n_tokens": size("ids.ids").cast("long"),
            "round_trip": col("ids.round_trip"),
        }
    )


class _PickledByValue:
    """Unpickles to the wrapped value even without this package installed. A plain broadcast omits class definitions."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


class PieceCodec:
    """Encodes and decodes batches using a normalizer, a transducer and an ID-to-bytes lookup table."""

    def __init__(
        self,
        normalizer: Normalizer,
        vocabulary: Vocabulary,
        surfaces: list[bytes],
        unknown_id: int,
    ):
        self._normalizer = normalizer
        self._transducer = PieceTransducer(vocabulary)
        self._unknown_id = unknown_id
        self._symbols = UserDefinedSymbols(
            vocabulary.ids.keys() - vocabulary.scores.keys()
        )
        self._surfaces = RaggedArray(
            np.frombuffer(b"".join(surfaces), np.uint8),
            sizes_to_bounds(list(map(len, surfaces))),
        )
        self._opens_word = np.zeros(len(surfaces), bool)
        self._opens_word[
            [
                piece_id
                for piece, piece_id in vocabulary.ids.items()
                if piece.startswith(" ")
            ]
        ] = True
        # A byte pair cannot be split if it occurs in a piece, or if the second is a UTF-8 continuation byte.
        self._parted = np.ones((256, 256), bool)
        self._parted[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in vocabulary.scores for pair in pairwise(piece.encode())
        }:
            self._parted[first, second] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece IDs."""
        return pa.concat_arrays(
            [
                self._encoded(texts[chunk]).to_arrow()
                for chunk in iter_slices(texts, _BATCH_BYTES)
            ]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece IDs to text."""
        return pa.concat_arrays(
            [
                self._decoded(RaggedArray.of(id_lists[chunk]))
                for chunk in iter_slices(id_lists)
            ]
        )

    def _encoded(self, column: pa.Array) -> RaggedArray:
        texts = Texts.of(self._normalizer.apply(column))
        bounds = self._segment_bounds(texts)
        segments = Texts(texts.data, bounds).to_arrow().dictionary_encode()
        distinct_batches = (
            Texts.of(segments.dictionary[chunk])
            for chunk in iter_slices(segments.dictionary, _LATTICE_BYTES)
        )
        paths = [
            self._transducer.shortest_paths(batch).to_arrow()
            for batch in distinct_batches
        ]
        ids_by_segment = RaggedArray.of(
            pa.chunked_array(paths, pa.list_(pa.int32())).combine_chunks()
        )
        encoded = ids_by_segment.take(segments.indices.to_numpy().astype(np.intp))
        return self._with_unknowns_joined(
            RaggedArray(
                encoded.values, encoded.bounds[bounds.searchsorted(texts.bounds)]
            )
        )

    def _segment_bounds(self, texts: Texts) -> np.ndarray:
        """Return the split positions shared by all lattice paths. Each user-defined piece is a separate segment."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._parted.ravel()[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        starts, ends = self._symbols.spans(texts)
        is_boundary[concat_ranges(starts, ends - starts)] = False
        is_boundary[texts.bounds] = is_boundary[starts] = is_boundary[ends] = True
        return np.flatnonzero(is_boundary)

    def _decoded(self, id_lists: RaggedArray) -> pa.Array:
        in_vocabulary = (id_lists.values >= 0) & (
            id_lists.values < len(self._opens_word)
        )
        ids = np.where(in_vocabulary, id_lists.values, self._unknown_id).astype(np.intp)
        piece_bytes = self._surfaces.take(ids)
        data = piece_bytes.values.tobytes()
        text_bounds = piece_bytes.bounds[id_lists.bounds]
        # The dummy prefix space added by the normalizer is at the start of the first non-empty piece.
        has_leading_space = np.append(self._opens_word[ids], False)[
            piece_bytes.bounds.searchsorted(text_bounds[:-1], "right") - 1
        ]
        starts = text_bounds[:-1] + (
            has_leading_space
            & (self._normalizer.adds_space or self._normalizer.squeezes_spaces)
        )
        codecs.register_error(
            _REPLACE_EACH_BYTE_HANDLER, lambda error: ("�", error.start + 1)
        )
        texts = [
            data[start:end].decode(errors=_REPLACE_EACH_BYTE_HANDLER)
            for start, end in zip(starts.tolist(), text_bounds[1:].tolist())
        ]
        return pa.array(texts, pa.string())

    def _with_unknowns_joined(self, id_lists: RaggedArray) -> RaggedArray:
        """Collapse consecutive unknown IDs: without byte fallback, a run of unknown characters is one piece."""
        unknown_positions = np.flatnonzero(id_lists.values == self._unknown_id)
        duplicate_positions = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], id_lists.bounds
        )
        if not len(duplicate_positions):
            return id_lists
        return RaggedArray(
            np.delete(id_lists.values, duplicate_positions),
            id_lists.bounds - duplicate_positions.searchsorted(id_lists.bounds),
        )


def compile_model(model_bytes: bytes) -> PieceCodec:
    """Compile the contents of a SentencePiece `.model` file into a codec."""
    model = ModelProto.FromString(model_bytes)
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models are supported")
    if (
        not normalizer_spec.escape_whitespaces
        or trainer_spec.treat_whitespace_as_suffix
    ):
        raise ValueError("Only normalizers that mark the start of words are supported")
    if any(piece.type == piece_types.UNUSED for piece in model.pieces):
        raise ValueError("Unused pieces are not supported")

    def iter_pieces(piece_type: int) -> Iterator[tuple[str, int]]:
        return (
            (piece.piece, piece_id)
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == piece_type
        )

    def unescape_pieces(piece_type: int) -> dict[str, int]:
        return {
            piece.replace(SPACE_MARK, " "): piece_id
            for piece, piece_id in iter_pieces(piece_type)
        }

    normal_ids = unescape_pieces(piece_types.NORMAL)
    ids = normal_ids | unescape_pieces(piece_types.USER_DEFINED)
    byte_ids = tuple(piece_id for _, piece_id in sorted(iter_pieces(piece_types.BYTE)))
    _, unknown_id = next(iter_pieces(piece_types.UNKNOWN))
    vocabulary = Vocabulary(
        ids=ids,
        scores={
            piece: model.pieces[piece_id].score
            for piece, piece_id in normal_ids.items()
        },
        merges=trainer_spec.model_type == TrainerSpec.BPE,
        byte_ids=byte_ids or (unknown_id,) * 256,
    )
    surfaces = [b""] * len(model.pieces)
    surfaces[unknown_id] = trainer_spec.unk_surface.encode()
    for piece, piece_id in ids.items():
        surfaces[piece_id] = piece.encode()
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    normalizer = Normalizer.compiled(
        normalizer_spec.precompiled_charsmap,
        adds_space=normalizer_spec.add_dummy_prefix,
        squeezes_spaces=normalizer_spec.remove_extra_whitespaces,
        symbols=UserDefinedSymbols(
            [piece for piece, _ in iter_pieces(piece_types.USER_DEFINED)]
        ),
    )
    return PieceCodec(normalizer, vocabulary, surfaces, unknown_id)
