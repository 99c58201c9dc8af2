"""A SentencePiece model as a weighted finite-state transducer from normalized text to piece IDs.

The pieces form a trie whose final states emit an ID and return to the root. An out-of-vocabulary character
takes a byte fallback arc that emits its UTF-8 bytes. Composing an input with this gives an acyclic lattice,
and its shortest path in the tropical semiring (minimum total weight) is the encoding.

In a unigram model, a piece's weight is its negative log probability. BPE scores are merge ranks, so
summing them would not reproduce the BPE segmentation. However, a segmentation matches the BPE output
if and only if no two adjacent pieces would merge across their boundary (Berglund and van der Merwe,
2023). For BPE the state therefore also tracks the previous piece, and incompatible pairs get infinite weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
)
from tickloom.llm.texts import Texts

_ROOT, _NO_PIECE = 0, -1
# SentencePiece's penalty for an unknown character, added to the weight of the rarest piece.
_UNKNOWN_PENALTY = 10.0
_MEMO_BITS = 22
# Texts up to this size are encoded as a vectorized batch. Longer ones are too few to benefit from vectorization.
_SHORT_BYTES = 2**10
_SEGMENT_CHARACTERS = 2**14


class Vocabulary(NamedTuple):
    """Piece IDs and scores keyed by piece text, plus the byte fallback IDs for unknown characters.

    A user-defined piece has no score: it never merges, and has a lower weight than any other segmentation of it.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    merges: bool
    byte_ids: tuple[int, ...]


class _Merge(NamedTuple):
    """One BPE merge step of a piece: its first and last symbols before the merge, and the merge score."""

    first: str
    last: str
    score: float


class _Arcs(NamedTuple):
    """Lattice arcs. Each is a root-to-root path that consumes the bytes from a start offset to an end offset."""

    starts: np.ndarray
    ends: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray


class PieceTransducer:
    """A transducer compiled from a vocabulary's pieces and byte fallback IDs."""

    def __init__(self, vocabulary: Vocabulary):
        self._scores = vocabulary.scores
        self._byte_ids = np.array(vocabulary.byte_ids)
        self._fallback_weight = _UNKNOWN_PENALTY - min(vocabulary.scores.values())
        bpe_pieces = [
            (piece, vocabulary.ids[piece])
            for piece in vocabulary.scores
            if vocabulary.merges
        ]
        self._histories = {
            piece_id: history
            for piece, piece_id in bpe_pieces
            if (history := self._history(piece))
        }
        unreachable = {
            piece for piece, piece_id in bpe_pieces if piece_id not in self._histories
        }
        pieces = [piece for piece in vocabulary.ids if piece not in unreachable]

        # Transitions are keyed by (state, byte); transition i leads to state i + 1.
        transitions: dict[int, int] = {}
        final_states = []
        for piece in pieces:
            state = _ROOT
            for byte in piece.encode():
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            final_states.append(state)
        self._transitions = pd.Index(list(transitions))
        self._outputs = np.full(len(transitions) + 1, _NO_PIECE)
        self._weights = np.zeros(len(transitions) + 1)
        self._outputs[final_states] = [vocabulary.ids[piece] for piece in pieces]
        self._weights[final_states] = [
            -vocabulary.scores.get(piece, len(piece) ** 2) for piece in pieces
        ]
        self._is_character = np.zeros(len(transitions) + 1, bool)
        self._is_character[final_states] = [len(piece) == 1 for piece in pieces]
        self._longest_piece = max(len(piece.encode()) for piece in pieces)

    def shortest_paths(self, texts: Texts) -> RaggedArray:
        """Return the piece IDs on the shortest accepting path of each normalized text. Texts must be non-empty.

        Arcs only lead forward, so a single pass relaxes them all. Under BPE only one finite-weight path
        reaches each position, so the position identifies the state regardless of the previous piece.
        """
        is_long = texts.sizes > _SHORT_BYTES
        if not is_long.any():
            return self._swept_side_by_side(texts)
        text_bytes = RaggedArray(texts.data, texts.bounds)
        short = self._swept_side_by_side(
            Texts(*text_bytes.take(np.flatnonzero(~is_long)))
        )
        long = [
            self._swept_alone(text_bytes.at(row)) for row in np.flatnonzero(is_long)
        ]
        paths = RaggedArray(
            np.concatenate([short.values, *long]),
            sizes_to_bounds([*short.sizes, *map(len, long)]),
        )
        return paths.take(is_long.argsort(kind="stable").argsort())

    def _swept_side_by_side(self, texts: Texts) -> RaggedArray:
        arcs = self._composed_with(texts)
        arc_bounds = sizes_to_bounds(
            np.bincount(arcs.starts, minlength=len(texts.data))
        )
        distances = np.full(len(texts.data) + 1, np.inf)
        best_arcs = np.zeros(len(texts.data) + 1, np.int64)
        offsets = texts.bounds[:-1]
        ends = texts.bounds[1:]
        step = 0
        while len(offsets):
            counts = arc_bounds[offsets + 1] - arc_bounds[offsets]
            arc_ids = concat_ranges(arc_bounds[offsets], counts)
            costs = arcs.weights[arc_ids]
            targets = arcs.ends[arc_ids]
            if step:
                costs += distances[offsets].repeat(counts)
                if self._histories:
                    costs += self._pair_weights(
                        arcs.outputs[best_arcs[offsets]].repeat(counts),
                        arcs.outputs[arc_ids],
                    )
            improved = (costs < distances[targets]).nonzero()[0]
            distances[targets[improved]], best_arcs[targets[improved]] = (
                costs[improved],
                arc_ids[improved],
            )
            active = (offsets + 1 < ends).nonzero()[0]
            offsets = offsets[active] + 1
            ends = ends[active]
            step = step + 1

        on_path = np.zeros(len(texts.data) + 1, bool)
        offsets = texts.bounds[1:]
        starts = texts.bounds[:-1]
        while len(offsets):
            on_path[offsets] = True
            offsets = arcs.starts[best_arcs[offsets]]
            offsets, starts = offsets[offsets > starts], starts[offsets > starts]
        return RaggedArray(
            arcs.outputs[best_arcs[on_path]].astype(np.int32),
            on_path.cumsum()[texts.bounds],
        )

    def _swept_alone(self, text: np.ndarray) -> np.ndarray:
        """Return the piece IDs of one long text, storing only the best incoming arc at each position."""
        distances = memoryview(np.full(len(text) + 1, np.inf))
        backpointers, outputs = (
            memoryview(np.full(len(text) + 1, _NO_PIECE, np.int32)) for _ in range(2)
        )
        distances[0] = 0.0
        is_compatible = lru_cache(_SEGMENT_CHARACTERS)(self._stay_apart)
        for start, end, output, weight in self._arcs_by_stretches(text):
            if (cost := distances[start] + weight) < distances[end] and is_compatible(
                outputs[start], output
            ):
                distances[end], backpointers[end], outputs[end] = cost, start, output
        on_path = np.zeros(len(text) + 1, bool)
        offset = len(text)
        while offset:
            on_path[offset] = True
            offset = backpointers[offset]
        return np.asarray(outputs)[on_path]

    def _arcs_by_stretches(
        self, text: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        segment_starts = np.flatnonzero(text & 0xC0 != 0x80)[
            ::_SEGMENT_CHARACTERS
        ].tolist()
        for start, end in pairwise([*segment_starts, len(text)]):
            segment = text[start : end + self._longest_piece]
            arcs = self._composed_with(Texts(segment, np.array([0, len(segment)])))
            shifted = arcs._replace(starts=arcs.starts + start, ends=arcs.ends + start)
            yield from zip(
                *(column[shifted.starts < end].tolist() for column in shifted)
            )

    def _composed_with(self, texts: Texts) -> _Arcs:
        """Build the lattice arcs, sorted by start offset, by traversing the trie from all positions at once."""
        starts = np.arange(len(texts.data))
        limits = texts.bounds[1:].repeat(texts.sizes)
        states, depth = np.full(len(starts), _ROOT), 0
        arc_batches = []
        is_piece = np.zeros(len(starts), bool)
        while len(starts):
            states = (
                self._transitions.get_indexer(states << 8 | texts.data[starts + depth])
                + 1
            )
            depth += 1
            accepting = (self._outputs[states] != _NO_PIECE).nonzero()[0]
            finals = states[accepting]
            arc_starts = starts[accepting]
            arc_batches.append(
                _Arcs(
                    arc_starts,
                    arc_starts + depth,
                    self._outputs[finals],
                    self._weights[finals],
                )
            )
            is_piece[arc_starts] |= self._is_character[finals]
            active = ((states != _ROOT) & (starts + depth < limits[starts])).nonzero()[
                0
            ]
            starts, states = starts[active], states[active]

        is_char_start = texts.data & 0xC0 != 0x80
        fallback = (~is_piece[is_char_start][is_char_start.cumsum() - 1]).nonzero()[0]
        weights = is_char_start[fallback] * self._fallback_weight
        arc_batches.append(
            _Arcs(fallback, fallback + 1, self._byte_ids[texts.data[fallback]], weights)
        )
        arcs = _Arcs(*map(np.concatenate, zip(*arc_batches)))
        order = arcs.starts.argsort(kind="stable")
        return _Arcs(*(column[order] for column in arcs))

    def _pair_weights(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return piece-to-piece transition weights, computed lazily because there are too many to precompute."""
        pairs = left_ids << 31 | right_ids
        slots = (
            pairs.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        if len(misses := (entries >> 1 != pairs).nonzero()[0]):
            codes, unique_pairs = pd.factorize(pairs[misses])
            compatible = [
                self._stay_apart(*divmod(pair, 2**31)) for pair in unique_pairs.tolist()
            ]
            self._memo[slots[misses]] = entries[misses] = (
                unique_pairs << 1 | compatible
            )[codes]
        return np.where(entries & 1, 0.0, np.inf)

    @cached_property
    def _memo(self) -> np.ndarray:
        """A direct-mapped cache of recent pairs, indexed by hash, with the compatibility flag in the lowest bit."""
        return np.full(2**_MEMO_BITS, -1)

    def _history(self, piece: str) -> list[_Merge] | None:
        """Return the merges that build a piece from its characters, plus a sentinel, or None if it is unreachable."""
        symbols, history = list(piece), []
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                return None
            history.append(_Merge(symbols[0], symbols[-1], best_score))
            i = merge_scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [*history, _Merge(piece, piece, -math.inf)]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether both pieces are complete before any cross-boundary merge applies. Leftmost wins ties."""
        if left_id not in self._histories or right_id not in self._histories:
            return True
        left_steps = iter(self._histories[left_id])
        right_steps = iter(self._histories[right_id])
        (_, last, left_score), (first, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                first, _, right_score = next(right_steps)
            elif left_score > -math.inf:
                _, last, left_score = next(left_steps)
            else:
                return True
