"""SentencePiece normalization: a character-rewriting transducer followed by whitespace rules.

The transducer is deterministic and unweighted, so each input text has exactly one output.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import sizes_to_bounds
from tickloom.llm.texts import Texts

# The character that represents a space in a model file's pieces.
SPACE_MARK = "▁"

# Bit masks for a double-array unit's input label, value and two flags.
_LABEL = 2**31 | 0xFF
_VALUE = 2**31 - 1
_IS_FINAL = 2**8
_HAS_WIDE_OFFSET = 2**9
_UNCHANGED = -1


class UserDefinedSymbols:
    """The user-defined pieces of a model, such as `<mask>`, which are neither rewritten nor split."""

    def __init__(self, pieces: Collection[str]):
        longest_first = sorted(
            (piece.encode() for piece in pieces), key=len, reverse=True
        )
        self._choices = b"|".join(map(re.escape, longest_first))

    def spans(self, texts: Texts, overlapping: bool = False) -> np.ndarray:
        """Return the starts and ends of the longest symbol matches: left to right, or at every offset if `overlapping`."""
        matches = []
        if self._choices:
            pattern = re.compile(
                (b"(?=(%b))" if overlapping else b"(%b)") % self._choices
            )
            for start, end in pairwise(texts.bounds.tolist()):
                matches += (
                    match.span(1)
                    for match in pattern.finditer(texts.data.data, start, end)
                )
        return np.array(matches, np.int64).reshape(-1, 2).T


@dataclass(frozen=True)
class Normalizer:
    """Normalization rules stored in a double-array trie (Aoe, 1989) whose final states point into `replacements`."""

    units: np.ndarray
    replacements: bytes
    adds_space: bool
    squeezes_spaces: bool
    symbols: UserDefinedSymbols

    @classmethod
    def compiled(
        cls,
        character_map: bytes,
        adds_space: bool,
        squeezes_spaces: bool,
        symbols: UserDefinedSymbols,
    ) -> Normalizer:
        """Build a normalizer from a model's character map: the trie size, the trie and null-terminated replacements."""
        trie_end = 4 + int.from_bytes(character_map[:4], "little")
        units = np.frombuffer(character_map[4:trie_end], "<u4").astype(np.int64)
        return cls(
            units, character_map[trie_end:], adds_space, squeezes_spaces, symbols
        )

    def apply(self, raw_texts: pa.Array) -> pa.Array:
        """Normalize each text, using plain spaces instead of `SPACE_MARK` in the output."""
        texts = (
            self._rewritten(Texts.of(raw_texts)).to_arrow().cast(raw_texts.type)
            if len(self.units)
            else raw_texts
        )
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(
                pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), " " + SPACE_MARK), "  +", " "
            )
        if self.adds_space:
            space, separator = (pa.scalar(text, texts.type) for text in (" ", ""))
            is_empty = pc.equal(texts if self.squeezes_spaces else raw_texts, "")
            texts = pc.if_else(
                is_empty, texts, pc.binary_join_element_wise(space, texts, separator)
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _rewritten(self, texts: Texts) -> Texts:
        """Apply the longest matching rule at each position, from left to right."""
        data, parts, cursor = texts.data.tobytes(), [], 0
        match_starts, length_deltas = [], []
        for start, end, output in self._longest_matches(texts).tolist():
            if start >= cursor:
                parts += data[cursor:start], (
                    data[start:end]
                    if output == _UNCHANGED
                    else self._replacement(output)
                )
                match_starts.append(start)
                length_deltas.append(len(parts[-1]) - (end - start))
                cursor = end
        shifts = sizes_to_bounds(np.array(length_deltas, np.int64))[
            np.searchsorted(match_starts, texts.bounds)
        ]
        return Texts(
            np.frombuffer(b"".join([*parts, data[cursor:]]), np.uint8),
            texts.bounds + shifts,
        )

    def _replacement(self, offset: int) -> bytes:
        return self.replacements[offset : self.replacements.index(0, offset)]

    def _longest_matches(self, texts: Texts) -> np.ndarray:
        """Return (start, end, output) rows by traversing the trie from all offsets at once. Symbols override rules."""
        starts = np.arange(len(texts.data))
        text_ends = texts.bounds[1:].repeat(texts.sizes)
        ends = np.zeros_like(starts)
        outputs = np.zeros_like(starts)
        states = _offsets(self.units[:1]).repeat(len(starts))
        depth = 0
        while len(starts):
            labels = texts.data[starts + depth]
            units = self.units[states ^ labels]
            has_transition = units & _LABEL == labels
            starts, units, states = (
                starts[has_transition],
                units[has_transition],
                (states ^ labels ^ _offsets(units))[has_transition],
            )
            depth += 1
            is_final = units & _IS_FINAL > 0
            ends[starts[is_final]], outputs[starts[is_final]] = (
                starts[is_final] + depth,
                self.units[states[is_final]] & _VALUE,
            )
            in_bounds = starts + depth < text_ends[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]
        symbol_starts, symbol_ends = self.symbols.spans(texts, overlapping=True)
        ends[symbol_starts], outputs[symbol_starts] = symbol_ends, _UNCHANGED
        match_starts = np.flatnonzero(ends)
        return np.column_stack(
            [match_starts, ends[match_starts], outputs[match_starts]]
        )


def _offsets(units: np.ndarray) -> np.ndarray:
    return units >> 10 << np.where(units & _HAS_WIDE_OFFSET, 8, 0)
