"""Document-level statistics for quality filtering in any language with space-delimited words."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickloom.llm.arrays import sizes_to_bounds, segment_ids, run_bounds, iter_slices
from tickloom.llm.corpus import null_to_empty
from tickloom.llm.texts import Texts, hash_sequences, build_shingles

_CHARACTER_CLASSES = ("capital", "letter", "digit", "space", "punctuation", "symbol")
_PROSE_PUNCTUATION = ".,;:?'\"()-’“”«»¿¡…–—。、，"
_SENTENCE_ENDS = np.frombuffer(b'.!?"', np.uint8)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "short_word_share",
    "long_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "distinct_line_share",
    "top_line_share",
    "finished_line_share",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of `STATISTICS`. A zero denominator gives 0, so all are 0 for null or empty text."""

    def measure(texts: pa.Array) -> pa.Array:
        chunk_stats = [
            _compute_statistics(Texts.of(texts[chunk])) for chunk in iter_slices(texts)
        ]
        columns = [
            np.concatenate([stats[name] for stats in chunk_stats], dtype=float)
            for name in STATISTICS
        ]
        return pa.StructArray.from_arrays(columns, STATISTICS)

    # Mark the UDF nondeterministic so Spark evaluates it once instead of inlining it into every filter predicate.
    statistics_udf = arrow_udf(
        measure, ", ".join(f"{name} double" for name in STATISTICS)
    ).asNondeterministic()
    return statistics_udf(null_to_empty(text))


def _compute_statistics(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words()
    lines = texts.runs(texts.data != ord("\n"))
    trigrams = build_shingles(words, 3)
    word_bytes = words.ends - words.starts
    word_hashes = texts.lowered().hashes(words.starts, words.ends)
    class_counts = _count_character_classes(texts)
    char_counts = class_counts.sum(axis=1)

    def compute_share(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.diff(sizes_to_bounds(mask)[bounds]), np.diff(bounds))

    return {
        "words": words.counts,
        "word_length": _safe_ratio(
            char_counts - class_counts[:, _CHARACTER_CLASSES.index("space")],
            words.counts,
        ),
        "words_per_line": _safe_ratio(words.counts, lines.counts),
        **{
            f"{char_class}_share": _safe_ratio(count, char_counts)
            for char_class, count in zip(_CHARACTER_CLASSES, class_counts.T)
        },
        "short_word_share": compute_share(
            word_bytes <= _SHORT_WORD_BYTES, words.bounds
        ),
        "long_word_share": compute_share(word_bytes >= _LONG_WORD_BYTES, words.bounds),
        "sentence_end_share": compute_share(
            np.isin(texts.data[words.ends - 1], _SENTENCE_ENDS), words.bounds
        ),
        "finished_line_share": compute_share(
            np.isin(texts.data[lines.ends - 1], _SENTENCE_ENDS), lines.bounds
        ),
        **_compute_repetition_stats("word", word_hashes, words.counts),
        **_compute_repetition_stats(
            "trigram",
            hash_sequences(word_hashes, trigrams.starts, trigrams.ends),
            trigrams.counts,
        ),
        **_compute_repetition_stats(
            "line", texts.hashes(lines.starts, lines.ends), lines.counts
        ),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    matches = (
        category == "Lu",
        category[0] in "LM",
        category[0] == "N",
        character.isspace(),
        character in _PROSE_PUNCTUATION,
    )
    return (*matches, True).index(True)


def _count_character_classes(texts: Texts) -> np.ndarray:
    """Return character counts with one row per text and one column per character class."""
    data = texts.data.tobytes()
    decoded = [
        data[start:end].decode(errors="replace")
        for start, end in zip(texts.bounds[:-1], texts.bounds[1:])
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint8)
    class_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    n_classes = len(_CHARACTER_CLASSES)
    flat_indices = (np.arange(len(decoded)) * n_classes).repeat(
        [len(text) for text in decoded]
    ) + class_lookup[code_points]
    return np.bincount(flat_indices, minlength=len(decoded) * n_classes).reshape(
        -1, n_classes
    )


def _compute_repetition_stats(
    item_name: str, hashes: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each text's share of distinct items and the share of its most frequent item."""
    keys = np.sort(segment_ids(counts) << 40 | (hashes >> np.uint64(24)).view(np.int64))
    group_bounds = run_bounds(keys)
    rows = keys[group_bounds[:-1]] >> 40
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, rows, np.diff(group_bounds))
    return {
        f"distinct_{item_name}_share": _safe_ratio(
            np.bincount(rows, minlength=len(counts)), counts
        ),
        f"top_{item_name}_share": _safe_ratio(max_counts, counts),
    }
