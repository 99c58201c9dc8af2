"""Text decoding, sentence splitting and word tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, regexp_extract_all, try_validate_utf8

# A sentence spans the first to the last non-whitespace character between two periods.
# Whitespace includes Unicode whitespace and the separators U+001C to U+001F.
_SENTENCE_PATTERN = r"(?U)[^.\s\x1c-\x1f](?:[^.]*[^.\s\x1c-\x1f])?"
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def try_decode_utf8(binary_col: str) -> Column:
    """Decode `binary_col` as UTF-8, returning null for invalid input."""
    return try_validate_utf8(col(binary_col).cast("string"))


def sentences(text: Column | str) -> Column:
    """Split text into trimmed, non-empty sentences at every period, including decimal points as in 3.5."""
    return regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
