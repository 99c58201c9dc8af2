"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "row",
    "start",
    "end",
    "hash",
    "spans",
    "kept",
    "block",
    "tokens",
    "place",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "\x00\x00",
    "é" * 70,
    "😀 𝔘 ñ " * 30,
    "a" * 500,
    "ab " * 200,
    "   ",
)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition documents DataFrame. IDs default to a sequence starting at 0."""
    rows = list(zip(ids, texts) if ids else enumerate(texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with those the operators create."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_names)}
    )


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect the given columns into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"é{rng.randrange(40)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def overlapping_texts(seed: int, count: int) -> list[str | None]:
    """Generate exact and near-duplicates, shared passages at all alignments, periodic texts and edge cases."""
    rng = random.Random(seed)
    passages = [random_text(rng, length) for length in (15, 19, 49, 50, 51, 80, 200)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 300,
        "ab " * 90,
        random_text(rng, 3000, vocabulary=2),
        random_text(rng, 3000, vocabulary=2),
    ]
    while len(texts) < count:
        parts = [
            apply_random_edits(rng, rng.choice(passages), rng.choice([0, 0, 1, 3]))
            for _ in range(2)
        ]
        padding = [random_text(rng, rng.randrange(40), vocabulary=3) for _ in range(3)]
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(
                [padding[0], parts[0], padding[1], parts[1], padding[2]]
            )
        )
        texts += [rng.choice(texts)] * (rng.random() < 0.1)
    rng.shuffle(texts)
    return texts
