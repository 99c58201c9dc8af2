"""Shared utilities for corpus operators: table schemas, document keys and intermediate tables.

A document consists of a `doc_id` and a `text`; null text is treated as empty. IDs should be unique,
but this is not required. Rows that match on both columns are the same document, and each receives
its result. Rows that share only the ID are different documents, ordered by a hash of the text.
When an operator chooses between IDs, it always prefers a non-null ID to a null one.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tickloom.session import new_scratch_path
from tickloom.sources.folders import Folder
from tickloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOC_KEY = ["id", "variant"]
DOC_KEY_SCHEMA = "id bigint, variant int"
LEAST_ID, GREATEST_ID = -(2**63), 2**63 - 1

_WRITE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_CLEANUP: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from `data_dir`."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def _key_columns(null_id: int) -> list[Column]:
    id_col = coalesce(col("doc_id").cast("long"), lit(null_id))
    return [id_col.alias("id"), F.hash(null_to_empty("text")).alias("variant")]


def to_keyed_documents(docs: DataFrame, null_id: int = GREATEST_ID) -> DataFrame:
    """Return each row's `DOC_KEY` (never null), its `doc_id` and its `text` as UTF-8 bytes."""
    text = null_to_empty("text").cast("binary")
    return docs.select(
        *_key_columns(null_id),
        col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
    )


def lookup_by_key(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Join `df` to `keys` on `DOC_KEY` and keep one row per key.

    The key set grows with the corpus, so a shuffle hash join is used regardless of its size. Only the
    matching rows are sorted.
    """
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(*DOC_KEY))
    joined = df.join(keys.hint("shuffle_hash"), DOC_KEY, how)
    return joined.withColumn("place", row_number).filter("place = 1").drop("place")


def filter_documents_by_key(
    docs: DataFrame, keys: DataFrame, null_id: int = GREATEST_ID
) -> DataFrame:
    """Return one row, with all its columns, for each document whose `DOC_KEY` is in `keys`."""
    keyed_docs = docs.select(*_key_columns(null_id), struct("*").alias("row"))
    return lookup_by_key(keyed_docs, keys).select("row.*")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so it is computed once and survives executor loss.

    Upstream shuffle files are cleaned up. The result has a known size and no partitioning, so Spark
    broadcasts it only if it is small, and can otherwise apply skew join optimization to hot keys.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, label)
    write_table(df, folder)
    if cleanup := _CLEANUP.get():
        parent, basename = posixpath.split(folder)
        cleanup.callback(Folder(spark, parent).delete, basename)
    return spark.read.schema(df.schema).parquet(folder)


def write_table(df: DataFrame, folder: str) -> None:
    """Write `df` as Parquet to a new folder and clean up the upstream shuffle files."""
    with _temporary_conf(df.sparkSession, _WRITE_CONF):
        df.write.parquet(folder, compression="zstd")


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the intermediate tables created inside the block. Write out any results before exiting."""
    with ExitStack() as cleanup:
        cleanup.callback(_CLEANUP.reset, _CLEANUP.set(cleanup))
        yield


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield
