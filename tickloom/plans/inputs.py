"""Scratch stores initialized from an input table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickloom.sources.store import Store, Table, scratch_store
from tickloom.sources.tables import table_path


def create_store_from_input(
    spark: SparkSession, data_dir: str, source: str, table: Table
) -> Store:
    """Create a store with `table` initialized from the input table `source`. The input is not copied or modified."""
    store = scratch_store(spark, table.name)
    with store.commit() as commit:
        commit.adopt(table, table_path(data_dir, source))
    return store
