"""Result store initialization."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.market.bars import BAR_KEY
from tickloom.sources.catalog import ANOMALIES, BARS, CHUNKS
from tickloom.sources.store import Store


def initialize_store(
    store: Store,
    bars: DataFrame | None = None,
    anomalies: DataFrame | None = None,
    chunks: DataFrame | None = None,
) -> None:
    """Create the bar, anomaly and chunk tables if they do not exist, and insert the given rows whose keys are new."""
    with store.commit() as commit:
        commit.create(BARS, ANOMALIES, CHUNKS)
        for table, df, key in (
            (BARS, bars, BAR_KEY),
            (ANOMALIES, anomalies, ["id"]),
            (CHUNKS, chunks, ["id"]),
        ):
            if df is not None:
                commit.append_absent(table, df, key)
