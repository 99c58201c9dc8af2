"""Table definitions shared by multiple jobs. Job-specific tables are declared alongside their job."""

from __future__ import annotations

from tickloom.functions.clock import epoch_micros_sql
from tickloom.functions.prices import MOVE_TYPE, PRICE_TYPE
from tickloom.sources.store import SERIAL, Table
from tickloom.sources.tables import SCHEMAS

_NOW = "convert_timezone('UTC', localtimestamp())"

BAR_TIME = epoch_micros_sql("window_start")

BARS = Table(
    "bars",
    SCHEMAS["stored_bars"],
    partitions={"bar_day": "date(window_start)"},
    sort_by=("window_start", "symbol"),
    defaults={"created_at": _NOW},
    spans={"bar_time": BAR_TIME},
)

# Reads can be pruned by detection time or bar time. Sorting by symbol enables Parquet page skipping
# when filtering on a symbol.
ANOMALIES = Table(
    "anomalies",
    f"""id bigint, symbol string, window_start timestamp_ntz, price_change_pct {MOVE_TYPE},
        open {PRICE_TYPE}, close {PRICE_TYPE}, event_count int, detected_at timestamp_ntz""",
    partitions={"detected_day": "date(detected_at)"},
    sort_by=("symbol", "detected_at"),
    defaults={"event_count": "NULL", "detected_at": _NOW},
    spans={SERIAL: "id", "bar_time": BAR_TIME},
)

CHUNKS = Table(
    "chunks",
    "id bigint, path string, chunk_no int, content string, embedding array<float>",
    defaults={"path": "NULL", "chunk_no": "NULL"},
    spans={SERIAL: "id"},
)


def build_quarantine_table(
    source: str, arrival: str | None = None, **spans: str
) -> Table:
    """Define the quarantine table for an input table: complete rejected rows plus a rejection reason.

    Partition by the date of the `arrival` column, or track value ranges with `spans`, to limit what a rerun scans.
    """
    partitions = {"arrival_day": f"date({arrival})"} if arrival else {}
    return Table(
        f"refused_{source}",
        f"{SCHEMAS[source]}, reason string",
        partitions,
        spans=spans,
    )
