"""Building small input tables by hand. All symbols, prices and texts in the tests are made up."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.vectors import DIMENSIONS
from tickloom.sources.tables import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")


def at(time: str) -> datetime:
    """A time of day on the date that the hand-written cases use."""
    return datetime.fromisoformat(f"2026-05-10T{time}")


def at_minute(number: float) -> datetime:
    """So many minutes after 13:00 on that date."""
    return at("13:00") + timedelta(minutes=number)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Rows under a DDL schema or an input table's name. Values missing at the end of a row are null."""
    layout = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist([dict(zip(layout.names, row)) for row in rows], layout)


def make_df(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """As `arrow_table`, as a DataFrame."""
    declared = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return (
        SparkSession.active()
        .createDataFrame(make_arrow_table(schema, rows), declared)
        .coalesce(3)
    )


def tick(
    message_id: int | None,
    symbol: str | None,
    price: float | None,
    time: str,
    received: str | None = None,
) -> tuple:
    """A row of `ticks`, received at once unless said otherwise."""
    return message_id, symbol, price, at(time), 100, at(received or time)


def emission_row(
    number: int, symbol: str | None, measures: Sequence, start: datetime = at("13:11")
) -> tuple:
    """A row of `bar_emissions` from open, high, low, close, count, first ID and last ID."""
    end = start + timedelta(minutes=1)
    return number, symbol, start, end, *measures, end + timedelta(seconds=number)


def bars(rows: Iterable[Sequence]) -> DataFrame:
    """Stored bars from symbol, start, open, close and optionally high, low and count."""
    given = make_df(
        "symbol string, window_start timestamp_ntz, open double, close double, high double, low double, ticks int",
        rows,
    )
    prices = {
        "open": "open",
        "high": "nvl(high, greatest(open, close))",
        "low": "nvl(low, least(open, close))",
        "close": "close",
    }
    return given.selectExpr(
        "symbol",
        "window_start",
        "window_start + INTERVAL 1 MINUTE AS window_end",
        *(
            f"CAST({value} AS decimal(12,2)) AS {name}"
            for name, value in prices.items()
        ),
        "nvl(ticks, 4) AS event_count",
        "1L AS first_message_id",
        "4L AS last_message_id",
        "window_start AS created_at",
    )


def vector(*leading: float | None) -> list:
    """An embedding that starts with the given values and is zero after them."""
    return [*leading, *[0.0] * (DIMENSIONS - len(leading))]


INVALID_VECTORS = [
    None,
    [],
    [1.0, 0.0],
    vector(),
    vector(NAN),
    vector(1.0, None),
    vector(-INFINITY),
    [*vector(1.0), 1.0],
]


def clustered_vectors(count: int, subjects: int, seed: int = 0) -> np.ndarray:
    """Embeddings of uneven length, scattered around a fixed set of subjects."""
    basis = np.random.default_rng(99).normal(size=(12, DIMENSIONS))
    centres = np.random.default_rng(98).normal(size=(subjects, len(basis)))
    random = np.random.default_rng(seed)
    points = (
        centres[random.integers(subjects, size=count)]
        + 0.35 * random.normal(size=(count, len(basis)))
    ) @ basis
    return (points * random.uniform(0.5, 2, size=(count, 1))).astype(np.float32)


def make_df_with_invalid_vectors(schema: str, vectors: np.ndarray) -> DataFrame:
    """Chunks or questions numbered from 0 with these embeddings, followed by every kind of unusable one."""
    return make_df(
        schema,
        [
            (number, None, values)
            for number, values in enumerate([*vectors.tolist(), *INVALID_VECTORS])
        ],
    )


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at unit length, in double precision."""
    doubles = vectors.astype(np.float64)
    return doubles / np.linalg.norm(doubles, axis=1, keepdims=True)


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """The given SQL expressions, or all columns, as sorted tuples with nulls first."""
    chosen = result.selectExpr(*columns) if columns else result
    return sorted(
        map(tuple, chosen.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
