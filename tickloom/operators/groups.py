"""Skew-tolerant joins of per-group values back to their rows.

Spark cannot automatically split a skewed join key when one side was just aggregated on that key, or
when the result is aggregated on it next. These joins salt the key, which distributes it across
partitions and lets adaptive query execution (AQE) split it further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, median, percentile_approx

from tickloom.operators.sizes import estimate_row_bytes
from tickloom.session import cut_lineage

_NUM_SALTS = 16
_SKETCH_ACCURACY = 10_000


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", expr(f"int(pmod(xxhash64({spread_by}), {_NUM_SALTS}))")
    )


def _replicate_across_salts(lookup: DataFrame) -> DataFrame:
    return lookup.withColumn("_salt", expr(f"explode(sequence(0, {_NUM_SALTS - 1}))"))


def broadcast_if_small(df: DataFrame, max_bytes: int = 32 << 20) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its estimated size is at most `max_bytes`.

    AQE would also switch to a broadcast join, but only after shuffling the large side.
    """
    materialized = cut_lineage(df)
    size_bytes = (
        materialized.agg(F.sum(estimate_row_bytes(materialized))).first()[0] or 0
    )
    return broadcast(materialized) if size_bytes <= max_bytes else materialized


def find_existing_keys(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of `history` that also occur in `batch`, for use as the right side of an anti join.

    A direct anti join would shuffle a large history for every batch. With this semi join, Spark
    can broadcast a batch that is under the broadcast threshold and only scan the history.
    """
    return history.select(*keys).join(batch.select(*keys), list(keys), "left_semi")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join `df` to a lookup with one row per key, salting on `spread_by`, which should vary within a key."""
    return (
        _with_salt(df, spread_by)
        .join(_replicate_across_salts(lookup), [*keys, "_salt"], "left")
        .drop("_salt")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], spread_by: str
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by `keys`. Rows with a null key get nulls.

    Each group's result is replicated only to the salts it uses, so small groups add no overhead.
    """
    salted = _with_salt(df, spread_by)
    aggregated = salted.groupBy(*keys).agg(
        *aggregates, expr("bit_or(shiftleft(1, _salt)) AS _used")
    )
    replicated = _replicate_across_salts(aggregated).filter("bit_get(_used, _salt) = 1")
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt", "_used")


def exact_median(
    df: DataFrame,
    output_col: str,
    column: str,
    keys: Sequence[str],
    spread_by: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with the exact median of `column` and any `extra_aggs`.

    Spark's `median` holds every distinct value of a group in one task. To limit memory use, a quantile
    sketch first bounds the median with a guaranteed rank error. Clamping the values to those bounds
    preserves the median and reduces the distinct values to under 0.1% of the row count.
    """
    margin = 2 / _SKETCH_ACCURACY
    bounds = percentile_approx(
        column, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    ).alias("_bracket")
    clamped = expr(
        f"IF({column} IS NULL, NULL, least(greatest({column}, _bracket[0]), _bracket[1]))"
    )
    with_bounds = with_group_aggregates(df, keys, [bounds], spread_by)
    return with_bounds.groupBy(*keys).agg(
        median(clamped).alias(output_col), *extra_aggs
    )
