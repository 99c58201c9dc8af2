"""Top-k selection. Spark applies the limit within each input partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

# Scores are compared at this many decimal places so that floating-point noise cannot break ties.
SCORE_DECIMALS = 9


def global_top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str = "position"
) -> DataFrame:
    """Return the first `k` rows sorted by `order_by`, with a 1-based rank in `rank_col`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group sorted by `order_by`, with a 1-based rank in `rank_col`."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {k:d}")


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group sorted by `order_by`."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def score_desc(score_col: str) -> Column:
    """Return a descending sort expression for a score, rounded to `SCORE_DECIMALS` exactly as in `quantize_scores`."""
    return expr(f"rint({score_col} * 1e{SCORE_DECIMALS})").desc()


def quantize_scores(scores: np.ndarray | float) -> np.ndarray:
    """Scale and round scores to the values that `score_desc` sorts by."""
    return np.rint(scores * 10.0**SCORE_DECIMALS)


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top `k` scores in each matrix row, without a full sort.

    Ties go to the lower column index. Entries equal to `-inf` are excluded.
    """
    keys = quantize_scores(scores)
    mask = keys > -np.inf
    if k < keys.shape[1]:
        cutoff = np.partition(keys, -k, axis=1)[:, [-k]]
        above, tied = keys > cutoff, keys == cutoff
        mask &= above | (
            tied
            & (
                np.cumsum(tied, axis=1, dtype=np.int32)
                <= k - above.sum(axis=1, keepdims=True)
            )
        )
    return np.nonzero(mask)
