"""Price and symbol constraints, and price change calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    format_number,
    lit,
    replace,
    when,
)

# Schema constraints for the bar and anomaly tables, and the alert threshold in percent.
PRICE_TYPE = "decimal(12,2)"
MOVE_TYPE = "decimal(18,4)"
MAX_SYMBOL_LENGTH = 10
THRESHOLD_PCT = 2.0

# The smallest double that overflows PRICE_TYPE when rounded to whole cents.
_PRICE_OVERFLOW = 9_999_999_999.995


def is_finite(price_col: str) -> Column:
    """Return true if the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return expr(f"{price_col} > double('-inf') AND {price_col} < double('inf')")


def fits_price_type(price_col: str) -> Column:
    """Return true if the price fits `PRICE_TYPE`. Unlike `try_cast`, this is pushed down to the Parquet scan."""
    return expr(
        f"{price_col} > -{_PRICE_OVERFLOW}D AND {price_col} < {_PRICE_OVERFLOW}D"
    )


def to_decimal_price(price_col: str) -> Column:
    """Cast the price to `PRICE_TYPE`, rounding half away from zero and preserving the column name."""
    return expr(f"CAST({price_col} AS {PRICE_TYPE}) AS {price_col}")


def change_pct(from_col: str = "open", to_col: str = "close") -> Column:
    """Return the signed percentage change, or null if the starting price is zero.

    Double precision and this order of operations are part of the definition: floating-point
    rounding determines which side of the threshold a change of exactly 2% falls on.
    """
    return expr(
        f"try_divide(double({to_col}) - double({from_col}), double({from_col})) * 100"
    )


def meets_threshold(
    move_pct: Column | str, threshold_pct: Column | float = THRESHOLD_PCT
) -> Column:
    """Return true if the absolute percentage change is at least `threshold_pct`."""
    return F.abs(move_pct) >= threshold_pct


def format_two_decimals(value: Column) -> Column:
    """Format a double to two decimal places, rounding its exact binary value half to even.

    `format_number` uses the shortest decimal representation of its argument, which loses precision for
    large values, so the integer and fractional parts are formatted separately. For magnitudes of 2^63
    and above, digits after the seventeenth print as zeros.
    """
    magnitude = F.abs(value)
    integer_part = magnitude.try_cast("bigint")
    exact_digits = (
        integer_part + format_number(magnitude - integer_part, 2).cast("decimal(3,2)")
    ).cast("string")
    digits = coalesce(exact_digits, replace(format_number(magnitude, 2), lit(",")))
    return concat(when(value < 0, "-").otherwise(""), digits)
