"""Row size estimation, for decisions based on bytes rather than row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    expr,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_WORD_BYTES = 8


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return sum(
        (_estimate_value_bytes(df[field.name], field.dataType) for field in df.schema),
        lit(0).cast("long"),
    )


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    match dtype:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case StructType():
            data_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            )
        case MapType():
            data_bytes = _estimate_value_bytes(
                map_keys(value), ArrayType(dtype.keyType)
            )
            data_bytes += _estimate_value_bytes(
                map_values(value), ArrayType(dtype.valueType)
            )
        case ArrayType(
            elementType=StringType()
            | BinaryType()
            | StructType()
            | MapType()
            | ArrayType()
        ):
            data_bytes = aggregate(
                value,
                expr("0L"),
                lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
            )
        case ArrayType():
            data_bytes = array_size(value) * _WORD_BYTES
        case _:
            return lit(_WORD_BYTES)
    return _WORD_BYTES + coalesce(data_bytes, lit(0))
