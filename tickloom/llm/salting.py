"""Salted joins that distribute large, skewed groups of duplicates across many tasks.

Spark detects and splits hot keys by compressed size. That works for rows of IDs and hashes, but
duplicate texts compress to almost nothing, so rows containing text are salted by their known group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, explode, least, lit, pmod, sequence, xxhash64

# More salts than this would not improve parallelism.
_SALTS_PER_PARTITION = 8


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    n_buckets: Column,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting each key into about `n_buckets` buckets.

    `n_buckets` is a positive expression over the join keys, so the group size should be one of them. Lookup
    rows for small groups are not replicated. The `spread_by` columns should vary within a group.
    """
    max_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_salts = least(ceil(n_buckets), lit(max_salts))
    salted = df.withColumn("salt", pmod(xxhash64(*spread_by), n_salts))
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "salt"]).drop("salt")
