"""Helpers for evaluating row-level validation rules and reporting rejection reasons."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

# Maps each rejection reason to the condition a valid row must satisfy. A null condition counts as a failure.
Rules = Mapping[str, Column]


def first_failure_reason(rules: Rules) -> Column:
    """Return the rejection reason of the first failed rule, or null for a valid row."""
    return coalesce(
        *(
            when(condition, None).otherwise(reason)
            for reason, condition in rules.items()
        )
    )


def get_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail validation, with an added `reason` column."""
    return df.withColumn("reason", first_failure_reason(rules)).filter(
        "reason IS NOT NULL"
    )


def passes_all_rules(rules: Rules) -> Column:
    """Return true for valid rows, using a plain conjunction to allow predicate pushdown."""
    return reduce(and_, rules.values())
