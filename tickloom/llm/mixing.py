"""Mixing sources by temperature, with built-in DataFrame operations only.

A source's weight is its share of all tokens raised to an exponent, then normalized: 1 keeps the
natural mix and 0 makes all sources equal. The weight times the budget is the source's quota. Its
documents are hashed into blocks, each epoch reads the blocks in a new permutation, and reading stops
at the quota. Only block totals are ever ordered, so a huge source is as parallel as a small one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    shiftright,
    struct,
    xxhash64,
)

from tickloom.llm.corpus import WORD_PATTERN, materialize, null_to_empty

BLOCK_TOKENS = 2**16

_BISECTION_STEPS_PER_JOB = 7
_BISECTION_JOBS = 3
# Blocks are ordered inside 2^12 shelves, and only one total per shelf is ordered for a whole source.
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixTarget:
    """What a mix should achieve.

    `entropy_bits` is the entropy wanted of the weights; without it, `evenness` says how far that
    lies on the way from the natural mix to the uniform one. `max_epochs` limits how often a source
    is read and wins over the entropy. `budget` is in tokens, by default as many as the corpus has.
    """

    entropy_bits: float | None = None
    evenness: float = 0.75
    max_epochs: float = 4.0
    budget: int | None = None


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Draw a mix of the `source`s: each row once for every epoch in which it is read, or not at all.

    Adds `n_tokens` (`tokens`, by default the words of `text`), the source's `weight`, the `epoch` and
    a `position` from 0 to 1; ordering by it interleaves the sources in proportion. Columns of these
    names are replaced and others pass through. A source misses its quota by at most half a document,
    and the draw depends only on the rows and the seed.

    Null is a source like any other, a null text has no tokens, and a source without tokens is left
    out. Repeated rows are drawn like different ones. No rows give no rows.
    """
    added = ["n_tokens", "weight", "epoch", "position"]
    others = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added
    ]
    return _sample_documents(docs, target, tokens, block_tokens, seed).select(
        *others, *added
    )


def resample_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """The rows of `mix_sources` with their columns unchanged."""
    return _sample_documents(docs, target, None, BLOCK_TOKENS, seed).select("row.*")


def _sample_documents(
    docs: DataFrame,
    target: MixTarget,
    tokens: Column | None,
    block_tokens: int,
    seed: int,
) -> DataFrame:
    counted = (
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        if tokens is None
        else greatest(tokens, lit(0))
    )
    rows = docs.select(
        struct("*").alias("row"),
        # Inside a struct, a null source equals itself in joins.
        struct("source").alias("origin"),
        counted.cast("long").alias("n_tokens"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    sizes = materialize(rows.drop("row"), "mix-sizes")
    sources = materialize(
        sizes.groupBy("origin").agg(
            F.sum("n_tokens").alias("tokens"), count("*").alias("rows")
        ),
        "mix-sources",
    )
    # A row without tokens still takes room in its block.
    volume = sources.agg(F.sum(col("tokens") + col("rows"))).first()[0] or 1
    block = pmod("draw", lit(math.ceil(volume / block_tokens))).alias("block")
    quotas = materialize(source_weights(sources.drop("rows"), target), "mix-quotas")
    visits = _schedule_block_reads(
        sizes.groupBy("origin", block).agg(F.sum("n_tokens").alias("size")),
        quotas,
        seed,
    )

    placed = rows.withColumn("block", block).withColumn(
        "offset", _exclusive_prefix_sum("n_tokens", ["origin", "block"], "draw")
    )
    return (
        placed.join(visits, ["origin", "block"])
        .withColumn("position", expr("(start + offset + n_tokens / 2) / quota"))
        .filter("position <= 1")
    )


def source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add the `exponent`, `weight` and `quota` to a table with each source's `tokens`, leaving out those with none.

    Entropy and repetition both fall as the exponent rises. The exponent is the greatest that
    reaches the entropy, raised as far as the repetition limit demands.
    """
    sources = sources.filter("tokens > 0")
    uniform, natural = _evaluate_exponents(sources, [0.0, 1.0]) or (None, None)
    if natural is None:
        return sources.withColumns(
            {"exponent": lit(1.0), "weight": lit(0.0), "quota": lit(0.0)}
        )
    budget = natural.mass if target.budget is None else target.budget
    if not 0 < budget <= target.max_epochs * natural.mass:
        raise ValueError(
            f"{target.max_epochs} epochs of {natural.mass:.0f} tokens cannot fill a budget of {budget}"
        )
    entropy = target.entropy_bits
    if entropy is None:
        entropy = natural.entropy + target.evenness * (
            uniform.entropy - natural.entropy
        )

    def is_high_enough(mix: Row) -> bool:
        return mix.entropy <= entropy and budget * mix.top_rate <= target.max_epochs

    chosen = (
        uniform
        if is_high_enough(uniform)
        else _bisect(sources, uniform, natural, is_high_enough)
    )
    mass = F.pow("tokens", lit(chosen.exponent))
    return sources.withColumns(
        {
            "exponent": lit(chosen.exponent),
            "weight": mass / chosen.mass,
            "quota": mass * (budget / chosen.mass),
        }
    )


def _evaluate_exponents(sources: DataFrame, exponents: Sequence[float]) -> list[Row]:
    """For each exponent, rising: the weights' `mass` before normalizing, `entropy` and greatest weight per token."""
    raised = sources.select("tokens", explode(lit(list(exponents))).alias("exponent"))
    totals = raised.withColumn("raised", F.pow("tokens", "exponent")).groupBy(
        "exponent"
    )
    mixes = totals.agg(
        expr("sum(raised) AS mass"),
        expr(
            "round(log2(sum(raised)) - sum(raised * log2(raised)) / sum(raised), 11) AS entropy"
        ),
        expr("max(raised / tokens) / sum(raised) AS top_rate"),
    )
    return sorted(mixes.collect())


def _bisect(
    sources: DataFrame, low: Row, high: Row, is_high_enough: Callable[[Row], bool]
) -> Row:
    """Halve the range of exponents. One job sums over the sources for all midpoints of the next few halvings."""
    parts = 2**_BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        step = (high.exponent - low.exponent) / parts
        between = _evaluate_exponents(
            sources, [low.exponent + step * part for part in range(1, parts)]
        )
        while between:
            middle = len(between) // 2
            if is_high_enough(between[middle]):
                high, between = between[middle], between[:middle]
            else:
                low, between = between[middle], between[middle + 1 :]
    return high


def _exclusive_prefix_sum(value: str, keys: Sequence[str], *order: str) -> Column:
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(earlier) - col(value)


def _schedule_block_reads(blocks: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Each reading of a block within its source's quota, with the tokens read before it as `start`."""
    turns = materialize(
        blocks.join(quotas, "origin")
        .withColumn(
            "epoch", expr("explode(sequence(0, int(ceil(quota / tokens)) - 1))")
        )
        .withColumn("turn", xxhash64(lit(seed), "origin", "epoch", "block"))
        .withColumn("shelf", shiftright("turn", 64 - _BUCKET_BITS)),
        "mix-turns",
    )
    shelf = ["origin", "epoch", "shelf"]
    shelves = turns.groupBy(*shelf).agg(F.sum("size").alias("size"))
    shelf_starts = shelves.select(
        *shelf,
        _exclusive_prefix_sum("size", ["origin", "epoch"], "shelf").alias(
            "shelf_start"
        ),
    )
    start = (
        col("epoch") * col("tokens")
        + col("shelf_start")
        + _exclusive_prefix_sum("size", shelf, "turn", "block")
    )
    visits = turns.join(shelf_starts, shelf).select(
        "origin", "block", "epoch", "weight", "quota", start.alias("start")
    )
    return visits.filter("start <= quota")
