"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Identical sets are deduplicated before the join. Similar sets are guaranteed to share a signature, so
the first stage shuffles only signatures. Each shared signature gets a blocking key (`home`), the ID of
a related document. Sets are grouped by their blocking keys and compared with `set_join`. Pairs are
never materialized as rows: a task returns one link count and one edge per set.

A skewed key is split into blocks of bounded size, and each block pair (tile) is joined in memory.
Sets close to a skewed key's consensus set are pairwise similar by the triangle inequality. They form
a clique, whose links are counted without pairwise comparisons. When only components are needed, the
same shortcut applies to every set that is similar to the key's most representative set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.arrays import RaggedArray, run_bounds, split_batches, rebatch_by_group
from tickloom.llm.corpus import (
    GREATEST_ID,
    DOC_KEY,
    DOC_KEY_SCHEMA,
    filter_documents_by_key,
    to_keyed_documents,
    materialize,
    lookup_by_key,
)
from tickloom.llm.salting import join_salted
from tickloom.llm.set_join import (
    JaccardThreshold,
    build_inverted_index,
    find_similar_sets,
)
from tickloom.llm.shingle_sets import Shingler, signatures
from tickloom.llm.texts import Texts
from tickloom.operators.components import connected_components

BLOCK_TOKENS = 2**18

# Fixed overhead added to each set's token count. This also bounds the number of sets per block.
_SET_WEIGHT = 128
_LEAST_BLOCK_TOKENS = 2**14
_BATCH_TOKENS = 2**19
_TILE = ["home", "low", "high"]


class _JoinConfig(NamedTuple):
    """Settings for one join. If `counts_links` is false, components are correct but link counts are not."""

    shingle_words: int
    threshold: JaccardThreshold
    block_tokens: int
    counts_links: bool


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least `similarity`.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle; a null text or one with no words has no links. Returns
    one row per input row: `doc_id`, `n_shingles`, `component_id` (the minimum ID in its connected
    component) and `n_links` (the number of other rows it is linked to).

    Duplicate rows are linked to each other. `component_id` is null only if the component has no
    non-null ID. Extra columns are ignored, and empty input produces empty output.
    """
    return _assign_components(
        docs,
        _JoinConfig(
            shingle_words,
            JaccardThreshold.of(similarity),
            block_tokens,
            counts_links=True,
        ),
    ).select(
        "doc_id",
        "n_shingles",
        expr(f"IF(least.id = {GREATEST_ID}, doc_id, least.id)").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Keep the row with the minimum ID in each `near_duplicates` component, preserving all columns."""
    components = _assign_components(
        docs,
        _JoinConfig(
            shingle_words,
            JaccardThreshold.of(similarity),
            block_tokens,
            counts_links=False,
        ),
    )
    return filter_documents_by_key(
        docs, components.filter(col("least") == struct(*DOC_KEY))
    )


def _assign_components(docs: DataFrame, config: _JoinConfig) -> DataFrame:
    """Return each row's key, `n_shingles`, `n_links` and the minimum key in its component (`least`)."""
    documents = to_keyed_documents(docs)
    shingler = Shingler.ordered_for(documents, config.shingle_words)
    profiles = materialize(
        documents.mapInArrow(
            partial(_profile_documents, shingling=shingler, threshold=config.threshold),
            f"{DOC_KEY_SCHEMA}, doc_id bigint, n_shingles bigint, set_id binary, signatures array<bigint>",
        ),
        "set-profiles",
    )
    distinct_sets = materialize(
        profiles.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min(struct(*DOC_KEY)).alias("least"), count("*").alias("copies")),
        "distinct-sets",
    )
    candidates = distinct_sets.select("least.*", "set_id", "copies").join(
        _assign_blocking_keys(profiles), DOC_KEY
    )
    sets = materialize(
        lookup_by_key(documents, materialize(candidates, "set-homes"), "inner")
        .select("set_id", "copies", "homes", "text")
        .mapInArrow(
            partial(_with_tokens, shingling=shingler),
            "set_id binary, copies bigint, homes array<bigint>, tokens array<bigint>",
        ),
        "token-sets",
    )
    links = _find_similarity_edges(sets, _with_balanced_block_size(config, sets))
    return profiles.join(
        _summarize_sets(distinct_sets, links), "set_id", "left"
    ).withColumns(
        {
            "least": coalesce("least", struct(*DOC_KEY)),
            "n_links": coalesce("n_links", lit(0)),
        }
    )


def _assign_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Return the blocking keys (`homes`) of every document that shares a signature.

    Each signature maps to the minimum ID that has it, then to the minimum ID that shares any signature
    with that document. The second hop gives a group of near duplicates one key instead of one per variation.
    """
    postings = profiles.select(*DOC_KEY, explode("signatures").alias("signature"))
    signature_stats = postings.groupBy("signature").agg(
        F.min("id").alias("holder"), count("*").alias("count")
    )
    shared_signatures = materialize(
        signature_stats.filter("count > 1").drop("count"), "shared-signatures"
    )
    first_hop = materialize(
        postings.join(shared_signatures, "signature")
        .select(*DOC_KEY, "holder")
        .distinct(),
        "signature-leads",
    )
    second_hop = materialize(
        first_hop.groupBy("id").agg(F.min("holder")).toDF("holder", "home"),
        "holder-homes",
    )
    return (
        first_hop.join(second_hop, "holder")
        .groupBy(*DOC_KEY)
        .agg(collect_set("home").alias("homes"))
    )


def _with_balanced_block_size(config: _JoinConfig, sets: DataFrame) -> _JoinConfig:
    """Reduce the block size to the average partition size to avoid straggler tasks."""
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tokens_per_partition = (
        sets.agg(F.sum(size("tokens") + _SET_WEIGHT)).first()[0] or 0
    ) // num_partitions
    return config._replace(
        block_tokens=min(
            max(tokens_per_partition, _LEAST_BLOCK_TOKENS), config.block_tokens
        )
    )


def _find_similarity_edges(sets: DataFrame, config: _JoinConfig) -> DataFrame:
    """Return edges from `set_id` to a `neighbour` in its component, with `links` counts that sum to the set's total."""
    # Cap each set's weight at the block size so that a key never has more blocks than sets.
    weight = least(size("tokens") + _SET_WEIGHT, lit(config.block_tokens))
    members = sets.select(
        "set_id", weight.alias("weight"), explode("homes").alias("home")
    )
    skewed_keys = (
        members.groupBy("home")
        .agg(F.sum("weight").alias("load"))
        .filter(col("load") > config.block_tokens)
    )
    skewed_members = members.drop("weight").join(
        materialize(skewed_keys, "crowded-homes"), "home"
    )
    cliques = _find_cliques(sets, materialize(skewed_members, "crowds"), config)

    # Avoid double counting: exclude pairs that share a clique, a lower blocking key, or a block in a two-block tile.
    exclusion_groups = expr(
        """concat(transform(filter(homes, other -> other < home), other -> xxhash64('home', other)),
                  array(IF(clique IS NULL, xxhash64(set_id), xxhash64('clique', clique)),
                        IF(low = high, xxhash64(set_id), xxhash64('block', block))))"""
    )
    tiles = (
        sets.join(
            _blocks(
                members.join(cliques.drop("copies"), "set_id", "left"),
                config.block_tokens,
            ),
            "set_id",
        )
        .withColumn("other", expr("explode(sequence(0, partners - 1))"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_TILE, "set_id", "copies", "tokens", exclusion_groups.alias("circles"))
    )
    tile_edges = (
        tiles.repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .mapInArrow(
            partial(_join_tiles, threshold=config.threshold),
            "set_id binary, neighbour binary, links bigint",
        )
    )
    clique_totals = cliques.groupBy("clique").agg(
        F.min("set_id").alias("neighbour"), F.sum("copies").alias("total")
    )
    clique_edges = cliques.join(materialize(clique_totals, "clique-totals"), "clique")
    return materialize(
        tile_edges.union(
            clique_edges.selectExpr("set_id", "neighbour", "total - copies")
        ),
        "set-links",
    )


def _find_cliques(
    sets: DataFrame, skewed_members: DataFrame, config: _JoinConfig
) -> DataFrame:
    """Find sets close to the centre of a skewed key, using the matching key with the highest load as their `clique`.

    Two sets are similar if their symmetric difference is at most (1 - t) / (1 + t) of their combined
    size. This is guaranteed when each differs from the centre by at most that fraction of its own size.
    Any centre gives correct results, so it is computed from a one-block sample of the key's sets.
    """
    members = sets.join(skewed_members, "set_id")
    num_blocks = ceil(col("load") / config.block_tokens)
    sample = members.filter(pmod(xxhash64("set_id", "home"), num_blocks) == 0)
    sample_by_key = sample.select("home", "load", "tokens").groupBy("home")
    centres = sample_by_key.applyInArrow(
        lambda block: _compute_centre(block, config),
        "home bigint, load bigint, centre array<bigint>",
    )
    distance = expr(
        "bigint(size(tokens)) + size(centre) - 2 * size(array_intersect(tokens, centre))"
    )
    sizes = size("tokens").cast("long") + (0 if config.counts_links else size("centre"))
    numerator = config.threshold.shared
    denominator = config.threshold.united
    with_centres = join_salted(
        members,
        materialize(centres, "home-centres"),
        ["home", "load"],
        num_blocks,
        spread_by=["set_id"],
    )
    clique_members = with_centres.filter(
        distance * (denominator + numerator) <= sizes * (denominator - numerator)
    )
    clique_id = max_by("home", struct("load", "home")).alias("clique")
    return materialize(
        clique_members.groupBy("set_id", "copies").agg(clique_id), "cliques"
    )


def _blocks(members: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each member a `block` within its blocking key, to be paired with the first `partners` blocks.

    The key's largest clique by weight fills the last blocks, which need not be compared with each other.
    """
    clique_loads = members.groupBy("home", "clique").agg(F.sum("weight").alias("load"))
    main_clique = F.max(expr("IF(clique IS NULL, NULL, struct(load, clique))")).alias(
        "main"
    )
    key_loads = materialize(
        clique_loads.groupBy("home").agg(F.sum("load").alias("load"), main_clique),
        "home-parts",
    )
    main_load = coalesce("main.load", lit(0))
    num_other_blocks = ceil((col("load") - main_load) / block_tokens)
    num_main_blocks = ceil(main_load / block_tokens)
    in_main_clique = col("clique") == col("main.clique")
    salt = xxhash64("set_id", "home")
    block = when(
        in_main_clique, num_other_blocks + pmod(salt, num_main_blocks)
    ).otherwise(pmod(salt, num_other_blocks))
    num_paired_blocks = when(in_main_clique, num_other_blocks).otherwise(
        num_other_blocks + num_main_blocks
    )
    assignments = members.join(key_loads, "home").withColumns(
        {"block": block, "partners": num_paired_blocks}
    )
    return assignments.filter("partners > 0").select(
        "set_id", "home", "clique", "block", "partners"
    )


def _summarize_sets(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct set's per-document `n_links` and the minimum key in its component (`least`)."""
    edges = links.filter("set_id != neighbour").selectExpr(
        "set_id AS node", "neighbour"
    )
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    sets = materialize(
        distinct_sets.join(link_counts, "set_id", "left").join(
            components, "set_id", "left"
        ),
        "set-components",
    )
    representatives = (
        sets.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("least").alias("leader"))
    )
    # Give each unlinked set its own component so that null does not become a hot join key.
    labelled_sets = sets.withColumn("component", coalesce("component", "set_id"))
    summaries = labelled_sets.join(
        materialize(representatives, "component-leaders"), "component", "left"
    ).selectExpr(
        "set_id",
        "coalesce(leader, least) AS least",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    return materialize(summaries, "set-summaries")


def _profile_documents(
    batches: Iterator[pa.RecordBatch], shingling: Shingler, threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = shingling.of(Texts.of(batch["text"]))
        digests = [
            hashlib.sha256(sets.at(row)).digest()[:16] for row in range(len(batch))
        ]
        yield (
            batch.drop_columns("text")
            .append_column("n_shingles", pa.array(sets.sizes))
            .append_column("set_id", pa.array(digests, pa.binary()))
            .append_column("signatures", signatures(sets, threshold).to_arrow())
        )


def _with_tokens(
    batches: Iterator[pa.RecordBatch], shingling: Shingler
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield batch.drop_columns("text").append_column(
            "tokens", shingling.of(Texts.of(batch["text"])).to_arrow()
        )


def _compute_centre(block: pa.Table, config: _JoinConfig) -> pa.Table:
    """Return the majority tokens, or the nearest set in components-only mode, where the centre must be a member."""
    sets = RaggedArray.of(block["tokens"].combine_chunks())
    tokens, inverse, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_majority = 2 * counts > len(block)
    scores = np.add.reduceat(np.where(is_majority[inverse], 1, -1), sets.bounds[:-1])
    centre = tokens[is_majority] if config.counts_links else sets.at(scores.argmax())
    return pa.table(
        {"home": block["home"][:1], "load": block["load"][:1], "centre": [centre]}
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE, "tokens", _BATCH_TOKENS):
        sets = RaggedArray.of(batch["tokens"])
        exclusion_groups = RaggedArray.of(batch["circles"])
        copies = batch["copies"].to_numpy()
        neighbours = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for start, end in pairwise(
            run_bounds(*(batch[name].to_numpy() for name in _TILE))
        ):
            tile_rows = np.arange(start, end)
            roots, link_counts[tile_rows] = _join_tile(
                sets.take(tile_rows),
                exclusion_groups.take(tile_rows),
                copies[tile_rows],
                threshold,
            )
            neighbours[tile_rows] = start + roots
        edges = {
            "set_id": batch["set_id"],
            "neighbour": batch["set_id"].take(neighbours),
            "links": link_counts,
        }
        yield pa.record_batch(edges).filter(
            (link_counts > 0) | (neighbours != np.arange(len(batch)))
        )


def _join_tile(
    sets: RaggedArray,
    exclusion_groups: RaggedArray,
    copies: np.ndarray,
    threshold: JaccardThreshold,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's component root (lowest index in the tile) and its link count outside its exclusion groups."""
    exclusion_groups, group_members = build_inverted_index(exclusion_groups)
    roots = np.arange(len(copies))
    link_counts = np.zeros(len(copies), np.int64)
    for set_index, matches in find_similar_sets(sets, threshold):
        if len(matches) > 1:
            eligible_copies = copies.copy()
            eligible_copies[
                group_members.take(exclusion_groups.at(set_index)).values
            ] = 0
            link_counts[set_index] = eligible_copies[matches].sum()
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[roots[matches]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots, link_counts
