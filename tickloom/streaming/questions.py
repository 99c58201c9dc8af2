"""Continuous similarity search: incrementally update the top matches for saved questions as chunks arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.operators.ranking import score_desc, first_per_group, top_k_per_group
from tickloom.retrieval.search import (
    CHUNK_KEY,
    DEFAULT_TOP_K,
    find_nearest_chunks,
    select_searchable,
)
from tickloom.session import cut_lineage
from tickloom.sources.store import Commit, Table

ANSWERS = Table(
    "answers",
    "question_id bigint, rank int, entry_no bigint, path string, chunk_no int, content string, similarity double",
)


def with_first_sightings(entries: DataFrame) -> DataFrame:
    """Return a stream's searchable entries, plus a marker row (null `entry_no`) for each chunk in its first batch.

    Spark's keyed state tracks the chunks already seen, so per-batch cost does not grow with history.
    The entries themselves bypass `dropDuplicates`, which would keep an arbitrary duplicate within a batch.
    """
    searchable = select_searchable(entries, "entry_no", *CHUNK_KEY, "content")
    return searchable.unionByName(
        searchable.select(*CHUNK_KEY).dropDuplicates(), allowMissingColumns=True
    )


@dataclass(frozen=True)
class AnswerQuestions:
    """Score each new chunk against the questions once, and merge the matches into each question's top `k`.

    The stream must come from `with_first_sightings`. Only the first searchable entry of a chunk is scored,
    so reloading a document cannot produce duplicate matches.
    """

    questions: DataFrame
    k: int = DEFAULT_TOP_K

    def __call__(self, commit: Commit, batch: DataFrame) -> None:
        checkpointed_batch = cut_lineage(batch)
        first_entries = first_per_group(
            checkpointed_batch.filter("entry_no IS NOT NULL"), CHUNK_KEY, ["entry_no"]
        )
        new_chunks = first_entries.join(
            checkpointed_batch.filter("entry_no IS NULL"), list(CHUNK_KEY), "left_semi"
        )
        matches = find_nearest_chunks(
            self.questions, new_chunks, self.k, ["entry_no"], [*CHUNK_KEY, "content"]
        )
        candidates = (
            commit.read(ANSWERS)
            .unionByName(matches)
            .dropDuplicates(["question_id", "entry_no"])
        )
        commit.replace(
            ANSWERS,
            top_k_per_group(
                candidates,
                ["question_id"],
                [score_desc("similarity"), "entry_no"],
                self.k,
            ),
        )
