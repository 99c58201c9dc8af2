"""Pipeline that turns raw documents into training token IDs: filter, deduplicate, mix and tokenize.

Each stage takes the session, the previous stage's output and the input data directory. All stages except
the last preserve the input columns. Every stage tolerates nulls, duplicate rows, extra columns and empty
input; see each stage's docstring for how it handles them.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.mixing import resample_sources
from tickloom.llm.quality import drop_low_quality
from tickloom.llm.queries import load_piece_tokenizer, quality_model
from tickloom.llm.stages import run_stages
from tickloom.llm.tokenization import with_token_ids
from tickloom.session import build_session, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labels in `sf_dir`. Null text is treated as empty."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicates.

    Texts match when their five-word shingles have Jaccard similarity >= 0.8. Texts without words never match.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count. Null is its own source."""
    return resample_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with SentencePiece `ids`, `n_tokens` and `round_trip`. Null text yields no tokens."""
    return with_token_ids(docs, load_piece_tokenizer(spark)).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output as Parquet.

    Pass the `work_dir` of a previous run to resume it and skip completed stages.
    """
    return run_stages(
        spark, STAGES, sf_dir, work_dir or new_scratch_path(spark, "pipeline")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the token IDs."""
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the tokenized documents"
    )
    parser.add_argument(
        "--work-dir",
        help="shared folder for the stages' results; name it again to resume",
    )
    args = parser.parse_args(argv)
    run(
        SparkSession.getActiveSession() or build_session(), args.data_dir, args.work_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
