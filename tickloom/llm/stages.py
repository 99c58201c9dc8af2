"""Run corpus stages in sequence, with checkpoints so an interrupted job resumes after its last completed stage."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.corpus import temporary_tables, write_table
from tickloom.sources.folders import Folder
from tickloom.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_MANIFEST_FILE = "recipe.txt"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> DataFrame:
    """Apply named stages to the documents in `data_dir`, checkpointing each stage's output under `work_dir`.

    Completed stages are skipped, and an incomplete stage is rerun into a new directory. A work directory
    is tied to one input directory and one list of stages; reusing it with others raises `ValueError`.
    A stage's temporary tables are deleted as soon as its output is written.
    """
    work_folder = Folder(spark, work_dir)
    _ensure_manifest_matches(
        work_folder,
        " -> ".join([Folder(spark, data_dir).location, *(name for name, _ in stages)]),
    )
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for stage_number, (name, stage) in enumerate(stages, start=1):
        success_markers = work_folder.matching(f"{stage_number}-{name}-*/_SUCCESS")
        output_path = work_folder / (
            posixpath.dirname(success_markers[0])
            if success_markers
            else f"{stage_number}-{name}-{uuid.uuid4().hex}"
        )
        if not success_markers:
            with temporary_tables():
                write_table(stage(spark, docs, data_dir), output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _ensure_manifest_matches(work_folder: Folder, manifest: str) -> None:
    if not work_folder.has(_MANIFEST_FILE):
        work_folder.publish_text(_MANIFEST_FILE, manifest)
    elif (existing_manifest := work_folder.read_text(_MANIFEST_FILE)) != manifest:
        raise ValueError(
            f"{work_folder.location} holds the results of another job: {existing_manifest}"
        )
