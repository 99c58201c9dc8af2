"""Tests for the stage runner: resuming after a failure and cleaning up temporary tables."""

from pathlib import Path

import pytest

from tests.llm.corpora import documents
from tickloom.llm.corpus import materialize
from tickloom.llm.stages import run_stages
from tickloom.session import get_shared_root


@pytest.fixture
def corpus_dir(spark, tmp_path):
    documents(spark, ["a", None, "b", "c"]).write.parquet(
        str(tmp_path / "tables" / "documents.parquet")
    )
    return str(tmp_path / "tables")


def test_failed_job_resumes_after_last_completed_stage(spark, corpus_dir, tmp_path):
    calls = []

    def make_filter_stage(condition):
        def stage(spark, docs, data_dir):
            calls.append(condition)
            return docs.filter(condition)

        return stage

    def run_pipeline(second_condition):
        stages = [
            ("filled", make_filter_stage("text IS NOT NULL")),
            ("late", make_filter_stage(second_condition)),
        ]
        return sorted(
            run_stages(spark, stages, corpus_dir, str(tmp_path / "work")).collect()
        )

    failing_condition = "assert_true(doc_id < 3, 'cut short') IS NULL"
    with pytest.raises(Exception, match="cut short"):
        run_pipeline(failing_condition)
    assert (
        run_pipeline("doc_id > 0") == run_pipeline("doc_id > 0") == [(2, "b"), (3, "c")]
    )
    assert calls == ["text IS NOT NULL", failing_condition, "doc_id > 0"]


def test_rejects_work_dir_of_another_job(spark, corpus_dir, tiny_data_dir, tmp_path):
    run_stages(spark, [], corpus_dir, str(tmp_path / "work"))
    with pytest.raises(ValueError, match="another job"):
        run_stages(spark, [], tiny_data_dir, str(tmp_path / "work"))


def test_deletes_only_tables_materialized_within_a_stage(spark, corpus_dir, tmp_path):
    before_df = materialize(spark.range(3), "before")
    stages = [("copy", lambda spark, docs, data_dir: materialize(docs, "inside"))]
    result_df = run_stages(spark, stages, corpus_dir, str(tmp_path / "work"))
    after_df = materialize(spark.range(2), "after")
    assert (before_df.count(), result_df.count(), after_df.count()) == (3, 4, 2)
    assert list(Path(get_shared_root(spark)).glob("inside-*")) == []
