"""Tests for resuming a multi-stage pipeline after a failure."""

import json

import pytest

import corpus_pipeline
from starcast.llm.stages import run_stages
from tests.helpers import assert_rows
from tests.llm.corpus import documents, generate_text


def make_suffix_stage(suffix):
    return lambda spark, docs, data_dir: docs.selectExpr(
        "doc_id", f"concat(text, {suffix}) AS text"
    )


STAGES = [(name, make_suffix_stage(f"'{name}'")) for name in "abc"]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    tables_dir = f"{tmp_path}/tables"
    run_dir = f"{tmp_path}/run"
    documents(spark, {1: "x", 2: None}).write.parquet(f"{tables_dir}/documents.parquet")
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            [STAGES[0], ("b", make_suffix_stage("raise_error('stopped')")), STAGES[2]],
            tables_dir,
            run_dir,
        )

    resumed = run_stages(spark, STAGES, tables_dir, run_dir)
    assert [result.reused for result in resumed] == [True, False, False]
    assert_rows(resumed[-1].table, [(1, "xabc"), (2, None)])
    assert all(
        result.reused for result in run_stages(spark, STAGES, tables_dir, run_dir)
    )

    documents(spark, {3: "y"}).write.mode("append").parquet(
        f"{tables_dir}/documents.parquet"
    )
    after_append = run_stages(spark, STAGES, tables_dir, run_dir)
    assert not any(result.reused for result in after_append)
    assert_rows(after_append[-1].table, [(1, "xabc"), (2, None), (3, "yabc")])


def test_cli_reports_row_count_and_path_per_stage(spark, tmp_path, monkeypatch, capsys):
    # Other tests still need the session's scratch directory.
    monkeypatch.setattr(corpus_pipeline, "discard_scratch", lambda spark: None)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    documents(spark, {1: generate_text(1, 50), 2: "short"}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/run"])
    (report,) = json.loads(capsys.readouterr().out)
    assert (report["stage"], report["row_count"], report["reused"]) == (
        "quality_rules",
        1,
        False,
    )
    assert_rows(spark.read.parquet(report["path"]), [(1, generate_text(1, 50))])
