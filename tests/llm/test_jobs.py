"""End-to-end tests for the corpus jobs and pipeline."""

from functools import partial

import duckdb
import pytest

import corpus_pipeline
from starcast.catalog import load_reference_sql
from starcast.llm.cli import JOBS, main
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_dataframe
from tests.helpers import assert_same_table, run_actions_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)

TABLES = ("documents", "pages", "benchmark", "labels")


@pytest.fixture(scope="module")
def on_empty_tables(spark, sample_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        spark.read.parquet(f"{sample_dir}/{name}.parquet").filter(
            "false"
        ).write.parquet(f"{input_dir}/{name}.parquet")

    def run_and_collect(job):
        return job(spark, str(input_dir)).collect()

    jobs = {"pipeline": corpus_pipeline.run, **JOBS}
    return run_actions_concurrently(
        {name: partial(run_and_collect, job) for name, job in jobs.items()}
    )


@pytest.mark.parametrize("name", ["pipeline", *JOBS])
def test_empty_input_returns_no_rows(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


@pytest.mark.parametrize("name", ["near_duplicates", "benchmark_contamination"])
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        assert_same_table(
            JOBS[name](spark, sample_dir),
            conn.sql(load_reference_sql(name)).to_arrow_table(),
        )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # The email address and benchmark question are synthetic.
    original = generate_text(1, 200)
    question = generate_text(2, 40)
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (21, original),
        (21, original),
        (20, original.upper()),
        (22, mutate_text(original, 0, 2)),
    ]
    rows += [
        (23, f"{generate_text(3, 100)} {question}"),
        (24, f"{generate_text(4, 50)} jo.doe@example.org"),
        (None, generate_text(5, 30)),
    ]
    create_local_dataframe(
        spark, [(1, question)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = input_df = with_conflicting_columns(documents(spark, rows))

    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        rows_by_stage[name] = sorted(docs.collect(), key=lambda row: row.doc_id or 0)
        assert name == "packing" or docs.dtypes == input_df.dtypes
    ids_by_stage = {
        name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()
    }
    assert ids_by_stage["quality_rules"] == [None, 12, 21, 21, 22, 23, 24]
    assert ids_by_stage["near_duplicates"] == [None, 12, 21, 23, 24]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["pii"]
        == list(dict.fromkeys(ids_by_stage["packing"]))
        == [None, 12, 21, 24]
    )
    assert (
        rows_by_stage["pii"][:3] == rows_by_stage["decontamination"][:3]
        and "jo.doe" not in rows_by_stage["pii"][3].text
    )


def test_cli_writes_job_output(spark, sample_dir, tmp_path, monkeypatch, capsys):
    # Skip cleanup because other tests still need the session's scratch directory.
    monkeypatch.setattr("starcast.llm.cli.discard_scratch", lambda spark: None)
    main(["shard_assignment", sample_dir, f"{tmp_path}/result"])
    assert (
        f'"row_count": {spark.read.parquet(f"{sample_dir}/documents.parquet").count()}'
        in capsys.readouterr().out
    )
