"""Streaming jobs produce the same tables regardless of arrival order, batch boundaries and restarts."""

import shutil
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest

from starcast.catalog import discover_jobs
from starcast.evaluation.errors import compute_rmse
from starcast.models.rating_model import TrainingSet
from starcast.models.settings import QUICK_SETTINGS
from starcast.sources.tables import read_table
from starcast.streaming.features import BusinessMeans
from starcast.streaming.ingest import ReviewIngest
from starcast.streaming.refresh import ModelRefresh
from starcast.streaming.runtime import STATE_SETTINGS, stream_table
from starcast.streaming.serving import LiveScoring
from tests.helpers import (
    assert_rows,
    assert_same_table,
    run_sql_definition,
    make_ratings_table,
    run_actions_concurrently,
    read_source_as_pandas,
    write_records,
)

STREAMED_TABLES = {
    "stream_review_ingest": ["json_lines"],
    "stream_business_smoothed_mean": ["ratings_train"],
    "stream_review_vote_means": ["reviews"],
    "stream_tip_stats": ["tips"],
    "stream_monthly_activity": ["reviews", "tips"],
    "stream_user_profile_upsert": ["users"],
    "stream_error_monitor": ["ratings_test"],
}


def write_stream_file(input_dir, table, records):
    """Add one file to a streamed table atomically, as Spark's file source requires."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    write_records(input_dir / "arriving", table, records)
    (input_dir / "arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def simulate_crash_before_commit(output, batch_no):
    """Copy a stream's output directory as if it had crashed after writing a batch but before committing it."""

    def ignore_commit_files(directory, filenames):
        return (
            [str(batch_no), f".{batch_no}.crc"] if directory.endswith("commits") else []
        )

    return shutil.copytree(
        output, output.with_name("after-crash"), ignore=ignore_commit_files
    )


@pytest.fixture(scope="module")
def streams_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def interrupted(spark, awkward_dir, streams_dir):
    """Run each job on three batches of shuffled rows, with a restart after the first and a crash during the second."""

    def run_with_restarts(name):
        input_dir = streams_dir / name / "inbox"
        output = streams_dir / name / "output"
        ignore_streamed_tables = shutil.ignore_patterns(
            *(f"{table}.parquet" for table in STREAMED_TABLES[name])
        )
        shutil.copytree(awkward_dir, input_dir, ignore=ignore_streamed_tables)
        for batch_no in range(3):
            for table in STREAMED_TABLES[name]:
                write_stream_file(
                    input_dir,
                    table,
                    pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()[
                        batch_no::3
                    ],
                )
            if batch_no == 2:
                output = simulate_crash_before_commit(output, 1)
            result_df = discover_jobs()[name](spark, str(input_dir), str(output))
        return result_df.toArrow()

    return run_actions_concurrently(
        {name: partial(run_with_restarts, name) for name in STREAMED_TABLES}
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarts_do_not_lose_or_duplicate_rows(interrupted, awkward_dir, name):
    assert_same_table(interrupted[name].result(), run_sql_definition(awkward_dir, name))


def test_each_rejected_review_is_quarantined_once(
    spark, interrupted, awkward_dir, streams_dir, tmp_path
):
    baseline_ingest = ReviewIngest(spark, str(tmp_path))
    baseline_ingest.follow(
        stream_table(spark, awkward_dir, "json_lines")
    ).awaitTermination()
    recovered_quarantine_df = ReviewIngest(
        spark, f"{streams_dir}/stream_review_ingest/after-crash"
    ).read_quarantine()
    assert_same_table(
        recovered_quarantine_df.drop("batch"),
        baseline_ingest.read_quarantine().drop("batch"),
    )
    invalid_pdf = (
        run_sql_definition(awkward_dir, "json_line_outcomes")
        .to_pandas()
        .query("kind == 'review' & status != 'ok'")
    )
    assert {row.line_no for row in recovered_quarantine_df.collect()} > set(
        invalid_pdf.line_no
    )


def test_table_updates_while_stream_is_running(spark, tmp_path):
    means = BusinessMeans(spark, f"{tmp_path}/means")
    write_stream_file(
        tmp_path, "ratings_train", [{"business_id": "early", "stars": 5.0}]
    )
    query = means.follow(
        stream_table(spark, str(tmp_path), "ratings_train"), every="100 milliseconds"
    )
    try:
        assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
        query.processAllAvailable()
        assert_rows(means.read(), [("early", 1, 5, 5, 5)])
        write_stream_file(
            tmp_path, "ratings_train", [{"business_id": "late", "stars": 1.0}]
        )
        while not means.table.has("batch-1"):
            query.processAllAvailable()
        assert_rows(
            means.read(), [("early", 1, 5, 3, 20 / 6), ("late", 1, 1, 3, 16 / 6)]
        )
    finally:
        query.stop()


def test_scoring_resumes_with_the_same_model(
    spark, sample_dir, training, model, tmp_path
):
    scoring = LiveScoring(spark, f"{tmp_path}/scoring")
    scoring.deploy(model, training.store)
    pairs = read_source_as_pandas(sample_dir, "ratings_test").to_dict("records")
    for batch_no in range(2):
        write_stream_file(tmp_path, "ratings_test", pairs[batch_no::2])
        scoring.follow(
            stream_table(spark, str(tmp_path), "ratings_test")
        ).awaitTermination()
    assert_same_table(
        scoring.read(),
        model.predict(read_table(spark, sample_dir, "ratings_test"), training.store),
    )
    with pytest.raises(FileExistsError):
        scoring.deploy(model, training.store)


def test_promotes_model_only_when_rmse_improves(spark, sample_dir, training, tmp_path):
    held_out = TrainingSet.from_store(
        training.store, read_table(spark, sample_dir, "ratings_test")
    )
    ratings = read_source_as_pandas(sample_dir, "ratings_train").to_dict("records")
    # The third batch is synthetic: it inverts every rating.
    batches = [
        ratings[:60],
        ratings[60:],
        [{**row, "stars": 6 - row["stars"]} for row in ratings],
        ratings[:10],
    ]
    refresh = ModelRefresh(
        spark, f"{tmp_path}/refresh", replace(QUICK_SETTINGS, trees=2)
    )
    for batch in batches:
        write_stream_file(tmp_path, "ratings_train", batch)
        refresh.follow(
            stream_table(spark, str(tmp_path), "ratings_train"), held_out
        ).awaitTermination()

    decisions_df = refresh.read().orderBy("batch_no")
    expected = [(0, 60, True, 0), (1, len(ratings), True, 1)]
    expected += [(2, 2 * len(ratings), False, 1), (3, 2 * len(ratings) + 10, False, 1)]
    assert_rows(
        decisions_df.select(
            "batch_no", "training_rows", "is_promoted", "serving_batch_no"
        ),
        expected,
    )
    serving_rmse = compute_rmse(refresh.serving_model().trees.predict(held_out.rows))
    assert serving_rmse == pytest.approx(
        min(row.held_out_rmse for row in decisions_df.collect())
    )


def test_evaluates_both_models_on_new_held_out_set_after_restart(
    spark, training, tmp_path
):
    # These ratings are synthetic. The first model's RMSE is 3 before the restart and 0 after; the second's is 0.5.
    refresh = ModelRefresh(
        spark, f"{tmp_path}/refresh", replace(QUICK_SETTINGS, trees=1)
    )
    for line_no, (train_stars, held_out_stars) in enumerate([(4.0, 1.0), (3.0, 4.0)]):
        rating = {
            "line_no": line_no,
            "user_id": "u",
            "business_id": "b",
            "stars": train_stars,
        }
        write_stream_file(tmp_path, "ratings_train", [rating])
        held_out = TrainingSet.from_store(
            training.store, make_ratings_table(spark, [("u", "b", held_out_stars)])
        )
        refresh.follow(
            stream_table(spark, str(tmp_path), "ratings_train"), held_out
        ).awaitTermination()
    assert_rows(refresh.read(), [(0, 1, 3, True, 0, 3), (1, 2, 0.5, False, 0, 0)])
