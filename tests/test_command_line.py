"""End-to-end CLI tests, from raw files to published results."""

import inspect
import json
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starcast import cli
from starcast.catalog import PACKAGE_DIR, discover_jobs
from starcast.models.comparison import NAMED_SETTINGS
from starcast.models.settings import FULL_SETTINGS
from starcast.models.tuning import FULL_SEARCH
from starcast.plans.inputs import FILE_PATTERNS
from starcast.sources import scratch
from starcast.sources.json_records import RECORD_KINDS
from starcast.sources.predictions_csv import read_predictions
from starcast.sources.tables import read_table
from starcast.sources.text_lines import RejectedLineError
from tests.helpers import (
    assert_same_table,
    run_sql_definition,
    root_mean_square,
    read_source_as_pandas,
    write_records,
)


@pytest.fixture(scope="module")
def raw_dir(sample_dir, tmp_path_factory):
    """Export the sample tables as raw files, where row order is given only by line position."""
    output_dir = tmp_path_factory.mktemp("raw")
    for name in ("ratings_train", "ratings_test"):
        lines = (
            f"{user},{business},{stars}\n"
            for _, user, business, stars in read_source_as_pandas(
                sample_dir, name
            ).values
        )
        (output_dir / f"{name}.csv").write_text(
            "user_id,business_id,stars\n" + "".join(lines), encoding="utf-8"
        )
    for name, kind in RECORD_KINDS.items():
        records = pq.read_table(f"{sample_dir}/{kind.table}.parquet").to_pylist(
            maps_as_pydicts="strict"
        )
        records.sort(key=lambda record: record.pop("line_no", 0))
        without_nan = (
            {field: value for field, value in record.items() if value == value}
            for record in records
        )
        (output_dir / FILE_PATTERNS[name]).write_text(
            "".join(json.dumps(r, default=str) + "\n" for r in without_nan)
        )
    return output_dir


@pytest.fixture(scope="module")
def command(spark):
    def run(*argv):
        args = cli.parse_arguments([str(arg) for arg in argv])
        return args.command(spark, args)

    return run


@pytest.fixture(scope="module")
def predicted(command, raw_dir, tmp_path_factory):
    """Run ``predict`` and return the directory containing ``output`` and ``model``, along with the report."""
    run_dir = tmp_path_factory.mktemp("predicted")
    paths = raw_dir, raw_dir / "ratings_test.csv", run_dir / "output"
    return run_dir, command(
        "predict", *paths, "--quick", "--save-model", run_dir / "model"
    )


@pytest.fixture
def own_scratch(spark, monkeypatch, tmp_path):
    """Provide an isolated scratch directory that ``main`` can delete without affecting other tests."""
    monkeypatch.setattr(scratch, "_OWN_FOLDER", tmp_path.name)
    return Path(urlparse(scratch.get_scratch_dir(spark)).path, tmp_path.name)


@pytest.mark.parametrize(
    "words",
    [
        "",
        "predict data test.csv",
        "predict data test.csv out extra",
        "run no_such_job data out",
        "run postal_density data out --quick",
        "predict data test.csv out --field no_column",
        "run postal_density data/ data/businesses.parquet/",
        "run stream_tip_stats data out --every 1min",
    ],
)
def test_invalid_arguments_exit_with_usage_message(capsys, words):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(words.split())
    assert exc_info.value.code == 2 and capsys.readouterr().err.startswith(
        "usage: starcast"
    )


def test_every_job_is_documented():
    job_docs = (PACKAGE_DIR.parent / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in job_docs] == []


def test_training_jobs_default_to_production_settings_and_have_quick_variant():
    production = {
        "settings": FULL_SETTINGS,
        "space": FULL_SEARCH,
        "patience": 50,
        "named": NAMED_SETTINGS,
    }
    assert (FULL_SETTINGS.trees, FULL_SETTINGS.max_depth, FULL_SEARCH.candidates) == (
        1800,
        8,
        50,
    )
    for name, job in discover_jobs().items():
        parameters = inspect.signature(job).parameters
        defaults = {
            key: parameters[key].default for key in production if key in parameters
        }
        assert defaults == {key: production[key] for key in defaults}
        assert bool(defaults) == (discover_jobs(quick=True)[name] is not job)


def test_rerun_with_renamed_fields_resumes_and_preserves_input_order(
    spark, command, predicted, raw_dir, sample_dir, tmp_path, unmerged_partitions
):
    renamed_dir = shutil.copytree(raw_dir, tmp_path / "raw")
    model_dir = shutil.copytree(predicted[0] / "model", tmp_path / "m")
    (renamed_dir / "user.json").write_text(
        (raw_dir / "user.json").read_text().replace('"member_since"', '"joined"')
    )
    test_file = renamed_dir / "ratings_test.csv"
    output_dir = tmp_path / "output"
    options = (
        "--save-model",
        model_dir,
        "--field",
        "joined=member_since",
        "--in-order",
        "--held-out",
        test_file,
    )
    report = command("predict", renamed_dir, test_file, output_dir, "--quick", *options)
    assert (
        report["trees_kept"] == report["trees_used"] > 5 and report["trees_added"] == 0
    )

    written = (
        read_predictions(spark, str(output_dir), number="row_no")
        .orderBy("row_no")
        .collect()
    )
    pairs = read_source_as_pandas(sample_dir, "ratings_test")[
        ["user_id", "business_id"]
    ]
    assert (
        len(list(output_dir.glob("part-*"))) > 1
        and [list(row[1:3]) for row in written] == pairs.values.tolist()
    )


def test_predictions_from_raw_files_match_typed_tables(
    spark, predicted, sample_dir, training, model
):
    run_dir, report = predicted
    expected = model.predict(
        read_table(spark, sample_dir, "ratings_test"), training.store
    )
    assert_same_table(
        read_predictions(spark, f"{run_dir}/output"), expected.drop("line_no", "stars")
    )

    scored = expected.toArrow().to_pandas()
    assert report["rmse"] == pytest.approx(
        root_mean_square(scored.prediction - scored.stars)
    )
    assert report["row_count"] == sum(report["rows_by_error"].values()) == len(scored)
    assert (
        report["seconds"] > 0 and report["settings"]["trees"] == model.trees.tree_count
    )
    assert json.loads((run_dir / "output" / "_report.json").read_text()) == report


def test_saved_model_reproduces_predictions_for_unrated_pairs(
    spark, command, predicted, raw_dir, tmp_path
):
    run_dir, _ = predicted
    rating_lines = (
        (raw_dir / "ratings_test.csv").read_text(encoding="utf-8").splitlines()
    )
    (tmp_path / "pairs.csv").write_text(
        "\n".join(line.rpartition(",")[0] for line in rating_lines), encoding="utf-8"
    )
    output_dir = shutil.copytree(run_dir / "output", tmp_path / "output")
    assert (
        command(
            "score",
            run_dir / "model",
            raw_dir,
            tmp_path / "pairs.csv",
            output_dir,
            "--unrated",
        )["rmse"]
        is None
    )
    assert_same_table(
        read_predictions(spark, str(output_dir)),
        read_predictions(spark, f"{run_dir}/output"),
    )


def test_evaluate_reports_metrics_for_published_predictions(
    command, predicted, raw_dir
):
    run_dir, report = predicted
    metrics = command("evaluate", run_dir / "output", raw_dir / "ratings_test.csv")
    assert (
        metrics["rmse"] == pytest.approx(report["rmse"])
        and metrics["unpredicted_rows"] == 0
    )
    assert (
        command("evaluate", run_dir / "output", raw_dir / "ratings_train.csv")[
            "unpredicted_rows"
        ]
        > 0
    )


def test_malformed_input_fails_job_and_preserves_existing_output(
    command, predicted, raw_dir, tmp_path
):
    malformed_dir = shutil.copytree(raw_dir, tmp_path / "raw")
    output_dir = predicted[0] / "output"
    files_before = sorted(output_dir.iterdir())
    # The truncated line is synthetic test data.
    (malformed_dir / "photo.json").write_text('{"business_id": "b')
    with pytest.raises(RejectedLineError, match="photo.json, line 1: malformed"):
        command(
            "predict",
            malformed_dir,
            malformed_dir / "ratings_test.csv",
            output_dir,
            "--quick",
        )
    assert sorted(output_dir.iterdir()) == files_before


def test_job_can_load_clusters_from_saved_model(
    command, predicted, sample_dir, tmp_path
):
    report = command(
        "run",
        "new_location_clusters",
        sample_dir,
        tmp_path,
        "--model",
        predicted[0] / "model",
    )
    assert report["row_count"] > 0


def test_error_histogram_can_use_saved_model(
    spark, command, predicted, sample_dir, tmp_path
):
    run_dir, report = predicted
    command(
        "run", "error_histogram", sample_dir, tmp_path, "--model", run_dir / "model"
    )
    assert (
        dict(spark.read.parquet(str(tmp_path)).drop("joined_count").collect())
        == report["rows_by_error"]
    )


def test_import_round_trips_source_tables(
    spark, command, raw_dir, sample_dir, tmp_path
):
    tables_dir = str(tmp_path / "tables")
    counts = command("import", raw_dir, raw_dir / "ratings_test.csv", tables_dir)
    assert len(counts) == 8
    for name in counts:
        # The raw files contain neither line numbers nor NaN.
        imported_df, source_df = (
            read_table(spark, directory, name).drop("line_no")
            for directory in (tables_dir, sample_dir)
        )
        assert_same_table(imported_df, source_df.replace(float("nan"), None))

    command(
        "run",
        "user_feature_table",
        tables_dir,
        tmp_path / "features",
        "--as-of",
        "1990-01-01",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/features")
        .where("user_membership_years > 0")
        .isEmpty()
    )


def test_run_saves_results_and_cleans_up_scratch_dir(
    spark, sample_dir, tmp_path, own_scratch, capsys
):
    cli.main(
        [
            "run",
            "rating_matrix_upsert",
            sample_dir,
            f"{tmp_path}/result",
            "--keep",
            f"{tmp_path}/matrix",
        ]
    )
    expected = run_sql_definition(sample_dir, "rating_matrix_upsert")
    assert json.loads(capsys.readouterr().out) == {
        "row_count": expected.num_rows,
        "columns": expected.column_names,
    }
    assert_same_table(spark.read.parquet(f"{tmp_path}/result"), expected)
    assert (
        (tmp_path / "matrix").exists()
        and own_scratch.parent.exists()
        and not own_scratch.exists()
    )


def test_missing_input_exits_with_short_message(tmp_path, own_scratch):
    with pytest.raises(
        SystemExit, match=r"expected one input like .*train\.csv, but found none"
    ):
        cli.main(["predict", str(tmp_path), "test.csv", f"{tmp_path}/output"])


def test_load_ratings_reports_line_counts_by_status(command, tmp_path):
    # The invalid rating is synthetic test data.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "ratings.csv").write_text("header\nu,b,4\nu,b,five\n")
    assert command("load-ratings", tmp_path / "in", tmp_path / "out") == {
        "bad_stars": 1,
        "ok": 1,
    }


def test_deliveries_are_upserted_in_order(spark, command, tmp_path):
    tables_dir = tmp_path / "tables"
    landing_dir = tmp_path / "in"
    for directory in (tables_dir, landing_dir):
        directory.mkdir()
    write_records(tables_dir / "ratings_train.parquet", "ratings_train", [])
    for stars in (2, 5):
        (landing_dir / "ratings.csv").write_text(f"header\nu,b,{stars}\n")
        assert command("import-delivery", "rating_lines", landing_dir, tables_dir) == {
            "rating_lines": 2
        }
        command(
            "run",
            "rating_matrix_upsert",
            tables_dir,
            tmp_path / "result",
            "--keep",
            tmp_path / "matrix",
        )
    assert spark.read.parquet(f"{tmp_path}/result").collect() == [
        ("b", "u", 5, 2, "updated")
    ]
