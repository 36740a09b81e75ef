"""Command-line interface."""

import argparse
import datetime
import inspect
import json
import logging
import posixpath
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from starcast.catalog import discover_jobs
from starcast.features.profiles import DEFAULT_AS_OF
from starcast.models.rating_model import CLUSTERS_FILE, get_latest_version_path
from starcast.models.settings import FULL_SETTINGS, QUICK_SETTINGS
from starcast.models.tuning import FULL_SEARCH, PATIENCE, QUICK_PATIENCE, QUICK_SEARCH
from starcast.plans import prediction
from starcast.plans.inputs import import_files
from starcast.session import build_session
from starcast.sources.files import replace_table, require_replaceable
from starcast.sources.json_records import load_record_files, read_record_delivery
from starcast.sources.rating_csv import load_rating_files, read_ratings
from starcast.sources.schemas import TABLE_SCHEMAS
from starcast.sources.scratch import discard_scratch
from starcast.sources.tables import table_path
from starcast.sources.text_lines import RejectedLineError, read_delivery

# Maps each ``run`` option to the job parameters it can set.
JOB_OPTIONS = {
    "keep": {"output"},
    "model": {"model_path", "clusters_path"},
    "every": {"every"},
    "as_of": {"as_of"},
    "field": {"mapping"},
    "quick": {"settings", "space", "named"},
}

# Tree hyperparameters that ``predict`` can override, with their types.
TREE_OPTIONS = {
    "trees": int,
    "max_depth": int,
    "learning_rate": float,
    "trees_per_round": int,
}

# Maps each raw-line table to the function that reads it from a directory of files.
RAW_READERS = {"rating_lines": read_delivery, "json_lines": read_record_delivery}

AS_OF_OPTION = {
    "type": datetime.date.fromisoformat,
    "metavar": "DATE",
    "help": "the day up to which membership counts",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report as JSON. Invalid arguments exit with a usage message before Spark starts."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    spark = build_session()
    try:
        print(json.dumps(arguments.command(spark, arguments), indent=2))
    except (RejectedLineError, FileNotFoundError, FileExistsError) as error:
        sys.exit(f"starcast: {error}")
    finally:
        discard_scratch(spark)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate arguments. The result's ``command(spark, arguments)`` handler returns a report."""
    parser = argparse.ArgumentParser(
        prog="starcast", description="Star-rating prediction on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_prediction_commands(subparsers.add_parser)
    _add_load_commands(subparsers.add_parser)
    _add_run_command(subparsers.add_parser)

    arguments = parser.parse_args(argv)
    if arguments.command is _run:
        _validate_run_arguments(parser, arguments)
    if (
        arguments.command is _predict
        and arguments.tune
        and (arguments.held_out or arguments.trees_per_round)
    ):
        parser.error("--held-out and --trees-per-round do not apply to --tune")
    return arguments


def _validate_run_arguments(
    parser: argparse.ArgumentParser, arguments: argparse.Namespace
) -> None:
    for option, param_names in JOB_OPTIONS.items():
        if getattr(arguments, option) and param_names.isdisjoint(
            _get_job_parameters(arguments.job)
        ):
            parser.error(f"{_format_flag(option)} does not apply to {arguments.job}")
    if arguments.every and not arguments.keep:
        parser.error(
            "--every needs --keep, the folder in which the stream keeps its table"
        )
    # Check by path: a source table written by Spark is indistinguishable from previous job output.
    source_paths = {
        posixpath.normpath(table_path(arguments.data_dir, name))
        for name in TABLE_SCHEMAS
    }
    for output_path in filter(None, (arguments.result, arguments.keep)):
        if posixpath.normpath(output_path) in source_paths:
            parser.error(f"{output_path} is a source table, and would be replaced")


def _get_job_parameters(job_name: str) -> set[str]:
    return set(inspect.signature(discover_jobs()[job_name]).parameters)


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_field_option(parser: argparse.ArgumentParser) -> None:
    def parse_field_mapping(text: str) -> tuple[str, str]:
        raw_name, column = text.rsplit("=", 1)
        return raw_name, column

    help_text = "let a JSON field of another name fill a column; may be repeated"
    parser.add_argument(
        "--field",
        type=parse_field_mapping,
        action="append",
        default=[],
        metavar="RAW=COLUMN",
        help=help_text,
    )


def _add_prediction_commands(
    add_parser: Callable[..., argparse.ArgumentParser],
) -> None:
    predict_parser = add_parser(
        "predict", help="train on a folder of raw files and predict a test file"
    )
    score_parser = add_parser("score", help="predict a test file with a stored model")
    score_parser.add_argument("model", help="folder of the stored model")
    for parser in (predict_parser, score_parser):
        parser.add_argument("data_folder", help="folder of raw files")
        parser.add_argument("test_file", help="CSV file of the pairs to predict")
        parser.add_argument(
            "output", help="folder for the predictions; earlier ones are replaced"
        )
        parser.add_argument(
            "--unrated",
            action="store_true",
            help="the test file has no stars; report no error",
        )
        parser.add_argument(
            "--in-order",
            action="store_true",
            help="write predictions in the test file's order",
        )
        _add_field_option(parser)
    predict_parser.add_argument(
        "--save-model",
        metavar="FOLDER",
        help="keep the model, and resume a stopped run from there",
    )
    predict_parser.add_argument(
        "--held-out",
        metavar="FILE",
        help="halt when the error on these ratings stops improving",
    )
    predict_parser.add_argument("--as-of", default=DEFAULT_AS_OF, **AS_OF_OPTION)
    predict_parser.add_argument(
        "--quick", action="store_true", help="use light settings that train in seconds"
    )
    predict_parser.add_argument(
        "--tune", action="store_true", help="search the settings and stop early"
    )
    predict_parser.add_argument(
        "--penalized",
        action="store_true",
        help="use leaf penalties and a least split gain",
    )
    for name, option_type in TREE_OPTIONS.items():
        predict_parser.add_argument(
            _format_flag(name),
            type=option_type,
            metavar="N",
            help="fix this tree setting",
        )
    predict_parser.set_defaults(command=_predict)
    score_parser.set_defaults(command=_score)

    evaluate_parser = add_parser(
        "evaluate", help="measure the error of published predictions"
    )
    evaluate_parser.add_argument("predictions", help="published predictions")
    evaluate_parser.add_argument("test_file", help="CSV file of true ratings")
    evaluate_parser.set_defaults(command=_evaluate)


def _add_load_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    import_parser = add_parser(
        "import",
        help="turn a folder of raw files into source tables for the run command",
    )
    import_parser.add_argument("data_folder", help="folder of raw files")
    import_parser.add_argument("test_file", help="CSV file of held-out ratings")
    import_parser.add_argument(
        "data_dir", help="folder for the source tables; earlier ones are replaced"
    )
    _add_field_option(import_parser)
    import_parser.set_defaults(command=_import)

    raw_import_parser = add_parser(
        "import-delivery",
        help="turn delivered files into the table of lines that jobs apply",
    )
    raw_import_parser.add_argument(
        "table", choices=RAW_READERS, help="the table to replace"
    )
    raw_import_parser.add_argument("folder", help="folder of delivered files")
    raw_import_parser.add_argument("data_dir", help="folder of source tables")
    raw_import_parser.set_defaults(command=_import_raw_files)

    for name, load, file_format in (
        ("ratings", load_rating_files, "CSV"),
        ("records", load_record_files, "JSON-lines"),
    ):
        load_parser = add_parser(
            f"load-{name}",
            help=f"load delivered {file_format} files and quarantine unusable lines",
        )
        load_parser.add_argument("folder", help="folder of delivered files")
        load_parser.add_argument(
            "output", help="folder for the typed tables; earlier ones are replaced"
        )
        load_parser.add_argument(
            "--strict", action="store_true", help="fail on any unusable line"
        )
        if load is load_record_files:
            _add_field_option(load_parser)
        load_parser.set_defaults(command=partial(_load, load))


def _add_run_command(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    jobs = discover_jobs()
    summaries = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    run_parser = add_parser(
        "run",
        help="run a job on a folder of Parquet source tables",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    run_parser.add_argument("data_dir", help="folder of source tables")
    run_parser.add_argument(
        "result", help="folder for the result as Parquet; an earlier one is replaced"
    )
    run_parser.add_argument(
        "--keep",
        metavar="FOLDER",
        help="where a job that stores a table, model or state keeps it",
    )
    run_parser.add_argument(
        "--model",
        metavar="FOLDER",
        help="a stored model to use, not the baseline or a new one",
    )
    run_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, as in '5 minutes'",
    )
    run_parser.add_argument("--as-of", **AS_OF_OPTION)
    run_parser.add_argument(
        "--quick", action="store_true", help="use light settings that train in seconds"
    )
    _add_field_option(run_parser)
    run_parser.set_defaults(command=_run)


def _predict(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    paths = arguments.data_folder, arguments.test_file, arguments.output
    options = {
        "model_path": arguments.save_model,
        "as_of": arguments.as_of,
        **_get_file_options(arguments),
    }
    return prediction.predict_from_files(
        spark, *paths, _build_trainer(spark, arguments), **options
    ).report


def _get_file_options(arguments: argparse.Namespace) -> dict:
    return {
        "labelled": not arguments.unrated,
        "mapping": dict(arguments.field),
        "in_order": arguments.in_order,
    }


def _build_trainer(
    spark: SparkSession, arguments: argparse.Namespace
) -> prediction.Trainer:
    search_space, patience = (
        (QUICK_SEARCH, QUICK_PATIENCE) if arguments.quick else (FULL_SEARCH, PATIENCE)
    )
    overrides = {
        name: value
        for name in TREE_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    if not arguments.tune:
        settings = replace(
            QUICK_SETTINGS if arguments.quick else FULL_SETTINGS, **overrides
        )
        validation_df = (
            read_ratings(spark, arguments.held_out) if arguments.held_out else None
        )
        return prediction.make_fixed_trainer(
            settings.penalized() if arguments.penalized else settings,
            validation_df,
            patience,
        )
    search_space = replace(
        search_space, **{name: (value, value) for name, value in overrides.items()}
    )
    return prediction.make_tuning_trainer(
        search_space.penalized() if arguments.penalized else search_space, patience
    )


def _score(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    paths = (
        arguments.model,
        arguments.data_folder,
        arguments.test_file,
        arguments.output,
    )
    return prediction.score_files(spark, *paths, **_get_file_options(arguments)).report


def _evaluate(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    return prediction.evaluate_files(spark, arguments.predictions, arguments.test_file)


def _import(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    return import_files(
        spark,
        arguments.data_folder,
        arguments.test_file,
        arguments.data_dir,
        dict(arguments.field),
    )


def _import_raw_files(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    raw_lines = RAW_READERS[arguments.table](spark, arguments.folder)
    return {
        arguments.table: replace_table(
            raw_lines, table_path(arguments.data_dir, arguments.table)
        ).count()
    }


def _load(load: Callable, spark: SparkSession, arguments: argparse.Namespace) -> dict:
    options = {"mapping": dict(arguments.field)} if "field" in arguments else {}
    status_df = load(
        spark, arguments.folder, arguments.output, arguments.strict, **options
    )
    return dict(sorted(status_df.groupBy("status").count().collect()))


def _run(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    require_replaceable(spark, arguments.result)
    job = discover_jobs(arguments.quick)[arguments.job]
    candidate_kwargs = {
        "output": arguments.keep,
        "every": arguments.every,
        "as_of": arguments.as_of or DEFAULT_AS_OF,
        "model_path": arguments.model,
        "clusters_path": arguments.model
        and f"{get_latest_version_path(spark, arguments.model)}/{CLUSTERS_FILE}",
        "mapping": dict(arguments.field),
    }
    job_kwargs = {
        name: value
        for name, value in candidate_kwargs.items()
        if value and name in _get_job_parameters(arguments.job)
    }
    result = replace_table(
        job(spark, arguments.data_dir, **job_kwargs), arguments.result
    )
    return {"row_count": result.count(), "columns": result.columns}
