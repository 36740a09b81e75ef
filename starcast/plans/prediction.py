"""End-to-end prediction: build features, train, score the test pairs, publish predictions and report error metrics."""

import datetime
import json
import logging
import time
from collections.abc import Callable
from contextlib import closing
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from starcast.evaluation.errors import build_error_report
from starcast.features.profiles import DEFAULT_AS_OF
from starcast.models.boosting import BoostedTrees
from starcast.models.learners import TrainingSession
from starcast.models.rating_model import PROGRESS_FOLDER, RatingModel, TrainingSet
from starcast.models.settings import FULL_SETTINGS, TreeSettings
from starcast.models.tuning import (
    FULL_SEARCH,
    PATIENCE,
    SearchSpace,
    find_best_round,
    fit_with_early_stopping,
    boost_until_early_stop,
    random_search,
)
from starcast.operators.joins import lookup_join
from starcast.plans.inputs import JobInputs, read_site_files
from starcast.ratings.statistics import PAIR_KEYS
from starcast.sources.files import REPORT_FILE, require_replaceable, write_json
from starcast.sources.json_records import FieldMapping
from starcast.sources.predictions_csv import read_predictions, write_predictions
from starcast.sources.rating_csv import read_ratings
from starcast.sources.scratch import materialize

log = logging.getLogger(__name__)

# Takes the training set and an optional checkpoint directory, and returns the fitted trees and training metadata.
Trainer = Callable[[TrainingSet, str | None], tuple[BoostedTrees, dict]]


@dataclass(frozen=True)
class JobResult:
    """The test rows with a ``prediction`` column, and the report that is also written alongside the output files."""

    predictions: DataFrame
    report: dict


def make_fixed_trainer(
    settings: TreeSettings = FULL_SETTINGS,
    validation_df: DataFrame | None = None,
    patience: int = PATIENCE,
) -> Trainer:
    """Return a trainer that fits once on all rows. With ``validation_df``, it stops early and keeps the best round."""

    def train(
        training_set: TrainingSet, checkpoint_dir: str | None
    ) -> tuple[BoostedTrees, dict]:
        with closing(
            TrainingSession(training_set.rows, settings, progress=checkpoint_dir)
        ) as session:
            if validation_df is None:
                trees = session.grow_to(settings.trees)
            else:
                validation_features = TrainingSet.from_store(
                    training_set.store, validation_df
                ).rows
                trees, errors = boost_until_early_stop(
                    session, validation_features, patience
                )
                trees = trees.first_trees(find_best_round(errors, patience))
        restored = min(session.resumed_from, trees.tree_count)
        total = trees.tree_count
        return trees, {
            "settings": asdict(settings),
            "trees_kept": restored,
            "trees_added": total - restored,
            "trees_used": total,
        }

    return train


def make_tuning_trainer(
    space: SearchSpace = FULL_SEARCH, patience: int = PATIENCE
) -> Trainer:
    """Return a trainer that runs a random hyperparameter search and refits the best candidate with early stopping."""

    def train(
        training_set: TrainingSet, checkpoint_dir: str | None
    ) -> tuple[BoostedTrees, dict]:
        best = random_search(training_set.rows, space, progress=checkpoint_dir).best
        trees = fit_with_early_stopping(
            training_set.rows, best.settings, patience, progress=checkpoint_dir
        ).trees
        return trees, {
            "search": asdict(space),
            "settings": asdict(best.settings),
            "cv_rmse": best.cv_rmse,
            "patience": patience,
            "trees_used": trees.tree_count,
        }

    return train


def run_job(
    spark: SparkSession,
    read_inputs: Callable[[], JobInputs],
    output: str,
    train: Trainer,
    model_path: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
    in_order: bool = False,
) -> JobResult:
    """Run the job and overwrite any existing predictions at ``output``. Test rows are not used for training.

    With a ``model_path``, training is checkpointed there so that an interrupted job can resume, and the final
    model is saved for :func:`score_files`. With ``in_order``, predictions follow the test file's order.
    """
    start_time = time.monotonic()
    require_replaceable(spark, output)
    inputs = read_inputs()
    training_set = TrainingSet.prepare(inputs.site, inputs.train, as_of)
    trees, metadata = train(
        training_set, model_path and f"{model_path}/{PROGRESS_FOLDER}"
    )
    model = training_set.model(trees)
    if model_path:
        model.save(spark, model_path)
    return _publish(
        model.predict(inputs.test, training_set.store),
        output,
        in_order,
        start_time,
        metadata,
    )


def predict_from_files(
    spark: SparkSession,
    data_folder: str,
    test_file: str,
    output: str,
    train: Trainer | None = None,
    labelled: bool = True,
    mapping: FieldMapping = None,
    **options,
) -> JobResult:
    """Call :func:`run_job` on a folder of raw files and a test file, using the production settings by default."""
    read_inputs = partial(
        JobInputs.from_files, spark, data_folder, test_file, labelled, mapping
    )
    return run_job(spark, read_inputs, output, train or make_fixed_trainer(), **options)


def score_files(
    spark: SparkSession,
    model_path: str,
    data_folder: str,
    test_file: str,
    output: str,
    labelled: bool = True,
    mapping: FieldMapping = None,
    in_order: bool = False,
) -> JobResult:
    """Like :func:`predict_from_files`, but with a saved model. Nothing is fitted, and no training file is needed."""
    start_time = time.monotonic()
    require_replaceable(spark, output)
    model = RatingModel.load(spark, model_path)
    pairs = read_ratings(spark, test_file, labelled)
    scored = model.predict(
        pairs, model.features_of(read_site_files(spark, data_folder, mapping))
    )
    return _publish(
        scored, output, in_order, start_time, {"settings": asdict(model.trees.settings)}
    )


def evaluate_files(spark: SparkSession, predictions_path: str, test_file: str) -> dict:
    """Evaluate published predictions against ratings that arrived later. Each rating counts once."""
    published = (
        read_predictions(spark, predictions_path)
        .groupBy(*PAIR_KEYS)
        .agg(avg("prediction").alias("prediction"))
    )
    return build_error_report(
        lookup_join(read_ratings(spark, test_file), published, *PAIR_KEYS)
    )


def _publish(
    scored: DataFrame, output: str, in_order: bool, start_time: float, metadata: dict
) -> JobResult:
    predictions = materialize(scored, "predictions")
    write_predictions(predictions, output, in_order)
    report = {
        **build_error_report(predictions),
        "seconds": round(time.monotonic() - start_time, 1),
        **metadata,
    }
    write_json(scored.sparkSession, f"{output}/{REPORT_FILE}", report)
    log.info("published predictions at %s: %s", output, json.dumps(report))
    return JobResult(predictions, report)
