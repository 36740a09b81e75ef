"""Hyperparameter tuning: random search for tree settings and early stopping for the number of trees."""

import logging
import random
from collections.abc import Sequence
from contextlib import closing
from dataclasses import astuple, dataclass, replace
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from starcast.features.columns import MODEL_FEATURES
from starcast.models.boosting import BoostedTrees
from starcast.models.learners import TrainingSession, fit_bins, fit_trees
from starcast.models.residuals import Residuals
from starcast.models.settings import (
    FULL_SETTINGS,
    QUICK_SETTINGS,
    Penalties,
    TreeSettings,
)
from starcast.operators.scaling import Scaling
from starcast.ratings.folds import NUM_FOLDS, assign_folds, in_last_third
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

PATIENCE = 50
QUICK_PATIENCE = 3

# Lower and upper bounds for searches that include regularization penalties.
PENALTY_RANGE = (
    Penalties(l2=4.0, l1=0.05, min_gain=1.0),
    Penalties(l2=6.5, l1=0.09, min_gain=1.5),
)


@dataclass(frozen=True)
class SearchSpace:
    """The search budget and the inclusive range from which each hyperparameter is sampled uniformly."""

    candidates: int = 50
    folds: int = NUM_FOLDS
    trees: tuple[int, int] = (1500, 1999)
    max_depth: tuple[int, int] = (8, 8)
    learning_rate: tuple[float, float] = (0.010, 0.015)
    row_share: tuple[float, float] = (0.83, 0.92)
    feature_share: tuple[float, float] = (0.75, 0.85)
    min_leaf_rows: tuple[int, int] = (10, 13)
    penalties: tuple[Penalties, Penalties] | None = None
    max_bins: int = FULL_SETTINGS.max_bins
    seed: int = 16

    def penalized(self) -> "SearchSpace":
        """Return a copy that also searches over regularization penalties."""
        return replace(self, penalties=self.penalties or PENALTY_RANGE)

    def draw(self) -> list[TreeSettings]:
        """Sample the candidate settings. Deterministic for a given seed."""
        rng = random.Random(self.seed)
        return [
            TreeSettings(
                trees=rng.randint(*self.trees),
                max_depth=rng.randint(*self.max_depth),
                learning_rate=rng.uniform(*self.learning_rate),
                row_share=rng.uniform(*self.row_share),
                feature_share=rng.uniform(*self.feature_share),
                min_leaf_rows=rng.randint(*self.min_leaf_rows),
                penalties=self.penalties
                and Penalties(*map(rng.uniform, *map(astuple, self.penalties))),
                max_bins=self.max_bins,
                seed=self.seed,
            )
            for _ in range(self.candidates)
        ]


FULL_SEARCH = SearchSpace()
QUICK_SEARCH = SearchSpace(
    candidates=3,
    trees=(8, 11),
    max_depth=(4, 4),
    learning_rate=(0.25, 0.375),
    max_bins=QUICK_SETTINGS.max_bins,
)


@dataclass(frozen=True)
class Trial:
    """One candidate's settings and its RMSE on each fold."""

    settings: TreeSettings
    fold_rmse: list[float]

    @property
    def cv_rmse(self) -> float:
        """The unweighted mean RMSE across folds."""
        return fmean(self.fold_rmse)


@dataclass(frozen=True)
class SearchResult:
    """All trials of a search, in sampling order."""

    trials: list[Trial]

    @property
    def best(self) -> Trial:
        """The trial with the lowest cross-validated RMSE. Ties go to the earliest trial."""
        return min(self.trials, key=lambda trial: trial.cv_rmse)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate, numbered from 1."""
        param_names = (
            "trees",
            "max_depth",
            "learning_rate",
            "row_share",
            "feature_share",
            "min_leaf_rows",
        )
        best = self.best
        rows = (
            (
                trial_no,
                *(getattr(trial.settings, name) for name in param_names),
                trial.fold_rmse,
                trial.cv_rmse,
                trial is best,
            )
            for trial_no, trial in enumerate(self.trials, 1)
        )
        schema = """candidate int, trees int, max_depth int, learning_rate double, row_share double,
                    feature_share double, min_leaf_rows int, fold_rmse array<double>, cv_rmse double, is_best boolean"""
        return create_local_dataframe(spark, rows, schema)


def random_search(
    df: DataFrame,
    space: SearchSpace = FULL_SEARCH,
    fits_at_once: int = 9,
    progress: str | None = None,
) -> SearchResult:
    """Cross-validate each candidate on contiguous folds of ``df``. Scaling ranges are also fitted per fold.

    The rows are binned once per fold and shared by all candidates. Only one fold's binned rows are cached at a time.
    Given a ``progress`` directory, a rerun only grows the trees that have not been checkpointed yet.
    """
    spark, candidates = df.sparkSession, space.draw()
    train_dfs, validation_dfs = _materialize_fold_splits(df, space.folds)
    scalings = run_concurrently(
        spark,
        (
            partial(Scaling.to_unit_range, train_df, MODEL_FEATURES)
            for train_df in train_dfs
        ),
    )
    binnings = run_concurrently(
        spark,
        (partial(fit_bins, *args, space.max_bins) for args in zip(train_dfs, scalings)),
    )

    def evaluate_fold(
        settings: TreeSettings, fold: int, initial_residuals: Residuals
    ) -> float:
        return fit_trees(
            train_dfs[fold], settings, scalings[fold], progress, initial_residuals
        ).rmse_by_round(validation_dfs[fold])[-1]

    rmse_by_fold = []
    for fold in range(space.folds):
        with closing(Residuals(train_dfs[fold], binnings[fold])) as initial_residuals:
            fits = (
                partial(evaluate_fold, settings, fold, initial_residuals)
                for settings in candidates
            )
            rmse_by_fold.append(run_concurrently(spark, fits, fits_at_once))
    result = SearchResult(
        [
            Trial(settings, fold_rmse)
            for settings, *fold_rmse in zip(candidates, *rmse_by_fold)
        ]
    )
    log.info(
        "searched %s; best %s with cross-validated RMSE %.6f",
        space,
        result.best.settings,
        result.best.cv_rmse,
    )
    return result


def _materialize_fold_splits(
    df: DataFrame, num_folds: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return each fold's training and validation splits, materialized to enable partition and column pruning."""
    fold_col = assign_folds(
        materialize(df.select("line_no"), "line-numbers"), num_folds
    )
    folds_df = materialize(df.withColumn("_fold", fold_col), "folds", split_by="_fold")
    train_dfs = [
        folds_df.filter(f"_fold != {fold}").drop("_fold") for fold in range(num_folds)
    ]
    return train_dfs, [
        folds_df.filter(f"_fold = {fold}").drop("_fold") for fold in range(num_folds)
    ]


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The ensemble truncated at the best round, and the RMSE curves up to the round at which training stopped."""

    trees: BoostedTrees
    train_rmse: list[float]
    validation_rmse: list[float]
    patience: int
    round_limit: int

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per boosting round, numbered from 1."""
        best_round = self.trees.tree_count
        rows = (
            (round_no, *errors, round_no == best_round, self.patience, self.round_limit)
            for round_no, errors in enumerate(
                zip(self.train_rmse, self.validation_rmse), 1
            )
        )
        schema = """round_no int, train_rmse double, validation_rmse double, is_best boolean,
                    patience int, round_limit int"""
        return create_local_dataframe(spark, rows, schema)


def find_best_round(errors: Sequence[float], patience: int) -> int:
    """Return the earliest round with the lowest error, stopping after ``patience`` rounds without improvement."""
    best_round = 1
    for round_no, error in enumerate(errors, 1):
        if error < errors[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            break
    return best_round


def fit_with_early_stopping(
    train_df: DataFrame,
    settings: TreeSettings = FULL_SETTINGS,
    patience: int = PATIENCE,
    validation_df: DataFrame | None = None,
    progress: str | None = None,
) -> EarlyStoppingResult:
    """Train until validation RMSE stops improving. By default, the last third of ``train_df`` is held out."""
    if validation_df is None:
        is_validation = in_last_third(train_df)
        train_df, validation_df = train_df.filter(~is_validation), train_df.filter(
            is_validation
        )
    with closing(TrainingSession(train_df, settings, progress=progress)) as training:
        trees, validation_rmse = boost_until_early_stop(
            training, validation_df, patience
        )
    best_round = find_best_round(validation_rmse, patience)
    return EarlyStoppingResult(
        trees.first_trees(best_round),
        trees.rmse_by_round(train_df),
        validation_rmse,
        patience,
        settings.trees,
    )


def boost_until_early_stop(
    training: TrainingSession, validation_df: DataFrame, patience: int
) -> tuple[BoostedTrees, list[float]]:
    """Boost until early stopping triggers, and return the trees and the validation RMSE after each.

    RMSE is evaluated at the earliest round at which ``patience`` could be exhausted, so no extra trees are grown.
    """
    if patience < 1 or validation_df.isEmpty():
        raise ValueError(
            "early stopping needs held-out ratings and a patience of at least 1"
        )
    best_round, validation_rmse = 1, []
    while len(validation_rmse) < (
        next_eval_round := min(best_round + patience, training.settings.trees)
    ):
        trees = training.grow_to(next_eval_round)
        validation_rmse = trees.rmse_by_round(validation_df)
        best_round = find_best_round(validation_rmse, patience)
    log.info(
        "best of %d trees: %d, with held-out RMSE %.6f",
        len(validation_rmse),
        best_round,
        validation_rmse[best_round - 1],
    )
    return trees, validation_rmse
