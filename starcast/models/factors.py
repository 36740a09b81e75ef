"""Latent factor model of the baseline residuals, fitted by alternating least squares (ALS).

MLlib's ALS needs 32-bit ids and collects all ratings of a business in one task. Here the rated pairs are partitioned
into balanced blocks, once by user and once by business, and hot keys are salted across several blocks. After that
only factor vectors are shuffled, each once to every block that needs it.
"""

import math
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from starcast.functions.matrices import to_matrix
from starcast.models.baseline import Baseline
from starcast.operators.joins import spread
from starcast.ratings.matrix import with_numeric_ids
from starcast.ratings.statistics import PAIR_KEYS, rating_totals
from starcast.sources.files import replace_table
from starcast.sources.scratch import materialize
from starcast.workers import ship_package

PAIRS_PER_BLOCK = 1_000_000

# An id with more ratings than this is salted into parts of about this size.
RATINGS_PER_PART = 10_000

# Iterations within one query plan reuse the shuffles of the pairs; materializing the vectors truncates the lineage.
ITERATIONS_PER_CHECKPOINT = 4

OTHER_SIDE = {"user": "business", "business": "user"}

# A message to a block holds an id's factor vector or, for a salted id, partial sums of its normal equations.
# When a message is replicated to several blocks, is_first flags one copy for deduplication.
MESSAGE_SCHEMA = (
    "block int, number bigint, is_split boolean, is_first boolean, values array<double>"
)


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: factor rank, L2 penalty, number of iterations and random seed."""

    rank: int = 8
    penalty: float = 6.0
    iterations: int = 4
    seed: int = 16


@dataclass(frozen=True)
class FactorModel:
    """The baseline plus the latent ``factors`` of every user and business seen in training."""

    baseline: Baseline
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, path: str, settings: FactorSettings = FactorSettings()
    ) -> "FactorModel":
        """Fit on all ``ratings`` and write the ``users`` and ``businesses`` tables under ``path``."""
        baseline = Baseline.fit(ratings)
        user_ids = with_numeric_ids(baseline.users, "user")
        business_ids = with_numeric_ids(baseline.businesses, "business")
        blocks = _Blocks.of(
            ratings,
            replace(baseline, users=user_ids, businesses=business_ids),
            settings,
        )

        user_messages = blocks.drawn_users()
        for iteration in range(1, settings.iterations):
            user_messages = blocks.refit(
                "user", blocks.refit("business", user_messages)
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0:
                user_messages = materialize(user_messages, "factors")
        business_messages = materialize(
            blocks.refit("business", user_messages), "factors"
        )
        businesses = replace_table(
            blocks.vectors("business", business_messages, business_ids),
            f"{path}/businesses",
        )
        users = replace_table(
            blocks.vectors("user", blocks.refit("user", business_messages), user_ids),
            f"{path}/users",
        )
        return cls(baseline, users, businesses)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``baseline`` and ``prediction`` columns. Falls back to the baseline when either id is unseen."""
        users = self.baseline.users.join(
            self.users.withColumnRenamed("factors", "taste"), "user_id"
        )
        businesses = self.baseline.businesses.join(self.businesses, "business_id")
        baseline_df = replace(
            self.baseline, users=users, businesses=businesses
        ).predict(pairs, "taste", "factors")
        dot_product = "aggregate(zip_with(taste, factors, (x, y) -> x * y), 0D, (total, term) -> total + term)"
        return baseline_df.selectExpr(
            *pairs.columns,
            "prediction AS baseline",
            f"prediction + coalesce({dot_product}, 0) AS prediction",
        )


@dataclass(frozen=True)
class _Blocks:
    """The rated ``pairs``, each assigned to one of ``count`` user blocks and one of ``count`` business blocks."""

    pairs: DataFrame
    count: int
    settings: FactorSettings

    @classmethod
    def of(
        cls, ratings: DataFrame, baseline: Baseline, settings: FactorSettings
    ) -> "_Blocks":
        """Materialize each pair's residual and block assignments. ``baseline`` must include numeric ids."""
        ship_package(ratings.sparkSession)
        block_count = max(
            ratings.sparkSession.sparkContext.defaultParallelism,
            math.ceil(ratings.count() / PAIRS_PER_BLOCK),
        )
        columns = [
            "user_id",
            "rating_count",
            "coalesce(star_sum - rating_count * prediction, 0) AS residual_sum",
        ]
        for side, other_side in OTHER_SIDE.items():
            salt = (
                f"pmod(hash({other_side}_id), ceil({side}_count / {RATINGS_PER_PART}))"
            )
            columns += [
                f"{side}_no",
                f"int(pmod(hash({side}_id) + {salt}, {block_count})) AS {side}_block",
                f"{side}_count > {RATINGS_PER_PART} AS {side}_is_split",
            ]
        predictions = baseline.predict(
            rating_totals(ratings.dropna(subset=PAIR_KEYS), *PAIR_KEYS),
            "user_no",
            "business_no",
        )
        return cls(
            materialize(predictions.selectExpr(*columns), "residuals"),
            block_count,
            settings,
        )

    def drawn_users(self) -> DataFrame:
        """Return messages with randomly initialized user vectors (``MESSAGE_SCHEMA`` without ``is_first``)."""
        init_exprs = (
            f"hash(user_id, {self.settings.seed}, {dim}) / pow(2, 31)"
            for dim in range(self.settings.rank)
        )
        block_users = spread(
            self.pairs.selectExpr(
                "business_block AS block", "user_no AS number", "user_id"
            ),
            "block",
        )
        return block_users.selectExpr(
            "block",
            "number",
            "false AS is_split",
            f"array({', '.join(init_exprs)}) AS values",
        )

    def refit(self, side: str, other_messages: DataFrame) -> DataFrame:
        """Solve for the vectors of one ``side`` with the other side held fixed. Returns ``MESSAGE_SCHEMA`` rows."""
        other_side = OTHER_SIDE[side]
        block_count = self.count
        settings = self.settings
        pairs = self.pairs.selectExpr(
            f"{side}_block AS block",
            f"{side}_no AS number",
            f"{side}_is_split AS is_split",
            f"{other_side}_no AS other",
            f"{other_side}_block AS other_block",
            "double(rating_count) AS weight",
            "residual_sum AS residual",
        )
        blocks = (
            spread(pairs, "block")
            .groupBy("block")
            .cogroup(other_messages.groupBy("block"))
        )
        return blocks.applyInArrow(
            lambda block, messages: _refit_block(
                block, messages, block_count, settings
            ),
            MESSAGE_SCHEMA,
        )

    def vectors(self, side: str, messages: DataFrame, ids: DataFrame) -> DataFrame:
        """Extract the ``factors`` from ``messages`` and join to ``ids`` to restore the original ids."""
        settings = self.settings

        def extract_factors(block_messages: pa.Table) -> pa.Table:
            numeric_ids, vectors = _read_vectors(block_messages, settings)
            return pa.table(
                {f"{side}_no": numeric_ids, "factors": _to_list_array(vectors)}
            )

        deduplicated = messages.filter("is_first").withColumn(
            "block", pmod(F.hash("number"), lit(self.count))
        )
        factors = deduplicated.groupBy("block").applyInArrow(
            extract_factors, f"{side}_no bigint, factors array<double>"
        )
        return factors.join(ids, f"{side}_no").select(f"{side}_id", "factors")


def _refit_block(
    pairs: pa.Table, messages: pa.Table, block_count: int, settings: FactorSettings
) -> pa.Table:
    """Solve one block. Send unsalted ids' vectors to the blocks that need them, and salted ids' partial sums to all."""
    numeric_ids, first_rows, id_indices = np.unique(
        pairs["number"].to_numpy(), return_index=True, return_inverse=True
    )
    other_ids, vectors = _read_vectors(messages, settings)
    inputs = vectors.T.take(other_ids.searchsorted(pairs["other"].to_numpy()), axis=1)
    weights = pairs["weight"].to_numpy()
    residuals = pairs["residual"].to_numpy()
    gram = (
        weights * inputs[i] * inputs[j] for i, j in zip(*np.triu_indices(settings.rank))
    )
    sums = np.array(
        [
            np.bincount(id_indices, terms)
            for terms in chain(gram, (residuals * x for x in inputs))
        ]
    ).T

    def build_messages(routes: np.ndarray, values: np.ndarray) -> pa.Table:
        senders, dest_blocks = np.divmod(routes, block_count)
        header = {
            "block": dest_blocks.astype(np.int32),
            "number": numeric_ids[senders],
            "is_split": is_salted[senders],
        }
        return pa.table(
            header
            | {
                "is_first": np.diff(senders, prepend=-1) > 0,
                "values": _to_list_array(values[senders]),
            }
        )

    is_salted = pairs["is_split"].to_numpy()[first_rows]
    routes = np.sort(
        (id_indices * block_count + pairs["other_block"].to_numpy())[
            ~is_salted[id_indices]
        ]
    )
    vector_messages = build_messages(
        routes[np.diff(routes, prepend=-1) > 0], _solve_ridge(sums, settings)
    )
    broadcast_routes = np.add.outer(
        np.flatnonzero(is_salted) * block_count, np.arange(block_count)
    ).ravel()
    return pa.concat_tables([vector_messages, build_messages(broadcast_routes, sums)])


def _read_vectors(
    messages: pa.Table, settings: FactorSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted numeric ids in ``messages`` and their vectors, solving salted ids from their partial sums."""
    rank = settings.rank
    unsalted = messages.filter(pc.invert(messages["is_split"]))
    salted = messages.filter(messages["is_split"])
    salted_ids, id_indices = np.unique(salted["number"].to_numpy(), return_inverse=True)
    sums = np.zeros((len(salted_ids), rank * (rank + 1) // 2 + rank))
    np.add.at(
        sums, id_indices, to_matrix(salted["values"].combine_chunks(), sums.shape[1])
    )
    numeric_ids = np.concatenate([unsalted["number"].to_numpy(), salted_ids])
    vectors = np.concatenate(
        [
            to_matrix(unsalted["values"].combine_chunks(), rank),
            _solve_ridge(sums, settings),
        ]
    )
    order = numeric_ids.argsort()
    return numeric_ids[order], vectors[order]


def _solve_ridge(sums: np.ndarray, settings: FactorSettings) -> np.ndarray:
    """Solve the ridge normal equations in each row of ``sums`` (Gram matrix upper triangle, then right-hand side)."""
    rank = settings.rank
    rows, columns = np.triu_indices(rank)
    gram = np.empty((len(sums), rank, rank))
    gram[:, rows, columns] = gram[:, columns, rows] = sums[:, :-rank]
    gram += settings.penalty * np.eye(rank)
    return np.linalg.solve(gram, sums[:, -rank:, None])[:, :, 0]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )
