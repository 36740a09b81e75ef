"""Geographic clusters: k-means on standardized coordinates."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit

from starcast.functions.numeric import sql_double
from starcast.geo.locations import COORDINATE_COLS, with_z_scores
from starcast.operators.joins import stack
from starcast.operators.scaling import Scaling
from starcast.session import run_concurrently
from starcast.sources.files import read_json, write_json
from starcast.sources.scratch import checkpoint

CLUSTER_COUNT = 20
CLUSTER_SEED = 42
NO_CLUSTER = -1

MAX_ITERATIONS = 300
SETTLED_SHIFT = 5e-3
POINTS_PER_TASK = 100_000

Z_SCORES = ("latitude_z", "longitude_z")

Centre = tuple[float, float]


@dataclass(frozen=True)
class GeoClusters:
    """A fitted k-means model: the coordinate scaling and the scaled cluster centres, indexed from south to north."""

    scaling: Scaling
    centres: list[Centre]

    @classmethod
    def fit(
        cls, locations: DataFrame, k: int = CLUSTER_COUNT, seed: int = CLUSTER_SEED
    ) -> "GeoClusters":
        """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``."""
        return cls.fit_each(locations, [k], seed)[0]

    @classmethod
    def fit_each(
        cls, locations: DataFrame, k_values: Sequence[int], seed: int = CLUSTER_SEED
    ) -> list["GeoClusters"]:
        """Fit one model for each of ``k_values``, preprocessing the points only once."""
        scaling = Scaling.to_z_scores(locations, COORDINATE_COLS)
        if scaling.row_count == 0:
            return [cls(scaling, []) for _ in k_values]
        # Seeded k-means is reproducible only with the same partitioning and row order. Partition by a hash of the
        # raw coordinates, which, unlike their z-scores, carry no floating-point noise.
        points = checkpoint(
            with_z_scores(locations, scaling)
            .groupBy(*Z_SCORES)
            .agg(
                count("*").alias("weight"), F.min(F.hash(*COORDINATE_COLS)).alias("lot")
            )
            .repartition(math.ceil(scaling.row_count / POINTS_PER_TASK), "lot")
            .sortWithinPartitions(*Z_SCORES)
        )
        distinct_count = points.count()
        fit_tasks = (
            partial(_fit_centres, points, min(k, distinct_count), seed)
            for k in k_values
        )
        return [
            cls(scaling, centres)
            for centres in run_concurrently(points.sparkSession, fit_tasks)
        ]

    def assign(self, locations: DataFrame) -> DataFrame:
        """Add each location's z-scores, nearest cluster, that cluster's centre and the squared distance to it.

        Ties go to the lowest cluster ID. If the model has no centres, the cluster is -1 and the other columns are null.
        """
        if self.centres:
            return _with_nearest_centre(
                with_z_scores(locations, self.scaling), self.centres
            )
        null_cols = (
            *Z_SCORES,
            "centre_latitude_z",
            "centre_longitude_z",
            "squared_distance",
        )
        return locations.selectExpr(
            "*",
            f"{NO_CLUSTER} AS geo_cluster",
            *(f"double(NULL) AS {c}" for c in null_cols),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GeoClusters":
        """Load a model written by :meth:`save`."""
        model_data = read_json(spark, path)
        return cls(
            Scaling(**model_data["scaling"]),
            [tuple(centre) for centre in model_data["centres"]],
        )


# Placeholder model for callers that do not need cluster IDs. Leaves every location unassigned.
NO_CLUSTERS = GeoClusters(Scaling({}, {}, 0), [])


def sweep_cluster_counts(
    locations: DataFrame, k_values: Sequence[int], seed: int = CLUSTER_SEED
) -> DataFrame:
    """Return the centre, size and sum of squared distances of every cluster for each of ``k_values``."""
    models = GeoClusters.fit_each(locations, k_values, seed)
    assignments = stack(
        [
            model.assign(locations).withColumn("k", lit(k))
            for k, model in zip(k_values, models)
        ]
    )
    return assignments.groupBy(
        "k", "geo_cluster", "centre_latitude_z", "centre_longitude_z"
    ).agg(
        count("*").alias("point_count"),
        F.sum("squared_distance").alias("squared_distance"),
    )


def _with_nearest_centre(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    latitudes, longitudes = (
        [sql_double(value) for value in axis] for axis in zip(*centres)
    )
    distances = (
        f"pow(latitude_z - {y}, 2) + pow(longitude_z - {x}, 2)"
        for y, x in zip(latitudes, longitudes)
    )
    return points.withColumn(
        "_distances", expr(f"array({', '.join(distances)})")
    ).selectExpr(
        "* EXCEPT (_distances)",
        "array_min(_distances) AS squared_distance",
        "int(array_position(_distances, squared_distance)) - 1 AS geo_cluster",
        f"array({', '.join(latitudes)})[geo_cluster] AS centre_latitude_z",
        f"array({', '.join(longitudes)})[geo_cluster] AS centre_longitude_z",
    )


def _fit_centres(points: DataFrame, k: int, seed: int) -> list[Centre]:
    if k == 1:
        return [(0.0, 0.0)]
    vectors = points.select(
        array_to_vector(array(*Z_SCORES)).alias("features"), "weight"
    )
    kmeans = KMeans(
        k=k,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=SETTLED_SHIFT / 2,
        weightCol="weight",
        solver="row",
    )
    model = kmeans.fit(vectors)
    return _reseed_empty_clusters(
        points, sorted(tuple(centre.tolist()) for centre in model.clusterCenters()), k
    )


def _reseed_empty_clusters(
    points: DataFrame, centres: list[Centre], k: int
) -> list[Centre]:
    """Reseed from outliers any clusters that MLlib left empty or omitted, then iterate until convergence."""
    for _ in range(MAX_ITERATIONS):
        cluster_stats = (
            _with_nearest_centre(points, centres)
            .groupBy("geo_cluster")
            .agg(
                expr(
                    "array(sum(weight * latitude_z) / sum(weight), sum(weight * longitude_z) / sum(weight)) mean"
                ),
                expr(
                    "max_by(array(latitude_z, longitude_z), squared_distance) AS outlier"
                ),
                expr("if(count(*) > 1, max(squared_distance), 0) AS spread"),
            )
            .collect()
        )
        candidates = sorted(
            ((row.spread, row.outlier) for row in cluster_stats if row.spread > 0),
            reverse=True,
        )
        seeds = [outlier for _, outlier in candidates[: k - len(cluster_stats)]]
        if not seeds and all(
            math.dist(row.mean, centres[row.geo_cluster]) < SETTLED_SHIFT
            for row in cluster_stats
        ):
            return sorted(centres[row.geo_cluster] for row in cluster_stats)
        centres = sorted(map(tuple, [row.mean for row in cluster_stats] + seeds))
    raise RuntimeError(
        f"{k} location clusters did not settle in {MAX_ITERATIONS} passes"
    )
