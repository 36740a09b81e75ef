"""Distribution statistics for the unscaled features over rating rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from starcast.features.columns import INTERACTION_FEATURES, NUMERIC_FEATURES
from starcast.features.pairs import FeatureStore
from starcast.functions.numeric import round_for_comparison
from starcast.operators.joins import lookup_join, stack
from starcast.operators.ordering import with_exclusive_prefix_sums
from starcast.ratings.statistics import PAIR_KEYS

NUM_BINS = 256


def count_feature_values(store: FeatureStore, **datasets: DataFrame) -> DataFrame:
    """Count rows by ``feature_name`` and ``value``, with one count column per dataset.

    Every non-interaction feature depends only on the user or only on the business. These are counted once per id
    and weighted by that id's row count, which avoids building the wide pair-feature table.
    """
    dataset_names = list(datasets)
    count_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in dataset_names
    ]
    pairs = stack(
        [df.selectExpr(*PAIR_KEYS, f"1L AS {name}") for name, df in datasets.items()]
    )

    unpivoted_dfs = [
        store.attach(pairs).unpivot(
            dataset_names, list(INTERACTION_FEATURES), "feature_name", "value"
        )
    ]
    for key, feature_df in (
        ("user_id", store.users),
        ("business_id", store.businesses),
    ):
        feature_cols = [name for name in feature_df.columns if name in NUMERIC_FEATURES]
        weighted_df = lookup_join(
            pairs.groupBy(key).agg(*count_exprs), feature_df, key
        ).selectExpr(*dataset_names, *store.or_default(feature_cols))
        unpivoted_dfs.append(
            weighted_df.unpivot(dataset_names, feature_cols, "feature_name", "value")
        )
    return stack(unpivoted_dfs).groupBy("feature_name", "value").agg(*count_exprs)


def summarize_features(store: FeatureStore, ratings: DataFrame) -> DataFrame:
    """Return each feature's row and zero counts, min, max, mean, population standard deviation and constant flag."""
    value_counts = count_feature_values(store, n=ratings)
    means = value_counts.groupBy("feature_name").agg(
        expr("sum(n * value) / sum(n) AS centre")
    )
    # Broadcast the means (one row per feature). Centering avoids catastrophic cancellation in the sum of squares.
    summary = (
        value_counts.join(broadcast(means), "feature_name")
        .groupBy("feature_name", "centre")
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(if(value = 0, n, 0)) AS zero_count"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("sqrt(sum(n * pow(value - centre, 2)) / sum(n)) AS deviation"),
        )
    )
    return summary.selectExpr(
        "* EXCEPT (centre, deviation)",
        "if(min_value = max_value, min_value, centre) AS mean_value",
        "if(min_value = max_value, 0, deviation) AS std_value",
        "min_value = max_value AS is_constant",
    )


def compute_quantile_boundaries(
    store: FeatureStore, ratings: DataFrame, num_bins: int = NUM_BINS
) -> DataFrame:
    """Return each feature's cut points for ``num_bins`` equal-frequency bins. Frequent values can repeat as cuts."""
    row_count = ratings.count()
    cumulative_counts = with_exclusive_prefix_sums(
        count_feature_values(store, n=ratings),
        ["feature_name"],
        ["value"],
        {"below": col("n")},
    )
    cut_ranges = cumulative_counts.selectExpr(
        "feature_name",
        "value",
        f"below * {num_bins} div {row_count} + 1 AS first_cut",
        f"least((below + n) * {num_bins} div {row_count}, {num_bins - 1}) AS last_cut",
    )
    return cut_ranges.filter("first_cut <= last_cut").selectExpr(
        "feature_name",
        "explode(sequence(int(first_cut), int(last_cut))) AS cut_no",
        "value AS cut_value",
    )


def compute_feature_drift(
    store: FeatureStore, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Return per-feature means, counts of test rows outside the training range, and the Kolmogorov-Smirnov distance."""
    train_count = train.count()
    test_count = test.count()
    value_counts = (
        count_feature_values(store, train=train, test=test)
        .groupBy("feature_name", round_for_comparison("value").alias("level"))
        .agg(
            expr("sum(train) AS train"),
            expr("sum(test) AS test"),
            expr("sum(train * value) AS train_sum"),
            expr("sum(test * value) AS test_sum"),
        )
    )
    prefix_sum_cols = {"train_below": col("train"), "test_below": col("test")}
    cdf_diff_sql = f"try_divide(train_below + train, {train_count}) - try_divide(test_below + test, {test_count})"
    return (
        with_exclusive_prefix_sums(
            value_counts, ["feature_name"], ["level"], prefix_sum_cols
        )
        .groupBy("feature_name")
        .agg(
            expr("try_divide(sum(train_sum), sum(train)) AS train_mean"),
            expr("try_divide(sum(test_sum), sum(test)) AS test_mean"),
            expr("sum(if(train_below + train = 0, test, 0)) AS below_range"),
            expr(f"sum(if(train_below = {train_count}, test, 0)) AS above_range"),
            expr(f"max(abs({cdf_diff_sql})) AS ks_distance"),
        )
    )
