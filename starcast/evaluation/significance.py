"""Statistical significance tests for differences in error between predictors."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

# Two-sided critical value of the standard normal distribution at 95% confidence.
CRITICAL_Z_SCORE = 1.96


def compare_mse_pairwise(df: DataFrame, predictors: Mapping[str, Column]) -> DataFrame:
    """Compute the MSE difference (``a`` minus ``b``) and its significance for each pair of predictors.

    Standard errors are clustered by user because errors for the same user are not independent.
    """
    squared_errors = {
        name: (prediction - col("stars")) ** 2
        for name, prediction in predictors.items()
    }
    diff_structs = (
        struct(
            lit(a).alias("a"),
            lit(b).alias("b"),
            F.sum(squared_errors[a] - squared_errors[b]).alias("d"),
        )
        for a, b in combinations(sorted(predictors), 2)
    )
    user_diffs_df = df.groupBy("user_id").agg(
        count("*").alias("n"), array(*diff_structs).alias("gaps")
    )

    # Sum of (d - n * mse_gap)^2 over users, expanded so it can be computed in a single pass.
    sum_of_squares = "sum(d * d) - 2 * sum(d) / sum(n) * sum(d * n) + pow(sum(d) / sum(n), 2) * sum(pow(n, 2))"
    return (
        user_diffs_df.select("n", inline("gaps"))
        .groupBy(col("a").alias("predictor_a"), col("b").alias("predictor_b"))
        .agg(
            count("*").alias("user_count"),
            expr("sum(d) / sum(n) AS mse_gap"),
            expr(
                f"sqrt(try_divide(count(*), count(*) - 1) * greatest({sum_of_squares}, 0)) / sum(n) AS standard_error"
            ),
        )
        .withColumn(
            "is_significant",
            expr(
                f"coalesce(abs(mse_gap) > {CRITICAL_Z_SCORE} * standard_error, false)"
            ),
        )
    )
