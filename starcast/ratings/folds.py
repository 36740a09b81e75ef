"""Split ratings into contiguous folds without sorting them."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from starcast.session import run_concurrently

NUM_FOLDS = 3

# Each pass narrows the search by this many bits, so it collects at most 2 ** 10 + 1 bucket counts.
BITS_PER_PASS = 10


def assign_folds(ratings: DataFrame, num_folds: int = NUM_FOLDS) -> Column:
    """Return an expression for each row's 0-based fold index, splitting ``ratings`` in ``line_no`` order.

    Fold sizes differ by at most one, larger folds first. The expression only compares ``line_no`` with constants, so it
    also applies to any DataFrame derived from ``ratings``.
    """
    count, low, high = ratings.selectExpr(
        "count(*)", "min(line_no)", "max(line_no)"
    ).first()
    fold_size, remainder = divmod(count, num_folds)
    start_ranks = [
        fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)
    ]
    searches = (
        partial(_find_line_no_at_rank, ratings, rank, low, high)
        for rank in start_ranks
        if rank < count
    )
    fold_starts = run_concurrently(ratings.sparkSession, searches)
    return expr(
        " + ".join(["0", *(f"int(line_no >= {start})" for start in fold_starts)])
    )


def in_last_third(ratings: DataFrame) -> Column:
    """Return a predicate for the holdout set: the last third of ``ratings``, rounded down."""
    return assign_folds(ratings, 3) == 2


def _find_line_no_at_rank(ratings: DataFrame, rank: int, low: int, high: int) -> int:
    """Find the ``line_no`` at the 0-based ``rank`` using histograms over successively narrower ranges."""
    while low < high:
        shift = max(0, (high - low).bit_length() - BITS_PER_PASS)
        buckets = (
            ratings.filter(col("line_no").between(low, high))
            .groupBy(shiftright("line_no", shift))
            .agg(F.min("line_no"), F.max("line_no"), F.count("*"))
        )
        for _, bucket_min, bucket_max, count in sorted(buckets.collect()):
            if rank < count:
                low, high = bucket_min, bucket_max
                break
            rank -= count
    return low
