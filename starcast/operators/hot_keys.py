"""Hot key detection, so that only skewed keys incur the cost of being spread across multiple tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit

from starcast.session import get_shuffle_partitions

# A sketch of this size detects every key that accounts for at least 0.1% of the rows, regardless of the row count.
MAX_TRACKED_KEYS = 5_000

# A key is hot if its row count exceeds both this fraction of an average shuffle partition and HARMLESS_ROWS.
HOT_KEY_FRACTION = 0.1
HARMLESS_ROWS = 10_000


def find_hot_keys(rows: DataFrame, *keys: str) -> tuple[Column, int]:
    """Return a predicate matching rows whose ``keys`` are frequent enough to cause skew, and the total row count.

    Keys are counted eagerly with a fixed-size sketch. The predicate is approximate, but it is never null and is the
    same for all rows of a key, including null keys, so it can route rows between two paths that give exact results.
    """
    sketch = call_function(
        "approx_top_k", F.hash(*keys), lit(MAX_TRACKED_KEYS), lit(MAX_TRACKED_KEYS)
    )
    top_keys, row_count = rows.agg(sketch, F.count("*")).first()
    threshold = max(
        HOT_KEY_FRACTION * row_count / get_shuffle_partitions(rows.sparkSession),
        HARMLESS_ROWS,
    )
    return (
        F.hash(*keys).isin(
            [key_hash for key_hash, count in top_keys if count > threshold]
        ),
        row_count,
    )


def split_by_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that can be shuffled by ``key`` alone without skew, and those with hot keys.

    :func:`find_hot_keys` scans the key column and each output rescans ``rows``, so the input should be cheap to scan.
    If there are no hot keys, the hot key output reads no data.
    """
    is_hot, _ = find_hot_keys(rows, key)
    return rows.filter(~is_hot), rows.filter(is_hot)
