"""Linear feature scaling that is fitted on one DataFrame and can be applied to any other.

MLlib's scalers are not used because they use the sample standard deviation and map a constant column to 0.5. This
module uses the population standard deviation and maps a constant column to 0.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.functions.numeric import sql_double


@dataclass(frozen=True)
class Scaling:
    """Per-column parameters for ``(x - offset) / divisor``, and the number of rows they were fitted on."""

    offsets: dict[str, float]
    divisors: dict[str, float]
    row_count: int

    @classmethod
    def to_unit_range(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Fit a min-max scaling that maps each column's finite values to [0, 1]. Infinite values stay infinite."""
        row_count, mins, maxes = _compute_column_stats(df, columns, "min", "max")
        return cls(
            mins, {name: maxes[name] - mins[name] or 1.0 for name in columns}, row_count
        )

    @classmethod
    def to_z_scores(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Fit a scaling that standardizes each column to mean 0 and standard deviation 1."""
        row_count, mins, maxes, means, stddevs = _compute_column_stats(
            df, columns, "min", "max", "avg", "stddev_pop"
        )
        # Detect constant columns by min == max, because the mean and standard deviation have floating-point error.
        constants = {
            name: min_value
            for name, min_value in mins.items()
            if min_value == maxes[name]
        }
        divisors = {
            name: 1.0 if name in constants else stddevs[name] or 1.0 for name in columns
        }
        return cls(means | constants, divisors, row_count)

    @property
    def columns(self) -> list[str]:
        """The names of the scaled columns, in their original order."""
        return list(self.offsets)

    def only(self, columns: Sequence[str]) -> "Scaling":
        """Return this scaling restricted to ``columns``, preserving its column order."""
        subset = [name for name in self.columns if name in columns]
        return Scaling(
            {n: self.offsets[n] for n in subset},
            {n: self.divisors[n] for n in subset},
            self.row_count,
        )

    def scaled(self, name: str) -> str:
        """Return the SQL expression that scales one column. Values outside the fitted range are not clipped."""
        offset = self.offsets[name]
        divisor = self.divisors[name]
        if not all(map(math.isfinite, (offset, divisor, 1 / divisor))):
            raise ValueError(f"the values of {name} are too extreme to be scaled")
        # Over dozens of columns, multiplying is markedly faster than Spark's checked division.
        return f"(({name} - {sql_double(offset)}) * {sql_double(1 / divisor)})"

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns of ``df`` with their scaled values."""
        return df.selectExpr(
            *(
                f"{self.scaled(name)} AS {name}" if name in self.offsets else name
                for name in df.columns
            )
        )


def _compute_column_stats(
    df: DataFrame, columns: Sequence[str], *aggregates: str
) -> tuple:
    """Return the row count and, per SQL aggregate, a dict of its result on each column's finite values (0 if none)."""
    finite_df = df.selectExpr(
        *(
            f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
            for name in columns
        )
    )
    agg_exprs = (
        f"array({', '.join(f'{aggregate}({name})' for name in columns)})"
        for aggregate in aggregates
    )
    row_count, *results = finite_df.selectExpr("count(*)", *agg_exprs).first()
    return row_count, *(
        {name: value or 0.0 for name, value in zip(columns, result)}
        for result in results
    )
