"""Idempotent upserts into a table stored as plain Parquet.

Each update writes only its own rows to a new numbered directory and is committed once that directory is marked
complete. An interrupted write therefore leaves the table unchanged, and an update never rewrites existing data.
Commits are merged by key on read, and recent ones are compacted into a snapshot as they accumulate. Concurrent
writers are not supported.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, struct, substring

from starcast.sources.files import (
    iter_complete_folders,
    mark_complete,
    get_size_in_bytes,
)

# SQL aggregate templates for merging a key's values across updates.
MERGE_LAST = "max_by({0}, step)"
MERGE_LAST_NON_NULL = "max_by({0}, step) FILTER (WHERE {0} IS NOT NULL)"
MERGE_SUM = "sum({0})"

INITIAL_LOAD = "initial-load"
SNAPSHOT = "snapshot"

# Updates up to this total size on disk have their keys broadcast, so unchanged rows are scanned without a shuffle.
SMALL_UPDATE_BYTES = 16 * 2**20


@dataclass(frozen=True)
class TableCommit:
    """A single update or snapshot of a table."""

    number: int
    name: str

    @property
    def folder(self) -> str:
        """The partition directory name, which supplies the ``step`` column."""
        return f"step={self.number:010d}-{self.name}"

    @property
    def first(self) -> int:
        """The number of the oldest commit that this commit covers."""
        prefix, _, start_number = self.name.partition("-")
        return int(start_number or 0) if prefix == SNAPSHOT else self.number


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Non-key columns are merged by ``rule`` unless overridden in ``column_rules``.

    A table without keys is append-only.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    rule: str = MERGE_LAST
    column_rules: Mapping[str, str] = field(default_factory=dict)
    steps_per_snapshot: int = 32

    def has(self, name: str) -> bool:
        """Return whether an update with this name has been committed."""
        if (
            not re.fullmatch(r"[\w.-]+", name, re.ASCII)
            or name.partition("-")[0] == SNAPSHOT
        ):
            raise ValueError(
                f"{name!r} cannot name an update; use letters, digits, '.', '-' and '_'"
            )
        return any(self._newest_steps(name))

    def update(self, name: str, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key. Do nothing if the named update is already committed."""
        if self.has(name):
            return
        number = self.step_count()
        self._write(TableCommit(number, name), rows)
        if number and number % self.steps_per_snapshot == 0:
            commits = self.live_steps()
            sizes = list(map(self._size, commits))
            # Compact a commit only once the newer ones together reach its size. Each row is then rewritten a
            # logarithmic number of times, and the remaining commits at least double in size from one to the next.
            eligible_indices = [
                i for i in range(1, len(commits)) if sizes[i] <= sum(sizes[:i])
            ]
            if to_compact := eligible_indices and commits[: eligible_indices[-1] + 1]:
                self._write(
                    TableCommit(number + 1, f"{SNAPSHOT}-{to_compact[-1].first}"),
                    self._merge(to_compact),
                )

    def read(self) -> DataFrame:
        """Return the current version of the table. The result is isolated from later updates."""
        return self._merge(self.live_steps())

    def read_around(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return the table as of just before the named update, and that update's rows."""
        (commit,) = self._newest_steps(name)
        return self._merge(self.live_steps(before=commit.number)), self._merge([commit])

    def step_count(self) -> int:
        """Return the number of commits so far, including snapshots."""
        return next((commit.number + 1 for commit in self._newest_steps()), 0)

    def live_steps(self, before: int | None = None) -> list[TableCommit]:
        """Return the active commits, newest first, optionally as of just ``before`` a commit number."""
        commits = []
        end = self.step_count() if before is None else before
        while end:
            (commit,) = self._newest_steps(number=f"{end - 1:010d}")
            commits.append(commit)
            end = commit.first
        return commits

    def _newest_steps(
        self, name: str = "*", number: str = "?" * 10
    ) -> Iterator[TableCommit]:
        for folder in iter_complete_folders(
            self.spark, f"{self.path}/step={number}-{name}"
        ):
            commit_number, _, commit_name = folder.removeprefix("step=").partition("-")
            yield TableCommit(int(commit_number), commit_name)

    def _size(self, commit: TableCommit) -> int:
        return get_size_in_bytes(self.spark, f"{self.path}/{commit.folder}")

    def _write(self, commit: TableCommit, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{commit.folder}")
        mark_complete(self.spark, f"{self.path}/{commit.folder}")

    def _rows(self, steps: Sequence[TableCommit]) -> DataFrame:
        df = self.spark.read.option("basePath", self.path).parquet(
            *(f"{self.path}/{step.folder}" for step in steps)
        )
        return df.withColumn("step", substring("step", 1, 10).cast("bigint"))

    def _merge(self, steps: Sequence[TableCommit]) -> DataFrame:
        if not steps:
            raise FileNotFoundError(f"nothing is stored at {self.path} yet")
        if not self.keys or len(steps) == 1:
            return self._rows(steps).drop("step")
        if sum(map(self._size, steps[:-1])) > SMALL_UPDATE_BYTES:
            return self._by_key(self._rows(steps))
        updates = self._rows(steps[:-1])
        base = self._rows(steps[-1:])
        changed_keys = broadcast(updates.select(struct(*self.keys).alias("_changed")))
        join_condition = [
            col(key).eqNullSafe(col("_changed")[key]) for key in self.keys
        ]
        merged = self._by_key(
            base.join(changed_keys, join_condition, "left_semi").unionByName(updates)
        )
        return (
            base.join(changed_keys, join_condition, "left_anti")
            .drop("step")
            .unionByName(merged)
        )

    def _by_key(self, rows: DataFrame) -> DataFrame:
        columns = [name for name in rows.columns if name != "step"]
        rules = {
            name: self.column_rules.get(name, self.rule)
            for name in columns
            if name not in self.keys
        }
        agg_exprs = (
            expr(rule.format(f"`{name}`")).alias(name) for name, rule in rules.items()
        )
        return rows.groupBy(*self.keys).agg(*agg_exprs).select(*columns)
