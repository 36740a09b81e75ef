"""Streaming validation and ingestion of reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.operators.ordering import get_latest_records
from starcast.sources.files import replace_table
from starcast.sources.json_records import RecordKind, parse_records
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.text_lines import accepted, rejected
from starcast.streaming.runtime import start_upsert_stream

# review_id is required because it is the upsert key.
KEYED_REVIEW_KIND = RecordKind("reviews", ("review_id", "business_id"))

MERGE_LATEST_LINE = "max_by({0}, line_no)"


class ReviewIngest:
    """Upserts the latest version of each review, by ``line_no``, into a typed table and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, f"{path}/reviews", ("review_id",), MERGE_LATEST_LINE
        )
        self.quarantine = f"{path}/quarantine"

    def follow(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume ingesting a stream of ``line_no``, ``kind`` and ``line``, ignoring non-review lines."""
        parsed = parse_records(
            lines.filter("kind = 'review'").drop("kind"), KEYED_REVIEW_KIND
        )
        return start_upsert_stream(self.table, parsed, every, self._sort_out)

    def read(self) -> DataFrame:
        """Return one row per review, with its source ``line_no``."""
        return self.table.read()

    def read_quarantine(self) -> DataFrame:
        """Return the rejected lines with their status and batch ID."""
        return self.table.spark.read.parquet(self.quarantine)

    def _sort_out(self, batch: DataFrame, batch_id: int) -> DataFrame:
        replace_table(rejected(batch), f"{self.quarantine}/batch={batch_id}")
        return get_latest_records(accepted(batch), "review_id")
