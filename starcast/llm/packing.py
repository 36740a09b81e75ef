"""Best-fit packing of documents into training sequences, planned from a histogram of their lengths.

Pieces of equal length are interchangeable, so best-fit decreasing needs only their counts. The plan covers the whole
corpus, but its size depends only on the sequence capacity. Each piece is then assigned to a planned slot by its rank
among pieces of the same length.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from starcast.llm.batches import map_text_batches
from starcast.llm.token_ids import ID_TYPE, TokenEncoder
from starcast.operators.ordering import with_rank
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_dataframe

ID_BYTES = ID_TYPE.itemsize


class SlotRange(NamedTuple):
    """Slots for ``pieces`` equal-length pieces in consecutive sequences, ``per_sequence`` each, starting at ``offset``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return rows of doc_id, piece, start, length and binary ``ids``.

    Token ids are little-endian uint32. Only documents longer than ``capacity`` are split; the first piece holds the
    remainder and the rest are full. A null or empty text yields one piece containing only ``end_id``. Rows are
    processed independently, including those with a duplicate or null id. Other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TokenEncoder(tokenizer_file))
    text_ids = map_text_batches(
        docs, lambda texts: encoder.value.encode(texts), "binary"
    )
    ids = concat(text_ids, lit(np.array(end_id, ID_TYPE).tobytes()))
    encoded = docs.select("doc_id", ids.alias("ids")).withColumn(
        "total", expr(f"length(ids) div {ID_BYTES}")
    )
    end_offsets = sequence(
        (col("total") - 1) % capacity + 1, col("total"), lit(capacity)
    )

    def build_piece(end):
        start = greatest(end - capacity, lit(0))
        piece_ids = substring(
            "ids",
            (start * ID_BYTES + 1).cast("int"),
            ((end - start) * ID_BYTES).cast("int"),
        )
        return struct(
            start.alias("start"), (end - start).alias("length"), piece_ids.alias("ids")
        )

    pieces = encoded.select(
        "doc_id",
        posexplode_outer(transform(end_offsets, build_piece)).alias("piece", "content"),
    )
    return pieces.select("doc_id", "piece", "content.*")


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a histogram of piece lengths. The number of steps does not grow with the counts.

    Identically filled sequences are tracked as runs of (first id, count), keyed by their remaining capacity.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie from 1 to {capacity}")
    runs = defaultdict(list, {capacity: [(0, sum(histogram.values()))]})
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        assigned, free_space = 0, length
        while assigned < count:
            while not runs[free_space]:
                free_space += 1
            first_id, available = runs[free_space].pop()
            per_sequence = min(free_space // length, count - assigned)
            used = min(available, (count - assigned) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    assigned,
                    used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            assigned += used * per_sequence
            runs[free_space - per_sequence * length].append((first_id, used))
            if used < available:
                runs[free_space].append((first_id + used, available - used))
    return plan


def assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``. Requires doc_id, piece and length columns.

    Equal-length pieces are assigned in (doc_id, piece) order, nulls first; duplicate rows each get their own slot.
    Other columns are preserved, but existing sequence_id and offset columns are replaced. Empty input yields no rows.
    """
    rows = materialize(
        pieces.select("length", "doc_id", "piece", struct("*").alias("row")), "pieces"
    )
    plan = plan_slots(dict(rows.groupBy("length").count().collect()), capacity)
    slots = create_local_dataframe(
        pieces.sparkSession,
        plan,
        ", ".join(f"{name} bigint" for name in SlotRange._fields),
    )

    ranked = with_rank(rows, ["length"], ["doc_id", "piece"], "rank")
    matched = ranked.join(broadcast(slots), "length").withColumn(
        "place", expr("rank - 1 - first_rank")
    )
    assigned_row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + place div per_sequence"))
        .withField("offset", expr("offset + place % per_sequence * length"))
    )
    return (
        matched.filter("place >= 0 AND place < pieces")
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one training row per sequence, with its concatenated binary ``ids`` and its pieces' doc_ids and offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
