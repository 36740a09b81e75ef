"""Tests for rendezvous hashing: weighted distribution, minimal reassignment and contiguous slots."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starcast.llm.queries import shard_assignment
from starcast.llm.sharding import (
    assign_shards,
    find_reassigned_records,
    shard_for_key,
    write_shards,
)
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def records(spark):
    return spark.range(40_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(records):
    counts = dict(
        records.groupBy(shard_for_key(col("doc_id"), [1, 0, 3, 0.5, 5.5]))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 4000, 2: 12_000, 3: 2000, 4: 22_000}, rel=0.06)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        ([1] * 5, "shard", 4, 1 / 5),
        ([1, 2, 1, 1], "shard", 1, 2 / 5 - 1 / 4),
        ([1, 1, 0, 1], "old_shard", 2, 1 / 4),
    ],
)
def test_weight_change_causes_minimal_reassignment(records, after, side, shard, share):
    reassigned_counts = dict(
        find_reassigned_records(records, [1] * 4, after).groupBy(side).count().collect()
    )
    assert reassigned_counts == pytest.approx({shard: 40_000 * share}, rel=0.05)


def test_slots_are_contiguous_with_hot_key_null_keys_and_conflicting_columns(
    spark, unmerged_partitions
):
    keys = [*range(300), *[7] * 200, None, None]
    assigned = assign_shards(
        with_conflicting_columns(documents(spark, [(key, None) for key in keys])),
        [1, 1, 1],
    ).collect()
    assert Counter(row.doc_id for row in assigned) == Counter(keys) and {
        row.key for row in assigned
    } == {"extra"}
    assert len({(row.doc_id, row.shard) for row in assigned}) == len(set(keys))
    for shard in range(3):
        slots, ids = zip(
            *sorted((row.slot, row.doc_id) for row in assigned if row.shard == shard)
        )
        assert slots == tuple(range(len(slots)))
        assert list(ids) == sorted(ids, key=lambda key: -1 if key is None else key)


def test_write_shards_writes_each_record_once(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS)
    write_shards(docs, f"{tmp_path}/shards", [1, 2])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/shards"),
        assign_shards(docs, [1, 2]).drop("slot").collect(),
    )


def test_shard_job_reports_size_checksum_and_shard_after_scale_out(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = shard_assignment(spark, str(tmp_path)).collect()
    contents = {
        doc_id: (text or "").encode() for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert sorted(row[:3] for row in rows) == [
        (key, len(data) + 8, zlib.crc32(data)) for key, data in contents.items()
    ]
    assert all(row.grown_shard in (row.shard, 24) and row.shard < 24 for row in rows)


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(records, weights):
    with pytest.raises(ValueError):
        assign_shards(records, weights)
