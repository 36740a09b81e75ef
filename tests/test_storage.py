"""Tests for keyed tables and the shared scratch directory."""

import pytest
from pyspark.errors import PySparkException

from starcast.sources import keyed_table
from starcast.sources.keyed_table import MERGE_LAST_NON_NULL, MERGE_SUM, KeyedTable
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_dataframe
from tests.helpers import assert_rows, get_final_plan


def make_changes(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, n bigint, note string")


def test_latest_upsert_replaces_entire_row(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("key",))
    table.update("z-first", make_changes(spark, ("a", 1, "x"), ("b", 2, "y")))
    before_df = table.read()
    table.update("a-second", make_changes(spark, ("a", 3, None)))
    assert_rows(table.read(), [("a", 3, None), ("b", 2, "y")])
    assert_rows(before_df, [("a", 1, "x"), ("b", 2, "y")])


def test_updates_are_idempotent_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ("key",),
        MERGE_SUM,
        {"note": MERGE_LAST_NON_NULL},
        steps_per_snapshot=2,
    )
    for name, note in [
        ("one", "x"),
        ("two", "y"),
        ("one", "again"),
        ("three", None),
        ("four", None),
        ("two", "z"),
    ]:
        table.update(name, make_changes(spark, ("a", 1, note)))
    assert_rows(table.read(), [("a", 4, "y")])
    assert not any("-one/" in file for file in table.read().inputFiles())


def test_small_update_does_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("key",), steps_per_snapshot=1)
    table.update(
        "large", make_changes(spark, *((str(i), i, None) for i in range(5000)))
    )
    table.update("small", make_changes(spark, ("1", 0, None)))
    assert table.step_count() == 2 and table.read().count() == 5000


def test_read_after_small_update_shuffles_only_changed_keys(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), ("key",), MERGE_SUM, {"note": MERGE_LAST_NON_NULL}
    )
    table.update(
        "large",
        make_changes(spark, (None, 1, "x"), *((str(i), i, None) for i in range(5000))),
    )
    table.update("small", make_changes(spark, (None, 1, None), ("new", 7, "y")))
    expected = [
        (None, 2, "x"),
        ("new", 7, "y"),
        *((str(i), i, None) for i in range(5000)),
    ]
    unchanged_plan, _, changed_plan = get_final_plan(table.read()).partition(
        "SortAggregate"
    )
    assert (
        "LeftAnti" in unchanged_plan
        and "Sort" not in unchanged_plan
        and "hashpartitioning" not in unchanged_plan
    )
    assert "hashpartitioning" not in changed_plan.partition("LeftSemi")[2]
    assert_rows(table.read(), expected)
    monkeypatch.setattr(keyed_table, "SMALL_UPDATE_BYTES", 0)
    assert "Broadcast" not in get_final_plan(table.read())
    assert_rows(table.read(), expected)


def test_many_small_updates_are_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("key",), MERGE_SUM)
    table.update("large", spark.range(100_000).selectExpr("id AS key", "0L AS n"))
    for batch_no in range(200):
        table.update(
            f"batch-{batch_no}",
            spark.range(0, 1, 1, 1).selectExpr(f"{batch_no % 7}L AS key", "1L AS n"),
        )
    assert len(table.live_steps()) < 40 and table.live_steps()[-1].name == "large"
    assert table.read().selectExpr("count(*)", "sum(n)").first() == (100_000, 200)
    assert table.read_around("batch-150")[0].selectExpr("sum(n)").first()[0] == 150


def test_failed_update_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ("key",), MERGE_SUM, {"note": MERGE_LAST_NON_NULL}
    )
    table.update("one", make_changes(spark, ("a", 1, None)))
    with pytest.raises(PySparkException):
        table.update(
            "two",
            spark.range(2).selectExpr("'a' AS key", "1 div id AS n", "'lost' AS note"),
        )
    assert not table.has("two")
    assert_rows(table.read(), [("a", 1, None)])
    table.update("two", make_changes(spark, ("a", 1, None)))
    assert_rows(table.read(), [("a", 2, None)])


@pytest.mark.parametrize("name", ["", "../up", "a*", "snapshot"])
def test_update_rejects_unsafe_or_reserved_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot name an update"):
        KeyedTable(spark, str(tmp_path), ("key",)).update(name, make_changes(spark))


def test_read_before_first_update_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path), ("key",)).read()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
