"""Tests for reading raw files, ingesting batches and writing predictions. All malformed lines are synthetic."""

import datetime
import gzip
import json

import pytest

from starcast.sources.json_records import (
    RECORD_KINDS,
    load_record_files,
    load_record_lines,
    read_records,
)
from starcast.sources.predictions_csv import read_predictions, write_predictions
from starcast.sources.rating_csv import (
    load_rating_files,
    load_rating_lines,
    read_ratings,
)
from starcast.sources.schemas import TABLE_SCHEMAS
from starcast.sources.tables import read_table, create_local_dataframe
from starcast.sources.text_lines import RejectedLineError
from tests.helpers import (
    assert_rows,
    assert_same_table,
    run_sql_definition,
    session_settings,
)

HEADER = "user_id,business_id,stars"
PREDICTIONS_SCHEMA = "user_id string, business_id string, prediction double"


def write_lines(path, *lines, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def test_read_ratings_drops_all_headers_and_preserves_raw_ids(spark, tmp_path):
    lines = (HEADER, "u1,b1,5.0", HEADER, '"u2", B2,3,extra', ",b3, 1e1 ")
    path = write_lines(tmp_path / "odd name+100%.csv", *lines, end="\r\n")
    assert_rows(
        read_ratings(spark, path),
        [(2, "u1", "b1", 5), (4, '"u2"', " B2", 3), (5, "", "b3", 10)],
    )


def test_lines_are_numbered_in_order_across_splits_and_part_files(spark, tmp_path):
    lines = [f"u{line_no},b,{line_no}" for line_no in range(2, 3000)]
    write_lines(tmp_path / "part-0")
    write_lines(tmp_path / "part-1", HEADER, *lines[:100])
    write_lines(tmp_path / "part-2", *lines[100:2500])
    (tmp_path / "part-3.gz").write_bytes(
        gzip.compress("\n".join(lines[2500:]).encode())
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        ratings = read_ratings(spark, str(tmp_path)).select("line_no", "stars")
        assert_rows(ratings, [(line_no, line_no) for line_no in range(2, 3000)])


@pytest.mark.parametrize(
    ("line", "status"), [("u,b,five", "bad_stars"), ("u,b", "too_few_fields")]
)
def test_read_ratings_raises_on_invalid_line(spark, tmp_path, line, status):
    with pytest.raises(RejectedLineError, match=f"line 3: {status}: '{line}'"):
        read_ratings(spark, write_lines(tmp_path / "r.csv", HEADER, "u,b,4", line, ""))


def test_unlabelled_pairs_require_only_two_fields(spark, tmp_path):
    path = write_lines(
        tmp_path / "pairs.csv", "user_id,business_id", "u1,b1", "u2,b2,five"
    )
    assert_rows(
        read_ratings(spark, path, labelled=False),
        [(2, "u1", "b1", None), (3, "u2", "b2", None)],
    )


def test_read_ratings_handles_empty_file(spark, tmp_path):
    assert read_ratings(spark, write_lines(tmp_path / "empty.csv")).count() == 0


def test_read_records_assigns_line_numbers(spark, tmp_path):
    lines = (
        '{"business_id":"b","time":{"Mon-9":7}}',
        '{"time":{"Fri-1":"2"},"business_id":"b"}',
    )
    checkins = read_records(
        spark, write_lines(tmp_path / "checkin.json", *lines), "checkin"
    )
    assert sorted(checkins.select(*TABLE_SCHEMAS["checkins"]).collect()) == [
        (1, "b", {"Mon-9": 7}),
        (2, "b", {"Fri-1": 2}),
    ]


@pytest.mark.parametrize(
    ("kind", "line", "status"),
    [
        ("user", '{"user_id":"u"}{"user_id":"v"}', "malformed"),
        ("tip", '{"business_id":"b"}', "missing_field"),
    ],
)
def test_read_records_raises_on_invalid_line(spark, tmp_path, kind, line, status):
    path = write_lines(
        tmp_path / "records.json", '{"user_id":"u","business_id":"b"}', line
    )
    with pytest.raises(RejectedLineError, match=f"line 2: {status}"):
        read_records(spark, path, kind)


def test_rating_lines_are_routed_to_table_or_quarantine(spark, data_dir, tmp_path):
    outcomes = load_rating_lines(
        read_table(spark, data_dir, "rating_lines"), str(tmp_path)
    )
    assert_same_table(outcomes, run_sql_definition(data_dir, "rating_line_outcomes"))
    valid_df = outcomes.filter("status = 'ok'").drop("file_name", "status")
    assert_same_table(spark.read.parquet(f"{tmp_path}/ratings"), valid_df)
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine").count()
        == outcomes.count() - valid_df.count()
    )


def test_json_lines_are_routed_to_tables_or_quarantine(spark, data_dir, tmp_path):
    outcomes = load_record_lines(
        read_table(spark, data_dir, "json_lines"), str(tmp_path)
    )
    assert_same_table(outcomes, run_sql_definition(data_dir, "json_line_outcomes"))
    rows_written = spark.read.parquet(f"{tmp_path}/quarantine").count()
    for kind in RECORD_KINDS.values():
        df = spark.read.parquet(f"{tmp_path}/{kind.table}")
        assert dict(df.dtypes) == kind.fields
        rows_written += df.count()
    assert rows_written == outcomes.count()


def test_rating_load_is_idempotent_and_strict_failure_preserves_output(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_lines(input_dir / "a b+c.csv", "who,what,stars", "u1,b1,4", "", HEADER)
    write_lines(input_dir / "z.csv", HEADER, "u1,b1,2", HEADER)
    for _ in range(2):
        load_rating_files(spark, str(input_dir), output_dir)
    write_lines(input_dir / "later.csv", HEADER, "u2,b2,1")
    with pytest.raises(RejectedLineError, match="line 3: too_few_fields"):
        load_rating_files(spark, str(input_dir), output_dir, strict=True)

    assert_rows(
        spark.read.parquet(f"{output_dir}/ratings"),
        [(2, "u1", "b1", 4), (6, "u1", "b1", 2)],
    )
    quarantined = [
        ("a b+c.csv", 3, "", "too_few_fields"),
        ("a b+c.csv", 4, HEADER, "bad_stars"),
    ]
    assert_rows(spark.read.parquet(f"{output_dir}/quarantine"), quarantined)


def test_record_kind_is_inferred_from_file_name(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    tip = {
        "user_id": "u",
        "business_id": "b",
        "likes": "3",
        "posted_at": "2019-12-16 22:26:04",
    }
    write_lines(input_dir / "menu.json", "{}")
    write_lines(
        input_dir / "tip_0007.json",
        json.dumps(tip),
        json.dumps({**tip, "likes": "n/a", "posted_at": 1}),
        "{",
    )
    load_record_files(spark, str(input_dir), output_dir)
    with pytest.raises(RejectedLineError, match="unknown_kind"):
        load_record_files(spark, str(input_dir), output_dir, strict=True)

    tips = [
        ("u", "b", 3, None, datetime.datetime(2019, 12, 16, 22, 26, 4)),
        ("u", "b", None, None, None),
    ]
    assert_rows(spark.read.parquet(f"{output_dir}/tips"), tips)
    quarantined = [("", 1, "{}", "unknown_kind"), ("tip", 4, "{", "malformed")]
    assert_rows(spark.read.parquet(f"{output_dir}/quarantine"), quarantined)


def test_write_predictions_produces_exact_csv_format(spark, tmp_path):
    lines_by_row = {
        ("u", "b", 3.5): "u,b,3.5",
        (" u ", "", 0.1 + 0.2): " u ,,0.30000000000000004",
        ("", "back\\slash", -1.0): ",back\\slash,-1.0",
        ("#u", 'say "hi"', 6.0): '#u,"say ""hi""",6.0',
        ("a,b", "two\nlines", 2.0): '"a,b","two\r\nlines",2.0',
        ("user_id", " business_id", 1.0): "user_id, business_id,1.0",
    }
    write_predictions(
        create_local_dataframe(spark, [("old", "old", 1.0)], PREDICTIONS_SCHEMA),
        str(tmp_path),
    )
    write_predictions(
        create_local_dataframe(spark, lines_by_row, PREDICTIONS_SCHEMA).repartition(2),
        str(tmp_path),
    )

    written_lines = []
    for part_file in tmp_path.glob("part-*"):
        header, *data_lines, end = part_file.read_bytes().decode().split("\r\n")
        assert (header, end) == ("user_id, business_id, prediction", "")
        written_lines += data_lines
    assert sorted(written_lines) == sorted(
        "\r\n".join(lines_by_row.values()).split("\r\n")
    )
    assert sorted(read_predictions(spark, str(tmp_path)).collect()) == sorted(
        lines_by_row
    )


def test_write_predictions_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = write_lines(tmp_path / "notes.txt", "keep me")
    for target in (notes_path, str(tmp_path)):
        with pytest.raises(FileExistsError):
            write_predictions(
                create_local_dataframe(spark, [], PREDICTIONS_SCHEMA), target
            )
    assert (tmp_path / "notes.txt").read_text() == "keep me\n"


def make_json_delivery(spark, *lines):
    return create_local_dataframe(
        spark,
        ((n, *line) for n, line in enumerate(lines)),
        "line_no bigint, kind string, line string",
    )


def test_status_depends_only_on_required_fields(spark, tmp_path):
    statuses = {
        '{"business_id":"b","text":{"a":1,"a":2},"label":{"a":1,"a":2}}': "ok",
        **{
            f'{{"business_id":"{value}"}}': "ok"
            for value in ("12", "true", "[1]", "{}", "1e999", "null")
        },
        **{
            f'{{"business_id":{value}}}': "missing_field"
            for value in ("12", "true", "[1]", '{"a":1,"a":2}', "1e999")
        },
    }
    outcomes = load_record_lines(
        make_json_delivery(spark, *(("photo", line) for line in statuses)),
        str(tmp_path),
    )
    assert [row.status for row in sorted(outcomes.collect())] == list(statuses.values())


def test_missing_or_null_column_falls_back_to_mapped_field(spark, tmp_path):
    lines = [
        '{"USER_ID":"a","joined":"2014-03-09"}',
        '{"user_id":"b","USER_ID":"x","member_since":null,"joined":"2015-01-01"}',
        '{"user_id":null,"USER_ID":"c","member_since":"2016-01-01","joined":"2000-01-01"}',
        '{"user_id":7,"USER_ID":"d"}',
    ]
    checkin = "checkin", '{"business_id":"b","TIME":{"a":1}}'
    input_df = make_json_delivery(spark, *(("user", line) for line in lines), checkin)
    load_record_lines(
        input_df,
        str(tmp_path),
        mapping={"USER_ID": "user_id", "joined": "member_since", "TIME": "time"},
    )
    users = spark.read.parquet(f"{tmp_path}/users").select("user_id", "member_since")
    assert_rows(users, [("a", "2014-03-09"), ("b", "2015-01-01"), ("c", "2016-01-01")])
    assert spark.read.parquet(f"{tmp_path}/checkins").first().time == {"a": 1}


def test_repeated_header_must_match_exactly_including_bom(spark, tmp_path):
    bom_header = "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER
    write_lines(tmp_path / "in" / "a b.csv", bom_header, bom_header, HEADER, "u,b,4")
    write_lines(tmp_path / "in" / "plain.csv", HEADER, bom_header, HEADER)
    outcomes = load_rating_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows(
        outcomes.select("line_no", "status"),
        [(3, "bad_stars"), (4, "ok"), (6, "bad_stars")],
    )
    (tmp_path / "whole.csv.gz").write_bytes(
        gzip.compress(f"{bom_header}\nu,b,4\n{bom_header}\n".encode())
    )
    assert_rows(read_ratings(spark, f"{tmp_path}/whole.csv.gz"), [(2, "u", "b", 4)])
