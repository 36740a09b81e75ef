"""Tests for parsing numbers, dates, lists and JSON objects from strings."""

import datetime
import json
import random

import pytest
from pyspark.sql.functions import col

from starcast.functions import text
from starcast.functions.json_objects import RAW_OBJECT_COL, with_json_fields
from starcast.sources.tables import create_local_dataframe

INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "n/a",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "4,5",
    "4d",
    "0x1p3",
    "1_0",
    "4\n",
]

CASES = {
    "finite_number": (
        text.finite_number,
        {
            "4": 4.0,
            " -2.5 ": -2.5,
            "+3e-1": 0.3,
            ".5": 0.5,
            "5.": 5.0,
            **dict.fromkeys(INVALID_NUMBERS),
        },
    ),
    "whole_number": (
        text.whole_number,
        {
            "12": 12,
            "-1": -1,
            "12.0": 12,
            "12.5": None,
            "n/a": None,
            "9223372036854775808": None,
            None: None,
        }
        | {
            "1e1": 10,
            "1.2345678E7": 12345678,
            "9007199254740993.0": 2**53 + 1,
            "0e5": 0,
            "1e-30": None,
            "1e19": None,
        },
    ),
    "calendar_date": (
        text.calendar_date,
        {
            "2014-03-09": datetime.date(2014, 3, 9),
            "2015-1-5": datetime.date(2015, 1, 5),
            **dict.fromkeys(
                [
                    "2015-02-29",
                    "2014-03",
                    " 2014-03-09",
                    "2014-03-09 10:00",
                    "14-03-09",
                    "0000-01-01",
                ]
            ),
        },
    ),
    "local_timestamp": (
        text.local_timestamp,
        {
            "2019-03-10 02:30:00": datetime.datetime(2019, 3, 10, 2, 30),
            **dict.fromkeys(
                [
                    "2019-11-31 12:00:00",
                    "2019-12-16T22:26:04",
                    "2019-12-16",
                    "2019-12-16 24:00:00",
                ]
            ),
        },
    ),
    "comma_pieces": (
        lambda value: text.count_split_parts(value, ","),
        {None: 0, "": 0, " ": 1, "None": 1, "a,b,": 3},
    ),
    "spaced_pieces": (
        lambda value: text.count_split_parts(value, ", "),
        {"a,b": 1, " Shopping , food,": 2, ", , ": 3},
    ),
    "distinct_pieces": (
        text.distinct_pieces,
        {
            None: [],
            "": [],
            " ": [""],
            "a,\u00a0a\u3000,\tA,": ["a", "A", ""],
            "x\u200b, x": ["x\u200b", "x"],
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_parsers_return_expected_values(spark, name):
    parser, expected = CASES[name]
    df = create_local_dataframe(spark, ([value] for value in expected), "value string")
    assert dict(df.select("value", parser(col("value"))).collect()) == expected


def test_json_fields_are_cast_to_declared_types(spark):
    fields = {
        "id": "string",
        "stars": "double",
        "votes": "bigint",
        "time": "map<string,bigint>",
    }
    expected = {
        '{"id":"\\u0041","stars":4,"votes":2,"time":{"a":1,"b":"2","c":null}}': (
            "A",
            4,
            2,
            dict(a=1, b=2, c=None),
        ),
        '{"votes":"7","stars":"3.5","id":12,"time":{}}': ("12", 3.5, 7, {}),
        '{"id":["x"],"stars":"n/a","votes":1.5,"time":"{}"}': (None, None, None, None),
        '{"id":{"a":1,"a":2},"votes":12345678.0}': (None, None, 12345678, None),
        '{"id":"{a}","votes":"1e1"}': ("{a}", None, 10, None),
        '{"ID":"x","inner":{"id":"x","stars":1},"time":[1]}': (None, None, None, None),
    }
    parsed_df = with_json_fields(
        create_local_dataframe(spark, ([line] for line in expected), "line string"),
        fields,
    )
    assert {
        line: tuple(values)
        for line, *values in parsed_df.select("line", *fields).collect()
    } == expected


def test_accepts_only_a_single_valid_json_object(spark):
    # The malformed lines are synthetic test data.
    valid_json = '{"id": "a}b", "n": [1, {"x": null}], "votes": -1.5e3, "open": true}'
    lines = {
        valid_json,
        "{}",
        "",
        "null",
        "[]",
        '{"votes": NaN}',
        '{"votes": 01}',
        "{} // note",
        '{},{"_mark":0}]}',
    }
    lines |= {'{"_mark": "x", "_error": "y"}'}
    rng = random.Random(3)
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        inserted = "".join(rng.choices("{}[],:\"' \t\\1x", k=rng.randrange(3)))
        lines.add(
            valid_json[:start] + inserted + valid_json[start + rng.randrange(3) :]
        )

    def reject_constant(constant):
        raise ValueError(constant)

    def is_json_object(line):
        try:
            return isinstance(json.loads(line, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    df = create_local_dataframe(spark, ([line] for line in lines), "line string")
    parsed_df = with_json_fields(df, {"id": "string", "votes": "double"}).filter(
        col(RAW_OBJECT_COL).isNotNull()
    )
    assert {row.line for row in parsed_df.select("line").collect()} == set(
        filter(is_json_object, lines)
    )
