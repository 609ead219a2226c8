"""Tests for message and CSV validation. The malformed inputs are synthetic test data."""

import csv
import io
import json
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from odograph.functions.csv_lines import judge_line
from odograph.functions.messages import judge_message
from odograph.schemas import MESSAGE_KEYS
from tests.support import make_body, create_df

BODY_CASES = [
    (make_body(), None),
    (f" \n{make_body()}\t\r\n", None),
    (make_body(extra={"region": 1, "list": [1e308, None, {}]}), None),
    (make_body(_seal="text"), None),
    (make_body(region=""), None),
    (make_body(region="🚏" * 255), None),
    (make_body(origin_coord=None, destination_coord=None, datetime=None), None),
    (None, "bad_json"),
    ("", "bad_json"),
    ("null", "bad_json"),
    ('""', "bad_json"),
    ("5", "bad_json"),
    (json.dumps(make_body()), "bad_json"),
    (f"[{make_body()}]", "bad_json"),
    (make_body().replace('"', "'"), "bad_json"),
    (make_body() + make_body(), "bad_json"),
    (f"{make_body()},{make_body()}", "bad_json"),
    (make_body() + "]", "bad_json"),
    (make_body() + ',{"_seal":1}]', "bad_json"),
    (make_body()[:-1] + ",}", "bad_json"),
    (make_body(extra=float("nan")), "bad_json"),
    (make_body(region="a\tb").replace("\\t", "\t"), "bad_json"),
    ("{}", "missing_key"),
    (make_body().replace("region", "Region"), "missing_key"),
    (make_body(without="region", device={"region": "Northtown"}), "missing_key"),
    (make_body(without="datetime", region=None), "missing_key"),
    (make_body(region=None), "bad_region"),
    (make_body(region=5, datasource=5), "bad_region"),
    (make_body(region={"name": "x"}), "bad_region"),
    (make_body(region="x" * 256), "bad_region"),
    (make_body(datasource=True, origin_coord="x"), "bad_datasource"),
    (make_body(origin_coord="", datetime="x"), "bad_point"),
    (make_body(destination_coord=[1, 2]), "bad_point"),
    (make_body(datetime=1654941000), "bad_time"),
]

POINT_CASES = {
    "POINT (1 2)": (1.0, 2.0),
    "  srid=4326;point(  -180.   +.9E2 ) ": (-180.0, 90.0),
    "POINT (1.1298485952962751e-05 -0)": (1.1298485952962751e-05, 0.0),
    **dict.fromkeys(
        ["POINT (180.0000001 0)", "POINT (0 -91)", "POINT (1e999 0)", "POINT EMPTY"]
    ),
    **dict.fromkeys(
        ["POINT (1 2 3)", "POINT (1d 2d)", "POINT (NaN 0)", "POINT (1,5 2)"]
    ),
    **dict.fromkeys(
        ["POINT (1\t2)", "POINT (1 2)\n", "SRID=3857;POINT (1 2)", "POINT (١ ٢)"]
    ),
}

TIMESTAMP_CASES = {
    "2024-02-29": datetime(2024, 2, 29),
    "0001-01-01T00:00": datetime(1, 1, 1),
    "1582-10-10 23:59:59": datetime(1582, 10, 10, 23, 59, 59),
    "2022-03-27T02:30:00.5Z": datetime(2022, 3, 27, 2, 30, 0, 500_000),
    "9999-12-31 23:59-07:00": datetime(9999, 12, 31, 23, 59),
    **dict.fromkeys(
        ["", "2021", "2021-1-1", "2023-02-29", "0000-01-01", "2021-01-01Z", "epoch"]
    ),
    **dict.fromkeys(
        ["2021-01-01T24:00", "2021-01-01T10:00:60", "2021-01-01T10", "2021-01-01\n"]
    ),
    **dict.fromkeys(["2021-01-01T10:00:00.1234567", "2021-01-01t10:00", " 2021-01-01"]),
}


def run_validator(spark, validator, texts):
    df = create_df(spark, list(enumerate(texts)), "no int, text string")
    results = (
        df.select("no", validator(F.col("text")).alias("verdict"))
        .toArrow()
        .sort_by("no")
    )
    return results["verdict"].to_pylist()


def test_message_validation_reports_first_error(spark):
    texts = [text for text, _ in BODY_CASES]
    errors = [result["fault"] for result in run_validator(spark, judge_message, texts)]
    assert list(zip(texts, errors)) == BODY_CASES


def test_wkt_point_parsing(spark):
    results = run_validator(
        spark, judge_message, [make_body(origin_coord=text) for text in POINT_CASES]
    )
    points = [
        None if r["fault"] else (r["origin_lon"], r["origin_lat"]) for r in results
    ]
    assert dict(zip(POINT_CASES, points)) == POINT_CASES


def test_timestamp_parsing(spark):
    results = run_validator(
        spark, judge_message, [make_body(datetime=text) for text in TIMESTAMP_CASES]
    )
    assert [r["fault"] for r in results] == [
        None if time else "bad_time" for time in TIMESTAMP_CASES.values()
    ]
    assert [r["datetime"] for r in results] == list(TIMESTAMP_CASES.values())


def is_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


@pytest.mark.parametrize(
    "intact",
    [
        make_body(),
        make_body(extra={"a": [1, -2.5e3, True, None, {"b": "c\n"}]}, region=[1, "x"]),
    ],
)
def test_json_validation_matches_python_parser_on_fuzzed_bodies(spark, intact):
    rng = random.Random(3)
    tokens = [*"{}[]\",:\\ \n\t0-e.'/", "null", "NaN", "\\u00", ""]

    def corrupt(text):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(tokens) + text[pos + rng.randrange(3) :]
        return text

    texts = [corrupt(intact) for _ in range(5000)]
    for text, result in zip(texts, run_validator(spark, judge_message, texts)):
        assert (result["fault"] != "bad_json") == is_strict_json_object(text), text


def test_csv_parsing_round_trips_csv_writer_output(spark):
    rng = random.Random(4)

    def generate_name():
        return "".join(rng.choices('ab ,,""\\#\'\t;é🚏', k=rng.randrange(6)))

    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        return re.sub(r"\r\n\Z", "", buffer.getvalue())

    rows = [
        [generate_name(), *[""] * rng.choice([2, 3, 3, 3, 4]), generate_name()]
        for _ in range(5000)
    ]
    lines = [to_csv_line(fields) for fields in rows]
    for fields, line, result in zip(
        rows, lines, run_validator(spark, judge_line, lines)
    ):
        assert (result["fault"] == "bad_fields") == (
            len(fields) != len(MESSAGE_KEYS)
        ), line
        if result["fault"] != "bad_fields":
            assert result["region"] == (fields[0] or None), line
            assert result["datasource"] == (fields[-1] or None), line
