"""A small dataset of edge cases that rarely occur in real data.

All data is synthetic, including the deliberately malformed strings.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from odograph.functions.csv_lines import HEADER
from tests.support import (
    append_parquet_file,
    make_body,
    make_envelope,
    offset_point,
    make_trip,
)

LOCATIONS = [
    (11.2, 48.9),
    (180.0, -16.8),
    (-179.999, 0.0),
    (0.0, 0.0),
    (30.0, 89.999),
    (-75.0, -90.0),
    (15.6, 78.2),
    (-35.0, 85.0),
]
REGIONS = [
    *["Varnholt"] * 4,
    *[None] * 5,
    *[
        "L'Orvessa",
        "Tzürnwald",
        "Tzürnwald",
        "varnholt",
        " Varnholt ",
        "Varnholt ",
        "",
    ],
    *['a "b", c', "back\\slash\ttab\nline", "100%", "～", "🚏" * 255, "x" * 256],
]
DATASOURCES = ["cheap_mobile"] * 3 + [
    "CHEAP_MOBILE",
    "cheap_mobile ",
    "bus",
    "",
    None,
    "y" * 256,
]
TIMES = [
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2022, 3, 27, 2, 30),
    datetime(2022, 10, 30, 2, 30, 0, 500_000),
    datetime(2022, 12, 31, 23, 58),
    datetime(2023, 1, 1),
    datetime(2023, 1, 1, 0, 3),
    datetime(2023, 1, 1, 23, 59, 59, 999_999),
    datetime(2023, 1, 2),
    datetime(2023, 1, 3),
    datetime(2023, 1, 4, 0, 0, 0, 1),
]
INVALID_POINTS = [
    None,
    (None, 1.0),
    (1.0, None),
    (math.nan, 1.0),
    (180.01, 0.0),
    (0.0, -math.inf),
]
BOUNDARY_POINTS = [
    (-120, 70),
    (50, -30),
    (10.9, 48.6),
    (180, 1),
    (-180, 1),
    (1e-7, -0.0),
]

BOXES = [
    (-120, -30, 50, 70),
    (50, 70, -120, -30),
    (10.9, 48.6, 11.7, 49.2),
    (10.9, 48.6, 11.7, 49.2),
    (11.2, 48.9, 11.21, 48.91),
    (179.99, -20, -179.99, 2),
    (170, -20, 180, 1),
    (-180, -20, -170, 1),
    (-100, -89.99, 100, -60),
    (-60, 80, 119.9, 89.9),
    (-0.01, -0.01, 0, 0),
    (100, 10, 101, 11),
    (0, 0, 180, 10),
    (-180, -10, 180, 10),
    (5, 5, 5, 6),
    (5, 5, 6, 5),
    (0, 0, 10, 90),
    (0, 0, 181, 10),
    (math.nan, 0, 1, 1),
]
REGION_LISTS = [
    [],
    ["Varnholt", "Varnholt"],
    [None, "", "%", "100%"],
    ["L'Orvessa", 'a "b", c'],
]

INVALID_BODIES = [
    None,
    "",
    "[]",
    make_body() + " x",
    make_body(without="datetime"),
    make_body(region=5),
    make_body(datasource=None),
    make_body(origin_coord="POINT (181 0)"),
    make_body(destination_coord=[1, 2]),
    make_body(datetime="2023-02-29"),
]


def trips() -> list[dict]:
    rng = random.Random(1)

    def jitter(location: tuple[float, float], spread_m: float) -> tuple[float, float]:
        return offset_point(
            location, rng.uniform(-spread_m, spread_m), rng.uniform(-spread_m, spread_m)
        )

    routes = []
    for location in LOCATIONS:
        routes += [(jitter(location, 1900), jitter(location, 1900)) for _ in range(45)]
        routes += [(jitter(location, 60), jitter(LOCATIONS[0], 60)) for _ in range(8)]
        routes += [(location, location)] * 3
    chain = [offset_point((179.9, 10.0), 700 * step, 0) for step in range(60)]
    routes += [(point, LOCATIONS[0]) for point in chain for _ in range(2)]
    routes += [
        (p, q)
        for p in INVALID_POINTS + BOUNDARY_POINTS
        for q in (None, p, LOCATIONS[0])
    ]
    routes += [(LOCATIONS[3], point) for point in INVALID_POINTS + BOUNDARY_POINTS]

    def sample_attributes() -> tuple:
        recent_time = datetime(2022, 9, 1, 8) + timedelta(
            days=rng.randrange(300), minutes=rng.random()
        )
        time = rng.choice(TIMES) if rng.random() < 0.4 else recent_time
        return time, rng.choice(REGIONS), rng.choice(DATASOURCES)

    rows = [(*route, *sample_attributes()) for route in routes]
    rows += rng.choices(rows[::7], k=60)
    ids = rng.sample(range(-500, 2000), len(rows) - 1) + [2**61]
    return [make_trip(trip_id, *row) for trip_id, row in zip(ids, rows)]


def make_envelopes() -> list[dict]:
    rng = random.Random(2)

    def make_valid_body() -> str:
        lon, lat = offset_point(rng.choice(LOCATIONS), rng.uniform(0, 3000), 0)
        time = rng.choice(TIMES)
        return make_body(
            region=rng.choice([r for r in REGIONS if r is not None and len(r) <= 255]),
            origin_coord=rng.choice([None, *[f"POINT ({lon} {lat})"] * 5]),
            datetime=time and time.isoformat(),
            datasource=rng.choice(["bus", "", "cheap_mobile"]),
        )

    def make_invalid_batch(
        size: int, position: int, invalid_body: str | None
    ) -> list[str | None]:
        filler = make_body(origin_coord=None, datetime="0001-01-01")
        return [
            invalid_body if i == position else make_valid_body() if i < 9 else filler
            for i in range(size)
        ]

    batches = [[make_valid_body() for _ in range(rng.randrange(6))] for _ in range(25)]
    batches += [
        make_invalid_batch(3, rng.randrange(3), invalid_body)
        for invalid_body in INVALID_BODIES
    ]
    batches += [
        make_invalid_batch(503, position, INVALID_BODIES[-1]) for position in (499, 500)
    ]
    batches += [
        make_invalid_batch(502, 501, "{"),
        [INVALID_BODIES[-1], make_valid_body(), "{"],
    ]
    rows = [
        make_envelope(i - 3, bodies, rng.choice(TIMES))
        for i, bodies in enumerate(batches)
    ]

    for record in (record for row in rows for record in row["records"]):
        record["message_id"] = rng.choice([None, "same", *[record["message_id"]] * 4])
        attributes = {
            "sender_id": rng.choice([None, "a", "b"]),
            "approximate_receive_count": rng.choice(
                ["1", "007", "-1", "1\n", "1" * 10, None]
            ),
            "sent_timestamp": rng.choice(
                ["1648348200123", "1672617600000", "0", "1" * 14, "1.5"]
            ),
        }
        record["attributes"] = attributes if rng.random() < 0.9 else None
    redelivered = [row["records"][0] for row in rows[:25] if row["records"]] + rows[-2][
        "records"
    ][:4]
    return [
        *rows,
        {"envelope_id": 100, "records": redelivered * 2},
        {"envelope_id": 101, "records": None},
        {"envelope_id": 102, "records": [None, redelivered[0]]},
    ]


def envelope_files() -> list[tuple]:
    def serialize(records: list) -> str:
        return json.dumps({"Records": records}, indent=2)

    def make_record(name: str) -> dict:
        return {
            "messageId": name,
            "body": make_body(region=name),
            "messageAttributes": {"a": {"b": 1}},
        }

    delivered = make_envelopes()[-3]["records"]
    contents = [
        serialize(
            [
                make_record("new"),
                make_record("new"),
                {"body": make_body(region="no id")},
            ]
        ),
        serialize(
            [{"messageId": r["message_id"], "body": r["body"]} for r in delivered]
        ),
        serialize([make_record("beside an object"), {"body": json.loads(make_body())}]),
        serialize([5, None, "text", [], {}, make_record("beside junk")]),
        serialize([make_record("new"), {"body": make_body(datetime="soon")}]),
        serialize([make_record("windows")]).replace("\n", "\r\n"),
        serialize([make_record("twice"), 5]).replace(
            '"body"', '"awsRegion": 1, "awsRegion": 2, "body"'
        ),
        serialize([make_record("twice too")]).replace(
            '"body"', '"md5OfBody": 1, "md5OfBody": 2, "body"'
        ),
        serialize([]),
        "",
        serialize([make_record("cut off")])[:-1],
        serialize([make_record("followed")]) + " {}",
        f"[{serialize([make_record('in an array')])}]",
        json.dumps({"Records": make_record("not a list")}),
        json.dumps({"records": [make_record("lower case")]}),
    ]
    file_names = [
        "z.json",
        "_hidden",
        "a/b c%20+=.json",
        "é*?.json",
        "007",
        "",
        "x" * 250,
        "a\nb",
    ]
    file_names += [f"file_{i}.json" for i in range(len(contents))]
    return list(zip(file_names, contents))


def trip_csv_lines() -> list[tuple]:
    def to_csv_line(row: dict) -> str:
        points = [row[f"{endpoint}_coord"] for endpoint in ("origin", "destination")]
        wkt_points = [p and f"POINT({p['lon']} {p['lat']})" for p in points]
        fields = [row["region"], *wkt_points, row["datetime"], row["datasource"]]
        return ",".join(
            '"' + str(field or "").replace('"', '""') + '"' for field in fields
        )

    existing_trip_lines = [
        to_csv_line(row) for row in trips()[::4] if "\n" not in (row["region"] or "")
    ]
    unquoted_line = (
        "#new\\,POINT (11.2 48.9),point(11.2 48.9),2022-03-27 02:30+01:00,cheap_mobile"
    )
    invalid_lines = [
        " ",
        ",,,,",
        "a,,,,",
        "a,,,",
        "a,,,,b,",
        "a, ,,,b",
        "a,,,2022,b",
        HEADER.upper(),
    ]
    files = {
        "a b%2F+.csv": [
            HEADER,
            *existing_trip_lines,
            "",
            HEADER,
            unquoted_line,
            unquoted_line,
        ],
        "_2.csv": [*invalid_lines, "a,,,,b", unquoted_line],
        "only header.csv": [HEADER],
        "3": invalid_lines,
        "ü" * 250: ["\ufeffmarked,,,,feed", "," * 20_999, unquoted_line],
        "marked header.csv": [f"\ufeff{HEADER}"],
    }
    return [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], start=1)
    ]


def make_tables() -> dict[str, list]:
    return {
        "trips": trips(),
        "envelopes": make_envelopes(),
        "envelope_files": envelope_files(),
        "trip_csv_lines": trip_csv_lines(),
        "query_boxes": [(i, *bounds) for i, bounds in enumerate(BOXES)],
        "region_lists": list(enumerate(REGION_LISTS)),
    }


def write(data_dir: Path) -> None:
    """Write each table as a directory of two Parquet files."""
    for name, rows in make_tables().items():
        append_parquet_file(data_dir, name, rows[::2])
        append_parquet_file(data_dir, name, rows[1::2])
