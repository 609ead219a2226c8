"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from odograph.functions.points import flatten_points
from odograph.schemas import INPUT_TABLES, TRIPS

Point = tuple[float | None, float | None]

NOON = datetime(2022, 6, 1, 12)
METRES_PER_DEGREE = 111_200


def make_trip(
    trip_id: int,
    origin: Point | None = (10.0, 50.0),
    destination: Point | None = (10.1, 50.1),
    time: datetime | None = NOON,
    region: str | None = "Northtown",
    datasource: str | None = "feed",
) -> dict:
    def to_point_struct(lon_lat: Point | None) -> dict | None:
        return lon_lat and dict(zip(("lon", "lat"), lon_lat))

    return {
        "id": trip_id,
        "region": region,
        "origin_coord": to_point_struct(origin),
        "destination_coord": to_point_struct(destination),
        "datetime": time,
        "datasource": datasource,
    }


def make_body(without: str = "", **overrides: object) -> str:
    """Build a JSON message body from valid defaults, optionally overriding keys or omitting one."""
    message = {
        "region": "Northtown",
        "origin_coord": "POINT (10 50)",
        "destination_coord": "POINT (10.1 50.1)",
        "datetime": "2022-06-01T12:00:00",
        "datasource": "feed",
        **overrides,
    }
    message.pop(without, None)
    return json.dumps(message)


def make_envelope(
    envelope_id: int, bodies: Iterable[str | None], time: datetime | None = NOON
) -> dict:
    records = [
        {"message_id": f"{envelope_id}-{n}", "body": body}
        for n, body in enumerate(bodies)
    ]
    return {"envelope_id": envelope_id, "delivered_at": time, "records": records}


def offset_point(point: Point, east_m: float, north_m: float) -> Point:
    """Offset ``point`` by roughly the given metres, wrapping at the poles and the antimeridian."""
    lon, lat = point
    lon += east_m / METRES_PER_DEGREE / max(math.cos(math.radians(lat)), 1e-5)
    lat += north_m / METRES_PER_DEGREE
    if abs(lat) > 90:
        lon = lon + 180
        lat = math.copysign(180, lat) - lat
    return (lon + 180) % 360 - 180, lat


def create_arrow_table(rows: Sequence[Mapping | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Sequence[Mapping | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_flat_trips_df(spark: SparkSession, trips: Sequence[Mapping]) -> DataFrame:
    return flatten_points(create_df(spark, trips, TRIPS))


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Sequence[Mapping | tuple]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        create_arrow_table(rows, INPUT_TABLES[table_name]), table_dir / f".{file_name}"
    )
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 0
) -> None:
    """Assert that the rows are equal, ignoring order. Floats may differ by ``tolerance``."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])

    def is_close(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return left == right or (both_floats and abs(left - right) <= tolerance)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def read_response(response_dir: Path) -> list[dict]:
    (part_file,) = response_dir.glob("part-*")
    return json.loads(part_file.read_text(encoding="utf-8"))["data"]


def get_physical_plan(df: DataFrame) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[str, Future]]:
    """Call ``run_case`` with the parameters of each selected test that uses the calling fixture.

    Jobs on small data leave most cores idle, so they run concurrently. Yields futures by test name.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            case.name: pool.submit(run_case, **case.callspec.params) for case in cases
        }
        pool.shutdown(cancel_futures=True)
