"""Test invalid message handling and queue publishing. Invalid bodies are synthetic test data."""

import json
from collections import Counter, defaultdict
from datetime import datetime

from odograph.operators import ingest
from odograph.plans import maintenance_sql, queue
from odograph.schemas import ENVELOPES, MESSAGE_KEYS
from odograph.sources.tables import read_table
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_body,
    make_envelope,
    create_df,
    get_physical_plan,
    collect_rows,
    run_sql,
)

INVALID_POINT_BODY = make_body(origin_coord="POINT (x y)")


def test_value_errors_drop_chunks_and_schema_errors_drop_envelopes(spark):
    def make_large_envelope(envelope_id, invalid_bodies):
        return make_envelope(
            envelope_id, [invalid_bodies.get(i, make_body()) for i in range(1200)]
        )

    envelopes = [
        make_large_envelope(1, {}),
        make_large_envelope(2, {700: INVALID_POINT_BODY}),
        make_large_envelope(3, {499: INVALID_POINT_BODY}),
        make_large_envelope(4, {700: INVALID_POINT_BODY, 1199: make_body(region=None)}),
        make_envelope(5, []),
    ]
    assert_same_rows(
        collect_rows(
            ingest.summarise_envelope_outcomes(create_df(spark, envelopes, ENVELOPES))
        ),
        [
            (1, 1200, 1200, "complete", None, None),
            (2, 1200, 500, "truncated", 700, "bad_point"),
            (3, 1200, 0, "dropped", 499, "bad_point"),
            (4, 1200, 0, "dropped", 1199, "bad_region"),
            (5, 0, 0, "empty", None, None),
        ],
    )


def test_ingest_appends_with_increasing_ids_and_reports_rejects(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "envelopes",
        [
            make_envelope(1, [make_body()] * 2),
            make_envelope(2, [make_body(), INVALID_POINT_BODY]),
        ],
    )

    def ingest_and_collect_ids():
        trips = queue.ingest_envelopes(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
        return sorted(row.id for row in trips.collect())

    first_ids = ingest_and_collect_ids()
    second_ids = ingest_and_collect_ids()
    assert len(set(second_ids)) == 4 and second_ids[:2] == first_ids
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").select(
        "record_no", "reason", "body"
    )
    assert_same_rows(
        collect_rows(rejects),
        [(0, "lost_with_envelope", make_body()), (1, "bad_point", INVALID_POINT_BODY)]
        * 2,
    )


def test_replay_reports_malformed_files(spark, tmp_path, caplog):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "good.json").write_text(
        json.dumps({"Records": [{"body": make_body()}]}, indent=2)
    )
    (input_dir / "cut off.json").write_text('{"Records": [')
    (input_dir / "empty 1+1%.json").write_text("")
    (input_dir / "_unfinished.json").write_text("{")
    options = {"files_dir": str(input_dir), "output_dir": f"{tmp_path}/out"}
    assert queue.replay_envelope_files(spark, str(tmp_path), **options).count() == 1
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").select(
        "file_name", "reason"
    )
    malformed_files = ["cut off.json", "empty 1+1%.json"]
    assert dict(collect_rows(rejects)) == dict.fromkeys(malformed_files, "broken_file")
    assert "_unfinished.json" in caplog.text


def test_validation_parses_each_payload_once_without_shuffle(spark, sample_dir):
    def read_sample_table(name):
        return read_table(spark, sample_dir, name)

    policy = ingest.FaultPolicy.ENVELOPE
    for validated_df, parser, expected_count in (
        (
            ingest.validate_records(read_sample_table("envelopes"), policy),
            "from_json",
            1,
        ),
        # Two of these calls are the fallback, which runs only for files that fail the initial parse.
        (
            ingest.validate_envelope_files(read_sample_table("envelope_files"), policy),
            "from_json",
            4,
        ),
        (ingest.validate_lines(read_sample_table("trip_csv_lines")), "from_csv", 1),
    ):
        plan = get_physical_plan(
            validated_df.filter("accepted AND datetime IS NOT NULL")
        )
        assert plan.count(parser) == expected_count
        assert "Exchange" not in plan and "receipt_handle" not in plan


def test_publish_serializes_every_trip_in_full_batches(spark, data_dir, tmp_path):
    published = collect_rows(
        queue.publish_trip_messages(spark, data_dir, output_dir=str(tmp_path))
    )

    def parse_wkt_point(wkt):
        coords = wkt and wkt.removeprefix("POINT (").removesuffix(")").split(" ")
        return map(float, coords) if coords else (None, None)

    entry_ids_by_batch = defaultdict(list)
    decoded = []
    for (
        trip_id,
        batch_no,
        entry_id,
        region,
        origin,
        destination,
        iso_timestamp,
        datasource,
    ) in published:
        entry_ids_by_batch[batch_no].append(entry_id)
        timestamp = iso_timestamp and datetime.fromisoformat(iso_timestamp)
        assert iso_timestamp == (timestamp and timestamp.isoformat())
        points = (*parse_wkt_point(origin), *parse_wkt_point(destination))
        decoded.append((trip_id, region, *points, timestamp, datasource))
    assert_same_rows(
        decoded, collect_rows(run_sql(data_dir, maintenance_sql.ALL_TRIPS))
    )

    assert all(
        sorted(ids) == [str(i) for i in range(len(ids))]
        for ids in entry_ids_by_batch.values()
    )
    assert Counter(map(len, entry_ids_by_batch.values()))[10] == len(published) // 10
    with next((tmp_path / "send_batches").glob("part-*")).open(
        encoding="utf-8"
    ) as lines:
        bodies = [
            entry["body"] for line in lines for entry in json.loads(line)["entries"]
        ]
    assert {tuple(json.loads(body)) for body in bodies} == {MESSAGE_KEYS}
