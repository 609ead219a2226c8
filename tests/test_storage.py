"""Tests for job output: tables, reruns, the database copy, data layout and scratch storage."""

import random
import uuid
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from odograph.operators import layout
from odograph.operators.areas import trips_in_box
from odograph.operators.ordering import with_unique_ids
from odograph.plans import maps, queue
from odograph.sources import scratch, stored
from odograph.sources.filesystem import SharedPath
from odograph.sources.stored import KeyedTable, AppendOnlyTable
from odograph.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    create_flat_trips_df,
    create_df,
    collect_rows,
    make_trip,
)


def test_load_is_idempotent_across_writers(spark, tmp_path):
    for row_count in (3, 5):
        AppendOnlyTable(spark, str(tmp_path), "id bigint").append(
            spark.range(row_count), "monday"
        )
    assert AppendOnlyTable(spark, str(tmp_path), "id bigint").read().count() == 3


def test_failed_load_is_not_committed(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df, "monday")
    assert table.read().isEmpty() and not table.has_load("monday")


def test_task_retries_do_not_drop_or_duplicate_trips_or_ids(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    regions = [str(i) for i in range(200)]
    trips = create_flat_trips_df(
        spark, [make_trip(0, region=name) for name in regions]
    ).repartition(3)
    table = stored.TripTable(spark, str(tmp_path))
    table.append(
        with_unique_ids(trips.mapInArrow(fail_first_attempt, trips.schema)), "monday"
    )
    table.check_unique_ids()
    assert sorted(row.region for row in table.read().collect()) == sorted(regions)


def test_load_name_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        AppendOnlyTable(spark, str(tmp_path), "id bigint").append(
            spark.range(1), "../other"
        )


def test_upserts_across_snapshots_match_dict_updates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "SNAPSHOT_EVERY", 3)
    rng = random.Random(11)
    schema = "key string, value bigint"
    expected = {}
    for load_id in range(8):
        updates = {
            key: rng.choice([load_id, None]) for key in rng.sample([None, *"abcde"], 2)
        }
        table = KeyedTable(spark, str(tmp_path), schema, ["key"])
        table.upsert(create_df(spark, list(updates.items()), schema), str(load_id))
        expected.update(updates)
        assert_same_rows(collect_rows(table.read()), expected.items())


def test_second_replay_inserts_no_rows(spark, awkward_dir, tmp_path):
    def replay_and_count():
        return queue.replay_only_new_messages(
            spark, awkward_dir, output_dir=str(tmp_path)
        ).count()

    assert [replay_and_count(), replay_and_count()] == [7, 0]


def test_job_does_not_overwrite_existing_output(spark, awkward_dir, tmp_path):
    maps.trip_groups_by_cell_and_hour(spark, awkward_dir, output_dir=str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        maps.trip_groups_by_cell_and_hour(spark, awkward_dir, output_dir=str(tmp_path))


def test_rewrite_recovers_from_crash_between_renames(spark, tmp_path, monkeypatch):
    def retire_and_crash(path, original_retire=SharedPath.retire):
        original_retire(path)
        raise OSError("made-up crash")

    table = stored.TripTable(spark, f"{tmp_path}/trips")
    table.start_from(create_flat_trips_df(spark, [make_trip(1), make_trip(2)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "retire", retire_and_crash)
        table.rewrite(table.read().filter("id = 1"))
    assert [
        row.id for row in stored.TripTable(spark, f"{tmp_path}/trips").read().collect()
    ] == [1]
    (retired_dir,) = (tmp_path / "_retired").iterdir()
    assert spark.read.parquet(str(retired_dir)).count() == 2


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        table = scratch.save(spark.range(5), highest=F.max("id"))
        assert str(table.folder).startswith(scratch.get_checkpoint_folder(spark))
        assert (table.count, table.metrics, table.rows.count()) == (
            5,
            {"highest": 4},
            5,
        )
    assert not table.folder.exists()


def test_checkpoint_result_deletes_intermediate_tables(spark):
    intermediate_tables = []

    def compute():
        intermediate_tables.append(scratch.save(spark.range(5)))
        return intermediate_tables[0].rows

    result = scratch.checkpoint_result(spark, compute)
    assert result.rows.count() == 5 and not intermediate_tables[0].folder.exists()


def test_cluster_requires_configured_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(spark)
