"""Write query results as JSON, preserving nulls and formatting dates and timestamps as ISO 8601."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.sources.filesystem import SharedPath
from odograph.sources.scratch import save, create_scratch_folder, scratch_scope

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd'T00:00:00'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}
# Count columns that clients expect as floats.
_FLOAT_FIELDS = ("weekly_avg_trips",)
_RESPONSE_FILE_NAME = "part-00000.json"


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a result of any size in parallel, one JSON object per line."""
    df.select(*_json_columns(df)).write.options(**_JSON_OPTIONS).json(path)


def write_response(
    report: DataFrame, order_by: Sequence[Column], path: str
) -> DataFrame:
    """Write a report as a single ``{"data": [...]}`` document and return its sorted rows.

    Rows are sorted and serialised in parallel. The part files are then streamed into a single file
    in the new folder ``path``, so the document is never held in memory.
    """
    spark = report.sparkSession
    sorted_df = save(report).rows.orderBy(*order_by)
    row_json = F.to_json(F.struct(*_json_columns(sorted_df)), _JSON_OPTIONS)
    output_dir = SharedPath(spark, path)
    staging_dir = output_dir.parent / f"_pending-{uuid.uuid4().hex}"
    with scratch_scope(), (
        staging_dir / _RESPONSE_FILE_NAME
    ).create_file() as output_stream:
        parts_dir = create_scratch_folder(spark) / "pieces"
        sorted_df.select(F.concat(F.lit(","), row_json).alias("line")).write.text(
            str(parts_dir)
        )
        part_files = (
            parts_dir / name
            for name in parts_dir.child_names()
            if name.startswith("part-")
        )
        output_stream.writeBytes('{"data": [\n')
        for index, part_file in enumerate(filter(SharedPath.size_bytes, part_files)):
            part_file.copy_into(output_stream, skip_bytes=0 if index else len(","))
        output_stream.writeBytes("]}\n")
    staging_dir.rename(output_dir)
    return sorted_df


def _json_columns(df: DataFrame) -> list[Column]:
    float_columns = {
        name: F.col(name).cast("double").alias(name) for name in _FLOAT_FIELDS
    }
    return [float_columns.get(name, F.col(name)) for name in df.columns]
