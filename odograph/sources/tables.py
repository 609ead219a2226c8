"""Read input tables from a data folder, where each is a file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from odograph.functions.points import flatten_points
from odograph.schemas import INPUT_TABLES
from odograph.sources.filesystem import SharedPath

DEFAULT_BATCH_BYTES = 128 * 2**20

_SMALL_FILE_BYTES = 256 * 2**20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    A table stored as a single small file is read by one task. Jobs with expensive per-row work can
    set ``spread`` to repartition it across all cores; larger tables are not repartitioned.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = StructType.fromDDL(INPUT_TABLES[name])
    df = spark.read.schema(schema).parquet(path).select(*schema.names)
    return repartition_if_single_file(df, path) if spread else df


def read_trips(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the trip table in the flattened schema that the operators expect."""
    return flatten_points(read_table(spark, data_dir, "trips", spread))


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered envelopes, partitioned for parallel decoding."""
    return read_table(spark, data_dir, "envelopes", spread=True)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream an input table as files are added, reading about ``batch_bytes`` per micro-batch.

    Subfolders are read recursively, but each file must contain all of the table's columns.
    """
    # The file source rejects a single-file path but accepts a glob that matches one file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = build_file_stream_reader(spark, maxBytesPerTrigger=batch_bytes).schema(
        INPUT_TABLES[name]
    )
    df = reader.parquet(pattern, recursiveFileLookup=True)
    return repartition_if_single_file(df, f"{data_dir}/{name}.parquet")


def stream_trips(
    spark: SparkSession, data_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    return flatten_points(stream_table(spark, data_dir, "trips", batch_bytes))


def build_file_stream_reader(
    spark: SparkSession, **batch_limit: int
) -> DataStreamReader:
    """Build a stream reader that processes each file once, in micro-batches of bounded size."""
    # The default maxFileAge would skip files more than a week older than the newest file.
    return spark.readStream.options(maxFileAge="36500d", **batch_limit)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if its source ``path`` is a single small file."""
    table_path = SharedPath(df.sparkSession, path)
    if table_path.is_file() and table_path.size_bytes() <= _SMALL_FILE_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df
