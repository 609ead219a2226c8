"""Readers for folders of text files: CSV exports and saved envelopes.

A folder contains either plain files or files unpacked from an archive table. Archived file names
can be arbitrary strings, so unpacked files get generated names and readers restore the originals.
"""

from __future__ import annotations

import logging
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from odograph.session import session_setting
from odograph.sources.filesystem import SharedPath
from odograph.sources.scratch import Checkpoint, save
from odograph.sources.tables import build_file_stream_reader, read_table

log = logging.getLogger(__name__)

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class CsvFolder:
    """A folder of CSV files.

    Unpacked files are partitioned by ``file_key``; ``names`` maps each key to its file name.
    """

    spark: SparkSession
    path: str
    names: Checkpoint | None = None

    def read_lines(self) -> DataFrame:
        """Return one row per line, with columns ``file_name`` and ``line_text``."""
        return self._load(self.spark.read)

    def stream_lines(self, batch_bytes: int) -> DataFrame:
        """Stream lines from existing files and files moved in later, reading each file once."""
        return self._load(
            build_file_stream_reader(self.spark, maxBytesPerTrigger=batch_bytes)
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if not self.names:
            lines = reader.schema("line_text string").text(self.path)
            return lines.select(_decode_file_name("_metadata.file_name"), "line_text")
        with limit_listing_parallelism(self.spark):
            lines = reader.schema("line_text string, file_key string").text(
                self.path, lineSep="\n"
            )
        return lines.join(self.names.for_join(), "file_key").select(
            "file_name", "line_text"
        )


@dataclass(frozen=True)
class EnvelopeFolder:
    """A folder with one envelope per file. If ``unpacked``, each file's first line is its name."""

    spark: SparkSession
    path: str
    unpacked: bool = False

    def read_files(self) -> DataFrame:
        """Return one row per file, with columns ``file_name`` and ``file_text``."""
        return self._load(self.spark.read).union(self.empty_files())

    def stream_files(self, files_per_batch: int) -> DataFrame:
        """Stream existing files and files moved in later, once each, excluding ``empty_files``."""
        return self._load(
            build_file_stream_reader(self.spark, maxFilesPerTrigger=files_per_batch)
        )

    def empty_files(self) -> DataFrame:
        """Return zero-byte files, which Spark lists but skips, for reporting to their senders."""
        if self.unpacked:
            return self.spark.range(0).selectExpr("'' AS file_name", "'' AS file_text")
        files = self.spark.read.format("binaryFile").load(self.path)
        jvm = self.spark._jvm
        paths = jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles()).toSeq()
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        jvm_dataset = self.spark._jsparkSession.createDataset(paths, string_encoder)
        paths_df = DataFrame(jvm_dataset.toDF(), self.spark)
        file_names = paths_df.select(F.substring_index("value", "/", -1).alias("name"))
        empty_file_names = file_names.subtract(files.select("_metadata.file_name"))
        return empty_file_names.select(
            _decode_file_name("name"), F.lit("").alias("file_text")
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        files = reader.schema("file_text string").text(self.path, wholetext=True)
        if not self.unpacked:
            return files.select(_decode_file_name("_metadata.file_name"), "file_text")
        parts = F.split("file_text", "\n", 2)
        return files.select(
            F.url_decode(parts[0]).alias("file_name"), parts[1].alias("file_text")
        )


def resolve_csv_folder(
    spark: SparkSession, data_dir: str, files_dir: str | None, unpack_to: str
) -> CsvFolder:
    """Return the CSV folder at ``files_dir`` if given, otherwise unpack ``trip_csv_lines``.

    A large file is unpacked by multiple tasks into part files that preserve line order.
    """
    if files_dir:
        return CsvFolder(spark, _warn_on_incomplete_files(spark, files_dir))
    archive = read_table(spark, data_dir, "trip_csv_lines")
    archive = archive.withColumn("file_key", F.md5("file_name"))
    if not _is_unpacked(spark, unpack_to):
        sort_keys = ("file_key", "line_no")
        line = F.col("line_text")
        # Readers strip a BOM at the start of a part file. Prepend a blank line, which is skipped
        # later, to preserve it.
        bom_safe_line = F.concat_ws(
            "\n", F.when(line.startswith(_BYTE_ORDER_MARK), ""), line
        )
        lines = archive.repartitionByRange(
            _get_write_parallelism(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        writer = lines.select(
            "file_key", bom_safe_line.alias("line_text")
        ).write.partitionBy("file_key")
        writer.text(unpack_to, lineSep="\n")
    return CsvFolder(
        spark, unpack_to, save(archive.select("file_key", "file_name").distinct())
    )


def resolve_envelope_folder(
    spark: SparkSession, data_dir: str, files_dir: str | None, unpack_to: str
) -> EnvelopeFolder:
    """Return the envelope folder at ``files_dir`` if given, otherwise unpack ``envelope_files``."""
    if files_dir:
        return EnvelopeFolder(spark, _warn_on_incomplete_files(spark, files_dir))
    if not _is_unpacked(spark, unpack_to):
        archive = read_table(spark, data_dir, "envelope_files")
        text = F.concat_ws("\n", F.url_encode("file_name"), "file_text").alias("text")
        files = archive.repartition(_get_write_parallelism(spark), "file_name").select(
            text
        )
        files.write.option("maxRecordsPerFile", 1).text(unpack_to)
    return EnvelopeFolder(spark, unpack_to, unpacked=True)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per path."""
    return session_setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def _is_unpacked(spark: SparkSession, path: str) -> bool:
    return (SharedPath(spark, path) / "_SUCCESS").exists()


def _get_write_parallelism(spark: SparkSession) -> int:
    """Return an explicit partition count so that AQE does not coalesce write tasks by size.

    Creating a file has a fixed cost, however small the file is.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _decode_file_name(column_name: str) -> Column:
    return F.url_decode(F.replace(column_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _warn_on_incomplete_files(spark: SparkSession, path: str) -> str:
    """Warn about hidden files, which Spark treats as incomplete and skips, and return ``path``."""
    names = SharedPath(spark, path).child_names()
    hidden = [
        n for n in names if n[0] in "_." and n != "_SUCCESS" and not n.endswith(".crc")
    ]
    if hidden:
        log.warning(
            "%d hidden files in %s are not read, such as %s",
            len(hidden),
            path,
            hidden[0],
        )
    return path
