"""Reader for corpus tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odograph.sources.tables import repartition_if_single_file


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns. A single small file is repartitioned across the cores."""
    path = f"{data_dir}/{name}.parquet"
    return repartition_if_single_file(spark.read.parquet(path), path)
