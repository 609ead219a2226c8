"""Register the trip table in the Spark catalog so that it can be queried with SQL."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from odograph import schemas

_COMMENT = "Odograph trip table"


class TableName:
    """A catalog entry for the external trip table at ``path``. Dropping it keeps the data files.

    The default name is derived from the path to avoid collisions between tables in different locations.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.name = name or f"trips_{zlib.crc32(path.encode()):08x}"
        self._path = path

    def create(self) -> None:
        """Register the table. Raises ``ValueError`` if a non-trip table already has the name."""
        self.drop()
        self._sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schemas.TRIPS}) USING parquet"
            f" OPTIONS (recursiveFileLookup true) COMMENT '{_COMMENT}' LOCATION :path"
        )

    def drop(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            if self.spark.catalog.getTable(self.name).description != _COMMENT:
                raise ValueError(
                    f"{self.name} is the name of a table that is no trip table"
                )
            self._sql("DROP TABLE IDENTIFIER(:name)")

    def read(self) -> DataFrame:
        """Read the table, refreshing it first because Spark caches a catalog table's file listing."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _sql(self, statement: str) -> None:
        self.spark.sql(statement, args={"name": self.name, "path": self._path})
