"""File and folder operations on any file system supported by Spark's Hadoop client."""

from __future__ import annotations

import datetime
import logging
from contextlib import closing

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

RETIRED = "_retired"


class SharedPath:
    """A file or folder accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def absolute(self) -> SharedPath:
        return SharedPath(
            self._spark, self._system.makeQualified(self._path).toString()
        )

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self._spark, self.absolute._path.getParent().toString())

    def is_same(self, other: SharedPath) -> bool:
        return self.absolute._path.equals(other.absolute._path)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size_bytes(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return this folder's sorted entry names, fetched from the JVM in a single transfer."""
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: SharedPath) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def retire(self) -> SharedPath:
        """Archive this path, if it exists, in the sibling ``RETIRED`` folder so it can be replaced.

        Returns the archive path. Archived data is kept until it is deleted manually.
        """
        now = datetime.datetime.now(datetime.UTC)
        target = self.parent / RETIRED / f"{now:%Y%m%dT%H%M%S.%f}-{self.name}"
        if self.exists():
            target.parent.make_folder()
            self.rename(target)
            log.info("kept the former %s as %s", self, target)
        return target

    def create_file(self) -> closing:
        """Create the file and return its Java output stream. Fails if the file exists."""
        return closing(self._system.create(self._path, False))

    def copy_into(self, stream: object, skip_bytes: int = 0) -> None:
        """Append this file to a stream from ``create_file``, using a small buffer."""
        with closing(self._system.open(self._path)) as source:
            source.seek(skip_bytes)
            source.transferTo(stream)
