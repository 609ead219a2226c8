"""SparkSession helpers with recommended defaults. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the spark-submit master, or locally if ``local_cores`` is set."""
    options = dict(_SETTINGS)
    if local_cores:
        options["spark.master"] = f"local[{local_cores}]"
        options["spark.sql.shuffle.partitions"] = str(local_cores)
        # Per-row cost is high even for small inputs, so limit AQE coalescing to keep all cores busy.
        options["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "256k"
    options.update(settings or {})
    return SparkSession.builder.appName("odograph").config(map=options).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the user has already set it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
