"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_micros`` all convert through the
session time zone and shift timestamps that fall in a DST gap. These expressions avoid that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# An ISO date with an optional time. A UTC offset may follow the time but is not captured.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d(?:\z|[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?))"
    r"(?:Z|[+-]\d\d:\d\d)?\z"
)


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def week_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to Monday 00:00 of its week."""
    return F.trunc(timestamp.cast("date"), "week").cast("timestamp_ntz")


def trip_week() -> Column:
    """Return the start of the trip's week, aliased as ``week_start``."""
    return week_start(F.col("datetime")).alias("week_start")


def trip_hour() -> Column:
    """Return the hour of the trip's timestamp, aliased as ``hour_of_day``."""
    return F.hour("datetime").alias("hour_of_day")


def add_weeks(start: Column, weeks: Column) -> Column:
    return F.date_add(start.cast("date"), (weeks * 7).cast("int")).cast("timestamp_ntz")


def weeks_between(start: Column, end: Column) -> Column:
    """Return the number of whole weeks between two timestamps, ignoring the time of day."""
    return F.floor(F.datediff(end.cast("date"), start.cast("date")) / 7).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(20, 6)").cast("double")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC."""
    return (
        timestamp_ntz_literal("1970-01-01") + F.expr("INTERVAL '0.001' SECOND") * millis
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO date or timestamp, ignoring any UTC offset. Return null for other input."""
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def format_time(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss``, appending six-digit microseconds when non-zero."""
    formatted = F.translate(
        F.substring_index(timestamp.cast("string"), ".", 1), " ", "T"
    )
    micros = (F.extract(F.lit("second"), timestamp) % 1 * 1_000_000).cast("int")
    fraction = F.when(
        micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(formatted, fraction.otherwise(""))
