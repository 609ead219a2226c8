"""Trip validation rules shared by JSON messages and CSV lines.

The validation result is a struct of the trip values and ``fault``, the name of the first failed
rule. ``fault`` is null for a valid trip; the values of an invalid trip are undefined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.functions.clock import parse_time
from odograph.functions.logic import any_of, first_true_name, evaluate_once
from odograph.functions.points import is_valid_lon_lat, parse_point
from odograph.schemas import ENDPOINTS, MAX_NAME_LENGTH, TRIP_VALUE_COLUMNS


def validate_fields(
    raw_fields: Column,
    has_value: Callable[[str], Column],
    format_errors: Mapping[str, Column],
) -> Column:
    """Parse and validate ``raw_fields``, a struct of the five message fields as strings.

    ``has_value`` checks whether a field is non-null in the source, since points and timestamps are
    nullable. ``format_errors`` are the caller's format-specific checks and take precedence.
    """
    values = (
        raw_fields["region"],
        *parse_point(raw_fields["origin_coord"]),
        *parse_point(raw_fields["destination_coord"]),
        parse_time(raw_fields["datetime"]),
        raw_fields["datasource"],
    )

    def add_fault_field(trip: Column) -> Column:
        errors = {
            **format_errors,
            "bad_region": _is_invalid_name(trip["region"]),
            "bad_datasource": _is_invalid_name(trip["datasource"]),
            "bad_point": any_of(
                has_value(f"{end}_coord") & _is_invalid_point(trip, end)
                for end in ENDPOINTS
            ),
            "bad_time": has_value("datetime") & trip["datetime"].isNull(),
        }
        return trip.withField("fault", first_true_name(errors))

    return evaluate_once(
        F.struct(*(v.alias(name) for v, name in zip(values, TRIP_VALUE_COLUMNS))),
        add_fault_field,
    )


def _is_invalid_name(name: Column) -> Column:
    return name.isNull() | (F.length(name) > MAX_NAME_LENGTH)


def _is_invalid_point(trip: Column, end: str) -> Column:
    return ~is_valid_lon_lat(trip[f"{end}_lon"], trip[f"{end}_lat"]).eqNullSafe(True)
