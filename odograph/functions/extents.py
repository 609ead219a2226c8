"""Extents: the ECEF bounding boxes of the origins and of the destinations of a group of routes.

Comparing two extents can often accept or prune all their route pairs at once. An extent is stored
in the columns ``lo_<axis>`` and ``hi_<axis>``, suffixed with ``_a`` and ``_b`` in a pair.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.functions.earth import squared_length
from odograph.functions.logic import all_of
from odograph.functions.route_grid import AXES, END_AXES


@cache
def cubes(side_m: float) -> list[Column]:
    """Return the 3D grid cell indices of a route's origin and destination."""
    return [F.floor(F.col(axis) / side_m) for axis in AXES]


@cache
def extent_of_group() -> list[Column]:
    lower_bounds = [F.min(axis).alias(f"lo_{axis}") for axis in AXES]
    return lower_bounds + [F.max(axis).alias(f"hi_{axis}") for axis in AXES]


def extent_of_route() -> dict[str, Column]:
    return {f"{bound}_{axis}": F.col(axis) for bound in ("lo", "hi") for axis in AXES}


@cache
def longest_diagonal() -> Column:
    squared_diagonals = (
        squared_length(F.col(f"hi_{axis}") - F.col(f"lo_{axis}") for axis in axes)
        for axes in END_AXES.values()
    )
    return F.sqrt(F.greatest(*squared_diagonals))


@cache
def some_may_be_near(chord_m: float) -> Column:
    """Return false only if no route pair across the two extents is within ``chord_m``."""
    return _within_chord_distance(
        chord_m, lambda lo_a, hi_a, lo_b, hi_b: [lo_a - hi_b, lo_b - hi_a, F.lit(0.0)]
    )


@cache
def all_are_near(chord_m: float) -> Column:
    """Return true only if every route pair across the two extents is within ``chord_m``."""
    return _within_chord_distance(
        chord_m, lambda lo_a, hi_a, lo_b, hi_b: [hi_a - lo_b, hi_b - lo_a]
    )


def _within_chord_distance(
    chord_m: float, offsets_fn: Callable[..., list[Column]]
) -> Column:
    def axis_distance(axis: str) -> Column:
        bounds = (
            F.col(f"{bound}_{axis}_{side}") for side in "ab" for bound in ("lo", "hi")
        )
        return F.greatest(*offsets_fn(*bounds))

    return all_of(
        squared_length(map(axis_distance, axes)) <= chord_m**2
        for axes in END_AXES.values()
    )
