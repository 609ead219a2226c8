"""Join routes whose origins and destinations are both within a given radius.

One side is keyed by its home cell on the route grid. Each row of the other side is replicated to
every cell in range, five on average, so an equi-join produces each nearby pair exactly once before
an exact distance filter. Keying on both endpoints keeps a busy station from becoming a hot key, and
``tiled_join`` handles any remaining skew. Only a route's four coordinates are shuffled; the six
position columns needed by the distance filter are computed after the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.points import has_route
from odograph.functions.route_grid import (
    AXES,
    END_AXES,
    RouteGrid,
    distances,
    positions,
    route_grid,
)
from odograph.operators.joins import (
    fits_one_tile,
    lookup_join,
    sample_for_skew,
    split_by_bloom_filter,
    tiled_join,
)
from odograph.schemas import ENDPOINTS
from odograph.sources.scratch import save

DEFAULT_RADIUS_M = 1000.0

_NEIGHBOUR_CELL_FANOUT = 5
# Eight zones span the Earth's diameter.
_ZONE_SIDE_M = 1_600_000


def proximity_join(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    names: str = "ab",
) -> DataFrame:
    """Join rows that are within ``radius_m`` at both endpoints and match on ``on``.

    Returns the columns of both sides, suffixed with ``names``, and the distances ``origin_m`` and
    ``destination_m``. Only left rows are replicated, so pass the smaller side as ``left``.
    """
    grid = route_grid(radius_m)

    def build_join_sides(
        probes: DataFrame, targets: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return (
            add_side_suffix(
                explode_to_nearby_cells(_filter_joinable(probes, on), grid, on),
                names[0],
            ),
            add_side_suffix(
                _filter_joinable(targets, on).withColumn(
                    "cell", home_cell_key(grid, on)
                ),
                names[1],
            ),
        )

    skew_samples = build_join_sides(sample_for_skew(left), sample_for_skew(right))
    joined = tiled_join(
        *build_join_sides(left, right),
        "cell",
        skew_samples,
        make_position_transforms(names),
    )
    return filter_within_radius(joined, grid).drop("cell")


def proximity_self_join(
    df: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Self-join as in ``proximity_join``, returning each pair of ids once, in either order."""
    grid = route_grid(radius_m)

    def build_join_sides(routes: DataFrame) -> tuple[DataFrame, DataFrame]:
        keyed = _filter_joinable(routes, on).withColumn("home", home_cell_key(grid, on))
        # Two routes in different home cells only need to be probed in one direction.
        probes = explode_to_nearby_cells(keyed, grid, on).filter(
            F.col("cell") >= F.col("home")
        )
        probes = probes.withColumn("is_away", F.col("cell") > F.col("home")).drop(
            "home"
        )
        return add_side_suffix(probes, "a"), add_side_suffix(
            keyed.withColumnRenamed("home", "cell"), "b"
        )

    joined = tiled_join(
        *build_join_sides(df),
        "cell",
        build_join_sides(sample_for_skew(df)),
        make_position_transforms(),
    )
    is_canonical_pair = F.col("is_away_a") | (F.col("id_a") < F.col("id_b"))
    return filter_within_radius(joined.filter(is_canonical_pair), grid).drop(
        "cell", "is_away_a"
    )


def prefilter_by_probe_cells(
    df: DataFrame, probes: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose home cell is in range of a probe, plus a few Bloom filter false positives.

    An existing ``cell`` column is used as the precomputed ``home_cell_key``. ``df`` is not
    shuffled, and ``probes`` is read twice.
    """
    grid = route_grid(radius_m)
    probes = _filter_joinable(probes, on)
    if "cell" not in df.columns:
        df = df.filter(has_route()).withColumn("cell", home_cell_key(grid, on))
    candidates, _ = split_by_bloom_filter(
        df,
        explode_to_nearby_cells(probes, grid, on),
        "cell",
        probes.count() * _NEIGHBOUR_CELL_FANOUT,
    )
    return candidates.drop("cell")


def origin_zone() -> Column:
    """Return the id of the continent-sized cube containing a route's origin. Requires positions."""
    return _zone_number([F.col(axis) for axis in END_AXES["origin"]])


def find_nearby_zones(routes: DataFrame, radius_m: float) -> list[int]:
    """Return the possible origin zones of any route near ``routes``. There are at most 512."""
    axis_bounds = [
        (F.col(axis) - radius_m, F.col(axis) + radius_m) for axis in END_AXES["origin"]
    ]
    corner_zones = F.array(*map(_zone_number, product(*axis_bounds)))
    return (
        with_positions(routes)
        .select(F.explode(corner_zones))
        .agg(F.collect_set("col"))
        .first()[0]
    )


def expand_pairs(
    pairs: DataFrame,
    members: DataFrame,
    key: str,
    columns: Sequence[str],
    max_member_pairs: float,
) -> DataFrame:
    """Expand group pairs, ``<key>_a`` and ``<key>_b``, into pairs of their members' ``columns``.

    ``max_member_pairs`` is an upper bound on the output size, used only to pick the join strategy.
    """
    group_keys = pairs.select(
        F.explode(F.array(f"{key}_a", f"{key}_b")).alias(key)
    ).distinct()
    matched_members = lookup_join(members, group_keys, [key], "semi")
    distinct_members = save(matched_members.select(key, *columns).distinct()).rows
    join = DataFrame.join if fits_one_tile(max_member_pairs) else tiled_join
    for side in "ab":
        pairs = join(pairs, add_side_suffix(distinct_members, side), f"{key}_{side}")
    return pairs


def with_positions(df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Keep rows with both endpoints and no nulls in ``on``, and add the ``AXES`` columns."""
    return _filter_joinable(df, on).withColumns(positions())


def make_position_transforms(
    names: str = "ab",
) -> list[Callable[[DataFrame], DataFrame]]:
    """Return one transform per join side that adds that side's ``AXES`` columns."""
    return [methodcaller("withColumns", positions(f"_{side}")) for side in names]


def home_cell_key(grid: RouteGrid, on: Sequence[str] = ()) -> Column:
    return F.xxhash64(*grid.home_cells, *on)


def explode_to_nearby_cells(
    routes: DataFrame,
    grid: RouteGrid,
    on: Sequence[str] = (),
    margin_m: Column | float = 0.0,
) -> DataFrame:
    """Replicate routes to each ``cell`` within the radius plus ``margin_m`` (up to one radius)."""
    cell_columns = [f"{endpoint}_cell" for endpoint in ENDPOINTS]
    exploded = routes.withColumn("reach_m", F.lit(margin_m) + grid.radius_m)
    exploded = exploded.withColumns(dict(zip(cell_columns, grid.cells_in_reach)))
    for name in cell_columns:
        exploded = exploded.withColumn(name, F.explode(F.array_distinct(name)))
    return exploded.select(
        *routes.columns, F.xxhash64(*cell_columns, *on).alias("cell")
    )


def filter_within_radius(pairs: DataFrame, grid: RouteGrid) -> DataFrame:
    """Filter route pairs by exact distance, and replace their position columns with distances."""
    nearby_pairs = pairs.filter(grid.are_near).withColumns(distances())
    return nearby_pairs.drop(*(f"{axis}_{side}" for axis in AXES for side in "ab"))


def add_side_suffix(df: DataFrame, side: str, key: str = "cell") -> DataFrame:
    """Append ``_<side>`` to every column name except the join key."""
    return df.toDF(*(name if name == key else f"{name}_{side}" for name in df.columns))


def strip_side_suffix(names: Sequence[str], side: str) -> list[Column]:
    """Return the columns of one join side, aliased to their unsuffixed names."""
    return [F.col(f"{name}_{side}").alias(name) for name in names]


def order_pair_by_id(pairs: DataFrame, *names: str) -> DataFrame:
    """Swap a pair's ids and ``names`` columns when ``id_a`` is greater than ``id_b``."""
    in_order = F.col("id_a") < F.col("id_b")
    swapped = {
        name
        + suffix: F.when(in_order, F.col(name + suffix)).otherwise(
            F.col(name + other_suffix)
        )
        for name in ("id", *names)
        for suffix, other_suffix in (("_a", "_b"), ("_b", "_a"))
    }
    return pairs.withColumns(swapped)


def _filter_joinable(df: DataFrame, on: Sequence[str]) -> DataFrame:
    return (df.dropna(subset=list(on)) if on else df).filter(has_route())


def _zone_number(position: Sequence[Column]) -> Column:
    x, y, z = (F.floor(metres / _ZONE_SIDE_M) for metres in position)
    return F.pmod(x * 64 + y * 8 + z, 512).cast("int")
