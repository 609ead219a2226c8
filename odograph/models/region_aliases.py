"""Entity resolution for region names: find spelling variants that refer to the same place.

A name is an alias of a more frequent one if their spellings are similar and most of its trips start
in the other's territory. Spelling alone would merge distant towns with similar names, and location
alone would merge neighbours. Only names with no geolocated trips are merged on spelling alone,
which requires an exact match after normalisation.

Full names are compared only if they share a blocking key (``spot``), made of a spelling signature
and a spatial cell. The first pass compares each name with the most frequent candidate (``holder``)
in each of its blocks, which resolves most aliases. The second compares it with all candidates in
blocks that could still contain a better match. The result is equivalent to an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from odograph.functions import spelling
from odograph.functions.earth import to_ecef
from odograph.functions.points import lon_lat
from odograph.operators.graphs import connected_components, relabel_nodes
from odograph.operators.joins import lookup_join, tiled_join
from odograph.operators.quality import has_region
from odograph.sources.scratch import Checkpoint, save

# A name's territory is the cubic cells with at least this share of its trips, and their neighbours.
CELL_SIZE_M = 100_000
TERRITORY_SHARE = 0.05
MIN_OVERLAP = 0.5
# A fuzzy match is an alias only if it has a single trip, or at most this share of the other name's
# trips. Two frequent names at the same location are treated as separate districts.
MAX_ALIAS_SHARE = 0.5

_CELL_KEY = ("cell_x", "cell_y", "cell_z")
_FOOTPRINT_COLUMNS = (*_CELL_KEY, "share", "name")


def resolve_aliases(trips: DataFrame) -> DataFrame:
    """Map each non-empty ``region`` to its ``canonical_region``, with their spelling ``relation``.

    The canonical name is the one with the most trips. ``place_trips`` is the total trip count
    across all names for that place.
    """
    origin = to_ecef(*lon_lat("origin"))
    cell = (
        F.floor(metres / CELL_SIZE_M).alias(axis)
        for axis, metres in zip(_CELL_KEY, origin)
    )
    by_cell = trips.where(has_region()).groupBy("region", *cell)
    footprints = save(by_cell.agg(F.count("*").alias("starts"))).rows
    names = save(_summarise_names(footprints)).rows

    edges = _link_by_location(footprints.dropna(), names).union(
        _link_unlocated_names(names)
    )
    components = connected_components(edges)
    resolved = relabel_nodes(
        names.withColumn("place_id", F.col("name_id")), components, "place_id"
    )
    canonical = F.min(F.struct(-F.col("trips"), "region", "words")).alias("main")
    places = resolved.groupBy("place_id").agg(
        canonical, F.sum("trips").alias("place_trips")
    )
    # A transitively linked name may be too many edits away to match, so default to misspelled.
    relation = F.coalesce(
        _spelling_relation("words", "main.words"), F.lit(spelling.MISSPELLED)
    )
    is_canonical = F.col("region") == F.col("main.region")
    return lookup_join(resolved, places, ["place_id"]).select(
        "region",
        F.col("main.region").alias("canonical_region"),
        F.when(is_canonical, "canonical").otherwise(relation).alias("relation"),
        "trips",
        "place_trips",
    )


def _summarise_names(footprints: DataFrame) -> DataFrame:
    """Return each name's id, trip counts and normalised ``words``."""
    names = footprints.groupBy("region").agg(
        F.sum("starts").alias("trips"),
        F.sum(F.when(F.isnull("cell_x"), 0).otherwise(F.col("starts"))).alias(
            "located_trips"
        ),
    )
    words = _make_rowwise_udf(spelling.plain_words, pa.string())("region")
    return names.withColumns({"name_id": F.xxhash64("region"), "words": words})


def _link_by_location(footprints: DataFrame, names: DataFrame) -> DataFrame:
    """Link each alias to the most frequent similar name whose territory has most of its trips."""
    located = lookup_join(footprints, names.where(F.col("words") != ""), ["region"])
    shares = save(
        located.withColumn("share", F.col("starts") / F.col("located_trips"))
    ).rows

    def add_signatures(
        df: DataFrame, signature_func: Callable[[str], list[int]]
    ) -> DataFrame:
        signature = F.explode(
            _make_rowwise_udf(signature_func, pa.list_(pa.int64()))("words")
        )
        exploded = df.withColumns({"name": _name_sort_key(), "signature": signature})
        return exploded.select(*_CELL_KEY, "share", "name", "signature")

    territories = add_signatures(
        shares.where(F.col("share") >= TERRITORY_SHARE), spelling.signatures
    )
    for axis in _CELL_KEY:
        neighbours = F.sequence(F.col(axis) - 1, F.col(axis) + 1)
        territories = territories.withColumn(axis, F.explode(neighbours))
    block_key = F.xxhash64("signature", *_CELL_KEY).alias("spot")
    probes = save(
        add_signatures(shares, spelling.signatures_sought).select(
            block_key, *_FOOTPRINT_COLUMNS
        )
    ).rows
    index = territories.select(block_key, F.col("name").alias("holder"))
    index = save(
        lookup_join(index, probes.select("spot").distinct(), ["spot"], "semi")
    ).rows
    top_candidates = save(index.groupBy("spot").agg(F.min("holder").alias("holder")))
    pairs = lookup_join(probes, top_candidates, ["spot"]).where(
        F.col("holder") < F.col("name")
    )
    words = save(names.select(_name_sort_key(), "words"))
    initial_links = save(_select_best_links(pairs, words))

    # A block can only improve a link if its top candidate outranks the current match.
    with_best = lookup_join(
        pairs, initial_links.renamed("name", "best"), ["name"], "left"
    )
    is_better = F.col("holder") < F.coalesce("best", "name")
    unresolved = save(with_best.where(is_better).drop("holder")).rows
    better_links = _select_best_links(
        tiled_join(unresolved, index, "spot").where(is_better), words
    )
    links = initial_links.rows.union(better_links).groupBy("name")
    return _as_edges(links.agg(F.min("holder").alias("holder")))


def _select_best_links(candidates: DataFrame, words: Checkpoint) -> DataFrame:
    """For each ``name``, select the most frequent candidate ``holder`` that it is an alias of."""
    pairs = candidates.select(*_FOOTPRINT_COLUMNS, "holder").distinct()
    for side in ("name", "holder"):
        pairs = lookup_join(pairs, words.renamed(side, f"{side}_words"), [side])
    relation = _spelling_relation("name_words", "holder_words")
    is_rarer = F.col("name.rarity") >= F.least(
        F.col("holder.rarity") * MAX_ALIAS_SHARE, F.lit(-1)
    )
    matches = pairs.where(
        (relation == spelling.SAME_LETTERS) | (relation.isNotNull() & is_rarer)
    )

    overlaps = matches.groupBy("name", "holder").agg(F.sum("share").alias("overlap"))
    links = overlaps.where(F.col("overlap") > MIN_OVERLAP).groupBy("name")
    return links.agg(F.min("holder").alias("holder"))


def _link_unlocated_names(names: DataFrame) -> DataFrame:
    """Link each name with no geolocated trips to the most frequent name with the same ``words``."""
    non_empty = names.where(F.col("words") != "").withColumn("name", _name_sort_key())
    top_candidates = non_empty.groupBy("words").agg(F.min("name").alias("holder"))
    pairs = lookup_join(
        non_empty.where(F.col("located_trips") == 0), top_candidates, ["words"]
    )
    return _as_edges(pairs.where(F.col("holder") < F.col("name")))


def _as_edges(links: DataFrame) -> DataFrame:
    return links.select("name.name_id", "holder.name_id", "holder").toDF(
        "src", "dst", "place"
    )


def _name_sort_key() -> Column:
    """Return a sort key that orders names by descending trip count."""
    return F.struct((-F.col("trips")).alias("rarity"), "name_id")


def _spelling_relation(alias_col: str, name_col: str) -> Column:
    return _make_rowwise_udf(spelling.relation, pa.string())(alias_col, name_col)


def _make_rowwise_udf(
    func: Callable, return_type: pa.DataType
) -> Callable[..., Column]:
    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), return_type
        )

    return F.arrow_udf(apply_to_batch, from_arrow_type(return_type))
