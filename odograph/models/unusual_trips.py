"""Score how anomalous each trip is for its region, to detect faulty devices.

The model has a histogram for each of five features (the ``aspect`` column): origin, route, length
and hour per region, and year across all trips. Missing values get their own bin. A trip's score for
a feature is the surprisal of its bin, in bits, minus the mean surprisal per trip. This makes scores
comparable across regions of any size and spread (see Goldstein
and Dengel, "HBOS", 2012).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.earth import trip_length_m
from odograph.functions.logic import sum_of
from odograph.functions.points import origin_cell, route_cells
from odograph.operators.joins import lookup_join
from odograph.sources.scratch import save

FEATURES = ("place", "route", "length", "hour", "date")
ANOMALY_THRESHOLD_BITS = 10.0

_PSEUDO_COUNT = 0.25
# Device clocks reset to the same date everywhere, and small regions lack the data to show that it
# is rare, so this feature uses a global histogram.
_GLOBAL_FEATURE = "date"


def train(trips: DataFrame) -> DataFrame:
    """Build histograms with ``trips`` and ``surprise`` per ``region``, ``aspect`` and ``bin``.

    Each histogram's null bin is the fallback for bins not seen in training.
    """
    binned = trips.select("region", *_feature_bins()).unpivot(
        "region", list(FEATURES), "aspect", "bin"
    )
    region = F.when(F.col("aspect") != _GLOBAL_FEATURE, F.col("region")).alias("region")
    by_bin = binned.dropna(subset="bin").groupBy(region, "aspect", "bin")
    counts = save(by_bin.agg(F.count("*").alias("trips"))).rows

    # Leave-one-out: subtract one so that a trip does not count towards its own bin.
    surprisal = -F.log2(F.greatest(F.col("trips") - 1, F.lit(0)) + _PSEUDO_COUNT)
    mean_surprisal = (F.sum(surprisal * F.col("trips")) / F.sum("trips")).alias("usual")
    histogram_key = ["region", "aspect"]
    averages = save(counts.groupBy(*histogram_key).agg(mean_surprisal))
    unseen = averages.rows.withColumns({"bin": F.lit(None), "trips": F.lit(0)})
    all_bins = lookup_join(counts, averages, histogram_key).unionByName(unseen)
    return all_bins.select(
        *counts.columns, (surprisal - F.col("usual")).alias("surprise")
    )


def score(model: DataFrame, trips: DataFrame) -> DataFrame:
    """Score trips, including those in bins or regions not seen in training.

    Returns the per-feature scores, their sum as ``score``, the top contributor as ``main_reason``,
    and whether the total or any single feature reaches ``ANOMALY_THRESHOLD_BITS``. Trips in an
    unknown region get that threshold as their ``place`` score.
    """
    df = trips.select("id", "region", "datasource", *_feature_bins())
    score_cols = {feature: f"{feature}_bits" for feature in FEATURES}
    for feature, name in score_cols.items():
        keys = [] if feature == _GLOBAL_FEATURE else ["region"]
        seen = model.filter((F.col("aspect") == feature) & F.isnotnull("bin"))
        bin_scores = seen.select(
            *keys, F.col("bin").alias(feature), F.col("surprise").alias(name)
        )
        df = lookup_join(df, bin_scores, [*keys, feature], "left")

    unseen = model.filter(F.isnull("bin"))
    by_region = unseen.groupBy("region").pivot("aspect", list(FEATURES)).max("surprise")
    fallbacks = by_region.select("region", F.struct(*FEATURES).alias("unseen"))
    (unseen_date,) = (
        unseen.filter(F.col("aspect") == _GLOBAL_FEATURE).agg(F.max("surprise")).first()
    )
    defaults = {feature: F.col("unseen")[feature] for feature in FEATURES}
    defaults["place"] = F.coalesce(defaults["place"], F.lit(ANOMALY_THRESHOLD_BITS))
    # Score a null timestamp only once, as a missing hour.
    defaults[_GLOBAL_FEATURE] = F.when(F.isnotnull(_GLOBAL_FEATURE), F.lit(unseen_date))
    df = lookup_join(df, fallbacks, ["region"], "left").withColumns(
        {
            name: F.coalesce(name, defaults[f], F.lit(0.0))
            for f, name in score_cols.items()
        }
    )

    total = sum_of(map(F.col, score_cols.values()))
    reasons = (
        F.struct(F.col(c).alias("bits"), F.lit(f).alias("aspect"))
        for f, c in score_cols.items()
    )
    return df.select(
        "id",
        "region",
        "datasource",
        *score_cols.values(),
        total.alias("score"),
        F.greatest(*reasons)["aspect"].alias("main_reason"),
        (F.greatest(total, *score_cols.values()) >= ANOMALY_THRESHOLD_BITS).alias(
            "is_unusual"
        ),
    )


def summarise_datasources(scores: DataFrame) -> DataFrame:
    """Return the trip count, mean score and anomaly rate per datasource."""
    return scores.groupBy("datasource").agg(
        F.count("*").alias("trips"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("is_unusual").cast("int")).alias("unusual_share"),
    )


def _feature_bins() -> list[Column]:
    """Bin by one-degree origin cell, 0.1-degree endpoint cells, log2 length (m), hour and year."""
    bin_components = (
        origin_cell(),
        route_cells(10),
        [F.floor(F.log2(trip_length_m() + 1))],
        [F.hour("datetime")],
    )
    string_arrays = (F.array(*cols).cast("array<string>") for cols in bin_components)
    bins = [F.array_join(array, " ", "missing") for array in string_arrays]
    year = F.year(F.col("datetime").cast("date")).cast("string")
    return [value.alias(feature) for feature, value in zip(FEATURES, [*bins, year])]
