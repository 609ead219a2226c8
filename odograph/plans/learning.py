"""Jobs that train models on the trip table and apply them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import timestamp_ntz_literal
from odograph.functions.points import flatten_points
from odograph.models import (
    forecast,
    region_aliases,
    region_labels,
    route_clusters,
    unusual_trips,
)
from odograph.operators.joins import lookup_join
from odograph.operators.quality import has_region
from odograph.plans import defaults
from odograph.sources.scratch import resolve_output_folder
from odograph.sources.tables import read_table, read_trips, write_table

log = logging.getLogger(__name__)


def learn_route_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: int = 8,
    settled_share: float = route_clusters.CONVERGENCE_SHARE,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save route clusters for each grid cell, and return each trip's cluster assignment.

    Training converges when ``settled_share`` of all trips are assigned to their nearest cluster.
    """
    trips = read_trips(spark, data_dir, spread=True)
    assignments, clusters = route_clusters.fit_clusters(trips, patterns, settled_share)
    write_table(clusters, f"{resolve_output_folder(spark, output_dir)}/route_clusters")
    return assignments


def predict_trip_region(
    spark: SparkSession,
    data_dir: str,
    *,
    history_end: str = defaults.HISTORY_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on labelled trips before ``history_end`` and predict the region of all other trips.

    Saves the model for ``models.region_labels.predict``, along with its accuracy on held-out trips.
    """
    folder = resolve_output_folder(spark, output_dir)
    trips = read_trips(spark, data_dir)
    is_train = (
        has_region() & (F.col("datetime") < timestamp_ntz_literal(history_end))
    ).eqNullSafe(True)
    model = write_table(
        region_labels.train(trips.filter(is_train)), f"{folder}/region_model"
    )

    held_out = trips.filter(~is_train).select(
        "id", "region", "origin_lon", "origin_lat"
    )
    predicted = region_labels.predict(model, held_out).select(
        "id", "region", "predicted_region"
    )
    predictions = write_table(predicted, f"{folder}/predicted_regions")
    _report(region_labels.accuracy(predictions), f"{folder}/region_accuracy")
    return predictions


def forecast_weekly_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    first_monday: str = defaults.FORECAST_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast eight weeks of trip counts per region and report the forecast error."""
    folder = resolve_output_folder(spark, output_dir)
    forecasts = forecast.forecast_trips(read_trips(spark, data_dir), first_monday)
    saved_forecasts = write_table(forecasts, f"{folder}/forecasts")
    _report(forecast.squared_errors(saved_forecasts), f"{folder}/forecast_errors")
    return saved_forecasts


def score_unusual_trips(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute each trip's anomaly score within its region and summarise scores per datasource."""
    folder = resolve_output_folder(spark, output_dir)
    trips = read_trips(spark, data_dir, spread=True)
    model = write_table(unusual_trips.train(trips), f"{folder}/usual_trips_model")
    scores = write_table(unusual_trips.score(model, trips), f"{folder}/trip_scores")
    write_table(
        unusual_trips.summarise_datasources(scores), f"{folder}/datasource_scores"
    )
    return scores


def resolve_region_aliases(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Map every region name to its canonical name and save the mapping."""
    aliases = region_aliases.resolve_aliases(read_trips(spark, data_dir))
    return write_table(
        aliases, f"{resolve_output_folder(spark, output_dir)}/region_aliases"
    )


def correct_manual_regions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Look up each manually entered trip's canonical region name, derived from both trip tables.

    Also saves the alias mapping. Missing regions are not filled in.
    """
    manual_trips = flatten_points(read_table(spark, data_dir, "manual_trips"))
    all_trips = read_trips(spark, data_dir).unionByName(
        manual_trips, allowMissingColumns=True
    )
    path = f"{resolve_output_folder(spark, output_dir)}/typed_region_aliases"
    aliases = write_table(region_aliases.resolve_aliases(all_trips), path).drop(
        "trips", "place_trips"
    )
    return lookup_join(
        manual_trips.select("entry_id", "region"), aliases, ["region"], "left"
    )


def _report(metrics: DataFrame, path: str) -> None:
    log.info("%s: %s", path, write_table(metrics, path).first().asDict())
