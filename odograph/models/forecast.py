"""Forecast weekly trip counts per region.

The baseline is the mean of the last eight weeks. A ridge regression predicts its residual from
means over other windows, including the same season last year. It is trained on rolling forecast
origins from the same history. Noise dominates small regions and seasonality dominates large ones,
so each size class has its own weights. Spark aggregates the normal equations and NumPy solves them.
"""

from __future__ import annotations

import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import add_weeks, timestamp_ntz_literal, weeks_between
from odograph.functions.logic import sum_of
from odograph.operators.weekly import count_weekly_trips
from odograph.sources.scratch import save

HORIZON_WEEKS = 8
BASELINE_WEEKS = 8
YEAR_WEEKS = 52

_TRAINING_ORIGINS = range(-HORIZON_WEEKS, -HORIZON_WEEKS - YEAR_WEEKS, -2)
_FEATURES = ("baseline", "last_month", "last_quarter", "last_year", "season")
_SIZE_CLASS_BASE = 4.0
_RIDGE_PENALTY = 0.5


def forecast_trips(trips: DataFrame, first_monday: str) -> DataFrame:
    """Forecast weekly trips starting at ``first_monday``, using only earlier trips.

    Returns one row per week for each non-null region with a trip in the preceding year, with the
    baseline, the forecast and the ``actual_trips`` recorded for that week.
    """
    if datetime.date.fromisoformat(first_monday).weekday() != 0:
        raise ValueError(f"{first_monday} is not a Monday")
    start = timestamp_ntz_literal(first_monday)
    counts = count_weekly_trips(trips.filter(F.col("region").isNotNull()), "region")
    week_no = weeks_between(start, F.col("week_start")).alias("week_no")
    weekly_counts = save(counts.select("region", week_no, "trips")).rows

    examples = save(_build_examples(weekly_counts.filter(F.col("week_no") < 0))).rows
    weights = _fit(
        examples.filter((F.col("origin") < 0) & (F.col("age") >= BASELINE_WEEKS))
    )
    correction = sum_of(
        F.col(name) * F.col("weights")[i] for i, name in enumerate(_FEATURES)
    )
    corrected = F.col("baseline") + F.zeroifnull(correction)
    current = examples.filter(F.col("origin") == 0).join(weights, "size_class", "left")
    forecasts = current.select(
        "region",
        F.explode(F.lit(list(range(HORIZON_WEEKS)))).alias("week_no"),
        F.col("baseline").alias("baseline_trips"),
        F.greatest(corrected, F.lit(0.0)).alias("forecast_trips"),
    )
    return forecasts.join(weekly_counts, ["region", "week_no"], "left").select(
        "region",
        add_weeks(start, F.col("week_no")).alias("week_start"),
        F.zeroifnull("trips").alias("actual_trips"),
        "baseline_trips",
        "forecast_trips",
    )


def squared_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for the forecast and for the baseline."""
    errors = (
        F.sum((F.col(f"{name}_trips") - F.col("actual_trips")) ** 2).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    )
    return forecasts.agg(*errors)


def _build_examples(history: DataFrame) -> DataFrame:
    """Build point-in-time features and the baseline residual per region and forecast origin."""
    lag = F.col("origin") - F.col("week_no")
    history_weeks = F.max(lag)

    def window_mean(min_lag: int, max_lag: int) -> Column:
        trips_in_window = F.when(
            lag.between(min_lag, max_lag), F.col("trips")
        ).otherwise(0)
        return F.sum(trips_in_window) / (max_lag - min_lag + 1)

    def mask_short_history(min_weeks: int, value: Column) -> Column:
        return F.when(history_weeks >= min_weeks, value).otherwise(0.0)

    baseline = window_mean(1, BASELINE_WEEKS)
    yearly_mean = window_mean(1, YEAR_WEEKS)
    year_ago_horizon = window_mean(YEAR_WEEKS - HORIZON_WEEKS + 1, YEAR_WEEKS)
    year_ago_baseline = window_mean(YEAR_WEEKS + 1, YEAR_WEEKS + BASELINE_WEEKS)
    season = mask_short_history(
        YEAR_WEEKS + BASELINE_WEEKS, year_ago_horizon - year_ago_baseline
    )

    with_origins = history.withColumn(
        "origin", F.explode(F.lit([0, *_TRAINING_ORIGINS]))
    )
    examples = with_origins.groupBy("region", "origin").agg(
        baseline.alias("baseline"),
        (window_mean(1, 4) - baseline).alias("last_month"),
        mask_short_history(13, window_mean(1, 13) - baseline).alias("last_quarter"),
        mask_short_history(YEAR_WEEKS, yearly_mean - baseline).alias("last_year"),
        season.alias("season"),
        (window_mean(1 - HORIZON_WEEKS, 0) - baseline).alias("target"),
        history_weeks.alias("age"),
        F.ceil(F.log(_SIZE_CLASS_BASE, 1 + yearly_mean)).alias("size_class"),
    )
    return examples.filter(F.col("size_class") > 0)


def _fit(examples: DataFrame) -> DataFrame:
    """Fit ridge ``weights`` per ``size_class``. Classes are logarithmic, so few are collected."""

    def dot_products(name: str) -> Column:
        return F.array(*(F.sum(F.col(name) * F.col(feature)) for feature in _FEATURES))

    gram_matrix = F.array(*map(dot_products, _FEATURES))
    normal_equations = examples.groupBy("size_class").agg(
        gram_matrix, dot_products("target")
    )
    fitted = []
    for size_class, gram, moments in normal_equations.collect():
        regularised = np.array(gram) + _RIDGE_PENALTY * np.diag(np.diag(gram))
        weights = np.linalg.lstsq(regularised, np.array(moments), rcond=None)[0]
        fitted.append({"size_class": size_class, "weights": weights})
    schema = pa.schema({"size_class": pa.int64(), "weights": pa.list_(pa.float64())})
    return examples.sparkSession.createDataFrame(pa.Table.from_pylist(fitted, schema))
