"""Predict a trip's region from its origin.

The model is a lookup table of grid cells at several resolutions, each labelled with the most common
region among its training trips. A trip gets the label of the finest known cell around its origin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.points import has_point, lon_lat, grid_cell_index
from odograph.operators.joins import lookup_join
from odograph.operators.quality import has_region

# Cells per degree, finest first. At 0, the whole globe is one cell.
_SCALES = (10.0, 1.0, 0.125, 0.0)
# Sub-degree cells are sparse, so their label needs at least this many votes and a strict majority.
_MIN_FINE_VOTES = 3


def train(trips: DataFrame) -> DataFrame:
    """Train the model on trips that have both an origin and a region."""
    labelled = trips.filter(has_point("origin") & has_region())
    cells = F.explode(F.array(*map(_cell, _SCALES))).alias("cell")
    counts = labelled.select(cells, "region").groupBy("cell", "region").count()
    votes = counts.groupBy("cell").agg(
        F.min_by("region", F.struct(-F.col("count"), "region")).alias("label"),
        F.max("count").alias("votes"),
        F.sum("count").alias("trips"),
    )
    is_confident = (F.col("votes") >= _MIN_FINE_VOTES) & (
        F.col("votes") * 2 > F.col("trips")
    )
    return votes.filter((F.col("cell.scale") <= 1) | is_confident).select(
        "cell", "label"
    )


def predict(model: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the trips that have an origin, with ``predicted_region`` added.

    Each scale is joined separately. Coarse scales have few enough cells to be broadcast.
    """
    df = trips.filter(has_point("origin"))
    label_cols = [f"label_{level}" for level in range(len(_SCALES))]
    for scale, label_col in zip(_SCALES, label_cols):
        labels = model.filter(F.col("cell.scale") == scale).toDF("cell", label_col)
        df = lookup_join(df.withColumn("cell", _cell(scale)), labels, ["cell"], "left")
    return df.select(*trips.columns, F.coalesce(*label_cols).alias("predicted_region"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled trips and the exact-match accuracy on them."""
    is_correct = F.col("region").eqNullSafe(F.col("predicted_region"))
    return predictions.filter(has_region()).agg(
        F.count("*").alias("labelled_trips"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def _cell(scale: float) -> Column:
    x, y = (grid_cell_index(degrees, scale) for degrees in lon_lat("origin"))
    return F.struct(F.lit(scale).alias("scale"), x.alias("x"), y.alias("y"))
