"""Distinct weighted points of the catalogue and mapping labels back to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.functions.geo import usable_point
from busdensity.operators.ranking import number_rows


def weighted_points(stops: DataFrame) -> DataFrame:
    """One row per distinct usable (latitude, longitude).

    Columns: pid (0-based, in order of the lowest naptanId at the point, then
    latitude, then longitude), latitude, longitude, weight (catalogue rows at
    the point) and first_id (that lowest naptanId).
    """
    grouped = (stops.where(usable_point("latitude", "longitude"))
               .groupBy("latitude", "longitude")
               .agg(F.count(F.lit(1)).alias("weight"), F.min("naptanId").alias("first_id")))
    order = [F.col("first_id").asc_nulls_last(), F.col("latitude").asc(), F.col("longitude").asc()]
    return number_rows(grouped, order, "pid").checkpoint()


def labels_to_rows(stops: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    """Attach per-point ``labels`` (latitude, longitude, *label columns) to every stop row.

    Rows without usable coordinates keep null labels.
    """
    usable = usable_point("latitude", "longitude")
    located = stops.where(usable).join(labels, ["latitude", "longitude"], "left")
    missing = stops.where(~usable)
    for c in columns:
        missing = missing.withColumn(c, F.lit(None).cast(labels.schema[c].dataType))
    return located.unionByName(missing)
