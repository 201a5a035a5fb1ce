"""Inspection of clustering results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.functions.geo import haversine_km


def cluster_sizes(labelled: DataFrame, label: str = "cluster") -> DataFrame:
    """Rows with a non-null id per label value, noise included."""
    return (labelled.where(F.col(label).isNotNull())
            .groupBy(label).agg(F.count("naptanId").alias("stops")))


def select_clusters(labelled: DataFrame, labels: list[int] | None = None,
                    drop_noise: bool = True, label: str = "cluster") -> DataFrame:
    """Rows of chosen labels; noise (-1) removed unless ``drop_noise`` is False."""
    keep = F.col(label).isNotNull()
    if labels is not None:
        keep = keep & F.col(label).isin(list(labels))
    if drop_noise:
        keep = keep & (F.col(label) != -1)
    return labelled.where(keep)


def cluster_radii(labelled: DataFrame, label: str = "clusterAgglomerative") -> DataFrame:
    """Mean great-circle km from members to their area centre, for areas of 2+ rows.

    The centre is the plain mean of member latitudes and longitudes.
    """
    rows = labelled.where(F.col(label).isNotNull())
    centres = rows.groupBy(label).agg(F.count(F.lit(1)).alias("stops"),
                                      F.avg("latitude").alias("c_lat"),
                                      F.avg("longitude").alias("c_lon"))
    return (rows.join(centres.where(F.col("stops") >= 2), label)
            .groupBy(label, "stops")
            .agg(F.avg(haversine_km("latitude", "longitude", "c_lat", "c_lon")).alias("radius_km"))
            .select(label, "stops", "radius_km"))


def radius_summary(radii: DataFrame) -> DataFrame:
    """Mean, largest and smallest area radius, rounded half away from zero to 2 places."""
    return radii.agg(F.round(F.avg("radius_km"), 2).alias("mean_km"),
                     F.round(F.max("radius_km"), 2).alias("max_km"),
                     F.round(F.min("radius_km"), 2).alias("min_km"))


def label_counts(dbscan_rows: DataFrame, kmeans_rows: DataFrame, ward_rows: DataFrame) -> DataFrame:
    """Distinct labels produced by each method (noise counts as one DBSCAN label)."""
    d = dbscan_rows.select(F.count_distinct("cluster").alias("dbscan_labels")).scalar()
    k = kmeans_rows.select(F.count_distinct("cluster_KMeans").alias("kmeans_labels")).scalar()
    w = ward_rows.select(F.count_distinct("clusterAgglomerative").alias("ward_labels")).scalar()
    return (ward_rows.sparkSession.range(1)
            .select(d.alias("dbscan_labels"), k.alias("kmeans_labels"), w.alias("ward_labels")))


def dbscan_summary(dbscan_rows: DataFrame) -> DataFrame:
    """Clusters (excluding noise) and points per role; unusable rows have no role."""
    return dbscan_rows.agg(
        F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster"))).alias("clusters"),
        F.count(F.when(F.col("role") == "core", F.lit(1))).alias("core_points"),
        F.count(F.when(F.col("role") == "border", F.lit(1))).alias("border_points"),
        F.count(F.when(F.col("role") == "noise", F.lit(1))).alias("noise_points"),
        F.count(F.when(F.col("role").isNull(), F.lit(1))).alias("unusable_points"))
