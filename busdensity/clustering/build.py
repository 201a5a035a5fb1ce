"""Build the clustered stop table with a chosen method."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.clustering import dbscan as db
from busdensity.clustering import kmeans as km
from busdensity.clustering import ward as wd

CLUSTERED_COLUMNS = ["naptanId", "commonName", "latitude", "longitude", "clusterAgglomerative"]


def cluster_stops(stops: DataFrame, method: str = "ward", **params) -> DataFrame:
    """Clustered stop rows (five columns) with labels from ``method``.

    ``ward`` (threshold), ``dbscan`` (eps_km, min_samples; noise is -1) or
    ``kmeans`` (k, seed).  Rows without usable coordinates get a null label.
    """
    if method == "ward":
        labelled = wd.ward(stops, **params).withColumnRenamed("clusterAgglomerative", "_label")
    elif method == "dbscan":
        labelled = db.dbscan(stops, **params).withColumnRenamed("cluster", "_label")
    elif method == "kmeans":
        labelled = km.kmeans(stops, **params).withColumnRenamed("cluster_KMeans", "_label")
    else:
        raise ValueError(f"unknown clustering method {method!r}")
    return labelled.select("naptanId", "commonName", "latitude", "longitude",
                           F.col("_label").cast("long").alias("clusterAgglomerative"))
