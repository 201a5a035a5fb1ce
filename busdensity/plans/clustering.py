"""Stop clustering jobs: DBSCAN, k-means and Ward, their checks and rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdensity import schemas
from busdensity.clustering import dbscan as db
from busdensity.clustering import kmeans as km
from busdensity.clustering import quality
from busdensity.clustering import ward as wd
from busdensity.operators import density as dens
from busdensity.operators import enrich
from busdensity.session import new_run_folder
from busdensity.sources import published
from busdensity.sources.tables import LandedTables, read_arrivals, read_polls, read_stop_catalogue

CLUSTERED_COLUMNS = [f.name for f in schemas.CLUSTERED_STOPS.fields]


def _catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_stop_catalogue(spark, LandedTables(root).stop_catalogue)


def dbscan_stops(spark: SparkSession, root: str) -> DataFrame:
    """DBSCAN label and role of every catalogue row (0.35 km, 4 points)."""
    return db.dbscan(_catalogue(spark, root)).select(
        "naptanId", "latitude", "longitude", "cluster", "role")


def dbscan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cluster count and points per DBSCAN role."""
    return quality.dbscan_summary(dbscan_stops(spark, root))


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Stops per DBSCAN cluster, noise included."""
    return quality.cluster_sizes(dbscan_stops(spark, root))


def select_clusters(spark: SparkSession, root: str, labels: list[int] | None = None,
                    drop_noise: bool = True) -> DataFrame:
    """DBSCAN rows of chosen clusters, noise dropped by default."""
    return quality.select_clusters(dbscan_stops(spark, root), labels, drop_noise)


def kmeans_stops(spark: SparkSession, root: str, k: int = km.DEFAULT_K) -> DataFrame:
    """k-means label of every catalogue row (k = 150, seed 42, degrees)."""
    return km.kmeans(_catalogue(spark, root), k).select(
        "naptanId", "latitude", "longitude", "cluster_KMeans")


def kmeans_elbow(spark: SparkSession, root: str) -> DataFrame:
    """k-means inertia for k = 1..20."""
    return km.kmeans_elbow(_catalogue(spark, root), range(1, 21))


def ward_stops(spark: SparkSession, root: str) -> DataFrame:
    """Ward labels of every catalogue row as a clustered stop table (not published)."""
    return wd.ward(_catalogue(spark, root)).select(*CLUSTERED_COLUMNS)


def publish_clustered_table(rows: DataFrame, out_root: str, version: int = 1) -> DataFrame:
    """Replace the clustered stop table with ``rows`` as a new complete version.

    Readers keep the previous version until this one is complete.
    """
    spark = rows.sparkSession
    typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CLUSTERED_STOPS.fields])
    live = published.latest_version(spark, out_root)
    version = max(version, (live or 0) + 1)
    if not published.publish(typed, out_root, version, fmt="parquet"):
        raise RuntimeError("the clustered stop table could not be published")
    return published.read_clustered_table(spark, out_root)


def cluster_stops_ward(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the clustered stop table with Ward labels and return the new table."""
    return publish_clustered_table(ward_stops(spark, root), new_run_folder(spark, "clustered-ward"))


def cluster_stops_dbscan(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the clustered stop table with DBSCAN labels (noise -1) and return it."""
    rows = db.dbscan(_catalogue(spark, root)).select(
        "naptanId", "commonName", "latitude", "longitude",
        F.col("cluster").alias("clusterAgglomerative"))
    return publish_clustered_table(rows, new_run_folder(spark, "clustered-dbscan"))


def cluster_radii(spark: SparkSession, root: str) -> DataFrame:
    """Mean member-to-centre distance of every Ward area with 2+ rows."""
    return quality.cluster_radii(ward_stops(spark, root))


def radius_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, largest and smallest Ward area radius."""
    return quality.radius_summary(cluster_radii(spark, root))


def cluster_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labels produced by DBSCAN, k-means and Ward on the catalogue."""
    cat = _catalogue(spark, root)
    return quality.label_counts(db.dbscan(cat), km.kmeans(cat), wd.ward(cat))


def density_after_reclustering(spark: SparkSession, root: str,
                               minutes: float = dens.DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Re-cluster with Ward, publish the table, enrich the newest poll with it, report density."""
    table = cluster_stops_ward(spark, root).where(F.col("clusterAgglomerative").isNotNull())
    t = LandedTables(root)
    polls, arrivals = read_polls(spark, t.polls), read_arrivals(spark, t.arrivals)
    rows = enrich.latest_poll_arrivals(polls, arrivals)
    snapshot = enrich.enrich_arrivals(rows, table, _catalogue(spark, root))
    return dens.bus_density(snapshot, minutes)
