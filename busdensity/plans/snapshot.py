"""Snapshot and dashboard jobs.

The snapshot job turns the newest successful feed poll into a published
snapshot; the dashboard jobs read the newest complete snapshot version and
compute per-area bus density from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdensity.functions.geo import usable_point
from busdensity.operators import density as dens
from busdensity.operators import enrich
from busdensity.operators.joins import join_dimension
from busdensity.operators.nearest import attach_nearest
from busdensity.session import new_run_folder
from busdensity.sources import published
from busdensity.sources.areas import areas_in_service
from busdensity.sources.tables import LandedTables, read_arrivals, read_polls, read_stop_catalogue


def _inputs(spark: SparkSession, root: str):
    t = LandedTables(root)
    return (read_polls(spark, t.polls), read_arrivals(spark, t.arrivals),
            areas_in_service(spark, t.clustered_stops),
            read_stop_catalogue(spark, t.stop_catalogue))


def latest_snapshot(spark: SparkSession, root: str, keep_extra: bool = False,
                    clustered: DataFrame | None = None, poll_id: int | None = None,
                    catalogue: DataFrame | None = None) -> DataFrame:
    """Snapshot rows of the newest successful non-empty poll (not yet published).

    ``clustered`` and ``catalogue`` replace the stop tables in service.
    """
    polls, arrivals, stored, landed = _inputs(spark, root)
    rows = enrich.latest_poll_arrivals(polls, arrivals, poll_id)
    return enrich.enrich_arrivals(rows, stored if clustered is None else clustered,
                                  landed if catalogue is None else catalogue, keep_extra=keep_extra)


def newest_poll_version(polls: DataFrame, arrivals: DataFrame) -> tuple[int, int] | None:
    """(poll_id, version) of the newest poll.

    The version is its request time in microseconds followed by the poll id in
    19 digits, so of two polls asked for at once the greater id is newer.
    """
    row = enrich.find_latest_poll(polls, arrivals)
    return None if row is None else (int(row["poll_id"]), int(row["version"] or 0) * 10**19 + int(row["poll_id"]))


def publish_latest_snapshot(spark: SparkSession, root: str, out_root: str,
                            max_attempts: int = 5, clustered: DataFrame | None = None,
                            catalogue: DataFrame | None = None) -> bool:
    """Publish the newest poll's snapshot under ``out_root`` as a new version.

    Nothing is written when no successful non-empty poll exists or when that
    poll's version is already live, so the previous snapshot stays.  Returns
    False when publishing failed after ``max_attempts`` tries.
    """
    polls, arrivals, _, _ = _inputs(spark, root)
    newest = newest_poll_version(polls, arrivals)
    if newest is None:
        return True
    poll_id, version = newest
    live = published.latest_version(spark, out_root)
    if live is not None and live >= version:
        return True
    rows = latest_snapshot(spark, root, clustered=clustered, poll_id=poll_id, catalogue=catalogue)
    return published.publish(rows, out_root, version, max_attempts=max_attempts)


def publish_arrival_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish the newest poll's snapshot and return the published rows."""
    out_root = new_run_folder(spark, "snapshots")
    if not publish_latest_snapshot(spark, root, out_root):
        raise RuntimeError("the snapshot could not be published")
    return published.read_snapshot(spark, out_root)


def enrich_arrivals_extra(spark: SparkSession, root: str) -> DataFrame:
    """The newest poll's snapshot with the feed's lineId and timestamp kept."""
    return latest_snapshot(spark, root, keep_extra=True)


def _published_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return publish_arrival_snapshot(spark, root)


def bus_density(spark: SparkSession, root: str,
                minutes: float = dens.DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Dashboard density from the newest complete published snapshot."""
    return dens.bus_density(_published_snapshot(spark, root), minutes)


def approx_bus_density(spark: SparkSession, root: str,
                       minutes: float = dens.DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Dashboard density with HyperLogLog++ distinct bus counts (1% relative error)."""
    return dens.bus_density(_published_snapshot(spark, root), minutes, approximate=True)


def density_horizon_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Density for every slider horizon, 1 to 20 minutes, in one pass."""
    return dens.horizon_sweep(_published_snapshot(spark, root), range(1, 21))


def busiest_clusters_top5(spark: SparkSession, root: str) -> DataFrame:
    """The five areas with the most buses arriving within ten minutes."""
    return dens.top_areas(bus_density(spark, root), 5)


def map_markers(spark: SparkSession, root: str) -> DataFrame:
    """Map layer rows for the density view."""
    return dens.map_markers(bus_density(spark, root))


def last_updated(spark: SparkSession, root: str) -> DataFrame:
    """When the published snapshot was taken, as the dashboard prints it."""
    return dens.last_updated(_published_snapshot(spark, root))


def load_arrival_polls(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of successful polls with their poll's request time."""
    polls, arrivals, _, _ = _inputs(spark, root)
    ok = enrich.successful_polls(polls).select("poll_id", "requested_at")
    return join_dimension(arrivals, ok, "poll_id").select(
        "poll_id", "requested_at", "vehicleId", "naptanId", "lineId", "timestamp",
        "timeToStation", "stationName")


def _history_rows(spark: SparkSession, root: str) -> DataFrame:
    polls, arrivals, _, _ = _inputs(spark, root)
    ok = enrich.successful_polls(polls).select("poll_id", "requested_at")
    return join_dimension(arrivals, ok, "poll_id")


def enrich_poll_history(spark: SparkSession, root: str) -> DataFrame:
    """Every successful poll enriched as its own snapshot, tagged with poll_id."""
    _, _, stored, catalogue = _inputs(spark, root)
    # stops are resolved from the stop tables alone, so the feed is read once
    resolution = enrich.resolve_all_stops(stored, catalogue)
    return enrich.enrich_with_resolution(_history_rows(spark, root), resolution, keep_poll=True)


def density_history(spark: SparkSession, root: str,
                    minutes: float = dens.DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Per-poll dashboard density over the whole feed history."""
    history = enrich_poll_history(spark, root)
    return dens.density_per_group(history, ["poll_id", "pull_time"], minutes)


def area_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Usual bus density per area and hour of the day, to tell a busy moment from a normal one."""
    return dens.area_hour_profile(enrich_poll_history(spark, root))


def unmatched_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The newest poll's predictions without a stored label, with their outcome."""
    polls, arrivals, stored, catalogue = _inputs(spark, root)
    rows = enrich.latest_poll_arrivals(polls, arrivals)
    return enrich.unmatched_arrivals(rows, stored, catalogue)


def enrichment_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts through the enrichment of the newest poll, in one pass over its rows."""
    polls, arrivals, stored, catalogue = _inputs(spark, root)
    newest = enrich.find_latest_poll(polls, arrivals)
    poll_id = F.lit(None if newest is None else newest["poll_id"]).cast("long")
    rows = arrivals.where(F.col("poll_id") == poll_id).select("naptanId")
    return enrich.stage_counts(rows, stored, catalogue).select(poll_id.alias("poll_id"), "*")


def nearest_clustered_stop(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogued stop without a stored label, with its nearest labelled stop."""
    _, _, stored, catalogue = _inputs(spark, root)
    labelled = enrich.labelled_stops(stored).select("naptanId")
    points = (catalogue.where(usable_point("latitude", "longitude"))
              .join(labelled, "naptanId", "left_anti")
              .select("naptanId", "latitude", "longitude"))
    return attach_nearest(points, enrich.fallback_targets(stored)).select(
        "naptanId", "latitude", "longitude", "nearest_naptanId", "clusterAgglomerative",
        "distance_km")
