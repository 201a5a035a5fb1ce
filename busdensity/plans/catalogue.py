"""Catalogue, feed inspection and discovery jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdensity.operators import catalogue as cat
from busdensity.operators import discovery as disc
from busdensity.operators.live_lookup import ask_until_usable, recorded_service
from busdensity.session import new_run_folder
from busdensity.sources import published
from busdensity.sources.stop_files import (append_catalogue_partition, append_flat_stops,
                                           read_flat_stops)
from busdensity.sources.tables import (LandedTables, read_arrivals, read_catalogue_with_additions,
                                       read_clustered_stops, read_lookup_service, read_messages, read_polls,
                                       read_stop_catalogue, read_stop_responses)


def load_stop_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalogue, typed, with the time each row was written."""
    return read_stop_catalogue(spark, LandedTables(root).stop_catalogue)


def drop_ambiguous_stops(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows whose id occurs exactly once."""
    return cat.drop_ambiguous_stops(load_stop_catalogue(spark, root))


def stops_centre(spark: SparkSession, root: str) -> DataFrame:
    """Mean position of the catalogued stops."""
    return cat.stops_centre(load_stop_catalogue(spark, root))


def stop_name_colors(spark: SparkSession, root: str) -> DataFrame:
    """A stable colour per named catalogue row."""
    return cat.stop_name_colors(load_stop_catalogue(spark, root))


def stop_catalogue_audit(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue ids with repeats, missing names or unusable coordinates."""
    return cat.catalogue_audit(load_stop_catalogue(spark, root))


def unknown_stop_ids(spark: SparkSession, root: str) -> DataFrame:
    """Feed stop ids missing from the catalogue, over the whole history."""
    t = LandedTables(root)
    return cat.unknown_stop_ids(read_arrivals(spark, t.arrivals), load_stop_catalogue(spark, root))


def stop_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Presence of every stop id in the feed, catalogue and labelled table."""
    t = LandedTables(root)
    return cat.stop_coverage(read_arrivals(spark, t.arrivals), load_stop_catalogue(spark, root),
                             read_clustered_stops(spark, t.clustered_stops))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the landed tables."""
    t = LandedTables(root)
    readers = [("arrivals", read_arrivals, t.arrivals), ("polls", read_polls, t.polls),
               ("stop_catalogue", read_stop_catalogue, t.stop_catalogue),
               ("clustered_stops", read_clustered_stops, t.clustered_stops),
               ("stop_responses", read_stop_responses, t.stop_responses),
               ("messages", read_messages, t.messages)]
    counts = [reader(spark, path).select(F.lit(name).alias("table_name"),
                                         F.count(F.lit(1)).alias("row_count"))
              .groupBy("table_name").agg(F.sum("row_count").cast("long").alias("row_count"))
              for name, reader, path in readers]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def busiest_station_name(arrivals: DataFrame) -> str | None:
    """The station name with the most predictions (ties to the lowest name)."""
    row = (arrivals.where(F.col("stationName").isNotNull())
           .groupBy("stationName").count()
           .orderBy(F.col("count").desc(), F.col("stationName").asc())
           .select("stationName").first())
    return None if row is None else row["stationName"]


def arrivals_at_station(spark: SparkSession, root: str, station: str) -> DataFrame:
    """All predictions for one station name (exact match) over the feed history."""
    return read_arrivals(spark, LandedTables(root).arrivals).where(F.col("stationName") == F.lit(station))


def arrivals_at_busiest_station(spark: SparkSession, root: str) -> DataFrame:
    """All predictions for the station with the most of them."""
    station = busiest_station_name(read_arrivals(spark, LandedTables(root).arrivals))
    return arrivals_at_station(spark, root, station)


def arrivals_by_vehicle(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The feed history sorted by vehicle (binary order, null last), also written in order."""
    rows = read_arrivals(spark, LandedTables(root).arrivals).select(
        "vehicleId", "naptanId", "lineId", "timestamp", "timeToStation", "stationName")
    # Rows of one vehicle may come in any order; a hash of the row as second
    # key lets the range partitioner split a heavily repeated vehicle (or the
    # null vehicle) over several tasks instead of one.
    order = [F.col("vehicleId").asc_nulls_last(), F.xxhash64(*rows.columns).asc()]
    out_path = out_path or new_run_folder(spark, "arrivals-by-vehicle")
    rows.orderBy(*order).write.mode("errorifexists").parquet(out_path)
    written = spark.read.schema(rows.schema).parquet(out_path)
    return written.orderBy(F.col("vehicleId").asc_nulls_last(), F.xxhash64(*rows.columns).asc())


def parse_stop_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every landed lookup parsed into a stop row or an error (ok false)."""
    responses = read_stop_responses(spark, LandedTables(root).stop_responses)
    return disc.parse_lookup(responses).select(
        "lookup_id", "naptanId", "status", "ok", "commonName", "latitude", "longitude")


def stop_lookup_errors(spark: SparkSession, root: str) -> DataFrame:
    """The error list of the parsed lookups."""
    return parse_stop_responses(spark, root).where(~F.col("ok"))


def stop_lookup_queue(spark: SparkSession, root: str,
                      limit: int = disc.DEFAULT_LOOKUP_LIMIT) -> DataFrame:
    """The ids the next discovery run looks up."""
    t = LandedTables(root)
    return disc.lookup_queue(read_arrivals(spark, t.arrivals), load_stop_catalogue(spark, root),
                             read_stop_responses(spark, t.stop_responses), limit)


def lookup_batches(spark: SparkSession, root: str) -> DataFrame:
    """The queued ids as comma-joined request batches of twenty."""
    return disc.request_batches(stop_lookup_queue(spark, root))


def run_discovery(spark: SparkSession, root: str, additions_root: str,
                  at: dt.datetime | None = None,
                  limit: int = disc.DEFAULT_LOOKUP_LIMIT,
                  look_up: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One discovery run over the catalogue grown by earlier runs.

    Queues unknown ids, resolves them with ``look_up`` (the landed lookups by
    default, ``disc.lookup_live`` for a service), appends the stored stops under ``additions_root`` (one partition for the run time, none
    when nothing is stored) and returns one row per queued id.  Ids that were not
    stored are kept beside that folder; later runs queue them last.  The result is
    checkpointed, so reading it again does not repeat the lookups.
    """
    t = LandedTables(root)
    catalogue = read_catalogue_with_additions(spark, t.stop_catalogue, additions_root)
    responses = read_stop_responses(spark, t.stop_responses)
    failures = f"{additions_root.rstrip('/')}-failed"
    failed = published.read_landed(spark, failures, "naptanId string")
    queue = disc.lookup_queue(read_arrivals(spark, t.arrivals), catalogue, responses, limit, failed)
    results = (look_up(queue) if look_up else disc.lookup_landed(queue, responses)).checkpoint()
    at = at or dt.datetime.now(dt.timezone.utc)
    published.land_once(results.where(~F.col("stored")).select("naptanId"), failures, int(at.timestamp() * 1e6))
    stored = results.where(F.col("stored")).select("naptanId", "commonName", "latitude", "longitude")
    append_catalogue_partition(stored, additions_root, at)
    return results


def discover_stops(spark: SparkSession, root: str) -> DataFrame:
    """Discovery run: lookup outcome of every queued id; stored stops are appended."""
    return run_discovery(spark, root, new_run_folder(spark, "catalogue-additions"))


def run_live_discovery(spark: SparkSession, root: str, additions_root: str, ask: Callable[[DataFrame], DataFrame],
                       at: dt.datetime | None = None) -> DataFrame:
    """Ask a live service for every unknown stop until it answers; returns the outcome of each id.

    Stored stops are appended under ``additions_root``, as ``run_discovery`` does.
    The record of requests lies beside that folder; ``discovery_errors`` lists the
    ids that were not stored.
    """
    t = LandedTables(root)
    catalogue = read_catalogue_with_additions(spark, t.stop_catalogue, additions_root)
    unknown = disc.lookup_candidates(read_arrivals(spark, t.arrivals), catalogue)
    at = at or dt.datetime.now(dt.timezone.utc)
    record = f"{additions_root.rstrip('/')}-requests/{at:%Y%m%dT%H%M%S%f}"
    results = ask_until_usable(unknown, ask, record).checkpoint()
    append_catalogue_partition(results.where("stored").select("naptanId", "commonName", "latitude", "longitude"), additions_root, at)
    return results


def live_stop_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Live discovery of every unknown stop, with the recorded service in the place of a live one."""
    service = recorded_service(read_lookup_service(spark, LandedTables(root).lookup_service))
    return run_live_discovery(spark, root, new_run_folder(spark, "catalogue-additions"), service)


def discovery_errors(results: DataFrame) -> DataFrame:
    """Queued ids whose lookup was not stored."""
    return results.where(~F.col("stored"))


def append_stops_flat(spark: SparkSession, root: str) -> DataFrame:
    """The flat stop list after appending the stops a discovery run stored."""
    folder = new_run_folder(spark, "flat-stops")
    flat_path = f"{folder}/stops"
    append_flat_stops(cat.flat_stops(load_stop_catalogue(spark, root)), flat_path)
    found = run_discovery(spark, root, f"{folder}/catalogue-additions")
    append_flat_stops(found.where(F.col("stored"))
                      .select("naptanId", "commonName", "latitude", "longitude"), flat_path)
    return read_flat_stops(spark, flat_path)
