"""Arrival enrichment: tie each prediction of a poll to a stop area.

A prediction's stop takes its stored area label when the clustered stop table
has one.  Otherwise every catalogue row of that stop with usable coordinates
takes the label of its nearest labelled stop.  Predictions whose stop has
neither are dropped, as are null and placeholder (``'null'``) stop ids.  Stop
ids compare exactly and repeated stop rows multiply predictions (bag
semantics), so repeated catalogue entries count as often as they occur.

Stops are resolved first, on the distinct stop ids of the input, and the
large prediction table is joined once to that small resolution table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.functions.geo import usable_point
from busdensity.functions.times import wall_clock
from busdensity.operators.joins import join_dimension
from busdensity.operators.nearest import attach_nearest
from busdensity.session import checkpoint_root

# Most polls whose rows are looked for at once.
MAX_CANDIDATES = 1024
# The feed's stand-in for a missing stop id, sent as text.
PLACEHOLDER_ID = "null"

SNAPSHOT_COLUMNS = ["vehicleId", "naptanId", "timeToStation", "latitude", "longitude",
                    "clusterAgglomerative", "pull_time"]
SNAPSHOT_EXTRA_COLUMNS = ["vehicleId", "naptanId", "lineId", "timestamp", "timeToStation",
                          "latitude", "longitude", "clusterAgglomerative", "pull_time"]


def real_stop_id() -> F.Column:
    """True for a stop id that is neither null nor the placeholder text."""
    return F.col("naptanId").isNotNull() & (F.col("naptanId") != F.lit(PLACEHOLDER_ID))


def successful_polls(polls: DataFrame) -> DataFrame:
    return polls.where(F.col("status") == 200)


def find_latest_poll(polls: DataFrame, arrivals: DataFrame, first_batch: int = 8):
    """The newest successful poll that landed rows, as a Row (poll_id, requested_at, version).

    Candidate polls are taken newest first, a few at a time, and their rows are
    looked for with an ``IN`` filter that the Parquet scan applies to row-group
    statistics (and partition pruning where the table is partitioned by poll),
    so the prediction table is never scanned whole.  ``version`` is the request
    time in microseconds.  None when no successful poll has rows.
    """
    ordered = (successful_polls(polls)
               .select("poll_id", "requested_at", F.unix_micros("requested_at").alias("version"))
               .orderBy(F.col("requested_at").desc_nulls_last(), F.col("poll_id").desc()))
    offset, size = 0, first_batch
    while True:
        candidates = ordered.offset(offset).limit(size).collect()
        if not candidates:
            return None
        ids = [r["poll_id"] for r in candidates]
        landed = {r["poll_id"] for r in arrivals.where(F.col("poll_id").isin(ids))
                  .select("poll_id").distinct().collect()}
        for r in candidates:
            if r["poll_id"] in landed:
                return r
        offset, size = offset + size, min(size * 2, MAX_CANDIDATES)


def latest_poll_arrivals(polls: DataFrame, arrivals: DataFrame,
                         poll_id: int | None = None) -> DataFrame:
    """Prediction rows of the newest poll, with the poll's requested_at.

    The poll id is looked up first (or given) and applied as a literal filter,
    so the scan of the prediction table is pruned to that poll's row groups.
    """
    if poll_id is None:
        row = find_latest_poll(polls, arrivals)
        if row is None:
            return arrivals.limit(0).withColumn("requested_at", F.lit(None).cast("timestamp"))
        poll_id = row["poll_id"]
    poll = polls.where(F.col("poll_id") == F.lit(poll_id)).select("poll_id", "requested_at")
    poll_rows = arrivals.where(F.col("poll_id") == F.lit(poll_id))
    return poll_rows.join(F.broadcast(poll), "poll_id")


def labelled_stops(clustered: DataFrame) -> DataFrame:
    """Clustered stop rows that carry an area label."""
    return (clustered.where(F.col("clusterAgglomerative").isNotNull())
            .select("naptanId", "latitude", "longitude", "clusterAgglomerative"))


def fallback_targets(clustered: DataFrame) -> DataFrame:
    """Labelled stops with usable coordinates: what the nearest-stop fallback can pick."""
    return labelled_stops(clustered).where(usable_point("latitude", "longitude"))


def resolve_stops(stop_ids: DataFrame, clustered: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Area rows for a set of distinct stop ids.

    Returns naptanId, latitude, longitude, clusterAgglomerative and
    ``resolved_by`` ('stored' or 'fallback').  A stop with labelled rows gets
    one row per labelled row; otherwise one row per usable catalogue row with
    the nearest labelled stop's label; otherwise none.
    """
    labelled = labelled_stops(clustered)
    stored = (labelled.join(stop_ids, "naptanId", "left_semi")
              .withColumn("resolved_by", F.lit("stored")))
    missing = stop_ids.join(labelled, "naptanId", "left_anti")
    points = (catalogue.where(usable_point("latitude", "longitude"))
              .select("naptanId", "latitude", "longitude")
              .join(missing, "naptanId", "left_semi"))
    fallback = (attach_nearest(points, fallback_targets(clustered))
                .select("naptanId", "latitude", "longitude", "clusterAgglomerative",
                        F.lit("fallback").alias("resolved_by")))
    return stored.unionByName(fallback)


def resolve_all_stops(clustered: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Area rows for every stop id the stop tables know, materialised.

    Equal to ``resolve_stops`` for any subset of ids, so it can be computed once
    per version of the stop tables and reused for every poll.
    """
    checkpoint_root(clustered.sparkSession)
    ids = (clustered.select("naptanId").unionByName(catalogue.select("naptanId"))
           .where(real_stop_id()).distinct())
    return resolve_stops(ids, clustered, catalogue).drop("resolved_by").checkpoint()


def enrich_with_resolution(arrivals: DataFrame, resolution: DataFrame,
                           keep_poll: bool = False) -> DataFrame:
    """Snapshot rows for predictions given an already resolved stop table."""
    real = arrivals.where(real_stop_id())
    joined = join_dimension(real, resolution, "naptanId", "inner")
    columns = (["poll_id"] if keep_poll else []) + SNAPSHOT_COLUMNS
    return joined.withColumn("pull_time", wall_clock("requested_at")).select(*columns)


def enrich_arrivals(arrivals: DataFrame, clustered: DataFrame, catalogue: DataFrame,
                    keep_extra: bool = False, keep_poll: bool = False) -> DataFrame:
    """Snapshot rows for predictions that carry ``requested_at`` of their poll.

    Columns: vehicleId, naptanId, timeToStation, latitude, longitude,
    clusterAgglomerative, pull_time (Europe/London wall clock of the poll's
    request, whole seconds); ``keep_extra`` adds lineId and timestamp and
    ``keep_poll`` puts poll_id first.  Works for one poll or many: the stop
    tables are resolved once for every distinct stop id in the input.
    """
    real = arrivals.where(real_stop_id())
    ids = real.select("naptanId").distinct()
    # the resolution has at most one row per stop table row: materialise it once
    # so that its size check and the join do not repeat the nearest-stop search
    resolution = resolve_stops(ids, clustered, catalogue).drop("resolved_by").checkpoint()
    joined = join_dimension(real, resolution, "naptanId", "inner")
    columns = list(SNAPSHOT_EXTRA_COLUMNS if keep_extra else SNAPSHOT_COLUMNS)
    if keep_poll:
        columns = ["poll_id"] + columns
    return joined.withColumn("pull_time", wall_clock("requested_at")).select(*columns)


def unmatched_arrivals(arrivals: DataFrame, clustered: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Predictions whose stop has no stored label, and what enrichment does to each.

    outcome: 'placeholder' for null or 'null' ids; 'fallback' when the stop has
    a usable catalogue row and some labelled stop has usable coordinates;
    otherwise 'dropped'.
    """
    labelled_ids = labelled_stops(clustered).select("naptanId").distinct()
    unmatched = arrivals.join(labelled_ids, "naptanId", "left_anti")
    locatable = (catalogue.where(usable_point("latitude", "longitude"))
                 .select("naptanId").distinct())
    have_targets = fallback_targets(clustered).limit(1).count() > 0
    if have_targets:
        flagged = unmatched.join(locatable.withColumn("_locatable", F.lit(True)), "naptanId", "left")
    else:
        flagged = unmatched.withColumn("_locatable", F.lit(None).cast("boolean"))
    outcome = (F.when(~real_stop_id(), F.lit("placeholder"))
               .when(F.col("_locatable"), F.lit("fallback"))
               .otherwise(F.lit("dropped")))
    return flagged.select("vehicleId", "naptanId", "timeToStation", outcome.alias("outcome"))


def stage_counts(arrivals: DataFrame, clustered: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row: predictions by what enrichment does to them, and the rows it returns."""
    checkpoint_root(arrivals.sparkSession)
    ids = clustered.select("naptanId").union(catalogue.select("naptanId")).distinct()
    stops = (resolve_stops(ids, clustered, catalogue).groupBy("naptanId")
             .agg(F.count(F.lit(1)).alias("areas"), F.max("resolved_by").alias("resolved_by")).checkpoint())
    real = F.coalesce(real_stop_id(), F.lit(False))
    matched = F.coalesce(F.col("resolved_by") == "stored", F.lit(False))
    return join_dimension(arrivals, stops, "naptanId", "left").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~matched & ~real).alias("placeholder_rows"),
        F.count_if(matched).alias("matched_rows"),
        F.count_if(real & (F.col("resolved_by") == "fallback")).alias("fallback_rows"),
        F.count_if(real & F.col("resolved_by").isNull()).alias("dropped_rows"),
        F.coalesce(F.sum(F.when(real, F.col("areas"))), F.lit(0)).alias("snapshot_rows"))
