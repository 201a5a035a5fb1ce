"""Stop catalogue checks and views.

The catalogue is append-only: a stop found again in a later discovery run is
stored again, sometimes with a differently spelled name.  These operators
report and clean that up without changing the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.functions.colors import name_color
from busdensity.functions.geo import usable_point
from busdensity.operators.enrich import real_stop_id

STOP_COLUMNS = ["naptanId", "commonName", "latitude", "longitude"]


def flat_stops(catalogue: DataFrame) -> DataFrame:
    """The catalogue without its write time: naptanId, commonName, latitude, longitude."""
    return catalogue.select(*STOP_COLUMNS)


def drop_ambiguous_stops(catalogue: DataFrame) -> DataFrame:
    """Rows whose id occurs exactly once; every copy of a repeated id is removed.

    This is not de-duplication: identical copies go too.  Null ids count as one
    shared value.
    """
    once = (catalogue.groupBy("naptanId")
            .agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(*STOP_COLUMNS)).alias("stop"))
            .where("copies = 1"))
    return once.select("stop.*")


def stops_centre(catalogue: DataFrame) -> DataFrame:
    """Mean latitude and longitude over usable values, and the number of usable points."""
    lat_ok = F.col("latitude").isNotNull() & ~F.isnan("latitude")
    lon_ok = F.col("longitude").isNotNull() & ~F.isnan("longitude")
    return catalogue.agg(
        F.avg(F.when(lat_ok, F.col("latitude"))).alias("latitude"),
        F.avg(F.when(lon_ok, F.col("longitude"))).alias("longitude"),
        F.count(F.when(lat_ok & lon_ok, F.lit(1))).alias("stops"))


def stop_name_colors(catalogue: DataFrame) -> DataFrame:
    """A colour per named catalogue row, derived from the name's MD5 digest."""
    return (catalogue.where(F.col("commonName").isNotNull())
            .select("naptanId", "commonName", name_color("commonName").alias("color")))


def catalogue_audit(catalogue: DataFrame) -> DataFrame:
    """Ids that are repeated, lack a name or have unusable or (0, 0) coordinates."""
    bad = ~usable_point("latitude", "longitude")
    zero = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    report = catalogue.groupBy("naptanId").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count(F.when(bad, F.lit(1))).alias("missing_coordinates"),
        F.count(F.when(F.coalesce(zero, F.lit(False)), F.lit(1))).alias("zero_coordinates"),
        F.count(F.when(F.col("commonName").isNull(), F.lit(1))).alias("missing_names"),
        F.count_distinct("commonName").alias("distinct_names"))
    return report.where(
        F.col("naptanId").isNull() | (F.col("copies") > 1) | (F.col("missing_coordinates") > 0)
        | (F.col("zero_coordinates") > 0) | (F.col("missing_names") > 0))


def unknown_stop_ids(arrivals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Feed stop ids missing from the catalogue, with predictions, polls and first sighting.

    Pre-aggregated per (id, poll) before the final grouping, so a hot stop
    shuffles one row per poll rather than one per prediction.
    """
    known = catalogue.select("naptanId").distinct()
    per_poll = (arrivals.where(real_stop_id())
                .groupBy("naptanId", "poll_id")
                .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first")))
    return (per_poll.join(known, "naptanId", "left_anti")
            .groupBy("naptanId")
            .agg(F.sum("n").cast("long").alias("predictions"),
                 F.count("poll_id").alias("polls"),
                 F.min("first").alias("first_seen")))


def stop_coverage(arrivals: DataFrame, catalogue: DataFrame, clustered: DataFrame) -> DataFrame:
    """Presence of every known stop id in the feed, the catalogue and the labelled table."""
    feed = arrivals.select("naptanId").where(F.col("naptanId").isNotNull()).distinct() \
        .withColumn("in_feed", F.lit(True))
    cat = (catalogue.where(F.col("naptanId").isNotNull()).groupBy("naptanId")
           .agg(F.count(F.lit(1)).alias("catalogue_rows")))
    lab = (clustered.where(F.col("naptanId").isNotNull())
           .groupBy("naptanId")
           .agg(F.bool_or(F.col("clusterAgglomerative").isNotNull()).alias("labelled")))
    joined = feed.join(cat, "naptanId", "full").join(lab, "naptanId", "full")
    return joined.select(
        "naptanId",
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
        F.col("catalogue_rows").isNotNull().alias("in_catalogue"),
        F.coalesce("labelled", F.lit(False)).alias("labelled"),
        F.coalesce("catalogue_rows", F.lit(0)).cast("long").alias("catalogue_rows"))
