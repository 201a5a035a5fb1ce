"""Per-area bus density: the dashboard's numbers.

For a snapshot and a horizon of ``m`` minutes, an area is reported when at
least one of its predictions arrives within ``60 * m`` seconds (inclusive, no
lower bound).  ``buses_approaching`` counts distinct non-null vehicles among
those predictions, so a bus counts once per area but can count in several
areas.  The area centre is the mean position over all of the area's rows,
whatever their arrival time.  Densities are min-max scaled over the reported
areas (0 when all counts are equal) and coloured blue -> grey -> red.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busdensity.functions.colors import density_color
from busdensity.session import checkpoint_root

DEFAULT_HORIZON_MINUTES = 10
DENSITY_COLUMNS = ["clusterAgglomerative", "buses_approaching", "latitude", "longitude",
                   "density_norm", "color"]


def within_horizon(minutes: float) -> F.Column:
    """Prediction arrives within ``minutes`` (inclusive); null times are outside."""
    if minutes <= 0:
        raise ValueError("the horizon must be positive")
    return F.coalesce(F.col("timeToStation") <= F.lit(minutes * 60), F.lit(False))


def area_counts(snapshot: DataFrame, minutes: float = DEFAULT_HORIZON_MINUTES,
                group: list[str] | None = None, approximate: bool = False,
                rsd: float = 0.01, present_only: bool = True) -> DataFrame:
    """Per area (and ``group`` keys): buses in the horizon, centre and a presence flag.

    Areas with no prediction inside the horizon are removed, or kept and told
    apart by the column ``present`` without ``present_only``.  With
    ``approximate`` the distinct count is a HyperLogLog++ estimate with
    relative standard deviation ``rsd``, capped by the area's in-horizon rows.
    """
    keys = (group or []) + ["clusterAgglomerative"]
    inside = within_horizon(minutes)
    bus = F.when(inside, F.col("vehicleId"))
    if approximate:
        estimate = F.approx_count_distinct(bus, rsd)
        rows_inside = F.count(F.when(inside & F.col("vehicleId").isNotNull(), F.lit(1)))
        count = F.least(estimate, rows_inside)
    else:
        count = F.count_distinct(bus)
    counts = (snapshot
              .where(F.col("clusterAgglomerative").isNotNull())
              .groupBy(*keys)
              .agg(count.alias("buses_approaching"),
                   F.avg("latitude").alias("latitude"),
                   F.avg("longitude").alias("longitude"),
                   F.bool_or(inside).alias("present")))
    return counts.where("present").drop("present") if present_only else counts


def scale_density(counts: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Add density_norm = (n - lo) / (hi - lo) and its colour.

    The per-area counts are computed once.  With ``group`` (several snapshots
    or horizons at once) the bounds come from a window per group, which holds
    one group's areas only.  Without it the counts, one row per area, are
    materialised and the two bounds read back as constants, so the snapshot is
    not aggregated a second time and no rows move to one task.
    """
    n = F.col("buses_approaching")
    if group:
        w = Window.partitionBy(*group)
        scaled = counts.withColumn("_lo", F.min(n).over(w)).withColumn("_hi", F.max(n).over(w))
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        checkpoint_root(counts.sparkSession)
        scaled = counts.checkpoint()
        bounds = scaled.agg(F.min(n).alias("lo"), F.max(n).alias("hi")).first()
        lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    norm = F.when(hi == lo, F.lit(0.0)).otherwise((n - lo).cast("double") / (hi - lo).cast("double"))
    return (scaled.withColumn("density_norm", norm)
            .withColumn("color", density_color("density_norm"))
            .drop("_lo", "_hi"))


def bus_density(snapshot: DataFrame, minutes: float = DEFAULT_HORIZON_MINUTES,
                approximate: bool = False) -> DataFrame:
    """Dashboard rows of one snapshot, busiest area first (ties by area id)."""
    counts = area_counts(snapshot, minutes, approximate=approximate)
    return (scale_density(counts)
            .select(*DENSITY_COLUMNS)
            .orderBy(F.col("buses_approaching").desc(), F.col("clusterAgglomerative").asc()))


def density_per_group(snapshots: DataFrame, group: list[str],
                      minutes: float = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Dashboard rows computed independently for every value of ``group``.

    Used to backfill every poll of the history in one job: counts, centres and
    scaling are per group, nothing is shared or summed across groups.
    """
    counts = area_counts(snapshots, minutes, group=group)
    return scale_density(counts, group=group).select(*group, *DENSITY_COLUMNS)


def area_hour_profile(snapshots: DataFrame, minutes: float = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Usual buses per area and London hour over many polls' snapshots.

    ``polls`` counts the hour's polls whatever their areas, and a poll without
    the area counts as no bus in ``mean_buses``.
    """
    checkpoint_root(snapshots.sparkSession)
    # one row per poll and area, so the snapshots are read once for both counts
    counts = (area_counts(snapshots, minutes, ["poll_id", "pull_time"], present_only=False)
              .select("poll_id", F.hour("pull_time").alias("hour"), "clusterAgglomerative",
                      "buses_approaching", "present").checkpoint())
    polls = counts.groupBy("hour").agg(F.count_distinct("poll_id").alias("polls"))
    areas = counts.where("present").groupBy("clusterAgglomerative", "hour").agg(
        F.sum("buses_approaching").alias("buses"), F.max("buses_approaching").alias("max_buses"))
    # at most 24 rows, one per hour
    return areas.join(F.broadcast(polls), "hour").select(
        "clusterAgglomerative", "hour", "polls", (F.col("buses") / F.col("polls")).alias("mean_buses"), "max_buses")


def horizon_sweep(snapshot: DataFrame, horizons: range = range(1, 21)) -> DataFrame:
    """Density for several horizons in one pass over the snapshot.

    A bus counts in every horizon from its first arrival on: the smallest
    horizon at which a bus reaches an area is found first, then each such pair is
    expanded over the horizons from there on.
    """
    hs = sorted(horizons)
    first_h = F.greatest(F.ceil(F.col("timeToStation") / F.lit(60.0)), F.lit(hs[0])).cast("int")
    tagged = (snapshot
              .where(F.col("clusterAgglomerative").isNotNull() & F.col("timeToStation").isNotNull())
              .select("clusterAgglomerative", "vehicleId", first_h.alias("_first"))
              .where(F.col("_first") <= F.lit(hs[-1]))
              .groupBy("clusterAgglomerative", "vehicleId").agg(F.min("_first").alias("_first")))
    expanded = tagged.select(
        "clusterAgglomerative", "vehicleId",
        F.explode(F.filter(F.array(*[F.lit(h) for h in hs]), lambda h: h >= F.col("_first")))
        .alias("horizon_minutes"))
    counts = (expanded.groupBy("horizon_minutes", "clusterAgglomerative")
              .agg(F.count("vehicleId").alias("buses_approaching")))
    scaled = scale_density(counts, group=["horizon_minutes"])
    return scaled.select(F.col("horizon_minutes").cast("int"), "clusterAgglomerative",
                         "buses_approaching", "density_norm")


def top_areas(density: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest areas with their rank (a top-k report, so the limit is the feature)."""
    ordered = density.orderBy(F.col("buses_approaching").desc(), F.col("clusterAgglomerative").asc())
    top = ordered.limit(k)
    # a window over at most k rows
    w = F.row_number().over(
        Window.orderBy(F.col("buses_approaching").desc(), F.col("clusterAgglomerative").asc()))
    return top.select(w.cast("int").alias("rank"), "clusterAgglomerative", "buses_approaching",
                      "latitude", "longitude")


def map_markers(density: DataFrame) -> DataFrame:
    """Map layer rows: position [lon, lat], radius 30 per bus, colour, label, tooltip."""
    label = F.col("buses_approaching").cast("string")
    return density.select(
        "clusterAgglomerative",
        F.array("longitude", "latitude").alias("position"),
        (F.col("buses_approaching") * 30).cast("long").alias("radius"),
        F.col("color").alias("fill_color"),
        label.alias("label"),
        F.concat(label, F.lit(" buses approaching this area")).alias("tooltip"))


def last_updated(snapshot: DataFrame) -> DataFrame:
    """Newest pull_time of a snapshot and its 'yyyy-MM-dd HH:mm:ss' text (null when empty)."""
    return snapshot.agg(F.max("pull_time").alias("pull_time")).select(
        "pull_time", F.date_format("pull_time", "yyyy-MM-dd HH:mm:ss").alias("last_updated"))
