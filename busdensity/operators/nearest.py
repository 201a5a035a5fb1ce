"""Exact nearest labelled stop by great-circle distance.

Points and targets are placed on the unit sphere and bucketed into cubes of
side ``s``.  A target whose chord to a point is at most ``s`` lies in one of the
27 cubes around the point, so when the best candidate found there is within
``s`` it is the true nearest target.  Points without such a candidate move on
to cubes eight times larger; the last level's cubes cover the whole sphere,
which makes the search exact without a distance cap.  Only distinct
coordinates of points and targets are searched, so repeated or hot ones cost
one search.

Where cubes hold many targets they are split.  Each point is then compared with
the extent of the targets in a cube first, and follows only the parts that may
hold its nearest, until the fullest part holds few targets.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busdensity.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, unit_vector
from busdensity.session import checkpoint_root

# Cube side of the first search level, in km of arc, and the growth per level.
FIRST_LEVEL_KM = 2.0
LEVEL_GROWTH = 8.0
# Points left after a level are compared with every target at once when that
# makes at most this many pairs (typically a few stray points, such as (0, 0));
# otherwise the search goes on with larger cubes.
DIRECT_PAIRS_LIMIT = 20_000_000
# Cubes are split until none holds more targets than this, or this often.
FULLEST_CUBE = 500
MOST_SPLITS = 30
# Rounding of distances between points on the unit sphere: a few micrometres on the ground.
_ROUNDING = 1e-12

_NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=3))


def neighbour_offsets() -> F.Column:
    """The 27 cube offsets around a cell, as an array of [dx, dy, dz]."""
    return F.array(*[F.array(*[F.lit(v) for v in o]) for o in _NEIGHBOUR_OFFSETS])


def _levels(first_km: float, growth: float) -> list[float]:
    """Cube sides in chord units, ending with one that spans the sphere."""
    sides, km = [], first_km
    while True:
        side = chord_for_km(km)
        if side >= 2.0 or km >= math.pi * EARTH_RADIUS_KM:
            sides.append(2.0)
            return sides
        sides.append(side)
        km *= growth


def _cube(prefix: str, side) -> F.Column:
    """The cube of the given side that a point of the unit sphere lies in."""
    return F.struct(*[F.floor(F.col(f"{prefix}{c}") / F.lit(side)).cast("long").alias(f"c{c}") for c in "xyz"])


def splits_needed(targets: DataFrame, side: float) -> int:
    """How often cubes of a side must be halved so that none holds more than ``FULLEST_CUBE`` targets."""
    splits = 0
    while splits < MOST_SPLITS:
        fullest = targets.groupBy(_cube("t", side / 2 ** splits)).count().agg(F.max("count")).first()[0]
        if fullest <= FULLEST_CUBE:
            break
        # stops lie on a surface, so a halving leaves a quarter or more of them in a cube
        splits += max(1, math.floor(math.log(fullest / FULLEST_CUBE, 4)))
    return min(splits, MOST_SPLITS)


def near_cubes(probes: DataFrame, targets: DataFrame, side: float, splits: int) -> DataFrame:
    """(latitude, longitude, cube): the cubes of ``side / 2^splits`` that may hold each point's nearest target.

    ``probes`` has each point with every cube of ``side`` to be searched.
    """
    gap, span = F.lit(0.0), F.lit(0.0)
    for c in "xyz":
        below, above = F.col(f"{c}_low") - F.col(f"q{c}"), F.col(f"q{c}") - F.col(f"{c}_high")
        gap = gap + F.pow(F.greatest(F.lit(0.0), below, above), 2)
        span = span + F.pow(F.least(below, above), 2)
    point = Window.partitionBy("latitude", "longitude")
    for split in range(splits + 1):
        parts = (targets.groupBy(_cube("t", side / 2 ** max(split - 1, 0)).alias("cube"), _cube("t", side / 2 ** split).alias("part"))
                 .agg(*[f(f"t{c}").alias(f"{c}_{name}") for c in "xyz" for f, name in ((F.min, "low"), (F.max, "high"))]))
        probes = (probes.join(parts, "cube")
                  .select("latitude", "longitude", "qx", "qy", "qz", F.col("part").alias("cube"),
                          F.sqrt(gap).alias("least"), F.sqrt(span).alias("most"))
                  .withColumn("reach", F.min("most").over(point))
                  .where(F.col("least") <= F.col("reach") + F.lit(_ROUNDING))
                  .drop("least", "most", "reach").checkpoint())
    return probes.select("latitude", "longitude", "cube")


def _no_rows(points: DataFrame) -> DataFrame:
    return points.limit(0).select(
        "latitude", "longitude", F.lit(None).cast("string").alias("nearest_naptanId"),
        F.lit(None).cast("long").alias("clusterAgglomerative"),
        F.lit(None).cast("double").alias("distance_km"))


def nearest_targets(points: DataFrame, targets: DataFrame,
                    first_level_km: float = FIRST_LEVEL_KM,
                    growth: float = LEVEL_GROWTH) -> DataFrame:
    """For each distinct (latitude, longitude) of ``points``, its nearest target.

    ``points`` needs usable ``latitude``/``longitude`` columns; ``targets`` needs
    ``naptanId``, ``latitude``, ``longitude`` and ``clusterAgglomerative``, all
    usable.  Returns latitude, longitude, nearest_naptanId,
    clusterAgglomerative and distance_km.  Ties go to the lowest target
    naptanId, then the lowest label.  No targets means no rows.
    """
    checkpoint_root(points.sparkSession)
    q = points.select("latitude", "longitude").distinct()
    qx, qy, qz = unit_vector("latitude", "longitude")
    q = q.select("latitude", "longitude", qx.alias("qx"), qy.alias("qy"), qz.alias("qz"))
    tx, ty, tz = unit_vector("t_lat", "t_lon")
    t = (targets.groupBy(F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon"))
         .agg(F.min(F.struct("naptanId", "clusterAgglomerative")).alias("first"))
         .select(F.col("first.naptanId").alias("t_naptanId"), "t_lat", "t_lon",
                 F.col("first.clusterAgglomerative").alias("t_label"), tx.alias("tx"), ty.alias("ty"), tz.alias("tz"))
         .checkpoint())
    n_targets = t.count()
    if n_targets == 0:
        return _no_rows(points)

    found: list[DataFrame] = []
    pending = q
    levels = _levels(first_level_km, growth)
    i, direct = 0, False
    while True:
        side = levels[i]
        probes = (pending
                  .withColumn("home", _cube("q", side)).withColumn("o", F.explode(neighbour_offsets()))
                  .select("latitude", "longitude", "qx", "qy", "qz",
                          F.struct(*[(F.col(f"home.c{c}") + F.col("o")[n]).alias(f"c{c}") for n, c in enumerate("xyz")])
                          .alias("cube")))
        splits = 0 if direct else splits_needed(t, side)
        if splits:
            probes = near_cubes(probes, t, side, splits)
        pairs = probes.join(t.withColumn("cube", _cube("t", side / 2 ** splits)), "cube")
        best = (pairs
                .select("latitude", "longitude",
                        F.struct(haversine_km("latitude", "longitude", "t_lat", "t_lon").alias("d"),
                                 F.col("t_naptanId").alias("id"),
                                 F.col("t_label").alias("label")).alias("c"))
                .groupBy("latitude", "longitude")
                .agg(F.min("c").alias("best")))
        if side >= 2.0:
            found.append(best)
            break
        # within the searched cubes; a small margin absorbs rounding
        limit_km = 2.0 * EARTH_RADIUS_KM * math.asin(side / 2.0) * (1.0 - 1e-9)
        accepted = best.where(F.col("best.d") <= F.lit(limit_km))
        found.append(accepted)
        pending = pending.join(accepted.select("latitude", "longitude"),
                               ["latitude", "longitude"], "left_anti").checkpoint()
        left = pending.count()
        if left == 0:
            break
        # few points left: compare them with every target (the last level);
        # otherwise widen the cubes
        direct = left * n_targets <= DIRECT_PAIRS_LIMIT
        i = len(levels) - 1 if direct else i + 1

    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select(
        "latitude", "longitude",
        F.col("best.id").alias("nearest_naptanId"),
        F.col("best.label").alias("clusterAgglomerative"),
        F.col("best.d").alias("distance_km"))


def attach_nearest(points: DataFrame, targets: DataFrame, **kwargs) -> DataFrame:
    """``points`` with nearest_naptanId, clusterAgglomerative and distance_km added.

    One output row per input row; points need usable coordinates.
    """
    nearest = nearest_targets(points, targets, **kwargs)
    return points.join(nearest, ["latitude", "longitude"], "inner")
