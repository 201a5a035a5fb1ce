"""DBSCAN of stops by great-circle distance.

Points live on the unit sphere and are dealt into cubes so small that any two
points of a cube are neighbours.  A cube with ``min_samples`` catalogue rows
holds core points only, so neighbours are counted just for the few points of
the other cubes.  The core points of a cube belong together, so clusters are
connected components of cubes, not of stops: two cubes are linked when they
hold core points within ``eps_km``.  That is told from the extent of their
points where it can be; where it can't, few points are compared one by one and
many are first split into smaller boxes.  No list of all neighbours is made.

A border point takes the least label among the clusters of its core
neighbours; everything else is noise (-1).  Clusters are numbered from 0 in
order of their lowest core naptanId, then latitude, then longitude.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busdensity.clustering.points import labels_to_rows, weighted_points
from busdensity.functions.geo import chord_for_km, haversine_km, unit_vector
from busdensity.operators.components import connected_components
from busdensity.operators.ranking import number_rows
from busdensity.session import checkpoint_root

DEFAULT_EPS_KM = 0.35
DEFAULT_MIN_SAMPLES = 4
# Two boxes with more pairs of points than this are split before points are compared.
FEW_PAIRS = 1024
# Boxes are halved at most this often; by then they are smaller than a millimetre.
MOST_SPLITS = 20
_AXES = ("x", "y", "z")


def _box(side: float) -> Column:
    """The cube of the given side that a point lies in."""
    return F.struct(*[F.floor(F.col(c) / F.lit(side)).cast("long").alias(c) for c in _AXES])


def _cube_side(eps_km: float) -> float:
    """The greatest side of a cube whose corners are within ``eps_km``."""
    return chord_for_km(eps_km) / math.sqrt(3.0) * (1.0 - 1e-6)


def in_cubes(points: DataFrame, eps_km: float) -> DataFrame:
    """``points`` with their place on the unit sphere (x, y, z) and their cube."""
    placed = points.select("pid", "latitude", "longitude", "weight",
                           *[v.alias(c) for v, c in zip(unit_vector("latitude", "longitude"), _AXES)])
    return placed.withColumn("cube", _box(_cube_side(eps_km)))


def near_cubes(cubes: DataFrame) -> DataFrame:
    """(cube, other): occupied cubes that may hold neighbours of each other, each with itself too."""
    steps = F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(o, _AXES)]) for o in product(range(-2, 3), repeat=3)])
    around = cubes.select("cube", F.explode(steps).alias("step")).select(
        "cube", F.struct(*[(F.col(f"cube.{c}") + F.col(f"step.{c}")).alias(c) for c in _AXES]).alias("other"))
    return around.join(cubes.select(F.col("cube").alias("other")), "other").select("cube", "other")


def neighbours(points: DataFrame, near: DataFrame, others: DataFrame, value: str, eps_km: float) -> DataFrame:
    """(pid, value): for each of ``points``, ``value`` of each of ``others`` within ``eps_km``."""
    others = others.select(F.col("cube").alias("other"), F.col("latitude").alias("o_lat"),
                           F.col("longitude").alias("o_lon"), F.col(value).alias("value"))
    return (points.select("pid", "cube", "latitude", "longitude").join(near, "cube").join(others, "other")
            .where(haversine_km("latitude", "longitude", "o_lat", "o_lon") <= F.lit(eps_km))
            .select("pid", "value"))


def _extents(core: DataFrame, level: int, side: float) -> DataFrame:
    """Boxes of a level with the box above each, their number of points and the extent of these."""
    return (core.select("cid", *_AXES, _box(side / 2 ** max(level - 1, 0)).alias("above"), _box(side / 2 ** level).alias("box"))
            .groupBy("cid", "above", "box")
            .agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{c}_{name}") for c in _AXES
                                                 for f, name in ((F.min, "low"), (F.max, "high"))]))


def _side_of_pair(boxes: DataFrame, name: str) -> DataFrame:
    return boxes.select(F.col("cid").alias(name), F.col("above").alias(f"{name}_above"), F.col("box").alias(f"{name}_box"),
                        F.struct("n", *[f"{c}_{end}" for c in _AXES for end in ("low", "high")]).alias(f"{name}_extent"))


def linked_cubes(core: DataFrame, pairs: DataFrame, eps_km: float) -> DataFrame:
    """The ``pairs`` (one, two) of cubes that hold core points within ``eps_km`` of each other.

    ``core`` has the core points with their cube as ``cid``.
    """
    side, chord = _cube_side(eps_km), chord_for_km(eps_km)
    gap, span = F.lit(0.0), F.lit(0.0)
    for c in _AXES:
        ends = (F.col(f"two_extent.{c}_low") - F.col(f"one_extent.{c}_high"),
                F.col(f"one_extent.{c}_low") - F.col(f"two_extent.{c}_high"))
        gap = gap + F.pow(F.greatest(F.lit(0.0), *ends), 2)
        span = span + F.pow(F.least(*ends), 2)
    found, level = None, 0
    while True:
        boxes = _extents(core, level, side)
        one, two = _side_of_pair(boxes, "one"), _side_of_pair(boxes, "two")
        on = (["one"], ["two"]) if level == 0 else (["one", "one_above"], ["two", "two_above"])
        few = F.lit(True) if level == MOST_SPLITS else F.col("one_extent.n") * F.col("two_extent.n") <= FEW_PAIRS
        met = (pairs.join(one, on[0]).join(two, on[1]).where(gap <= (chord * (1.0 + 1e-9)) ** 2)
               .select("one", "two", "one_box", "two_box",
                       F.when(span <= (chord * (1.0 - 1e-9)) ** 2, "linked").when(few, "few").otherwise("many").alias("state"))
               .checkpoint())
        points = core.select("cid", "latitude", "longitude", _box(side / 2 ** level).alias("box"))
        compared = (met.where(F.col("state") == "few")
                    .join(points.toDF("one", "latitude", "longitude", "one_box"), ["one", "one_box"])
                    .join(points.toDF("two", "o_lat", "o_lon", "two_box"), ["two", "two_box"])
                    .where(haversine_km("latitude", "longitude", "o_lat", "o_lon") <= F.lit(eps_km)))
        links = (met.where(F.col("state") == "linked").select("one", "two").union(compared.select("one", "two"))
                 .distinct().checkpoint())
        found = links if found is None else found.union(links)
        pairs = (met.where(F.col("state") == "many").join(links, ["one", "two"], "left_anti")
                 .select("one", "two", F.col("one_box").alias("one_above"), F.col("two_box").alias("two_above")))
        if pairs.isEmpty():
            return found
        level += 1


def dbscan_points(points: DataFrame, eps_km: float = DEFAULT_EPS_KM,
                  min_samples: int = DEFAULT_MIN_SAMPLES) -> DataFrame:
    """Cluster and role of each weighted point: latitude, longitude, cluster, role."""
    checkpoint_root(points.sparkSession)
    placed = in_cubes(points, eps_km)
    cubes = placed.groupBy("cube").agg(F.sum("weight").alias("rows")).checkpoint()
    near = near_cubes(cubes).checkpoint()
    placed = placed.join(cubes, "cube").withColumn("full", F.col("rows") >= F.lit(min_samples)).checkpoint()
    counts = (neighbours(placed.where(~F.col("full")), near, placed, "weight", eps_km)
              .groupBy("pid").agg(F.sum("value").alias("neighbours")))
    marked = (placed.join(counts, "pid", "left")
              .withColumn("core", F.col("full") | (F.col("neighbours") >= F.lit(min_samples))).checkpoint())
    # a cube goes by its least core pid; pids follow (lowest naptanId, latitude,
    # longitude), so the order of the roots is that of the clusters
    core_cubes = marked.where("core").groupBy("cube").agg(F.min("pid").alias("cid")).checkpoint()
    core = marked.where("core").join(core_cubes, "cube")
    pairs = (near.join(core_cubes.toDF("cube", "one"), "cube").join(core_cubes.toDF("other", "two"), "other")
             .where(F.col("one") < F.col("two")).select("one", "two"))
    linked = connected_components(linked_cubes(core, pairs, eps_km)).withColumnRenamed("node", "cid")
    roots = core_cubes.join(linked, "cid", "left").select("cube", F.coalesce("root", "cid").alias("root")).checkpoint()
    numbered = number_rows(roots.select("root").distinct(), [F.col("root").asc()], "cluster")
    labels = roots.join(numbered, "root").select("cube", "cluster").checkpoint()
    border = (neighbours(marked.where(~F.col("core")), near, marked.where("core").join(labels, "cube"), "cluster", eps_km)
              .groupBy("pid").agg(F.min("value").alias("border_cluster")))
    return (marked.join(labels, "cube", "left").join(border, "pid", "left")
            .select("latitude", "longitude",
                    F.when(F.col("core"), F.col("cluster"))
                    .otherwise(F.coalesce("border_cluster", F.lit(-1))).cast("long").alias("cluster"),
                    F.when(F.col("core"), F.lit("core"))
                    .when(F.col("border_cluster").isNotNull(), F.lit("border"))
                    .otherwise(F.lit("noise")).alias("role")))


def dbscan(stops: DataFrame, eps_km: float = DEFAULT_EPS_KM,
           min_samples: int = DEFAULT_MIN_SAMPLES) -> DataFrame:
    """DBSCAN labels for every stop row: naptanId, latitude, longitude, cluster, role.

    ``stops`` needs naptanId, latitude and longitude; extra columns are kept.
    """
    points = weighted_points(stops)
    labels = dbscan_points(points, eps_km, min_samples)
    return labels_to_rows(stops, labels, ["cluster", "role"])
