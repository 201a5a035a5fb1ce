"""Ward agglomerative clustering of stops, cut at a merge cost.

Points are (latitude, longitude) in radians with Euclidean distance.  The
cost of merging clusters of sizes a and b is sqrt(2ab / (a + b)) times the
distance between their centroids, and merging goes on while the least cost is
below the threshold.

Ward linkage is reducible, so merging every pair of mutual nearest clusters at
once gives the same clusters as merging one cheapest pair at a time (ties
aside), and all merges under a bound can be made before any above it.  Bounds
follow the density of what is left: each is the greatest, up to the threshold,
at which clusters have few others to be compared with, and at least twice the
one before.  A pair under the bound is found by a grid join.  Merging large
clusters costs more than their distance, so their grids are finer: where both
have at least 4^k members, a pair under ``r`` lies within ``r / 2^k``.  Together
this keeps the pairs compared in line with the number of stops, however
densely they stand.  Each round is written and read back.  Clusters are numbered
from 0 in order of their lowest member naptanId, then latitude, then longitude.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.clustering.points import labels_to_rows, weighted_points
from busdensity.operators.components import rewritten
from busdensity.operators.ranking import number_rows
from busdensity.session import checkpoint_root, new_run_folder

DEFAULT_THRESHOLD = 0.001
# Clusters that share a grid cell with one, on average, up to which a bound is taken.
CROWD = 100
# Most times that the threshold is halved for the first bound: down to about a centimetre.
MOST_HALVINGS = 20

_OFFSETS_2D = list(product((-1, 0, 1), repeat=2))


def _cost(n1, n2, dx, dy):
    return F.sqrt(2.0 * n1 * n2 / (n1 + n2)) * F.sqrt(dx * dx + dy * dy)


def _centres(clusters: DataFrame) -> DataFrame:
    """(cid, n, x, y, size): centroids, and k for clusters of 4^k to 4^(k+1) - 1 members."""
    return clusters.select("cid", "n", (F.col("sx") / F.col("n")).alias("x"), (F.col("sy") / F.col("n")).alias("y"),
                           F.floor(F.log2("n") / 2).cast("int").alias("size"))


def _cell(bound, grid) -> list:
    """Cell of a centroid on the grid for pairs under ``bound`` whose smaller cluster has size ``grid``."""
    side = bound * (1.0 + 1e-9) / F.pow(F.lit(2.0), grid)
    return [F.floor(F.col(c) / side).cast("long").alias(g) for c, g in (("x", "gx"), ("y", "gy"))]


def compared_pairs(clusters: DataFrame, bound: float) -> DataFrame:
    """(cid, cid2, cost): every two clusters near enough to cost less than ``bound``, once, and some that cost more."""
    centres = _centres(clusters)
    larger = (centres.withColumn("grid", F.explode(F.sequence(F.lit(0), "size")))
              .select("*", *_cell(F.lit(bound), F.col("grid"))))
    smaller = centres.select(
        F.col("cid").alias("cid2"), F.col("n").alias("n2"), F.col("x").alias("x2"), F.col("y").alias("y2"),
        F.col("size").alias("grid"), *_cell(F.lit(bound), F.col("size")),
        F.explode(F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in _OFFSETS_2D])).alias("o")).select(
        "cid2", "n2", "x2", "y2", "grid",
        (F.col("gx") + F.col("o")[0]).alias("gx"), (F.col("gy") + F.col("o")[1]).alias("gy"))
    return (larger.join(smaller, ["grid", "gx", "gy"])
            .where((F.col("size") > F.col("grid")) | (F.col("cid") < F.col("cid2")))
            .select("cid", "cid2", _cost(F.col("n"), F.col("n2"), F.col("x") - F.col("x2"),
                                         F.col("y") - F.col("y2")).alias("cost")))


def _merge_round(clusters: DataFrame, bound: float) -> DataFrame:
    """Mutual nearest pairs (keep, gone) among clusters whose merge costs < ``bound``."""
    nearest = (compared_pairs(clusters, bound).where(F.col("cost") < F.lit(bound))
               .select(F.explode(F.array(F.struct("cid", "cost", F.col("cid2").alias("nn")),
                                         F.struct(F.col("cid2").alias("cid"), "cost", F.col("cid").alias("nn"))))
                       .alias("p")).select("p.*")
               .groupBy("cid").agg(F.min(F.struct("cost", "nn")).alias("best"))
               .select("cid", F.col("best.nn").alias("nn")))
    back = nearest.select(F.col("cid").alias("nn"), F.col("nn").alias("nn_of_nn"))
    mutual = (nearest.join(back, "nn")
              .where((F.col("nn_of_nn") == F.col("cid")) & (F.col("cid") < F.col("nn"))))
    return mutual.select(F.col("cid").alias("keep"), F.col("nn").alias("gone"))


def halvings_for(clusters: DataFrame, threshold: float, most: int = MOST_HALVINGS) -> int:
    """How often to halve the threshold, ``most`` times at most, for a bound that leaves cells uncrowded."""
    if most == 0:
        return 0
    met = (_centres(clusters)
           .withColumn("halvings", F.explode(F.sequence(F.lit(0), F.lit(most))))
           .withColumn("grid", F.explode(F.sequence(F.lit(0), "size")))
           .select("halvings", "grid", "size", *_cell(F.lit(threshold) / F.pow(F.lit(2.0), "halvings"), F.col("grid")))
           .groupBy("halvings", "grid", "gx", "gy")
           .agg(F.count(F.lit(1)).alias("larger"), F.count_if(F.col("size") == F.col("grid")).alias("smaller"))
           .groupBy("halvings").agg(F.sum(F.col("larger").cast("double") * F.col("smaller")).alias("pairs"),
                                    F.sum("smaller").alias("clusters")))
    free = met.where(F.col("pairs") <= CROWD * F.col("clusters")).agg(F.min("halvings")).first()[0]
    return most if free is None else free


def ward_points(points: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Cluster label of each weighted point: latitude, longitude, clusterAgglomerative."""
    checkpoint_root(points.sparkSession)
    rad = points.select("pid", "latitude", "longitude", "weight",
                        F.radians("latitude").alias("rx"), F.radians("longitude").alias("ry"))
    # cluster ids are the least member pid; pids follow the label order
    # every round's tables are written and read back, which keeps the size
    # estimates that the joins are planned from true over any number of rounds
    folder = new_run_folder(points.sparkSession, "ward")
    count = F.count(F.lit(1)).alias("rows")
    members = rad.select("pid", F.col("pid").alias("cid")).checkpoint()
    clusters = rad.select(F.col("pid").alias("cid"), F.col("weight").cast("double").alias("n"),
                          (F.col("rx") * F.col("weight")).alias("sx"),
                          (F.col("ry") * F.col("weight")).alias("sy")).checkpoint()
    rounds = 0
    halvings = MOST_HALVINGS + 1
    while halvings:
        halvings = halvings_for(clusters, threshold, halvings - 1)
        bound = threshold / 2 ** halvings
        while True:
            rounds += 1
            merges, seen = rewritten(_merge_round(clusters, bound), f"{folder}/merges-{rounds}", count)
            if not seen["rows"]:
                break
            remap = merges.select(F.col("gone").alias("cid"), F.col("keep").alias("new_cid"))
            members, _ = rewritten(
                members.join(remap, "cid", "left").select("pid", F.coalesce("new_cid", "cid").alias("cid")),
                f"{folder}/members-{rounds}", count)
            clusters, _ = rewritten(
                clusters.join(remap, "cid", "left")
                .select(F.coalesce("new_cid", "cid").alias("cid"), "n", "sx", "sy")
                .groupBy("cid").agg(F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy")),
                f"{folder}/clusters-{rounds}", count)
    numbered = number_rows(clusters.select("cid"), [F.col("cid").asc()], "clusterAgglomerative")
    return (members.join(numbered, "cid").join(rad, "pid")
            .select("latitude", "longitude", "clusterAgglomerative"))


def ward(stops: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Ward labels for every stop row as ``clusterAgglomerative`` (null without coordinates)."""
    points = weighted_points(stops)
    labels = ward_points(points, threshold)
    return labels_to_rows(stops, labels, ["clusterAgglomerative"])
