"""k-means of stops on raw latitude/longitude degrees (Euclidean, unscaled).

The distinct points are weighted by their catalogue rows, which is the same
objective as clustering every row, and guarantees that equal points share a label.
Stop coordinates are tightly grouped, so single starts often settle in poor local
optima.  Therefore every k is fitted from several starts and the least inertia wins.

All fits advance together: one pass over the points assigns each point to its
nearest centre in every unsettled fit and returns one row of sums per centre, so the
number of passes is that of the slowest fit, however many there are.  Starts come
from a bounded sample of points; every pass reads all of them, until no centre
moves.  The result is a fixed point: every point is labelled with its nearest
centre and every centre is the mean of its points.  When k is at least the number
of distinct points, each point is its own cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.clustering.points import labels_to_rows, weighted_points
from busdensity.functions.geo import usable_point

DEFAULT_K = 150
DEFAULT_SEED = 42
# Independent starts per k.
RESTARTS = 8
# Points that starts are chosen from, or this many for each cluster if that is more.
START_SAMPLE = 10_000
START_SAMPLE_PER_CLUSTER = 20
# A centre that moves by no more than this many degrees stands still.
STILL = 1e-10
# Points compared with the centres of a fit at once; bounds a task's memory.
BLOCK = 4096

_SUMS = "fit INT, label INT, weight DOUBLE, latitude DOUBLE, longitude DOUBLE, cost DOUBLE, far STRUCT<d: DOUBLE, latitude: DOUBLE, longitude: DOUBLE>"


def _nearest(xy: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label of the nearest centre and squared distance to it, for every point."""
    labels, distances = np.empty(len(xy), dtype=np.int64), np.empty(len(xy))
    for at in range(0, len(xy), BLOCK):
        part = slice(at, at + BLOCK)
        d = ((xy[part, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        labels[part] = d.argmin(axis=1)
        distances[part] = d.min(axis=1)
    return labels, distances


def _spread_start(xy: np.ndarray, weight: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centres drawn far apart (k-means++) and settled on the sample."""
    rng = np.random.default_rng(seed)
    centres = np.empty((k, 2))
    centres[0] = xy[rng.choice(len(xy), p=weight / weight.sum())]
    gap = ((xy - centres[0]) ** 2).sum(axis=1)
    for i in range(1, k):
        chance = gap * weight
        centres[i] = xy[rng.choice(len(xy), p=chance / chance.sum())]
        gap = np.minimum(gap, ((xy - centres[i]) ** 2).sum(axis=1))
    while True:
        labels, _ = _nearest(xy, centres)
        total = np.bincount(labels, weight, k)
        held = total > 0
        moved = centres.copy()
        for axis in (0, 1):
            moved[held, axis] = np.bincount(labels, weight * xy[:, axis], k)[held] / total[held]
        if np.abs(moved - centres).max() <= STILL:
            return moved
        centres = moved


def _starts(points: DataFrame, fits: list[tuple[int, int]]) -> dict[int, np.ndarray]:
    """First centres of every (k, seed), each worked out by a task of its own."""
    size = max(START_SAMPLE, START_SAMPLE_PER_CLUSTER * max(k for k, _ in fits))
    sample = points.orderBy(F.xxhash64("latitude", "longitude"), "pid").limit(size).select("latitude", "longitude", "weight").toPandas()
    xy, weight = sample[["latitude", "longitude"]].to_numpy(float), sample["weight"].to_numpy(float)

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fit in batch["id"]:
                yield pd.DataFrame({"fit": [fit], "centres": [_spread_start(xy, weight, *fits[fit]).ravel()]})

    found = points.sparkSession.range(0, len(fits), 1, len(fits)).mapInPandas(start, "fit LONG, centres ARRAY<DOUBLE>")
    return {r["fit"]: np.array(r["centres"]).reshape(-1, 2) for r in found.collect()}


def _pass(points: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, list]:
    """One reading of all points: for every fit, the sums over the points of each centre."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            xy, weight = batch[["latitude", "longitude"]].to_numpy(float), batch["weight"].to_numpy(float)
            for fit, at in centres.items():
                labels, gaps = _nearest(xy, at)
                rows = pd.DataFrame({"label": labels, "weight": weight, "latitude": weight * xy[:, 0],
                                     "longitude": weight * xy[:, 1], "cost": weight * gaps})
                sums = rows.groupby("label").sum().reset_index()
                farthest = pd.Series(gaps).groupby(labels).idxmax().to_numpy()
                sums["far"] = [{"d": gaps[i], "latitude": xy[i, 0], "longitude": xy[i, 1]} for i in farthest]
                sums.insert(0, "fit", fit)
                yield sums

    totals = (points.select("latitude", "longitude", "weight").mapInPandas(assign, _SUMS).groupBy("fit", "label")
              .agg(*[F.sum(c).alias(c) for c in ("weight", "latitude", "longitude", "cost")], F.max("far").alias("far")))
    found: dict[int, list] = {fit: [] for fit in centres}
    for row in totals.collect():  # one row per centre
        found[row["fit"]].append(row)
    return found


def _moved(centres: np.ndarray, sums: list) -> np.ndarray:
    """Each centre at the mean of its points; one that has lost all its points goes to a point far from its own centre."""
    moved = np.full_like(centres, np.nan)
    for row in sums:
        moved[row["label"]] = row["latitude"] / row["weight"], row["longitude"] / row["weight"]
    far = sorted((r["far"] for r in sums), reverse=True)
    for label, point in zip(np.flatnonzero(np.isnan(moved[:, 0])), far):
        moved[label] = point["latitude"], point["longitude"]
    # more centres were lost than are left: the rest wait for the next pass
    return np.where(np.isnan(moved), centres, moved)


def fit_centres(points: DataFrame, ks: list[int], seed: int = DEFAULT_SEED, restarts: int = RESTARTS) -> dict[int, tuple[float, np.ndarray]]:
    """(inertia, centres) of the best fit for every k; each k must be below the number of ``points``."""
    fits = [(k, seed + r) for k in ks for r in range(restarts)]
    if not fits:
        return {}
    moving, best = _starts(points, fits), {}
    while moving:
        for fit, sums in _pass(points, moving).items():
            before, moving[fit] = moving[fit], _moved(moving[fit], sums)
            if len(sums) == len(before) and np.abs(moving[fit] - before).max() <= STILL:
                k, cost = fits[fit][0], sum(r["cost"] for r in sums)
                if k not in best or cost < best[k][0]:
                    best[k] = cost, before
                del moving[fit]
    return best


def _fit(points: DataFrame, k: int, seed: int, restarts: int = RESTARTS) -> DataFrame:
    """(latitude, longitude, label) of each weighted point for ``k`` clusters."""
    if k >= points.count():
        return points.select("latitude", "longitude", F.col("pid").cast("int").alias("label"))
    _, centres = fit_centres(points, [k], seed, restarts)[k]

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(label=_nearest(batch[["latitude", "longitude"]].to_numpy(float), centres)[0])

    return points.select("latitude", "longitude").mapInPandas(label, "latitude DOUBLE, longitude DOUBLE, label INT").checkpoint()


def kmeans(stops: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """``cluster_KMeans`` for every stop row (null without usable coordinates)."""
    points = weighted_points(stops)
    labels = _fit(points, k, seed).withColumnRenamed("label", "cluster_KMeans")
    return labels_to_rows(stops, labels, ["cluster_KMeans"])


def kmeans_elbow(stops: DataFrame, ks=range(1, 21), seed: int = DEFAULT_SEED,
                 restarts: int = RESTARTS) -> DataFrame:
    """(k, inertia) for each k, all fitted in the same passes over the points.

    k = 1 is exact: n times the sum of the population variances; k at or above the
    number of distinct points gives 0.
    """
    points = weighted_points(stops)
    distinct = points.count()
    fitted = fit_centres(points, [k for k in ks if 1 < k < distinct], seed, restarts)
    inertia = {k: float(cost) for k, (cost, _) in fitted.items()}
    if 1 in ks:
        usable = stops.where(usable_point("latitude", "longitude"))
        inertia[1] = usable.select(F.count(F.lit(1)) * (F.var_pop("latitude") + F.var_pop("longitude"))).first()[0] or 0.0
    return stops.sparkSession.createDataFrame([(int(k), inertia.get(k, 0.0)) for k in ks], "k INT, inertia DOUBLE")
