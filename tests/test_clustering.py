"""Clustering jobs against SQL statements and small sequential versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from busdensity.clustering import kmeans as km
from busdensity.clustering import ward as wd
from busdensity.clustering.dbscan import dbscan
from busdensity.plans import clustering as jobs
from busdensity.plans import clustering_sql as sql
from busdensity.sources.tables import LandedTables, read_stop_catalogue

from . import brute_force
from .conftest import data_dir
from .oracle import assert_same_rows

DBSCAN_CASES = [
    (jobs.dbscan_stops, sql.DBSCAN_STOPS_SQL),
    (jobs.dbscan_summary, sql.DBSCAN_SUMMARY_SQL),
    (jobs.cluster_sizes, sql.CLUSTER_SIZES_SQL),
    (jobs.select_clusters, sql.SELECT_CLUSTERS_SQL),
    (jobs.cluster_stops_dbscan, sql.CLUSTER_STOPS_DBSCAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", DBSCAN_CASES, ids=[c[0].__name__ for c in DBSCAN_CASES])
def test_dbscan_matches_sql(spark, scale, job, statement):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, statement)


def _stops(spark, rows):
    return spark.createDataFrame(rows, "naptanId string, latitude double, longitude double")


def test_dbscan_chain_on_one_meridian(spark):
    # core chain, one border point and one far point
    lats = [51.5, 51.5005, 51.501, 51.5015, 51.5044, 51.6]
    rows = [(f"P{i}", lat, -0.1) for i, lat in enumerate(lats)]
    got = {r["naptanId"]: (r["cluster"], r["role"])
           for r in dbscan(_stops(spark, rows)).collect()}
    assert [got[f"P{i}"][0] for i in range(6)] == [0, 0, 0, 0, 0, -1]
    assert got["P4"][1] == "border" and got["P5"][1] == "noise"


def test_dbscan_counts_repeated_rows_and_skips_bad_points(spark):
    rows = [("A", 51.5, -0.1)] * 4 + [("B", None, -0.1), ("C", float("nan"), 0.0), ("D", 0.0, 0.0)]
    got = dbscan(_stops(spark, rows)).collect()
    roles = sorted((r["naptanId"], r["role"]) for r in got)
    assert roles == [("A", "core")] * 4 + [("B", None), ("C", None), ("D", "noise")]


def _ward_vs_sequential(spark, rows):
    got = wd.ward(_stops(spark, rows)).where(F.col("latitude").isNotNull()).collect()
    got = sorted(got, key=lambda r: (r["naptanId"], r["latitude"], r["longitude"]))
    ids = [r["naptanId"] for r in got]
    want = brute_force.ward(ids, [r["latitude"] for r in got], [r["longitude"] for r in got])
    assert [r["clusterAgglomerative"] for r in got] == want


def test_ward_matches_sequential_on_catalogue(spark):
    cat = read_stop_catalogue(spark, LandedTables(data_dir("sf0.001")).stop_catalogue)
    rows = [tuple(r) for r in cat.select("naptanId", "latitude", "longitude")
            .where("latitude IS NOT NULL AND NOT isnan(latitude)").collect()]
    _ward_vs_sequential(spark, rows)


def test_ward_three_points_on_one_meridian(spark):
    rows = [("A", 51.50, -0.1), ("B", 51.52, -0.1), ("C", 51.56, -0.1)]
    got = {r["naptanId"]: r["clusterAgglomerative"] for r in wd.ward(_stops(spark, rows)).collect()}
    assert got == {"A": 0, "B": 0, "C": 1}


def test_ward_random_points(spark):
    rng = np.random.default_rng(7)
    pts = rng.normal([51.5, -0.1], [0.03, 0.05], size=(60, 2))
    rows = [(f"S{i:03d}", float(a), float(b)) for i, (a, b) in enumerate(pts)]
    rows += [rows[3], rows[3]]  # repeated stop rows
    _ward_vs_sequential(spark, rows)


def test_kmeans_is_a_fixed_point(spark):
    cat = read_stop_catalogue(spark, LandedTables(data_dir("sf0.01")).stop_catalogue)
    out = km.kmeans(cat, k=12).where(F.col("cluster_KMeans").isNotNull()).toPandas()
    assert out["cluster_KMeans"].nunique() == 12
    centres = out.groupby("cluster_KMeans")[["latitude", "longitude"]].mean()
    pts = out[["latitude", "longitude"]].to_numpy()
    d = ((pts[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(out)), centres.index.get_indexer(out["cluster_KMeans"])]
    assert np.all(own <= d.min(axis=1) + 1e-12)


def test_kmeans_elbow_k1_is_exact(spark):
    cat = read_stop_catalogue(spark, LandedTables(data_dir("sf0.01")).stop_catalogue)
    pdf = cat.where("latitude IS NOT NULL AND longitude IS NOT NULL "
                    "AND NOT isnan(latitude) AND NOT isnan(longitude)").toPandas()
    want = len(pdf) * (pdf.latitude.var(ddof=0) + pdf.longitude.var(ddof=0))
    got = km.kmeans_elbow(cat, ks=[1, 2]).orderBy("k").collect()
    assert got[0]["inertia"] == pytest.approx(want, rel=1e-9)
    assert got[1]["inertia"] < got[0]["inertia"]


def test_kmeans_inertia_is_near_the_least(spark):
    cat = read_stop_catalogue(spark, LandedTables(data_dir("sf0.01")).stop_catalogue)
    pts = cat.select("latitude", "longitude").toPandas().dropna().to_numpy()
    got = {r["k"]: r["inertia"] for r in km.kmeans_elbow(cat, ks=[4, 12, 10**6]).collect()}
    assert got[10**6] == 0
    for k in (4, 12):
        assert got[k] <= 1.1 * brute_force.least_inertia(pts, k, starts=25)


def test_kmeans_fits_share_their_passes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    points = spark.createDataFrame([(i, float(a), float(b), 1) for i, (a, b) in enumerate(rng.normal(size=(600, 2)))],
                                   "pid long, latitude double, longitude double, weight long")
    monkeypatch.setattr(km, "START_SAMPLE", 100)  # so that the passes over all points have work left
    read, one_pass = [], km._pass
    monkeypatch.setattr(km, "_pass", lambda *args: read.append(1) or one_pass(*args))

    def passes(ks):
        read.clear()
        km.fit_centres(points, ks, restarts=2)
        return len(read)

    assert passes([2, 3, 4]) == max(passes([k]) for k in (2, 3, 4)) > 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_grid_joins_are_equi_joins(spark):
    from busdensity.clustering.dbscan import in_cubes, near_cubes, neighbours
    from busdensity.clustering.points import weighted_points
    from busdensity.clustering.ward import _merge_round

    cat = read_stop_catalogue(spark, LandedTables(data_dir("sf0.01")).stop_catalogue)
    points = weighted_points(cat)
    clusters = points.select(F.col("pid").alias("cid"), F.col("weight").cast("double").alias("n"),
                             (F.radians("latitude") * F.col("weight")).alias("sx"),
                             (F.radians("longitude") * F.col("weight")).alias("sy"))
    placed = in_cubes(points, 0.35)
    pairs = neighbours(placed, near_cubes(placed.select("cube").distinct()), placed, "weight", 0.35)
    for df in (pairs, _merge_round(clusters, 0.001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_cluster_stops_builder_matches_each_method(spark):
    from busdensity.clustering.build import CLUSTERED_COLUMNS, cluster_stops

    cat = read_stop_catalogue(spark, LandedTables(data_dir("sf0.001")).stop_catalogue)
    key = ["naptanId", "latitude", "longitude"]
    direct = {
        "ward": wd.ward(cat).select(*key, F.col("clusterAgglomerative").alias("want")),
        "dbscan": dbscan(cat).select(*key, F.col("cluster").alias("want")),
    }
    for method, want in direct.items():
        got = cluster_stops(cat, method)
        assert got.columns == CLUSTERED_COLUMNS
        pairs = {tuple(r[:3]): r[3] for r in got.select(*key, "clusterAgglomerative").collect()}
        assert pairs == {tuple(r[:3]): r[3] for r in want.collect()}
    km_rows = cluster_stops(cat, "kmeans", k=5).where(F.col("clusterAgglomerative").isNotNull())
    assert km_rows.select("clusterAgglomerative").distinct().count() == 5
    with pytest.raises(ValueError):
        cluster_stops(cat, "spectral")
