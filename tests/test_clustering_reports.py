"""Ward reports and the re-clustered density against independent computations."""

import duckdb
import numpy as np
import pytest

from busdensity.plans import catalogue as catalogue_jobs
from busdensity.plans import clustering as jobs
from busdensity.plans import snapshot_sql
from busdensity.plans import streams

from .brute_force import R
from .conftest import data_dir
from .oracle import TABLES, _close, _norm


@pytest.fixture(scope="module")
def ward_rows(spark):
    return jobs.ward_stops(spark, data_dir("sf0.01")).toPandas()


def _radii(ward):
    w = ward[ward.clusterAgglomerative.notna()]
    out = {}
    for label, g in w.groupby("clusterAgglomerative"):
        if len(g) < 2:
            continue
        clat, clon = g.latitude.mean(), g.longitude.mean()
        p1, l1, p2, l2 = map(np.radians, (g.latitude, g.longitude, clat, clon))
        a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
        out[int(label)] = (len(g), float(np.mean(2 * R * np.arcsin(np.sqrt(np.minimum(1, a))))))
    return out


def test_radii_and_summary(spark, ward_rows):
    want = _radii(ward_rows)
    got = {r["clusterAgglomerative"]: (r["stops"], r["radius_km"])
           for r in jobs.cluster_radii(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], rel=1e-9)
    s = jobs.radius_summary(spark, data_dir("sf0.01")).first()
    vals = [v for _, v in want.values()]
    assert s["mean_km"] == round(float(np.mean(vals)), 2)
    assert (s["max_km"], s["min_km"]) == (round(max(vals), 2), round(min(vals), 2))


def test_label_counts(spark, ward_rows):
    folder = data_dir("sf0.01")
    row = jobs.cluster_label_counts(spark, folder).first()
    assert row["ward_labels"] == ward_rows.clusterAgglomerative.dropna().nunique()
    assert row["dbscan_labels"] == jobs.dbscan_stops(spark, folder).select("cluster").distinct() \
        .where("cluster IS NOT NULL").count()
    assert row["kmeans_labels"] == 150


def test_density_after_reclustering_matches_sql_over_the_new_table(spark, scratch):
    folder = data_dir("sf0.01")
    got = [tuple(r) for r in jobs.density_after_reclustering(spark, folder).collect()]
    table = jobs.cluster_stops_ward(spark, folder).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        if name != "clustered_stops":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.register("ward_table", table)
    con.execute("CREATE VIEW clustered_stops AS SELECT naptanId, commonName, latitude, longitude, "
                "CAST(clusterAgglomerative AS BIGINT) AS clusterAgglomerative FROM ward_table "
                "WHERE clusterAgglomerative IS NOT NULL")
    want = con.execute(snapshot_sql.BUS_DENSITY_SQL).fetchall()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(_norm(a), _norm(b)) for a, b in zip(g, w)), (g, w)


def test_stream_discovery_equals_batch_run(spark):
    folder = data_dir("sf0.01")
    log = streams.stream_stop_discovery(spark, folder)
    batch = catalogue_jobs.discover_stops(spark, folder)
    cols = ["naptanId", "status", "stored", "commonName", "latitude", "longitude"]
    assert sorted(map(tuple, log.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, batch.select(*cols).collect()), key=repr)
