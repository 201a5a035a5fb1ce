"""Column expressions and density rules on small built rows (all made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from busdensity import schemas
from busdensity.functions.colors import density_color, name_color, name_hash
from busdensity.functions.geo import haversine_km
from busdensity.functions.times import instant_from_parts, wall_clock
from busdensity.operators import catalogue as cat
from busdensity.operators import density as dens


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_one_degree_of_latitude(spark):
    v = _one(spark, haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double",
             (51.0, 0.0, 52.0, 0.0))
    assert v == pytest.approx(111.19508, abs=1e-5)
    assert _one(spark, haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double",
                (None, 0.0, 52.0, 0.0)) is None


def test_clocks_going_back_repeat_the_wall_time(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 10, 26, 0, 30),), (dt.datetime(2025, 10, 26, 1, 30),)],
                               "ts timestamp")
    assert [r["v"] for r in df.select(wall_clock("ts").alias("v")).collect()] == \
        [dt.datetime(2025, 10, 26, 1, 30)] * 2


def test_wall_clock_ignores_session_zone(spark):
    row = spark.createDataFrame([(dt.datetime(2025, 7, 12, 11, 57, 0, 900000),)], "ts timestamp")
    before = row.select(wall_clock("ts").alias("v")).first()["v"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = row.select(wall_clock("ts").alias("v")).first()["v"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_colours(spark):
    got = [r["c"] for r in spark.createDataFrame([(0.25,), (0.75,), (0.0,), (1.0,), (0.5,)], "x double")
           .select(density_color("x").alias("c")).collect()]
    assert got == [[64, 64, 191, 180], [191, 64, 64, 180], [0, 0, 255, 180], [255, 0, 0, 180],
                   [128, 128, 128, 180]]
    assert _one(spark, name_hash("n"), "n string", ("Marble Arch Station",)) == 3104363896
    h = 3104363896
    assert _one(spark, name_color("n"), "n string", ("Marble Arch Station",)) == \
        [h % 255, 3 * h % 255, 7 * h % 255]


def test_partition_times(spark):
    df = spark.createDataFrame([("2025", "9", "08", "1", "04"), ("2025", "02", "30", "00", "00"),
                                (None, "01", "01", "00", "00"), ("2025", "13", "01", "00", "00")],
                               "y string, mo string, d string, h string, mi string")
    got = [r["t"] for r in df.select(instant_from_parts("y", "mo", "d", "h", "mi").alias("t")).collect()]
    assert got == [dt.datetime(2025, 9, 8, 1, 4), None, None, None]


def _snapshot(spark, rows):
    full = [(v, f"S{c}", t, 51.5 + c, -0.1, c, dt.datetime(2025, 1, 1)) for v, c, t in rows]
    return spark.createDataFrame(full, schemas.SNAPSHOT)


def test_density_rules(spark):
    snap = _snapshot(spark, [("V1", 1, 600), ("V1", 1, 30), ("v1", 1, 30), ("V2", 2, 601),
                             (None, 3, 10), ("V3", 4, None), ("V4", 5, -30)])
    got = {r["clusterAgglomerative"]: r["buses_approaching"] for r in dens.bus_density(snap).collect()}
    # inclusive horizon, case counts, null vehicles give 0, null times are outside
    assert got == {1: 2, 3: 0, 5: 1}


def test_equal_counts_scale_to_zero_and_empty_gives_nothing(spark):
    snap = _snapshot(spark, [("V1", 1, 10), ("V2", 2, 10)])
    assert [r["density_norm"] for r in dens.bus_density(snap).collect()] == [0.0, 0.0]
    assert dens.bus_density(snap.limit(0)).count() == 0
    with pytest.raises(ValueError):
        dens.bus_density(snap, minutes=0)


def test_approximate_counts_are_capped_by_rows(spark):
    snap = _snapshot(spark, [(f"V{i}", 1 + i % 3, 10) for i in range(300)])
    exact = {r[0]: r[1] for r in dens.bus_density(snap).collect()}
    approx = {r[0]: r[1] for r in dens.bus_density(snap, approximate=True).collect()}
    for k, c in exact.items():
        assert abs(approx[k] - c) <= 0.05 * c and approx[k] <= 100


def test_drop_ambiguous_is_not_deduplication(spark):
    rows = [("a", "x", 1.0, 1.0), ("a", "x", 1.0, 1.0), ("b", "y", 2.0, 2.0), (" b", "y", 2.0, 2.0),
            (None, "n", 0.0, 0.0), (None, "m", 0.0, 0.0)]
    df = spark.createDataFrame(rows, schemas.STOPS)
    assert sorted(r["naptanId"] for r in cat.drop_ambiguous_stops(df).collect()) == [" b", "b"]


def test_density_ignores_partitioning(spark):
    rows = [(f"V{i % 37}", i % 11, (i * 53) % 1500) for i in range(600)]
    snap = _snapshot(spark, rows)
    want = [tuple(r) for r in dens.bus_density(snap).collect()]
    for parts in (1, 7, 23):
        got = [tuple(r) for r in dens.bus_density(snap.repartition(parts)).collect()]
        assert [g[:2] + g[4:] for g in got] == [w[:2] + w[4:] for w in want]
        assert all(g[2] == pytest.approx(w[2]) and g[3] == pytest.approx(w[3])
                   for g, w in zip(got, want))
    sweep = dens.horizon_sweep(snap)
    assert sorted(map(tuple, sweep.collect())) == sorted(map(tuple, dens.horizon_sweep(snap.repartition(5)).collect()))


def test_cluster_sizing():
    from busdensity.session import cluster_conf
    assert cluster_conf(8, 45 * 2**20)["spark.sql.shuffle.partitions"] == "24"
    assert cluster_conf(8000, 5 * 2**40)["spark.sql.shuffle.partitions"] == str(-(-5 * 2**40 // (200 * 2**20)))
