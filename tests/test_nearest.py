"""The grid search for the nearest labelled stop equals brute force."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from busdensity.operators import nearest

from .brute_force import haversine_matrix


def _brute(points, targets):
    out = {}
    for i, (la, lo) in enumerate(points):
        lat = np.concatenate([[la], [t[1] for t in targets]])
        lon = np.concatenate([[lo], [t[2] for t in targets]])
        d = haversine_matrix(lat, lon)[0, 1:]
        best = min(range(len(targets)), key=lambda j: (d[j], targets[j][0], targets[j][3]))
        out[(la, lo)] = (targets[best][0], targets[best][3], d[best])
    return out


def _run(spark, points, targets, **kw):
    p = spark.createDataFrame(points, "latitude double, longitude double")
    t = spark.createDataFrame(targets, "naptanId string, latitude double, longitude double, "
                                       "clusterAgglomerative long")
    got = nearest.nearest_targets(p, t, **kw).collect()
    return {(r["latitude"], r["longitude"]): (r["nearest_naptanId"], r["clusterAgglomerative"],
                                              r["distance_km"]) for r in got}


def _check(got, want):
    assert set(got) == set(want)
    for k, (tid, label, d) in want.items():
        assert got[k][:2] == (tid, label), (k, got[k], want[k])
        assert got[k][2] == pytest.approx(d, rel=1e-9, abs=1e-9)


SPECIAL = [(0.0, 0.0), (89.9, 10.0), (-89.9, -170.0), (51.5, 179.999), (51.5, -179.999),
           (51.5, -0.1), (51.5, -0.1)]


def test_special_places(spark):
    targets = [("T1", 51.5, -0.12, 1), ("T2", 51.51, -0.1, 2), ("T0", 51.5, 179.99, 3),
               ("T3", -33.9, 151.2, 4), ("T4", 51.51, -0.1, 0)]
    _check(_run(spark, SPECIAL, targets), _brute(SPECIAL, targets))


def test_ties_go_to_lowest_id_then_label(spark):
    targets = [("B", 51.5, -0.1, 1), ("A", 51.5, -0.1, 9), ("A", 51.5, -0.1, 2)]
    got = _run(spark, [(51.6, -0.1)], targets)
    assert got[(51.6, -0.1)][:2] == ("A", 2)


def test_no_targets_gives_no_rows(spark):
    assert _run(spark, [(51.5, -0.1)], []) == {}


coords = st.tuples(st.floats(-89.0, 89.0), st.floats(-179.9, 179.9))
london = st.tuples(st.floats(51.3, 51.7), st.floats(-0.5, 0.3))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(points=st.lists(st.one_of(london, coords), min_size=1, max_size=25),
       targets=st.lists(london, min_size=1, max_size=25),
       direct=st.booleans())
def test_matches_brute_force(spark, monkeypatch, points, targets, direct):
    tgt = [(f"T{i % 7}", a, b, i) for i, (a, b) in enumerate(targets)]
    # no budget forces the widening ladder instead of the direct comparison
    monkeypatch.setattr(nearest, "DIRECT_PAIRS_LIMIT", 20_000_000 if direct else 0)
    _check(_run(spark, points, tgt, first_level_km=0.5), _brute(points, tgt))


def test_crowded_cubes_are_split(spark, monkeypatch):
    monkeypatch.setattr(nearest, "FULLEST_CUBE", 5)
    monkeypatch.setattr(nearest, "DIRECT_PAIRS_LIMIT", 0)
    rng = np.random.default_rng(11)
    crowd = rng.normal([51.5, -0.1], [0.004, 0.006], size=(600, 2))
    # pairs of targets mirrored at a meridian are equally far from a point on it
    mirrored = [(51.52, -0.1 - 2.0 ** -8), (51.52, -0.1 + 2.0 ** -8)]
    targets = [(f"T{i % 400:03d}", float(a), float(b), i) for i, (a, b) in enumerate([*crowd, *mirrored])]
    points = [(float(a), float(b)) for a, b in rng.normal([51.5, -0.1], [0.01, 0.3], size=(80, 2))]
    points += [(51.52, -0.1), (51.5003, -0.1), (0.0, 0.0), targets[0][1:3]]
    _check(_run(spark, points, targets, growth=4096.0), _brute(points, targets))


def test_no_cube_stays_crowded(spark):
    rng = np.random.default_rng(12)
    targets = spark.createDataFrame(rng.random((5000, 3)).tolist(), "tx double, ty double, tz double")
    splits = nearest.splits_needed(targets, 2.0)
    cube = nearest._cube("t", 2.0 / 2 ** splits)
    assert 0 < targets.groupBy(cube.alias("cube")).count().agg({"count": "max"}).first()[0] <= nearest.FULLEST_CUBE
