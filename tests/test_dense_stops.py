"""Clustering where stops stand densely: same labels, and work in line with the number of stops."""

import numpy as np
import pytest

from busdensity.clustering import dbscan as db
from busdensity.clustering import ward as wd

from . import brute_force


def _rows(points):
    return [(f"S{i:05d}", float(a), float(b)) for i, (a, b) in enumerate(points)]


def _stops(spark, rows):
    return spark.createDataFrame(rows, "naptanId string, latitude double, longitude double")


def _square(count, km, seed, lat=51.5, lon=-0.1):
    """``count`` points spread evenly over a square of side ``km``."""
    shares = np.random.default_rng(seed).random((count, 2)) * km / 111.195
    return np.array([lat, lon]) + shares / np.array([1.0, np.cos(np.radians(lat))])


def _counted(monkeypatch, module, name):
    """Rows that a function of a module returned, summed over its calls."""
    seen, inner = [], getattr(module, name)

    def counting(*args):
        rows = inner(*args)
        seen.append(rows.count())
        return rows

    monkeypatch.setattr(module, name, counting)
    return seen


@pytest.mark.parametrize("few_pairs", [1024, 4])
def test_dbscan_of_dense_groups_around_the_radius(spark, monkeypatch, few_pairs):
    # few pairs at a time force boxes to be split before points are compared
    monkeypatch.setattr(db, "FEW_PAIRS", few_pairs)
    first = _square(150, 0.15, 1)
    within = first + np.array([0.45 / 111.195, 0.0])
    beyond = within + np.array([0.0, 0.75 / 69.2])
    rows = _rows(np.vstack([first, within, beyond, _square(120, 4.0, 2, lat=51.53)]))
    got = {r["naptanId"]: (r["cluster"], r["role"]) for r in db.dbscan(_stops(spark, rows)).collect()}
    labels, roles = brute_force.dbscan(*(list(c) for c in zip(*rows)))
    assert [got[r[0]] for r in rows] == list(zip(labels, roles))
    assert len(set(labels)) > 3


def test_dbscan_compares_few_points_in_dense_areas(spark, monkeypatch):
    seen = _counted(monkeypatch, db, "neighbours")
    for count in (400, 4000):
        db.dbscan(_stops(spark, _rows(_square(count, 2.0, 3)))).collect()
    sparse, dense = sum(seen[:2]), sum(seen[2:])
    assert dense <= 10 * max(sparse, 400)


def test_ward_of_a_dense_group_is_sequential_ward(spark, monkeypatch):
    # a small crowd makes the bound rise in many steps
    monkeypatch.setattr(wd, "CROWD", 2)
    rows = _rows(np.vstack([_square(50, 0.2, 4), _square(40, 15.0, 5)]))
    rows += [rows[0]] * 20
    got = sorted(wd.ward(_stops(spark, rows)).collect(), key=lambda r: (r["naptanId"], r["latitude"], r["longitude"]))
    want = brute_force.ward([r["naptanId"] for r in got], [r["latitude"] for r in got], [r["longitude"] for r in got])
    assert [r["clusterAgglomerative"] for r in got] == want


def test_ward_compares_pairs_in_line_with_stops(spark, monkeypatch):
    seen = _counted(monkeypatch, wd, "compared_pairs")
    wd.ward(_stops(spark, _rows(_square(500, 10.0, 6)))).collect()
    sparse = sum(seen)
    seen.clear()
    wd.ward(_stops(spark, _rows(_square(5000, 10.0, 6)))).collect()
    assert sum(seen) <= 20 * sparse
