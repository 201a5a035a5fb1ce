"""A hand-worked six-stop city: every enrichment and density rule on tiny rows."""

import datetime as dt

import pytest

from busdensity.operators.feed_audit import publish_history
from busdensity.plans import catalogue as catalogue_jobs
from busdensity.plans import snapshot as jobs

from .landed import UTC, arrival, catalogue_row, poll, write_table

# made-up stops and predictions for the test
STOPS = [
    ("A1", "Arch Station", 51.513, -0.159, 0),
    ("A2", "Arch Station", 51.514, -0.157, 0),
    ("B1", 'The "Bell", Inn', 51.500, -0.100, 1),
    ("C1", "Hill Road", 51.600, -0.050, 2),
    ("D1", "Far Lane", 51.400, -0.300, 3),
    ("N1", "New Street", 51.501, -0.102, None),
]
PREDICTIONS = [
    ("V1", "A1", 60), ("V1", "A2", 120), ("V2", "A1", 600), ("V3", "A2", 601), ("V4", "A1", 30),
    ("V1", "B1", 500), ("V5", "N1", 200), ("V6", "C1", 10), ("V7", "D1", 900), ("V8", "X9", 100),
    ("V9", "null", 100), ("V9", None, 100),
]
# made-up request time of the newest poll, in summer time (UTC+1 in London)
AT = dt.datetime(2025, 7, 12, 11, 57, 0, 250000, tzinfo=UTC)


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("city"))
    write_table(folder, "stop_catalogue", [catalogue_row(s, n, a, o) for s, n, a, o, _ in STOPS])
    write_table(folder, "clustered_stops", [
        {"naptanId": s, "commonName": n, "latitude": a, "longitude": o, "clusterAgglomerative": c}
        for s, n, a, o, c in STOPS if c is not None])
    newest = [arrival(2, v, s, t) for v, s, t in PREDICTIONS]
    older = [arrival(1, "V1", "A1", 60)]
    # poll 3 is newer but failed, poll 4 is newer but empty
    write_table(folder, "arrivals", newest + older)
    write_table(folder, "polls", [poll(1, AT - dt.timedelta(minutes=5)), poll(2, AT),
                                  poll(3, AT + dt.timedelta(minutes=1), status=503),
                                  poll(4, AT + dt.timedelta(minutes=2))])
    write_table(folder, "stop_responses", [])
    write_table(folder, "messages", [])
    return folder


def test_snapshot_rows(spark, city):
    rows = jobs.publish_arrival_snapshot(spark, city).collect()
    assert len(rows) == 9
    assert {r["pull_time"] for r in rows} == {dt.datetime(2025, 7, 12, 12, 57, 0)}
    fallback = [r for r in rows if r["naptanId"] == "N1"]
    assert [(r["clusterAgglomerative"], r["latitude"]) for r in fallback] == [(1, 51.501)]
    assert not {r["naptanId"] for r in rows} & {"X9", "null", None}


def test_density(spark, city):
    got = [tuple(r) for r in jobs.bus_density(spark, city).collect()]
    assert [g[:2] for g in got] == [(0, 3), (1, 2), (2, 1)]
    assert got[0][2] == pytest.approx(51.5134) and got[0][3] == pytest.approx(-0.1582)
    assert got[1][2] == pytest.approx(51.5005) and got[1][3] == pytest.approx(-0.101)
    assert [g[4] for g in got] == [1.0, 0.5, 0.0]
    assert [g[5] for g in got] == [[255, 0, 0, 180], [128, 128, 128, 180], [0, 0, 255, 180]]


def test_stage_counts(spark, city):
    row = jobs.enrichment_stage_counts(spark, city).first().asDict()
    assert row == {"poll_id": 2, "input_rows": 12, "placeholder_rows": 2, "matched_rows": 8,
                   "fallback_rows": 1, "dropped_rows": 1, "snapshot_rows": 9}


def test_unmatched_outcomes(spark, city):
    got = sorted((r["naptanId"] or "", r["outcome"]) for r in jobs.unmatched_arrivals(spark, city).collect())
    assert got == [("", "placeholder"), ("N1", "fallback"), ("X9", "dropped"), ("null", "placeholder")]


def test_discovery_queue_asks_for_unknown_stop_only(spark, city):
    got = [tuple(r) for r in catalogue_jobs.stop_lookup_queue(spark, city).collect()]
    assert got == [(1, "X9", False)]


def test_top_and_markers(spark, city):
    top = [tuple(r)[:3] for r in jobs.busiest_clusters_top5(spark, city).collect()]
    assert top == [(1, 0, 3), (2, 1, 2), (3, 2, 1)]
    marker = jobs.map_markers(spark, city).where("clusterAgglomerative = 1").first()
    assert marker["radius"] == 60 and marker["label"] == "2"
    assert marker["tooltip"] == "2 buses approaching this area"
    assert marker["position"] == [pytest.approx(-0.101), pytest.approx(51.5005)]


def test_last_updated(spark, city):
    row = jobs.last_updated(spark, city).first()
    assert row["last_updated"] == "2025-07-12 12:57:00"


def test_horizon_sweep_laws(spark, city):
    rows = jobs.density_horizon_sweep(spark, city).collect()
    by = {}
    for r in rows:
        by.setdefault(r["clusterAgglomerative"], {})[r["horizon_minutes"]] = r["buses_approaching"]
    for counts in by.values():
        hs = sorted(counts)
        assert hs == list(range(hs[0], 21))
        assert all(counts[a] <= counts[b] for a, b in zip(hs, hs[1:]))
    assert by[3] == {15: 1, **{m: 1 for m in range(15, 21)}}


def test_publish_history_of_late_empty_and_failed_polls(spark):
    """Made up: poll 3 lands after the newer poll 4, 2 failed, 5 is empty, 6 and 7 were asked for at once, 8 has no known stop."""
    def at(second):
        return dt.datetime(2025, 7, 12, 12, 0, second, tzinfo=dt.timezone.utc)

    polls = spark.createDataFrame([(1, at(1), at(2), 200), (2, at(3), at(4), 503), (4, at(7), at(8), 200), (3, at(5), at(9), 200), (5, at(10), at(11), 200),
                                   (7, at(12), at(13), 200), (6, at(12), at(13), 200), (8, at(20), at(21), 200)],
                                  "poll_id long, requested_at timestamp, landed_at timestamp, status int")
    arrivals = spark.createDataFrame([(1, "A"), (1, "A"), (1, "null"), (1, None), (2, "A"), (3, "A"), (4, "B"), (6, "B"), (7, "A"), (8, "?")],
                                     "poll_id long, naptanId string")
    stops = spark.createDataFrame([("A",), ("B",), ("B",)], "naptanId string")
    got = publish_history(polls, arrivals, stops).orderBy("version").collect()
    assert [(r["version"], r["poll_id"], r["row_count"]) for r in got] == [(1, 1, 2), (2, 4, 2), (3, 6, 2), (4, 7, 1), (5, 8, 0)]
    assert got[0]["pull_time"] == dt.datetime(2025, 7, 12, 13, 0, 1)
