"""Readers, CSV round trips, versioned publishing and discovery state."""

import datetime as dt
import json
import os

from busdensity import schemas
from busdensity.plans import catalogue as catalogue_jobs
from busdensity.sources import published
from busdensity.sources.tables import (parse_feed_payloads, read_arrival_payloads,
                                       rejected_payloads)

from .conftest import data_dir

# made-up stop names with quotes, commas, spaces, accents and a new line
ODD_NAMES = ['The "Bell", Inn', "  padded  ", "Café Zürich", "Ярмарка", "two\nlines", "", None]


def _stops(spark):
    rows = [(f"S{i}", n, 51.5 + i / 1000, -0.1) for i, n in enumerate(ODD_NAMES)]
    return spark.createDataFrame(rows, schemas.STOPS)


def test_snapshot_csv_round_trip_keeps_values(spark, scratch):
    rows = [("  V1 ", 'S"1', 60, 51.5, -0.1, 3, dt.datetime(2025, 10, 26, 1, 30)),
            ("", "S3", 0, 51.5, -0.1, 3, dt.datetime(2025, 1, 1)),
            (None, "S,2", None, 51.123456789012, 0.000001, 4, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, schemas.SNAPSHOT)
    assert published.publish(df, scratch, 7)
    assert sorted(map(tuple, published.read_snapshot(spark, scratch).collect()), key=repr) == \
        sorted(rows, key=repr)


def test_failed_publish_keeps_previous_version(spark, scratch, monkeypatch):
    good = spark.createDataFrame([("V", "S", 1, 1.0, 1.0, 1, dt.datetime(2025, 1, 1))], schemas.SNAPSHOT)
    assert published.publish(good, scratch, 1)
    calls = []

    def broken(df, root, version, fmt="csv"):
        calls.append(version)
        raise OSError("store unavailable")

    monkeypatch.setattr(published, "write_version", broken)
    assert not published.publish(good.limit(0), scratch, 2, max_attempts=5)
    assert calls == [2] * 5
    assert published.latest_version(spark, scratch) == 1
    assert published.read_snapshot(spark, scratch).count() == 1


def test_incomplete_version_is_ignored(spark, scratch):
    good = spark.createDataFrame([("V", "S", 1, 1.0, 1.0, 1, dt.datetime(2025, 1, 1))], schemas.SNAPSHOT)
    published.publish(good, scratch, 1)
    os.makedirs(published.version_path(scratch, 9))
    assert published.latest_version(spark, scratch) == 1


def test_payload_reader(spark, scratch):
    # made-up feed payload with an extra field and a failed poll's error object
    payload = [{"id": "1", "vehicleId": "AB12CDE", "naptanId": "490000001A", "lineId": "25",
                "timestamp": "2025-07-12T12:57:00.0000000Z", "timeToStation": 120,
                "stationName": "Arch", "bearing": "90"}]
    os.makedirs(f"{scratch}/ok")
    with open(f"{scratch}/ok/poll.json", "w") as fh:
        json.dump(payload, fh)
    os.makedirs(f"{scratch}/failed")
    with open(f"{scratch}/failed/poll.json", "w") as fh:
        json.dump({"httpStatusCode": 429, "message": "Too many requests"}, fh)
    got = read_arrival_payloads(spark, f"{scratch}/ok", poll_id=5).collect()
    assert [(r["poll_id"], r["vehicleId"], r["timeToStation"]) for r in got] == [(5, "AB12CDE", 120)]
    assert read_arrival_payloads(spark, f"{scratch}/failed", poll_id=6).count() == 0


def test_second_discovery_run_stores_nothing_new(spark, scratch):
    folder = data_dir("sf0.01")
    first = catalogue_jobs.run_discovery(spark, folder, f"{scratch}/adds")
    stored = {r["naptanId"] for r in first.where("stored").collect()}
    assert stored
    second = catalogue_jobs.run_discovery(spark, folder, f"{scratch}/adds")
    assert second.where("stored").count() == 0
    assert not stored & {r["naptanId"] for r in second.collect()}
    # earlier failures still queue, after any new ids
    failed = {r["naptanId"] for r in first.where("NOT stored").collect()}
    assert {r["naptanId"] for r in second.collect()} == failed


def test_landed_answers_keep_their_poll(spark):
    # made-up answers: white space, repeats, odd fields, and bodies that hold no array
    one = '{"vehicleId": " A\\"1", "naptanId": "null", "timeToStation": 60, "more": {"x": [1]}}'
    bodies = [f" [{one},\n {one}] ", "[]", f"[{one}", f"[{one}] x", '{"error": 1}', "<html>", "", None, f"[{one}],[{one}]", "[{}]"]
    rows = [(i, 10 + i, 1, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), b) for i, b in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, schemas.FEED_PAYLOADS)
    got = parse_feed_payloads(payloads).select("payload_id", "poll_id", "vehicleId", "naptanId", "timeToStation").collect()
    assert sorted(map(tuple, got), key=repr) == [(0, 10, ' A"1', "null", 60)] * 2 + [(9, 19, None, None, None)]
    assert {r["payload_id"] for r in rejected_payloads(payloads).collect()} == {2, 3, 4, 5, 6, 7, 8}
