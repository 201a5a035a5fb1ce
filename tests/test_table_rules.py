"""Bag semantics, stored spellings and label formats on small built tables."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from busdensity.plans import snapshot as jobs
from busdensity.sources import published
from busdensity.sources.tables import read_stop_catalogue

from .landed import UTC, arrival, catalogue_row, poll, write_table

# made-up request time; every table below is built for the test
AT = dt.datetime(2025, 1, 15, 8, 0, tzinfo=UTC)


def _city(folder, clustered_rows, catalogue_rows, predictions):
    write_table(folder, "stop_catalogue", catalogue_rows)
    write_table(folder, "clustered_stops", clustered_rows)
    write_table(folder, "arrivals", [arrival(1, v, s, t) for v, s, t in predictions])
    write_table(folder, "polls", [poll(1, AT)])
    write_table(folder, "stop_responses", [])
    write_table(folder, "messages", [])


def test_repeated_stop_rows_multiply_predictions(spark, scratch):
    clustered = [{"naptanId": "A", "commonName": "a", "latitude": 51.5, "longitude": -0.1,
                  "clusterAgglomerative": 1}] * 2 + [
        {"naptanId": "B", "commonName": "b", "latitude": 51.6, "longitude": -0.1,
         "clusterAgglomerative": None}]
    catalogue = [catalogue_row("A", "a", 51.5, -0.1), catalogue_row("C", "c", 51.51, -0.1),
                 catalogue_row("C", "c", 51.52, -0.1), catalogue_row("D", "d", None, -0.1)]
    _city(scratch, clustered, catalogue, [("V1", "A", 60), ("V2", "C", 60), ("V3", "B", 60),
                                          ("V4", "D", 60)])
    rows = jobs.publish_arrival_snapshot(spark, scratch).collect()
    by_stop = sorted((r["naptanId"], r["clusterAgglomerative"], r["latitude"]) for r in rows)
    # A has two labelled rows, C two catalogue rows; B's label is null and it is
    # not catalogued, D has no usable coordinates: both are dropped
    assert by_stop == [("A", 1, 51.5), ("A", 1, 51.5), ("C", 1, 51.51), ("C", 1, 51.52)]
    assert {r["pull_time"] for r in rows} == {dt.datetime(2025, 1, 15, 8, 0)}  # winter: GMT


def test_catalogue_reads_either_spelling(spark, scratch):
    table = pa.table({"naptanId": ["A"], "commonName": ["a"], "latitude": [51.5],
                      "longitude": [-0.1], "year": ["2025"], "month": ["1"], "day": ["2"],
                      "hour": ["3"], "minute": ["4"]})
    os.makedirs(f"{scratch}/t")
    pq.write_table(table, f"{scratch}/t/stops.parquet")
    row = read_stop_catalogue(spark, f"{scratch}/t/stops.parquet").first()
    assert (row["longitude"], row["written_at"]) == (-0.1, dt.datetime(2025, 1, 2, 3, 4))


def test_snapshot_labels_written_as_decimals(spark, scratch):
    path = published.version_path(scratch, 3)
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as fh:
        fh.write("vehicleId,naptanId,timeToStation,latitude,longitude,clusterAgglomerative,pull_time\n")
        fh.write("V1,A1,60,51.5,-0.1,12.0,2025-07-12 12:57:00\n")
    open(f"{path}/_SUCCESS", "w").close()
    row = published.read_snapshot(spark, scratch).first()
    assert row["clusterAgglomerative"] == 12 and row["pull_time"] == dt.datetime(2025, 7, 12, 12, 57)
