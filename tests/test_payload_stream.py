"""Snapshots from raw landed files, in any order, cut into any batches, across restarts."""

import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from busdensity.operators import enrich
from busdensity.plans import feed, streams
from busdensity.sources import published
from busdensity.sources.tables import LandedTables, read_clustered_stops, read_stop_catalogue
from busdensity.streaming.payloads import PayloadFolders, start_payload_stream

from .conftest import data_dir


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def newest_whole_poll(folder):
    """The poll to publish, worked out row by row."""
    polls = {}
    for row in pq.read_table(f"{folder}/feed_payloads.parquet").to_pylist():
        poll = polls.setdefault(row["poll_id"], {"files": 0, "good": set(), "filled": False, "at": row["requested_at"]})
        poll["files"], poll["at"] = max(poll["files"], row["files"]), max(poll["at"], row["requested_at"])
        try:
            body = json.loads(row["body"] or "")
        except ValueError:
            continue
        if isinstance(body, list):
            poll["good"].add(row["payload_id"])
            poll["filled"] |= bool(body)
    return max((p["at"], k) for k, p in polls.items() if p["filled"] and len(p["good"]) >= p["files"])


def expected(spark, folder):
    at, poll_id = newest_whole_poll(folder)
    t = LandedTables(folder)
    rows = feed.load_feed_payloads(spark, folder).where(F.col("poll_id") == poll_id).withColumn(
        "requested_at", F.timestamp_micros(F.lit(int(at.timestamp() * 1_000_000))))
    return bag(enrich.enrich_arrivals(rows, read_clustered_stops(spark, t.clustered_stops), read_stop_catalogue(spark, t.stop_catalogue)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table(spark, scale):
    assert bag(streams.stream_payload_snapshot(spark, data_dir(scale))) == expected(spark, data_dir(scale))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_any_batches_and_a_restart(spark, scratch, seed):
    folder = data_dir("sf0.01")
    table = pq.read_table(f"{folder}/feed_payloads.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    landing, root = f"{scratch}/landing", f"{scratch}/stream"
    os.makedirs(landing)

    def run():
        start_payload_stream(spark, landing, streams.stop_tables_loader(folder), root, trigger=None, max_files_per_trigger=1).awaitTermination()

    cuts = [0, 11, 30, 47, len(order)]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(table.take(pa.array(order[a:b])), f"{landing}/part {k}.parquet")
        if k == 1:
            run()  # stops in the middle of polls
    run()
    assert bag(published.read_snapshot(spark, PayloadFolders(root).snapshots)) == expected(spark, folder)
    versions = published.complete_versions(spark, PayloadFolders(root).snapshots)
    run()  # nothing new has landed
    assert published.complete_versions(spark, PayloadFolders(root).snapshots) == versions


def test_rejected_answers_are_reported(spark, scratch):
    folder = data_dir("sf0.01")
    feed.load_feed_payloads(spark, folder, f"{scratch}/rejected")
    rows = {r["payload_id"]: r["body"] for r in pq.read_table(f"{folder}/feed_payloads.parquet").to_pylist()}
    bad = {k for k, body in rows.items() if not (body or "").startswith("[") or not body.rstrip().endswith("]")}
    assert {r["payload_id"] for r in spark.read.parquet(f"{scratch}/rejected").collect()} == bad and bad
