"""Streams over multi-file landings equal the batch jobs, across restarts and replays."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from busdensity.operators import density as dens
from busdensity.plans import snapshot as batch_jobs
from busdensity.plans.streams import stop_tables_loader
from busdensity.sources import published
from busdensity.sources.tables import LandedTables, read_messages
from busdensity.streaming import density as density_stream
from busdensity.streaming import messages as message_stream
from busdensity.streaming import snapshots as snapshot_stream

from .conftest import data_dir
from .landed import write_parts


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """The sf0.01 feed landed as several files, the newest poll split across files."""
    src = data_dir("sf0.01")
    folder = str(tmp_path_factory.mktemp("landing"))
    arrivals = pd.read_parquet(os.path.join(src, "arrivals.parquet"))
    polls = pd.read_parquet(os.path.join(src, "polls.parquet"))
    return {"src": src, "folder": folder, "arrivals": arrivals, "polls": polls}


def _run(spark, polls_dir, arrivals_dir, src, root):
    query = snapshot_stream.start_snapshot_stream(
        spark, polls_dir, arrivals_dir, stop_tables_loader(src), root, trigger=None,
        max_files_per_trigger=1)
    query.awaitTermination()


def test_snapshot_stream_with_restart_equals_batch(spark, landing, scratch):
    folder = landing["folder"]
    polls_dir, arrivals_dir = f"{folder}/polls", f"{folder}/arrivals"
    write_parts(folder, "polls", landing["polls"].iloc[:2], 1, start=0)
    write_parts(folder, "arrivals", landing["arrivals"].iloc[:20000], 3, start=0)
    root = f"{scratch}/stream"
    _run(spark, polls_dir, arrivals_dir, landing["src"], root)
    first_versions = published.complete_versions(spark, f"{root}/snapshots")
    # the rest lands after a stop; the restart resumes from the checkpoint
    write_parts(folder, "polls", landing["polls"].iloc[2:], 1, start=10)
    write_parts(folder, "arrivals", landing["arrivals"].iloc[20000:], 3, start=10)
    _run(spark, polls_dir, arrivals_dir, landing["src"], root)
    versions = published.complete_versions(spark, f"{root}/snapshots")
    assert versions[:len(first_versions)] == first_versions
    got = published.read_snapshot(spark, f"{root}/snapshots")
    want = batch_jobs.latest_snapshot(spark, landing["src"])
    assert _bag(got) == _bag(want)

    # a replayed micro-batch changes nothing
    handler = snapshot_stream.snapshot_batch_handler(
        snapshot_stream.SnapshotFolders(root), stop_tables_loader(landing["src"]))
    empty = spark.createDataFrame([], "kind string, poll_id long, requested_at timestamp, status int, "
                                      "vehicleId string, naptanId string, timeToStation long")
    handler(empty, versions[-1])
    assert published.complete_versions(spark, f"{root}/snapshots") == versions

    # density refresh over the published versions equals the batch density
    out = f"{scratch}/density"
    q = density_stream.start_density_stream(spark, root, out, f"{scratch}/density-ck", trigger=None)
    q.awaitTermination()
    got_density = density_stream.read_density(spark, out)
    want_density = dens.bus_density(want)
    want_density = want_density.select(*got_density.columns).orderBy(F.col("buses_approaching").desc(), "clusterAgglomerative")
    # the colour, last, is a list
    got_rows, want_rows = ([(*r[:-1], *r[-1]) for r in df.collect()] for df in (got_density, want_density))
    assert len(got_rows) == len(want_rows)
    assert all(g == pytest.approx(w) for g, w in zip(got_rows, want_rows))
    assert published.latest_version(spark, out) == versions[-1]


def test_failed_or_older_poll_keeps_snapshot(spark, landing, scratch):
    folder = f"{scratch}/landing"
    polls = landing["polls"]
    newest = polls[polls.poll_id == 23757]
    older_ok = polls[polls.poll_id == 7919]
    failed = polls[polls.status != 200]
    arrivals = landing["arrivals"]
    write_parts(folder, "polls", newest, 1, start=0)
    write_parts(folder, "arrivals", arrivals[arrivals.poll_id == 23757], 1, start=0)
    root = f"{scratch}/stream"
    _run(spark, f"{folder}/polls", f"{folder}/arrivals", landing["src"], root)
    before = published.complete_versions(spark, f"{root}/snapshots")
    assert len(before) == 1
    # an older successful poll and a failed poll land later
    write_parts(folder, "polls", pd.concat([older_ok, failed]), 1, start=5)
    write_parts(folder, "arrivals", arrivals[arrivals.poll_id == 7919], 1, start=5)
    _run(spark, f"{folder}/polls", f"{folder}/arrivals", landing["src"], root)
    assert published.complete_versions(spark, f"{root}/snapshots") == before


def test_a_batch_opens_as_many_folders_at_any_age(spark, scratch, monkeypatch):
    opened, inner = [], published.is_finished
    monkeypatch.setattr(published, "is_finished", lambda session, folder: opened.append(folder) or inner(session, folder))
    handle = snapshot_stream.snapshot_batch_handler(
        snapshot_stream.SnapshotFolders(scratch), stop_tables_loader(data_dir("sf0.001")))
    stop = spark.read.parquet(LandedTables(data_dir("sf0.001")).clustered_stops).first()["naptanId"]
    counts = []
    for n in range(8):
        # made-up polls: each batch brings a poll, one prediction of it and a late one of the poll before
        rows = [("poll", n, n, 200, None, None, None), ("arrival", n, None, None, f"BUS{n}", stop, 60),
                ("arrival", n - 1, None, None, "LATE", stop, 90)]
        batch = spark.createDataFrame(rows, "kind string, poll_id long, at long, status int, vehicleId string, "
                                            "naptanId string, timeToStation long")
        opened.clear()
        handle(batch.withColumn("requested_at", F.timestamp_seconds("at")).drop("at"), n)
        counts.append(len(opened))
    assert counts[-1] == counts[2]
    assert [r["vehicleId"] for r in published.read_snapshot(spark, f"{scratch}/snapshots").collect()] == ["BUS7"]


def test_message_log_with_restart_equals_batch(spark, scratch):
    src = data_dir("odd")
    frame = pd.read_parquet(os.path.join(src, "messages.parquet"))
    folder = f"{scratch}/landing"
    write_parts(folder, "messages", frame.iloc[:2], 2, start=0)
    sink, ck = f"{scratch}/log", f"{scratch}/ck"
    q = message_stream.start_message_log(spark, f"{folder}/messages", sink, ck, trigger=None,
                                         max_files_per_trigger=1)
    q.awaitTermination()
    write_parts(folder, "messages", frame.iloc[2:], 2, start=10)
    q = message_stream.start_message_log(spark, f"{folder}/messages", sink, ck, trigger=None,
                                         max_files_per_trigger=1)
    q.awaitTermination()
    want = message_stream.log_lines(read_messages(spark, LandedTables(src).messages))
    assert _bag(spark.read.parquet(sink)) == _bag(want)


def test_stop_table_version_follows_the_files(spark, scratch):
    folder = f"{scratch}/stops"
    frame = pd.read_parquet(os.path.join(data_dir("sf0.001"), "stop_catalogue.parquet"))
    os.makedirs(folder)
    frame.to_parquet(f"{folder}/part-0.parquet")
    first = snapshot_stream.stop_tables_version(spark, spark.read.parquet(folder))
    assert snapshot_stream.stop_tables_version(spark, spark.read.parquet(folder)) == first
    frame.head(3).to_parquet(f"{folder}/part-1.parquet")
    assert snapshot_stream.stop_tables_version(spark, spark.read.parquet(folder)) != first


def test_ids_over_the_cap_wait_for_later_lookups(spark, scratch):
    from busdensity.streaming import discovery as discovery_stream

    # made-up ids of one poll; the service knows the even ones
    ids = [f"X{i:03d}" for i in range(70)]
    arrivals = spark.createDataFrame([(1, i) for i in ids], "poll_id long, naptanId string")
    asked = []

    def look_up(queue):
        rows = [r["naptanId"] for r in queue.collect()]
        asked.append(rows)
        return spark.createDataFrame(
            [(i, 200, True, i, 51.5, 0.1) if int(i[1:]) % 2 == 0 else (i, 404, False, None, None, None) for i in rows],
            "naptanId string, status int, stored boolean, commonName string, latitude double, longitude double")

    catalogue = LandedTables(data_dir("sf0.001")).stop_catalogue
    folders = discovery_stream.DiscoveryFolders(scratch)
    handle = discovery_stream.discovery_batch_handler(catalogue, look_up, folders, limit=30)
    handle(arrivals, 0)
    handle(arrivals, 0)  # a replay
    discovery_stream.look_up_waiting(spark, catalogue, look_up, scratch, limit=30)
    log = discovery_stream.read_run_log(spark, scratch)
    stored = [r["naptanId"] for r in log.where("stored").collect()]
    assert sorted(stored) == ids[::2]
    assert {r["naptanId"] for r in log.collect()} == set(ids)
    # failures come last: no id is asked twice while others wait
    assert asked[0] == ids[:30] and asked[-1][:10] == ids[60:]
    grown = discovery_stream.discovery_state(spark, spark.read.parquet(catalogue).withColumnRenamed("longitud", "longitude"), scratch)
    assert grown.where("state = 'failed'").count() == 35
