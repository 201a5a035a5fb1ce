"""Jobs that find stops first: what they add to the catalogue, the snapshot and the areas."""

from collections import Counter

import pytest

from busdensity.plans import snapshot, streams
from busdensity.plans.streams_sql import STREAM_STOP_DISCOVERY_STATE_SQL

from .conftest import data_dir
from .oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_state_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(streams.stream_stop_discovery_state(spark, folder), folder, STREAM_STOP_DISCOVERY_STATE_SQL)


def test_snapshot_gains_only_rows_of_found_stops(spark):
    folder = data_dir("sf0.01")
    before = Counter(map(tuple, snapshot.publish_arrival_snapshot(spark, folder).collect()))
    after = Counter(map(tuple, streams.snapshot_after_discovery(spark, folder).collect()))
    found = {r["naptanId"] for r in streams.stream_stop_discovery(spark, folder).where("stored").collect()}
    assert not before - after
    assert {row[1] for row in after - before} <= found


def test_areas_cover_the_grown_catalogue(spark):
    folder = data_dir("sf0.01")
    areas = streams.refresh_stop_areas(spark, folder)
    state = streams.stream_stop_discovery_state(spark, folder).where("state <> 'failed'")
    columns = ["naptanId", "commonName", "latitude", "longitude"]
    assert Counter(map(tuple, areas.select(*columns).collect())) == Counter(map(tuple, state.select(*columns).collect()))
    labels = {r[0] for r in areas.select("clusterAgglomerative").distinct().collect()} - {None}
    assert labels == set(range(len(labels)))
