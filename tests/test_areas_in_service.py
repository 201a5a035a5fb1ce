"""Rebuilt stop areas: the labels they take over, and the jobs that read them."""

import random
from collections import defaultdict

import pytest

from busdensity.clustering.relabel import keep_labels
from busdensity.plans import snapshot, streams
from busdensity.sources import published
from busdensity.sources.areas import AREAS_SETTING

from .conftest import data_dir

SCHEMA = "naptanId string, commonName string, clusterAgglomerative bigint"


def _table(spark, rows):
    return spark.createDataFrame([(stop, f"name of {stop}", label) for stop, label in rows], SCHEMA)


def _kept(spark, new, old):
    return sorted(((r[0], r[2]) for r in keep_labels(_table(spark, new), _table(spark, old)).collect()), key=str)


def _one_by_one(new, old):
    """The rule for labels, area by area."""
    stops = [defaultdict(set), defaultdict(set)]
    for side, rows in zip(stops, (new, old)):
        for stop, label in rows:
            if label is not None:
                side[label].add(stop)

    def best(area, others):
        shared = {label: len(area & ids) for label, ids in others.items() if area & ids}
        return min(shared, key=lambda label: (-shared[label], label), default=None)

    labels, following = {None: None}, max(stops[1], default=-1) + 1
    for label in sorted(stops[0]):
        match = best(stops[0][label], stops[1])
        if match is not None and best(stops[1][match], stops[0]) == label:
            labels[label] = match
        else:
            labels[label] = following
            following += 1
    return sorted(((stop, labels[label]) for stop, label in new), key=str)


def test_an_area_takes_the_label_of_the_one_it_replaces(spark):
    old = [("A", 7), ("B", 7), ("C", 7), ("D", 3), ("E", 3)]
    # 7 was split, 3 stayed, F is new and G has no place
    new = [("A", 0), ("B", 0), ("C", 1), ("D", 2), ("E", 2), ("F", 3), ("G", None), ("A", 0)]
    assert _kept(spark, new, old) == sorted(
        [("A", 7), ("B", 7), ("C", 8), ("D", 3), ("E", 3), ("F", 9), ("G", None), ("A", 7)], key=str)


@pytest.mark.parametrize("seed", range(3))
def test_labels_match_the_rule_with_ties_and_repeated_stops(spark, seed):
    draw = random.Random(seed)
    old = [(f"S{draw.randrange(40)}", draw.choice([None, *range(-1, 12)])) for _ in range(60)]
    new = [(f"S{draw.randrange(50)}", draw.choice([None, *range(10)])) for _ in range(60)]
    assert _kept(spark, new, old) == _one_by_one(new, old)


def test_without_areas_before_or_now(spark):
    assert _kept(spark, [("A", 4), ("B", 2), ("C", None)], []) == [("A", 1), ("B", 0), ("C", None)]
    assert _kept(spark, [], [("A", 4)]) == []


def test_snapshots_read_the_areas_put_in_service(spark, scratch):
    folder = data_dir("sf0.001")
    spark.conf.set(AREAS_SETTING, f"{scratch}/areas")
    try:
        first = streams.put_areas_in_service(spark, folder)
        labels = defaultdict(set)
        for r in first.where("clusterAgglomerative IS NOT NULL").collect():
            labels[r["naptanId"]].add(r["clusterAgglomerative"])
        rows = snapshot.publish_arrival_snapshot(spark, folder).select("naptanId", "clusterAgglomerative").collect()
        known = [r for r in rows if r["naptanId"] in labels]
        assert known and all(r["clusterAgglomerative"] in labels[r["naptanId"]] for r in known)
        # the same areas built again replace themselves
        again = streams.put_areas_in_service(spark, folder)
        assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
        assert published.complete_versions(spark, f"{scratch}/areas") == [1, 2]
    finally:
        spark.conf.unset(AREAS_SETTING)
