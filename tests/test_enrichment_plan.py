"""The stop-first enrichment equals the stepwise join, split, locate, assign and union chain."""

import pytest
from pyspark.sql import functions as F

from busdensity.functions.geo import usable_point
from busdensity.functions.times import wall_clock
from busdensity.operators import enrich
from busdensity.operators.nearest import attach_nearest
from busdensity.plans import snapshot as jobs

from .conftest import data_dir


def _stepwise(rows, clustered, catalogue):
    """Left-join labels, split off the unmatched, locate, assign nearest, backfill and union."""
    labelled = enrich.labelled_stops(clustered)
    real = rows.where(enrich.real_stop_id())
    joined = real.join(labelled, "naptanId", "left")
    matched = joined.where(F.col("clusterAgglomerative").isNotNull())
    unmatched = joined.where(F.col("clusterAgglomerative").isNull()).select(
        "naptanId", "vehicleId", "timeToStation", "requested_at")
    located = (catalogue.where(usable_point("latitude", "longitude"))
               .join(unmatched.select("naptanId").distinct(), "naptanId", "left_semi")
               .select("naptanId", "latitude", "longitude"))
    assigned = attach_nearest(located, enrich.fallback_targets(clustered)).select(
        "naptanId", "latitude", "longitude", "clusterAgglomerative")
    backfilled = unmatched.join(assigned, "naptanId", "inner")
    both = matched.select(*backfilled.columns).unionByName(backfilled)
    return both.select("vehicleId", "naptanId", "timeToStation", "latitude", "longitude",
                       "clusterAgglomerative", wall_clock("requested_at").alias("pull_time"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_rows(spark, scale):
    folder = data_dir(scale)
    polls, arrivals, clustered, catalogue = jobs._inputs(spark, folder)
    rows = enrich.latest_poll_arrivals(polls, arrivals)
    want = sorted(map(tuple, _stepwise(rows, clustered, catalogue).collect()), key=repr)
    got = sorted(map(tuple, enrich.enrich_arrivals(rows, clustered, catalogue).collect()), key=repr)
    assert got == want


def test_plan_prunes_the_poll_and_broadcasts_stops(spark):
    polls, arrivals, clustered, catalogue = jobs._inputs(spark, data_dir("sf0.01"))
    rows = enrich.latest_poll_arrivals(polls, arrivals)
    plan = enrich.enrich_arrivals(rows, clustered, catalogue)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "EqualTo(poll_id," in plan
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_history_scans_the_feed_once(spark):
    plan = jobs.density_history(spark, data_dir("sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("arrivals.parquet") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_density_scaling_needs_no_second_aggregation(spark):
    plan = jobs.bus_density(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Subquery" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_catalogue_resolution_gives_the_same_snapshot(spark, scale):
    polls, arrivals, clustered, catalogue = jobs._inputs(spark, data_dir(scale))
    rows = enrich.latest_poll_arrivals(polls, arrivals)
    whole = enrich.enrich_with_resolution(rows, enrich.resolve_all_stops(clustered, catalogue))
    want = sorted(map(tuple, enrich.enrich_arrivals(rows, clustered, catalogue).collect()), key=repr)
    assert sorted(map(tuple, whole.collect()), key=repr) == want
