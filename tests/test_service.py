"""Travel times, waiting times, bus calls, accuracy and reach against SQL and small step-by-step versions."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from busdensity.operators.reach import area_reach
from busdensity.plans import service as jobs
from busdensity.plans import service_sql as sql
from busdensity.streaming import calls

from .conftest import data_dir
from .oracle import assert_same_rows

CASES = [
    (jobs.segment_times, sql.SEGMENT_TIMES_SQL),
    (jobs.waiting_times, sql.WAITING_TIMES_SQL),
    (jobs.stream_bus_calls, sql.BUS_CALLS_SQL),
    (jobs.prediction_accuracy, sql.PREDICTION_ACCURACY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, statement):
    assert_same_rows(job(spark, data_dir(scale)), data_dir(scale), statement)


def test_calls_in_any_order_and_batches_with_a_restart(spark, scratch):
    folder = data_dir("sf0.01")
    table = pq.read_table(f"{folder}/feed_payloads.parquet")
    order = list(range(table.num_rows))
    random.Random(3).shuffle(order)
    landing, root = f"{scratch}/landing", f"{scratch}/stream"
    os.makedirs(landing)
    # twelve batches, so that parts are merged once; rows 0 to 4 land twice
    cuts = [order[k::12] + order[:5] * (k == 7) for k in range(12)]
    for k, rows in enumerate(cuts):
        pq.write_table(table.take(pa.array(rows, pa.int64())), f"{landing}/part-{k:02d}.parquet")
        if k in (4, 11):
            calls.start_call_stream(spark, landing, root, trigger=None, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(calls.read_calls(spark, root), folder, sql.BUS_CALLS_SQL)


def test_folders_read_do_not_grow_with_batches():
    assert calls.covering(0) == []
    assert calls.covering(123) == [122, 121, 120, 119, 109, 99]
    assert max(len(calls.covering(n)) for n in range(10_000)) == 36


def reach_by_relaxing(rows):
    """Every rider's earliest second and fewest rides, one bus at a time until nothing changes."""
    rows = {(v, a, t) for v, a, t in rows if v is not None and t >= 0}
    found = {}
    for start in {a for _, a, _ in rows}:
        at, rides = {start: (0, 0)}, 0
        while True:
            rides += 1
            after = dict(at)
            for v, a, t in rows:
                if a in at and t >= at[a][0]:
                    for w, b, u in rows:
                        if w == v and u >= t and (b not in after or u < after[b][0]):
                            after[b] = (u, rides)
            if after == at:
                break
            at = after
        found |= {(start, b): s for b, s in at.items() if b != start}
    return found


@pytest.mark.parametrize("seed", range(3))
def test_reach_with_changes(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice(["a", "b", "c", "d", "e", None]), rng.randrange(9), rng.randrange(-1, 12)) for _ in range(30)]
    got = area_reach(spark.createDataFrame(rows + rows[:3], "vehicleId string, clusterAgglomerative long, timeToStation long"))
    assert {(r.from_area, r.to_area): (r.seconds, r.rides) for r in got.collect()} == reach_by_relaxing(rows)


def test_reach_without_buses(spark):
    assert area_reach(spark.createDataFrame([], "vehicleId string, clusterAgglomerative long, timeToStation long")).count() == 0
