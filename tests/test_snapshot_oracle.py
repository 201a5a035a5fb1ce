"""Snapshot and dashboard jobs agree with their SQL statements."""

import pytest

from busdensity.plans import snapshot as jobs
from busdensity.plans import snapshot_sql as sql

from .conftest import data_dir
from .oracle import assert_same_rows

CASES = [
    (jobs.publish_arrival_snapshot, sql.LATEST_SNAPSHOT_SQL, False),
    (jobs.enrich_arrivals_extra, sql.LATEST_SNAPSHOT_EXTRA_SQL, False),
    (jobs.bus_density, sql.BUS_DENSITY_SQL, True),
    (jobs.busiest_clusters_top5, sql.BUSIEST_CLUSTERS_TOP5_SQL, True),
    (jobs.map_markers, sql.MAP_MARKERS_SQL, False),
    (jobs.last_updated, sql.LAST_UPDATED_SQL, False),
    (jobs.density_horizon_sweep, sql.DENSITY_HORIZON_SWEEP_SQL, False),
    (jobs.density_history, sql.DENSITY_HISTORY_SQL, False),
    (jobs.area_hour_profile, sql.AREA_HOUR_PROFILE_SQL, False),
    (jobs.nearest_clustered_stop, sql.NEAREST_CLUSTERED_STOP_SQL, False),
    (jobs.unmatched_arrivals, sql.UNMATCHED_ARRIVALS_SQL, False),
    (jobs.enrichment_stage_counts, sql.ENRICHMENT_STAGE_COUNTS_SQL, False),
    (jobs.load_arrival_polls, sql.LOAD_ARRIVAL_POLLS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, statement, ordered):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, statement, ordered=ordered)
