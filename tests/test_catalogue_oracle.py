"""Catalogue, inspection and discovery jobs agree with their SQL statements."""

import pytest

from busdensity.plans import catalogue as jobs
from busdensity.plans import catalogue_sql as sql

from .conftest import data_dir
from .oracle import assert_same_rows

CASES = [
    (jobs.load_stop_catalogue, sql.LOAD_STOP_CATALOGUE_SQL, False),
    (jobs.drop_ambiguous_stops, sql.DROP_AMBIGUOUS_STOPS_SQL, False),
    (jobs.stops_centre, sql.STOPS_CENTRE_SQL, False),
    (jobs.stop_name_colors, sql.STOP_NAME_COLORS_SQL, False),
    (jobs.stop_catalogue_audit, sql.STOP_CATALOGUE_AUDIT_SQL, False),
    (jobs.unknown_stop_ids, sql.UNKNOWN_STOP_IDS_SQL, False),
    (jobs.stop_coverage, sql.STOP_COVERAGE_SQL, False),
    (jobs.table_row_counts, sql.TABLE_ROW_COUNTS_SQL, False),
    (jobs.arrivals_at_busiest_station, sql.ARRIVALS_AT_STATION_SQL, False),
    (jobs.arrivals_by_vehicle, sql.ARRIVALS_BY_VEHICLE_SQL, False),
    (jobs.parse_stop_responses, sql.PARSE_STOP_RESPONSES_SQL, False),
    (jobs.stop_lookup_queue, sql.STOP_LOOKUP_QUEUE_SQL, True),
    (jobs.lookup_batches, sql.LOOKUP_BATCHES_SQL, False),
    (jobs.discover_stops, sql.DISCOVER_STOPS_SQL, False),
    (jobs.append_stops_flat, sql.APPEND_STOPS_FLAT_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, statement, ordered):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, statement, ordered=ordered)


def test_vehicle_order_is_binary_with_nulls_last(spark):
    rows = [r["vehicleId"] for r in jobs.arrivals_by_vehicle(spark, data_dir("odd")).collect()]
    present = [v for v in rows if v is not None]
    assert present == sorted(present, key=lambda s: s.encode("utf-8"))
    assert all(v is None for v in rows[len(present):])
