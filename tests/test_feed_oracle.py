"""Feed health jobs agree with their SQL statements."""

import pytest

from busdensity.plans import feed as jobs
from busdensity.plans import feed_sql as sql

from .conftest import data_dir
from .oracle import assert_same_rows

CASES = [
    (jobs.poll_landing_audit, sql.POLL_LANDING_AUDIT_SQL),
    (jobs.snapshot_publish_history, sql.SNAPSHOT_PUBLISH_HISTORY_SQL),
    (jobs.repeated_predictions, sql.REPEATED_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, statement):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, statement)
