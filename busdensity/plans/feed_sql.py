"""Plain-SQL statements of the feed health jobs."""

from busdensity.plans.snapshot_sql import STOP_RESOLUTION_SQL

POLL_LANDING_AUDIT_SQL = """
SELECT p.poll_id, p.collector, p.status, p.requested_at, p.landed_at,
       (epoch_us(p.landed_at) - epoch_us(p.requested_at)) / 1000000.0 AS landing_delay_s,
       coalesce(r.rows, 0) AS rows,
       (p.status = 200 AND r.rows IS NULL) AS empty_success
FROM polls p LEFT JOIN (SELECT poll_id, count(*) AS rows FROM arrivals GROUP BY poll_id) r USING (poll_id)
"""

REPEATED_PREDICTIONS_SQL = """
WITH copies AS (
    SELECT poll_id, count(*) AS n FROM arrivals
    GROUP BY poll_id, id, vehicleId, naptanId, stationName, lineId, platformName, direction,
             destinationName, timestamp, timeToStation, expectedArrival
)
SELECT c.poll_id, p.status, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows
FROM copies c LEFT JOIN polls p USING (poll_id)
GROUP BY c.poll_id, p.status
"""

SNAPSHOT_PUBLISH_HISTORY_SQL = f"""
WITH {STOP_RESOLUTION_SQL.strip()},
counting AS (
    SELECT poll_id, requested_at, landed_at FROM polls
    WHERE status = 200 AND poll_id IN (SELECT poll_id FROM arrivals)),
published AS (
    SELECT * FROM counting c WHERE NOT EXISTS (
        SELECT 1 FROM counting o
        WHERE (o.landed_at, o.poll_id) < (c.landed_at, c.poll_id) AND (o.requested_at, o.poll_id) > (c.requested_at, c.poll_id))),
counted AS (
    SELECT a.poll_id, count(*) AS row_count
    FROM arrivals a JOIN resolution r USING (naptanId) WHERE a.naptanId <> 'null' GROUP BY a.poll_id)
SELECT row_number() OVER (ORDER BY landed_at, poll_id) AS version, poll_id, landed_at AS published_at,
       date_trunc('second', timezone('Europe/London', requested_at)) AS pull_time, coalesce(row_count, 0) AS row_count
FROM published LEFT JOIN counted USING (poll_id)
"""
