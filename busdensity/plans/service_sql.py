"""Plain-SQL statements of the jobs that tell how buses really run."""

SEGMENT_TIMES_SQL = """
WITH calls AS (
    SELECT DISTINCT poll_id, requested_at, vehicleId, naptanId, timeToStation
    FROM arrivals JOIN polls USING (poll_id) WHERE status = 200 AND vehicleId IS NOT NULL),
rides AS (
    SELECT hour(timezone('Europe/London', requested_at)) AS hour, naptanId AS from_stop,
           lead(naptanId) OVER run AS to_stop, lead(timeToStation) OVER run - timeToStation AS seconds
    FROM calls WINDOW run AS (PARTITION BY poll_id, vehicleId ORDER BY timeToStation, naptanId NULLS LAST)),
counted AS (SELECT * FROM rides WHERE from_stop <> to_stop AND from_stop <> 'null' AND to_stop <> 'null'),
usual AS (SELECT from_stop, to_stop, avg(seconds) AS mean FROM counted GROUP BY ALL)
SELECT from_stop, to_stop, CAST(hour AS INT) AS hour, count(*) AS rides, avg(seconds) AS mean_seconds,
       avg(seconds) / nullif(any_value(mean), 0) AS slowdown
FROM counted JOIN usual USING (from_stop, to_stop) GROUP BY from_stop, to_stop, hour
"""

WAITING_TIMES_SQL = """
WITH buses AS (
    SELECT poll_id, naptanId, lineId, vehicleId, min(timeToStation) AS due
    FROM arrivals JOIN polls USING (poll_id)
    WHERE status = 200 AND vehicleId IS NOT NULL AND lineId IS NOT NULL AND naptanId <> 'null' GROUP BY ALL),
waits AS (SELECT naptanId, lineId, due - lag(due) OVER (PARTITION BY poll_id, naptanId, lineId ORDER BY due) AS gap FROM buses)
SELECT naptanId, lineId, count(*) AS gaps, avg(gap) AS mean_gap_s, coalesce(sum(gap * gap) / nullif(2 * sum(gap), 0), 0.0) AS mean_wait_s
FROM waits WHERE gap IS NOT NULL GROUP BY naptanId, lineId
"""

_VISITS_SQL = """
payloads AS (SELECT DISTINCT poll_id, requested_at, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN body END AS body FROM feed_payloads),
listed AS (SELECT poll_id, requested_at, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS p FROM payloads WHERE body IS NOT NULL),
typed AS (
    SELECT poll_id, requested_at, p->>'vehicleId' AS vehicleId, p->>'naptanId' AS naptanId, p->>'lineId' AS lineId,
           CAST(p->>'timeToStation' AS BIGINT) AS seconds FROM listed),
told AS (
    SELECT *, requested_at + to_seconds(seconds) AS moment FROM typed
    WHERE vehicleId IS NOT NULL AND naptanId <> 'null' AND seconds IS NOT NULL),
stepped AS (
    SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY vehicleId, naptanId ORDER BY moment) > INTERVAL 10 MINUTE, false) AS starts FROM told),
numbered AS (
    SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY vehicleId, naptanId ORDER BY moment) AS visit FROM stepped),
closed AS (
    SELECT *, first_value(seconds) OVER last AS last_seconds, first_value(moment) OVER last AS arrived_at,
           first_value(requested_at) OVER last AS last_asked, first_value(lineId) OVER last AS last_line
    FROM numbered WINDOW last AS (PARTITION BY vehicleId, naptanId, visit ORDER BY requested_at DESC, seconds, lineId NULLS LAST))
"""

BUS_CALLS_SQL = f"""
WITH {_VISITS_SQL.strip()}
SELECT vehicleId, naptanId, any_value(last_line) AS lineId, any_value(arrived_at) AS arrived_at, min(requested_at) AS first_seen,
       count(DISTINCT poll_id) AS polls
FROM closed WHERE last_seconds <= 60 GROUP BY vehicleId, naptanId, visit
"""

PREDICTION_ACCURACY_SQL = f"""
WITH {_VISITS_SQL.strip()},
measured AS (
    SELECT DISTINCT vehicleId, naptanId, requested_at, seconds, (epoch_us(arrived_at) - epoch_us(moment)) / 1000000.0 AS error
    FROM closed WHERE last_seconds <= 60 AND requested_at < last_asked)
SELECT CAST(floor(seconds / 60) AS BIGINT) AS minutes_ahead, count(*) AS predictions, avg(error) AS mean_error_s,
       avg(abs(error)) AS mean_abs_error_s, avg(CAST(abs(error) <= 60 AS INT)) AS within_minute
FROM measured GROUP BY minutes_ahead
"""
