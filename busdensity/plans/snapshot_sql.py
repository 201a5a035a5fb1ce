"""Plain-SQL statements of what the snapshot and dashboard jobs return.

They run on any engine with the landed tables registered as views under their
table names (DuckDB in the tests).  They search the nearest labelled stop by
brute force, so they serve as an independent statement of the results, not as
an execution plan.
"""

# Great-circle distance in km between (lat1, lon1) and (lat2, lon2), in SQL.
HAVERSINE_KM_SQL = """(2 * 6371.0088 * asin(sqrt(least(1.0,
    pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2}))
      * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))"""


def _usable(lat: str, lon: str) -> str:
    return f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}))"


# Stop resolution shared by every enrichment statement: stored labels, else the
# nearest labelled stop of each usable catalogue row.
STOP_RESOLUTION_SQL = f"""
labelled AS (
    SELECT naptanId, latitude, longitude, clusterAgglomerative
    FROM clustered_stops WHERE clusterAgglomerative IS NOT NULL
),
targets AS (
    SELECT * FROM labelled WHERE {_usable('latitude', 'longitude')}
),
fallback_rows AS (
    SELECT c.naptanId, c.latitude, c.longitud AS longitude
    FROM stop_catalogue c
    WHERE {_usable('c.latitude', 'c.longitud')}
      AND NOT EXISTS (SELECT 1 FROM labelled l WHERE l.naptanId = c.naptanId)
),
fallback_points AS (
    SELECT DISTINCT latitude, longitude FROM fallback_rows
),
candidates AS (
    SELECT p.latitude, p.longitude, t.naptanId AS nearest_naptanId,
           t.clusterAgglomerative,
           {HAVERSINE_KM_SQL.format(lat1='p.latitude', lon1='p.longitude',
                                    lat2='t.latitude', lon2='t.longitude')} AS distance_km
    FROM fallback_points p CROSS JOIN targets t
),
nearest AS (
    SELECT latitude, longitude, nearest_naptanId, clusterAgglomerative, distance_km
    FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude
                                       ORDER BY distance_km, nearest_naptanId, clusterAgglomerative) AS rn
          FROM candidates)
    WHERE rn = 1
),
resolution AS (
    SELECT naptanId, latitude, longitude, clusterAgglomerative FROM labelled
    UNION ALL
    SELECT f.naptanId, f.latitude, f.longitude, n.clusterAgglomerative
    FROM fallback_rows f JOIN nearest n USING (latitude, longitude)
)"""

LATEST_POLL_SQL = """
latest AS (
    SELECT poll_id, requested_at FROM polls
    WHERE status = 200 AND poll_id IN (SELECT poll_id FROM arrivals)
    ORDER BY requested_at DESC, poll_id DESC LIMIT 1
)"""

# The snapshot of the newest successful non-empty poll.
LATEST_SNAPSHOT_SQL = f"""
WITH {LATEST_POLL_SQL.strip()},
{STOP_RESOLUTION_SQL.strip()}
SELECT a.vehicleId, a.naptanId, a.timeToStation, r.latitude, r.longitude,
       r.clusterAgglomerative,
       date_trunc('second', timezone('Europe/London', l.requested_at)) AS pull_time
FROM arrivals a
JOIN latest l ON a.poll_id = l.poll_id
JOIN resolution r ON a.naptanId = r.naptanId
WHERE a.naptanId IS NOT NULL AND a.naptanId <> 'null'
"""

LATEST_SNAPSHOT_EXTRA_SQL = LATEST_SNAPSHOT_SQL.replace(
    "SELECT a.vehicleId, a.naptanId, a.timeToStation,",
    "SELECT a.vehicleId, a.naptanId, a.lineId, a.timestamp, a.timeToStation,")

# Every successful poll enriched on its own.
POLL_HISTORY_SQL = f"""
WITH {STOP_RESOLUTION_SQL.strip()}
SELECT a.poll_id, a.vehicleId, a.naptanId, a.timeToStation, r.latitude, r.longitude,
       r.clusterAgglomerative,
       date_trunc('second', timezone('Europe/London', p.requested_at)) AS pull_time
FROM arrivals a
JOIN polls p ON a.poll_id = p.poll_id AND p.status = 200
JOIN resolution r ON a.naptanId = r.naptanId
WHERE a.naptanId IS NOT NULL AND a.naptanId <> 'null'
"""


def density_sql(snapshot_sql: str, minutes: int = 10, group: tuple[str, ...] = ()) -> str:
    """Dashboard rows over the rows of ``snapshot_sql``, computed per ``group``."""
    g = "".join(f"{c}, " for c in group)
    part = f"PARTITION BY {', '.join(group)}" if group else ""
    return f"""
WITH snapshot AS ({snapshot_sql}),
counts AS (
    SELECT {g}clusterAgglomerative,
           count(DISTINCT CASE WHEN timeToStation <= {minutes * 60} THEN vehicleId END) AS buses_approaching,
           avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM snapshot
    WHERE clusterAgglomerative IS NOT NULL
    GROUP BY {g}clusterAgglomerative
    HAVING bool_or(coalesce(timeToStation <= {minutes * 60}, false))
),
scaled AS (
    SELECT *, CASE WHEN max(buses_approaching) OVER ({part}) = min(buses_approaching) OVER ({part})
                   THEN 0.0
                   ELSE (buses_approaching - min(buses_approaching) OVER ({part}))::DOUBLE
                        / (max(buses_approaching) OVER ({part}) - min(buses_approaching) OVER ({part}))
              END AS density_norm
    FROM counts
),
ramp AS (
    SELECT *, CASE WHEN density_norm < 0.5 THEN density_norm / 0.5 ELSE (density_norm - 0.5) / 0.5 END AS t
    FROM scaled
)
SELECT {g}clusterAgglomerative, buses_approaching, latitude, longitude, density_norm,
       CASE WHEN density_norm < 0.5
            THEN [CAST(trunc(128 * t) AS INTEGER), CAST(trunc(128 * t) AS INTEGER),
                  CAST(trunc(255 * (1 - t) + 128 * t) AS INTEGER), 180]
            ELSE [CAST(trunc(128 * (1 - t) + 255 * t) AS INTEGER), CAST(trunc(128 * (1 - t)) AS INTEGER),
                  CAST(trunc(128 * (1 - t)) AS INTEGER), 180]
       END AS color
FROM ramp
ORDER BY {g}buses_approaching DESC, clusterAgglomerative
"""


BUS_DENSITY_SQL = density_sql(LATEST_SNAPSHOT_SQL)

BUSIEST_CLUSTERS_TOP5_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY buses_approaching DESC, clusterAgglomerative) AS INTEGER) AS rank,
       clusterAgglomerative, buses_approaching, latitude, longitude
FROM ({BUS_DENSITY_SQL}) d
ORDER BY buses_approaching DESC, clusterAgglomerative
LIMIT 5
"""

MAP_MARKERS_SQL = f"""
SELECT clusterAgglomerative, [longitude, latitude] AS position,
       CAST(buses_approaching * 30 AS BIGINT) AS radius, color AS fill_color,
       CAST(buses_approaching AS VARCHAR) AS label,
       CAST(buses_approaching AS VARCHAR) || ' buses approaching this area' AS tooltip
FROM ({BUS_DENSITY_SQL}) d
"""

LAST_UPDATED_SQL = f"""
SELECT max(pull_time) AS pull_time, strftime(max(pull_time), '%Y-%m-%d %H:%M:%S') AS last_updated
FROM ({LATEST_SNAPSHOT_SQL}) s
"""

DENSITY_HORIZON_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT CAST({m} AS INTEGER) AS horizon_minutes, clusterAgglomerative, buses_approaching, density_norm "
    f"FROM ({density_sql(LATEST_SNAPSHOT_SQL, m)})"
    for m in range(1, 21))

DENSITY_HISTORY_SQL = density_sql(POLL_HISTORY_SQL, 10, group=("poll_id", "pull_time"))

NEAREST_CLUSTERED_STOP_SQL = f"""
WITH {STOP_RESOLUTION_SQL.strip()}
SELECT f.naptanId, f.latitude, f.longitude, n.nearest_naptanId, n.clusterAgglomerative, n.distance_km
FROM fallback_rows f JOIN nearest n USING (latitude, longitude)
"""

UNMATCHED_ARRIVALS_SQL = f"""
WITH {LATEST_POLL_SQL.strip()},
labelled AS (SELECT DISTINCT naptanId FROM clustered_stops WHERE clusterAgglomerative IS NOT NULL),
rows AS (SELECT a.* FROM arrivals a JOIN latest l ON a.poll_id = l.poll_id),
has_targets AS (
    SELECT count(*) > 0 AS yes FROM clustered_stops
    WHERE clusterAgglomerative IS NOT NULL AND {_usable('latitude', 'longitude')}
)
SELECT r.vehicleId, r.naptanId, r.timeToStation,
       CASE WHEN r.naptanId IS NULL OR r.naptanId = 'null' THEN 'placeholder'
            WHEN (SELECT yes FROM has_targets) AND EXISTS (
                SELECT 1 FROM stop_catalogue c
                WHERE c.naptanId = r.naptanId AND {_usable('c.latitude', 'c.longitud')})
            THEN 'fallback'
            ELSE 'dropped' END AS outcome
FROM rows r
WHERE r.naptanId IS NULL OR r.naptanId NOT IN (SELECT naptanId FROM labelled)
"""

ENRICHMENT_STAGE_COUNTS_SQL = f"""
WITH {LATEST_POLL_SQL.strip()},
labelled AS (SELECT DISTINCT naptanId FROM clustered_stops WHERE clusterAgglomerative IS NOT NULL),
rows AS (SELECT a.* FROM arrivals a JOIN latest l ON a.poll_id = l.poll_id),
unmatched AS ({UNMATCHED_ARRIVALS_SQL})
SELECT (SELECT poll_id FROM latest) AS poll_id,
       (SELECT count(*) FROM rows) AS input_rows,
       (SELECT count(*) FROM unmatched WHERE outcome = 'placeholder') AS placeholder_rows,
       (SELECT count(*) FROM rows WHERE naptanId IN (SELECT naptanId FROM labelled)) AS matched_rows,
       (SELECT count(*) FROM unmatched WHERE outcome = 'fallback') AS fallback_rows,
       (SELECT count(*) FROM unmatched WHERE outcome = 'dropped') AS dropped_rows,
       (SELECT count(*) FROM ({LATEST_SNAPSHOT_SQL})) AS snapshot_rows
"""

LOAD_ARRIVAL_POLLS_SQL = """
SELECT a.poll_id, p.requested_at, a.vehicleId, a.naptanId, a.lineId, a.timestamp,
       a.timeToStation, a.stationName
FROM arrivals a JOIN polls p ON a.poll_id = p.poll_id
WHERE p.status = 200
"""

AREA_HOUR_PROFILE_SQL = f"""
WITH per_poll AS (SELECT poll_id, hour(pull_time)::INT AS hour, clusterAgglomerative, buses_approaching
                  FROM ({DENSITY_HISTORY_SQL})),
     hours AS (SELECT hour(pull_time)::INT AS hour, count(DISTINCT poll_id) AS polls
               FROM ({POLL_HISTORY_SQL}) GROUP BY 1)
SELECT clusterAgglomerative, hour, polls, sum(buses_approaching) / polls AS mean_buses,
       max(buses_approaching) AS max_buses
FROM per_poll JOIN hours USING (hour) GROUP BY clusterAgglomerative, hour, polls
"""
