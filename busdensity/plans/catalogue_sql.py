"""Plain-SQL statements of what the catalogue, inspection and discovery jobs return.

They run with the landed tables registered as views under their table names.
"""


def _usable(lat: str, lon: str) -> str:
    return f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}))"


LOAD_STOP_CATALOGUE_SQL = """
SELECT naptanId, commonName, latitude, longitud AS longitude,
       CASE WHEN try_cast(year AS INTEGER) IS NOT NULL AND try_cast(month AS INTEGER) IS NOT NULL
             AND try_cast(day AS INTEGER) IS NOT NULL AND try_cast(hour AS INTEGER) IS NOT NULL
             AND try_cast(minute AS INTEGER) IS NOT NULL
            THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:00', try_cast(year AS INTEGER),
                     try_cast(month AS INTEGER), try_cast(day AS INTEGER),
                     try_cast(hour AS INTEGER), try_cast(minute AS INTEGER)), '%Y-%m-%d %H:%M:%S')
                 AT TIME ZONE 'UTC'
       END AS written_at
FROM stop_catalogue
"""

DROP_AMBIGUOUS_STOPS_SQL = """
SELECT naptanId, commonName, latitude, longitude FROM (
    SELECT naptanId, commonName, latitude, longitud AS longitude,
           count(*) OVER (PARTITION BY naptanId) AS copies
    FROM stop_catalogue)
WHERE copies = 1
"""

STOPS_CENTRE_SQL = """
SELECT avg(CASE WHEN latitude IS NOT NULL AND NOT isnan(latitude) THEN latitude END) AS latitude,
       avg(CASE WHEN longitud IS NOT NULL AND NOT isnan(longitud) THEN longitud END) AS longitude,
       count(CASE WHEN latitude IS NOT NULL AND NOT isnan(latitude)
                   AND longitud IS NOT NULL AND NOT isnan(longitud) THEN 1 END) AS stops
FROM stop_catalogue
"""

STOP_NAME_COLORS_SQL = """
SELECT naptanId, commonName,
       [CAST(h % 255 AS INTEGER), CAST((3 * h) % 255 AS INTEGER), CAST((7 * h) % 255 AS INTEGER)] AS color
FROM (SELECT naptanId, commonName, ('0x' || substr(md5(commonName), 1, 8))::UBIGINT::BIGINT AS h
      FROM stop_catalogue WHERE commonName IS NOT NULL)
"""

STOP_CATALOGUE_AUDIT_SQL = f"""
SELECT * FROM (
    SELECT naptanId, count(*) AS copies,
           count(CASE WHEN NOT {_usable('latitude', 'longitud')} THEN 1 END) AS missing_coordinates,
           count(CASE WHEN latitude = 0 AND longitud = 0 THEN 1 END) AS zero_coordinates,
           count(CASE WHEN commonName IS NULL THEN 1 END) AS missing_names,
           count(DISTINCT commonName) AS distinct_names
    FROM stop_catalogue GROUP BY naptanId)
WHERE naptanId IS NULL OR copies > 1 OR missing_coordinates > 0 OR zero_coordinates > 0
   OR missing_names > 0
"""

UNKNOWN_STOP_IDS_SQL = """
SELECT naptanId, count(*) AS predictions, count(DISTINCT poll_id) AS polls,
       min(timestamp) AS first_seen
FROM arrivals
WHERE naptanId IS NOT NULL AND naptanId <> 'null'
  AND naptanId NOT IN (SELECT naptanId FROM stop_catalogue WHERE naptanId IS NOT NULL)
GROUP BY naptanId
"""

STOP_COVERAGE_SQL = """
WITH ids AS (
    SELECT naptanId FROM arrivals UNION SELECT naptanId FROM stop_catalogue
    UNION SELECT naptanId FROM clustered_stops)
SELECT i.naptanId,
       EXISTS (SELECT 1 FROM arrivals a WHERE a.naptanId = i.naptanId) AS in_feed,
       EXISTS (SELECT 1 FROM stop_catalogue c WHERE c.naptanId = i.naptanId) AS in_catalogue,
       EXISTS (SELECT 1 FROM clustered_stops s WHERE s.naptanId = i.naptanId
               AND s.clusterAgglomerative IS NOT NULL) AS labelled,
       (SELECT count(*) FROM stop_catalogue c WHERE c.naptanId = i.naptanId) AS catalogue_rows
FROM ids i WHERE i.naptanId IS NOT NULL
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'arrivals' AS table_name, count(*) AS row_count FROM arrivals
UNION ALL SELECT 'polls', count(*) FROM polls
UNION ALL SELECT 'stop_catalogue', count(*) FROM stop_catalogue
UNION ALL SELECT 'clustered_stops', count(*) FROM clustered_stops
UNION ALL SELECT 'stop_responses', count(*) FROM stop_responses
UNION ALL SELECT 'messages', count(*) FROM messages
"""

ARRIVALS_AT_STATION_SQL = """
SELECT * FROM arrivals
WHERE stationName = (SELECT stationName FROM arrivals WHERE stationName IS NOT NULL
                     GROUP BY stationName ORDER BY count(*) DESC, stationName LIMIT 1)
"""

ARRIVALS_BY_VEHICLE_SQL = """
SELECT vehicleId, naptanId, lineId, timestamp, timeToStation, stationName
FROM arrivals ORDER BY vehicleId ASC NULLS LAST
"""

_PARSED = """
    CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' THEN true ELSE false END"""

_FIELD = """CASE WHEN json_type(body, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
                 THEN try_cast(json_extract_string(body, '$.{f}') AS DOUBLE) END"""

PARSE_STOP_RESPONSES_SQL = f"""
SELECT lookup_id, naptanId, status, ok,
       CASE WHEN ok THEN json_extract_string(body, '$.commonName') END AS commonName,
       CASE WHEN ok THEN {_FIELD.format(f='lat')} END AS latitude,
       CASE WHEN ok THEN {_FIELD.format(f='lon')} END AS longitude
FROM (SELECT *, {_PARSED.strip()} AS ok FROM stop_responses)
"""

STOP_LOOKUP_QUEUE_SQL = """
WITH candidates AS (
    SELECT DISTINCT naptanId FROM arrivals
    WHERE naptanId IS NOT NULL AND naptanId <> 'null'
      AND naptanId NOT IN (SELECT naptanId FROM stop_catalogue WHERE naptanId IS NOT NULL)),
last AS (
    SELECT naptanId, status FROM (
        SELECT *, row_number() OVER (PARTITION BY naptanId ORDER BY fetched_at DESC, lookup_id DESC) AS rn
        FROM stop_responses) WHERE rn = 1),
flagged AS (
    SELECT c.naptanId, coalesce(l.status <> 200, false) AS failed_before
    FROM candidates c LEFT JOIN last l USING (naptanId))
SELECT CAST(row_number() OVER (ORDER BY failed_before, naptanId) AS INTEGER) AS position,
       naptanId, failed_before
FROM flagged ORDER BY failed_before, naptanId LIMIT 300
"""

LOOKUP_BATCHES_SQL = f"""
SELECT CAST(floor((position - 1) / 20) AS INTEGER) AS batch_no,
       string_agg(naptanId, ',' ORDER BY position) AS ids,
       CAST(count(*) AS INTEGER) AS n_ids
FROM ({STOP_LOOKUP_QUEUE_SQL}) GROUP BY 1
"""

DISCOVER_STOPS_SQL = f"""
WITH queue AS ({STOP_LOOKUP_QUEUE_SQL}),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY naptanId ORDER BY fetched_at DESC, lookup_id DESC) AS rn
        FROM stop_responses) WHERE rn = 1),
parsed AS ({PARSE_STOP_RESPONSES_SQL.replace('FROM stop_responses', 'FROM last')})
SELECT q.naptanId, p.status, coalesce(p.ok, false) AS stored, p.commonName, p.latitude, p.longitude
FROM queue q LEFT JOIN parsed p USING (naptanId)
"""

APPEND_STOPS_FLAT_SQL = f"""
SELECT naptanId, commonName, latitude, longitud AS longitude FROM stop_catalogue
UNION ALL
SELECT naptanId, commonName, latitude, longitude FROM ({DISCOVER_STOPS_SQL}) WHERE stored
"""

LIVE_STOP_LOOKUP_SQL = f"""
WITH unknown AS (
    SELECT DISTINCT naptanId FROM arrivals
    WHERE naptanId IS NOT NULL AND naptanId <> 'null' AND naptanId NOT IN (SELECT naptanId FROM stop_catalogue WHERE naptanId IS NOT NULL)),
answers AS (
    SELECT *, answer_id AS lookup_id, row_number() OVER (PARTITION BY naptanId ORDER BY answer_id) AS request FROM lookup_service),
parsed AS ({PARSE_STOP_RESPONSES_SQL.replace('FROM stop_responses', 'FROM answers').replace('SELECT lookup_id,', 'SELECT request,', 1)}),
used AS (
    SELECT naptanId, coalesce(min(request) FILTER (WHERE ok), max(request)) AS requests FROM parsed GROUP BY naptanId)
SELECT naptanId, coalesce(u.requests, 0) AS requests, p.status, coalesce(p.ok, false) AS stored, p.commonName, p.latitude, p.longitude
FROM unknown LEFT JOIN used u USING (naptanId) LEFT JOIN parsed p USING (naptanId)
WHERE u.requests IS NULL OR p.request = u.requests
"""
