"""Plain-SQL statement of what the message logger returns over the whole table."""

LOG_MESSAGES_SQL = """
SELECT message_id, publish_time,
       CASE WHEN value IS NULL THEN NULL
            WHEN try(decode(value)) IS NULL THEN NULL
            ELSE 'Received message: ' || decode(value) END AS text
FROM messages
"""

# every catalogue row, and the newest landed answer of every unknown feed id
STREAM_STOP_DISCOVERY_STATE_SQL = r"""
WITH unknown AS (
  SELECT DISTINCT naptanId FROM arrivals
  WHERE naptanId <> 'null' AND naptanId NOT IN (SELECT naptanId FROM stop_catalogue WHERE naptanId IS NOT NULL)),
answers AS (
  SELECT naptanId, arg_max(status, (fetched_at, lookup_id)) AS status,
         max_by(struct_pack(body := body), (fetched_at, lookup_id)).body AS body
  FROM stop_responses GROUP BY naptanId),
looked_up AS (
  SELECT u.naptanId, status, CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                                  THEN body::JSON END AS found
  FROM unknown u LEFT JOIN answers USING (naptanId))
SELECT naptanId, 'catalogued' AS state, NULL::INT AS status, commonName, latitude, longitud AS longitude
FROM stop_catalogue
UNION ALL
SELECT naptanId, CASE WHEN found IS NULL THEN 'failed' ELSE 'stored' END, status, found ->> 'commonName',
       TRY_CAST(found ->> 'lat' AS DOUBLE), TRY_CAST(found ->> 'lon' AS DOUBLE)
FROM looked_up
"""
