"""Plain-SQL statements of the DBSCAN jobs, by brute force.

Every usable catalogue row is a point; neighbours come from a full pairwise
distance table and clusters from a recursive reachability closure over
core-to-core neighbours.  Fine for checking small tables, not a plan for
large ones.
"""

from busdensity.plans.snapshot_sql import HAVERSINE_KM_SQL

DBSCAN_STOPS_SQL = f"""
WITH RECURSIVE pts AS (
    SELECT row_number() OVER () AS rid, naptanId, latitude, longitud AS longitude
    FROM stop_catalogue
    WHERE latitude IS NOT NULL AND longitud IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitud)
),
pairs AS (
    SELECT a.rid AS a, b.rid AS b FROM pts a JOIN pts b
      ON {HAVERSINE_KM_SQL.format(lat1='a.latitude', lon1='a.longitude', lat2='b.latitude', lon2='b.longitude')} <= 0.35
),
core AS (SELECT a AS rid FROM pairs GROUP BY a HAVING count(*) >= 4),
core_edges AS (
    SELECT p.a, p.b FROM pairs p WHERE p.a IN (SELECT rid FROM core) AND p.b IN (SELECT rid FROM core)
),
reach(src, dst) AS (
    SELECT rid, rid FROM core
    UNION
    SELECT r.src, e.b FROM reach r JOIN core_edges e ON r.dst = e.a
),
comp AS (
    SELECT src AS rid, naptanId AS k_id, latitude AS k_lat, longitude AS k_lon FROM (
        SELECT r.src, p.naptanId, p.latitude, p.longitude,
               row_number() OVER (PARTITION BY r.src ORDER BY p.naptanId, p.latitude, p.longitude) AS rn
        FROM reach r JOIN pts p ON p.rid = r.dst)
    WHERE rn = 1
),
numbered AS (
    SELECT rid, CAST(dense_rank() OVER (ORDER BY k_id, k_lat, k_lon) - 1 AS BIGINT) AS cluster FROM comp
),
border AS (
    SELECT p.a AS rid, min(n.cluster) AS cluster
    FROM pairs p JOIN numbered n ON n.rid = p.b
    WHERE p.a NOT IN (SELECT rid FROM core)
    GROUP BY p.a
),
labelled AS (
    SELECT p.naptanId, p.latitude, p.longitude,
           coalesce(n.cluster, b.cluster, -1) AS cluster,
           CASE WHEN n.cluster IS NOT NULL THEN 'core' WHEN b.cluster IS NOT NULL THEN 'border'
                ELSE 'noise' END AS role
    FROM pts p LEFT JOIN numbered n USING (rid) LEFT JOIN border b USING (rid)
)
SELECT naptanId, latitude, longitude, cluster, role FROM labelled
UNION ALL
SELECT naptanId, latitude, longitud AS longitude, CAST(NULL AS BIGINT) AS cluster, CAST(NULL AS VARCHAR) AS role
FROM stop_catalogue
WHERE NOT (latitude IS NOT NULL AND longitud IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitud))
"""

DBSCAN_SUMMARY_SQL = f"""
SELECT count(DISTINCT CASE WHEN cluster <> -1 THEN cluster END) AS clusters,
       count(CASE WHEN role = 'core' THEN 1 END) AS core_points,
       count(CASE WHEN role = 'border' THEN 1 END) AS border_points,
       count(CASE WHEN role = 'noise' THEN 1 END) AS noise_points,
       count(CASE WHEN role IS NULL THEN 1 END) AS unusable_points
FROM ({DBSCAN_STOPS_SQL})
"""

CLUSTER_SIZES_SQL = f"""
SELECT cluster, count(naptanId) AS stops FROM ({DBSCAN_STOPS_SQL})
WHERE cluster IS NOT NULL GROUP BY cluster
"""

SELECT_CLUSTERS_SQL = f"""
SELECT * FROM ({DBSCAN_STOPS_SQL}) WHERE cluster IS NOT NULL AND cluster <> -1
"""

CLUSTER_STOPS_DBSCAN_SQL = (
    DBSCAN_STOPS_SQL
    .replace("SELECT row_number() OVER () AS rid, naptanId, latitude, longitud AS longitude",
             "SELECT row_number() OVER () AS rid, naptanId, commonName, latitude, longitud AS longitude")
    .replace("SELECT p.naptanId, p.latitude, p.longitude,",
             "SELECT p.naptanId, p.commonName, p.latitude, p.longitude,")
    .replace("SELECT naptanId, latitude, longitude, cluster, role FROM labelled",
             "SELECT naptanId, commonName, latitude, longitude, cluster AS clusterAgglomerative FROM labelled")
    .replace("SELECT naptanId, latitude, longitud AS longitude, CAST(NULL AS BIGINT) AS cluster, "
             "CAST(NULL AS VARCHAR) AS role",
             "SELECT naptanId, commonName, latitude, longitud AS longitude, "
             "CAST(NULL AS BIGINT) AS clusterAgglomerative"))
