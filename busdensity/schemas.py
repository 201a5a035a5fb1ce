"""Declared schemas of the landed tables and of the published outputs.

Every read declares its schema; nothing is inferred.
"""

from pyspark.sql import types as T

POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("collector", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

ARRIVALS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("vehicleId", T.StringType()),
    T.StructField("naptanId", T.StringType()),
    T.StructField("stationName", T.StringType()),
    T.StructField("lineId", T.StringType()),
    T.StructField("platformName", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("destinationName", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("timeToStation", T.LongType()),
    T.StructField("expectedArrival", T.StringType()),
])

# The catalogue stores the east coordinate as ``longitud``; both spellings are
# declared so either file layout reads without inference.
STOP_CATALOGUE_STORED = T.StructType([
    T.StructField("naptanId", T.StringType()),
    T.StructField("commonName", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitud", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("minute", T.StringType()),
])

STOPS = T.StructType([
    T.StructField("naptanId", T.StringType()),
    T.StructField("commonName", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

CLUSTERED_STOPS = T.StructType([
    T.StructField("naptanId", T.StringType()),
    T.StructField("commonName", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("clusterAgglomerative", T.LongType()),
])

STOP_RESPONSES = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("naptanId", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# Fields of a stop lookup answer that discovery keeps.  Coordinates are read as
# text first so that numbers and numeric strings both parse.
STOP_RESPONSE_BODY = T.StructType([
    T.StructField("commonName", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
])

SNAPSHOT = T.StructType([
    T.StructField("vehicleId", T.StringType()),
    T.StructField("naptanId", T.StringType()),
    T.StructField("timeToStation", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("clusterAgglomerative", T.LongType()),
    T.StructField("pull_time", T.TimestampNTZType()),
])

SNAPSHOT_EXTRA = T.StructType([
    T.StructField("vehicleId", T.StringType()),
    T.StructField("naptanId", T.StringType()),
    T.StructField("lineId", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("timeToStation", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("clusterAgglomerative", T.LongType()),
    T.StructField("pull_time", T.TimestampNTZType()),
])

DENSITY = T.StructType([
    T.StructField("clusterAgglomerative", T.LongType()),
    T.StructField("buses_approaching", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("density_norm", T.DoubleType()),
    T.StructField("color", T.ArrayType(T.IntegerType())),
])

#: Landed answers of the feed, one row per file.
FEED_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("files", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

#: Recorded answers of the stop lookup service, to be given one after another.
LOOKUP_SERVICE = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("naptanId", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])
