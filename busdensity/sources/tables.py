"""Readers for the landed tables.

Each reader takes a path and declares its schema.  Parquet is the landing
format; the catalogue can also be read from the CSV folders that discovery
appends to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busdensity import schemas
from busdensity.functions.text import is_json_array
from busdensity.functions.times import instant_from_parts

# CSV options shared by every stop and snapshot file: quotes are doubled inside
# fields, spaces are kept, embedded new lines are allowed.  Nulls are empty
# fields and empty texts are written as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Readers take only unquoted empty fields as null; with Spark's default null
# text, which is empty, "" would be null too.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


@dataclass(frozen=True)
class LandedTables:
    """Locations of the landed tables under one folder (``<root>/<name>.parquet``)."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @property
    def polls(self) -> str:
        return self.path("polls")

    @property
    def arrivals(self) -> str:
        return self.path("arrivals")

    @property
    def stop_catalogue(self) -> str:
        return self.path("stop_catalogue")

    @property
    def clustered_stops(self) -> str:
        return self.path("clustered_stops")

    @property
    def stop_responses(self) -> str:
        return self.path("stop_responses")

    @property
    def feed_payloads(self) -> str:
        return self.path("feed_payloads")

    @property
    def lookup_service(self) -> str:
        return self.path("lookup_service")

    @property
    def messages(self) -> str:
        return self.path("messages")


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.POLLS).parquet(path)


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ARRIVALS).parquet(path)


def read_arrival_payloads(spark: SparkSession, path: str, poll_id: int | None = None) -> DataFrame:
    """Raw feed payloads (one JSON array of predictions per file) as prediction rows.

    Fields the feed adds beyond the declared ones are ignored; a failed poll's
    payload (an error object, or no file) yields no rows.  ``poll_id`` tags the
    rows when the payload does not carry it.
    """
    fields = [f for f in schemas.ARRIVALS.fields if f.name != "poll_id"]
    rows = (spark.read.schema(T.StructType(fields)).option("multiLine", "true")
            .option("mode", "PERMISSIVE").json(path))
    rows = rows.where(F.col("timeToStation").isNotNull() | F.col("naptanId").isNotNull())
    return rows.select(F.lit(poll_id).cast("long").alias("poll_id"), *[f.name for f in fields])


def read_feed_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed answers, one row per file; copies of a file count once."""
    return spark.read.schema(schemas.FEED_PAYLOADS).parquet(path).dropDuplicates(["payload_id"])


def payload_predictions() -> Column:
    """The predictions of a landed answer as an array; null unless all of its body is one JSON array."""
    fields = ["vehicleId", "naptanId", "stationName", "lineId", "timestamp", "timeToStation"]
    prediction = T.StructType([f for f in schemas.ARRIVALS.fields if f.name in fields])
    return F.when(is_json_array("body"), F.filter(F.from_json("body", T.ArrayType(prediction)), lambda p: p.isNotNull()))


def parse_feed_payloads(payloads: DataFrame) -> DataFrame:
    """Typed predictions of every landed answer, with the poll that each came from.

    An answer counts when all of it is one JSON array; see ``rejected_payloads``
    for the others.  Repeated predictions stay.
    """
    return (payloads.select("payload_id", "poll_id", "requested_at", F.explode(payload_predictions()).alias("p"))
            .select("payload_id", "poll_id", "requested_at", "p.vehicleId", "p.naptanId", "p.stationName", "p.lineId",
                    "p.timestamp", "p.timeToStation"))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Landed answers that hold no JSON array: null, cut short, an error object or a web page."""
    return payloads.where(~is_json_array("body")).select("payload_id", "poll_id", "requested_at", "body")


def read_clustered_stops(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CLUSTERED_STOPS).parquet(path)


def read_stop_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STOP_RESPONSES).parquet(path)


def read_lookup_service(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOOKUP_SERVICE).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MESSAGES).parquet(path)


def _typed_catalogue(raw: DataFrame) -> DataFrame:
    return raw.select(
        "naptanId", "commonName", "latitude",
        F.coalesce("longitud", "longitude").alias("longitude"),
        instant_from_parts("year", "month", "day", "hour", "minute").alias("written_at"),
    )


def read_stop_catalogue(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The whole catalogue as typed rows.

    Output: naptanId, commonName, latitude, longitude, written_at (UTC, from the
    year/month/day/hour/minute values, null when they do not form a time).
    The stored ``longitud`` or ``longitude`` column is accepted.  ``fmt`` is
    ``parquet`` or ``csv``; CSV folders are laid out as
    ``year=/month=/day=/hour=/minute=`` partitions.
    """
    reader = spark.read.schema(schemas.STOP_CATALOGUE_STORED)
    if fmt == "csv":
        raw = reader.options(**CSV_READ_OPTIONS).csv(path)
    else:
        raw = reader.parquet(path)
    return _typed_catalogue(raw)


def read_catalogue_with_additions(spark: SparkSession, base_path: str,
                                  additions_path: str | None) -> DataFrame:
    """Catalogue = the landed base table plus every CSV partition discovery appended."""
    base = read_stop_catalogue(spark, base_path)
    if additions_path is None or not path_exists(spark, additions_path):
        return base
    return base.unionByName(read_stop_catalogue(spark, additions_path, fmt="csv"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
