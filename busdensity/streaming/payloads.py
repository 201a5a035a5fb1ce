"""Continuous snapshots from the raw feed.

A poll's answer lands as several files, in any order, mixed with those of other
polls, some of them twice and some cut short.  A streaming aggregation keeps one
small row of state for each poll: which of its files are good, how many it should
have, and where they lie.  Each micro-batch reports the polls that it changed.  Once
a poll is whole and none newer is published, its files are read and its snapshot is
published as a new version; a poll that is published gets another one if more good
files of it land.  Bodies are never kept as state.

What was published is logged by micro-batch, and only the newest entry is read, so
a batch costs the same at any age of the stream.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from busdensity import schemas
from busdensity.operators import enrich
from busdensity.sources import published
from busdensity.sources.tables import parse_feed_payloads, payload_predictions
from busdensity.streaming.snapshots import stop_resolver
from busdensity.streaming.sources import read_parquet_stream, trigger_args

LOG_SCHEMA = "requested_us long, poll_id long, good_files int"


class PayloadFolders:
    """Where the stream keeps its log and outputs."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.publish_log = f"{self.root}/publish_log"
        self.snapshots = f"{self.root}/snapshots"
        self.checkpoint = f"{self.root}/checkpoint"


def polls_in_parts(payloads: DataFrame) -> DataFrame:
    """What has landed of each poll: requested_us, files, good_files, filled and the paths of its good files.

    ``payloads`` needs a column ``path``.  ``files`` and ``requested_us``, the request
    time in microseconds, are the greatest of the poll's rows; ``filled`` tells
    whether it has any prediction.
    """
    found = F.size(payload_predictions())
    rows = payloads.select("payload_id", "poll_id", "files", "requested_at", "path", found.alias("found"))
    good = F.col("found") >= 0
    return rows.groupBy("poll_id").agg(
        F.max(F.unix_micros("requested_at")).alias("requested_us"), F.max("files").alias("files"),
        F.size(F.collect_set(F.when(good, F.col("payload_id")))).alias("good_files"),
        F.coalesce(F.max("found") > 0, F.lit(False)).alias("filled"), F.collect_set(F.when(good, F.col("path"))).alias("paths"))


def poll_predictions(spark: SparkSession, poll) -> DataFrame:
    """Every prediction in the good files of one poll, stamped with the poll's request time."""
    landed = (spark.read.schema(schemas.FEED_PAYLOADS).parquet(*[unquote(p) for p in sorted(poll["paths"])])
              .where(F.col("poll_id") == F.lit(poll["poll_id"])).dropDuplicates(["payload_id"]))
    return parse_feed_payloads(landed).withColumn("requested_at", F.timestamp_micros(F.lit(poll["requested_us"])))


def payload_batch_handler(folders: PayloadFolders,
                          load_stop_tables: Callable[[SparkSession], tuple[DataFrame, DataFrame]], max_attempts: int = 5):
    """The ``foreachBatch`` function: ``polls`` holds the polls that the batch changed."""
    resolution_for = stop_resolver(load_stop_tables)
    age = ("requested_us", "poll_id", "good_files")

    def handle(polls: DataFrame, batch_id: int) -> None:
        spark = polls.sparkSession
        newest = polls.where("filled and good_files >= files").orderBy(F.struct(*age).desc()).first()
        last = published.read_newest_landed(spark, folders.publish_log, LOG_SCHEMA, below=batch_id).first()
        if newest is None or last is not None and [newest[c] for c in age] <= [last[c] for c in age]:
            return
        rows = enrich.enrich_with_resolution(poll_predictions(spark, newest), resolution_for(spark))
        if not published.publish(rows, folders.snapshots, batch_id, max_attempts=max_attempts):
            raise RuntimeError(f"the snapshot of poll {newest['poll_id']} could not be published; a restart tries again")
        entry = spark.createDataFrame([tuple(newest[c] for c in age)], LOG_SCHEMA)
        published.land_once(entry, folders.publish_log, batch_id)

    return handle


def start_payload_stream(spark: SparkSession, payloads_path: str,
                         load_stop_tables: Callable[[SparkSession], tuple[DataFrame, DataFrame]], root: str,
                         trigger: str | None = "25 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish a new snapshot version whenever a newer poll is whole.

    Landed files stay where they are until their poll is published.  A restart
    with the same ``root`` goes on from its checkpoint, which holds the state of
    polls in parts, so no landed file is lost or counted twice.
    """
    folders = PayloadFolders(root)
    payloads = read_parquet_stream(spark, payloads_path, schemas.FEED_PAYLOADS, max_files_per_trigger)
    return (polls_in_parts(payloads.select("*", F.col("_metadata.file_path").alias("path"))).writeStream.outputMode("update")
            .foreachBatch(payload_batch_handler(folders, load_stop_tables))
            .option("checkpointLocation", folders.checkpoint)
            .trigger(**trigger_args(trigger)).start())
