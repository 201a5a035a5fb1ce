"""Continuous stop discovery.

Every micro-batch of landed predictions adds its unknown stop ids to those that
wait.  At most ``limit`` ids per landed poll are then looked up, new ids first and
earlier failures last, and the stored stops are appended as a new catalogue
partition.  Ids beyond the cap wait for later batches, or for
``look_up_waiting`` once the feed has ended.

The state is one small table per step, of which only the newest is read: ids
that wait and ids that failed.  Outcomes are logged before stops are appended,
and stops that the catalogue has are not appended again, so a replayed batch
neither loses nor repeats a stop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from busdensity import schemas
from busdensity.operators import discovery as disc
from busdensity.operators.components import rewritten
from busdensity.operators.enrich import real_stop_id
from busdensity.session import new_run_folder
from busdensity.sources.stop_files import append_catalogue_partition
from busdensity.sources import published
from busdensity.sources.tables import read_catalogue_with_additions
from busdensity.streaming.sources import read_parquet_stream, trigger_args

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("looked_up_at", T.TimestampType()),
    T.StructField("naptanId", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("stored", T.BooleanType()),
    T.StructField("commonName", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


STATE_SCHEMA = T.StructType([
    T.StructField("naptanId", T.StringType()),
    T.StructField("failed", T.BooleanType()),
])
# Steps are numbered by batch; those between two batches follow the first one.
STEPS_PER_BATCH = 1_000_000


class DiscoveryFolders:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.additions = f"{self.root}/catalogue_additions"
        self.run_log = f"{self.root}/run_log"
        self.state = f"{self.root}/state"
        self.checkpoint = f"{self.root}/checkpoint"


def discovery_step(spark: SparkSession, catalogue_path: str, look_up: Callable[[DataFrame], DataFrame],
                   folders: DiscoveryFolders, step: int, seen: DataFrame, limit: int,
                   now: dt.datetime) -> int:
    """Look up at most ``limit`` of the ids in ``seen`` and of those left over; returns how many still wait."""
    catalogue = read_catalogue_with_additions(spark, catalogue_path, folders.additions)
    known, rows = catalogue.select("naptanId").distinct(), F.count(F.lit(1)).alias("rows")
    before = published.read_newest_landed(spark, folders.state, STATE_SCHEMA, below=step)
    unknown, _ = rewritten(
        before.union(seen.select("naptanId", F.lit(False)))
        .groupBy("naptanId").agg(F.max("failed").alias("failed_before"))
        .join(known, "naptanId", "left_anti"), new_run_folder(spark, "unknown-stops"), rows)
    results = look_up(disc.first_in_queue(unknown, limit)).select(
        F.lit(step // STEPS_PER_BATCH).cast("long").alias("batch_id"),
        F.lit(now).cast("timestamp").alias("looked_up_at"),
        "naptanId", "status", "stored", "commonName", "latitude", "longitude")
    published.land_once(results, folders.run_log, step)
    # read back: a replayed step goes on with what it logged, and a service is asked once
    logged = published.read_newest_landed(spark, folders.run_log, RUN_LOG_SCHEMA, below=step + 1)
    stored = logged.where("stored").select("naptanId", "commonName", "latitude", "longitude")
    append_catalogue_partition(stored.join(known, "naptanId", "left_anti"), folders.additions, now)
    left = unknown.join(logged.select("naptanId", "stored"), "naptanId", "left").where("not coalesce(stored, false)")
    published.land_once(left.select("naptanId", (F.col("failed_before") | F.col("stored").isNotNull()).alias("failed")),
                        folders.state, step)
    return published.read_newest_landed(spark, folders.state, STATE_SCHEMA, below=step + 1).where("not failed").count()


def discovery_batch_handler(catalogue_path: str, look_up: Callable[[DataFrame], DataFrame],
                            folders: DiscoveryFolders, limit: int = disc.DEFAULT_LOOKUP_LIMIT,
                            clock: Callable[[], dt.datetime] | None = None):
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs, _ = rewritten(batch.select("poll_id", "naptanId").distinct(),
                             new_run_folder(batch.sparkSession, "seen-stops"), F.count(F.lit(1)).alias("rows"))
        polls = pairs.select("poll_id").distinct().count()
        seen = pairs.where(real_stop_id()).select("naptanId").distinct()
        discovery_step(batch.sparkSession, catalogue_path, look_up, folders, batch_id * STEPS_PER_BATCH,
                       seen, limit * max(polls, 1), clock())

    return handle


def look_up_waiting(spark: SparkSession, catalogue_path: str, look_up: Callable[[DataFrame], DataFrame],
                    root: str, limit: int = disc.DEFAULT_LOOKUP_LIMIT) -> None:
    """Look up what a stopped stream left waiting, ``limit`` ids at a time, until nothing waits."""
    folders = DiscoveryFolders(root)
    waiting = 1
    while waiting:
        step = published.newest_number(spark, folders.state) + 1
        nothing = spark.createDataFrame([], STATE_SCHEMA)
        before = published.read_newest_landed(spark, folders.state, STATE_SCHEMA, below=step)
        if not before.where("not failed").count():
            return
        waiting = discovery_step(spark, catalogue_path, look_up, folders, step, nothing, limit,
                                 dt.datetime.now(dt.timezone.utc))


def start_discovery_stream(spark: SparkSession, arrivals_path: str, catalogue_path: str,
                           look_up: Callable[[DataFrame], DataFrame], root: str,
                           trigger: str | None = "60 seconds",
                           limit: int = disc.DEFAULT_LOOKUP_LIMIT,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Grow the catalogue from every micro-batch of landed predictions.

    ``look_up`` takes the queue and returns each id's outcome, as
    ``operators.discovery.lookup_landed`` and ``lookup_live`` do.
    """
    folders = DiscoveryFolders(root)
    arrivals = read_parquet_stream(spark, arrivals_path, schemas.ARRIVALS, max_files_per_trigger)
    return (arrivals.select("poll_id", "naptanId").writeStream
            .foreachBatch(discovery_batch_handler(catalogue_path, look_up, folders, limit))
            .option("checkpointLocation", folders.checkpoint)
            .trigger(**trigger_args(trigger)).start())


def discovery_state(spark: SparkSession, catalogue: DataFrame, root: str) -> DataFrame:
    """The catalogue's rows, and the last outcome of every id that was looked up."""
    last = (read_run_log(spark, root).groupBy("naptanId")
            .agg(F.max_by(F.struct("status", "stored", "commonName", "latitude", "longitude"),
                          F.struct("batch_id", "looked_up_at")).alias("r")))
    return (catalogue.select("naptanId", F.lit("catalogued").alias("state"), F.lit(None).cast("int").alias("status"),
                             "commonName", "latitude", "longitude")
            .union(last.select("naptanId", F.when(F.col("r.stored"), "stored").otherwise("failed"),
                               "r.status", "r.commonName", "r.latitude", "r.longitude")))


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Every completed discovery run's lookup outcomes."""
    return (published.read_landed(spark, DiscoveryFolders(root).run_log, RUN_LOG_SCHEMA)
            .select(*[f.name for f in RUN_LOG_SCHEMA.fields]))
