"""Continuous snapshot publishing.

Polls and predictions arrive as two streams, unioned into one micro-batch
input.  Each micro-batch lands its predictions in the job's state folder, one
folder per batch id (so a replayed batch adds nothing), and brings a small
table of open polls up to date: those that may still be published, with the
rows read so far and the folders that hold them.  When the newest successful
poll with rows, or the number of its rows, differs from what was last
published, its rows are enriched against freshly read stop tables and published
as snapshot version ``batch_id``; a log row records what each version holds.
Failed or empty polls and polls that land after a newer one change nothing.

Only the newest table of open polls and the newest log row are read, so a batch
costs the same at any age of the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from busdensity import schemas
from busdensity.operators import enrich
from busdensity.sources import published
from busdensity.streaming.sources import read_parquet_stream, trigger_args

# Prediction columns the snapshot needs; only these are kept as stream state.
STATE_FIELDS = ["poll_id", "vehicleId", "naptanId", "timeToStation"]
_STATE_WITHOUT_POLL = T.StructType([f for f in schemas.ARRIVALS.fields
                                    if f.name in STATE_FIELDS and f.name != "poll_id"])
PUBLISH_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def _envelope(polls: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One stream of tagged rows: polls and predictions share one narrow schema.

    Only the prediction columns the snapshot needs are read, so the scan of
    landed prediction files is pruned to them.
    """
    kept = [f for f in schemas.ARRIVALS.fields if f.name in STATE_FIELDS and f.name != "poll_id"]
    poll_rows = polls.select(
        F.lit("poll").alias("kind"), "poll_id", "requested_at", "status",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in kept])
    arrival_rows = arrivals.select(
        F.lit("arrival").alias("kind"), "poll_id",
        F.lit(None).cast("timestamp").alias("requested_at"), F.lit(None).cast("int").alias("status"),
        *[f.name for f in kept])
    return poll_rows.unionByName(arrival_rows)


class SnapshotFolders:
    """Where the snapshot stream keeps its state and outputs."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.open_polls = f"{self.root}/state/open_polls"
        self.arrivals = f"{self.root}/state/arrivals"
        self.publish_log = f"{self.root}/publish_log"
        self.snapshots = f"{self.root}/snapshots"
        self.checkpoint = f"{self.root}/checkpoint"


# ``successful`` is null until the poll itself has landed; ``requested_us`` is its request time in microseconds.
OPEN_POLLS_SCHEMA = "poll_id long, requested_us long, successful boolean, rows long, folders array<string>"


def _age(requested_us: Column, poll_id: Column) -> Column:
    """Orders polls from old to new; one without a request time is oldest."""
    return F.struct(F.coalesce(requested_us.cast("long"), F.lit(-2 ** 63)).alias("us"), poll_id.cast("long").alias("id"))


def with_batch(open_polls: DataFrame, batch: DataFrame, folder: str) -> DataFrame:
    """``open_polls`` brought up to date with the polls and predictions of a batch, which landed in ``folder``."""
    none = F.lit(None)
    polls = batch.where(F.col("kind") == "poll").select(
        "poll_id", F.when(F.col("status") == 200, F.unix_micros("requested_at")).alias("requested_us"),
        F.coalesce(F.col("status") == 200, F.lit(False)).alias("successful"), F.lit(0).cast("long").alias("rows"),
        F.array().cast("array<string>").alias("folders"))
    rows = (batch.where(F.col("kind") == "arrival").groupBy("poll_id").agg(F.count(F.lit(1)).alias("rows"))
            .select("poll_id", none.cast("long").alias("requested_us"), none.cast("boolean").alias("successful"), "rows",
                    F.array(F.lit(folder)).alias("folders")))
    return (open_polls.unionByName(polls).unionByName(rows).groupBy("poll_id")
            .agg(F.max("requested_us").alias("requested_us"), F.max("successful").alias("successful"),
                 F.sum("rows").alias("rows"), F.array_sort(F.flatten(F.collect_list("folders"))).alias("folders")))


def _land_batch(batch: DataFrame, batch_id: int, folders: SnapshotFolders):
    """Keep a batch's predictions and the open polls after it; returns the newest that can be published.

    Polls older than that one are closed.  Predictions of a closed poll that
    come later stay behind as one row of the table.
    """
    spark = batch.sparkSession
    arrivals = batch.where(F.col("kind") == "arrival").select(*STATE_FIELDS)
    folder = published.land_once(arrivals, folders.arrivals, batch_id, partition_by=["poll_id"])
    before = published.read_newest_landed(spark, folders.open_polls, OPEN_POLLS_SCHEMA, below=batch_id)
    polls = with_batch(before, batch, folder).persist()
    age = _age(F.col("requested_us"), F.col("poll_id"))
    try:
        newest = polls.where("successful AND rows > 0").orderBy(age.desc()).first()
        may_come = F.lit(True) if newest is None else age >= _age(F.lit(newest["requested_us"]), F.lit(newest["poll_id"]))
        published.land_once(polls.where(F.col("successful").isNull() | F.col("successful") & may_come).coalesce(1), folders.open_polls, batch_id)
    finally:
        polls.unpersist()
    return newest


def poll_rows_so_far(spark: SparkSession, poll) -> DataFrame:
    """Every prediction of one open poll landed by the stream so far, with the poll's request time."""
    return (spark.read.schema(_STATE_WITHOUT_POLL).parquet(*[f"{f}/poll_id={poll['poll_id']}" for f in poll["folders"]])
            .withColumn("poll_id", F.lit(poll["poll_id"]).cast("long"))
            .withColumn("requested_at", F.timestamp_micros(F.lit(poll["requested_us"]).cast("long"))))


def stop_tables_version(spark: SparkSession, *tables: DataFrame) -> tuple:
    """Identity of the files behind the stop tables: path, size and modification time."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamp = []
    for table in tables:
        for name in sorted(table.inputFiles()):
            path = jvm.org.apache.hadoop.fs.Path(name)
            status = path.getFileSystem(conf).getFileStatus(path)
            stamp.append((name, status.getLen(), status.getModificationTime()))
    return tuple(stamp)


def stop_resolver(load_stop_tables: Callable[[SparkSession], tuple[DataFrame, DataFrame]]) -> Callable[[SparkSession], DataFrame]:
    """A function that resolves all stops of the stop tables, anew only when the files behind them changed."""
    resolved: dict[tuple, DataFrame] = {}

    def resolution_for(spark: SparkSession) -> DataFrame:
        clustered, catalogue = load_stop_tables(spark)
        version = stop_tables_version(spark, clustered, catalogue)
        if version not in resolved:
            resolved.clear()
            resolved[version] = enrich.resolve_all_stops(clustered, catalogue)
        return resolved[version]

    return resolution_for


def snapshot_batch_handler(folders: SnapshotFolders,
                           load_stop_tables: Callable[[SparkSession], tuple[DataFrame, DataFrame]],
                           max_attempts: int = 5):
    """The ``foreachBatch`` function of the snapshot stream.

    The stop tables are read anew for every publishing micro-batch; their stop
    resolution is recomputed only when the files behind them changed.
    """
    resolution_for = stop_resolver(load_stop_tables)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            newest = _land_batch(batch, batch_id, folders)
        finally:
            batch.unpersist()
        if newest is None:
            return
        last = published.read_newest_landed(spark, folders.publish_log, PUBLISH_LOG_SCHEMA, below=batch_id).first()
        if last is not None and last["poll_id"] == newest["poll_id"] and last["rows"] == newest["rows"]:
            return
        rows = enrich.enrich_with_resolution(poll_rows_so_far(spark, newest), resolution_for(spark))
        if published.publish(rows, folders.snapshots, batch_id, max_attempts=max_attempts):
            entry = spark.createDataFrame([(batch_id, newest["poll_id"], newest["rows"])],
                                          PUBLISH_LOG_SCHEMA)
            published.land_once(entry, folders.publish_log, batch_id)

    return handle


def start_snapshot_stream(spark: SparkSession, polls_path: str, arrivals_path: str,
                          load_stop_tables: Callable[[SparkSession], tuple[DataFrame, DataFrame]],
                          root: str, trigger: str | None = "25 seconds",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish a new snapshot version whenever newly landed polls change it.

    ``load_stop_tables(spark)`` returns (clustered_stops, catalogue) and is called
    in every micro-batch that publishes, so changes to the stop tables are
    picked up.  A restart with the same ``root`` resumes from its checkpoint.
    """
    folders = SnapshotFolders(root)
    polls = read_parquet_stream(spark, polls_path, schemas.POLLS, max_files_per_trigger)
    arrivals = read_parquet_stream(spark, arrivals_path, schemas.ARRIVALS, max_files_per_trigger)
    return (_envelope(polls, arrivals).writeStream
            .foreachBatch(snapshot_batch_handler(folders, load_stop_tables))
            .option("checkpointLocation", folders.checkpoint)
            .trigger(**trigger_args(trigger)).start())
