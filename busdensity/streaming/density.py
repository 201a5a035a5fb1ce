"""Continuous dashboard density.

Reads the snapshot stream's publish log as a stream.  Each micro-batch takes
the newest complete snapshot version, computes bus density on that version
alone and publishes it as the same version number of the density output, so
the output is replaced as a whole and counts never accumulate across
snapshots.  A version already published is skipped, so replays and restarts
do not double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from busdensity import schemas
from busdensity.operators import density as dens
from busdensity.sources import published
from busdensity.streaming.snapshots import PUBLISH_LOG_SCHEMA, SnapshotFolders
from busdensity.streaming.sources import trigger_args


def density_batch_handler(snapshot_root: str, density_root: str,
                          minutes: float = dens.DEFAULT_HORIZON_MINUTES):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = published.latest_version(spark, snapshot_root)
        if version is None or published.is_complete(spark, density_root, version):
            return
        snapshot = published.read_latest(spark, snapshot_root, schemas.SNAPSHOT)
        published.publish(dens.bus_density(snapshot, minutes), density_root, version,
                          fmt="parquet")

    return handle


def read_density(spark: SparkSession, density_root: str) -> DataFrame:
    """The newest density output, busiest area first."""
    return (published.read_latest(spark, density_root, schemas.DENSITY, fmt="parquet")
            .orderBy(F.col("buses_approaching").desc(), F.col("clusterAgglomerative").asc()))


def start_density_stream(spark: SparkSession, snapshot_stream_root: str, density_root: str,
                         checkpoint: str, trigger: str | None = "30 seconds",
                         minutes: float = dens.DEFAULT_HORIZON_MINUTES) -> StreamingQuery:
    """Refresh the density output whenever the snapshot stream publishes a version."""
    folders = SnapshotFolders(snapshot_stream_root)
    published.make_folder(spark, folders.publish_log)
    log = spark.readStream.schema(PUBLISH_LOG_SCHEMA).parquet(folders.publish_log)
    return (log.writeStream
            .foreachBatch(density_batch_handler(folders.snapshots, density_root, minutes))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_args(trigger)).start())
