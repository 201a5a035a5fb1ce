"""Streaming jobs drained over the landed tables.

Each job starts its stream with an ``availableNow`` trigger, so every landed
file is processed in micro-batches and the stream stops; the result is what
the stream's sink holds afterwards.  In service the same ``start_*``
functions run with processing-time triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busdensity.clustering.relabel import keep_labels
from busdensity.clustering.ward import ward
from busdensity.operators.discovery import lookup_landed
from busdensity.plans.clustering import CLUSTERED_COLUMNS, publish_clustered_table
from busdensity.plans.snapshot import publish_latest_snapshot
from busdensity.session import new_run_folder
from busdensity.sources import published
from busdensity.sources.areas import areas_folder, areas_in_service
from busdensity.sources.tables import (LandedTables, read_catalogue_with_additions,
                                       read_stop_catalogue, read_stop_responses)
from busdensity.streaming import density as density_stream
from busdensity.streaming import discovery as discovery_stream
from busdensity.streaming import messages as message_stream
from busdensity.streaming import payloads as payload_stream
from busdensity.streaming import snapshots as snapshot_stream


def stop_tables_loader(root: str):
    """A function that reads the stop tables afresh: (clustered_stops, catalogue)."""
    t = LandedTables(root)

    def load(spark: SparkSession):
        return (areas_in_service(spark, t.clustered_stops),
                read_stop_catalogue(spark, t.stop_catalogue))

    return load


def log_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decode and log every completion message; returns the log sink's rows."""
    folder = new_run_folder(spark, "message-log")
    query = message_stream.start_message_log(
        spark, LandedTables(root).messages, f"{folder}/log", f"{folder}/checkpoint", trigger=None)
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/log")


def run_snapshot_stream(spark: SparkSession, root: str, folder: str,
                        max_files_per_trigger: int | None = None) -> None:
    t = LandedTables(root)
    query = snapshot_stream.start_snapshot_stream(
        spark, t.polls, t.arrivals, stop_tables_loader(root), folder, trigger=None,
        max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()


def stream_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Continuous snapshot job over the landed feed; returns the published snapshot."""
    folder = new_run_folder(spark, "snapshot-stream")
    run_snapshot_stream(spark, root, folder)
    return published.read_snapshot(spark, snapshot_stream.SnapshotFolders(folder).snapshots)


def stream_density(spark: SparkSession, root: str) -> DataFrame:
    """Continuous density over the continuously published snapshots; returns the latest output."""
    folder = new_run_folder(spark, "density-stream")
    run_snapshot_stream(spark, root, f"{folder}/snapshots")
    query = density_stream.start_density_stream(
        spark, f"{folder}/snapshots", f"{folder}/density", f"{folder}/checkpoint", trigger=None)
    query.awaitTermination()
    return density_stream.read_density(spark, f"{folder}/density")


def stream_payload_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Continuous snapshot job over the raw landed answers; returns the published snapshot."""
    folder = new_run_folder(spark, "payload-stream")
    query = payload_stream.start_payload_stream(
        spark, LandedTables(root).feed_payloads, stop_tables_loader(root), folder, trigger=None)
    query.awaitTermination()
    return published.read_snapshot(spark, payload_stream.PayloadFolders(folder).snapshots)


def run_discovery_stream(spark: SparkSession, root: str, folder: str) -> None:
    """Continuous discovery over the landed feed, until no id is left waiting."""
    t = LandedTables(root)

    def look_up(queue: DataFrame) -> DataFrame:
        return lookup_landed(queue, read_stop_responses(queue.sparkSession, t.stop_responses))

    query = discovery_stream.start_discovery_stream(
        spark, t.arrivals, t.stop_catalogue, look_up, folder, trigger=None)
    query.awaitTermination()
    discovery_stream.look_up_waiting(spark, t.stop_catalogue, look_up, folder)


def stream_stop_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Continuous discovery over the landed feed; returns every run's lookup outcomes."""
    folder = new_run_folder(spark, "discovery-stream")
    run_discovery_stream(spark, root, folder)
    return discovery_stream.read_run_log(spark, folder)


def stream_stop_discovery_state(spark: SparkSession, root: str) -> DataFrame:
    """The grown catalogue and the failed ids that continuous discovery leaves behind."""
    folder = new_run_folder(spark, "discovery-stream")
    run_discovery_stream(spark, root, folder)
    return discovery_stream.discovery_state(
        spark, read_stop_catalogue(spark, LandedTables(root).stop_catalogue), folder)


def grown_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The landed catalogue with every stop that discovery finds in the feed."""
    folder = new_run_folder(spark, "discovery-stream")
    run_discovery_stream(spark, root, folder)
    return read_catalogue_with_additions(spark, LandedTables(root).stop_catalogue,
                                         discovery_stream.DiscoveryFolders(folder).additions)


def snapshot_after_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Discover stops, then publish the newest poll's snapshot with their areas too."""
    out_root = new_run_folder(spark, "snapshots")
    if not publish_latest_snapshot(spark, root, out_root, catalogue=grown_catalogue(spark, root)):
        raise RuntimeError("the snapshot could not be published")
    return published.read_snapshot(spark, out_root)


def _rebuilt_areas(spark: SparkSession, root: str) -> DataFrame:
    return ward(grown_catalogue(spark, root)).select(*CLUSTERED_COLUMNS)


def refresh_stop_areas(spark: SparkSession, root: str) -> DataFrame:
    """Discover stops, cluster the grown catalogue into areas and publish the stop table.

    Areas are numbered anew; the next snapshot reads them.
    """
    return publish_clustered_table(_rebuilt_areas(spark, root), areas_folder(spark))


def put_areas_in_service(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the areas as above, but publish them under the labels of the areas that they replace.

    Snapshots, dashboards and density history by label stay comparable.
    """
    in_service = areas_in_service(spark, LandedTables(root).clustered_stops)
    return publish_clustered_table(keep_labels(_rebuilt_areas(spark, root).checkpoint(), in_service), areas_folder(spark))
