"""Jobs that tell how buses really run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busdensity.operators import reach, service
from busdensity.plans.snapshot import latest_snapshot, load_arrival_polls
from busdensity.session import new_run_folder
from busdensity.sources.tables import LandedTables, parse_feed_payloads, read_feed_payloads
from busdensity.streaming import calls


def segment_times(spark: SparkSession, root: str) -> DataFrame:
    """Travel time between neighbouring stops by hour of the day, to find where and when traffic holds buses up."""
    return service.segment_times(load_arrival_polls(spark, root))


def waiting_times(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between buses and riders' mean wait for every line at every stop, to find lines whose buses bunch."""
    return service.waiting_times(load_arrival_polls(spark, root))


def stream_bus_calls(spark: SparkSession, root: str) -> DataFrame:
    """Continuous log of bus calls over the raw landed answers; returns the log once all are read."""
    folder = new_run_folder(spark, "call-stream")
    calls.start_call_stream(spark, LandedTables(root).feed_payloads, folder, trigger=None).awaitTermination()
    return calls.read_calls(spark, folder)


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the feed's predictions by minutes ahead, to tell which horizon can be trusted."""
    return service.prediction_accuracy(parse_feed_payloads(read_feed_payloads(spark, LandedTables(root).feed_payloads)))


def area_reach(spark: SparkSession, root: str) -> DataFrame:
    """How soon a rider can get from each stop area to every other with the buses of the newest poll."""
    return reach.area_reach(latest_snapshot(spark, root))
