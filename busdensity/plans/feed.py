"""Feed health jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from busdensity.operators import enrich, feed_audit
from busdensity.session import new_run_folder
from busdensity.sources.areas import areas_in_service
from busdensity.sources.tables import (LandedTables, parse_feed_payloads, read_arrivals,
                                       read_feed_payloads, read_polls, read_stop_catalogue, rejected_payloads)

log = logging.getLogger(__name__)


def poll_landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every poll with its landing delay, rows landed and whether a success came back empty."""
    t = LandedTables(root)
    return feed_audit.poll_landing_audit(read_polls(spark, t.polls), read_arrivals(spark, t.arrivals))


def repeated_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per poll, how many landed predictions are repeats of another row."""
    t = LandedTables(root)
    return feed_audit.repeated_predictions(read_arrivals(spark, t.arrivals), read_polls(spark, t.polls))


def load_feed_payloads(spark: SparkSession, root: str, rejected: str | None = None) -> DataFrame:
    """Typed predictions of every landed raw answer, with the poll that each came from.

    Answers that hold no array are written to the new folder ``rejected`` (one
    under the shared folder by default), and their number is logged.
    """
    payloads = read_feed_payloads(spark, LandedTables(root).feed_payloads)
    rejected = rejected or new_run_folder(spark, "rejected-payloads")
    rejected_payloads(payloads).write.parquet(rejected)
    count = spark.read.parquet(rejected).count()
    if count:
        log.warning("%d landed answers hold no predictions; they are listed in %s", count, rejected)
    return parse_feed_payloads(payloads)


def snapshot_publish_history(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot that the continuous job publishes when polls are handled as they land."""
    t = LandedTables(root)
    stops = enrich.resolve_all_stops(areas_in_service(spark, t.clustered_stops), read_stop_catalogue(spark, t.stop_catalogue))
    return feed_audit.publish_history(read_polls(spark, t.polls), read_arrivals(spark, t.arrivals), stops)
