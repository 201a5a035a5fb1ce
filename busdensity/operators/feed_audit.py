"""Health checks of the landed feed.

The collectors land one payload per poll.  Polls can fail, come back empty,
land late, or land twice; single predictions can be repeated.  These checks
report all of that per poll so a data team can see when the snapshot is
built from stale or repeated input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.functions.text import row_digest
from busdensity.functions.times import wall_clock
from busdensity.operators.enrich import successful_polls
from busdensity.operators.joins import join_dimension
from busdensity.operators.ranking import greatest_before, number_rows


def poll_landing_audit(polls: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per poll: status, request and landing times, delay and rows landed.

    ``landing_delay_s`` is landed_at - requested_at in seconds; ``rows`` counts
    the poll's predictions (pre-aggregated per poll, so a large poll is not
    moved whole); ``empty_success`` marks a successful poll with no rows.
    """
    rows = arrivals.groupBy("poll_id").agg(F.count(F.lit(1)).alias("rows"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)
    audited = polls.join(rows, "poll_id", "left")
    return audited.select(
        "poll_id", "collector", "status", "requested_at", "landed_at",
        delay.alias("landing_delay_s"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        ((F.col("status") == 200) & F.col("rows").isNull()).alias("empty_success"))


def repeated_predictions(arrivals: DataFrame, polls: DataFrame) -> DataFrame:
    """Per poll with rows: rows, distinct rows and the surplus copies of repeated rows.

    Rows are compared on every column, by a digest of the whole row: a task
    keeps all different rows of its part of the feed, so these must be small.
    It also spreads a hot stop over many keys; the per-poll totals are then summed.
    """
    rows = arrivals.select("poll_id", row_digest(*arrivals.columns).alias("row"))
    copies = (rows.groupBy("poll_id", "row").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("poll_id")
              .agg(F.sum("n").cast("long").alias("rows"),
                   F.count(F.lit(1)).alias("distinct_rows"),
                   F.sum(F.col("n") - 1).cast("long").alias("repeated_rows")))
    known = polls.select("poll_id", "status")
    return join_dimension(copies, known, "poll_id", "left").select(
        "poll_id", "status", "rows", "distinct_rows", "repeated_rows")


def publish_history(polls: DataFrame, arrivals: DataFrame, stops: DataFrame) -> DataFrame:
    """The snapshots published when every poll is handled alone, the moment it lands.

    A successful poll with rows is published unless a newer one landed before it.
    ``stops`` are the area rows of every stop, as ``resolve_all_stops`` gives them.
    Returns version (from 1), poll_id, published_at, pull_time and row_count, the
    rows of the snapshot.  Predictions are counted by poll and stop before they
    meet the stops, so neither a large poll nor a busy stop is moved whole.
    """
    areas = stops.groupBy("naptanId").agg(F.count(F.lit(1)).alias("areas"))
    landed = arrivals.groupBy("poll_id", "naptanId").agg(F.count(F.lit(1)).alias("n"))
    rows = (join_dimension(landed, areas, "naptanId", "left").groupBy("poll_id")
            .agg(F.sum(F.col("n") * F.coalesce("areas", F.lit(0))).alias("row_count")))
    handled = successful_polls(polls).join(rows, "poll_id").select("poll_id", "requested_at", "landed_at", "row_count")
    order, own = [F.col("landed_at").asc(), F.col("poll_id").asc()], F.struct("requested_at", "poll_id")
    seen = greatest_before(handled, order, own, "newest")
    published = number_rows(seen.where(F.col("newest").isNull() | (own > F.col("newest"))).drop("newest"), order, "place")
    return published.select((F.col("place") + 1).alias("version"), "poll_id", F.col("landed_at").alias("published_at"),
                            wall_clock("requested_at").alias("pull_time"), "row_count")
