"""How buses really run, worked out from the feed's predictions: travel times, waiting times, calls and accuracy.

The feed only predicts.  Rows of one bus at one stop, in order of the predicted
moment, form a visit until a step of more than ten minutes starts the next one.  The
last thing said about a visit tells when the bus came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busdensity.functions.times import wall_clock
from busdensity.operators.enrich import PLACEHOLDER_ID

#: Predicted moments of one visit are at most this many seconds apart.
VISIT_STEP = 600
#: A bus has called when the last prediction left it at most this many seconds.
CALL_WITHIN = 60


def real_stop(stop: Column | str) -> Column:
    """True when a stop id is neither null nor the feed's placeholder."""
    stop = F.col(stop) if isinstance(stop, str) else stop
    return stop.isNotNull() & (stop != PLACEHOLDER_ID)


def segment_times(history: DataFrame) -> DataFrame:
    """Mean travel time between neighbouring stops of a bus's run, by London hour of the poll.

    ``history`` holds poll_id, requested_at, vehicleId, naptanId and timeToStation.
    A run is what one poll says about one bus, so it is small however long the history
    is, and repeated predictions fall together in it.  ``slowdown`` compares an hour with
    the pair's mean over all hours; it is null where that is 0.
    """
    stop = F.struct("timeToStation", F.col("naptanId").isNull().alias("unnamed"), "naptanId")
    runs = (history.where("vehicleId is not null and timeToStation is not null")
            .groupBy("poll_id", "vehicleId", F.hour(wall_clock("requested_at")).alias("hour"))
            .agg(F.sort_array(F.collect_set(stop)).alias("run")))
    rides = F.zip_with("run", F.slice("run", F.lit(2), F.size("run")), lambda a, b: F.struct(
        a["naptanId"].alias("from_stop"), b["naptanId"].alias("to_stop"), (b["timeToStation"] - a["timeToStation"]).alias("seconds")))
    by_hour = (runs.select("hour", F.inline(rides))
               .where(real_stop("from_stop") & real_stop("to_stop") & (F.col("from_stop") != F.col("to_stop")))
               .groupBy("from_stop", "to_stop", "hour").agg(F.count(F.lit(1)).alias("rides"), F.sum("seconds").alias("seconds")))
    pair = Window.partitionBy("from_stop", "to_stop")  # at most 24 rows
    mean = F.col("seconds") / F.col("rides")
    usual = F.sum("seconds").over(pair) / F.sum("rides").over(pair)
    return by_hour.select("from_stop", "to_stop", "hour", "rides", mean.alias("mean_seconds"),
                          F.when(usual != 0, mean / usual).alias("slowdown"))


def waiting_times(history: DataFrame) -> DataFrame:
    """Gaps between the buses of a line at a stop, and how long riders who come evenly spread wait for them.

    ``history`` holds poll_id, vehicleId, lineId, naptanId and timeToStation.  The feed is
    shuffled once, by poll, stop and line, which serves both the earliest time of each bus
    and the order of the buses.
    """
    here = ["poll_id", "naptanId", "lineId"]
    known = F.col("vehicleId").isNotNull() & F.col("lineId").isNotNull() & real_stop("naptanId")
    buses = history.where(known).repartition(*here).groupBy(*here, "vehicleId").agg(F.min("timeToStation").alias("at"))
    gap = F.col("at") - F.lag("at").over(Window.partitionBy(*here).orderBy("at"))
    total = F.sum("gap")
    return (buses.select("naptanId", "lineId", gap.alias("gap")).where("gap is not null").groupBy("naptanId", "lineId")
            .agg(F.count(F.lit(1)).alias("gaps"), (total / F.count(F.lit(1))).alias("mean_gap_s"),
                 F.when(total == 0, 0.0).otherwise(F.sum(F.col("gap") * F.col("gap")) / F.nullif(2 * total, F.lit(0))).alias("mean_wait_s")))


def bus_predictions(predictions: DataFrame) -> DataFrame:
    """The predictions that name a bus, a stop and a time, with the predicted ``moment``."""
    moment = F.timestamp_micros(F.unix_micros("requested_at") + F.col("timeToStation") * 1_000_000)
    return (predictions.where(F.col("vehicleId").isNotNull() & F.col("timeToStation").isNotNull() & real_stop("naptanId"))
            .select("poll_id", "requested_at", "vehicleId", "naptanId", "lineId", "timeToStation", moment.alias("moment")))


def latest_first(requested_at: str = "requested_at", seconds: str = "timeToStation", line: str = "lineId") -> Column:
    """Least for the last prediction of a visit: newest request, then least time left, then lowest line."""
    return F.struct((-F.unix_micros(requested_at)).alias("age"), F.col(seconds).alias("seconds"),
                    F.col(line).isNull().alias("unnamed"), F.col(line).alias("lineId"))


def partial_visits(predictions: DataFrame) -> DataFrame:
    """Visits as far as these ``bus_predictions`` tell, in a form that ``merge_visits`` can put together.

    Columns: vehicleId, naptanId, first_moment, last_moment, first_seen, last (the last
    prediction) and polls (the distinct ones).
    """
    return merge_visits(predictions.select("vehicleId", "naptanId", F.col("moment").alias("first_moment"), F.col("moment").alias("last_moment"),
                                           F.col("requested_at").alias("first_seen"), latest_first().alias("last"), F.array("poll_id").alias("polls")))


def merge_visits(parts: DataFrame) -> DataFrame:
    """Parts of visits put together where their moments are at most ten minutes apart.

    Every column is a least, a greatest or a set, so neither order nor repeats matter.
    """
    # a session ends before its gap is over, so the step itself needs a microsecond more
    length = F.unix_micros("last_moment") - F.unix_micros("first_moment") + VISIT_STEP * 1_000_000 + 1
    gap = F.concat(length.cast("string"), F.lit(" microseconds"))
    return (parts.withColumn("gap", gap).groupBy("vehicleId", "naptanId", F.session_window("first_moment", F.col("gap")))
            .agg(F.min("first_moment").alias("first_moment"), F.max("last_moment").alias("last_moment"), F.min("first_seen").alias("first_seen"),
                 F.min("last").alias("last"), F.array_distinct(F.flatten(F.collect_set("polls"))).alias("polls")).drop("session_window"))


def bus_calls(visits: DataFrame) -> DataFrame:
    """One row per visit whose last prediction left the bus at most a minute."""
    arrived = F.timestamp_micros(-F.col("last.age") + F.col("last.seconds") * 1_000_000)
    return visits.where(F.col("last.seconds") <= CALL_WITHIN).select(
        "vehicleId", "naptanId", "last.lineId", arrived.alias("arrived_at"), "first_seen", F.size("polls").cast("long").alias("polls"))


def prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """How far predictions were off, by whole minutes ahead, over the visits that ended in a call.

    A visit's last prediction tells when the bus came; those made earlier are measured
    against it, each once.  A positive error means that the bus came later.
    """
    at_stop = ["vehicleId", "naptanId"]
    in_order = Window.partitionBy(*at_stop).orderBy("moment")
    micros = F.unix_micros("moment")
    starts = (micros - F.lag(micros).over(in_order) > VISIT_STEP * 1_000_000).cast("int")
    visit = Window.partitionBy(*at_stop, "visit")
    rows = (bus_predictions(predictions).withColumn("starts", F.coalesce(starts, F.lit(0)))
            .withColumn("visit", F.sum("starts").over(in_order))
            .withColumn("last", F.min(latest_first()).over(visit))
            .where((F.col("last.seconds") <= CALL_WITHIN) & (F.unix_micros("requested_at") < -F.col("last.age")))
            .dropDuplicates([*at_stop, "requested_at", "timeToStation"]))
    error = -F.col("last.age") + F.col("last.seconds") * 1_000_000 - micros
    return (rows.select(F.floor(F.col("timeToStation") / 60).alias("minutes_ahead"), error.alias("error")).groupBy("minutes_ahead")
            .agg(F.count(F.lit(1)).alias("predictions"), (F.avg("error") / 1e6).alias("mean_error_s"),
                 (F.avg(F.abs("error")) / 1e6).alias("mean_abs_error_s"),
                 F.avg((F.abs("error") <= 60_000_000).cast("int")).alias("within_minute")))
