"""Earliest arrival from every stop area at every other, with the buses of one snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.session import checkpoint_root


def area_reach(snapshot: DataFrame) -> DataFrame:
    """(from_area, to_area, seconds, rides) for every pair of different areas that buses connect.

    A snapshot row is a call: its bus stops in its area after timeToStation seconds.  A
    rider is in ``from_area`` at second 0, boards any bus that calls where they are at
    that second or later, leaves it at any later call, and may change within an area.
    ``seconds`` is the earliest arrival, ``rides`` the fewest boardings that meet it.

    Round after round riders take one bus more, starting only from areas that the round
    before has reached sooner than any earlier one.  So the first round that meets an
    arrival tells its fewest rides, and the loop ends when no further bus helps anyone.
    """
    checkpoint_root(snapshot.sparkSession)
    calls = (snapshot.where("vehicleId is not null and timeToStation >= 0 and clusterAgglomerative is not null")
             .select("vehicleId", F.col("clusterAgglomerative").cast("long").alias("area"), F.col("timeToStation").cast("long").alias("at"))
             .groupBy("vehicleId", "area").agg(F.collect_set("at").alias("times")).checkpoint())
    boarding = calls.select("vehicleId", "area", "times")
    leaving = calls.select("vehicleId", F.col("area").alias("to_area"), "times")

    def first_from(second: str):
        """The bus's first call in an area at ``second`` or later; null without any."""
        return F.array_min(F.filter("times", lambda t: t >= F.col(second)))

    areas = calls.select("area").distinct()
    best = areas.select(F.col("area").alias("from_area"), F.col("area").alias("to_area"), F.lit(0).cast("long").alias("seconds"), F.lit(0).cast("long").alias("rides"))
    sooner, rides = best, 0
    while not sooner.isEmpty():
        rides += 1
        boarded = (sooner.select("from_area", F.col("to_area").alias("area"), "seconds").join(boarding, "area")
                   .select("from_area", "vehicleId", first_from("seconds").alias("boarded")).where("boarded is not null")
                   .groupBy("from_area", "vehicleId").agg(F.min("boarded").alias("boarded")))
        reached = (boarded.join(leaving, "vehicleId").select("from_area", "to_area", first_from("boarded").alias("seconds"))
                   .where("seconds is not null").groupBy("from_area", "to_area").agg(F.min("seconds").alias("seconds")))
        best = (best.unionByName(reached.withColumn("rides", F.lit(rides).cast("long")))
                .groupBy("from_area", "to_area").agg(F.min(F.struct("seconds", "rides")).alias("least"))
                .select("from_area", "to_area", "least.*").checkpoint())
        sooner = best.where(F.col("rides") == rides)
    return best.where("from_area <> to_area")
