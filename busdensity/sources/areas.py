"""The stop areas in service: which clustered stop table the jobs read.

The setting ``spark.busdensity.areas`` names a lasting folder of published
versions.  Jobs that rebuild the areas publish there, and every job that ties
stops to areas reads the newest complete version, from its next run or
micro-batch on.  Before the first version, and without the setting, the landed
table is in service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busdensity.session import new_run_folder
from busdensity.sources import published
from busdensity.sources.tables import read_clustered_stops

AREAS_SETTING = "spark.busdensity.areas"


def areas_folder(spark: SparkSession) -> str:
    """Where rebuilt areas are published; a folder of this run alone without the setting."""
    return spark.conf.get(AREAS_SETTING, None) or new_run_folder(spark, "stop-areas")


def areas_in_service(spark: SparkSession, landed_path: str) -> DataFrame:
    """The newest published clustered stop table, else the one landed at ``landed_path``."""
    folder = spark.conf.get(AREAS_SETTING, None)
    if folder and published.latest_version(spark, folder) is not None:
        return published.read_clustered_table(spark, folder)
    return read_clustered_stops(spark, landed_path)
