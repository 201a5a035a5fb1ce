"""Numbering rows in a global order without sending them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busdensity.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    Rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the number of rows in earlier partitions.  Only one count per
    partition is gathered, so no task ever holds more than its own range.  The
    order should be unique for positions to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    ranged = ranged.checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # one row per partition: a window over these few rows is cheap
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_size")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def greatest_before(df: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among all rows before each row in ``order``; null for the first.

    Rows are dealt and cut as in ``number_rows``: a running maximum inside each
    range of the order, and one value for each range before it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
              .withColumn("_value", value).checkpoint())
    inside = F.max("_value").over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    # one row per range
    earlier = F.max("_most").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ranged.groupBy("_part").agg(F.max("_value").alias("_most")).select("_part", earlier.alias("_earlier"))
    return (ranged.withColumn("_inside", inside).join(F.broadcast(parts), "_part")
            .withColumn(name, F.greatest("_inside", "_earlier")).drop("_part", "_value", "_inside", "_earlier"))
