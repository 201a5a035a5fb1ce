"""Contiguous shards of near equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busdensity.llm.tables import saved


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents, in the order of doc_id, to ``shards`` contiguous runs of near equal size.

    A document's size is the UTF-8 length of its text plus one.  Rows are
    partitioned by ranges of doc_id; only the totals of the partitions are put
    in one sequence, and a running sum inside each partition does the rest.  A
    document goes to the shard in whose share of all bytes its middle lies, so
    each shard's size is within one document of the target at either end.

    Returns doc_id, size, text_crc32 (0 for a null text), shard from 0 and slot,
    the document's place in its shard without gaps.  Null texts have size 1; null ids come first, and
    rows with equal ids are ordered by checksum and size.  A document larger
    than a shard's share may leave a shard number unused.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    sizes = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    order = ["doc_id", "text_crc32", "size"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(sizes.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                            F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    running = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (ranged.join(F.broadcast(offsets), "part")
              .withColumn("middle", F.col("bytes_before") + F.sum("size").over(running) - F.col("size") / 2)
              .withColumn("number", F.col("rows_before") + F.row_number().over(Window.partitionBy("part").orderBy(*order)))
              .withColumn("shard", F.least(F.floor(F.col("middle") * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int")))
    placed = saved(placed.select(*order, "shard", "number"), "placed")
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")))
