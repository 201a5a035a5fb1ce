"""Connected components of a graph held as rows.

Edges are rewired into stars by alternating two steps.  The large step points
every node's larger neighbours at the least node it knows; the small step does
the same with its smaller neighbours.  The number of rounds grows with the
logarithm of a component's length, not with the length, and no step gathers a
component in one task: each works on one row per edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busdensity.session import freeing_shuffles, new_run_folder


def rewritten(df: DataFrame, folder: str, *measures) -> tuple[DataFrame, dict]:
    """Write ``df`` to ``folder`` and read it back, with aggregates taken on the way.

    Reading the files back cuts the lineage and gives the optimiser their true
    size; a checkpoint would keep the estimate of the plan behind it, which
    grows out of bounds in a loop.
    """
    seen = Observation()
    with freeing_shuffles(df.sparkSession):
        df.observe(seen, *measures).write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), seen.get


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root): the least node id of the component of every node that has an edge.

    ``edges`` has two columns of one orderable type, in any order and
    direction; rows with a null end and loops are ignored.
    """
    folder = new_run_folder(edges.sparkSession, "components")
    one, two = (F.col(c) for c in edges.columns[:2])
    count = F.count(F.lit(1)).alias("edges")
    mark = F.sum(F.xxhash64("node", "root") % F.lit(1_000_003)).alias("mark")
    stars, seen = rewritten(
        edges.where(one != two).select(F.greatest(one, two).alias("node"), F.least(one, two).alias("root")).distinct(),
        f"{folder}/0", count, mark)
    turn = 0
    while True:
        turn += 1
        both = stars.union(stars.select(F.col("root"), F.col("node")))
        least = F.least(F.min("root").over(Window.partitionBy("node")), F.col("node"))
        large = (both.withColumn("least", least).where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        small = (large.withColumn("least", F.min("root").over(Window.partitionBy("node")))
                 .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e"))
                 .select("e.*").where(F.col("node") != F.col("root")).distinct())
        before = seen
        stars, seen = rewritten(small, f"{folder}/{turn}", count, mark)
        if seen == before:
            roots = stars.select("root").distinct().select(F.col("root").alias("node"), "root")
            return stars.union(roots)
