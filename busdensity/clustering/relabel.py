"""Keep the labels of stop areas when the areas are rebuilt.

Clustering numbers its areas anew each time, so one more stop can shift every
label, and density history by label would mix up places.  Here a rebuilt area
takes the label of the area that it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.operators.joins import join_dimension
from busdensity.operators.ranking import number_rows

LABEL = "clusterAgglomerative"


def replaced_areas(rebuilt: DataFrame, before: DataFrame) -> DataFrame:
    """(new, old): labels of areas that are each other's best match.

    The best match of an area is the one that it shares most distinct stop ids
    with; of equal ones, that with the lower label.
    """
    new = rebuilt.select("naptanId", F.col(LABEL).alias("new")).dropna().distinct()
    old = before.select("naptanId", F.col(LABEL).alias("old")).dropna().distinct()
    shared = new.join(old, "naptanId").groupBy("new", "old").agg(F.count(F.lit(1)).alias("ids")).checkpoint()
    best_old = shared.groupBy("new").agg(F.min(F.struct(-F.col("ids"), "old")).alias("best")).select("new", "best.old")
    best_new = shared.groupBy("old").agg(F.min(F.struct(-F.col("ids"), "new")).alias("best")).select("best.new", "old")
    return best_old.join(best_new, ["new", "old"])


def keep_labels(rebuilt: DataFrame, before: DataFrame) -> DataFrame:
    """``rebuilt`` with each area under the label of the area of ``before`` that it replaces.

    Areas that replace none are numbered on from the greatest label of
    ``before``, in the order of their own labels.  Rows without a label keep none.
    Both tables need naptanId and clusterAgglomerative; a stop id may have rows
    in several areas.
    """
    kept = replaced_areas(rebuilt, before).checkpoint()
    greatest = before.agg(F.max(LABEL)).first()[0]
    areas = rebuilt.select(F.col(LABEL).alias("new")).dropna().distinct()
    added = number_rows(areas.join(kept, "new", "left_anti"), [F.col("new").asc()], "place")
    first = 0 if greatest is None else greatest + 1
    labels = kept.union(added.select("new", F.col("place") + F.lit(first))).toDF(LABEL, "_label").checkpoint()
    return (join_dimension(rebuilt, labels, LABEL, "left")
            .withColumn(LABEL, F.col("_label")).select(*rebuilt.columns))
