"""Connected components, strict lookup answers and a density stream without snapshots."""

import random

from busdensity.operators.components import connected_components
from busdensity.streaming import density


def test_long_shuffled_chain_is_one_component(spark):
    names = list(range(1000))
    random.Random(3).shuffle(names)
    edges = [*zip(names, names[1:], strict=False), (2000, 2001), (2001, 2002), (5, 5), (None, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1000)} | {k: 2000 for k in (2000, 2001, 2002)}


def test_density_stream_starts_before_the_first_snapshot(spark, scratch):
    query = density.start_density_stream(spark, f"{scratch}/snapshots", f"{scratch}/density", f"{scratch}/checkpoint", trigger=None)
    query.processAllAvailable() if query.isActive else query.awaitTermination()
    query.stop()
    assert density.read_density(spark, f"{scratch}/density").count() == 0
