"""Near-duplicate vectors of one label by comparing the shards that may hold them.

Pivots are drawn from the distinct vectors, and each vector belongs to the shard
of its closest pivot.  It also visits the other shards in which vectors within
range of it are likely to be: those whose pivot is about as close as its own,
and those whose pivot is itself about in range.  A tight group that is spread
over many shards is thereby compared as a whole.  In a shard, members and
visitors are compared with every member in double precision; links are added up
there for each vector, and no pairs are listed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.llm.tables import arrow_schema, by_batch, pieces, saved
from busdensity.operators.components import connected_components

#: Vectors for each pivot, and most pivots.
PER_PIVOT, MOST_PIVOTS = 4000, 20_000
#: A shard is visited if its pivot's similarity is at most this far below the threshold.
MARGIN = 0.04
#: Similarities computed at a time.
BLOCK = 4_000_000


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label, key and unit vector (doubles as bytes); key and unit are null where nothing can be compared."""
    def step(batch: pa.RecordBatch):
        units = []
        for label, values in zip(batch.column("label").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
            x = np.array([np.nan if v is None else v for v in values or []], np.float64)
            size = np.linalg.norm(x / np.abs(x).max()) * np.abs(x).max() if len(x) and np.isfinite(x).all() and x.any() else 0
            units.append((x / size).tobytes() if size and label is not None else None)
        yield {"vec_id": batch.column("vec_id"), "label": batch.column("label"), "unit": units}

    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
    return (plain.mapInArrow(*by_batch(step, "vec_id long, label long, unit binary"))
            .withColumn("key", F.when(F.col("unit").isNotNull(), F.xxhash64("label", "unit"))))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def reach(pivots: np.ndarray, least: float) -> float:
    """How much closer than another pivot the own one may be, as a share of their distance, for a shard to be visited.

    A vector within range differs by at most the tangent of the angle.  Of that
    difference, the part in the direction of another pivot has a standard
    deviation of one over the root of the number of dimensions that the vectors
    fill, which the pivots tell.
    """
    if least <= 0:
        return np.inf
    spread = pivots - pivots.mean(0)
    products = spread.T @ spread if len(spread) > spread.shape[1] else spread @ spread.T
    filled = max(np.trace(products) ** 2 / max((products ** 2).sum(), 1e-300), 1)
    return np.sqrt(max(1 - least ** 2, 0) / filled) / least


def shard_members(distinct: DataFrame, least: float) -> DataFrame:
    """(shard, home, key, unit, times, visits): each distinct vector in its home shard and in those that it visits.

    ``visits`` has all shards of the vector, and is filled in its home shard only.
    """
    total = distinct.count()
    per = max(PER_PIVOT, -(-total // MOST_PIVOTS))
    # pivots are drawn by hash, one at least for each label and length
    drawn = distinct.where(F.pmod(F.col("key"), F.lit(per)) == 0).select("label", F.length("unit").alias("width"), "unit")
    one = distinct.groupBy("label", F.length("unit").alias("width")).agg(F.min("unit").alias("unit"))
    pivots: dict = {}
    for r in drawn.union(one).distinct().orderBy("label", "unit").collect():  # bounded by MOST_PIVOTS and the labels
        pivots.setdefault((r["label"], r["width"]), []).append(np.frombuffer(r["unit"], np.float64))
    pivots = {k: np.array(v) for k, v in pivots.items()}
    known = {k: (pivots[k], n * (MOST_PIVOTS * 10), reach(pivots[k], least)) for n, k in enumerate(sorted(pivots))}
    shared = distinct.sparkSession.sparkContext.broadcast(known)

    def step(batch: pa.RecordBatch):
        kinds = list(zip(batch.column("label").to_pylist(), (len(u) for u in batch.column("unit").to_pylist()), strict=True))
        for kind in sorted(set(kinds)):
            around, first, share = shared.value[kind]
            same = batch.take(pa.array([k for k, x in enumerate(kinds) if x == kind]))
            size = max(1, BLOCK // len(around))
            for a in range(0, same.num_rows, size):
                rows = same.slice(a, size)
                near = matrix(rows.column("unit")) @ around.T
                home, at = near.argmax(1), np.arange(len(near))
                apart = np.sqrt(np.maximum(2 - 2 * around[home] @ around.T, 0))
                visited = (near[at, home][:, None] - near <= share * apart) | (near >= least - MARGIN)
                visited[at, home] = True
                take, shard = np.nonzero(visited)
                lists = np.split(shard + first, np.cumsum(visited.sum(1))[:-1])
                yield {c: rows.column(c).take(pa.array(take)) for c in ("key", "unit", "times")} | {
                    "shard": shard + first, "home": home[take] + first,
                    "visits": [lists[k] if own else None for k, own in zip(take, shard == home[take], strict=True)]}

    return distinct.mapInArrow(*by_batch(step, "shard long, home long, key long, unit binary, times long, visits array<long>"))


class Shard:
    """The members of a shard, their links and their components, as far as comparisons have shown them."""

    def __init__(self, members: pa.Table, least: float):
        self.keys, self.times = members.column("key").to_numpy(), members.column("times").to_numpy().astype(float)
        self.units, self.least = matrix(members.column("unit")), least
        visits = members.column("visits").to_pylist()
        self.visits = np.array([x for v in visits for x in v])
        self.visitor = np.repeat(np.arange(len(visits)), [len(v) for v in visits])
        self.links, self.root = np.zeros(len(self.keys)), np.arange(len(self.keys))
        for a, hits in self.compared(self.units):
            at = np.arange(len(hits))
            hits[at, a + at] = True
            self.links[a + at] = hits @ self.times - self.times[a + at]
            self.unite(hits[hits.sum(1) > 1])

    def compared(self, units: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Which members are in range of each vector, for some vectors at a time and the index of their first."""
        size = max(1, BLOCK // len(self.keys))
        for a in range(0, len(units), size):
            yield a, units[a:a + size] @ self.units.T >= self.least

    def unite(self, hits: np.ndarray) -> None:
        """Members in range of one vector are of one component."""
        first = hits.argmax(1) if len(hits) else np.zeros(0, int)
        while True:
            row, other = np.nonzero(hits & (self.root != self.root[first][:, None]))
            if not len(row):
                return
            one, two = self.root[first[row]], self.root[other]
            np.minimum.at(self.root, np.maximum(one, two), np.minimum(one, two))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]

    def visited(self, rows: pa.RecordBatch) -> Iterator[dict]:
        """Links of visitors with members, and one member that each is linked with."""
        keys, times, homes = (rows.column(c).to_numpy() for c in ("key", "times", "home"))
        for a, hits in self.compared(matrix(rows.column("unit"))):
            some = np.flatnonzero(hits.any(1))
            hits, some = hits[some], some + a
            self.unite(hits)
            for home in np.unique(homes[some]):
                theirs = homes[some] == home
                links = times[some[theirs]].astype(float) @ hits[theirs]
                links[self.visitor[self.visits == home]] = 0  # counted where the member is the visitor
                self.links += links
            if len(some):
                yield {"key": keys[some], "other": self.keys[hits.argmax(1)], "links": (hits @ self.times).astype(int)}

    def linked(self) -> dict:
        """Links of the members, and the first member of the component of each."""
        some = np.flatnonzero((self.links > 0) | (self.root != np.arange(len(self.root))))
        return {"key": self.keys[some], "other": self.keys[self.root[some]], "links": self.links[some].astype(int)}


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more, as far as the shards compared hold them.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    least vec_id reached by links) and kept, true for one vector of each component.

    Vectors without a label, and null, empty or zero ones or those with a null or
    non-finite component, link with nothing.  Equal vectors are compared
    once and link with each other, repeated ids included; vectors of different
    length never link.  A null vec_id is never the least.  Other columns are ignored.
    """
    rows = saved(unit_vectors(vectors), "unit-vectors")
    distinct = saved(rows.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"), F.count(F.lit(1)).alias("times")), "distinct-vectors")
    # members of a shard come before its visitors
    dealt = (shard_members(distinct, least).repartition("shard")
             .sortWithinPartitions("shard", F.col("home") != F.col("shard"), "home"))
    kind = "key long, other long, links long"
    fields = arrow_schema(kind)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, parts in itertools.groupby(pieces(batches, "shard"), lambda rows: rows.column("shard")[0].as_py()):
            members, shard = [], None
            for rows in parts:
                own = int((rows.column("home").to_numpy() == name).sum())
                if own:
                    members.append(rows.slice(0, own))
                if own < rows.num_rows and members:
                    shard = shard or Shard(pa.Table.from_batches(members), least)
                    for found in shard.visited(rows.slice(own)):
                        yield pa.RecordBatch.from_pydict(found, fields)
            if members:
                yield pa.RecordBatch.from_pydict((shard or Shard(pa.Table.from_batches(members), least)).linked(), fields)

    found = saved(dealt.mapInArrow(compare, kind), "vector-links")
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("key", "other")).withColumnRenamed("node", "key")
    known = (rows.where("key is not null").select("vec_id", "key").join(distinct.select("key", "times"), "key")
             .join(counts, "key", "left").join(roots, "key", "left")
             .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("root", "key").alias("root")))
    first = known.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    alone = rows.where("key is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (known.join(first, "root").select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def audit_recall(vectors: DataFrame, found: DataFrame, least: float = 0.93, queries: int = 200) -> float:
    """Share of the true links of some vectors that ``found`` counts, by comparing them with all rows."""
    rows = unit_vectors(vectors).where("key is not null")
    asked = rows.orderBy(F.xxhash64("vec_id")).limit(queries).collect()
    shared = vectors.sparkSession.sparkContext.broadcast([(r["vec_id"], r["label"], np.frombuffer(r["unit"], np.float64)) for r in asked])

    def step(batch: pa.RecordBatch):
        labels, units = np.array(batch.column("label").to_pylist()), batch.column("unit").to_pylist()
        sizes = np.array([len(u) // 8 for u in units])
        for vec_id, label, unit in shared.value:
            same = np.flatnonzero((labels == label) & (sizes == len(unit)))
            if len(same):
                yield {"vec_id": [vec_id], "true": [int((matrix(pa.array([units[k] for k in same])) @ unit >= least).sum())]}

    true = rows.mapInArrow(*by_batch(step, "vec_id long, true long")).groupBy("vec_id").agg((F.sum("true") - 1).alias("true"))
    sums = true.join(found, "vec_id").agg(F.sum(F.least("true", "n_links")), F.sum("true")).first()
    return sums[0] / sums[1] if sums[1] else 1.0
