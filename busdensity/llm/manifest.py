"""A manifest of a table as a tree of digests, with a proof for every document.

Each document is a leaf.  The leaves of a source form a tree in which every three
consecutive nodes have one parent, and the roots of the sources form another such
tree, whose root stands for the whole table.  A node's place is its tree, its level
and its index there.

Leaves are dealt in runs of consecutive ones.  Each run first joins its own nodes
as far up as they reach, and hands on the top.  For the proofs, a run works out
which nodes all of its leaves lack together, fetches these once, and derives from
them and from its own leaves everything that the single proofs need.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.llm.tables import arrow_schema, attach, by_batch, groups, saved
from busdensity.operators.ranking import number_rows

#: Children of a node, and levels that one run of leaves covers.
WIDTH, LEVELS = 3, 7
RUN = WIDTH ** LEVELS
#: The tree over the sources' roots; other trees are named by the number of their first leaf.
TOP = -1
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(text: str = "text") -> F.Column:
    """A document's digest: of each column its length in bytes, a colon and the value, or a dash if it is null."""
    def part(name: str) -> F.Column:
        value = F.col(text if name == "text" else name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, LEAF_COLUMNS)), 256)


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // WIDTH), levels + 1
    return levels


def missing_nodes(indices: list[int], leaves: int, level: int = 0) -> list[tuple[int, int]]:
    """The fewest (level, index) that, with the nodes ``indices`` of ``level``, give the root of a tree."""
    found, count = [], leaves
    for _ in range(level):
        count = -(-count // WIDTH)
    known = set(indices)
    while count > 1:
        parents = {k // WIDTH for k in known}
        found += [(level, k) for p in sorted(parents) for k in range(WIDTH * p, min(WIDTH * p + WIDTH, count)) if k not in known]
        known, count, level = parents, -(-count // WIDTH), level + 1
    return found


def grown(nodes: dict[int, str]) -> dict[int, str]:
    """The parents of complete groups of nodes on one level."""
    parents: dict[int, list[str]] = {}
    for k in sorted(nodes):
        parents.setdefault(k // WIDTH, []).append(nodes[k])
    return {p: digest(*children) for p, children in parents.items()}


def first_of_run(tree: str = "tree", index: str = "index") -> F.Column:
    """The table-wide number of the first leaf of a run, which names it."""
    return F.col(tree) + F.floor(F.col(index) / RUN) * RUN


def tree_nodes(leaves: DataFrame, lowest: int) -> DataFrame:
    """(tree, level, index, node) from the level ``lowest`` upwards, and every root.

    ``leaves`` has tree, size (the leaves of the tree), index and node.  A pass
    works on the tops of the runs of the pass before, so only the first sees all
    leaves.
    """
    schema = "tree long, size long, level long, index long, node string"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "run"):
            tree, size, level = (group.column(c)[0].as_py() for c in ("tree", "size", "level"))
            nodes = dict(zip(group.column("index").to_pylist(), group.column("node").to_pylist(), strict=True))
            top = height(size)
            rows = [(tree, size, level, k, node) for k, node in nodes.items() if level == 0 and (lowest == 0 or top == 0)]
            for level in range(level + 1, min(level + LEVELS, top) + 1):
                nodes = grown(nodes)
                rows += [(tree, size, level, k, node) for k, node in nodes.items() if level >= min(lowest, top)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["tree", "size", "level", "index", "node"])

    most = height(leaves.agg(F.max("size")).first()[0] or 0)
    below, found = leaves.withColumn("level", F.lit(0).cast("long")), []
    for level in range(0, max(most, 1), LEVELS):
        dealt = below.withColumn("run", first_of_run()).repartition("run").sortWithinPartitions("run")
        found.append(saved(dealt.mapInArrow(join, schema), "tree-nodes"))
        below = found[-1].where(F.col("level") == level + LEVELS)
    return functools.reduce(DataFrame.union, found).drop("size")


def proofs(leaves: DataFrame, nodes: DataFrame, sources: int) -> DataFrame:
    """The digest of each leaf's proof, and what it gives for the leaf's ``copy``."""
    def needs(batch: pa.RecordBatch):
        for run, tree, size, place, first, last in zip(*(batch.column(c).to_pylist() for c in batch.schema.names), strict=True):
            wanted = [(tree, *x) for x in missing_nodes(range(first, last + 1), size)] + [(TOP, *x) for x in missing_nodes([place], sources)]
            if wanted:
                trees, levels, indices = zip(*wanted, strict=True)
                yield {"run": [run] * len(trees), "tree": list(trees), "level": list(levels), "index": list(indices)}

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "run"):
            fetched: dict[tuple[int, int], dict[int, str]] = {}
            rows = list(zip(*(group.column(c).to_pylist() for c in ("level", "tree", "index", "node", "copy", "doc_id", "size", "place")), strict=True))
            own = [x for x in rows if x[0] is None]
            for level, tree, index, node, *_ in rows:
                if level is not None:
                    fetched.setdefault((tree, level), {})[index] = node
            tree, size, place = own[0][1], own[0][6], own[0][7]
            beside, nodes = [], {x[2]: x[3] for x in own}
            for name, levels in ((tree, height(size)), (TOP, height(sources))):
                if name == TOP:
                    (subroot,) = nodes.values()
                    nodes = {place: subroot}
                for level in range(levels):
                    run = nodes | fetched.get((name, level), {})
                    beside.append({k: ("".join(run.get(j, "") for j in range(k - k % WIDTH, k)),
                                       "".join(run.get(j, "") for j in range(k + 1, k - k % WIDTH + WIDTH))) for k in nodes})
                    nodes = grown(run)
            (root,) = nodes.values()
            found = []
            for _, _, index, leaf, copy, doc, _, _ in own:
                siblings, folded = [], copy
                for level, known in enumerate(beside):
                    index = place if level == height(size) else index
                    left, right = known[index]
                    siblings += left, right
                    folded, index = digest(left, folded, right), index // WIDTH
                found.append((doc, leaf, subroot, root, digest(*siblings), folded, folded == root))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*found, strict=True), out, strict=True)], schema=out)

    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    out = arrow_schema(schema)
    runs = leaves.groupBy("run", "tree", "size", "place").agg(F.min("index").alias("first"), F.max("index").alias("last"))
    wanted = runs.mapInArrow(*by_batch(needs, "run long, tree long, level long, index long"))
    fetched = wanted.join(nodes, ["tree", "level", "index"]).select("run", "tree", "level", "index", "node")
    dealt = (leaves.withColumnRenamed("leaf", "node").unionByName(fetched, allowMissingColumns=True)
             .repartition("run").sortWithinPartitions("run"))
    return dealt.select("run", "tree", "level", "index", "node", "copy", "doc_id", "size", "place").mapInArrow(prove, schema)


def documents_with_proofs(docs: DataFrame, received: str = "text") -> DataFrame:
    """Each document's place in the manifest, and whether a received text agrees with it.

    Returns doc_id, leaf, subroot (of its source's tree), root, proof_sha256 (a
    digest of the sibling nodes on the way to the root, from left to right),
    folded_root (what the proof gives for the text in the column ``received``)
    and verified, if that is the root.

    Leaves are ordered by doc_id, nulls first, then by leaf, so repeated rows have
    leaves and proofs of their own.  Null and empty values have different digests.
    A null source is a source of its own, before all others.  ``docs`` needs
    doc_id, source, lang, n_chars and text; other columns are ignored.
    """
    named = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))  # sorts as sources do, null first
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), named.alias("source"), leaf_of().alias("leaf"), leaf_of(received).alias("copy"))
    order = [F.col("source").asc(), F.col("doc_id").asc_nulls_first(), F.col("leaf").asc(), F.col("copy").asc()]
    leaves = saved(number_rows(leaves, order, "number"), "leaves")
    sources = leaves.groupBy("source").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size"))
    sources = saved(number_rows(sources, [F.col("source").asc()], "place"), "sources")
    leaves = attach(leaves, sources, "source").withColumn("index", F.col("number") - F.col("tree"))
    leaves = leaves.withColumn("run", first_of_run()).drop("number", "source")
    lower = tree_nodes(leaves.select("tree", "size", "index", F.col("leaf").alias("node")), LEVELS)
    count = sources.count()
    subroots = lower.groupBy("tree").agg(F.max_by("node", "level").alias("node")).join(sources, "tree").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("place").alias("index"), "node")
    return proofs(leaves, lower.union(tree_nodes(subroots, 0)), count)
