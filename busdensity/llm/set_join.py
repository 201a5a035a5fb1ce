"""Near-duplicate texts by the Jaccard similarity of their word shingles.

Two sets that are similar enough differ in at most H shingles.  The range of
hash values is cut into segments, so that even if every difference falls into
another segment, one segment is left in which both sets agree.  Sizes are cut
into bands: similar sets lie in one band or in adjacent ones, and each band has
its own H.  A set files the hash of each of its segments; sets that share one
are candidates.  A segment may instead be filed with every subset that leaves
out one shingle: that finds sets that differ in one place there, so it counts
for two segments.  Which of the two is cheaper follows from the band's size and
the number of sets, through the number of entries and of chance meetings.
Segments without any shingle would bring unrelated sets together.  So there are
a few segments more than needed, and a set with no more empty ones than that
leaves them out: a similar set still agrees with it in one that holds something.

Candidates are checked before they are grouped, or chance meetings would chain
unrelated sets together.  Every set has a sketch: how many of its shingles fall
into each of a number of cells.  Sketches differ by no more than the sets do, so
a pair whose sketches are too far apart is dropped for certain.  An entry with a
few sets gives all its pairs.  In one with many, each set is compared with one of
them, the hub.  What may be linked with the hub, or with a set close to it, is
kept with the hub; what is not close goes on without it and elects another, and
after that the sketches of those left are compared with each other.

Inside the groups that are left, shingles are compared exactly.  Groups too
large for a task are cut into tiles that are compared pair by pair.  Links are
never listed: a group only returns which sets hang together.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.llm import tables
from busdensity.llm.tables import by_batch, groups, saved
from busdensity.llm.words import BASE, mix, shingles, text_runs, utf8, words
from busdensity.operators.components import connected_components

#: Shingles of one tile: 8 bytes each, and a few times that while comparing.
TILE = 3_000_000
#: Least number of cells of a sketch, and how many shingles may come to one cell.
CELLS, PER_CELL = 128, 2.5
#: Most sets of one entry that are compared with each other and not with a hub: at first, when
#: whole groups of near copies share many entries, and once such groups have found their hub.
FEW, FEW_LEFT = 8, 16
#: Hubs that the sets of one entry elect before those left, which are hardly alike, are compared in blocks.
ELECTIONS = 2
#: Sketches of one block.
SKETCHES = 2048
#: Chance that unrelated sets agree on what one shingle's place in a segment holds.
CHANCE = 0.02

#: Many joins follow each other here, and the driver keeps what they ship for a while: only small tables are shipped.
attach = functools.partial(tables.attach, most=4 << 20)


def size_bands(largest: int, num: int, den: int) -> np.ndarray:
    """First size of each band; sets of similarity num/den lie at most one band apart."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * den // num + 1)
    return np.array(starts)


def spare_segments(size: int, needed: int) -> int:
    """How many segments to add so that hardly any set of ``size`` has more empty ones; 0 if that would take too many."""
    for spare in range(needed // 2 + 1):
        empty = (needed + spare) * np.exp(-size / (needed + spare))
        if spare >= empty + 3 * np.sqrt(empty):
            return spare
    return 0


def allocation(size: int, most: int, num: int, den: int, sets: int) -> tuple[int, int]:
    """(exact segments, segments with one-deletion subsets) for a band of sets up to ``most`` shingles.

    Both kinds together outlast the most differences that a similar pair can
    have; the split with the fewest entries and expected chance meetings wins.
    """
    need = (den - num) * 2 * most // (den + num) + 1
    best = None
    for deleted in {0, need // 4, need // 2}:
        exact = need - 2 * deleted
        per = size / (exact + deleted)
        cost = exact * (1 + sets * CHANCE ** per) + deleted * (per + 1) * (1 + sets * CHANCE ** max(per - 1, 0))
        if best is None or cost < best[0]:
            best = cost, exact, deleted
    return best[1], best[2]


class Segments:
    """Files the segment hashes of a set under the schemes of its band and the next."""

    def __init__(self, num: int, den: int, sets: int):
        self.num, self.den, self.sets, self.schemes = num, den, sets, {}
        self.bands = size_bands(1 << 40, num, den)

    def scheme(self, band: int):
        if band not in self.schemes:
            low, most = int(self.bands[band]), int(self.bands[band + 1]) - 1
            exact, deleted = allocation(low, most, self.num, self.den, self.sets)
            spare = 0 if deleted else spare_segments(low, exact)
            exact += spare
            n = exact + deleted
            edges = np.array([(k << 64) // n for k in range(1, n)], np.uint64)
            salts = mix(np.arange(n, dtype=np.uint64) + np.uint64((band + 1) * BASE % (1 << 64)))
            self.schemes[band] = edges, salts, exact, spare
        return self.schemes[band]

    def entries(self, values: np.ndarray) -> np.ndarray:
        """Hashes to file for a sorted set of shingle hashes."""
        band = int(np.searchsorted(self.bands, len(values), "right")) - 1
        mixed = mix(values + np.uint64(1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
        found = []
        for b in (band, band + 1):
            edges, salts, exact, spare = self.scheme(b)
            cuts = np.concatenate([[0], np.searchsorted(values, edges), [len(values)]])
            totals = sums[cuts[1:]] - sums[cuts[:-1]]
            empty = cuts[1:] == cuts[:-1]
            filed = mix(totals ^ salts)
            found.append(filed[~empty] if exact == len(salts) and empty.sum() <= spare else filed)
            if exact < len(salts):
                inside = np.repeat(np.arange(exact, len(salts)), np.diff(cuts)[exact:])
                found.append(mix((totals[inside] - mixed[cuts[exact]:]) ^ salts[inside]))
        return np.concatenate(found)


def text_sets(batch: pa.RecordBatch, n: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text of a batch, A-Z lower-cased."""
    data, offsets = utf8(batch.column("text"))
    for a, b in text_runs(offsets):
        hashes, _, _, first = words(data, offsets[a:b + 1], fold=True)
        for k in range(b - a):
            yield shingles(hashes[first[k]:first[k + 1]], n)


def set_key(values: np.ndarray) -> int:
    """One hash for a whole set; 0 for the empty set."""
    return int(mix(np.array([mix(values).sum(dtype=np.uint64) + np.uint64(len(values))], np.uint64)).view(np.int64)[0]) if len(values) else 0


def sketch(values: np.ndarray) -> bytes:
    """How many shingles fall into each cell, 255 at most; the number of cells follows the size, by powers of two."""
    bits = int(np.ceil(np.log2(max(CELLS, len(values) / PER_CELL))))
    return np.bincount((values >> np.uint64(64 - bits)).view(np.int64), minlength=1 << bits).clip(max=255).astype(np.uint8).tobytes()


def of_equal_length(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows, those with more cells folded to the fewest."""
    cells = min(map(len, sketches), default=CELLS)
    rows = [np.frombuffer(x, np.uint8) for x in sketches]
    return np.array([x if len(x) == cells else x.reshape(cells, -1).sum(1) for x in rows], np.int32).reshape(-1, cells)


def with_set_keys(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, set_key, sketch and text_hash of every row."""
    def step(batch: pa.RecordBatch):
        sets = [(len(s), set_key(s), sketch(s)) for s in text_sets(batch, n)]
        sizes, keys, sketches = zip(*sets, strict=True) if sets else ([], [], [])
        yield {"doc_id": batch.column("doc_id"), "n_shingles": list(sizes), "set_key": list(keys),
               "sketch": list(sketches), "text_hash": batch.column("text_hash")}

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        *by_batch(step, "doc_id long, n_shingles long, set_key long, sketch binary, text_hash long"))


def segment_entries(docs: DataFrame, n: int, num: int, den: int, sets: int) -> DataFrame:
    """(entry, set_key): what every distinct set of a batch files."""
    def step(batch: pa.RecordBatch):
        segments, seen, entries, keys, held = Segments(num, den, sets), set(), [], [], 0
        for values in text_sets(batch, n):
            key = set_key(values)
            if len(values) and key not in seen:  # copies of a text file nothing more
                seen.add(key)
                entries.append(segments.entries(values).view(np.int64))
                keys.append(np.full(len(entries[-1]), key, np.int64))
                held += len(keys[-1])
                if held > 500_000:
                    yield {"entry": np.concatenate(entries), "set_key": np.concatenate(keys)}
                    entries, keys, held = [], [], 0
        if held:
            yield {"entry": np.concatenate(entries), "set_key": np.concatenate(keys)}

    return docs.select("text").mapInArrow(*by_batch(step, "entry long, set_key long"))


def linked_sets(sets: list[np.ndarray], num: int, den: int) -> np.ndarray:
    """For each set, the index of one set that stands for all that hang together with it.

    Walks from set to set; every step counts common shingles with the sets not
    reached yet, which are dropped from the postings as they are reached.
    """
    root, sizes = np.full(len(sets), -1), np.array([len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[codes] > 1
    codes, owner = codes[shared], owner[shared]
    own = np.searchsorted(owner, np.arange(len(sets) + 1))
    order, indexed = np.argsort(codes, kind="stable"), len(sets)
    heads, posted = np.searchsorted(codes[order], np.arange(len(counts) + 1)), owner[order]
    left = len(sets)
    for start in range(len(sets)):
        if root[start] >= 0:
            continue
        root[start], queue = start, [start]
        left -= 1
        while queue and left:
            if left < indexed // 2:
                keep = root[owner] < 0
                order, indexed = np.flatnonzero(keep)[np.argsort(codes[keep], kind="stable")], left
                heads, posted = np.searchsorted(codes[order], np.arange(len(counts) + 1)), owner[order]
            x = queue.pop()
            mine = codes[own[x]:own[x + 1]]
            at, n = heads[mine], heads[mine + 1] - heads[mine]
            if not n.sum():
                continue
            near = posted[np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())]
            common = np.bincount(near, minlength=len(sets))
            hit = np.flatnonzero((den * common >= num * (sizes + sizes[x] - common)) & (root < 0) & (common > 0))
            root[hit] = start
            left -= len(hit)
            queue += hit.tolist()
    return root


def meetings(entries: DataFrame, most: int = FEW) -> DataFrame:
    """What shares an entry: (null, one, two) for pairs of few sets, (entry, one, null) for each of many."""
    def report(entry: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
        size = np.repeat(np.diff(np.append(first, len(entry))), np.diff(np.append(first, len(entry))))
        few = (size > 1) & (size <= most)
        e, k = entry[few], key[few]
        pairs = [np.stack([k[:-d], k[d:]], 1)[e[d:] == e[:-d]] for d in range(1, min(most, len(k)))]
        pairs = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
        many = size > most
        shared, own = np.concatenate([np.zeros(len(pairs), np.int64), entry[many]]), np.concatenate([pairs[:, 0], key[many]])
        other, paired = np.concatenate([pairs[:, 1], key[many]]), np.arange(len(own)) < len(pairs)
        return pa.RecordBatch.from_pydict({"entry": pa.array(shared, mask=paired), "one": pa.array(own),
                                           "two": pa.array(other, mask=~paired)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry, key = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in filter(len, batches):
            entry = np.concatenate([entry, batch.column("entry").to_numpy()])
            key = np.concatenate([key, batch.column("set_key").to_numpy()])
            new = np.concatenate([[True], (entry[1:] != entry[:-1]) | (key[1:] != key[:-1])])
            entry, key = entry[new], key[new]
            # the last entry may go on in the next batch: all of it is kept, or its end if it is long
            cut = int(np.searchsorted(entry, entry[-1]))
            if len(entry) - cut <= 3 * most:
                yield report(entry[:cut], key[:cut])
            else:
                yield report(entry[:-most - 1], key[:-most - 1])
                cut = len(entry) - most - 1
            entry, key = entry[cut:], key[cut:]
        if len(entry):
            yield report(entry, key)

    return (entries.repartition("entry").sortWithinPartitions("entry", "set_key")
            .mapInArrow(run, "entry long, one long, two long"))


def sketched_pairs(pairs: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """``pairs`` (one, two) with ``close``, if they may be linked, and ``near``, if a set close to one of them may."""
    def step(batch: pa.RecordBatch):
        one, two = batch.column("sketch").to_pylist(), batch.column("sketch2").to_pylist()
        apart = np.zeros(len(one), np.int64)
        fewest = np.array([min(len(x), len(y)) for x, y in zip(one, two, strict=True)], np.int64)
        for cells in np.unique(fewest):
            rows = np.flatnonzero(fewest == cells)
            for at in np.array_split(rows, 1 + len(rows) * cells // (1 << 22)):
                both = of_equal_length([one[k] for k in at] + [two[k] for k in at])
                apart[at] = np.abs(both[:len(at)] - both[len(at):]).sum(1)
        a, b = batch.column("n_shingles").to_numpy(), batch.column("n_shingles2").to_numpy()
        yield {"one": batch.column("one"), "two": batch.column("two"),
               "close": apart * (den + num) <= (den - num) * (a + b),
               "near": apart * (den + num) * num <= (den - num) * (num * (a + b) + 2 * den * np.minimum(a, b))}

    two = sets.select(F.col("set_key").alias("two"), F.col("n_shingles").alias("n_shingles2"), F.col("sketch").alias("sketch2"))
    joined = attach(attach(pairs, sets.withColumnRenamed("set_key", "one"), "one"), two, "two")
    return joined.mapInArrow(*by_batch(step, "one long, two long, close boolean, near boolean"))


def in_blocks(members: DataFrame, group: str, key: str, size: str, bound: int) -> DataFrame:
    """``members`` with ``tile``, so that every two members of a group meet in one tile at least.

    A group whose ``size`` adds up to ``bound`` or less is one tile.  A larger
    one is cut into blocks of half of that, and every two blocks make a tile.
    """
    totals = saved(members.groupBy(group).agg(F.ceil(F.sum(size) / F.lit(bound / 2)).alias("blocks")), "blocks")
    cut = (attach(members, totals, group)
           .withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
           .withColumn("mine", F.pmod(F.xxhash64(key), "blocks")))
    tile = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                       lambda other: F.xxhash64(group, F.least("mine", other), F.greatest("mine", other)))
    return cut.withColumn("tile", F.explode(tile)).drop("blocks", "mine")


def compared_sketches(crowd: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs (one, two) that link what may be linked among the sets (entry, set_key) of each entry."""
    def hang_together(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        label, step = np.arange(len(sizes)), 1 + (1 << 22) // sketches.size
        for start in range(0, len(sizes), step):
            rows = slice(start, start + step)
            apart = np.abs(sketches[rows, None] - sketches).sum(2)
            for k, close in enumerate(apart * (den + num) <= (den - num) * (sizes[rows, None] + sizes), start):
                met = np.unique(label[close])
                if len(met) > 1:
                    label[np.isin(label, met)] = met[0]
        return label

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "tile"):
            keys = group.column("set_key").to_numpy()
            label = hang_together(of_equal_length(group.column("sketch").to_pylist()), group.column("n_shingles").to_numpy())
            moved = label != np.arange(len(label))
            yield pa.RecordBatch.from_pydict({"one": keys[moved], "two": keys[label[moved]]})

    dealt = in_blocks(crowd.withColumn("n", F.lit(1)), "entry", "set_key", "n", 2 * SKETCHES).select("set_key", "tile")
    return (attach(dealt, sets, "set_key").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(run, "one long, two long"))


def candidate_pairs(entries: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs (one, two) through which all sets that may be linked hang together."""
    found, kept = saved(meetings(entries), "meetings"), []
    for election in range(ELECTIONS + 1):
        pairs = found.where("two is not null").select("one", "two").distinct()
        kept.append(saved(sketched_pairs(pairs, sets, num, den).where("close").select("one", "two"), "close-pairs"))
        crowd = found.where("two is null").select("entry", F.col("one").alias("set_key"))
        if crowd.isEmpty():
            break
        if election == ELECTIONS:
            kept.append(saved(compared_sketches(crowd, sets, num, den), "close-pairs"))
            break
        hubs = saved(crowd.groupBy("entry").agg(F.min("set_key").alias("two")), "hubs")
        crowd = saved(attach(crowd, hubs, "entry").where("set_key <> two").withColumnRenamed("set_key", "one"), "crowd")
        stars = saved(sketched_pairs(crowd.select("one", "two").distinct(), sets, num, den), "stars")
        kept.append(stars.where("near").select("one", "two"))
        left = crowd.join(stars.where("not close").select("one", "two"), ["one", "two"])
        found = saved(meetings(left.select("entry", F.col("one").alias("set_key")), FEW_LEFT), "meetings")
    return functools.reduce(DataFrame.union, kept)


def near_duplicate_sets(docs: DataFrame, keys: DataFrame, n: int, num: int, den: int) -> DataFrame:
    """(node, root) for every distinct shingle set that is linked with another one."""
    sets = saved(keys.where("n_shingles > 0").groupBy("set_key").agg(
        F.max("n_shingles").alias("n_shingles"), F.min("text_hash").alias("text_hash"), F.max("sketch").alias("sketch")), "sets")
    entries = segment_entries(docs, n, num, den, sets.count())
    candidates = saved(connected_components(candidate_pairs(entries, sets.drop("text_hash"), num, den)), "candidates")
    members = attach(sets.drop("sketch"), candidates.withColumnRenamed("node", "set_key"), "set_key")
    tiles = saved(in_blocks(members, "root", "set_key", "n_shingles", TILE).select("text_hash", "set_key", "tile"), "tiles")
    wanted = saved(tiles.select("text_hash").distinct(), "wanted")
    texts = attach(docs.select("text", F.xxhash64("text").alias("text_hash")), wanted, "text_hash").dropDuplicates(["text_hash"])
    dealt = texts.join(tiles, "text_hash").repartition("tile").sortWithinPartitions("tile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, roots = [], []
        for group in groups(batches, "tile"):
            own = group.column("set_key").to_numpy()
            root = linked_sets([s for b in group.to_batches() for s in text_sets(b, n)], num, den)
            moved = root != np.arange(len(root))
            nodes.append(own[moved])
            roots.append(own[root[moved]])
        if nodes:
            yield pa.RecordBatch.from_pydict({"node": np.concatenate(nodes), "root": np.concatenate(roots)})

    return connected_components(dealt.mapInArrow(compare, "node long, root long"))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """Group every document with those whose shingle sets are similar, directly or through others.

    Returns doc_id, n_shingles and component_id, the least doc_id of the group.
    Similar means a Jaccard similarity of ``num/den`` or more.  Words are what
    ASCII white space separates, A-Z count as a-z, and a text with fewer words
    than a shingle is one shingle.

    Null, empty and blank texts have no shingles and are alone in their group.
    Rows with equal sets are one group whatever their ids, repeated ids
    included.  A null doc_id takes part in links and is never the least; a
    group of null ids only has a null component_id.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    keys = saved(with_set_keys(docs, words_per_shingle), "set-keys")
    linked = near_duplicate_sets(docs, keys, words_per_shingle, num, den).withColumnRenamed("node", "set_key")
    rooted = (keys.where("n_shingles > 0").join(linked, "set_key", "left")
              .select("doc_id", "n_shingles", F.coalesce("root", "set_key").alias("root")))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = keys.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return rooted.join(least, "root").select("doc_id", "n_shingles", "component_id").union(alone)
