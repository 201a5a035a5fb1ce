"""Finding short benchmark items inside documents of any length.

An item counts as contained if most of its word shingles occur in a document.
Items are partitioned by size.  Each keeps a sketch of the shingles with the
smallest hashes, just long enough for its size that a document which lacks all
of them cannot contain the item.  Documents are searched for sketch shingles;
what is found is verified with all shingles of the item.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.llm.tables import by_batch
from busdensity.llm.words import grams, shingles, text_runs, utf8, words

#: Most bytes of item text that one search over the documents takes along.
BLOCK_BYTES = 16 << 20


class Sketches:
    """The items of one block by shingle width and size, with postings of their smallest hashes."""

    def __init__(self, ids: list, texts: list[str], n: int, share: float):
        self.items, postings = [], {}
        data, offsets = utf8(pa.array(texts, pa.string()))
        hashes, _, _, first = words(data, offsets, fold=True)
        for k, item in enumerate(ids):
            own = hashes[first[k]:first[k + 1]]
            if not len(own):
                continue
            values, width = shingles(own, n), min(n, len(own))
            sketch = values[:len(values) - int(np.ceil(share * len(values) - 1e-9)) + 1]
            size = (width, len(values).bit_length())
            postings.setdefault(size, []).append((sketch, np.full(len(sketch), len(self.items))))
            self.items.append((item, values))
        self.parts = {}
        for size, found in postings.items():
            values, owners = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(values, kind="stable")
            self.parts.setdefault(size[0], []).append((values[order], owners[order]))

    def contained(self, hashes: np.ndarray, first: np.ndarray, share: float):
        """(text, item id, shingles of the item, those found) for each item in each text."""
        for width, parts in self.parts.items():
            runs = grams(hashes, width)
            for values, owners in parts:
                at = np.minimum(np.searchsorted(values, runs), len(values) - 1)
                hit = np.flatnonzero(values[at] == runs)
                doc = np.searchsorted(first, hit, "right") - 1
                inside = hit + width <= first[doc + 1]
                hit, doc = hit[inside], doc[inside]
                low, high = np.searchsorted(values, runs[hit]), np.searchsorted(values, runs[hit], "right")
                pairs = {(d, i) for d, a, b in zip(doc.tolist(), low.tolist(), high.tolist(), strict=True) for i in owners[a:b].tolist()}
                for d, i in sorted(pairs):
                    item, wanted = self.items[i]
                    found = int(np.isin(wanted, runs[first[d]:first[d + 1] - width + 1]).sum())
                    if found >= share * len(wanted) - 1e-9:
                        yield d, item, len(wanted), found


def contained_items(docs: DataFrame, items: DataFrame, words_per_shingle: int = 5, share: float = 0.8) -> DataFrame:
    """Every (doc_id, item_id) where the document has at least ``share`` of the item's shingles.

    Also returns n_shingles of the item, n_found and containment.  Items are
    read in blocks of bounded size, each searched in all documents, so the
    benchmark may grow too.  Words are split at ASCII white space, A-Z as a-z;
    an item with fewer words than a shingle is one shingle of its own length.

    Null, empty and blank texts on either side are never contained.  Repeated
    rows give repeated results, null ids stay null, and other columns of both
    tables are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        taken = docs.sparkSession.sparkContext.broadcast(([r[0] for r in rows], [r[1] for r in rows]))

        def step(batch: pa.RecordBatch, taken=taken, held=[]):
            if not held:
                held.append(Sketches(*taken.value, words_per_shingle, share))
            data, offsets = utf8(batch.column("text"))
            ids = batch.column("doc_id").to_pylist()
            for a, b in text_runs(offsets):
                hashes, _, _, first = words(data, offsets[a:b + 1], fold=True)
                if hits := list(held[0].contained(hashes, first, share)):
                    d, item, n, seen = zip(*hits, strict=True)
                    yield {"doc_id": [ids[a + k] for k in d], "item_id": item, "n_shingles": n, "n_found": seen,
                           "containment": np.array(seen) / np.array(n)}

        part = docs.mapInArrow(*by_batch(step, "doc_id long, item_id long, n_shingles long, n_found long, containment double"))
        found = part if found is None else found.union(part)
    return found
