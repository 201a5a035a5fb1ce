"""Removing passages that repeat, by anchors at the positions of a difference cover.

A difference cover of period P is a small set of positions modulo P that holds,
for every shift, two positions that far apart.  So two copies of a passage that
start anywhere in their documents share at least one position, within any P in
a row, at which both are in the cover.  Only there are short runs of words (the
anchors) hashed.  Anchors found more than once are then extended: every window
of the full length around them is hashed and compared with all others.  Windows
are compared through 64-bit hashes of their words; places are never listed in
pairs, so a passage in very many documents costs one row for each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busdensity.llm.tables import by_batch, identified, repeated, saved, with_fields
from busdensity.llm.words import grams, text_runs, utf8, words

#: Perfect difference covers: period and positions.
COVERS = {1: (0,), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18), 57: (0, 1, 3, 13, 32, 36, 43, 52)}
#: An anchor has this many words at least, so that chance repeats stay rare.
LEAST_ANCHOR = 8


def cover_for(length: int) -> tuple[np.ndarray, int]:
    """(cover as a mask over one period, words of an anchor) for passages of ``length`` words."""
    period = max((p for p in COVERS if length - p + 1 >= LEAST_ANCHOR), default=1)
    return np.isin(np.arange(period), COVERS[period]), length - period + 1


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, doc, place) at every cover position of each document that can hold a window."""
    cover, size = cover_for(length)

    def step(batch: pa.RecordBatch):
        data, offsets = utf8(batch.column("text"))
        ids = batch.column("doc").to_numpy()
        for a, b in text_runs(offsets):
            hashes, _, _, first = words(data, offsets[a:b + 1])
            counts = np.diff(first)
            place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
            usable = cover[place % len(cover)] & (place + size <= np.repeat(np.where(counts >= length, counts, 0), counts))
            at = np.flatnonzero(usable)
            yield {"anchor": grams(hashes, size)[at].view(np.int64), "doc": np.repeat(ids[a:b], counts)[at],
                   "place": place[at].astype(np.int32)}

    return docs.select("doc", "text").mapInArrow(*by_batch(step, "anchor long, doc long, place int"))


def windows(docs: DataFrame, length: int) -> DataFrame:
    """(window, doc, start) for each window of ``length`` words around the anchors in ``places``."""
    cover, _ = cover_for(length)

    def step(batch: pa.RecordBatch):
        data, offsets = utf8(batch.column("text"))
        ids, places = batch.column("doc").to_numpy(), batch.column("places")
        for a, b in text_runs(offsets):
            hashes, _, _, first = words(data, offsets[a:b + 1])
            window = grams(hashes, length).view(np.int64)
            wanted = np.zeros(len(hashes) + 1, np.int32)
            for k in range(b - a):
                at = places[a + k].values.to_numpy()
                np.add.at(wanted, first[k] + np.maximum(at - len(cover) + 1, 0), 1)
                np.add.at(wanted, first[k] + np.minimum(at, first[k + 1] - first[k] - length) + 1, -1)
            starts = np.flatnonzero(np.cumsum(wanted) > 0)
            owner = np.searchsorted(first, starts, "right") - 1
            yield {"window": window[starts], "doc": ids[a:b][owner], "start": (starts - first[owner]).astype(np.int32)}

    return docs.select("doc", "text", "places").mapInArrow(*by_batch(step, "window long, doc long, start int"))


def without_windows(docs: DataFrame, length: int, *keep: str) -> DataFrame:
    """Cut the words covered by the windows in ``starts``: doc, n_words, n_removed, text."""
    def step(batch: pa.RecordBatch):
        data, offsets = utf8(batch.column("text"))
        column, starts = batch.column("text"), batch.column("starts")
        for a, b in text_runs(offsets):
            _, begins, _, first = words(data, offsets[a:b + 1])
            removed, texts = np.zeros(b - a, np.int64), column.slice(a, b - a)
            cut = {}
            for k in np.flatnonzero(starts.slice(a, b - a).is_valid().to_numpy(zero_copy_only=False)):
                edges = np.zeros(first[k + 1] - first[k] + 1, np.int32)
                at = starts[a + k].values.to_numpy()
                np.add.at(edges, at, 1)
                np.add.at(edges, at + length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                low, high = offsets[a + k], offsets[a + k + 1]
                spans = np.diff(np.concatenate([begins[first[k]:first[k + 1]], [high]]))
                stays = np.concatenate([np.ones(begins[first[k]] - low, bool), np.repeat(~gone, spans)])
                removed[k], cut[k] = gone.sum(), data[low:high][stays].tobytes().decode()
            if cut:
                texts = pa.array([cut.get(k, x) for k, x in enumerate(texts.to_pylist())], pa.string())
            yield {"doc_id": batch.column("doc_id").slice(a, b - a), "doc": batch.column("doc").slice(a, b - a),
                   "n_words": np.diff(first), "n_removed": removed, "text": texts.cast(pa.string())} | {
                       c: batch.column(c).slice(a, b - a) for c in keep}

    schema = "doc long, doc_id long, n_words long, n_removed long, text string"
    return docs.select("doc", "doc_id", "text", "starts", *keep).mapInArrow(*by_batch(step, with_fields(schema, docs, keep)))


def remove_repeated_passages(docs: DataFrame, length: int = 50, *keep: str) -> DataFrame:
    """Remove every word inside a window of ``length`` words that also starts earlier.

    Earlier means in a document of smaller doc_id, or further ahead in the same
    one.  Windows are judged on the texts as given, so the first occurrence of
    a passage stays whole.  Returns doc_id, n_words, n_removed and the text
    that is left, its spacing kept.

    Null texts stay null and have no words; texts shorter than a window are
    returned unchanged.  Rows with a repeated or null doc_id count as separate
    documents, ordered by id, then text, nulls last: of two identical rows the
    second is emptied if it is long enough.  The columns ``keep`` are passed on,
    others are ignored.
    """
    docs = identified(docs, *keep)
    places = repeated(anchors(docs, length), "anchor").groupBy("doc").agg(F.collect_list("place").alias("places"))
    around = windows(docs.join(saved(places, "anchors"), "doc"), length)
    first = F.min(F.struct("doc", "start")).over(Window.partitionBy("window"))
    starts = (around.withColumn("first", first).where(F.struct("doc", "start") != F.col("first"))
              .groupBy("doc").agg(F.collect_list("start").alias("starts")))
    return without_windows(docs.join(saved(starts, "repeats"), "doc", "left"), length, *keep).drop("doc")

