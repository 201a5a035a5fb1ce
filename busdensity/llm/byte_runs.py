"""Removing byte strings that an earlier document has, with suffix arrays.

Every window of a text belongs to the run of windows around its smallest hashed
gram, so equal windows belong to runs with the same gram.  Runs whose gram also
occurs in another text are dealt out by that gram, which brings all copies of a
window into one shard.  A shard builds the suffix array of its runs by doubling
ranks, refining only the groups that are still tied, and reads equal windows off
the common prefixes of neighbours.  Windows of a gram
that fills more than one shard are looked up in the earlier shards by binary
search.  Texts that are equal as a whole are handled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busdensity.llm.tables import arrow_schema, by_batch, identified, pieces, saved
from busdensity.llm.words import _DOWN, _UP, _VALUES, BLOCK, mix, text_runs, utf8

#: Bytes of the grams that windows are dealt out by.
GRAM = 16
#: Bytes of runs that one suffix array covers.
SHARD = 4 << 20
#: Stretches of a shard's text whose common prefixes are worked out side by side.
STRETCHES = 1 << 12
_PLACE = np.uint64((1 << 24) - 1)
#: The least numbers that take 1, 2, ... 8 bytes.
_BYTES = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(gram hash, text, its place in the text, first window, windows) of every run, a block at a time."""
    wide = length - GRAM + 1  # grams in a window
    for a, b in text_runs(offsets, BLOCK // 2):
        for low in range(int(offsets[a]), int(offsets[b]), BLOCK - length):  # more than once for a long text only
            high = min(low + BLOCK - 1, int(offsets[b]))
            if high - low < length:
                break
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_VALUES[data[low:high]] * _UP[:high - low], out=sums[1:])
            grams = mix((sums[GRAM:] - sums[:-GRAM]) * _DOWN[:high - low - GRAM + 1])
            least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
            reach = 1
            while 2 * reach <= wide:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
            if reach < wide:
                least = np.minimum(least[:len(least) - wide + reach], least[wide - reach:])
            at = (least & _PLACE).astype(np.int64)
            text = np.searchsorted(offsets, np.arange(low, low + len(at)), "right") - 1 if b - a > 1 else np.full(len(at), a)
            inside = np.arange(low, low + len(at)) + length <= offsets[text + 1]
            change = np.ones(len(at), bool)
            change[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
            first = np.flatnonzero(change)
            count = np.diff(np.append(first, len(at)))
            first, count = first[inside[first]], count[inside[first]]
            own = text[first]
            yield grams[at[first]].view(np.int64), own, at[first] + low - offsets[own], first + low - offsets[own], count
            if high == offsets[b]:
                break


def gram_places(texts: DataFrame, length: int) -> DataFrame:
    """(gram, key, place) of every run."""
    def step(batch: pa.RecordBatch):
        data, offsets = utf8(batch.column("text"))
        keys = batch.column("key").to_numpy()
        for gram, text, place, _, _ in window_runs(data, offsets, length):
            yield {"gram": gram, "key": keys[text], "place": place.astype(np.int32)}

    return texts.select("key", "text").mapInArrow(*by_batch(step, "gram long, key long, place int"))


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """(gram, doc, start, bytes) of the runs whose gram stands at one of ``places``."""
    def step(batch: pa.RecordBatch):
        data, offsets = utf8(batch.column("text"))
        docs, places = batch.column("doc").to_numpy(), batch.column("places")
        flat = places.values.to_numpy()
        cuts = places.offsets.to_numpy()
        wanted = np.unique(np.repeat(np.arange(len(places)), np.diff(cuts)) << 40 | flat[cuts[0]:cuts[-1]])
        for gram, text, place, start, count in window_runs(data, offsets, length):
            code = text << 40 | place
            good = wanted[np.minimum(np.searchsorted(wanted, code), len(wanted) - 1)] == code
            gram, text, start, size = gram[good], text[good], start[good], count[good] + length - 1
            ends = np.cumsum(size)
            index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[text] + start - ends + size, size)
            held = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)),
                                                                  pa.py_buffer(data[index])])
            yield {"gram": gram, "doc": docs[text], "start": start.astype(np.int32), "bytes": held}

    return texts.select("doc", "text", "places").mapInArrow(*by_batch(step, "gram long, doc long, start int, bytes binary"))


def leading_bytes(data: np.ndarray, beyond: int) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the data, and ``beyond`` more positions."""
    padded = np.append(data, np.zeros(beyond + 8, np.uint8))
    return np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(">u8").ravel().astype(np.uint64)


def suffix_array(data: np.ndarray, eight: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``data``, in the order of their bytes.

    Suffixes are sorted by their first eight bytes.  Then each pass doubles how many
    bytes count: suffixes that are still tied are sorted by the rank of what follows
    the part that they share, and those that stand alone are never touched again.
    """
    n = len(data)
    order = np.argsort(eight[:n], kind="stable")
    first = eight[order]
    new = np.append(True, first[1:] != first[:-1])[:n]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied, depth = np.flatnonzero(~(new & np.append(new[1:], True))), 8
    while len(tied):
        start = order[tied]
        after = start + depth
        # where the data ends, the shorter suffix comes first
        follows = np.where(after < n, rank[np.minimum(after, n - 1)], n - 1 - after)
        key = rank[start] * (2 * n + 2) + follows + n + 1
        again = np.argsort(key, kind="stable")
        key, start = key[again], start[again]
        order[tied] = start
        new = np.append(True, key[1:] != key[:-1])
        rank[start] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        tied = tied[~(new & np.append(new[1:], True))]
        depth *= 2
    return order


def common_prefixes(eight: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix in ``order`` shares with the one before it.

    Suffixes are taken in the order of the text: the next one shares at most one byte
    less, so comparing goes on where it stopped.  Many stretches of the text advance
    side by side.
    """
    n = len(order)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    stretch = max(1, n // STRETCHES)
    at = np.arange(0, n, stretch)
    shared, found = np.zeros(len(at), np.int64), np.zeros(n, np.int64)
    for _ in range(stretch):
        if at[-1] >= n:
            at, shared = at[:-1], shared[:-1]
        other = before[at]
        shared = np.where(other < 0, 0, np.maximum(shared - 1, 0))
        live = np.flatnonzero((other >= 0) & (shared < most))
        while len(live):
            differ = eight[at[live] + shared[live]] ^ eight[other[live] + shared[live]]
            same = 8 - np.searchsorted(_BYTES, differ, "right")
            shared[live] += same
            live = live[(same == 8) & (shared[live] < most)]
        found[at] = shared
        at = at + 1
    return np.minimum(found[order], most)


def sorted_windows(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, class) of the windows that start at ``at``: sorted by their bytes, equal ones in one class."""
    eight = leading_bytes(data, length)
    order = suffix_array(data, eight)
    kind = np.cumsum(common_prefixes(eight, order, length) < length)
    window = np.full(len(data), -1)
    window[at] = np.arange(len(at))
    window = window[order]
    kind, window = kind[window >= 0], window[window >= 0]
    return window, np.cumsum(np.append(False, kind[1:] != kind[:-1]))


def earlier_windows(docs: np.ndarray, runs: pa.Array, length: int, before: list[tuple[np.ndarray, np.ndarray]]):
    """The windows of ``runs`` that a smaller document has, and what later shards need to know of this one.

    Returns (run, window in it) of each such window, and the distinct windows in
    order with the least document of each.  ``before`` has the latter from earlier
    shards of the same gram; they are searched by bisection.
    """
    data, offsets = np.frombuffer(runs.buffers()[2], np.uint8), np.frombuffer(runs.buffers()[1], np.int32)
    offsets = offsets[runs.offset:runs.offset + len(runs) + 1].astype(np.int64)
    count = np.diff(offsets) - length + 1
    run = np.repeat(np.arange(len(runs)), count)
    window = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    at = offsets[run] + window
    order, kind = sorted_windows(data, at, length)
    least = np.full(kind[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, kind, docs[run[order]])
    one = at[order[np.unique(kind, return_index=True)[1]]]
    strings = data[one[:, None] + np.arange(length)].view(f"S{length}").ravel() if before is not None else None
    here = least.copy()
    for known, owners in before or []:
        place = np.minimum(np.searchsorted(known, strings), len(known) - 1)
        least = np.where(known[place] == strings, np.minimum(least, owners[place]), least)
    gone = np.zeros(len(run), bool)
    gone[order] = docs[run[order]] > least[kind]
    return run[gone], window[gone], (strings, here)


def earlier_spans(rows: pa.Table, length: int, before: list | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc, begin, end) of what to remove in one shard of runs.

    ``before`` is None where the shard has all runs of its grams.  Otherwise it
    has the windows of the gram's earlier shards, and gets those of this one.
    """
    docs, start, gram = (rows.column(c).to_numpy() for c in ("doc", "start", "gram"))
    coded = rows.column("bytes").combine_chunks()
    coded = (pa.concat_arrays(coded.chunks) if isinstance(coded, pa.ChunkedArray) else coded).dictionary_encode()
    code, known = coded.indices.to_numpy(), coded.dictionary
    least = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(least, code, docs)
    # a run that an earlier document has as a whole goes as a whole
    size = np.diff(np.frombuffer(known.buffers()[1], np.int32)[:len(known) + 1])
    copy = docs > least[code]
    yield docs[copy], start[copy], start[copy] + size[code[copy]]
    # the windows of the others are compared where their gram has several runs
    own = np.flatnonzero(~copy)
    if before is None:
        _, inverse, times = np.unique(gram[own], return_inverse=True, return_counts=True)
        own = own[times[inverse] > 1]
    if len(own):
        run, window, seen = earlier_windows(docs[own], known.take(pa.array(code[own])), length, before)
        if before is not None:
            before.append(seen)
        yield docs[own[run]], start[own[run]] + window, start[own[run]] + window + length


def earlier_bytes(runs: DataFrame, length: int, shard: int = SHARD) -> DataFrame:
    """(doc, begin, end) of byte ranges that a smaller document has, from runs dealt by their gram."""
    fields = arrow_schema("doc long, begin int, end int")

    def spans(held: list, before: list | None) -> Iterator[pa.RecordBatch]:
        for doc, begin, end in earlier_spans(pa.Table.from_batches(held), length, before) if held else ():
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(begin, pa.int32()), pa.array(end, pa.int32())], schema=fields)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, size = [], 0  # grams that are complete
        part, grown, before, last = [], 0, None, None  # the gram being read, and its earlier shards if it fills more than one
        for rows in pieces(batches, "gram"):
            gram = rows.column("gram")[0].as_py()
            if gram != last:
                if before is not None:
                    yield from spans(part, before)
                else:
                    whole, size = whole + part, size + grown
                if size > shard:
                    yield from spans(whole, None)
                    whole, size = [], 0
                part, grown, before, last = [], 0, None, gram
            part.append(rows)
            grown += rows.nbytes
            if grown > shard:
                before = before or []
                yield from spans(part, before)
                part, grown = [], 0
        if before is not None:
            yield from spans(part, before)
            part = []
        yield from spans(whole + part, None)

    return runs.repartition("gram").sortWithinPartitions("gram", "doc").mapInArrow(step, "doc long, begin int, end int")


def without_spans(docs: DataFrame, length: int) -> DataFrame:
    """Cut the ranges in ``spans`` out of each text, or all of it where ``owner`` is an earlier copy."""
    def step(batch: pa.RecordBatch):
        data, offsets = utf8(batch.column("text"))
        doc, owner = batch.column("doc").to_numpy(), batch.column("owner").to_numpy()
        rows = {k: [] for k in ("n_removed", "n_spans", "kept")}
        for k, spans in enumerate(batch.column("spans")):
            text = data[offsets[k]:offsets[k + 1]]
            edges = np.zeros(len(text) + 1, np.int32)
            if len(text) >= length and owner[k] != doc[k]:
                edges[0] = 1
            elif spans.is_valid:
                begin, end = (spans.values.field(c).to_numpy() for c in ("begin", "end"))
                np.add.at(edges, begin, 1)
                np.add.at(edges, end, -1)
            gone = np.cumsum(edges[:-1]) > 0
            rows["n_removed"].append(int(gone.sum()))
            rows["n_spans"].append(int((gone & ~np.append(False, gone[:-1])).sum()))
            rows["kept"].append(text[~gone].tobytes())
        yield {"doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets)} | rows

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return docs.select("doc", "doc_id", "text", "owner", "spans").mapInArrow(*by_batch(step, schema))


def remove_earlier_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte inside a ``length``-byte string that also starts in a document of smaller doc_id.

    Texts are UTF-8; strings are judged on the texts as given and never cross
    documents.  Returns doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes) and ``kept``, the bytes left, which may begin inside a character.

    Null texts are empty, texts shorter than ``length`` stay whole.  Rows with a
    repeated or null doc_id count as separate documents, ordered by id, then
    text, nulls last.  Other columns are ignored.
    """
    docs = identified(docs).withColumn("key", F.xxhash64(F.coalesce("text", F.lit(""))))
    owners = saved(docs.select("doc", "key").groupBy("key").agg(F.min("doc").alias("owner")), "text-owners")
    both = Window.partitionBy("gram")
    places = (gram_places(docs, length).withColumn("low", F.min("key").over(both)).withColumn("high", F.max("key").over(both))
              .where("low <> high").groupBy("key").agg(F.collect_set("place").alias("places")))
    marked = saved(places.join(owners, "key").select(F.col("owner").alias("doc"), "places"), "gram-places")
    runs = repeated_runs(docs.select("doc", "text").join(marked, "doc"), length)
    spans = saved(earlier_bytes(runs, length).groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "byte-spans")
    copies = docs.select("doc", "key").join(owners, "key").select("doc", "owner").join(spans, "doc", "left")
    return without_spans(docs.join(saved(copies, "byte-marks"), "doc"), length)
