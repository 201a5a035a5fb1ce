"""Packing documents into fixed-length token sequences by column generation.

Pieces of documents are counted by length.  A pattern says how many pieces of
which lengths fill one sequence.  A linear program over patterns finds how often
to use each; new patterns are priced by a knapsack over the program's dual
values until none would help.  All of that works on the histogram of lengths,
whose size does not depend on the corpus.  The rounded patterns are then laid
out one after the other, and each piece finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from busdensity.llm.tables import by_batch, saved
from busdensity.llm.tokens import Encoder
from busdensity.operators.ranking import number_rows
from busdensity.session import checkpoint_root

#: Lengths are counted in steps of so many tokens.
STEP = 8
#: New patterns are priced until the program is within this share of its optimum.
GAP = 1e-3


def best_fill(values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1, 2, ... within ``room``, and how often it has each size."""
    worth, choice = np.zeros(room + 1), np.zeros(room + 1, int)
    for space in range(1, room + 1):
        n = min(space, len(values))
        total = values[:n] + worth[space - n:space][::-1]
        k = int(total.argmax())
        if total[k] > worth[space - 1] + 1e-12:
            worth[space], choice[space] = total[k], k + 1
        else:
            worth[space] = worth[space - 1]
    counts, space = np.zeros(len(values), int), room
    while space > 0:
        if choice[space] == 0:
            space -= 1
        else:
            counts[choice[space] - 1] += 1
            space -= choice[space]
    return worth[room], counts


def patterns_for(demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """(times, pieces of each size) that hold ``demand[k]`` pieces of size k + 1 in few sequences of ``room``."""
    used = np.flatnonzero(demand)
    if not len(used):
        return []
    need = demand[used].astype(float) + 1e-6 * (1 + np.arange(len(used)))  # no ties between leaving patterns
    columns = np.diag(room // (used + 1)).astype(float)
    inverse = np.diag(1 / columns.diagonal())
    times = inverse @ need
    while True:
        prices = np.zeros(len(demand))
        prices[used] = np.maximum(inverse.sum(0), 0)
        value, counts = best_fill(prices, room)
        if value <= 1 + GAP:
            break
        step = inverse @ counts[used]
        ratios = np.where(step > 1e-9, times / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        columns[:, out] = counts[used]
        times = np.maximum(times - ratios[out] * step, 0)
        times[out] = ratios[out]
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out] = pivot
    found, left = [], demand.astype(int).copy()
    for k in np.argsort(-times):
        pattern = np.zeros(len(demand), int)
        pattern[used] = columns[:, k].round()
        whole = int(times[k])
        if whole:
            found.append((whole, pattern))
            left -= whole * pattern
    left = np.maximum(left, 0)
    while left.any():  # what rounding left over: the largest pieces first, as often as they last
        pattern, space = np.zeros(len(demand), int), room
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], space // (k + 1))
            space -= pattern[k] * (k + 1)
        filled = pattern > 0
        whole = int((left[filled] // pattern[filled]).min())
        found.append((whole, pattern))
        left -= whole * pattern
    return found


def layout(demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of pieces, numbered by size, then rank: (first number, first sequence, pieces in each sequence)."""
    starts, sequences, per = [], [], []
    base, taken = 0, np.zeros(len(demand), int)
    firsts = np.cumsum(demand) - demand
    for times, pattern in patterns_for(demand, room):
        for k in np.flatnonzero(pattern):
            if taken[k] < demand[k]:
                starts.append(firsts[k] + taken[k])
                sequences.append(base)
                per.append(pattern[k])
                taken[k] += times * pattern[k]
        base += times
    order = np.argsort(starts)
    return tuple(np.array(x, np.int64)[order] for x in (starts, sequences, per))


def token_pieces(docs: DataFrame, vocabulary: str, length: int, end: int) -> DataFrame:
    """Each document's ids and an end id, cut into whole sequences and a rest: one row for each piece."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def step(batch: pa.RecordBatch, known=[]):
        if not known:
            known.append(Encoder(shared.value))
        rows = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
        closing = np.array([end], "<u4").tobytes()
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            ids = known[0].encode(text.as_py() or "") + closing
            for a in range(0, len(ids), 4 * length):
                piece = ids[a:a + 4 * length]
                for k, x in zip(rows, (doc, a // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4), strict=True):
                    rows[k].append(x)
        yield rows

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(*by_batch(
        step, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"))


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens with little padding.

    Returns one row for each piece of a document: doc_id, start (its document's
    ids before it), length, ids_crc32 (of its little-endian 32-bit ids),
    doc_tokens, sequence_id and offset in that sequence, without gaps.  A
    sequence holds pieces up to their lengths rounded up to ``STEP`` tokens.

    A null or empty text is one piece with the end id alone.  Each row is packed
    on its own, repeated and null ids included; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    pieces = saved(token_pieces(docs, vocabulary, length, end), "pieces").withColumn("size", F.ceil(F.col("length") / STEP))
    room = -(-length // STEP)
    demand = np.zeros(room, np.int64)
    for row in pieces.groupBy("size").count().collect():  # one row for each size
        demand[row["size"] - 1] = row["count"]
    starts, sequences, per = layout(demand, room)
    order = [F.col(c).asc() for c in ("size", "doc_id", "start", "ids_crc32")]
    numbered = number_rows(pieces, order, "number")

    def place(batch: pa.RecordBatch):
        number = batch.column("number").to_numpy()
        run = np.searchsorted(starts, number, "right") - 1
        yield {f: batch.column(f) for f in batch.schema.names} | {"sequence_id": sequences[run] + (number - starts[run]) // per[run]}

    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    placed = numbered.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "number").mapInArrow(
        *by_batch(place, f"{fields}, number long, sequence_id long"))
    before = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("number")
