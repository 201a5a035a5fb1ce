"""Phrases whose words stand together far more often than chance would have it.

Only words that are frequent enough get an id, and texts are kept as runs of
these ids.  Phrases are then counted one length after another.  A phrase can be
frequent only if both its parts without the first or the last word are, so each
length is counted at the places that a bitmap of the length before leaves over.
The bitmap has a fixed greatest size: beyond it more places are counted in vain,
and the counts stay exact.  Every task counts into quotient filters, which are
merged by ranges of quotients.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busdensity.llm.quotients import MOST_BITS, SCHEMA, Grams, hashed
from busdensity.llm.tables import attach, by_batch, groups, saved
from busdensity.llm.words import mix, text_runs, utf8, words

#: Bytes that end a piece of text, which no phrase crosses, and bytes that separate words.
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
GAPS = PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))
#: Language of documents that have none.
UNKNOWN = "und"
#: n-grams that a task counts before it hands its filters on, and ids in one row of a text.
COUNTED, IDS = 4_000_000, 1_000_000
#: Most bits of the bitmap: 16 MB.
BITMAP_BITS = 27
#: Parts that each language's phrases are ranked in first.
RANKED_PARTS = 64


def worded(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For runs of texts: (word keys, their languages, starts, ends, whether a word follows the one before it, bytes)."""
    data, offsets = utf8(batch.column("text"))
    langs = batch.column("lang").to_pylist()
    codes = np.array([xxhash.xxh64_intdigest(x) for x in langs], np.uint64)
    for a, b in text_runs(offsets):
        hashes, starts, ends, first = words(data, offsets[a:b + 1], GAPS, fold=True)
        doc = np.repeat(np.arange(a, b), np.diff(first))
        closed = np.concatenate([[0], np.cumsum(PIECE_ENDS[data[offsets[a]:offsets[b]]])])
        follows = np.zeros(len(hashes), bool)
        follows[1:] = (doc[1:] == doc[:-1]) & (closed[starts[1:] - offsets[a]] == closed[ends[:-1] - offsets[a]])
        yield mix(hashes + codes[doc]), doc, starts, ends, follows, data, langs


def word_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, word, key, n) of words with ``least`` occurrences; a null word has all of its language."""
    def step(batch: pa.RecordBatch):
        for keys, doc, starts, ends, _, data, langs in worded(batch):
            found, first, n = np.unique(keys, return_index=True, return_counts=True)
            texts = [data[a:b].tobytes().lower().decode(errors="replace") for a, b in zip(starts[first], ends[first], strict=True)]
            yield {"lang": [langs[k] for k in doc[first]], "word": texts, "key": found.view(np.int64), "n": n}
            all_docs, all_n = np.unique(doc, return_counts=True)
            yield {"lang": [langs[k] for k in all_docs], "word": pa.nulls(len(all_docs), pa.string()), "key": np.zeros(len(all_docs), np.int64), "n": all_n}

    counted = docs.mapInArrow(*by_batch(step, "lang string, word string, key long, n long"))
    return counted.groupBy("lang", "word").agg(F.min("key").alias("key"), F.sum("n").alias("n")).where(f"word is null or n >= {least}")


def word_ids(docs: DataFrame, keys) -> DataFrame:
    """Texts as runs of word ids from 1, with a 0 wherever no phrase goes on."""
    def step(batch: pa.RecordBatch):
        for found, _, _, _, follows, _, _ in worded(batch):
            at = np.searchsorted(keys.value, found)
            known = keys.value[np.minimum(at, len(keys.value) - 1)] == found
            place = np.arange(len(found)) + np.cumsum(~follows)
            ids = np.zeros(place[-1] + 2 if len(place) else 0, np.int32)
            ids[place[known]] = at[known] + 1
            ids = ids[np.concatenate([[True], (ids[1:] > 0) | (ids[:-1] > 0)])[:len(ids)]]
            breaks = np.flatnonzero(ids == 0)
            cuts = np.unique(np.searchsorted(breaks, np.arange(IDS, len(ids), IDS)))  # the breaks after every so many ids
            yield {"ids": [x.tobytes() for x in np.split(ids, breaks[cuts]) if len(x) > 2]}

    return docs.mapInArrow(*by_batch(step, "ids binary"))


def frequent_grams(texts: DataFrame, grams: Grams, least: int, bucket_bits: int, bitmap) -> DataFrame:
    """(gram, n) for every n-gram with ``least`` occurrences."""
    def places(ids: np.ndarray) -> np.ndarray:
        broken = np.concatenate([[0], np.cumsum(ids == 0)])
        open_ = broken[grams.n:] == broken[:-grams.n]
        if bitmap:
            at = hashed([ids[k:len(ids) - grams.n + 2 + k] for k in range(grams.n - 1)]) & np.uint64(len(bitmap.value) * 64 - 1)
            set_ = (bitmap.value[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
            open_ &= set_[:-1] & set_[1:]
        return np.flatnonzero(open_)

    fields = [x.split()[0] for x in SCHEMA.split(", ")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged():
            return grams.summed(*(np.concatenate(x) for x in zip(*held, strict=True)))

        for batch in batches:
            for text in batch.column("ids"):
                ids = np.frombuffer(text.as_buffer(), np.int32)
                if len(ids) < grams.n:
                    continue
                left, right = grams.pack(ids, places(ids))
                held.append(grams.summed(left, right, np.ones(len(left), np.int64)))
                size += len(held[-1][0])
                if size > COUNTED:
                    held = [merged()]
                    size = len(held[0][0])
                    if size > COUNTED // 2:
                        yield pa.RecordBatch.from_pydict(grams.filters(*held[0], bucket_bits), schema=out)
                        held, size = [], 0
        if size:
            yield pa.RecordBatch.from_pydict(grams.filters(*merged(), bucket_bits), schema=out)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "bucket"):
            parts = [grams.entries(row, bucket_bits) for row in group.to_pylist()]
            left, right, n = grams.summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            kept = n >= least
            ids = grams.unpack(left[kept], right[kept])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * grams.n), pa.array(ids.ravel()))
            yield pa.RecordBatch.from_arrays([lists, pa.array(n[kept])], ["gram", "n"])

    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    out = pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in SCHEMA.split(", ")])
    filters = texts.mapInArrow(count, SCHEMA).select(*fields)
    return filters.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, "gram array<int>, n long")


def bitmap_of(grams: DataFrame, n: int, count: int) -> np.ndarray:
    """A bit for the hash of every n-gram, in 64-bit words; its size follows their number up to ``BITMAP_BITS``."""
    bits = min(max(int(np.ceil(np.log2(16 * count))), 10), BITMAP_BITS)

    def step(batch: pa.RecordBatch):
        ids = batch.column("gram").flatten().to_numpy().reshape(-1, n)
        at = hashed(list(ids.T)) & np.uint64((1 << bits) - 1)
        yield {"word": (at >> np.uint64(6)).astype(np.int64), "bit": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)}

    rows = grams.select("gram").mapInArrow(*by_batch(step, "word long, bit long")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    found = np.zeros(1 << bits - 6, np.int64)
    found[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return found.view(np.uint64)


def scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` (gram, lang, a) with l, r, n and score of the cut that holds them together least."""
    def part(start, length, name: str) -> tuple[DataFrame, str]:
        return F.slice("gram", start, length).alias(name)

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("gram") - 1)).alias("k"))
    cuts = cuts.select("*", part(F.lit(1), F.col("k"), "one"), part(F.col("k") + 1, F.size("gram") - F.col("k"), "two"))
    cuts = attach(cuts, counts.select(F.col("gram").alias("one"), F.col("n").alias("l")), "one")
    cuts = attach(cuts, counts.select(F.col("gram").alias("two"), F.col("n").alias("r")), "two")
    exact = "(cast(1000 as decimal(38,0)) * a * n) div (cast(l as decimal(38,0)) * r)"
    return (attach(cuts, totals, "lang").withColumn("score", F.expr(exact))
            .groupBy("gram", "lang", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("gram", "lang", "a", "cut.l", "cut.r", "n", "cut.score"))


def characteristic_phrases(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how strongly their words attract each other.

    Returns lang, rank, phrase, a, l, r, n and score.  ``a`` counts the phrase, ``l``
    and ``r`` the two parts of the cut with the lowest score, ``n`` all words of the
    language, and the score is 1000 * a * n / (l * r), rounded down.  A phrase has
    at least ``least`` occurrences, overlapping ones included, and is left out if a
    longer one contains it as often.  A-Z count as a-z; blanks and tabs separate
    words, and no phrase goes on beyond ``.,;:!?`` or the end of a line.

    Documents without a language are one of their own, ``und``.  Null and empty
    texts add nothing, and repeated rows count each time.  Other columns are
    ignored.  Without any frequent phrase the result is empty.  Words are told
    apart by 64-bit hashes.  The ids of frequent words are sent to every task: 8
    bytes for each word with ``least`` occurrences.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
    found = saved(word_counts(docs, least), "words")
    totals = found.where("word is null").select("lang", "n")
    known = found.where("word is not null")
    keys = np.sort(known.select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64))
    bits = max(len(keys).bit_length(), 1)
    if bits * longest > MOST_BITS:
        raise ValueError(f"{longest} ids of {len(keys)} words don't fit an entry: raise `least` or lower `longest`")
    shared = spark.sparkContext.broadcast(keys if len(keys) else np.zeros(1, np.uint64))
    texts = saved(word_ids(docs, shared), "word-ids")

    def number(batch: pa.RecordBatch):
        at = np.searchsorted(shared.value, batch.column("key").to_numpy().view(np.uint64)) + 1
        yield {"id": at, "lang": batch.column("lang"), "word": batch.column("word"), "n": batch.column("n")}

    numbered = saved(known.mapInArrow(*by_batch(number, "id int, lang string, word string, n long")), "numbered-words")
    occurrences = totals.agg(F.sum("n")).first()[0] or 1
    bucket_bits = max(8, int(np.ceil(np.log2(occurrences / COUNTED))))
    levels, bitmap = [numbered.select(F.array("id").alias("gram"), "n")], None
    for n in range(2, longest + 1):
        grams = Grams(n, bits)
        levels.append(saved(frequent_grams(texts, grams, least, bucket_bits, bitmap), f"phrases-of-{n}"))
        count = levels[-1].count()
        if not count:
            break
        if n < longest:
            bitmap = spark.sparkContext.broadcast(bitmap_of(levels[-1], n, count))
    counts = functools.reduce(DataFrame.union, levels)
    phrases = functools.reduce(DataFrame.union, levels[1:], levels[0].limit(0)).withColumnRenamed("n", "a")
    # a longer phrase that is as frequent contains one of one more word that is, too
    inner = [F.slice("gram", start, F.size("gram") - 1) for start in (1, 2)]
    longer = (phrases.where(F.size("gram") > 2).select(F.explode(F.array(*inner)).alias("gram"), "a")
              .groupBy("gram").agg(F.max("a").alias("longer")))
    phrases = saved(phrases.join(longer, "gram", "left").where("longer is null or longer < a").drop("longer"), "phrases")
    placed = attach(phrases.select("gram", "a", F.posexplode("gram").alias("place", "id")), numbered.drop("n"), "id")
    named = placed.groupBy("gram", "a", "lang").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    named = saved(named.select("gram", "lang", "a", F.array_join("words.word", " ").alias("phrase")), "named-phrases")
    ranked = scored(named.drop("phrase"), counts, totals).join(named.select("gram", "phrase"), "gram")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    part = F.pmod(F.xxhash64("gram"), F.lit(RANKED_PARTS))
    first = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(f"rank <= {top}")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return first.withColumn("rank", rank).where(f"rank <= {top}").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
