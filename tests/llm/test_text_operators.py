"""Text operators against brute-force versions on small made-up rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from busdensity.llm import benchmarks, byte_runs, licences, passages, set_join, shards


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingle_set(text, n):
    words = re.findall(r"[^ \t-\r]+", lower(text))
    return frozenset(tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize(("n", "num", "den"), [(3, 9, 10), (5, 4, 5), (2, 1, 2)])
def test_near_duplicate_groups(documents, texts, n, num, den):
    sets = [shingle_set(t, n) for t in texts]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {r[0]: (r[1], r[2]) for r in set_join.near_duplicate_groups(documents, n, num, den).collect()}
    assert got == {k: (len(s), find(k)) for k, s in enumerate(sets)}


@pytest.mark.parametrize("length", [5, 20, 50])
def test_repeated_passages(documents, texts, length):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", text or "")
        gone = set()
        for a in range(len(words) - length + 1):
            window = tuple(words[a:a + length])
            if window in seen:
                gone |= set(range(a, a + length))
            seen.add(window)
        want[k] = len(words), len(gone), [w for a, w in enumerate(words) if a not in gone]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], re.findall(r"[^ \t-\r]+", r["text"] or ""))
           for r in passages.remove_repeated_passages(documents, length).collect()}
    assert got == want


def test_earlier_bytes(documents, texts):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        windows = [data[a:a + 50] for a in range(len(data) - 49)]
        for a, window in enumerate(windows):
            if window in seen:
                gone |= set(range(a, a + 50))
        seen.update(windows)
        want[k] = len(data), len(gone), len(gone - {a + 1 for a in gone}), bytes(x for a, x in enumerate(data) if a not in gone)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in byte_runs.remove_earlier_bytes(documents).collect()}
    assert got == want


def test_runs_of_one_gram_over_several_shards(documents):
    numbered = documents.where("text is not null").select("doc_id", F.col("doc_id").alias("doc"), "text")
    places = (byte_runs.gram_places(numbered.withColumn("key", F.col("doc")), 50).groupBy("key")
              .agg(F.collect_set("place").alias("places")).withColumnRenamed("key", "doc"))
    runs = byte_runs.repeated_runs(numbered.join(places, "doc"), 50).withColumn("gram", F.lit(1).cast("long"))

    def removed(shard):
        return {(r["doc"], k) for r in byte_runs.earlier_bytes(runs, 50, shard).collect() for k in range(r["begin"], r["end"])}

    assert removed(2_000) == removed(1 << 30) != set()


def test_odd_rows_of_removal(odd_documents):
    left = [(r["doc_id"], r["n_removed"]) for r in passages.remove_repeated_passages(odd_documents, 50).collect()]
    assert Counter(left) == Counter([(1, 0), (1, 70), (1, 70), (None, 70), (None, 0), (2, 0)])
    assert byte_runs.remove_earlier_bytes(odd_documents).count() == 6


def test_benchmark_items(spark, documents, texts):
    pieces = [" ".join((texts[k] or "").split()[:30]) for k in range(30)] + ["a", "", None, "no such words in here at all"]
    items = spark.createDataFrame(list(enumerate(pieces)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmarks.contained_items(documents, items).collect()}
    want = set()
    for i, piece in enumerate(pieces):
        wanted = shingle_set(piece, 5)
        width = len(next(iter(wanted), ()))
        want |= {(k, i) for k, t in enumerate(texts) if wanted and t and len(t.split()) >= width
                 and len(wanted & shingle_set(t, width)) >= 0.8 * len(wanted)}
    assert got == want


def test_licence_notices(spark):
    # made-up texts around real licence phrases
    rows = [(1, "x Under the MIT license, under-the mit  license"), (2, "Apache License, Version 2.0"), (3, None), (4, "under the mit"),
            (5, "é GNU General Public License, version 3."), (6, "cc-by-nc"), (6, "cc-by-nc"), (None, "")]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in got) == Counter([
        (1, 9, 2, 1, 5, "mit", "mit"), (2, 5, 1, 0, 0, "apache-2", "apache-2"), (3, 0, 0, None, None, "", ""),
        (4, 3, 0, None, None, "", ""), (5, 7, 0, None, None, "", "gpl-3"), (6, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc"),
        (6, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (None, 0, 0, None, None, "", "")])


@pytest.mark.parametrize(("name", "version", "label"), [
    ("GNU General Public License", 2, "gpl-2"), ("GNU General Public License", 3, "gpl-3"),
    ("GNU Affero General Public License", 3, "agpl-3"), ("GNU Lesser General Public License", 3, "lgpl")])
def test_licence_headers_of_source_files(spark, name, version, label):
    header = f""" * This program is free software: you can redistribute it and/or modify
 * it under the terms of the {name} as published by
 * the Free Software Foundation, either version {version} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * {name} for more details.
 *
 * You should have received a copy of the {name}
 * along with this program.  If not, see <https://www.gnu.org/licenses/>."""
    only = header.replace("either ", "").replace(" of the License, or\n * (at your option) any later version", "")
    docs = spark.createDataFrame([(1, header), (2, only)], "doc_id long, text string")
    assert [(r["labels"], r["base_labels"], r["n_base"]) for r in licences.scan_licences(docs).collect()] == [(label, "", 0)] * 2


def test_shards_are_contiguous_and_balanced(documents, texts):
    rows = sorted(shards.assign_shards(documents, 4).collect(), key=lambda r: r["doc_id"])
    assert [r["size"] for r in rows] == [len((t or "").encode()) + 1 for t in texts]
    dealt = [r["shard"] for r in rows]
    assert dealt == sorted(dealt) and set(dealt) == {0, 1, 2, 3}
    sizes = Counter()
    for k, r in enumerate(rows):
        assert r["slot"] == k - dealt.index(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)


def test_empty_tables(documents):
    none = documents.where("false")
    assert set_join.near_duplicate_groups(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert byte_runs.remove_earlier_bytes(none).count() == 0
    assert shards.assign_shards(none).count() == 0
    assert licences.scan_licences(none).count() == 0
