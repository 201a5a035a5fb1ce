"""Phrases, manifests and record files against brute-force versions on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from busdensity.llm import manifest, phrases, records
from busdensity.llm.quotients import Grams
from busdensity.llm.tokens import read_vocabulary


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def phrases_by_hand(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[a:b] for p in often for a in range(len(p)) for b in range(a + 2, len(p) + 1) if b - a < len(p) and often[p] >= f[p[a:b]]}
        rows = []
        for p, a in often.items():
            if p not in inside:
                cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("counted", [4_000_000, 50])
def test_characteristic_phrases(spark, monkeypatch, counted):
    monkeypatch.setattr(phrases, "COUNTED", counted)
    rng = random.Random(3)
    known = [*"abcdefgh", "É", "straße", "x" * 300, "Ab", "aB"]
    fixed = ["new york city", "NEW York city hall", "to be or not to be"]
    rows = []
    for k in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else " ".join(rng.choices(known, k=rng.randint(1, 6))) for _ in range(rng.randint(0, 8))]
        rows.append((k % 7, rng.choice(["en", "de", None, "und"]), "".join(p + rng.choice([". ", "\n", " ", "\t", ", ,", "  "]) for p in parts), 1, 2))
    rows += [(None, None, None, 0, 0), (1, "fr", "", 0, 0), (1, "en", "a " * 500, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, n long, gram int").repartition(3)
    got = sorted(map(tuple, phrases.characteristic_phrases(docs, 5, 5, 40).collect()))
    assert got == phrases_by_hand([(r[1], r[2]) for r in rows], 5, 5, 40)


def test_no_frequent_phrase(spark):
    docs = spark.createDataFrame([(1, "en", "a b c")], "doc_id long, lang string, text string")
    assert phrases.characteristic_phrases(docs).count() == 0
    assert phrases.characteristic_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [2, 3, 5])
@pytest.mark.parametrize("bits", [1, 7, 13, 25])
def test_filters_lose_nothing(n, bits):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 1 << bits, 5000).astype(np.int32)
    grams = Grams(n, bits)
    at = np.arange(len(ids) - n + 1)
    counts = rng.integers(1, 1000, len(at))
    want = Counter()
    for k, c in zip(at, counts, strict=True):
        want[tuple(ids[k:k + n].tolist())] += int(c)
    entries = grams.summed(*grams.pack(ids, at), counts)
    rows = grams.filters(*entries, 8)
    parts = [grams.entries(dict(zip(rows, row, strict=True)), 8) for row in zip(*rows.values(), strict=True)]
    left, right, found = (np.concatenate(x) for x in zip(*parts, strict=True))
    assert dict(zip(map(tuple, grams.unpack(left, right).tolist()), found.tolist(), strict=True)) == want


def manifest_by_hand(rows):
    def digest(*parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def leaf(values):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def tree(nodes):
        """(root, siblings of each leaf, from the bottom up)"""
        beside, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
        while len(nodes) > 1:
            runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
            for run in runs:
                for k in run:
                    for own in owners[k]:
                        beside[own].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
            owners = [sum((owners[k] for k in run), []) for run in runs]
            nodes = [digest(*(nodes[k] for k in run)) for run in runs]
        return nodes[0], beside

    by_source = defaultdict(list)
    for *values, received in rows:
        by_source[values[1]].append((values[0], leaf(values), leaf([*values[:4], received])))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[1] for x in sorted(by_source[s], key=lambda x: (x[0] is not None, *(x if x[0] is not None else x[1:])))]) for s in order}
    root, tops = tree([trees[s][0] for s in order])
    found = []
    for s, top in zip(order, tops, strict=True):
        leaves = sorted(by_source[s], key=lambda x: (x[0] is not None, *(x if x[0] is not None else x[1:])))
        for (doc, own, copy), beside in zip(leaves, trees[s][1], strict=True):
            folded = copy
            for left, right in beside + top:
                folded = digest(left, folded, right)
            found.append((doc, own, trees[s][0], root, digest(*(a + b for a, b in beside + top)), folded, folded == root))
    return found


@pytest.mark.parametrize("levels", [7, 2, 1])
def test_documents_with_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "RUN", 3 ** levels)
    sources = [None, "", *(f"s{k}" for k in range(12)), "é", "hot"]
    rows = [(k, sources[k % 16] if k < 60 else "hot", None if k % 5 else "en", k * 3, "line\n" * (k % 4) + str(k)) for k in range(150)]
    rows += [(200, "lone", "en", None, None), (201, "pair", "en", 0, ""), (201, "pair", "en", 0, ""), (None, "pair", None, 1, "x")]
    rows = [(*r, r[4] and r[4].replace("\n", "") if (r[0] or 0) % 2 else r[4]) for r in rows]
    docs = spark.createDataFrame([(*r, 0, "") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, received string, level int, node string")
    got = list(map(tuple, manifest.documents_with_proofs(docs.repartition(3), "received").collect()))
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted(got, key=key) == sorted(manifest_by_hand(rows), key=key)


def test_manifest_of_nothing_and_of_one(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert manifest.documents_with_proofs(spark.createDataFrame([], schema)).count() == 0
    one = manifest.documents_with_proofs(spark.createDataFrame([(5, "a", "en", 1, "x")], schema)).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["verified"]


def test_missing_nodes_are_the_fewest():
    assert manifest.missing_nodes(range(9), 9) == []
    assert manifest.missing_nodes([0], 1) == []
    assert manifest.missing_nodes([4], 10) == [(0, 3), (0, 5), (1, 0), (1, 2), (2, 1)]
    assert manifest.missing_nodes([3, 4], 10) == [(0, 5), (1, 0), (1, 2), (2, 1)]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_records_round_trip(spark, documents, texts, vocabulary, scratch):
    tokenizer = Tokenizer.from_str(vocabulary)
    index = records.write_records(documents, vocabulary, f"{scratch}/out")
    want, start = {}, 0
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[k] = start, len(ids), ids
        start += len(ids)
    got = records.read_records(index, f"{scratch}/out").collect()
    assert {r[0]: (r[1], r[2], r[3]) for r in got} == want and len(got) == len(texts)
    shuffled = index.where("doc_id % 3 = 1").orderBy(F.rand(1))
    sums = records.read_records(shuffled, f"{scratch}/out", lambda ids: zlib.crc32(ids.tobytes())).collect()
    assert {r[0]: r[3] for r in sums} == {k: zlib.crc32(np.array(v[2], "<u4").tobytes()) for k, v in want.items() if k % 3 == 1}


def test_token_records_of_odd_rows(spark, odd_documents, vocabulary, scratch):
    got = records.read_records(records.write_records(odd_documents, vocabulary, f"{scratch}/odd"), f"{scratch}/odd").collect()
    assert Counter(r[0] for r in got) == {None: 2, 1: 3, 2: 1}
    starts = sorted((r[1], r[2]) for r in got)
    assert starts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))
    nothing = records.write_records(odd_documents.limit(0), vocabulary, f"{scratch}/none")
    assert records.read_records(nothing, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("ids", [[], [0, 65535], [65536, 1]])
@pytest.mark.parametrize("doc_id", [None, 0, -7])
def test_sequence_records_keep_every_id(doc_id, ids):
    found, read = records.sequence_of(memoryview(b"before" + records.sequence_record(doc_id, np.array(ids, "<u4"))), 6)
    assert (found, read.tolist()) == (doc_id, ids)


def test_damaged_records_are_noticed():
    data = records.framed(b"some ids")
    assert bytes(records.unframed(memoryview(data), 0)) == b"some ids"
    for k in range(len(data)):
        broken = bytearray(data)
        broken[k] ^= 1
        with pytest.raises(ValueError):
            records.unframed(memoryview(broken), 0)
    with pytest.raises(ValueError):
        records.unframed(memoryview(data[:-5]), 0)
