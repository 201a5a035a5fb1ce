"""Finding licence notices by the positions of their rarest words.

A notice is a short run of words.  Of each notice the words with the highest
inverse document frequency are looked up in a text; the place of such a word
minus its place in the notice says where the notice would start, and the other
words are then checked at their relative places.  A notice may have a few other
words in it if its key phrase stands whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.llm.tables import by_batch
from busdensity.llm.words import MARKS, text_runs, utf8, words

#: Phrases that count word for word, and their labels.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Notices of well-known licences: label, opening words, and the key phrase that must stand whole.
NOTICES = [
    ("agpl-3", "gnu affero general public license version 3", "affero general public license"),
    ("apache-2", "licensed under the apache license version 2 0 the license", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
    ("cc0", "cc0 1 0 universal public domain dedication", "cc0 1 0 universal"),
    ("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy modify"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
# headers of source files name the version after the publisher, "either" where later versions may be chosen
NOTICES += [
    (label, header, header)
    for label, name, version in [("agpl-3", "gnu affero general", 3), ("gpl-2", "gnu general", 2), ("gpl-3", "gnu general", 3)]
    for header in [f"{name} public license as published by the free software foundation {choice}version {version}"
                   for choice in ("", "either ")]
]
#: Share of a notice's words that must stand at their places.
LEAST_SHARE = 0.8


def _hashes(phrase: str) -> np.ndarray:
    data = np.frombuffer(phrase.encode(), np.uint8)
    return words(data, np.array([0, len(data)]), MARKS, fold=True)[0]


def _vocabulary() -> np.ndarray:
    return np.unique(np.concatenate([_hashes(text) for _, text, *_ in PHRASES + NOTICES]))


def licence_word_counts(docs: DataFrame) -> dict[int, int]:
    """Number of documents with each licence word; one value for each word of the notices."""
    def step(batch: pa.RecordBatch):
        vocabulary, counts = _vocabulary(), 0
        data, offsets = utf8(batch.column("text"))
        for a, b in text_runs(offsets):
            hashes, _, _, first = words(data, offsets[a:b + 1], MARKS, fold=True)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            hit = np.flatnonzero(vocabulary[at] == hashes)
            doc = np.searchsorted(first, hit, "right")
            pairs = np.unique(doc * len(vocabulary) + at[hit])
            counts = counts + np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        if len(offsets) > 1:
            yield {"word": vocabulary.view(np.int64), "docs": counts}

    found = docs.select("text").mapInArrow(*by_batch(step, "word long, docs long")).groupBy("word").agg(F.sum("docs").alias("docs"))
    return {r["word"]: r["docs"] for r in found.collect()}


class Notices:
    """Where each phrase and notice starts in a run of word hashes."""

    def __init__(self, counts: dict[int, int]):
        self.known = []
        for label, text, *key in PHRASES + NOTICES:
            hashes = _hashes(text)
            rarity = np.array([counts.get(int(h), 0) for h in hashes.view(np.int64)])
            whole = np.ones(len(hashes), bool)
            if key:
                size = len(key[0].split())
                at = next(k for k in range(len(hashes)) if (hashes[k:k + size] == _hashes(key[0])).all())
                whole = (np.arange(len(hashes)) >= at) & (np.arange(len(hashes)) < at + size)
            # the rarest word that must be there
            anchor = min(np.flatnonzero(whole), key=lambda k: (rarity[k], k))
            self.known.append((label, hashes, whole, int(anchor), not key))
        self.anchors = np.unique(np.array([h[a] for _, h, _, a, _ in self.known]))

    def found(self, hashes: np.ndarray, first: np.ndarray):
        """(start, document, share of words in place, index of the phrase or notice) of each place."""
        at = np.minimum(np.searchsorted(self.anchors, hashes), len(self.anchors) - 1)
        rare = np.flatnonzero(self.anchors[at] == hashes)
        doc = np.searchsorted(first, rare, "right") - 1
        for n, (_, phrase, whole, anchor, _) in enumerate(self.known):
            mine = hashes[rare] == phrase[anchor]
            start, owner = rare[mine] - anchor, doc[mine]
            place = start[:, None] + np.arange(len(phrase))
            inside = (place >= first[owner][:, None]) & (place < first[owner + 1][:, None])
            same = inside & (hashes[np.clip(place, 0, max(len(hashes) - 1, 0))] == phrase)
            share = same.mean(1)
            good = same[:, whole].all(1) & (share >= LEAST_SHARE)
            yield start[good], owner[good], share[good], n


def scan_licences(docs: DataFrame) -> DataFrame:
    """The licence notices in every text.

    Returns doc_id, n_words, n_base (places of the ``PHRASES``), first_word and
    last_word (the first and last word at which one starts, from 0), base_labels,
    labels (those of the ``NOTICES`` too; both sorted and joined by commas) and
    score, the largest share of a notice's words found in place.

    Words are runs of digits, letters and characters beyond ASCII, A-Z as a-z.
    Null and empty texts have no words, no labels and score 0.  Every row gives
    one row, repeated and null ids included; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = licence_word_counts(docs)

    def step(batch: pa.RecordBatch):
        notices = Notices(counts)
        data, offsets = utf8(batch.column("text"))
        for a, b in text_runs(offsets):
            hashes, _, _, first = words(data, offsets[a:b + 1], MARKS, fold=True)
            places, labels, base, score = ([[] for _ in range(b - a)], [set() for _ in range(b - a)],
                                           [set() for _ in range(b - a)], np.zeros(b - a))
            for starts, owners, shares, n in notices.found(hashes, first):
                label, exact = notices.known[n][0], notices.known[n][-1]
                np.maximum.at(score, owners, shares)
                for start, k in zip((starts - first[owners]).tolist(), owners.tolist(), strict=True):
                    labels[k].add(label)
                    if exact:
                        base[k].add(label)
                        places[k].append(start)
            yield {"doc_id": batch.column("doc_id").slice(a, b - a), "n_words": np.diff(first), "n_base": [len(x) for x in places],
                   "first_word": [min(x, default=None) for x in places], "last_word": [max(x, default=None) for x in places],
                   "base_labels": [",".join(sorted(x)) for x in base], "labels": [",".join(sorted(x)) for x in labels],
                   "score": score}

    return docs.mapInArrow(*by_batch(step, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                           "base_labels string, labels string, score double"))
