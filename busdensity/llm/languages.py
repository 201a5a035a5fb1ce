"""Language identification with error-correcting output codes.

Each language has a codeword of plus and minus ones.  For every bit a linear
classifier over hashed letter n-grams tells the languages with a plus from the
rest.  A text gets the language whose codeword loses least against the
classifiers' margins, each weighted by how well its classifier does, so single
wrong bits are outvoted.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busdensity.llm.tables import by_batch, with_fields
from busdensity.llm.words import text_runs, utf8

UNKNOWN = "und"
#: Hashed n-gram features.
WIDTH = 2048
#: Most texts that the classifiers are fitted on, over all languages together.
SAMPLE = 6000

#: Lower-case letters and bytes beyond ASCII keep their value, all else is a gap.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text: square roots of the shares of its letter pairs and triples, to unit length."""
    rows = np.zeros((len(offsets) - 1, WIDTH), np.float32)
    for k, (a, b) in enumerate(itertools.pairwise(offsets.tolist())):
        for low in range(a, b, 1 << 22):  # a long text in pieces that overlap by two bytes
            x = _LETTERS[data[low:min(b, low + (1 << 22) + 2)]]
            if len(x) > 2:
                two = x[:-1] * np.uint32(0x9E3779B1) + x[1:] * np.uint32(0x85EBCA77)
                three = two[:-1] * np.uint32(0xC2B2AE3D) + x[2:] * np.uint32(0x27D4EB2F)
                rows[k] += np.bincount(two >> np.uint32(22), minlength=WIDTH) + np.bincount((three >> np.uint32(22)) + 1024, minlength=WIDTH)
    np.sqrt(rows, out=rows)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def codewords(languages: int) -> np.ndarray:
    """A row of plus and minus ones for each language, far apart from each other."""
    if languages <= 5:  # every way to split the languages in two
        splits = [x for x in itertools.product((1, -1), repeat=languages) if x[0] == 1 and -1 in x]
        return np.array(splits).reshape(-1, languages).T
    bits, rng = 10 * int(np.ceil(np.log2(languages))), np.random.default_rng(7)
    draws = (np.where(rng.random((languages, bits)) < 0.5, -1, 1) for _ in range(200))
    draws = (x for x in draws if (abs(x.sum(0)) < languages).all())
    return max(draws, key=lambda x: bits - np.max(x @ x.T - 2 * bits * np.eye(languages)))


@dataclass
class Identifier:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the language, score): the score is near 0 between two codewords and 1 far from all others."""
        margins = np.clip(np.hstack([rows, np.ones((len(rows), 1), np.float32)]) @ self.weights, -2, 2)
        losses = (np.exp(-margins[:, None, :] * self.codes) * self.trust).sum(2) / self.trust.sum()
        best = losses.argmin(1)
        if len(self.languages) == 1:
            return best, np.ones(len(rows))
        two = np.partition(losses, 1, axis=1)
        return best, np.clip(1 - two[:, 0] / np.maximum(two[:, 1], 1e-9), 0, 1)


def fit(docs: DataFrame, sample: int = SAMPLE) -> Identifier | None:
    """Fit on at most ``sample`` of the labelled texts, as many of each language; None without any."""
    counts = {r["lang"]: r["count"] for r in docs.where("lang is not null and text is not null").groupBy("lang").count().collect()}
    if not counts:
        return None
    languages, each = sorted(counts), max(1, sample // len(counts))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, each / counts[k]))])[F.col("lang")]
    drawn = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_000)) < share * 1_000_000
    taken = docs.where("lang is not null and text is not null").where(drawn)

    def step(batch: pa.RecordBatch):
        data, offsets = utf8(batch.column("text"))
        for a, b in text_runs(offsets):
            yield {"lang": batch.column("lang").slice(a, b - a), "row": [x.tobytes() for x in features(data, offsets[a:b + 1]).astype(np.float16)]}

    found = taken.select("text", "lang").mapInArrow(*by_batch(step, "lang string, row binary")).limit(2 * sample).toArrow()
    if not found.num_rows:
        return None
    rows = np.frombuffer(b"".join(found["row"].to_pylist()), np.float16).reshape(-1, WIDTH).astype(np.float32)
    place = {k: n for n, k in enumerate(languages)}
    truth = np.array([place[x] for x in found["lang"].to_pylist()])
    codes = codewords(len(languages)) if len(languages) > 1 else np.ones((1, 1))
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    even = (1 / np.bincount(truth, minlength=len(languages)).clip(1))[truth][:, None].astype(np.float32)
    gram = rows.T @ (rows * even) + 1e-3 * np.eye(rows.shape[1], dtype=np.float32)
    weights = np.linalg.solve(gram, rows.T @ (codes[truth] * even)).astype(np.float32)
    right = (np.sign(rows @ weights) == codes[truth]).mean(0)
    return Identifier(languages, codes, weights, np.log(right.clip(0.51, 0.999) / (1 - right.clip(0.51, 0.999))))


def identify_languages(docs: DataFrame, model: Identifier | None, *keep: str, ambiguous: float = 0.05) -> DataFrame:
    """doc_id, lang_pred, score, ambiguous and text of every row, from the text alone.

    A null text, one without letters, and every text where nothing could be
    learned is ``und`` with score 0.  Below a score of ``ambiguous`` the two best
    languages are about as likely, which is flagged.  Every row gives one row,
    whatever its id; the columns ``keep`` are passed on, others are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batch: pa.RecordBatch):
        data, offsets = utf8(batch.column("text"))
        for a, b in text_runs(offsets):
            texts = batch.column("text").slice(a, b - a)
            known = np.array([any(map(str.isalpha, x or "")) for x in texts.to_pylist()], bool)
            best, score = np.zeros(b - a, int), np.zeros(b - a)
            if shared.value and known.any():
                best, score = shared.value.decode(features(data, offsets[a:b + 1]))
            else:
                known[:] = False
            yield {"doc_id": batch.column("doc_id").slice(a, b - a), "text": texts.cast(pa.string()),
                   "lang_pred": [shared.value.languages[k] if x else UNKNOWN for k, x in zip(best, known, strict=True)],
                   "score": np.where(known, score, 0.0), "ambiguous": known & (score < ambiguous)} | {
                       c: batch.column(c).slice(a, b - a) for c in keep}

    schema = with_fields("doc_id long, lang_pred string, score double, ambiguous boolean, text string", docs, keep)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keep).mapInArrow(*by_batch(step, schema))


def held_out() -> Column:
    """True for the quarter of documents, by a checksum of doc_id, that is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
