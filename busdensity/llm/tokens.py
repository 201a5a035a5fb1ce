"""Token ids of texts by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words whose ids a worker remembers at once.
KNOWN_WORDS = 400_000
#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space that white space or the end of the text follows may be joined to what stands before it.
_BLANKS = re.compile(r" (?:\s|\Z)")


def _merges_by_id(kind: dict) -> tiktoken.Encoding | None:
    """The same vocabulary for the faster library, if its ids follow the order of its merges."""
    if (kind.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or kind.get("normalizer") or kind["model"].get("type") != "BPE":
        return None
    vocabulary = kind["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in kind["model"]["merges"]]
    if merged != sorted(merged) or kind["pre_tokenizer"].get("add_prefix_space"):
        return None
    # byte-level files write printable bytes as themselves and the others as characters from 256 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(map(byte.__getitem__, word)): n for word, n in vocabulary.items() if all(c in byte for c in word)}
    special = {x["content"].encode() for x in kind.get("added_tokens", [])}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={k: v for k, v in ranks.items() if k not in special})


class Encoder:
    """Encodes texts to little-endian 32-bit ids, as ``Tokenizer.encode`` without added special tokens does.

    A byte-level vocabulary never joins a word to what stands before the single
    space in front of it, so the ids of words are remembered, and only new words
    of a text are encoded.  Other vocabularies, texts with runs of white space
    and texts that hold a special token are encoded whole.
    """

    def __init__(self, vocabulary: str):
        kind = json.loads(vocabulary)
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [x["content"] for x in kind.get("added_tokens", [])]
        self.merges, self.words = _merges_by_id(kind), {}
        if self.merges:
            size = max(self.merges._mergeable_ranks.values()) + 1
            self.opens = np.zeros(size, bool)
            self.opens[[n for word, n in self.merges._mergeable_ranks.items() if word[:1] == b" "]] = True

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not self.merges or any(x in text for x in self.special):
            return self.whole(text)
        first, *rest = text.split(" ")
        if _BLANKS.search(text):
            return np.array(self.merges.encode_ordinary(text), "<u4").tobytes()
        found = list(map(self.words.get, rest))
        if None in found:
            new = [k for k, ids in enumerate(found) if ids is None]
            ids = np.array(self.merges.encode_ordinary("".join([" " + rest[k] for k in new])), "<u4")
            cuts = (np.append(np.flatnonzero(self.opens[ids]), len(ids)) * 4).tolist()
            ids = ids.tobytes()
            if len(self.words) > KNOWN_WORDS:
                self.words.clear()
            for k, a, b in zip(new, cuts[:-1], cuts[1:], strict=True):
                found[k] = self.words[rest[k]] = ids[a:b]
        return np.array(self.merges.encode_ordinary(first), "<u4").tobytes() + b"".join(found)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's content, which tasks get with their code: it is a few megabytes."""
    with open(path, encoding="utf-8") as file:
        return file.read()
