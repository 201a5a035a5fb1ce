"""Conversations as training texts in windows of a token budget.

Turns are written between control strings.  A running sum of their tokens cuts
a conversation into windows at turn boundaries.  Every window opens with the
system turn and repeats a limited part of the history before its new turns.
The loss mask covers the assistant texts among the new turns only, so each is
learned once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdensity.llm.tables import arrow_schema
from busdensity.llm.tokens import Encoder

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
WINDOW_SCHEMA = "conv_id long, window long, text string, repeated int, loss array<int>, tokens long"


def escape(text: str) -> str:
    """Break up everything that could be read as a control string: ``<|`` gets a backslash, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role(name: str) -> str:
    return escape(name.replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


@dataclass
class Conversation:
    """The window being filled; older turns are kept only as far as they may be repeated."""
    id: int | None
    budget: int
    history: int
    system: tuple[str, str, int] | None = None
    old: list[tuple[str, str, int]] = field(default_factory=list)
    new: list[tuple[str, str, int]] = field(default_factory=list)
    window: int = 0
    total: int = 0  # tokens of the window so far

    def add(self, role: str, text: str, tokens: int) -> Iterator[dict]:
        """Take the next turn; yields the window before it if it does not fit."""
        if self.new and self.total + tokens > self.budget:
            yield self.close()
        while self.old and not self.new and self.total + tokens > self.budget:
            self.total -= self.old.pop(0)[2]  # less history for a long turn
        if self.window == 0 and not self.new and role == "system":
            self.system = role, text, tokens
        self.new.append((role, text, tokens))
        self.total += tokens

    def close(self) -> dict:
        """The finished window; the next one starts with the system turn and the last turns that fit the history."""
        again = ([self.system] if self.system and self.window else []) + self.old
        text, loss, size = [], [], 0
        for k, (role, said, _) in enumerate(again + self.new):
            head = f"{OPEN}{_role(role)}\n"
            body = escape(said)
            if role == "assistant" and k >= len(again):
                loss += [size + len(head), size + len(head) + len(body)]
            text.append(f"{head}{body}{CLOSE}\n")
            size += len(text[-1])
        done = {"conv_id": self.id, "window": self.window, "text": "".join(text), "repeated": len(again), "loss": loss,
                "tokens": self.total}
        turns = self.old + (self.new[1:] if self.system and not self.window else self.new)
        kept = 0
        while kept < len(turns) and sum(t[2] for t in turns[-kept - 1:]) <= self.history:
            kept += 1
        self.old, self.new, self.window = turns[len(turns) - kept:], [], self.window + 1
        self.total = sum(t[2] for t in self.old) + (self.system[2] if self.system else 0)
        return done


def chat_windows(turns: DataFrame, vocabulary: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of every conversation, in order inside each partition.

    ``turns`` has conv_id, turn, role and text.  Returns conv_id, window, the
    text, the number of ``repeated`` turns at its start, ``loss`` (pairs of start
    and end characters under the loss mask) and tokens.  Turns are never split:
    one that exceeds the budget has a window of its own with the system turn.

    Null roles and texts are empty.  Turns are ordered by turn, role and text,
    nulls first, so repeated turns follow each other; rows with a null conv_id are
    one conversation.  Other columns are ignored.  A conversation is read turn by
    turn, so its length does not matter for memory.
    """
    shared, fields = turns.sparkSession.sparkContext.broadcast(vocabulary), arrow_schema(WINDOW_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, at, done = Encoder(shared.value), None, []
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if at is None or conv != at.id:
                    if at:
                        done.append(at.close())
                    at = Conversation(conv, budget, history)
                role, text = role or "", text or ""
                done += at.add(role, text, len(encoder.encode(f"{OPEN}{_role(role)}\n{escape(text)}{CLOSE}\n")) // 4)
            if done:
                yield pa.RecordBatch.from_pylist(done, fields)
                done = []
        if at:
            yield pa.RecordBatch.from_pylist([at.close()], fields)

    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return turns.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, WINDOW_SCHEMA)


def read_windows(windows: DataFrame, schema: str, start: Callable[[int | None], object]) -> DataFrame:
    """Read conversations back from their windows, which must come as ``chat_windows`` returns them.

    ``start`` makes an object for a conversation.  It is told of each new turn
    by ``turn(role, text)``, of each text under the mask by ``learn(text)`` and of
    each window by ``window(text)``, and ``row()`` returns the columns of ``schema``.
    """
    fields = arrow_schema(schema)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, reader = [], None
        for batch in batches:
            for w in batch.to_pylist():
                if reader is None or w["window"] == 0:
                    if reader:
                        done.append(reader.row())
                    reader = start(w["conv_id"])
                reader.window(w["text"])
                for k, m in enumerate(_TURN.finditer(w["text"])):
                    if k >= w["repeated"]:
                        reader.turn(_plain_role(m[1]), unescape(m[2]))
                for a, b in zip(w["loss"][::2], w["loss"][1::2], strict=True):
                    reader.learn(unescape(w["text"][a:b]))
            if done:
                yield pa.RecordBatch.from_pylist(done, fields)
                done = []
        if reader:
            yield pa.RecordBatch.from_pylist([reader.row()], fields)

    return windows.mapInArrow(step, schema)


class Digest:
    """Counts and checksums of one conversation as read back from its windows."""

    SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, n_windows long")

    def __init__(self, conv_id: int | None):
        self.id, self.turns, self.learned, self.chars, self.windows = conv_id, 0, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def window(self, text: str) -> None:
        self.chars += len(text)
        self.windows += 1

    def turn(self, role: str, text: str) -> None:
        self.turns += 1
        self.said.update(f"{role}\n{text}\n".encode())

    def learn(self, text: str) -> None:
        self.learned += len(text)
        self.loss.update(text.encode())

    def row(self) -> dict:
        return {"conv_id": self.id, "n_turns": self.turns, "turns_sha256": self.said.hexdigest(), "loss_chars": self.learned,
                "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars, "n_windows": self.windows}
