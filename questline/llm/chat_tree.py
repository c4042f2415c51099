"""Format conversations as token sequences in which shared initial turns appear once.

Conversations that begin with the same turns form a prefix tree.  They are sorted by
their turns, which is the tree's depth-first order, and each task lays its part of that
order out in sequences: a turn that the conversation before it had at the same place is
not repeated.  A sequence that has no room for a conversation's new turns is closed, and
the next one begins with the whole conversation.

Each turn carries what a trainer needs to read a branch as if it stood alone: the
position of its first token, and the intervals of the sequence that it may attend to,
which hold its ancestors and itself (each token sees those before it).  Only the texts of
assistant turns are under the loss mask.

Template: ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts a backslash is put
between ``<`` and ``|``, after any backslashes there, so no text can hold a control
string, and taking one backslash away restores it.

A conversation's turns go by ``turn``, then role and text; turns without a number come
first.  Null roles and texts count as empty.  Repeated rows are turns of their own.  An
empty table gives an empty result.  A conversation is one training sample: it is held in
one row and never cut, so one that is longer than a sequence gets a longer one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
#: Turns by which conversations are sorted; longer ones that agree in all of them are neighbours in any order.
SORTED_TURNS = 64
CONVERSATIONS_AT_ONCE = 256

TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
INTERVALS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SEQUENCE_ROWS = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("start", pa.int64()),
        ("position", pa.int64()),
        ("token_ids", pa.list_(pa.int32())),
        ("trained", INTERVALS),
        ("attends", INTERVALS),
        ("conv_id", pa.int64()),
    ]
)
SEQUENCE_COLUMNS = (
    "sequence_id bigint, start bigint, position bigint, token_ids array<int>, "
    "trained array<struct<start:bigint,end:bigint>>, attends array<struct<start:bigint,end:bigint>>, conv_id bigint"
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = (turn.removeprefix(TURN).split(TEXT) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Placed(NamedTuple):
    """A turn in the open sequence."""

    turn: tuple[str, str]
    ids: list[int]
    #: The trained part of ``ids``.
    trained: tuple[int, int]
    start: int
    position: int
    #: Intervals of the sequence with this turn and its ancestors.
    attends: tuple[tuple[int, int], ...]


class TreeWriter:
    """Lays conversations out, given in depth-first order."""

    def __init__(self, tokenizer_file: str, capacity: int, first_id: int):
        self.encode = _tokenizer(tokenizer_file).encode_batch
        self.capacity = capacity
        self.sequence_id, self.length = first_id, 0
        self.path: list[Placed] = []
        self.heads: dict[str, list[int]] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [code.ids for code in self.encode(texts, add_special_tokens=False)]

    def _head(self, role: str) -> list[int]:
        if role not in self.heads:
            self.heads = {} if len(self.heads) > 1000 else self.heads
            self.heads[role] = self._ids([TURN + escape(role) + TEXT])[0]
        return self.heads[role]

    def _place(self, turn: tuple[str, str], ids: list[int], trained: tuple[int, int]) -> dict:
        start, end = self.length, self.length + len(ids)
        above = self.path[-1] if self.path else None
        attends = above.attends if above else ()
        if attends and attends[-1][1] == start:
            attends = (*attends[:-1], (attends[-1][0], end))
        else:
            attends = (*attends, (start, end))
        position = above.position + len(above.ids) if above else 0
        self.path.append(Placed(turn, ids, trained, start, position, attends))
        self.length = end
        under_loss = [{"start": start + trained[0], "end": start + trained[1]}] if trained[0] < trained[1] else []
        return self._row(start=start, position=position, token_ids=ids, trained=under_loss, attends=attends)

    def _row(self, attends: tuple[tuple[int, int], ...], **values: object) -> dict:
        return {"sequence_id": self.sequence_id, "attends": [{"start": a, "end": b} for a, b in attends], **values}

    def add(self, conversations: list[tuple[int, list[tuple[str, str]]]]) -> Iterator[dict]:
        """The rows of new turns, and after them one row with the path of each conversation."""
        shared, before = [], [placed.turn for placed in self.path]
        for _, turns in conversations:
            same = 0
            while same < min(len(before), len(turns)) and before[same] == turns[same]:
                same += 1
            shared.append(same)
            before = turns
        fresh = [turn for (_, turns), same in zip(conversations, shared) for turn in turns[same:]]
        bodies = iter(self._ids([escape(text) for _, text in fresh]))
        closing = self._ids([END])[0]
        for (conv_id, turns), same in zip(conversations, shared):
            added = []
            for role, text in turns[same:]:
                head, body = self._head(role), next(bodies)
                trained = (len(head), len(head) + len(body)) if role == TRAINED_ROLE else (0, 0)
                added.append(((role, text), head + body + closing, trained))
            del self.path[same:]
            if self.length and self.length + sum(len(ids) for _, ids, _ in added) > self.capacity:
                added = [placed[:3] for placed in self.path] + added
                self.path, self.length = [], 0
                self.sequence_id += 1
            for turn in added:
                yield self._place(*turn)
            yield self._row(self.path[-1].attends, conv_id=conv_id)


def conversation_sequences(conversations: DataFrame, tokenizer_file: str, capacity: int = 32_768) -> DataFrame:
    """Sequences of about ``capacity`` tokens at most, from ``conv_id``, ``turn``, ``role`` and ``text``.

    A row with ``token_ids`` is a turn of the tree: it begins at token ``start`` of its
    sequence and at ``position`` of its branch; ``trained`` holds what is under the loss
    mask, ``attends`` what it sees.  A row with ``conv_id`` says in ``attends`` where that
    conversation stands.  The rows of a sequence lie together, turns before the conversations they end.
    """
    text_of = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = conversations.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", text_of("role"), text_of("text")))).alias("turns")
    )
    path = F.transform(F.slice("turns", 1, SORTED_TURNS), lambda t: F.xxhash64(t["role"], t["text"]))
    turns = turns.select("conv_id", "turns.role", "turns.text", path.alias("path"))
    # The conversation's id splits a large group of copies between tasks.
    in_order = turns.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = TreeWriter(tokenizer_file, capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first in range(0, len(batch), CONVERSATIONS_AT_ONCE):
                columns = batch.slice(first, CONVERSATIONS_AT_ONCE).to_pydict()
                told = [list(zip(*turns)) for turns in zip(columns["role"], columns["text"])]
                yield pa.RecordBatch.from_pylist(list(writer.add(list(zip(columns["conv_id"], told)))), SEQUENCE_ROWS)

    return in_order.select("conv_id", "role", "text").mapInArrow(lay_out, SEQUENCE_COLUMNS)


def read_sequences(sequences: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every conversation, read from what its last turn attends to: ``conv_id``, ``formatted``, ``turns``, ``trained``.

    ``trained`` holds the texts under the loss mask.  ``sequences`` come as
    :func:`conversation_sequences` gives them; a stored table has to be sorted by
    ``sequence_id``, with the turns of a sequence before its conversations.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _tokenizer(tokenizer_file).decode_batch
        open_id, ids, under_loss = None, np.empty(0, np.int32), np.empty(0, bool)
        for batch in batches:
            found, texts, runs = [], [], []
            for row in batch.to_pylist():
                if row["sequence_id"] != open_id:
                    open_id, ids, under_loss = row["sequence_id"], np.empty(1024, np.int32), np.empty(1024, bool)
                if row["token_ids"] is not None:
                    start = row["start"]
                    end = start + len(row["token_ids"])
                    if end > len(ids):
                        ids, under_loss = np.resize(ids, 2 * end), np.resize(under_loss, 2 * end)
                    ids[start:end], under_loss[start:end] = row["token_ids"], False
                    for part in row["trained"]:
                        under_loss[part["start"] : part["end"]] = True
                    continue
                seen = np.concatenate([np.arange(part["start"], part["end"]) for part in row["attends"]])
                edges = np.flatnonzero(np.diff(np.concatenate([[False], under_loss[seen], [False]])))
                found.append(row["conv_id"])
                texts.append(ids[seen].tolist())
                runs.append([ids[seen[a:b]].tolist() for a, b in edges.reshape(-1, 2)])
            formatted = decode(texts, skip_special_tokens=False)
            trained = iter(decode([run for parts in runs for run in parts], skip_special_tokens=False))
            turns = [read_turns(text) for text in formatted]
            yield pa.RecordBatch.from_pydict(
                {
                    "conv_id": pa.array(found, pa.int64()),
                    "formatted": pa.array(formatted, pa.string()),
                    "turns": pa.array([[{"role": r, "text": t} for r, t in told] for told in turns], TURNS),
                    "trained": pa.array([[unescape(next(trained)) for _ in parts] for parts in runs], pa.list_(pa.string())),
                }
            )

    columns = "conv_id bigint, formatted string, turns array<struct<role:string,text:string>>, trained array<string>"
    return sequences.mapInArrow(read, columns)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its sequence."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    told = read_sequences(conversation_sequences(conversations, tokenizer_file), tokenizer_file)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return told.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
