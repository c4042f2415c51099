"""Conversations laid out as prefix trees and read back; all turns are made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from questline.llm import chat_tree as ct

TEXTS = [None, "", "hi", "<|end|>", r"<\|end|>", r"a <\\|turn|> b", "<", "|>", r"\|text|>", "é🙂 日本\n\n", "<|endoftext|>", "long " * 3000]
ROLES = ["user", "assistant", "assistant", "system", None, "<|text|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_rows():
    rng = random.Random(3)
    told, rows = [[]], []
    for conv_id in range(300):
        start = rng.choice(told)
        turns = start[: rng.randrange(len(start) + 1)] + [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(4))]
        told.append(turns)
        rows += [(conv_id, i, role, text) for i, (role, text) in enumerate(turns)]
    rows += [(1000 + i, 0, "user", "same") for i in range(100)]
    rng.shuffle(rows)
    return rows


def expected_turns(rows):
    told = defaultdict(list)
    for conv_id, turn, role, text in rows:
        told[conv_id].append((turn, role or "", text or ""))
    return {conv_id: [turn[1:] for turn in sorted(turns)] for conv_id, turns in told.items()}


@pytest.mark.parametrize("capacity", [40, 32_768])
def test_conversations_come_back_from_their_sequences(spark, tokenizer_file, capacity):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    laid = ct.conversation_sequences(frame, tokenizer_file, capacity)
    found = {r["conv_id"]: r for r in ct.read_sequences(laid, tokenizer_file).collect()}
    expected = expected_turns(rows)
    assert {i: [tuple(t) for t in r["turns"]] for i, r in found.items()} == expected
    for conv_id, turns in expected.items():
        assert "".join(found[conv_id]["trained"]) == "".join(text for role, text in turns if role == "assistant")


def test_shared_turns_stand_once_with_positions_of_their_branch(spark, tokenizer_file):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Where is the bridge?"),
        (2, 0, "system", "Be kind."),
        (2, 1, "user", "Who built it?"),
        (3, 0, "system", "Be kind."),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    laid = [r for r in ct.conversation_sequences(frame.repartition(1), tokenizer_file).collect()]
    turns = [r for r in laid if r["token_ids"] is not None]
    decode = Tokenizer.from_file(tokenizer_file).decode
    texts = [decode(r["token_ids"], skip_special_tokens=False) for r in turns]
    per_sequence = defaultdict(list)
    for row, text in zip(turns, texts):
        per_sequence[row["sequence_id"]].append(text)
    assert all(len(set(found)) == len(found) for found in per_sequence.values())
    for row in turns:
        seen = sum(part["end"] - part["start"] for part in row["attends"])
        assert seen == row["position"] + len(row["token_ids"])


def test_escapes_are_reversible():
    rng = random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choice("<|\\>x") for _ in range(rng.randrange(12)))
        assert ct.unescape(ct.escape(text)) == text and "<|" not in ct.escape(text)


def test_no_conversations(spark, tokenizer_file):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert ct.formatted_conversations(frame).count() == 0
