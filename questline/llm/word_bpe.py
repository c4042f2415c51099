"""Byte-pair encoding of whole texts in batched numpy merge rounds, and decoding.

The symbols of many distinct words lie in one flat array.  Each round looks up
every neighbouring pair by binary search in the sorted pair keys of the merge
list, merges the lowest-ranked pair of every word, and retires the words that
have no pair left.  Distinct stretches of text are encoded once per task.

Ids and decoded text equal those of the ``tokenizers`` library for a vocabulary
of this kind: special tokens are recognised in the text; the rest is brought to
NFC, lower-cased and split into contractions, letter runs, single digits and
runs of other characters; decoding joins the tokens' own strings by a space.

Null text counts as empty: it has no ids and decodes to an empty string.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.flat_text import SpanCodes, ragged_take, text_slices, token_chunks

NO_RANK = np.iinfo(np.int64).max
WORD_END = "</w>"


def byte_characters() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class MergeTable:
    """A BPE vocabulary file as arrays: pair keys in order, their ranks and merged ids."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        vocabulary: dict[str, int] = settings["model"]["vocab"]
        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.special = special
        self.tokens = [""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, i in [*vocabulary.items(), *special.items()]:
            self.tokens[i] = token
        self.size = len(self.tokens)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in settings["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.ranks], merged[self.ranks]
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int64)
        self.final = np.array([vocabulary[c + WORD_END] for c in characters], np.int64)
        self._split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def merge_words(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word (not empty), all words merged together round by round."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, owners = self.inner[data], np.repeat(np.arange(len(words)), sizes)
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[data[last]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pairs = symbols * self.size + np.append(symbols[1:], 0)
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            mergeable = self.keys[at] == pairs
            mergeable[:-1] &= owners[1:] == owners[:-1]
            mergeable[-1] = False
            ranks = np.where(mergeable, self.ranks[at], NO_RANK)
            starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
            finished = lowest == NO_RANK
            done.append((owners[finished], symbols[finished]))
            chosen = np.flatnonzero((ranks == lowest) & ~finished)
            # In a run such as "aaaa" every other pair merges, from the left.
            run = np.append(True, np.diff(chosen) != 1)[: len(chosen)]
            begin = np.maximum.accumulate(np.where(run, chosen, 0)) if len(chosen) else chosen
            chosen = chosen[(chosen - begin) % 2 == 0]
            symbols[chosen] = self.merged[at[chosen]]
            keep = ~finished
            keep[chosen + 1] = False
            symbols, owners = symbols[keep], owners[keep]
        owners = np.concatenate([o for o, _ in done]) if done else np.empty(0, np.int64)
        ids = np.concatenate([s for _, s in done]).astype(np.int32) if done else np.empty(0, np.int32)
        order = np.argsort(owners, kind="stable")
        return np.split(ids[order], np.searchsorted(owners[order], np.arange(1, len(words)))) if words else []

    def _parts(self, text: str) -> Iterator[int | bytes]:
        """Special ids and words of a text, in order."""
        start = 0
        for found in [*self._special.finditer(text), None]:
            plain = unicodedata.normalize("NFC", text[start : found.start() if found else None])
            # Character by character: a final capital sigma gets no special form.
            lower = plain.lower() if plain.isascii() else "".join(map(str.lower, plain))
            yield from (word.encode() for word in self._split.findall(lower))
            if found:
                yield self.special[found[0]]
                start = found.end()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [[*self._parts(text)] for text in texts]
        words = [*dict.fromkeys(part for parts in split for part in parts if isinstance(part, bytes))]
        ids: dict[int | bytes, np.ndarray] = dict(zip(words, self.merge_words(words)))
        ids |= {i: np.array([i], np.int32) for i in self.special.values()}
        empty = np.empty(0, np.int32)
        return [
            ids[parts[0]] if len(parts) == 1 else np.concatenate([ids[p] for p in parts]) if parts else empty
            for parts in split
        ]

    @property
    def spaced_tokens(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All token strings as UTF-8, each behind a space: the bytes, starts and lengths."""
        if not hasattr(self, "_spaced"):
            coded = [(" " + token).encode() for token in self.tokens]
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            self._spaced = np.frombuffer(b"".join(coded), np.uint8), np.cumsum(lengths) - lengths, lengths
        return self._spaced


@lru_cache(maxsize=2)
def merge_table(tokenizer_file: str) -> MergeTable:
    return MergeTable(tokenizer_file)


@lru_cache(maxsize=2)
def _span_codes(tokenizer_file: str) -> SpanCodes:
    return SpanCodes(merge_table(tokenizer_file).encode)


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each row's whole ``text``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _span_codes(tokenizer_file)
        for part, data, offsets in text_slices(batches, "text"):
            starts, ends, first = token_chunks(data, offsets)
            ids, lengths = codes.ids(data, starts, ends)
            bounds = np.append(0, np.cumsum(lengths))[first].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str, rows_at_once: int = 256) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` text of each row's ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, token_starts, token_lengths = merge_table(tokenizer_file).spaced_tokens
        for batch in batches:
            for begin in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(begin, rows_at_once)
                lists = part.column("ids")
                bounds = lists.offsets.to_numpy().astype(np.int64)
                ids = lists.values.to_numpy()[bounds[0] : bounds[-1]]
                bounds = bounds - bounds[0]
                starts, lengths = token_starts[ids], token_lengths[ids]
                first = bounds[:-1][bounds[:-1] < bounds[1:]]
                starts[first] += 1
                lengths[first] -= 1
                ends = np.append(0, np.cumsum(lengths))[bounds].astype(np.int32)
                text = pa.StringArray.from_buffers(
                    part.num_rows, pa.py_buffer(ends), pa.py_buffer(ragged_take(flat, starts, lengths))
                )
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; counts and checksums of its ids and of its decoded text."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file)
    return decode_ids(encoded, tokenizer_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
