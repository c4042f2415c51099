"""Score texts with a probabilistic suffix tree and with word frequencies.

The tree predicts each character from the characters before it, in the state of
the longest context kept.  It has two parts:

* The trunk has contexts of up to four characters, across words too.  A context is
  kept if it makes up at least a fixed share of the training text and its
  next-character distribution diverges from that of the context one character
  shorter, or if a longer kept context ends in it, so that each has its whole path
  from the root.  Each distribution is smoothed with the shorter one's.  The share
  bounds the trunk's size, so every task holds it.
* The branches are contexts that reach back to the start of the word, of any
  length.  Every training word has one.  Along a branch the probabilities multiply
  to the word's frequency, so a branch is stored as the word's count, in a table
  that grows with the corpus and is joined by word.

A word's probability is its branch's, smoothed with the trunk's as strongly as new
words are common in the training text; an unknown word has the trunk's alone.  A
text's score is the log10 probability of all its words and its end.

Text is lower-cased (A-Z) and read as words, each closed by a space, and one more
space as the text's end.  Bytes are told apart as far as 64 symbols allow; bytes
that share a symbol share its probability equally.

The base score is the sum of the tokens' log10 frequencies, words and one end
token per text, with one half added to every count.  Frequent words reach all
tasks as a table of bounded size; the others are joined by key, and none of these
is frequent enough to burden one task.

Null text counts as empty: an end token only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.flat_text import LOWER_ASCII, span_hashes, text_slices, word_spans
from questline.plans.storage import checkpointed

DEPTH = 4
SYMBOLS = 64
SPACE = 0
WORD, GRAM = 0, 1
END_KEY = 0
#: Entries a task collects before it passes them on.
FLUSH = 1 << 21


def byte_symbols() -> np.ndarray:
    """Symbol of each byte: letters and the UTF-8 parts of accented Latin letters have their own."""
    groups = [[0x20], *([c] for c in range(0x61, 0x7B)), [*range(0x30, 0x3A)], [0xC3], [*range(0x80, 0xA0)]]
    groups += [[c] for c in range(0xA0, 0xC0)]
    symbols = np.full(256, 62, np.int64)
    for symbol, members in enumerate(groups):
        symbols[members] = symbol
    symbols[0xC0:0x100] = np.where(np.arange(0xC0, 0x100) == 0xC3, symbols[0xC3], 63)
    symbols[0x41:0x5B] = symbols[0x61:0x7B]
    return symbols


SYMBOL_OF = byte_symbols()
#: log10 probability of a byte within its symbol; capitals are read as small letters.
WITHIN = -np.log10(np.maximum(np.bincount(np.delete(SYMBOL_OF, np.arange(0x41, 0x5B)), minlength=SYMBOLS), 1))


@dataclass(frozen=True)
class SuffixTree:
    """The trunk: kept contexts by length, as numbers in base 64, and the log10 probabilities of what follows each."""

    contexts: list[np.ndarray]
    log_probabilities: np.ndarray

    def states(self) -> np.ndarray:
        """For every possible context of full length, the row of its longest kept suffix."""
        states, row = np.zeros(1, np.int32), 1
        for contexts in self.contexts:
            states = np.tile(states, SYMBOLS)
            states[contexts] = np.arange(row, row + len(contexts))
            row += len(contexts)
        return states


@dataclass(frozen=True)
class LanguageModel:
    """``words`` holds every training word's ``key`` and count ``n``; ``frequent`` the commonest of them."""

    words: DataFrame
    tokens: int
    distinct: int
    frequent: Broadcast
    tree: Broadcast


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all texts, each token's first symbol (and the end), and each symbol's context."""
    starts, ends, first = word_spans(data, offsets)
    counts = np.insert(ends - starts, first[1:], 0) + 1
    starts = np.insert(starts, first[1:], 0)
    before = np.cumsum(counts) - counts
    places = np.repeat(starts - before, counts) + np.arange(int(counts.sum()))
    padded = np.append(data, 0x20)
    symbols = SYMBOL_OF[padded[np.minimum(places, len(data))]]
    symbols[np.cumsum(counts) - 1] = SPACE
    tokens = np.append(before, len(symbols))
    begins = tokens[first + np.arange(len(first))]
    contexts = np.zeros(len(symbols), np.int64)
    for back in range(DEPTH, 0, -1):
        earlier = np.full(len(symbols), SPACE, np.int64)
        earlier[back:] = symbols[:-back]
        for i in range(back):
            earlier[np.minimum(begins[:-1] + i, begins[1:] - 1)] = SPACE
        contexts = contexts * SYMBOLS + earlier
    return symbols, tokens, contexts


def count_parts(documents: DataFrame) -> DataFrame:
    """Counts ``n`` of words and of character runs, by ``kind`` and ``key``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORD: [], GRAM: []}

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            keys = np.concatenate([k for k, _ in waiting[kind]])
            numbers = np.concatenate([n for _, n in waiting[kind]])
            keys, back = np.unique(keys, return_inverse=True)
            return keys, np.bincount(back, numbers, len(keys)).astype(np.int64)

        def rows(kind: int) -> pa.RecordBatch:
            keys, numbers = merged(kind)
            waiting[kind] = []
            return pa.RecordBatch.from_pydict({"kind": np.full(len(keys), kind, np.int32), "key": keys, "n": numbers})

        for _, data, offsets in text_slices(batches, "text"):
            data = LOWER_ASCII[data]
            starts, ends, first = word_spans(data, offsets)
            words = np.append(span_hashes(data, starts, ends).view(np.int64), np.full(len(first) - 1, END_KEY))
            symbols, _, contexts = characters(data, offsets)
            for kind, keys in ((WORD, words), (GRAM, contexts * SYMBOLS + symbols)):
                waiting[kind].append(np.unique(keys, return_counts=True))
                if sum(len(k) for k, _ in waiting[kind]) > FLUSH:
                    keys, numbers = merged(kind)
                    waiting[kind] = [(keys, numbers)]
                    if len(keys) > FLUSH // 2:
                        yield rows(kind)
        for kind in waiting:
            if waiting[kind]:
                yield rows(kind)

    counted = documents.select("text").mapInArrow(count, "kind int, key bigint, n bigint")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def grow_tree(grams: DataFrame, least_share: float, least_divergence: float, smoothing: float) -> SuffixTree:
    """Build the tree from the counts of full-length contexts with their next character."""
    levels = F.array(*[
        F.struct(F.lit(d).alias("length"), (F.col("key") % SYMBOLS ** (d + 1)).alias("key")) for d in range(DEPTH + 1)
    ])
    suffixes = (
        grams.select(F.explode(levels).alias("gram"), "n")
        .groupBy("gram.length", F.floor(F.col("gram.key") / SYMBOLS).alias("context"))
        .agg(*[F.sum(F.when(F.col("gram.key") % SYMBOLS == s, F.col("n")).otherwise(0)).alias(f"s{s}") for s in range(SYMBOLS)])
    )
    names = [f"s{s}" for s in range(SYMBOLS)]
    total = sum((F.col(name) for name in names[1:]), F.col(names[0]))
    everything = grams.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most 1 / least_share contexts of each length pass.
    table = suffixes.where(total >= max(1, least_share * everything)).toPandas()
    root = table.loc[table["length"] == 0, names].to_numpy(float).sum(axis=0)
    levels = [{0: (root + 1) / (root.sum() + SYMBOLS)}]
    kept: list[set[int]] = [{0}, *(set() for _ in range(DEPTH))]
    for length in range(1, DEPTH + 1):
        level = table[table["length"] == length].sort_values("context")
        current = {}
        for context, counts in zip(level["context"].tolist(), level[names].to_numpy(float)):
            parent = levels[-1][context % SYMBOLS ** (length - 1)]
            own = (counts + smoothing * parent) / (counts.sum() + smoothing)
            current[context] = own
            if (own * np.log(own / parent)).sum() >= least_divergence:
                # The path from the root to a kept context belongs to the tree, too.
                for part in range(length, 0, -1):
                    kept[part].add(context % SYMBOLS**part)
        levels.append(current)
    rows = [level[context] for level, nodes in zip(levels, kept) for context in sorted(nodes)]
    contexts = [np.array(sorted(nodes), np.int64) for nodes in kept[1:]]
    return SuffixTree(contexts, np.log10(np.array(rows)).astype(np.float32))


def learn(
    documents: DataFrame,
    least_share: float = 1 / 20_000,
    least_divergence: float = 0.02,
    smoothing: float = 20.0,
    frequent_share: float = 2.0**-20,
) -> LanguageModel:
    """Learn from every ``text``.  At most ``1 / frequent_share`` words are sent to all tasks."""
    counts = checkpointed(count_parts(documents))
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = words.where(F.col("n") >= frequent_share * tokens).toPandas().sort_values("key")
    tree = grow_tree(counts.where(F.col("kind") == GRAM), least_share, least_divergence, smoothing)
    share = documents.sparkSession.sparkContext.broadcast
    return LanguageModel(
        words, tokens, distinct, share((frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64))), share(tree)
    )


@lru_cache(maxsize=1)
def _states(tree: Broadcast) -> np.ndarray:
    return tree.value.states()


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each whole ``text``."""
    frequent, tree = model.frequent, model.tree
    # How many training words were new at their first occurrence; one more, so that an empty model has a scale.
    new_words = model.distinct + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, numbers = frequent.value
        states, log_probabilities = _states(tree), tree.value.log_probabilities
        for part, data, offsets in text_slices(batches, "text"):
            data = LOWER_ASCII[data]
            starts, ends, first = word_spans(data, offsets)
            words = span_hashes(data, starts, ends).view(np.int64)
            words, first = np.insert(words, first[1:], END_KEY), first + np.arange(len(first))
            distinct, back = np.unique(words, return_inverse=True)
            at = np.minimum(np.searchsorted(keys, distinct), max(len(keys) - 1, 0))
            common = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
            logs = np.zeros(len(distinct))
            logs[common] = np.log10(numbers[at[common]] + 0.5)
            rare = ~common[back]
            symbols, tokens, contexts = characters(data, offsets)
            letters = (log_probabilities[states[contexts], symbols] + WITHIN[symbols]).astype(np.float64)
            spelled = np.add.reduceat(letters, tokens[:-1])
            counts = np.zeros(len(distinct))
            counts[common] = numbers[at[common]]
            smoothed = np.where(rare, 0, np.log10(np.where(rare, 1, counts[back] + new_words * 10**spelled)))
            rare_bounds = np.append(0, np.cumsum(rare))[first]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "n_tokens": np.diff(first),
                    "n_common": np.diff(first) - np.diff(rare_bounds),
                    "common_logs": np.add.reduceat(logs[back], first[:-1]),
                    "common_score": np.add.reduceat(smoothed, first[:-1]),
                    "rare": pa.ListArray.from_arrays(
                        pa.array(rare_bounds.astype(np.int32)),
                        pa.StructArray.from_arrays(
                            [pa.array(words[rare]), pa.array(spelled[rare].astype(np.float32))], ["key", "spelled"]
                        ),
                    ),
                }
            )

    columns = "doc_id bigint, n_tokens bigint, n_common bigint, common_logs double, common_score double"
    columns += ", rare array<struct<key:bigint,spelled:float>>"
    texts = documents.select("doc_id", "text").mapInArrow(read, columns)
    texts = checkpointed(texts.withColumn("row", F.monotonically_increasing_id()))
    spelled = F.col("spelled").cast("double")
    smoothed = F.when(F.col("n").isNull(), spelled + F.log10(F.lit(float(new_words)))).otherwise(
        F.log10(F.col("n") + new_words * F.pow(F.lit(10.0), spelled))
    )
    rare = (
        texts.select("row", F.inline("rare"))
        .join(model.words, "key", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("n_rare"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
            F.sum(smoothed).alias("rare_score"),
        )
    )
    per_token = F.log10(F.lit(model.tokens + 0.5 * (model.distinct + 1)))
    return texts.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * per_token).alias("base_score"),
        (
            F.col("common_score")
            + F.coalesce("rare_score", F.lit(0.0))
            - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + new_words)))
        ).alias("score"),
    )


def held_out() -> Column:
    """A fixed fifth of the documents, kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from four fifths of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = score(documents, learn(documents.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), *scored.columns[1:])
