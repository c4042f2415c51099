"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones.  For each position of
the code, a binary classifier over byte trigrams tells the languages with a
plus from those with a minus.  A text gets the language whose codeword fits the
classifiers' answers with the least loss, each position weighted by how well it
separates its two sides; a text that fits two languages about equally well is
flagged as ambiguous.

The classifiers come from trigram counts of all labelled rows, summed by Spark;
only the table of languages x 65,536 trigram classes reaches the driver.

A text that is null or has no letter gets ``und`` and score 0, as does every
text when there was nothing to learn from.  Rows without a label teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questline.llm.flat_text import LOWER_ASCII, text_slices

UNKNOWN = "und"
TRIGRAM_CLASSES = 1 << 16

#: Letters keep their byte (lower case), every other ASCII byte counts as a space.
LETTERS = np.where((LOWER_ASCII >= 0x80) | ((LOWER_ASCII >= 97) & (LOWER_ASCII <= 122)), LOWER_ASCII, 0x20)


def trigram_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of the trigram that ends at each byte; spaces precede every text."""
    letters = LETTERS[data].astype(np.uint32)
    before, first = np.full_like(letters, 0x20), np.full_like(letters, 0x20)
    before[1:], first[2:] = letters[:-1], letters[:-2]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[begins] = first[begins] = 0x20
    first[np.minimum(begins + 1, len(data) - 1)] = 0x20
    return ((letters + before * 0x9E37 + first * 0x3C6EF) * np.uint32(0x85EBCA6B)) >> np.uint32(16)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of plus and minus ones per language, any two far apart.

    Up to five languages use every way to split them in two; more use the best of
    several random codes.
    """
    if languages <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(languages - 1, 0))]
        return np.array([s for s in splits if -1 in s] or [(1,) * languages], np.float32).T
    rng, bits = np.random.default_rng(seed), 15 * int(np.ceil(np.log2(languages)))
    codes = [np.where(rng.random((languages, bits)) < 0.5, 1, -1).astype(np.float32) for _ in range(50)]
    distance = [np.min(bits - (c @ c.T) + 4 * bits * np.eye(languages)) for c in codes]
    code = codes[int(np.argmax(distance))]
    return code[:, np.abs(code.sum(axis=0)) < languages]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    log_odds: np.ndarray


def train(labelled: DataFrame, label: str = "lang") -> LanguageModel:
    """Learn the languages of all rows with a label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part, data, offsets in text_slices(batches, "text"):
            classes = trigram_classes(data, offsets)
            names = part.column("label").to_pylist()
            for name in set(names):
                mine = np.repeat(np.array([x == name for x in names]), np.diff(offsets))
                found = np.bincount(classes[mine], minlength=TRIGRAM_CLASSES)
                totals[name] = totals.get(name, 0) + found
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"label": [name] * len(seen), "trigram": seen.astype(np.int32), "n": counts[seen].astype(np.int64)}
            )

    rows = labelled.where(F.col(label).isNotNull()).select("text", F.col(label).alias("label"))
    summed = (
        rows.mapInArrow(count, "label string, trigram int, n bigint")
        .groupBy("label", "trigram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(summed["label"].unique())
    counts = np.zeros((len(languages), TRIGRAM_CLASSES))
    counts[np.searchsorted(languages, summed["label"]), summed["trigram"]] = summed["n"]
    # Each language weighs the same, however many rows it has.
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    log_odds = np.zeros((TRIGRAM_CLASSES, code.shape[1]), np.float32)
    weights = np.ones(code.shape[1], np.float32)
    for bit in range(code.shape[1] if len(languages) > 1 else 0):
        plus, minus = shares[code[:, bit] > 0].mean(axis=0), shares[code[:, bit] < 0].mean(axis=0)
        log_odds[:, bit] = np.log(plus / minus)
        weights[bit] = ((plus - minus) * log_odds[:, bit]).sum()
    return LanguageModel(languages, code, weights / weights.mean(), log_odds)


def decode(model: LanguageModel, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword of each row of answers: language index, its share of the fit, and the lead over the next."""
    margins = answers[:, None, :] * model.code[None, :, :]
    losses = (model.weights * np.logaddexp(0, -margins)).mean(axis=2)
    fits = np.exp(losses.min(axis=1, keepdims=True) - losses)
    fits /= fits.sum(axis=1, keepdims=True)
    ranked = np.sort(fits, axis=1)
    lead = ranked[:, -1] - ranked[:, -2] if fits.shape[1] > 1 else ranked[:, -1]
    return losses.argmin(axis=1), ranked[:, -1], lead


def has_letters(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(
    documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",), least_lead: float = 0.2
) -> DataFrame:
    """``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of every row's ``text``, beside its columns ``keep``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part, data, offsets in text_slices(batches, "text"):
            bits = known.log_odds.shape[1]
            sums = np.zeros((part.num_rows, bits))
            filled = np.flatnonzero(offsets[:-1] < offsets[1:])
            classes = trigram_classes(data, offsets)
            for bit in range(bits if len(filled) else 0):
                column = known.log_odds[:, bit].astype(np.float64)
                sums[filled, bit] = np.add.reduceat(column[classes], offsets[filled])
            lettered = part.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            if known.languages:
                best, score, lead = decode(known, sums)
            else:
                best, score, lead, lettered = np.zeros(len(sums), int), sums[:, 0], sums[:, 0], lettered & False
            names = np.array([*known.languages, UNKNOWN], dtype=object)
            yield pa.RecordBatch.from_pydict(
                {
                    **{name: part.column(name) for name in keep},
                    "lang_pred": pa.array(names[np.where(lettered, best, -1)], pa.string()),
                    "score": np.where(lettered, score, 0.0),
                    "ambiguous": lettered & (lead < least_lead),
                }
            )

    rows = documents.select(*dict.fromkeys([*keep, "text"]), has_letters().alias("lettered"))
    schema = StructType([documents.schema[name] for name in keep])
    schema = schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return rows.mapInArrow(predict, schema)


def held_out() -> Column:
    """A fixed quarter of the documents, kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(documents.where(~held_out()))
    return identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
