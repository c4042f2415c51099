"""The pipeline's stages and the whole run on small made-up documents: odd rows, repeated rows, extra columns, no rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from questline.llm import packing

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, removed_lines string, kind int"
PASSWORD = "password: Xk29fLq8Zr41"
FOOTER = "All rights reserved by the owner of this site, whoever that may be."
PREPARING = corpus_pipeline.STAGES[:-1]


def words(seed, count=120):
    rng = np.random.default_rng(seed)
    return [f"{a}{b}" for a, b in zip(rng.choice(["ton", "mer", "sal", "vin"], count), rng.choice(["a", "or", "ight", "uma", "es"], count))]


@pytest.fixture(scope="module")
def rows():
    # Made-up texts; the password is invented too.
    found = [(i, f"{' '.join(words(i))}\n{FOOTER}", "en", f"site{i}") for i in range(30)]
    copy = words(3)
    copy[60] = "changed"
    found += [
        (100, f"{' '.join(copy)}\n{FOOTER}", "en", "elsewhere"),
        (101, f"{' '.join(words(101))} {PASSWORD}", None, None),
        (102, None, "en", "site1"),
        (103, "", "en", None),
        (104, "123 456 !!", None, "site2"),
        (105, "long " * 20_000, "en", "site3"),
        (106, "x", "en", "site4"),
    ]
    return [(*row, None, 0.5, "kept", 1) for row in found]


@pytest.mark.parametrize("name, stage", PREPARING)
def test_stages_take_odd_repeated_and_no_rows(spark, rows, name, stage):
    docs = spark.createDataFrame([*rows, rows[5]], COLUMNS)
    found = stage(spark, docs, "")
    assert tuple(found.columns) == corpus_pipeline.COLUMNS
    ids = [r["doc_id"] for r in found.select("doc_id").collect()]
    lost = {"language identification": {102, 103, 104}, "near-duplicates": {100}}.get(name, set())
    assert sorted(ids) == sorted([r[0] for r in rows if r[0] not in lost] + [5])
    assert stage(spark, docs.limit(0), "").count() == 0


def test_run_applies_every_stage(spark, rows, scratch):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).toPandas()
    assert set(pieces["doc_id"]) == {*range(30), 101, 105, 106}
    docs = spark.createDataFrame(rows, COLUMNS)
    for _, stage in PREPARING:
        docs = stage(spark, docs, scratch)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert texts[7] == " ".join(words(7)) and PASSWORD.split()[1] not in texts[101] and texts[105] == "long " * 20_000
    packed = packing.pack_documents(docs, packing.default_tokenizer()).toPandas()
    lengths = packed.groupby("doc_id")["length"].sum()
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == lengths.to_dict()
