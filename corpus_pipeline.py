"""Prepare the documents table for language-model training, stage by stage.

Each stage takes the documents that the one before kept and returns those it
keeps, with the columns of the documents table; the last one returns the packed
training sequences.

Rows may hold nulls in any column but the id; columns other than those of the
documents table are left out.  Rows that repeat a document are kept as often as they
come.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm import language_id, order_minhash, packing, secret_scan, site_lines
from questline.plans.storage import new_run_id, output_root

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(documents: DataFrame) -> DataFrame:
    """The documents' own columns, ``n_chars`` counted anew."""
    return documents.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language (no text, or no letter in it); name the language of the others.

    A clear prediction replaces the label; an ambiguous one only fills in for a missing label.
    """
    docs = docs.select(*COLUMNS)
    found = language_id.identify(docs, language_id.train(docs), keep=COLUMNS)
    # Without any label to learn from, no text has a prediction, and the language stays missing.
    predicted = F.when(F.col("lang_pred") != language_id.UNKNOWN, F.col("lang_pred"))
    language = F.coalesce(F.when(~F.col("ambiguous"), predicted), "lang", predicted)
    return found.where(language_id.has_letters()).withColumn("lang", language).select(*COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sources share out of the texts; every document stays."""
    return _with_text(site_lines.remove_site_lines(docs.select(*COLUMNS)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    dropped = order_minhash.near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.select(*COLUMNS).join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts; every document stays."""
    return _with_text(secret_scan.mask_secrets(docs.select(*COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 1024 ids."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language identification", identify_languages),
    ("boilerplate lines", remove_boilerplate),
    ("near-duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; returns the packed sequences.

    Each stage's result is written below the session's output root and read back.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{output_root(spark)}/corpus/{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
