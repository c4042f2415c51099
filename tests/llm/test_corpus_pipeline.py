"""The corpus stages on small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_without_any_label_stay(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_languages(spark, documents, "").collect()
    assert len(kept) == documents.where(F.col("text").rlike(r"\p{L}")).count() > 0
    assert {row["lang"] for row in kept} == {None}


def test_clear_predictions_replace_wrong_labels(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    changed = documents.where("lang = 'en' AND length(text) > 1000").orderBy("doc_id").first()["doc_id"]
    # A wrong label, made up for this test.
    mislabelled = documents.withColumn("lang", F.when(F.col("doc_id") == changed, "de").otherwise(F.col("lang")))
    kept = corpus_pipeline.identify_languages(spark, mislabelled, "")
    assert kept.where(F.col("doc_id") == changed).first()["lang"] == "en"
