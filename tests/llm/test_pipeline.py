"""The corpus pipeline's stages one by one, on documents made up for this test."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import documents, prose


def test_each_stage_takes_effect(spark, sf001):
    item = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).orderBy("item_id").first()["text"]
    texts = [prose(1, 200), prose(2, 300), prose(2, 300) + " more", prose(3, 200) + " " + item, prose(4, 200) + " password: hunterHUNTER99", None, "", "short", "### " * 400, prose(9, 60_000)]
    docs = documents(spark, texts).withColumn("spans", F.lit(1)).withColumn("kept", F.lit(None).cast("string"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        rows = docs.orderBy("doc_id").collect()
        docs = spark.createDataFrame(rows, docs.schema)
        left.append([r["doc_id"] for r in rows])
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "spans", "kept"]
    assert left == [[0, 1, 2, 3, 4, 9], [0, 1, 3, 4, 9], [0, 1, 4, 9], [0, 1, 4, 9]]
    cleaned = {r["doc_id"]: r for r in docs.collect()}
    assert cleaned[4]["text"].endswith(" [secret removed]") and cleaned[4]["n_chars"] == len(cleaned[4]["text"])
    assert cleaned[0]["text"] == texts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r["doc_id"] for r in packed.collect()} == {0, 1, 4, 9}


def test_no_documents(spark, sf001):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
