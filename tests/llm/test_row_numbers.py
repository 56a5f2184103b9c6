"""Row numbers hold when the same files are split otherwise by a later scan."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import documents, prose
from tickbars.llm.benchmark_matches import find_passages
from tickbars.llm.language_model import score_texts

SPLITS = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def files(spark, tmp_path):
    """Documents of different lengths in many small files."""
    documents(spark, [prose(i, 10 + i) for i in range(40)]).repartition(20).write.parquet(str(tmp_path / "documents"))
    yield spark.read.parquet(str(tmp_path / "documents"))
    spark.conf.unset(SPLITS)


def read_with_other_splits(spark, make):
    spark.conf.set(SPLITS, "1g")
    made = make()
    spark.conf.set(SPLITS, "1k")
    return made.select("*").collect()


def test_stage_input(spark, files):
    spark.conf.set(SPLITS, "1g")
    docs = corpus_pipeline.numbered(files)
    before = {r["doc_id"]: r[corpus_pipeline.ROW] for r in docs.collect()}
    spark.conf.set(SPLITS, "1k")
    assert {r["doc_id"]: r[corpus_pipeline.ROW] for r in docs.select("*").collect()} == before


def test_passages_and_scores_stay_with_their_documents(spark, files):
    items = spark.createDataFrame([(1, "salt window")], "item_id long, text string")
    found = read_with_other_splits(spark, lambda: find_passages(files, items))
    assert {r["doc_id"]: r["n_words"] for r in found} == {i: 10 + i for i in range(40)}
    scored = read_with_other_splits(spark, lambda: score_texts(files, F.lit(False)))
    assert {r["doc_id"]: r["n_tokens"] for r in scored} == {i: 11 + i for i in range(40)}
