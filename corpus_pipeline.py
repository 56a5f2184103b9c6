"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them with
its own decisions applied; the last returns where each text stands in the
training sequences.  Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.benchmark_matches import SLACK, find_passages
from tickbars.llm.credentials import find_secrets, without_secrets
from tickbars.llm.packing import pack
from tickbars.llm.quality import judge_quality
from tickbars.llm.similarity import near_duplicates
from tickbars.llm.tables import read_table
from tickbars.plans.workspace import stored

#: Marks each row of a stage's input, so that rows without or with equal ids are told apart.
ROW = "__row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a column that names each row, whichever task reads it.

    A row of stored files is named by its file and its place there.  Rows of any other
    table get numbers, which are written down: made anew by a later scan they can differ.
    """
    try:
        return docs.withColumn(ROW, F.concat_ws("-", F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index"))
    except AnalysisException:
        return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def chosen(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` names."""
    return docs.join(judged.select(ROW), ROW, "left_semi").drop(ROW)


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    docs = numbered(docs)
    return chosen(docs, judge_quality(docs, id_col=ROW).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    docs = numbered(docs)
    return chosen(docs, near_duplicates(docs, id_col=ROW).where(F.col("component_id") == F.col(ROW)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item, word for word or nearly."""
    docs = numbered(docs)
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"), slack=SLACK, id_col=ROW)
    return chosen(docs, found.where(F.size("spans") == 0))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live secrets cut from their texts."""
    columns = docs.columns
    docs = numbered(docs)
    found = find_secrets(docs, id_col=ROW, repository_col=ROW).where(F.size("spans") > 0).select(ROW, F.col("spans").alias("__spans"))
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(without_secrets(F.col("text"), F.col("__spans")))
    cleaned = docs.join(found, ROW, "left").withColumn("text", text)
    if "n_chars" in columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequence and place of every piece of every text."""
    return pack(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
