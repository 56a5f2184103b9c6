"""Loading the job's inputs from a directory of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators.decode import decode_feed, ticks_of
from tickbars.plans.workspace import shared_dir
from tickbars.sources import read_bar_store, read_catalog, read_feed, table_path


#: Session setting: over how many tasks a feed is spread that has fewer pieces than the cluster has cores.
DECODE_TASKS = "tickbars.decodeTasks"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "tick_feed"), tasks=int(spark.conf.get(DECODE_TASKS, "0")) or None)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog(spark, table_path(data_dir, "instrument_catalog"))


def bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bar_store(spark, table_path(data_dir, "bar_store"))


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_feed(feed(spark, data_dir))


def ticks(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return ticks_of(decoded(spark, data_dir), *extra)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, for plans that read it in several branches."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ticks_materialized(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Decoded ticks written once to the shared checkpoint folder.

    For plans that read the ticks in two branches (a per-block summary and
    the rows themselves): the typed ticks are a fraction of the raw JSON, so
    writing them once is cheaper than parsing the feed twice, and the
    checkpoint survives lost executors.
    """
    return materialized(ticks(spark, data_dir, *extra))
