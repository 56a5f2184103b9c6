"""Declared schemas and readers for the tick feed, catalog and bar store.

Nothing here infers a schema: a recorded feed that drifts fails loudly at
read time instead of silently changing column types downstream.  Readers
take a directory holding one Parquet dataset per table (``<dir>/<name>.parquet``)
or an explicit path, and can return a streaming DataFrame over the same files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.sources import formats

FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("routing_key", T.StringType()),
        T.StructField("redelivered", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("info", T.StringType()),
    ]
)

BAR_STORE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("frequence", T.IntegerType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a directory of Parquet datasets."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType, streaming: bool,
          max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    return formats.read(spark, path, fmt, schema)


def read_feed(spark: SparkSession, path: str, streaming: bool = False,
              max_files_per_trigger: int | None = None, fmt: str = "parquet", tasks: int | None = None) -> DataFrame:
    """The raw tick feed: ``seq, value, routing_key, redelivered, received_at``.

    ``fmt`` is the file format of a recorded feed.  ``tasks`` spreads a feed whose
    files split into fewer pieces than there are cores, as decoding costs more than
    the exchange.

    ``seq`` is the arrival position given by the source (larger is later);
    ``value`` is the message body exactly as delivered.
    """
    feed = _read(spark, path, FEED_SCHEMA, streaming, max_files_per_trigger, fmt)
    return feed.repartition(tasks) if tasks else feed


def stream_feed(spark: SparkSession, source_format: str, options: dict[str, str],
                columns: dict[str, str] | None = None) -> DataFrame:
    """The raw tick feed as a stream from any source that Spark can read.

    File sources hold the feed's own columns.  For a source with columns of its own,
    such as a message log, ``columns`` gives the SQL expression of each feed column,
    e.g. ``{"seq": "offset", "value": "CAST(value AS STRING)", ...}``; a column left out is null.
    """
    reader = spark.readStream.format(source_format).options(**options)
    if columns is None:
        return reader.schema(FEED_SCHEMA).load()
    return reader.load().select(*[F.expr(columns.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA])


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Instrument catalog snapshot: hash field ``key`` and stored ``info``."""
    return formats.read(spark, path, fmt, CATALOG_SCHEMA)


def read_bar_store(spark: SparkSession, path: str) -> DataFrame:
    """Bar documents written by earlier runs of the bar job."""
    return spark.read.schema(BAR_STORE_SCHEMA).parquet(path)


# Reference SQL (DuckDB) for the raw feed scan.
FEED_SCAN_SQL = "SELECT seq, value FROM tick_feed"
