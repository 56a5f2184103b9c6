"""The live job on Structured Streaming.

The feed is read as a stream with its declared schema, decoded with the
same expressions as in batch, and aggregated with event-time windows under
a watermark shared by all instruments (zero delay by default, as the live
job runs).  Sinks are written in ``foreachBatch`` so that a re-run batch
overwrites its own output: table writes are keyed by batch id or merged by
natural key, and every query keeps a checkpoint for restarts.

Spark moves its watermark between micro-batches, so a stream keeps some
ticks the per-tick rule of ``operators.late`` would drop; that is accepted.
The job that applies the per-tick rule and builds all five series is in
``streaming.service``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import UTC8_OFFSET_MINUTES
from tickbars.functions.measures import fold_measures, total_volume
from tickbars.functions.times import minute_floor, wall_of_instant_us, window_end_us
from tickbars.operators import bars as B
from tickbars.operators import delivery as D
from tickbars.operators import universe as U
from tickbars.operators.decode import decode_feed, rejects_of, ticks_of
from tickbars.plans.workspace import stored, written_once
from tickbars.sources import read_catalog, read_feed

SERIES = ("exchange", "code")


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_feed(spark, path, streaming=True, max_files_per_trigger=max_files_per_trigger)


def event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``: the tick's instant as a ``TIMESTAMP`` for the watermark."""
    return df.withColumn("event_time", F.timestamp_micros(F.col("instant_us")))


def live_ticks(feed: DataFrame, universe: DataFrame | None = None) -> DataFrame:
    """Decoded ticks of a streaming feed, with ``event_time``; subscribed when a universe is given."""
    decoded = decode_feed(feed)
    ticks = ticks_of(decoded, "instant_us", "routing_key")
    if universe is not None:
        ticks = ticks.join(universe.select(F.col("code").alias("_listed")),
                           F.col("routing_key") == F.col("_listed"), "left_semi")
    return event_time(ticks)


def catalog_universe(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The listed codes, read once and written down for the life of the stream."""
    return stored(U.universe(read_catalog(spark, catalog_path)), "listed-codes")


def _label(window_end: Column, offset_minutes: int) -> Column:
    return wall_of_instant_us(F.unix_micros(window_end), offset_minutes)


def _bars_out(df: DataFrame, offset_minutes: int) -> DataFrame:
    amount = F.when((F.col("amount_bad") == 0) & F.col("amount_dec").isNotNull(),
                    F.col("amount_dec").cast("double")).otherwise(F.col("amount_dbl"))
    return df.select(
        *SERIES,
        "frequence",
        _label(F.col("window.end"), offset_minutes).alias("datetime"),
        "open", "high", "low", "close",
        F.col("volume").cast("bigint").alias("volume"),
        amount.alias("amount"),
        F.unix_millis(F.current_timestamp()).alias("timestamp"),
    )


def tick_windows(ticks: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Streaming bars of all lengths from one pass over the ticks (state rows keep ``window``, the last minute of the bar).

    A window has one length, so each tick is timed at the last microsecond of its bar:
    the minute that holds this instant ends with the bar, whatever the bar's length.
    """
    length = F.explode(F.array(*[F.lit(n).cast("int") for n in lengths])).alias("frequence")
    points = ticks.select(*SERIES, "seq", "price", "volume", "event_time", length)
    last = F.timestamp_micros(window_end_us(F.unix_micros("event_time"), F.col("frequence")) - 1)
    # the new time is under the same watermark as the old one
    points = points.withColumn("event_time", last.alias("event_time", metadata=ticks.schema["event_time"].metadata))
    return points.groupBy(*SERIES, "frequence", F.window("event_time", "1 minute")).agg(*fold_measures("price", "seq"))


def live_bars(ticks: DataFrame, lengths: Sequence[int] = B.BASE_LENGTHS, delay: str = "0 seconds",
              offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Bars of each length emitted once, when the watermark passes their end (append mode)."""
    return _bars_out(tick_windows(ticks.withWatermark("event_time", delay), B.check_lengths(lengths)), offset_minutes)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch to its own ``batch=<id>`` folder (a re-run overwrites it)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    return write


def run_available(writer: DataFrame, checkpoint: str, each_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "append", timeout_s: float | None = None) -> None:
    """Process everything available now through ``each_batch``, then stop."""
    q = (
        writer.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path).drop("batch")


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for one stream, sharing the cluster but not the caller's SQL settings.

    State partitions are fixed by a stream's first checkpoint, so they are set
    here: by default one per core of the cluster.
    """
    session = spark.newSession()
    parts = state_partitions or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(parts))
    return session


BAR_SCHEMA = ("exchange string, code string, frequence int, datetime timestamp_ntz, open double, high double, "
              "low double, close double, volume bigint, amount double, timestamp bigint")
TICK_SCHEMA = ("seq bigint, exchange string, code string, datetime timestamp_ntz, timestamp bigint, "
               "price double, volume bigint")


def ingest_writer(ticks_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """Split each decoded micro-batch into the tick table and the quarantine table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with written_once(batch, "decoded-batch") as decoded:
            ticks_of(decoded).write.mode("overwrite").parquet(os.path.join(ticks_path, f"batch={batch_id}"))
            rejects_of(decoded).write.mode("overwrite").parquet(os.path.join(quarantine_path, f"batch={batch_id}"))

    return write


def instrument_totals(ticks: DataFrame) -> DataFrame:
    """Running tick count, volume and last price/time (by seq) per series (update mode)."""
    return ticks.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("ticks"),
        total_volume().cast("bigint").alias("volume"),
        F.max_by(F.struct("price", "timestamp"), "seq").alias("_last"),
    ).select(*SERIES, "ticks", "volume", F.col("_last.price").alias("last_price"),
             F.col("_last.timestamp").alias("last_timestamp"))


TOTALS_SCHEMA = "exchange string, code string, ticks bigint, volume bigint, last_price double, last_timestamp bigint"


def latest_totals(spark: SparkSession, path: str) -> DataFrame:
    """The newest totals of every series from the folders that ``batch_writer`` filled, one per micro-batch.

    A batch that dies while writing is written again under its own number, so
    totals of earlier batches are never at risk.
    """
    rows = spark.read.schema(TOTALS_SCHEMA + ", batch bigint").parquet(path)
    newest = rows.groupBy(*SERIES).agg(F.max_by(F.struct("ticks", "volume", "last_price", "last_timestamp"), "batch").alias("_newest"))
    return newest.select(*SERIES, "_newest.*")


def late_monitor_writer(path: str, wm_path: str, lengths: Sequence[int] = B.BASE_LENGTHS,
                        offset_minutes: int = UTC8_OFFSET_MINUTES) -> Callable[[DataFrame, int], None]:
    """Count, per length and minute, the ticks of each micro-batch that the stream drops as late.

    A zero-delay stream drops a tick from a window whose end is at or before
    the watermark of the batch, i.e. the largest event time of the earlier
    batches.  That maximum is kept in a small table, one row per batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = None
        if D.path_exists(spark, wm_path):
            prior = (spark.read.schema("max_ms bigint, batch_id bigint, b bigint").parquet(wm_path)
                     .where(F.col("batch_id") < batch_id).agg(F.max("max_ms")).first()[0])
        with written_once(batch, "live-ticks") as rows:
            if prior is not None:
                inst = F.col("instant_us")
                parts = []
                for n in B.check_lengths(lengths):
                    size = n * 60_000_000
                    end_ms = ((inst - F.pmod(inst, F.lit(size)) + F.lit(size)) / 1000).cast("bigint")
                    parts.append(rows.where(end_ms <= F.lit(prior)).select(
                        F.lit(n).cast("int").alias("frequence"),
                        minute_floor("datetime").alias("minute"), "volume"))
                late = parts[0]
                for p in parts[1:]:
                    late = late.unionByName(p)
                counts = late.groupBy("frequence", "minute").agg(F.count(F.lit(1)).alias("late"),
                                                                  total_volume().cast("bigint").alias("late_volume"))
                counts.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))
            mx = rows.agg(F.max("timestamp").alias("max_ms")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            mx.write.mode("overwrite").parquet(os.path.join(wm_path, f"b={batch_id}"))

    return write


__all__ = [
    "BAR_SCHEMA", "TICK_SCHEMA", "batch_writer", "catalog_universe", "feed_stream", "ingest_writer", "instrument_totals",
    "late_monitor_writer", "latest_totals", "live_bars", "live_ticks", "read_batches", "run_available", "stream_session",
]
