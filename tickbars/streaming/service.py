"""The live job: it stores and publishes every finished bar of a tick feed until it is stopped.

Each micro-batch is decoded once.  Lateness is decided tick by tick, as on a
recorded feed: a tick's watermark is the largest event time that arrived before
it, in this batch or any earlier one.  So bars do not depend on where batches end
or the job was stopped.

Between batches the job keeps the largest event time so far and the bars that are
still open, with the 5-minute bars whose hour is open; both are written under the
batch's number, and the next batch reads what the one before it left.  Everything a
batch writes lies in folders of its own number, which a repeated batch overwrites:
a stop at any point loses nothing and doubles nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.times import window_end_us
from tickbars.operators import bars as B
from tickbars.operators import delivery as D
from tickbars.operators import universe as U
from tickbars.operators.decode import decode_feed, keep_rejected_bodies, rejects_of, ticks_of
from tickbars.operators.late import on_time_state
from tickbars.operators.ordered import plan_blocks
from tickbars.plans.workspace import job_clock_ms, stored, written_once
from tickbars.sources import read_catalog, stream_feed
from tickbars.sources.storage import delete_own, path_exists
from tickbars.streaming.live import BAR_SCHEMA, stream_session

#: Roll-up of finished 1 and 5-minute bars to the job's five series.
SERIES_PLAN = {1: (1,), 5: (5, *B.CASCADE_LENGTHS)}


@dataclass
class LiveJob:
    """Where the job under ``root`` writes, and how it turns a batch of the feed into bars.

    ``codes`` are the listed instruments (all instruments without it).  Messages go to
    the client that ``publisher_factory`` makes, or to the folder ``messages``.
    """

    root: str
    codes: DataFrame | None = None
    publisher_factory: Callable[[], D.Publisher] | None = None
    log_only: bool = False
    _own_state: list[str] = field(default_factory=list)

    @property
    def bars(self) -> str:
        return os.path.join(self.root, "bars")

    @property
    def messages(self) -> str:
        return os.path.join(self.root, "messages")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    def process(self, feed: DataFrame, batch_id: int) -> None:
        """Store and publish the bars that this batch of raw messages finishes."""
        with written_once(keep_rejected_bodies(decode_feed(feed)), "live-batch") as rows:
            rejects_of(rows).write.mode("overwrite").parquet(os.path.join(self.quarantine, f"batch={batch_id}"))
            ticks = ticks_of(rows, "routing_key")
            self._build(ticks if self.codes is None else U.subscribe(ticks, self.codes), batch_id)

    def _build(self, ticks: DataFrame, batch_id: int) -> None:
        spark = ticks.sparkSession
        seen, open_bars = self._state(spark, batch_id - 1)
        latest = ticks.agg(F.max("timestamp")).first()[0]
        now = max((t for t in (seen, latest) if t is not None), default=None)
        state = on_time_state(ticks, B.BASE_LENGTHS, blocks=plan_blocks(ticks, "seq"), seen_ms=seen)
        if open_bars is not None:
            state = open_bars.unionByName(state)
        # bars of one key are merged first, as the cascade reads whole 5-minute bars
        with written_once(B.pick(B.rollup_state(state, {n: (n,) for n in B.BASE_LENGTHS})), "live-bars") as merged:
            series = B.pick(B.rollup_state(merged, SERIES_PLAN), B.CASCADE_LENGTHS)
            finished = B.finish(series.where(closes_between(F.col("end_us"), seen, now)), job_clock_ms())
            self._deliver(finished, batch_id)
            self._keep(merged.where(~closed(last_use_us(), now)), now, batch_id)

    def _deliver(self, finished: DataFrame, batch_id: int) -> None:
        folder = os.path.join(self.bars, f"batch={batch_id}")
        finished.write.mode("overwrite").partitionBy("frequence").parquet(folder)
        messages = D.to_messages(finished.sparkSession.read.schema(BAR_SCHEMA).parquet(folder))
        if self.publisher_factory is None:
            messages.write.mode("overwrite").json(os.path.join(self.messages, f"batch={batch_id}"))
        else:
            D.publish(messages, self.publisher_factory, self.log_only).agg(F.sum("sent"), F.sum("failed")).collect()

    def _state_path(self, batch_id: int) -> str:
        return os.path.join(self.root, "state", f"batch={batch_id}")

    def _state(self, spark: SparkSession, batch_id: int) -> tuple[int | None, DataFrame | None]:
        """The largest event time and the open bars that a batch left; none before the first."""
        path = self._state_path(batch_id)
        if not path_exists(spark, path):
            return None, None
        return spark.read.parquet(os.path.join(path, "seen")).first()["seen_ms"], spark.read.parquet(os.path.join(path, "bars"))

    def _keep(self, open_bars: DataFrame, seen_ms: int | None, batch_id: int) -> None:
        path = self._state_path(batch_id)
        open_bars.write.mode("overwrite").parquet(os.path.join(path, "bars"))
        open_bars.sparkSession.range(1).select(F.lit(seen_ms).cast("bigint").alias("seen_ms")).write.mode("overwrite").parquet(os.path.join(path, "seen"))
        # a batch may be repeated, so the state before it stays until the next one
        self._own_state.append(path)
        while len(self._own_state) > 2:
            delete_own(open_bars.sparkSession, self._own_state.pop(0))


def closed(end_us: Column, seen_ms: int | None) -> Column:
    """Whether a window has closed once ``seen_ms`` is the largest event time: 1 ms before its end."""
    return F.lit(False) if seen_ms is None else end_us / 1000 - 1 <= F.lit(seen_ms)


def closes_between(end_us: Column, before_ms: int | None, after_ms: int | None) -> Column:
    return closed(end_us, after_ms) & ~closed(end_us, before_ms)


def last_use_us() -> Column:
    """End of the last window that a 1 or 5-minute bar goes into."""
    longest = window_end_us(F.col("end_us") - 1000, max(B.CASCADE_LENGTHS))
    return F.when(F.col("frequence") == 5, longest).otherwise(F.col("end_us"))


def start_live_job(spark: SparkSession, source_format: str, source_options: dict[str, str], catalog_path: str | None, root: str,
                   feed_columns: dict[str, str] | None = None, trigger: dict | None = None,
                   publisher_factory: Callable[[], D.Publisher] | None = None, log_only: bool = False,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Start the five live bar series of all listed instruments; the query runs until it is stopped.

    ``source_format``, ``source_options`` and ``feed_columns`` say where the feed comes
    from, as in ``stream_feed``; it must deliver messages in the order of ``seq`` from
    batch to batch.  The catalog is read once, now; without one all instruments count.
    ``trigger`` holds the arguments of Spark's trigger (default: a new batch as soon as
    the last one is done).

    Under ``root`` lie the bar table ``bars``, ``quarantine`` with the messages that are
    no ticks, the job's state and checkpoint, and ``messages`` if no publisher is given.
    A job started again with the same ``root`` goes on where the last one stopped.  A
    batch that was cut short is delivered again: its files are replaced, while a
    publisher's client may get its messages twice.
    """
    session = stream_session(spark, state_partitions)
    codes = stored(U.universe(read_catalog(session, catalog_path)), "listed-codes") if catalog_path else None
    job = LiveJob(root, codes, publisher_factory, log_only)
    writer = stream_feed(session, source_format, source_options, feed_columns).writeStream.foreachBatch(job.process)
    writer = writer.option("checkpointLocation", os.path.join(root, "checkpoint"))
    return (writer.trigger(**trigger) if trigger else writer).start()


def live_bars_table(spark: SparkSession, root: str) -> DataFrame:
    """The bars that the job under ``root`` has stored so far."""
    return spark.read.schema(BAR_SCHEMA + ", batch bigint").parquet(os.path.join(root, "bars")).select(*B.BAR_COLUMNS)


def live_messages(spark: SparkSession, root: str) -> DataFrame:
    """The messages that the job under ``root`` has put into its folder: ``topic, key, value``."""
    return D.read_folder_messages(spark, os.path.join(root, "messages"))


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """The messages that the job under ``root`` could not read: ``seq, value, reason``."""
    return spark.read.schema("seq bigint, value string, reason string, batch bigint").parquet(os.path.join(root, "quarantine")).drop("batch")
