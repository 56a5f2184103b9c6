"""Batch jobs that write tables: ingest, backfill, delivery and store merge.

Each job reads its inputs with declared schemas, computes once, writes its
outputs idempotently (a rerun replaces its own rows) and returns a lazy
reader over what it wrote.  Emission times are fixed once per run, so a
partition recomputed after a lost executor carries the same ``timestamp``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import bars as B
from tickbars.operators import delivery as D
from tickbars.operators import store as S
from tickbars.operators import universe as U
from tickbars.operators.decode import TICK_COLUMNS, decode_feed, keep_rejected_bodies, rejects_of, ticks_of
from tickbars.operators.late import late_rule_all_interval_bars
from tickbars.operators.ordered import plan_blocks
from tickbars.plans.workspace import job_clock_ms, stored, written_once
from tickbars.sources import formats, read_bar_store, read_catalog, read_feed


@dataclass(frozen=True)
class Outputs:
    """Locations a job writes to."""

    root: str

    @property
    def bars(self) -> str:
        return os.path.join(self.root, "bars")

    @property
    def ticks(self) -> str:
        return os.path.join(self.root, "ticks")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def messages(self) -> str:
        return os.path.join(self.root, "messages")

    @property
    def store(self) -> str:
        return os.path.join(self.root, "store")

    @property
    def staging(self) -> str:
        return os.path.join(self.root, "_staging")


def _write_quarantine(decoded: DataFrame, path: str) -> None:
    rejects_of(decoded).write.mode("overwrite").parquet(path)


def decoded_for_jobs(feed: DataFrame) -> DataFrame:
    """The decoded feed, written once to the shared folder for its two consumers (ticks and quarantine).

    Message bodies dominate a feed's size and only rejects need them, so the
    copy keeps the body of rejected rows only.
    """
    return stored(keep_rejected_bodies(decode_feed(feed)), "decoded-feed")


def tick_ingest(spark: SparkSession, feed_path: str, out: Outputs) -> DataFrame:
    """Decode the feed into a tick table and a quarantine table (each row in exactly one).

    Both writes read one decoded copy of the feed and overwrite, so a rerun
    on the same feed leaves the tables unchanged.
    """
    decoded = decoded_for_jobs(read_feed(spark, feed_path))
    ticks_of(decoded).write.mode("overwrite").parquet(out.ticks)
    _write_quarantine(decoded, out.quarantine)
    return spark.read.parquet(out.ticks).select(*TICK_COLUMNS)


class BadMessage(ValueError):
    """The first message of a feed, in order of arrival, that is no tick."""

    def __init__(self, seq: int, value: str, reason: str):
        super().__init__(f"message {seq} is no tick: {reason}")
        self.seq, self.value, self.reason = seq, value, reason


def tick_ingest_strict(spark: SparkSession, feed_path: str, ticks_path: str) -> DataFrame:
    """Decode the feed into a tick table, or raise ``BadMessage`` and leave the table as it was.

    Every message is checked before the table is touched, and the message named is
    the one with the lowest ``seq``, whichever task met another first.
    """
    with written_once(keep_rejected_bodies(decode_feed(read_feed(spark, feed_path))), "strict-feed") as decoded:
        first = rejects_of(decoded).agg(F.min_by(F.struct("seq", "value", "reason"), "seq").alias("first")).first()["first"]
        if first is not None:
            raise BadMessage(*first)
        ticks_of(decoded).write.mode("overwrite").parquet(ticks_path)
    return spark.read.parquet(ticks_path).select(*TICK_COLUMNS)


def subscribed(spark: SparkSession, decoded: DataFrame, catalog_path: str, fmt: str = "parquet") -> DataFrame:
    """Ticks whose routing key is listed in the catalog snapshot read now."""
    codes = U.universe(read_catalog(spark, catalog_path, fmt))
    return U.subscribe(ticks_of(decoded, "routing_key"), codes).select(*TICK_COLUMNS)


def _backfill(spark: SparkSession, feed_path: str, catalog_path: str, out: Outputs,
              build: Callable[[DataFrame, int], DataFrame], source_format: str = "parquet", sink_format: str = "parquet") -> DataFrame:
    clock = job_clock_ms()
    decoded = decoded_for_jobs(read_feed(spark, feed_path, fmt=source_format))
    _write_quarantine(decoded, out.quarantine)
    bars = D.with_day(build(subscribed(spark, decoded, catalog_path, source_format), clock))
    D.upsert_table(bars, out.bars, out.staging, fmt=sink_format)
    return formats.read(spark, out.bars, sink_format, bars.schema).select(*B.BAR_COLUMNS)


def backfill_bars(spark: SparkSession, feed_path: str, catalog_path: str, out: Outputs,
                  source_format: str = "parquet", sink_format: str = "parquet") -> DataFrame:
    """Recorded feed to stored bars at 1, 5, 15, 30 and 60 minutes; bad messages quarantined.

    Feed and catalog are files of ``source_format``, the bar table of ``sink_format``:
    parquet, orc, json or csv.
    """
    return _backfill(spark, feed_path, catalog_path, out,
                     lambda ticks, clock: B.all_interval_bars(ticks, clock_ms=clock), source_format, sink_format)


def backfill_bars_late_rule(spark: SparkSession, feed_path: str, catalog_path: str, out: Outputs) -> DataFrame:
    """The bars the live job would have emitted: late ticks dropped per window."""
    blocks = plan_blocks(read_feed(spark, feed_path), "seq")
    return _backfill(spark, feed_path, catalog_path, out,
                     lambda ticks, clock: late_rule_all_interval_bars(ticks, clock_ms=clock, blocks=blocks))


def _send(messages: DataFrame, out: Outputs, publisher_factory: Callable[[], D.Publisher] | None, log_only: bool) -> None:
    """Messages to the given client, or to the message folder of the job's outputs."""
    if publisher_factory is None:
        D.write_messages(messages, out.messages)
    else:
        D.publish(messages, publisher_factory, log_only).agg(F.sum("sent"), F.sum("failed")).collect()


def bar_delivery(spark: SparkSession, feed_path: str, catalog_path: str, out: Outputs,
                 publisher_factory: Callable[[], D.Publisher] | None = None,
                 log_only: bool = False) -> DataFrame:
    """Bars of all five intervals to the bar table and as keyed messages, from one computation.

    The bars are checkpointed to the shared folder so both sinks read the
    same rows (and the same emission time) without recomputing the feed.
    """
    clock = job_clock_ms()
    decoded = decode_feed(read_feed(spark, feed_path))
    bars = B.all_interval_bars(subscribed(spark, decoded, catalog_path), clock_ms=clock).checkpoint(eager=True)
    D.write_bar_table(bars, out.bars, out.staging)
    _send(D.to_messages(bars), out, publisher_factory, log_only)
    return D.read_bar_table(spark, out.bars)


def bar_table_sink(bars: DataFrame, out: Outputs) -> DataFrame:
    """Upsert bar documents into the bar table and read the table back."""
    D.write_bar_table(bars, out.bars, out.staging)
    return D.read_bar_table(bars.sparkSession, out.bars)


def bar_message_sink(bars: DataFrame, out: Outputs,
                     publisher_factory: Callable[[], D.Publisher] | None = None,
                     log_only: bool = False) -> DataFrame:
    """Send one message per bar and return what the message folder holds."""
    _send(D.to_messages(bars), out, publisher_factory, log_only)
    return D.read_folder_messages(bars.sparkSession, out.messages)


def bar_store_upsert(spark: SparkSession, store_path: str, feed_path: str, catalog_path: str,
                     out: Outputs) -> DataFrame:
    """Merge freshly built bars into the de-duplicated store; write and return the merged store."""
    new_bars = backfill_bars(spark, feed_path, catalog_path, out)
    new_docs = new_bars.withColumn("datetime", D.label_text("datetime"))
    stored = S.dedupe(read_bar_store(spark, store_path))
    merged = S.merge(stored, new_docs)
    merged.write.mode("overwrite").parquet(out.store)
    return spark.read.parquet(out.store)


def migrate_bar_store(spark: SparkSession, store_path: str, out: Outputs) -> DataFrame:
    """Documents of earlier runs into the typed bar table; broken ones into the quarantine with their reasons.

    Both are written in full, so running the job again leaves them as they are.
    """
    checked = S.with_broken_rules(read_bar_store(spark, store_path))
    sound = F.size("rules") == 0
    checked.where(~sound).select("doc_id", "rules").write.mode("overwrite").parquet(out.quarantine)
    bars = S.typed_bars(S.dedupe(checked.where(sound).drop("rules")))
    bars.write.mode("overwrite").partitionBy("frequence").parquet(out.bars)
    return spark.read.schema(bars.schema).parquet(out.bars).select(*B.BAR_COLUMNS)
