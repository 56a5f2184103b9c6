"""Bar delivery: interval channels, stored documents, keyed messages, sinks.

Bars go to two places: a table partitioned by ``frequence`` (one document
per bar) and a message topic per interval (``real_min<N>``) keyed by the
code.  The table write is an upsert by natural key, so a rerun replaces its
own rows and leaves other rows alone.  Publishing is at least once: a send
is retried with its task, and consumers de-duplicate on topic, key and the
body's exchange, frequence and datetime.
"""

from __future__ import annotations

import json
import logging
import os
import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.sources import formats
from tickbars.sources.storage import create_marker, delete_own, folder_names, path_exists

TOPIC_PREFIX = "real_min"
DOCUMENT_COLUMNS = (
    "datetime", "timestamp", "code", "exchange", "open", "high", "low", "close",
    "amount", "volume", "frequence",
)
NATURAL_KEY = ("exchange", "code", "frequence", "datetime")
# Keys of a message body, in the order they are written.
MESSAGE_KEYS = (
    "amount", "close", "code", "datetime", "exchange", "frequence", "high", "low",
    "open", "timestamp", "volume",
)

log = logging.getLogger(__name__)


def topic(frequence: Column | str = "frequence") -> Column:
    col = F.col(frequence) if isinstance(frequence, str) else frequence
    return F.concat(F.lit(TOPIC_PREFIX), col.cast("string"))


def route(bars: DataFrame, cascade_source: int = 5) -> DataFrame:
    """Destination channel of each bar and whether it feeds the roll-up."""
    return bars.select(
        *NATURAL_KEY,
        topic().alias("destination"),
        (F.col("frequence") == cascade_source).alias("feeds_cascade"),
    )


def label_text(col: Column | str = "datetime") -> Column:
    """A wall-clock label as ``yyyy-MM-dd HH:mm:ss``, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("string"), 1, 19)


def to_documents(bars: DataFrame) -> DataFrame:
    """The stored form of bars: eleven fields, the label as text."""
    return bars.select(
        label_text("datetime").alias("datetime"),
        *[c for c in DOCUMENT_COLUMNS if c != "datetime"],
    )


def to_messages(bars: DataFrame) -> DataFrame:
    """Keyed messages: ``topic``, ``key`` (the code) and a compact JSON body.

    Body keys are alphabetical, the label is ``yyyy-MM-dd'T'HH:mm:ss`` and
    null fields are left out.
    """
    iso = F.concat(F.substring(F.col("datetime").cast("string"), 1, 10), F.lit("T"),
                   F.substring(F.col("datetime").cast("string"), 12, 8))
    fields = {name: F.col(name) for name in MESSAGE_KEYS}
    fields["datetime"] = iso
    body = F.to_json(F.struct(*[fields[k].alias(k) for k in MESSAGE_KEYS]))
    return bars.select(topic().alias("topic"), F.col("code").alias("key"), body.alias("value"))


# -- table sink ------------------------------------------------------------------------------

def _key_cond(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


# Bar tables are partitioned by interval, then by the label's calendar day,
# so a merge rewrites only the days it touches rather than an interval's
# whole history.
BAR_PARTITIONS = ("frequence", "day")
# Marks staged content of an interrupted merge that a later one has swapped in.
APPLIED = "_APPLIED"


def with_day(rows: DataFrame) -> DataFrame:
    """Add ``day``: the ``yyyy-MM-dd`` of the bar label (text or wall clock)."""
    return rows.withColumn("day", F.substring(F.col("datetime").cast("string"), 1, 10))


def upsert_table(rows: DataFrame, path: str, staging_root: str, keys=NATURAL_KEY,
                 partition_by: str | tuple[str, ...] | None = BAR_PARTITIONS, fmt: str = "parquet") -> None:
    """Merge ``rows`` into the table at ``path`` by key (nulls equal), replacing matching rows.

    Rows of the table whose key is in ``rows`` are replaced; all other rows
    stay.  With ``partition_by``, only the partitions ``rows`` touch are read
    and rewritten (the touched partition values are few and broadcast, so the
    scan is pruned).  The merged content is first written to a staging folder
    (so the table is never read and overwritten by the same job) and then
    swapped in with a dynamic partition overwrite.  Running the same merge
    twice changes nothing.  If a run dies while it swaps, its staged content is
    complete, and the next merge into the table swaps it in first.
    """
    if isinstance(partition_by, str):
        partition_by = (partition_by,)
    partition_by = tuple(partition_by or ())
    spark = rows.sparkSession

    def write(df: DataFrame, target: str, dynamic: bool) -> None:
        # One task per output partition: bars grow with instruments x minutes,
        # so a (frequence, day) partition stays small, and files stay few.
        if partition_by:
            df = df.repartition(*partition_by)
        w = formats.writer(df, fmt).mode("overwrite")
        if partition_by:
            if dynamic:
                w = w.option("partitionOverwriteMode", "dynamic")
            w = w.partitionBy(*partition_by)
        w.save(target)

    if not path_exists(spark, path):
        write(rows, path, dynamic=False)
        return
    prefix = f"upsert-{os.path.basename(path.rstrip('/'))}-"
    for name in folder_names(spark, staging_root):
        left = os.path.join(staging_root, name)
        if name.startswith(prefix) and path_exists(spark, os.path.join(left, "_SUCCESS")) and not path_exists(spark, os.path.join(left, APPLIED)):
            write(formats.read(spark, left, fmt, rows.schema), path, dynamic=True)
            create_marker(spark, os.path.join(left, APPLIED))
    staging = os.path.join(staging_root, prefix + uuid.uuid4().hex)
    old = formats.read(spark, path, fmt, rows.schema)
    if partition_by:
        touched = rows.select(*partition_by).distinct()
        old = old.join(F.broadcast(touched), list(partition_by), "left_semi")
    new_keys = rows.select(*keys)
    kept = old.join(new_keys, _key_cond(old, new_keys, keys), "left_anti")
    merged = kept.unionByName(rows)
    write(merged, staging, dynamic=False)
    staged = formats.read(spark, staging, fmt, merged.schema)
    write(staged, path, dynamic=True)
    delete_own(spark, staging)


def write_bar_table(bars: DataFrame, path: str, staging_root: str) -> None:
    """Upsert bar documents into the bar table, partitioned by interval and label day."""
    upsert_table(with_day(to_documents(bars)), path, staging_root)


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*DOCUMENT_COLUMNS)


# -- message sink ----------------------------------------------------------------------------

class Publisher(Protocol):
    """A message client used inside executor tasks."""

    def send(self, topic: str, key: str | None, value: str) -> None: ...

    def close(self) -> None: ...


def write_messages(messages: DataFrame, folder: str) -> None:
    """Append ``(topic, key, value)`` rows as JSON lines to a folder of the shared storage."""
    messages.select("topic", "key", "value").write.mode("append").json(folder)


def publish(messages: DataFrame, publisher_factory: Callable[[], Publisher],
            log_only: bool = False) -> DataFrame:
    """Send every ``(topic, key, value)`` row; return per-task ``sent`` and ``failed`` counts.

    Runs inside executor tasks on Arrow batches.  A failed send raises (and
    fails the job) unless ``log_only`` is set, in which case it is logged and
    counted.  The returned DataFrame is lazy: the sends happen when it is
    evaluated (e.g. ``.agg(sum("sent"))``).
    """

    def send_batches(batches: Iterator) -> Iterator:
        import pyarrow as pa

        client = publisher_factory()
        sent = failed = 0
        try:
            for batch in batches:
                topics = batch.column("topic").to_pylist()
                keys = batch.column("key").to_pylist()
                values = batch.column("value").to_pylist()
                for t, k, v in zip(topics, keys, values):
                    try:
                        client.send(t, k, v)
                        sent += 1
                    except Exception:
                        if not log_only:
                            raise
                        failed += 1
                        log.exception("send failed for topic %s key %s", t, k)
        finally:
            client.close()
        yield pa.RecordBatch.from_pydict({"sent": [sent], "failed": [failed]})

    return messages.select("topic", "key", "value").mapInArrow(send_batches, "sent long, failed long")


def read_folder_messages(spark: SparkSession, folder: str) -> DataFrame:
    """What a folder of messages holds: ``topic, key, value``."""
    return spark.read.schema("topic string, key string, value string").json(folder)


__all__ = [
    "DOCUMENT_COLUMNS", "MESSAGE_KEYS", "NATURAL_KEY", "Publisher",
    "BAR_PARTITIONS", "publish", "read_bar_table", "with_day", "read_folder_messages", "route", "to_documents", "to_messages",
    "upsert_table", "write_bar_table", "write_messages",
]
