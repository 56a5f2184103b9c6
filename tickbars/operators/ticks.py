"""Tick-level filters: trading hours and broker redeliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.sessions import DEFAULT_SESSIONS, in_sessions
from tickbars.operators.decode import TICK_COLUMNS


def trading_hours(ticks: DataFrame, sessions=DEFAULT_SESSIONS) -> DataFrame:
    """Ticks stamped strictly inside a trading session (bounds exclusive)."""
    return ticks.where(in_sessions("datetime", sessions))


def body_key(value: Column | str = "value") -> Column:
    """A compact key for a message body: its SHA-256 digest and byte length.

    Grouping by the digest instead of the body shuffles 40 bytes per message
    rather than the whole text; two different bodies sharing a digest and a
    length is not a practical concern (SHA-256 collisions are unknown).
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.struct(F.sha2(col, 256).alias("sha256"), F.octet_length(col).alias("bytes"))


def first_copies(ticks_with_value: DataFrame) -> DataFrame:
    """Keep, for every distinct message body, only the tick with the lowest ``seq``.

    Bodies compare byte for byte (through ``body_key``).  One aggregation
    keyed by the body's digest with a map-side ``min_by``, so a body repeated
    many times is combined before the shuffle instead of sending every copy
    to one task, and the body text itself is never shuffled.
    """
    tick = F.struct(*[F.col(c) for c in TICK_COLUMNS])
    firsts = ticks_with_value.groupBy(body_key().alias("_body")).agg(F.min_by(tick, F.col("seq")).alias("_t"))
    return firsts.select("_t.*")


def redelivered_messages(feed: DataFrame) -> DataFrame:
    """Bodies delivered more than once, with first/last position and copy counts."""
    return (
        feed.groupBy(body_key().alias("_body"))
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("copies"),
            F.count_if(F.col("redelivered")).alias("flagged"),
            F.min_by("received_at", "seq").alias("first_received"),
        )
        .where(F.col("copies") > 1)
        .drop("_body")
    )
