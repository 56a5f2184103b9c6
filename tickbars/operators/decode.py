"""Tick ingestion: raw JSON messages to typed ticks, with reasons for rejects.

One ``from_json`` pass reads the five fields the job needs; everything else
in the body (depth arrays, memo text, other quotes) is skipped by the parser
and never materialised.  Each feed row gets either a full typed tick or the
first reason it cannot become one, in this order:

``not_json``      the body is not a JSON object (bare NaN/Infinity count as numbers)
``bad_datetime``  the stamp is absent, not a string, or not a real time of the
                  form ``yyyy-MM-dd HH:mm:ss[.SSSSSS]``
``bad_price``     ``last_price`` is neither empty nor a finite number / plain decimal text
``bad_volume``    ``volume`` is neither empty nor an integer-truncatable 64-bit number

``decode_feed`` keeps both outcomes in one DataFrame so that the tick table
and the quarantine table are two filters of a single scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars import UTC8_OFFSET_MINUTES
from tickbars.functions.json_fields import is_sole_object, price_value, sole_object, stamp_field, token_parts, volume_value
from tickbars.functions.times import epoch_ms_floor, instant_us_of_wall

REASONS = ("not_json", "bad_datetime", "bad_price", "bad_volume")

TICK_COLUMNS = ("seq", "exchange", "code", "datetime", "timestamp", "price", "volume")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("last_price", T.VariantType()),
        T.StructField("volume", T.VariantType()),
    ]
)


def decode_feed(feed: DataFrame, offset_minutes: int = UTC8_OFFSET_MINUTES, fields: Sequence[str] = ()) -> DataFrame:
    """Every feed row with its parsed tick fields and ``reason`` (null for ticks).

    Output keeps the feed columns and adds ``exchange, code, datetime,
    instant_us, timestamp, price, volume, is_object, stamp_ok, reason``.
    ``fields`` names more fields of the message; each is added as a ``VARIANT``.

    The work is staged in projections (parse; token parts; typed values;
    reason) so each piece is evaluated once per row however many checks
    read it.
    """
    feed_cols = [F.col(c) for c in feed.columns]
    more = [T.StructField(f, T.VariantType()) for f in fields]
    parsed = feed.select(*feed_cols, sole_object(F.col("value"), T.StructType([*MESSAGE_SCHEMA, *more])).alias("_m"))
    m = F.get("_m", F.lit(0))
    is_object = is_sole_object(F.col("value"), F.col("_m"))
    price_parts = token_parts(m["last_price"])
    volume_parts = token_parts(m["volume"])
    parts = parsed.select(
        *feed_cols,
        is_object.alias("is_object"),
        m["datetime"].alias("_stamp"),
        m["symbol"].alias("_symbol"),
        m["exchange"].alias("_exchange"),
        *[c.alias(f"_p_{k}") for k, c in price_parts.items()],
        *[c.alias(f"_v_{k}") for k, c in volume_parts.items()],
        *[m[f].alias(f) for f in fields],
    )
    ntz, stamp_ok = stamp_field(F.col("_stamp"))
    price, price_ok = price_value({k: F.col(f"_p_{k}") for k in price_parts})
    volume, volume_ok = volume_value({k: F.col(f"_v_{k}") for k in volume_parts})
    obj = F.col("is_object")
    typed = parts.select(
        *feed_cols,
        "is_object",
        F.when(obj, F.col("_exchange")).alias("exchange"),
        F.when(obj, F.col("_symbol")).alias("code"),
        F.when(obj, ntz).alias("datetime"),
        (obj & F.coalesce(stamp_ok, F.lit(False))).alias("stamp_ok"),
        F.when(obj, price).alias("price"),
        (obj & F.coalesce(price_ok, F.lit(False))).alias("_price_ok"),
        F.when(obj, volume).alias("volume"),
        (obj & F.coalesce(volume_ok, F.lit(False))).alias("_volume_ok"),
        *fields,
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(~F.col("stamp_ok"), F.lit("bad_datetime"))
        .when(~F.col("_price_ok"), F.lit("bad_price"))
        .when(~F.col("_volume_ok"), F.lit("bad_volume"))
    )
    instant = instant_us_of_wall(F.col("datetime"), offset_minutes)
    out = typed.select(
        *feed_cols, "exchange", "code", "datetime",
        instant.alias("instant_us"),
        epoch_ms_floor(instant).alias("timestamp"),
        "price", "volume", "is_object", "stamp_ok",
        reason.alias("reason"), *fields,
    )
    # Named metrics of the decode step.  Spark does not push filters through
    # an observed node, so a later ``reason IS NULL`` filter is evaluated on
    # the decoded columns instead of being inlined into (and repeating) the parse.
    return out.observe(
        f"tick_decode_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejects"),
    )


def keep_rejected_bodies(decoded: DataFrame) -> DataFrame:
    """``decoded`` without the bodies of ticks, which only rejects need later."""
    return decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def ticks_of(decoded: DataFrame, *extra: str) -> DataFrame:
    """Typed ticks (rows without a reason), tick columns plus ``extra`` ones."""
    return decoded.where(F.col("reason").isNull()).select(*TICK_COLUMNS, *extra)


def rejects_of(decoded: DataFrame, *extra: str) -> DataFrame:
    """Feed rows that cannot become ticks: ``seq, value, reason`` plus ``extra``."""
    return decoded.where(F.col("reason").isNotNull()).select("seq", "value", "reason", *extra)


def decode_ticks(feed: DataFrame, offset_minutes: int = UTC8_OFFSET_MINUTES, on_error: str = "quarantine") -> DataFrame:
    """Typed ticks of a raw feed: ``seq, exchange, code, datetime, timestamp, price, volume``.

    Rows that cannot become ticks are left to ``tick_rejects``; with ``on_error="fail"``
    the first one ends the job instead.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    decoded = decode_feed(feed, offset_minutes)
    if on_error == "fail":
        message = F.concat(F.lit("message "), F.col("seq").cast("string"), F.lit(" is no tick: "), F.col("reason"))
        decoded = decoded.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("string")))
    return ticks_of(decoded)


def tick_rejects(feed: DataFrame, offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Rejected feed rows: ``seq, value, reason``."""
    return rejects_of(decode_feed(feed, offset_minutes))


def normalize_time(feed: DataFrame, offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Rows whose body is an object with a valid stamp: wall clock, instant and epoch ms.

    Columns ``seq, datetime, instant_us, timestamp``; other fields may be bad.
    """
    return (
        decode_feed(feed, offset_minutes)
        .where(F.col("stamp_ok"))
        .select("seq", "datetime", "instant_us", "timestamp")
    )
