"""The live job's lateness rule, applied to a recorded feed.

The live job advances one watermark shared by all instruments: after each
tick it is the largest event time (epoch ms) seen so far, with no delay.  A
window ``[start, end)`` closes when the watermark reaches ``end - 1 ms``; a
tick arriving after that is dropped from that window only -- it can miss its
1-minute bar and still reach its 5-minute bar.

On a recorded feed a tick's watermark is the largest ``timestamp`` among
ticks with a lower ``seq``.  That running maximum is computed in seq blocks
(see ``operators.ordered``), never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars import UTC8_OFFSET_MINUTES
from tickbars.functions.measures import total_volume
from tickbars.functions.times import US_PER_MINUTE, hour_floor, label_of_end_us, wall_us, window_end_us
from tickbars.operators import bars as B
from tickbars.operators.ordered import Blocks, with_prior_max


def with_watermark(ticks: DataFrame, blocks: Blocks | None = None, seen_ms: int | None = None) -> DataFrame:
    """Add ``watermark``: the largest ``timestamp`` of any earlier-arriving tick.

    ``seen_ms`` is the largest one of ticks that arrived before all of ``ticks``.
    """
    marked = with_prior_max(ticks, "timestamp", "watermark", by=(), order="seq", blocks=blocks)
    return marked if seen_ms is None else marked.withColumn("watermark", F.greatest("watermark", F.lit(seen_ms)))


def windowed_ticks(ticks_wm: DataFrame, lengths: Sequence[int], offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Ticks with their ``watermark``, once per length, with the window's end and whether they are late for it."""
    lengths = B.check_lengths(lengths)
    d = ticks_wm.withColumn("_inst", wall_us("datetime") - F.lit(offset_minutes * US_PER_MINUTE))
    d = d.select("*", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("frequence"))
    d = d.withColumn("end_us", window_end_us(F.col("_inst"), F.col("frequence")))
    end_ms = (F.col("end_us") / 1000).cast("bigint")
    return d.withColumn("late", F.coalesce(F.col("watermark") >= end_ms - 1, F.lit(False)))


def late_flags(ticks: DataFrame, lengths: Sequence[int] = B.BASE_LENGTHS,
               offset_minutes: int = UTC8_OFFSET_MINUTES, blocks: Blocks | None = None) -> DataFrame:
    """One row per tick and length: its window label, watermark and whether it is late."""
    d = windowed_ticks(with_watermark(ticks, blocks), lengths, offset_minutes)
    return d.select(
        "seq", "exchange", "code",
        F.col("frequence").cast("int").alias("frequence"),
        label_of_end_us(F.col("end_us"), offset_minutes).alias("datetime"),
        "watermark", "late",
    )


def on_time_state(ticks: DataFrame, lengths: Sequence[int] = B.BASE_LENGTHS,
                  offset_minutes: int = UTC8_OFFSET_MINUTES, blocks: Blocks | None = None,
                  seen_ms: int | None = None) -> DataFrame:
    """Bar state per length from the ticks that were on time for that window; ``seen_ms`` as in ``with_watermark``."""
    d = windowed_ticks(with_watermark(ticks, blocks, seen_ms), lengths, offset_minutes).where(~F.col("late"))
    return B.fold_points(d)


def late_dropped_bars(ticks: DataFrame, lengths: Sequence[int] = B.BASE_LENGTHS,
                      clock_ms: int | None = None, offset_minutes: int = UTC8_OFFSET_MINUTES,
                      blocks: Blocks | None = None) -> DataFrame:
    """Bars as the live job emits them: each tick left out of windows it is late for."""
    return B.finish(on_time_state(ticks, lengths, offset_minutes, blocks), clock_ms, offset_minutes)


def late_rule_all_interval_bars(ticks: DataFrame, clock_ms: int | None = None,
                                offset_minutes: int = UTC8_OFFSET_MINUTES,
                                blocks: Blocks | None = None) -> DataFrame:
    """The five series the live job emits: late ticks dropped from 1/5-minute bars,
    15/30/60-minute bars cascaded from the remaining 5-minute bars."""
    state = on_time_state(ticks, B.BASE_LENGTHS, offset_minutes, blocks)
    plan = {1: (1,), 5: (5, *B.CASCADE_LENGTHS)}
    return B.finish(B.pick(B.rollup_state(state, plan), B.CASCADE_LENGTHS), clock_ms, offset_minutes)


def late_tick_summary(ticks: DataFrame, lengths: Sequence[int] = B.BASE_LENGTHS,
                      offset_minutes: int = UTC8_OFFSET_MINUTES, blocks: Blocks | None = None) -> DataFrame:
    """Late ticks and their volume per length and wall-clock hour of the tick."""
    d = windowed_ticks(with_watermark(ticks, blocks), lengths, offset_minutes).where(F.col("late"))
    return d.groupBy(F.col("frequence").cast("int").alias("frequence"),
                     hour_floor("datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("late"),
        total_volume().cast("bigint").alias("late_volume"),
    )
