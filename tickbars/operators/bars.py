"""Candlestick bars: one fold over ticks, then roll-ups over bars.

A *bar* is one row per ``(exchange, code, frequence, datetime)`` with the
first, highest, lowest and last price, the summed volume and the summed
``price * volume`` (``amount``).  Windows are epoch aligned ``[start, start+L)``
on the instant and labelled by their end shown as a UTC+8 wall clock.

Open and close follow arrival order (``seq``), never event time, so a
late tick can still open a bar.  ``exchange`` and ``code`` are grouped as
values, a null being a value of its own.

Plan shape.  Ticks are folded once, into the shortest bars requested, with
map-side partial aggregation, so the tick-level shuffle carries one row per
(instrument, window) per task instead of one per tick.  A bar keeps the
arrival positions of its first and last tick and an exact decimal amount, so
longer *true* candles merge from bars without rereading ticks and equal a
direct fold.  Every longer series -- true candles and the live job's cascade
alike -- then comes out of a single roll-up aggregation over those bars, so
the feed is scanned and decoded once and bars are shuffled once more.

``amount`` is summed as ``decimal(38,6)`` (prices rounded to six decimals)
so it does not depend on summation order; a bar whose prices do not fit
falls back to the double sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars import UTC8_OFFSET_MINUTES
from tickbars.functions.measures import AMOUNT_TYPE, exact_amount, fold_measures, rolled_up_volume
from tickbars.functions.times import (
    US_PER_MINUTE,
    emission_ms,
    label_of_end_us,
    wall_us,
    window_end_us,
)

BAR_COLUMNS = (
    "exchange", "code", "frequence", "datetime", "open", "high", "low", "close",
    "volume", "amount", "timestamp",
)
SERIES = ("exchange", "code")
BASE_LENGTHS = (1, 5)
CASCADE_LENGTHS = (15, 30, 60)
ALL_LENGTHS = (1, 5, 15, 30, 60)


def check_lengths(lengths: Sequence[int] | None) -> tuple[int, ...]:
    """Validate a list of window lengths in whole minutes."""
    if lengths is None:
        raise ValueError("window lengths must be a non-empty list of positive whole minutes")
    out = tuple(lengths)
    if not out:
        raise ValueError("window lengths must be a non-empty list of positive whole minutes")
    for length in out:
        if isinstance(length, bool) or not isinstance(length, int) or length <= 0:
            raise ValueError(f"window length must be a positive whole number of minutes: {length!r}")
    return tuple(sorted(set(out)))


def _instant_us(ticks: DataFrame, offset_minutes: int) -> Column:
    if "instant_us" in ticks.columns:
        return F.col("instant_us")
    return wall_us("datetime") - F.lit(offset_minutes * US_PER_MINUTE)


def fold_points(points: DataFrame) -> DataFrame:
    """Fold points ``(exchange, code, frequence, end_us, seq, price, volume)`` into bar state."""
    return fold_by(points, [*SERIES, "frequence", "end_us"])


def fold_by(points: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Fold points ``(price, volume, seq)`` into bar state per group."""
    return points.groupBy(*keys).agg(
        *fold_measures("price", "seq"),
        F.min("seq").alias("open_seq"),
        F.max("seq").alias("close_seq"),
    )


def amount_of_state() -> Column:
    """The amount of bar state: the exact sum where every part of it is exact."""
    exact = (F.col("amount_bad") == 0) & F.col("amount_dec").isNotNull()
    return F.when(exact, F.col("amount_dec").cast("double")).otherwise(F.col("amount_dbl"))


def finish(state: DataFrame, clock_ms: int | Column | None = None,
           offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Public bar columns from bar state: label, amount and emission time."""
    return state.select(
        "exchange",
        "code",
        F.col("frequence").cast("int").alias("frequence"),
        label_of_end_us(F.col("end_us"), offset_minutes).alias("datetime"),
        "open",
        "high",
        "low",
        "close",
        F.col("volume").cast("bigint").alias("volume"),
        amount_of_state().alias("amount"),
        emission_ms(clock_ms).alias("timestamp"),
    )


def tick_state(ticks: DataFrame, lengths: Sequence[int] = (1,),
               offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Fold ticks into bar state for each length (one pass, one shuffle)."""
    lengths = check_lengths(lengths)
    inst = _instant_us(ticks, offset_minutes)
    points = ticks.select(*SERIES, "seq", "price", "volume", inst.alias("_t"))
    if len(lengths) == 1:
        freq = F.lit(lengths[0])
    else:
        freq = F.explode(F.array(*[F.lit(n) for n in lengths]))
    points = points.select("*", freq.alias("frequence"))
    points = points.withColumn("end_us", window_end_us(F.col("_t"), F.col("frequence")))
    return fold_by(points, [*SERIES, "frequence", "end_us"])


def _targets(plan: dict[int, Sequence[int]]) -> Column:
    """Target lengths per input row, chosen by the row's own length."""
    expr = None
    for source, targets in plan.items():
        arr = F.array(*[F.lit(int(n)) for n in targets])
        cond = F.col("frequence") == source
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def check_rollup_plan(plan: dict[int, Sequence[int]]) -> None:
    """Each input length must divide every target it feeds."""
    if not plan:
        raise ValueError("roll-up plan must not be empty")
    for source, targets in plan.items():
        check_lengths([source])
        for target in check_lengths(targets):
            if target % source:
                raise ValueError(f"{source}-minute bars cannot roll up into {target}-minute bars")


def rollup_state(state: DataFrame, plan: dict[int, Sequence[int]]) -> DataFrame:
    """One aggregation that rolls bar state up to longer windows, two ways at once.

    ``plan`` maps an input length to the target lengths its bars feed; a bar
    may feed its own length, which passes it through unchanged.  Every output
    group carries both kinds of measures:

    * ``m_*`` -- the true candle: an exact merge of the input candles, open and
      close taken by arrival position;
    * ``c_*`` -- the live job's cascade: each input bar is one tick priced at
      its close, timed 1 ms before its end and ordered by its end.

    A bar is placed in the target window holding the instant 1 ms before its
    end, as the live job times it.  For bars aligned to their own length,
    which divides every target (``check_rollup_plan``), that is the window
    holding the whole bar; a stored bar with an unaligned label still lands
    where the live job would put it.
    """
    check_rollup_plan(plan)
    point = F.col("end_us") - F.lit(1000)
    rows = state.select("*", point.alias("_t"), F.explode(_targets(plan)).alias("_len"))
    rows = rows.withColumn("_end", window_end_us(F.col("_t"), F.col("_len")))
    close_amount = exact_amount("close")
    return rows.groupBy(*SERIES, F.col("_len").alias("frequence"), F.col("_end").alias("end_us")).agg(
        F.min_by("open", "open_seq").alias("m_open"),
        F.max("high").alias("m_high"),
        F.min("low").alias("m_low"),
        F.max_by("close", "close_seq").alias("m_close"),
        F.try_sum("amount_dec").alias("m_amount_dec"),
        F.sum("amount_dbl").alias("m_amount_dbl"),
        (F.sum("amount_bad") + F.count_if(F.col("amount_dec").isNull())).alias("m_amount_bad"),
        F.min("open_seq").alias("open_seq"),
        F.max("close_seq").alias("close_seq"),
        rolled_up_volume().alias("volume"),
        F.min_by("close", "end_us").alias("c_open"),
        F.max("close").alias("c_high"),
        F.min("close").alias("c_low"),
        F.max_by("close", "end_us").alias("c_close"),
        F.try_sum(close_amount).alias("c_amount_dec"),
        F.when(F.count_if(F.col("volume").isNull()) == 0, F.sum(F.col("close") * F.col("volume"))).alias("c_amount_dbl"),
        F.count_if(close_amount.isNull()).alias("c_amount_bad"),
    )


def pick(rolled: DataFrame, cascade_lengths: Sequence[int] = ()) -> DataFrame:
    """Bar state from a roll-up: cascade measures for ``cascade_lengths``, true candles otherwise."""
    if cascade_lengths:
        cascaded = F.col("frequence").isin(*[int(n) for n in cascade_lengths])
    else:
        cascaded = F.lit(False)

    def choose(name: str) -> Column:
        return F.when(cascaded, F.col(f"c_{name}")).otherwise(F.col(f"m_{name}")).alias(name)

    return rolled.select(
        *SERIES, "frequence", "end_us",
        *[choose(n) for n in ("open", "high", "low", "close")],
        "volume",
        *[choose(n) for n in ("amount_dec", "amount_dbl", "amount_bad")],
        "open_seq", "close_seq",
    )


def merge_state(state: DataFrame, source: int, lengths: Sequence[int]) -> DataFrame:
    """Roll ``source``-minute bar state up to true candles of ``lengths``."""
    return pick(rollup_state(state, {source: check_lengths(lengths)}))


def cascade_state(state: DataFrame, source: int = 5,
                  lengths: Sequence[int] = CASCADE_LENGTHS) -> DataFrame:
    """The live job's roll-up of ``source``-minute bar state to ``lengths``.

    Open/close are the closes of the earliest/latest input bars, high/low the
    extremes of closes, amount the sum of close x volume.  All lengths read
    the same input bars, never each other.
    """
    lengths = check_lengths(lengths)
    return pick(rollup_state(state, {source: lengths}), lengths)


def build_bars(ticks: DataFrame, lengths: Sequence[int] = (1,), clock_ms: int | None = None,
               offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """True candles straight from ticks for each length (one scan, one shuffle)."""
    return finish(tick_state(ticks, lengths, offset_minutes), clock_ms, offset_minutes)


def state_of_bars(bars: DataFrame, offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Bar state from finished bars (public columns), for the cascade.

    Finished bars no longer know their ticks' arrival positions, so only the
    cascade (which orders bars by their end) can read this state.
    """
    return bars.select(
        *SERIES,
        "frequence",
        (wall_us("datetime") - F.lit(offset_minutes * US_PER_MINUTE)).alias("end_us"),
        "open", "high", "low", "close", "volume",
        F.lit(None).cast(AMOUNT_TYPE).alias("amount_dec"),
        F.col("amount").alias("amount_dbl"),
        F.lit(1).cast("bigint").alias("amount_bad"),
        F.lit(None).cast("bigint").alias("open_seq"),
        F.lit(None).cast("bigint").alias("close_seq"),
    )


def cascade_bars(bars5: DataFrame, lengths: Sequence[int] = CASCADE_LENGTHS,
                 clock_ms: int | None = None,
                 offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Roll finished 5-minute bars (public columns) up as the live job does."""
    state = state_of_bars(bars5, offset_minutes)
    return finish(cascade_state(state, 5, lengths), clock_ms, offset_minutes)


def all_interval_state(ticks: DataFrame, offset_minutes: int = UTC8_OFFSET_MINUTES,
                       base_lengths: Sequence[int] = BASE_LENGTHS, cascade_from: int = 5,
                       cascade_lengths: Sequence[int] = CASCADE_LENGTHS) -> DataFrame:
    """State of the job's five series: 1/5-minute candles and the cascade from 5.

    Two aggregations in a chain over one scan: ticks fold into 1 and 5-minute
    bars (map-side partial aggregation, one shuffle of partial bars), then one
    roll-up passes those bars through and cascades the 5-minute ones.
    """
    base = check_lengths(base_lengths)
    if cascade_from not in base:
        raise ValueError("the cascade source length must be one of the base lengths")
    cascade = check_lengths(cascade_lengths)
    state = tick_state(ticks, base, offset_minutes)
    plan = {n: (n,) for n in base}
    plan[cascade_from] = (cascade_from, *cascade)
    return pick(rollup_state(state, plan), cascade)


def all_interval_bars(ticks: DataFrame, clock_ms: int | None = None,
                      offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """The job's five bar series: 1 and 5-minute candles, 15/30/60 cascaded from 5."""
    return finish(all_interval_state(ticks, offset_minutes), clock_ms, offset_minutes)


def multi_interval_bars(ticks: DataFrame, lengths: Sequence[int] = ALL_LENGTHS,
                        clock_ms: int | None = None,
                        offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """True candles at every requested length, all built from the ticks.

    When the shortest length divides every other, ticks fold once into the
    shortest bars and one roll-up merges them exactly into the others;
    otherwise every length is folded from ticks in one exploded pass.
    """
    lengths = check_lengths(lengths)
    base = lengths[0]
    if len(lengths) == 1 or any(n % base for n in lengths):
        return build_bars(ticks, lengths, clock_ms, offset_minutes)
    state = tick_state(ticks, (base,), offset_minutes)
    return finish(merge_state(state, base, lengths), clock_ms, offset_minutes)


def bars_from_finer(bars: DataFrame, lengths: Sequence[int] = (5, 15, 30, 60),
                    clock_ms: int | None = None,
                    offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Roll finished bars (public columns) up to longer candles without ticks.

    Open is the open of the earliest input bar and close the close of the
    latest (by label); high/low are extremes, volume and amount are sums.
    """
    lengths = check_lengths(lengths)
    freq = F.explode(F.array(*[F.lit(n) for n in lengths])) if len(lengths) > 1 else F.lit(lengths[0])
    end = wall_us("datetime") - F.lit(offset_minutes * US_PER_MINUTE)
    start = end - F.col("frequence").cast("bigint") * F.lit(US_PER_MINUTE)
    rows = bars.select(*SERIES, "open", "high", "low", "close", "volume", "amount",
                       end.alias("_end"), start.alias("_t"), freq.alias("_len"))
    rows = rows.withColumn("end_us", window_end_us(F.col("_t"), F.col("_len")))
    state = rows.groupBy(*SERIES, F.col("_len").alias("frequence"), "end_us").agg(
        F.min_by("open", "_end").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_end").alias("close"),
        rolled_up_volume().alias("volume"),
        F.try_sum(F.col("amount").try_cast("decimal(38,10)")).alias("amount_dec"),
        F.sum("amount").alias("amount_dbl"),
        F.count_if(F.col("amount").try_cast("decimal(38,10)").isNull()).alias("amount_bad"),
    )
    return state.select(
        *SERIES,
        F.col("frequence").cast("int").alias("frequence"),
        label_of_end_us(F.col("end_us"), offset_minutes).alias("datetime"),
        "open", "high", "low", "close",
        F.col("volume").cast("bigint").alias("volume"),
        amount_of_state().alias("amount"),
        emission_ms(clock_ms).alias("timestamp"),
    )
