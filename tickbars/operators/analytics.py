"""Market analytics over ticks and bars.

Every series-ordered computation is either bounded by construction (a
window partitioned by instrument *and* day, or by label) or runs through the
block helpers of ``operators.ordered``; none sends a whole instrument's
history, let alone the whole feed, to one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars import UTC8_OFFSET_MINUTES
from tickbars.functions.keys import product_of_code
from tickbars.functions.sessions import DEFAULT_SESSIONS, in_sessions, time_us
from tickbars.functions.measures import total_volume
from tickbars.functions.times import (
    US_PER_MINUTE,
    US_PER_SECOND,
    hour_floor,
    label_of_end_us,
    minute_floor,
    ntz_from_us,
    time_of_day_us,
    wall_of_instant_us,
    wall_us,
    window_end_us,
)
from tickbars.operators.ordered import (
    fixed_blocks,
    trailing_mean,
    with_position,
    with_previous,
    with_prior_max,
)

SERIES = ("exchange", "code")
DAY_US = 24 * 3600 * US_PER_SECOND
DAY_BLOCKS = fixed_blocks(DAY_US)


def _label_us(col: str = "datetime") -> Column:
    """Microseconds of a wall-clock label since the NTZ epoch (a sortable long)."""
    return wall_us(col)


def _day_window_label(ntz: Column | str, offset_minutes: int = UTC8_OFFSET_MINUTES) -> Column:
    """Label (ending wall clock) of the epoch-aligned 1440-minute window holding a wall clock."""
    inst = wall_us(ntz) - F.lit(offset_minutes * US_PER_MINUTE)
    return label_of_end_us(window_end_us(inst, 1440), offset_minutes)


# -- bar measures ----------------------------------------------------------------------------

def vwap(bars: DataFrame) -> DataFrame:
    """Volume-weighted average price of each bar (null when its volume is 0)."""
    return bars.select(
        "exchange", "code", "datetime", "volume",
        F.when(F.col("volume") != 0, F.col("amount") / F.col("volume")).alias("vwap"),
    )


def returns(bars: DataFrame) -> DataFrame:
    """Close-to-close log return of each bar against the previous bar of its series."""
    d = bars.select(*SERIES, "datetime", "close", _label_us().alias("_t"))
    d = with_previous(d, ["close"], "prev_", by=SERIES, order="_t", blocks=DAY_BLOCKS)
    ok = F.col("prev_close").isNotNull() & (F.col("prev_close") > 0) & (F.col("close") > 0)
    return d.select(
        *SERIES, "datetime", "close", "prev_close",
        F.when(ok, F.log(F.col("close") / F.col("prev_close"))).alias("log_return"),
    )


def moving_average(bars: DataFrame, n: int = 20) -> DataFrame:
    """Mean close of each bar and up to ``n - 1`` bars before it in its series."""
    d = bars.select(*SERIES, "datetime", "close", _label_us().alias("_t"))
    d = with_position(d, "_pos", by=SERIES, order="_t", blocks=DAY_BLOCKS)
    d = trailing_mean(d, "close", "sma", "n", n, by=SERIES, position="_pos")
    return d.select(*SERIES, "datetime", F.col("sma").alias(f"sma{n}"), "n")


def realized_volatility(bars1: DataFrame, offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Square root of summed squared 1-minute log returns per series and 1440-minute window.

    The window partition is one series-day (at most 1440 bars).
    """
    d = bars1.select(*SERIES, "datetime", "close", _day_window_label("datetime", offset_minutes).alias("_day"))
    w = Window.partitionBy(*SERIES, "_day").orderBy("datetime")
    prev = F.lag("close").over(w)
    d = d.withColumn("_r", F.when((prev > 0) & (F.col("close") > 0), F.log(F.col("close") / prev)))
    return (
        d.groupBy(*SERIES, F.col("_day").alias("datetime"))
        .agg(F.count("_r").alias("n"), F.sqrt(F.sum(F.col("_r") * F.col("_r"))).alias("rv"))
        .where(F.col("n") >= 1)
    )


EWMA_BLOCK = 256


def ewma_volatility(rets: DataFrame, decay: float = 0.94, block: int = EWMA_BLOCK) -> DataFrame:
    """Exponentially weighted volatility of log returns, exactly as the recursion
    ``v1 = r1^2``, ``vt = decay * v(t-1) + (1 - decay) * rt^2``.

    The recursion is unrolled in blocks of ``block`` returns: inside a block it
    is a weighted window sum relative to the block start (weights stay within
    double range); the value carried into each block is a short fold over the
    per-block summaries of its series (one entry per ``block`` returns).
    """
    lam = float(decay)
    d = rets.where(F.col("log_return").isNotNull()).select(
        *SERIES, "datetime", "log_return", _label_us().alias("_t"))
    d = with_position(d, "_pos", by=SERIES, order="_t", blocks=DAY_BLOCKS)
    r2 = F.col("log_return") * F.col("log_return")
    d = d.withColumn("_a", F.when(F.col("_pos") == 1, r2).otherwise(F.lit(1.0 - lam) * r2))
    d = d.withColumn("_blk", ((F.col("_pos") - 1) / block).cast("bigint"))
    d = d.withColumn("_i", F.col("_pos") - 1 - F.col("_blk") * block)
    w = Window.partitionBy(*SERIES, "_blk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    scaled = F.sum(F.col("_a") * F.pow(F.lit(lam), -F.col("_i"))).over(w)
    d = d.withColumn("_local", F.pow(F.lit(lam), F.col("_i")) * scaled)
    summary = d.groupBy(*SERIES, "_blk").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("_local", "_pos").alias("_end"))
    folded = summary.groupBy(*SERIES).agg(
        F.sort_array(F.collect_list(F.struct("_blk", "_n", "_end"))).alias("_blocks"))
    carry_expr = F.aggregate(
        F.col("_blocks"),
        F.struct(F.lit(0.0).alias("v"), F.array().cast("array<struct<blk:bigint,carry:double>>").alias("out")),
        lambda acc, x: F.struct(
            (acc["v"] * F.pow(F.lit(lam), x["_n"]) + x["_end"]).alias("v"),
            F.concat(acc["out"], F.array(F.struct(x["_blk"].alias("blk"), acc["v"].alias("carry")))).alias("out"),
        ),
    )
    carries = folded.select(*SERIES, F.explode(carry_expr["out"]).alias("_c")).select(
        *[F.col(c).alias(f"_k_{c}") for c in SERIES], F.col("_c.blk").alias("_k_blk"), F.col("_c.carry").alias("_carry"))
    cond = [d[c].eqNullSafe(carries[f"_k_{c}"]) for c in SERIES] + [d["_blk"] == carries["_k_blk"]]
    j = d.join(carries, cond, "left")
    v = F.col("_local") + F.pow(F.lit(lam), F.col("_i") + 1) * F.coalesce(F.col("_carry"), F.lit(0.0))
    return j.select(*SERIES, "datetime", "log_return", F.sqrt(v).alias("ewma_vol"))


def _top(df: DataFrame, by: str, measure: Column, n: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(by).orderBy(measure.desc(), F.col("exchange").asc_nulls_last(),
                                       F.col("code").asc_nulls_last())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def top_movers(daily: DataFrame, n: int = 10) -> DataFrame:
    """Per label, the ``n`` series with the largest absolute open-to-close change."""
    d = daily.where(F.col("open") > 0).withColumn("change", F.col("close") / F.col("open") - 1)
    return _top(d, "datetime", F.abs(F.col("change")), n).select("datetime", "rank", "exchange", "code", "change")


def most_active(hourly: DataFrame, n: int = 5) -> DataFrame:
    """Per hourly label, the ``n`` series with the largest volume."""
    return _top(hourly, "datetime", F.col("volume"), n).select("datetime", "rank", "exchange", "code", "volume")


# -- tick measures ---------------------------------------------------------------------------

def latency_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delivery latency (broker hand-over minus event time, ms) percentiles per venue and hour."""
    lat = F.unix_millis(F.col("received_at")) - F.col("timestamp")
    d = ticks.select("exchange", hour_floor("datetime").alias("hour"), lat.alias("_lat"))
    q = F.percentile_approx("_lat", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("exchange", "hour").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "exchange", "hour", "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def series_count_approx(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct (exchange, code) series per wall-clock hour (HyperLogLog++)."""
    d = ticks.where(F.col("exchange").isNotNull() & F.col("code").isNotNull())
    return d.groupBy(hour_floor("datetime").alias("hour")).agg(
        F.approx_count_distinct(F.struct("exchange", "code"), rsd).alias("series_approx"))


def price_quantiles_approx(ticks: DataFrame, accuracy: int = 10_000,
                           offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Median and 95th-percentile price per series and 1440-minute window (rank error <= 1/accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return ticks.groupBy(*SERIES, _day_window_label("datetime", offset_minutes).alias("datetime")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(*SERIES, "datetime", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def heavy_hitters(ticks: DataFrame, share: float = 0.01,
                  offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Series carrying at least ``share`` of a 1440-minute window's ticks.

    Counts are exact: one map-side-combined count per (window, series), then a
    per-window total over that small table.
    """
    counts = ticks.groupBy(_day_window_label("datetime", offset_minutes).alias("datetime"), *SERIES).agg(
        F.count(F.lit(1)).alias("ticks_approx"))
    total = F.sum("ticks_approx").over(Window.partitionBy("datetime"))
    return counts.withColumn("_n", total).where(F.col("ticks_approx") >= F.lit(share) * F.col("_n")).drop("_n")


def price_spikes(ticks: DataFrame, threshold: float = 0.05, blocks=None) -> DataFrame:
    """Ticks whose price moves more than ``threshold`` from the series' previous tick (by seq)."""
    d = with_previous(ticks.select("seq", *SERIES, "datetime", "price"), ["price"], "prev_",
                      by=SERIES, order="seq", blocks=blocks)
    change = F.col("price") / F.col("prev_price") - 1
    return d.where((F.col("prev_price") > 0) & (F.abs(change) > threshold)).select(
        "seq", *SERIES, "datetime", "price", "prev_price", change.alias("change"))


def out_of_order(ticks: DataFrame, blocks=None) -> DataFrame:
    """Ticks older than the newest earlier-arriving tick of the same series."""
    d = with_prior_max(ticks.select("seq", *SERIES, "timestamp"), "timestamp", "prior_max",
                       by=SERIES, order="seq", blocks=blocks)
    return d.where(F.col("timestamp") < F.col("prior_max")).select(
        "seq", *SERIES, "timestamp", "prior_max", (F.col("prior_max") - F.col("timestamp")).alias("lag_ms"))


HOUR_US = 3600 * US_PER_SECOND


def price_snapshots(ticks: DataFrame) -> DataFrame:
    """Each series' last price as of every whole hour between its first and last tick.

    As-of lookup without a per-series scan of ticks: ticks are folded to the
    last one per (series, hour-ending), the hourly grid of each series is
    generated from its time span, and the value is carried forward over that
    grid in day blocks.
    """
    t = ticks.select(*SERIES, "seq", "price", "datetime", _label_us().alias("_w"))
    ceil_hour = F.col("_w") - F.pmod(F.col("_w"), F.lit(HOUR_US)) + F.when(
        F.pmod(F.col("_w"), F.lit(HOUR_US)) == 0, F.lit(0)).otherwise(F.lit(HOUR_US))
    last = t.groupBy(*SERIES, ceil_hour.alias("_h")).agg(
        F.max_by(F.struct("price", "datetime"), F.struct("_w", "seq")).alias("_last"))
    span = t.groupBy(*SERIES).agg(F.min("_w").alias("_lo"), F.max("_w").alias("_hi"))
    first_h = F.col("_lo") - F.pmod(F.col("_lo"), F.lit(HOUR_US)) + F.when(
        F.pmod(F.col("_lo"), F.lit(HOUR_US)) == 0, F.lit(0)).otherwise(F.lit(HOUR_US))
    last_h = F.col("_hi") - F.pmod(F.col("_hi"), F.lit(HOUR_US))
    grid = span.where(first_h <= last_h).select(
        *SERIES, F.explode(F.sequence(first_h, last_h, F.lit(HOUR_US))).alias("_h"))
    g = grid.join(last.select(*[F.col(c).alias(f"_k_{c}") for c in SERIES], F.col("_h").alias("_k_h"), "_last"),
                  [grid[c].eqNullSafe(F.col(f"_k_{c}")) for c in SERIES] + [grid["_h"] == F.col("_k_h")], "left")
    g = g.drop(*[f"_k_{c}" for c in SERIES], "_k_h")
    g = forward_fill(g, "_last", "_filled", by=SERIES, order="_h")
    return g.select(*SERIES, ntz_from_us(F.col("_h")).alias("hour"),
                    F.col("_filled.price").alias("price"), F.col("_filled.datetime").alias("tick_datetime"))


def forward_fill(df: DataFrame, value: str, out: str, by=SERIES, order: str = "_t",
                 blocks=DAY_BLOCKS) -> DataFrame:
    """``out``: the latest non-null ``value`` at or before each row (by ``order``) in its group.

    Day blocks: inside a block a window ``last(ignorenulls)``; across blocks
    the last non-null value of earlier blocks, from a per-block summary.
    """
    d = df.withColumn("_blk", blocks.of(F.col(order)))
    summary = d.where(F.col(value).isNotNull()).groupBy(*by, "_blk").agg(
        F.max_by(value, order).alias("_blast"))
    summary = summary.select(*[F.col(c).alias(f"_k_{c}") for c in by], F.col("_blk").alias("_k_blk"), "_blast")
    blocks_all = d.select(*by, "_blk").distinct()
    carry_all = blocks_all.join(
        summary, [blocks_all[c].eqNullSafe(summary[f"_k_{c}"]) for c in by] + [blocks_all["_blk"] == summary["_k_blk"]],
        "left").select(*by, "_blk", "_blast")
    wc = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry_all = carry_all.withColumn("_inherit", F.last("_blast", ignorenulls=True).over(wc)).select(
        *[F.col(c).alias(f"_k_{c}") for c in by], F.col("_blk").alias("_k_blk"), "_inherit")
    d = d.join(carry_all, [d[c].eqNullSafe(carry_all[f"_k_{c}"]) for c in by] + [d["_blk"] == carry_all["_k_blk"]],
               "left").drop(*[f"_k_{c}" for c in by], "_k_blk")
    wi = Window.partitionBy(*by, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return d.withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(wi), F.col("_inherit"))).drop(
        "_blk", "_inherit")


def calendar_spreads(bars1: DataFrame) -> DataFrame:
    """Close of the nearer minus close of the farther contract month, per product, venue and minute.

    Pairs are formed only among contracts of one product on one venue in one
    minute (a product lists a bounded number of months).
    """
    d = bars1.where(F.col("exchange").isNotNull() & F.col("code").isNotNull()).select(
        "exchange", "code", "datetime", "close", product_of_code("code").alias("product")
    ).where(F.col("product").isNotNull())
    near = d.select("exchange", "product", "datetime", F.col("code").alias("near_code"), F.col("close").alias("_nc"))
    far = d.select(F.col("exchange").alias("_e"), F.col("product").alias("_p"), F.col("datetime").alias("_d"),
                   F.col("code").alias("far_code"), F.col("close").alias("_fc"))
    j = near.join(far, (near["exchange"] == far["_e"]) & (near["product"] == far["_p"])
                  & (near["datetime"] == far["_d"]) & (near["near_code"] < far["far_code"]), "inner")
    return j.select("exchange", "product", "near_code", "far_code", "datetime",
                    (F.col("_nc") - F.col("_fc")).alias("spread"))


# -- sessions --------------------------------------------------------------------------------

def session_start(ntz: Column | str) -> Column:
    """Wall-clock start of the trading session holding a time (null outside sessions).

    Morning 09:00-11:30, afternoon 13:00-15:15, night 21:00 to 02:30 of the next
    date; a time after midnight belongs to the night session that began the
    evening before.
    """
    col = F.col(ntz) if isinstance(ntz, str) else ntz
    t = time_of_day_us(col)
    day_us = wall_us(col) - t
    start = (
        F.when((t > time_us("09:00")) & (t < time_us("11:30")), day_us + time_us("09:00"))
        .when((t > time_us("13:00")) & (t < time_us("15:15")), day_us + time_us("13:00"))
        .when((t > time_us("21:00")) & (t < time_us("23:59:59")), day_us + time_us("21:00"))
        .when((t > 0) & (t < time_us("02:30")), day_us - F.lit(DAY_US) + time_us("21:00"))
    )
    return ntz_from_us(start)


def session_summary(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and tick count per series and trading session."""
    d = ticks.where(in_sessions("datetime", DEFAULT_SESSIONS)).withColumn("session_start", session_start("datetime"))
    return d.groupBy(*SERIES, "session_start").agg(
        F.min_by("price", "seq").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "seq").alias("close"),
        total_volume().cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )


TRADING_MINUTES = (("09:00", "11:30"), ("13:00", "15:15"), ("21:00", "24:00"), ("00:00", "02:30"))


def _in_trading_minute(start_us_of_day: Column) -> Column:
    cond = None
    for lo, hi in TRADING_MINUTES:
        hi_us = 24 * 3600 * US_PER_SECOND if hi == "24:00" else time_us(hi)
        c = (start_us_of_day >= F.lit(time_us(lo))) & (start_us_of_day < F.lit(hi_us))
        cond = c if cond is None else cond | c
    return cond


def gap_filled(bars1: DataFrame) -> DataFrame:
    """One-minute bars with empty trading minutes filled by flat bars at the previous close."""
    b = bars1.select(*SERIES, "datetime", "open", "high", "low", "close", "volume", "amount",
                     _label_us().alias("_t"))
    span = b.groupBy(*SERIES).agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    # The minute grid is generated per series-day after a shuffle by day, so a
    # series spanning years is spread over many tasks, not built in one.
    day_lo = F.col("_lo") - F.pmod(F.col("_lo"), F.lit(DAY_US))
    days = span.select(*SERIES, "_lo", "_hi", F.explode(F.sequence(day_lo, F.col("_hi"), F.lit(DAY_US))).alias("_day"))
    days = days.repartition(*SERIES, "_day")
    first = F.greatest(F.col("_day"), F.col("_lo"))
    last = F.least(F.col("_day") + F.lit(DAY_US - US_PER_MINUTE), F.col("_hi"))
    first = first + F.pmod(F.col("_lo") - first, F.lit(US_PER_MINUTE))
    grid = days.where(first <= last).select(*SERIES, F.explode(F.sequence(first, last, F.lit(US_PER_MINUTE))).alias("_t"))
    start_of_day = F.pmod(F.col("_t") - F.lit(US_PER_MINUTE), F.lit(DAY_US))
    grid = grid.where(_in_trading_minute(start_of_day))
    keys = b.select(*[F.col(c).alias(f"_k_{c}") for c in SERIES], F.col("_t").alias("_k_t"))
    missing = grid.join(keys, [grid[c].eqNullSafe(keys[f"_k_{c}"]) for c in SERIES] + [grid["_t"] == keys["_k_t"]],
                        "left_anti")
    rows = b.withColumn("filled", F.lit(False)).unionByName(
        missing.select(*SERIES, "_t", F.lit(True).alias("filled")), allowMissingColumns=True)
    rows = forward_fill(rows, "close", "_prev_close", by=SERIES, order="_t")
    flat = F.col("filled")
    return rows.select(
        *SERIES,
        ntz_from_us(F.col("_t")).alias("datetime"),
        *[F.when(flat, F.col("_prev_close")).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        F.when(flat, F.lit(0)).otherwise(F.col("volume")).cast("bigint").alias("volume"),
        F.when(flat, F.lit(0.0)).otherwise(F.col("amount")).alias("amount"),
        "filled",
    )


# -- feed health -----------------------------------------------------------------------------

def arrival_hour(received_at: Column, offset_minutes: int = UTC8_OFFSET_MINUTES) -> Column:
    """Start of the UTC+8 wall-clock hour of a broker hand-over instant."""
    return hour_floor(wall_of_instant_us(F.unix_micros(received_at), offset_minutes))


def decode_error_summary(rejects: DataFrame) -> DataFrame:
    """Rejected messages per arrival hour and reason (``rejects`` carries ``received_at``)."""
    return rejects.groupBy(arrival_hour(F.col("received_at")).alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("messages"))


def feed_silences(feed: DataFrame, gap_seconds: float = 60.0, blocks=None) -> DataFrame:
    """Gaps of more than ``gap_seconds`` between consecutive distinct hand-over instants."""
    d = feed.select(F.unix_micros("received_at").alias("_us"), "received_at").where(
        F.col("_us").isNotNull()).distinct()
    d = with_previous(d, ["received_at", "_us"], "prev", by=(), order="_us", blocks=blocks)
    secs = (F.col("_us") - F.col("prev_us")) / F.lit(float(US_PER_SECOND))
    return d.where(secs > gap_seconds).select(
        F.col("prevreceived_at").alias("silence_start"), F.col("received_at").alias("silence_end"),
        secs.alias("seconds"))


def tick_rate(ticks: DataFrame) -> DataFrame:
    """Ticks and volume per venue and wall-clock minute."""
    return ticks.groupBy("exchange", minute_floor("datetime").alias("minute")).agg(
        F.count(F.lit(1)).alias("ticks"), total_volume().cast("bigint").alias("volume"))


def volume_profile(ticks: DataFrame, offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Volume and tick count at each exact price per series and 1440-minute window."""
    return ticks.groupBy(*SERIES, _day_window_label("datetime", offset_minutes).alias("datetime"), "price").agg(
        total_volume().cast("bigint").alias("volume"), F.count(F.lit(1)).alias("ticks"))


def _pair_sums(cell: pd.DataFrame) -> pd.DataFrame:
    """Sums over the shared datetimes of every pair of series of two blocks, as matrix products."""
    times, t = np.unique(cell["t"].to_numpy(), return_inverse=True)
    sides = []
    for side in ("left", "right"):
        rows = cell[side].to_numpy()
        names, s = np.unique(cell["series"].to_numpy()[rows], return_inverse=True)
        x, m = np.zeros((len(times), len(names))), np.zeros((len(times), len(names)))
        x[t[rows], s] = cell["log_return"].to_numpy(dtype=float)[rows]
        m[t[rows], s] = 1.0
        sides.append((names, x, m))
    (left, x, m), (right, y, k) = sides
    n = m.T @ k
    pairs = n > 0
    if cell["same"].iloc[0]:
        pairs &= left[:, None] < right[None, :]
    a, b = np.nonzero(pairs)
    sums = {"n": n, "sa": x.T @ k, "sb": m.T @ y, "saa": (x * x).T @ k, "sbb": m.T @ (y * y), "sab": x.T @ y}
    return pd.DataFrame({"a": left[a], "b": right[b], **{c: v[a, b] for c, v in sums.items()}}).astype({"a": "int64", "b": "int64", "n": "int64"})


def return_correlation(rets: DataFrame, min_pairs: int = 30, block_series: int = 256) -> DataFrame:
    """Pearson correlation of paired returns for every pair of series with enough shared bars.

    Series are dealt into blocks of about ``block_series``.  Each task call takes
    two blocks on one day and forms the pairwise sums of their series by matrix
    products, so its memory depends on the block size only, and pairs are never
    formed per datetime.  One aggregation adds the days up.
    """
    d = rets.where(F.col("exchange").isNotNull() & F.col("code").isNotNull() & F.col("log_return").isNotNull())
    names = d.select("exchange", "code").distinct().withColumn("series", F.xxhash64("exchange", "code"))
    blocks = max(1, -(-names.count() // block_series))
    own = F.pmod(F.xxhash64("series"), F.lit(blocks))
    rows = d.select(F.xxhash64("exchange", "code").alias("series"), wall_us("datetime").alias("t"), "log_return") \
        .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}) \
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other"), "day": F.floor(F.col("t") / DAY_US)}) \
        .select("i", "j", "day", "series", "t", "log_return", (F.col("i") == F.col("j")).alias("same"),
                (F.col("own") == F.col("i")).alias("left"), (F.col("own") == F.col("j")).alias("right"))
    schema = "a long, b long, n long, sa double, sb double, saa double, sbb double, sab double"
    partial = rows.groupBy("i", "j", "day").applyInPandas(_pair_sums, schema)
    sums = partial.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n").cast("double")
    var_a = n * F.col("saa") - F.col("sa") * F.col("sa")
    var_b = n * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    tol_a = F.lit(1e-12) * n * F.col("saa")
    tol_b = F.lit(1e-12) * n * F.col("sbb")
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(var_a * var_b)))
    good = sums.where((F.col("n") >= min_pairs) & (var_a > tol_a) & (var_b > tol_b))
    side = lambda x: names.select(F.col("series").alias(x), F.struct("exchange", "code").alias(f"name_{x}"))
    named = good.join(side("a"), "a").join(side("b"), "b").select(F.least("name_a", "name_b").alias("first"), F.greatest("name_a", "name_b").alias("second"), "n", corr.alias("corr"))
    return named.select(
        F.col("first.exchange").alias("exchange_a"), F.col("first.code").alias("code_a"),
        F.col("second.exchange").alias("exchange_b"), F.col("second.code").alias("code_b"), F.col("n").cast("bigint").alias("n"), "corr")


def _trading_minutes_per_day() -> int:
    total = 0
    for lo, hi in TRADING_MINUTES:
        hi_us = 24 * 3600 * US_PER_SECOND if hi == "24:00" else time_us(hi)
        total += (hi_us - time_us(lo)) // US_PER_MINUTE
    return total


def bar_coverage(bars1: DataFrame, offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Share of a 1440-minute window's trading minutes that have a 1-minute bar, per series.

    A completeness check of the bar job: a liquid contract should cover most
    trading minutes, and a sudden drop points at a feed or subscription gap.
    Bars outside trading minutes are not counted.
    """
    start_of_day = F.pmod(_label_us() - F.lit(US_PER_MINUTE), F.lit(DAY_US))
    per_day = _trading_minutes_per_day()
    d = bars1.where(_in_trading_minute(start_of_day)).select(
        *SERIES, _day_window_label("datetime", offset_minutes).alias("datetime"))
    return d.groupBy(*SERIES, "datetime").agg(F.count(F.lit(1)).alias("bars")).select(
        *SERIES, "datetime", "bars",
        F.lit(per_day).cast("bigint").alias("trading_minutes"),
        (F.col("bars") / F.lit(float(per_day))).alias("coverage"),
    )
