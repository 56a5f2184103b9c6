"""Reports on what the bar job stored, missed and would lose, and on turnover by product."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars import UTC8_OFFSET_MINUTES
from tickbars.functions.calendar import TradingCalendar
from tickbars.functions.keys import series_key
from tickbars.functions.measures import total_volume
from tickbars.functions.times import US_PER_MINUTE, wall_us, window_end_us
from tickbars.operators import bars as B
from tickbars.operators.delivery import NATURAL_KEY
from tickbars.operators.late import windowed_ticks, with_watermark
from tickbars.operators.ordered import Blocks, fixed_blocks, with_previous
from tickbars.operators.store import label_wall

MEASURES = ("open", "high", "low", "close", "volume", "amount")
DAY_MINUTES = 1440


# -- corrections -----------------------------------------------------------------------------

def bar_changes(right: DataFrame, held: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Bars of ``right`` that ``held`` lacks (``status`` missing) or has with other values (changed).

    Keys and values are compared with nulls equal to each other; amounts may differ by
    ``tolerance`` of the larger one.  ``apply_changes`` puts the result into ``held``.
    """
    old = held.select(*[F.col(k).alias(f"_{k}") for k in NATURAL_KEY], F.struct(*MEASURES).alias("_held"))
    same_key = reduce(Column.__and__, [right[k].eqNullSafe(old[f"_{k}"]) for k in NATURAL_KEY])
    amount, before = F.col("amount"), F.col("_held.amount")
    same_amount = amount.eqNullSafe(before) | F.coalesce(F.abs(amount - before) <= tolerance * F.greatest(F.abs(amount), F.abs(before)), F.lit(False))
    same = reduce(Column.__and__, [F.col(m).eqNullSafe(F.col(f"_held.{m}")) for m in MEASURES[:-1]], same_amount)
    status = F.when(F.col("_held").isNull(), "missing").when(~same, "changed")
    return right.join(old, same_key, "left").select(*NATURAL_KEY, *MEASURES, status.alias("status")).where("status is not null")


def apply_changes(held: DataFrame, changes: DataFrame) -> DataFrame:
    """``held`` with the bars of ``changes`` in place of its own or added."""
    same_key = reduce(Column.__and__, [held[k].eqNullSafe(changes[k]) for k in NATURAL_KEY])
    columns = [*NATURAL_KEY, *MEASURES]
    return held.join(changes, same_key, "left_anti").select(*columns).unionByName(changes.select(*columns))


# -- completeness ----------------------------------------------------------------------------

def store_gaps(store: DataFrame, minutes: int = 5) -> DataFrame:
    """Trading windows without a stored bar between two neighbouring bars of a series.

    ``gap_start`` and ``gap_end`` are the labels of the first and last missing window.
    Documents of another length, or whose label ends no trading window, play no part.
    """
    calendar = TradingCalendar(minutes)
    numbers = store.where(F.col("frequence") == minutes).select(*B.SERIES, calendar.number(label_wall("datetime")).alias("n")).where("n is not null").distinct()
    month = fixed_blocks(30 * calendar.windows_a_day())
    d = with_previous(numbers, ["n"], "before_", by=B.SERIES, order="n", blocks=month).where("n - before_n > 1")
    return d.select(*B.SERIES, calendar.label(F.col("before_n") + 1).alias("gap_start"), calendar.label(F.col("n") - 1).alias("gap_end"),
                    (F.col("n") - F.col("before_n") - 1).alias("missing"))


# -- turnover --------------------------------------------------------------------------------

def described(bars: DataFrame, info: DataFrame, *columns: str) -> DataFrame:
    """Bars with ``columns`` of the catalog entry whose key is exactly the series' own; nulls without one."""
    entry = info.groupBy("key").agg(F.min(F.struct(*columns)).alias("_entry"))
    return bars.withColumn("key", series_key("exchange", "code")).join(entry, "key", "left").select(*bars.columns, *[F.col(f"_entry.{c}").alias(c) for c in columns])


def turnover(daily: DataFrame, info: DataFrame) -> DataFrame:
    """Money turned over per day at three levels: product, venue and market.

    All levels come from one aggregation; its grouping number tells them apart, so a
    venue or product that is null in the data stays a group of its own.
    """
    d = described(daily, info, "product", "multiplier").select("datetime", "exchange", "product", "volume", (F.col("amount") * F.col("multiplier")).alias("money"), "multiplier")
    day, venue, product = (F.col(c) for c in ("datetime", "exchange", "product"))
    level = F.when(F.grouping_id() == 0, "product").when(F.grouping_id() == 1, "venue").otherwise("market")
    return d.groupingSets([[day, venue, product], [day, venue], [day]], day, venue, product).agg(
        level.alias("level"), F.count(F.lit(1)).alias("contracts"), total_volume().cast("bigint").alias("volume"),
        F.coalesce(F.sum("money"), F.lit(0.0)).alias("turnover"), F.count_if(F.col("multiplier").isNull()).alias("unpriced"),
    ).select("datetime", "level", "exchange", "product", "contracts", "volume", "turnover", "unpriced")


def main_contracts(bars5: DataFrame, info: DataFrame, offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Per venue, product and 1440-minute window, the bars of the contract with the largest volume in it.

    Ties go to the smaller code.  One exchange by venue, product and day serves both
    the contracts' totals and the choice; a partition holds one product's bars of a day.
    """
    start = wall_us("datetime") - F.lit((offset_minutes + 5) * US_PER_MINUTE)
    d = described(bars5, info, "product").where("product is not null").withColumn("_day", window_end_us(start, DAY_MINUTES))
    group = ["exchange", "product", "_day"]
    traded = F.sum(F.col("volume").cast("decimal(38,0)")).over(Window.partitionBy(*group, "code"))
    d = d.repartition(*group).withColumn("_traded", F.coalesce(traded, F.lit(0)))
    main = F.min(F.struct((-F.col("_traded")).alias("t"), "code")).over(Window.partitionBy(*group))
    return d.withColumn("_main", main["code"]).where("code = _main").select("exchange", "product", "datetime", "code", *MEASURES)


# -- the price of a watermark ----------------------------------------------------------------

DELAYS = (0, 1, 5, 30, 60, 300, 3600)


def watermark_delay_costs(ticks: DataFrame, delays: Sequence[int] = DELAYS, lengths: Sequence[int] = B.BASE_LENGTHS, blocks: Blocks | None = None) -> DataFrame:
    """What the live job would drop per bar length if its watermark ran ``delay`` seconds behind.

    How far the watermark is past its window decides for all delays at once whether a
    tick is late, so ticks are folded into bars once, with one count for each delay.
    """
    delays = sorted(set(delays))
    past = F.col("watermark") - (F.col("end_us") / 1000).cast("bigint") + 1
    rows = windowed_ticks(with_watermark(ticks, blocks), lengths).withColumn("past", F.coalesce(past, F.lit(-1)))
    late = lambda d: F.col("past") >= d * 1000
    per_bar = rows.groupBy(*B.SERIES, "frequence", "end_us").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(late(d)).alias(f"late{d}") for d in delays], *[F.coalesce(F.try_sum(F.when(late(d), F.col("volume"))), F.lit(0)).alias(f"volume{d}") for d in delays])
    costs = [F.struct(F.lit(d).alias("delay"), F.sum(f"late{d}").alias("late"), F.sum(f"volume{d}").alias("late_volume"),
                      F.count_if((F.col(f"late{d}") > 0) & (F.col(f"late{d}") < F.col("n"))).alias("bars_changed"), F.count_if(F.col(f"late{d}") == F.col("n")).alias("bars_lost")) for d in delays]
    found = per_bar.groupBy("frequence").agg(F.array(*costs).alias("costs")).select("frequence", F.inline("costs"))
    # a feed without ticks costs nothing at any delay
    grid = ticks.sparkSession.createDataFrame([(n, d) for n in B.check_lengths(lengths) for d in delays], "frequence int, delay int")
    return grid.join(found, ["frequence", "delay"], "left").na.fill(0)


# -- trading days ----------------------------------------------------------------------------

def trading_day(field: Column) -> Column:
    """Date of a message's ``trading_day``: a text of eight digits that names a real date, or null."""
    text = F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.regexp_replace(text, "^(....)(..)(..)$", "$1-$2-$3").try_cast("date"))


def bars_by_trading_day(ticks: DataFrame) -> DataFrame:
    """One bar per series and ``trading_day``, whatever the ticks' own times."""
    return B.fold_by(ticks, [*B.SERIES, "trading_day"]).select(*B.SERIES, "trading_day", "open", "high", "low", "close", F.col("volume").cast("bigint").alias("volume"), B.amount_of_state().alias("amount"))


# -- strategies ------------------------------------------------------------------------------

def crossover_backtest(bars: DataFrame, short: int = 5, long: int = 20) -> DataFrame:
    """Trades, profit and worst loss of holding each series long or short by two moving averages.

    Bars of one series grow with the calendar only, so each is walked in one window.
    """
    order = Window.partitionBy(*B.SERIES).orderBy("datetime")
    mean = lambda n: F.avg("close").over(order.rowsBetween(1 - n, 0))
    d = bars.where("close > 0").select(*B.SERIES, "datetime", "close", mean(short).alias("a"), mean(long).alias("b"), F.row_number().over(order).alias("i"), F.lead("close").over(order).alias("after"))
    apart = F.abs(F.col("a") - F.col("b")) > 1e-9 * F.greatest("a", "b")
    d = d.withColumn("held", F.when((F.col("i") >= long) & apart & F.col("after").isNotNull(), F.signum(F.col("a") - F.col("b"))).otherwise(0.0))
    d = d.withColumns({"gain": F.coalesce(F.col("held") * (F.col("after") - F.col("close")), F.lit(0.0)), "change": F.col("after").isNotNull() & (F.col("held") != F.coalesce(F.lag("held").over(order), F.lit(0.0)))})
    d = d.withColumn("profit", F.sum("gain").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    best = F.greatest(F.max("profit").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0))
    return d.withColumn("fall", best - F.col("profit")).groupBy(*B.SERIES).agg(
        F.count(F.lit(1)).alias("bars"), F.count_if("change").alias("trades"), F.round(F.sum("gain"), 6).alias("profit"), F.round(F.max("fall"), 6).alias("drawdown"))
