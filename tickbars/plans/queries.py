"""Named queries over a directory of the job's tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; none
collects.  ``data_dir`` holds ``tick_feed.parquet``, ``instrument_catalog.parquet``
and ``bar_store.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.measures import total_volume
from tickbars.functions.times import label_of_end_us
from tickbars.operators import analytics as A
from tickbars.operators import bars as B
from tickbars.operators import delivery as D
from tickbars.operators import reports as R
from tickbars.operators import store as S
from tickbars.operators import universe as U
from tickbars.operators.decode import TICK_COLUMNS, decode_feed, normalize_time, rejects_of, ticks_of
from tickbars.operators.late import late_dropped_bars, late_flags, late_rule_all_interval_bars, late_tick_summary
from tickbars.operators.ordered import plan_blocks
from tickbars.operators.ticks import first_copies, redelivered_messages, trading_hours
from tickbars.operators.volume_bars import volume_bars as bars_of_volume
from tickbars.plans import inputs
from tickbars.plans import jobs as J
from tickbars.plans.workspace import job_clock_ms, run_dir
from tickbars.sources import read_feed, table_path


# -- scans ---------------------------------------------------------------------------------

def tick_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed with its declared schema: arrival position and body, untouched."""
    return inputs.feed(spark, data_dir).select("seq", "value")


def instrument_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog keys exactly as stored."""
    return U.catalog_keys(inputs.catalog(spark, data_dir))


# -- decoding ------------------------------------------------------------------------------

def tick_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks of every decodable feed row."""
    return inputs.ticks(spark, data_dir)


def tick_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that cannot become ticks, with the first reason."""
    return rejects_of(inputs.decoded(spark, data_dir))


def tick_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall clock, epoch micros and epoch ms of every valid stamp."""
    return normalize_time(inputs.feed(spark, data_dir))


def trading_hours_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks strictly inside the trading sessions."""
    return trading_hours(inputs.ticks(spark, data_dir))


def tick_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with broker redeliveries removed (first copy of each body kept)."""
    return first_copies(inputs.ticks(spark, data_dir, "value"))


def redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies the broker delivered more than once."""
    return redelivered_messages(inputs.feed(spark, data_dir))


# -- instruments ---------------------------------------------------------------------------

def instrument_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price series in the feed with their catalog-style key and tick count."""
    return U.instrument_keys(inputs.ticks(spark, data_dir))


def instrument_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscribed codes derived from the catalog keys."""
    return U.universe(inputs.catalog(spark, data_dir))


def subscribed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks whose routing key is a listed code."""
    codes = U.universe(inputs.catalog(spark, data_dir))
    return U.subscribe(inputs.ticks(spark, data_dir, "routing_key"), codes).select(*TICK_COLUMNS)


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog keys that yield no instrument code."""
    return U.catalog_rejects(inputs.catalog(spark, data_dir))


def venue_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that more than one catalog key yields."""
    return U.venue_code_conflicts(inputs.catalog(spark, data_dir))


def symbol_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick codes that miss the catalog only by case, width, spacing or ``_``."""
    codes = U.universe(inputs.catalog(spark, data_dir))
    return U.symbol_anomalies(inputs.ticks(spark, data_dir), codes)


def catalog_info_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed instrument descriptors per catalog key."""
    return U.catalog_info(inputs.catalog(spark, data_dir))


def listing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed code: ticks routed to it, their volume and first/last stamp."""
    codes = U.universe(inputs.catalog(spark, data_dir))
    ticks = inputs.ticks(spark, data_dir, "routing_key")
    per_key = ticks.groupBy("routing_key").agg(
        F.count(F.lit(1)).alias("ticks"),
        total_volume().alias("volume"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )
    joined = codes.join(per_key, codes["code"] == per_key["routing_key"], "left")
    return joined.select(
        "code",
        F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"),
        F.coalesce("volume", F.lit(0)).cast("bigint").alias("volume"),
        "first_datetime",
        "last_datetime",
    )


def unlisted_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages per routing key that matches no listed code."""
    codes = U.universe(inputs.catalog(spark, data_dir))
    decoded = inputs.decoded(spark, data_dir)
    unlisted = U.unsubscribed(decoded, codes)
    return unlisted.groupBy("routing_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("decodable"),
    )


# -- bars ----------------------------------------------------------------------------------

def bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candles per instrument, labelled by window end."""
    return B.build_bars(inputs.ticks(spark, data_dir), (1,))


def bars_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute candles per instrument straight from the ticks."""
    return B.build_bars(inputs.ticks(spark, data_dir), (5,))


def bars_multi_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """True candles at 1, 5, 15, 30 and 60 minutes from one pass over the ticks."""
    return B.multi_interval_bars(inputs.ticks(spark, data_dir), B.ALL_LENGTHS)


def bars_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """15, 30 and 60-minute bars rolled up from 5-minute closes."""
    return B.cascade_bars(bars_5m(spark, data_dir))


def bars_all_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's five series: 1/5-minute candles and the 15/30/60 cascade."""
    return B.all_interval_bars(inputs.ticks(spark, data_dir))


def bars_from_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """5, 15, 30 and 60-minute candles rolled up from one-minute bars."""
    return B.bars_from_finer(bars_1m(spark, data_dir), (5, 15, 30, 60))


def bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per instrument per epoch-aligned 1440-minute window."""
    return B.build_bars(inputs.ticks(spark, data_dir), (1440,))


def bars_trading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five series built only from ticks inside trading sessions."""
    return B.all_interval_bars(trading_hours(inputs.ticks(spark, data_dir)))


def bars_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five series built after dropping broker redeliveries."""
    return B.all_interval_bars(first_copies(inputs.ticks(spark, data_dir, "value")))


def true_vs_cascade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascaded 15/30/60-minute bars beside the true candles of the same windows.

    One roll-up aggregation computes both kinds of measures per window, so no
    join is needed.
    """
    state5 = B.tick_state(inputs.ticks(spark, data_dir), (5,))
    rolled = B.rollup_state(state5, {5: B.CASCADE_LENGTHS})
    true_amount = F.when((F.col("m_amount_bad") == 0) & F.col("m_amount_dec").isNotNull(),
                         F.col("m_amount_dec").cast("double")).otherwise(F.col("m_amount_dbl"))
    cascade_amount = F.when((F.col("c_amount_bad") == 0) & F.col("c_amount_dec").isNotNull(),
                            F.col("c_amount_dec").cast("double")).otherwise(F.col("c_amount_dbl"))
    out = rolled.select(
        "exchange", "code", F.col("frequence").cast("int").alias("frequence"),
        label_of_end_us(F.col("end_us")).alias("datetime"),
        F.col("c_open").alias("open_cascade"), F.col("m_open").alias("open_true"),
        F.col("c_high").alias("high_cascade"), F.col("m_high").alias("high_true"),
        F.col("c_low").alias("low_cascade"), F.col("m_low").alias("low_true"),
        cascade_amount.alias("amount_cascade"), true_amount.alias("amount_true"),
    )
    amount_differs = F.abs(F.col("amount_cascade") - F.col("amount_true")) > F.lit(1e-9) * F.greatest(
        F.abs("amount_cascade"), F.abs("amount_true"))
    differs = (
        (F.col("open_cascade") != F.col("open_true"))
        | (F.col("high_cascade") != F.col("high_true"))
        | (F.col("low_cascade") != F.col("low_true"))
        | amount_differs
    )
    return out.withColumn("differs", differs)


# -- lateness ------------------------------------------------------------------------------

def _blocks(spark: SparkSession, data_dir: str):
    """Seq blocks planned from a plain scan of the feed's ``seq`` column."""
    return plan_blocks(read_feed(spark, table_path(data_dir, "tick_feed")), "seq")


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick and 1/5-minute window: watermark and whether the live rule drops it."""
    return late_flags(inputs.ticks_materialized(spark, data_dir), blocks=_blocks(spark, data_dir))


def bars_late_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 and 5-minute bars without the ticks that were late for them."""
    return late_dropped_bars(inputs.ticks_materialized(spark, data_dir), blocks=_blocks(spark, data_dir))


def late_tick_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late ticks and volume per interval and hour."""
    return late_tick_summary(inputs.ticks_materialized(spark, data_dir), blocks=_blocks(spark, data_dir))


def out_of_order_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks that arrived after a newer tick of the same series."""
    return A.out_of_order(inputs.ticks_materialized(spark, data_dir), blocks=_blocks(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks more than 5% away from the series' previous tick."""
    return A.price_spikes(inputs.ticks_materialized(spark, data_dir), blocks=_blocks(spark, data_dir))


# -- analytics -----------------------------------------------------------------------------

def vwap_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price of each one-minute bar."""
    return A.vwap(bars_1m(spark, data_dir))


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log returns between consecutive five-minute bars of each series."""
    return A.returns(inputs.materialized(bars_5m(spark, data_dir)))


def moving_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar moving average of five-minute closes."""
    return A.moving_average(inputs.materialized(bars_5m(spark, data_dir)), 20)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized volatility per series and 1440-minute window from one-minute closes."""
    return A.realized_volatility(bars_1m(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted volatility of five-minute returns (decay 0.94)."""
    return A.ewma_volatility(inputs.materialized(bar_returns(spark, data_dir)))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest absolute daily changes per 1440-minute window."""
    return A.top_movers(bars_daily(spark, data_dir), 10)


def most_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most traded series per hour, from true hourly candles."""
    return A.most_active(B.build_bars(inputs.ticks(spark, data_dir), (60,)), 5)


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery latency percentiles per venue and hour."""
    return A.latency_quantiles(inputs.ticks(spark, data_dir, "received_at"))


def instrument_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct series per hour."""
    return A.series_count_approx(inputs.ticks(spark, data_dir))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th-percentile price per series and day window."""
    return A.price_quantiles_approx(inputs.ticks(spark, data_dir))


def heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with at least 1% of a day window's ticks."""
    return A.heavy_hitters(inputs.ticks(spark, data_dir), 0.01)


def price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last price of every series as of each whole hour."""
    return A.price_snapshots(inputs.ticks_materialized(spark, data_dir))


def calendar_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute spreads between contract months of one product on one venue."""
    return A.calendar_spreads(inputs.materialized(bars_1m(spark, data_dir)))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of five-minute returns for every pair of series sharing 30+ bars."""
    return A.return_correlation(inputs.materialized(bar_returns(spark, data_dir)), 30)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close, volume and ticks per series and trading session."""
    return A.session_summary(inputs.ticks(spark, data_dir))


def bars_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars with empty trading minutes filled flat at the previous close."""
    return A.gap_filled(inputs.materialized(bars_1m(spark, data_dir)))


def decode_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per arrival hour and reason."""
    return A.decode_error_summary(rejects_of(inputs.decoded(spark, data_dir), "received_at"))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than a minute with no delivery."""
    feed = inputs.feed(spark, data_dir)
    raw = read_feed(spark, table_path(data_dir, "tick_feed"))
    blocks = plan_blocks(raw.select(F.unix_micros("received_at").alias("_us")), "_us")
    return A.feed_silences(feed, 60.0, blocks=blocks)


def tick_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks and volume per venue and minute."""
    return A.tick_rate(inputs.ticks(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume at each price per series and day window."""
    return A.volume_profile(inputs.ticks(spark, data_dir))


# -- bar store -----------------------------------------------------------------------------

def bar_store_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored document per natural key, the latest write."""
    return S.dedupe(inputs.bar_store(spark, data_dir))


def bar_store_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule each stored document breaks."""
    return S.check(inputs.bar_store(spark, data_dir))


def bars_cascade_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """15/30/60-minute bars rolled up from the store's 5-minute documents."""
    return S.cascade_from_store(inputs.bar_store(spark, data_dir))


# -- delivery ------------------------------------------------------------------------------

def bar_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval channel of every bar and whether it feeds the roll-up."""
    return D.route(bars_all_intervals(spark, data_dir))


def bar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars shaped as stored documents."""
    return D.to_documents(bars_all_intervals(spark, data_dir))


def bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars shaped as keyed messages."""
    return D.to_messages(bars_all_intervals(spark, data_dir))


def _outputs(spark: SparkSession, name: str) -> J.Outputs:
    return J.Outputs(run_dir(spark, name))


def bar_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars upserted into the interval-partitioned bar table, read back."""
    bars = B.all_interval_bars(inputs.ticks(spark, data_dir), clock_ms=job_clock_ms())
    return J.bar_table_sink(bars, _outputs(spark, "bar_table_sink"))


def bar_message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars published one message each to their interval topic, as the sink holds them."""
    bars = B.all_interval_bars(inputs.ticks(spark, data_dir), clock_ms=job_clock_ms())
    return J.bar_message_sink(bars, _outputs(spark, "bar_message_sink"))


def bar_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribed bars of all five intervals to the bar table and as messages."""
    return J.bar_delivery(spark, table_path(data_dir, "tick_feed"),
                          table_path(data_dir, "instrument_catalog"), _outputs(spark, "bar_delivery"))


def backfill_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded feed to the stored five bar series, rejects quarantined."""
    return J.backfill_bars(spark, table_path(data_dir, "tick_feed"),
                           table_path(data_dir, "instrument_catalog"), _outputs(spark, "backfill_bars"))


def backfill_bars_late_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded feed to the bars the live job would have emitted."""
    return J.backfill_bars_late_rule(spark, table_path(data_dir, "tick_feed"),
                                     table_path(data_dir, "instrument_catalog"),
                                     _outputs(spark, "backfill_bars_late_rule"))


def tick_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick table and quarantine table from the recorded feed."""
    return J.tick_ingest(spark, table_path(data_dir, "tick_feed"), _outputs(spark, "tick_ingest"))


def bar_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars beside bars rebuilt from the feed, per key found in both."""
    rebuilt = J.backfill_bars(spark, table_path(data_dir, "tick_feed"),
                              table_path(data_dir, "instrument_catalog"), _outputs(spark, "bar_store_audit"))
    rebuilt_docs = rebuilt.withColumn("datetime", D.label_text("datetime"))
    return S.audit(S.dedupe(inputs.bar_store(spark, data_dir)), rebuilt_docs)


def bar_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar store with freshly built bars merged in by natural key."""
    return J.bar_store_upsert(spark, table_path(data_dir, "bar_store"), table_path(data_dir, "tick_feed"),
                              table_path(data_dir, "instrument_catalog"), _outputs(spark, "bar_store_upsert"))


def bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each trading day's trading minutes covered by a one-minute bar, per series."""
    return A.bar_coverage(bars_1m(spark, data_dir))


def tick_ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message that a strict ingest of the feed fails on; no rows if it goes through."""
    try:
        J.tick_ingest_strict(spark, table_path(data_dir, "tick_feed"), _outputs(spark, "tick_ingest_strict").ticks)
        found = []
    except J.BadMessage as bad:
        found = [(bad.seq, bad.value, bad.reason)]
    return spark.createDataFrame(found, "seq bigint, value string, reason string")


def bar_store_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed bar table made from the sound documents of earlier runs."""
    return J.migrate_bar_store(spark, table_path(data_dir, "bar_store"), _outputs(spark, "bar_store_migration"))


# -- reports -------------------------------------------------------------------------------

def live_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars that late ticks made the live job miss or get wrong, with their right values."""
    ticks = inputs.materialized(subscribed_ticks(spark, data_dir))
    live = late_rule_all_interval_bars(ticks, clock_ms=0, blocks=plan_blocks(ticks, "seq"))
    return R.bar_changes(B.all_interval_bars(ticks, clock_ms=0), live)


def bar_store_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars missing from the store inside trading minutes, per series."""
    return R.store_gaps(inputs.bar_store(spark, data_dir))


def turnover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily turnover in money per product, venue and market."""
    return R.turnover(bars_daily(spark, data_dir), catalog_info_decode(spark, data_dir))


def main_contract_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars of each product's most traded contract of the day."""
    return R.main_contracts(bars_5m(spark, data_dir), catalog_info_decode(spark, data_dir))


def bars_by_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per series and trading day as the messages name it."""
    ticks = ticks_of(decode_feed(inputs.feed(spark, data_dir), fields=["trading_day"]), "trading_day")
    return R.bars_by_trading_day(ticks.withColumn("trading_day", R.trading_day(F.col("trading_day"))))


def watermark_delay_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the live job would lose at each possible watermark delay."""
    ticks = inputs.ticks_materialized(spark, data_dir)
    return R.watermark_delay_costs(ticks, blocks=plan_blocks(ticks, "seq"))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result of a moving-average crossover on every series' five-minute bars."""
    return R.crossover_backtest(bars_5m(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of equal traded volume, so that busy periods get more of them."""
    return bars_of_volume(inputs.ticks_materialized(spark, data_dir))
