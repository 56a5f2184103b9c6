"""Named streaming queries: run a stream over the recorded feed, return what it wrote.

Each function replays the feed from ``data_dir`` into a watched folder
(consecutive seq slices), runs the stream until the available files are
consumed, and returns a reader over the sink.  Restart queries stop the
stream between slices and resume from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import delivery as D
from tickbars.operators.decode import decode_feed
from tickbars.plans import inputs
from tickbars.plans.jobs import Outputs
from tickbars.plans.replay import land, landed, slice_feed
from tickbars.plans.workspace import run_dir
from tickbars.sources import table_path
from tickbars.streaming import live as L
from tickbars.streaming.corrections import corrected_bars, correcting_writer
from tickbars.streaming.service import live_bars_table, start_live_job

SLICES = 4


def _replay(spark: SparkSession, data_dir: str, name: str,
            slices: int = SLICES) -> tuple[Outputs, str, list[DataFrame]]:
    out = Outputs(run_dir(spark, name))
    source = os.path.join(out.root, "feed")
    return out, source, slice_feed(inputs.feed(spark, data_dir), slices)


def _run_slices(slices, source, run) -> None:
    for part in slices:
        land(part, source)
        run()


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 and 5-minute bars emitted once each, when the zero-delay watermark passes their end."""
    out, source, slices = _replay(spark, data_dir, "stream_bars")
    checkpoint = os.path.join(out.root, "checkpoint")
    session = L.stream_session(spark)

    def run():
        ticks = L.live_ticks(L.feed_stream(session, landed(source)))
        L.run_available(L.live_bars(ticks), checkpoint, L.batch_writer(out.bars))

    _run_slices(slices, source, run)
    return L.read_batches(spark, out.bars, L.BAR_SCHEMA + ", batch bigint")


def _run_live_job(spark: SparkSession, data_dir: str, name: str, slices: int, catalog: bool, stops: int = 0) -> str:
    """The folder of a live job that has taken in the whole recorded feed.

    The job runs until it is stopped.  ``stops`` times that happens while the feed
    still goes on, and it is started again.
    """
    out, source, parts = _replay(spark, data_dir, name, slices)
    catalog_path = table_path(data_dir, "instrument_catalog") if catalog else None
    job = None
    for i, part in enumerate(parts):
        land(part, source)
        job = job or start_live_job(spark, "parquet", {"path": landed(source)}, catalog_path, out.root)
        job.processAllAvailable()
        if i < stops or part is parts[-1]:
            job.stop()
            job = None
    return out.root


def stream_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five live series of all instruments from one stream that reads its source once."""
    return live_bars_table(spark, _run_live_job(spark, data_dir, "stream_cascade", 2, catalog=False))


def stream_bars_updating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every 1 and 5-minute bar, each late tick correcting its bars."""
    out, source, slices = _replay(spark, data_dir, "stream_bars_updating")
    land(slices[0], source)
    feed = L.feed_stream(L.stream_session(spark), landed(source))
    stream = feed.writeStream.foreachBatch(correcting_writer(out.bars)).option("checkpointLocation", os.path.join(out.root, "checkpoint")).start()
    for part in slices[1:]:
        stream.processAllAvailable()
        land(part, source)
    stream.processAllAvailable()
    stream.stop()
    return corrected_bars(spark, out.bars)


def stream_bars_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the updating stream, stopped after every slice and restarted from its checkpoint."""
    out, source, slices = _replay(spark, data_dir, "stream_bars_restart")
    checkpoint = os.path.join(out.root, "checkpoint")
    session = L.stream_session(spark)
    for part in slices:
        land(part, source)
        L.run_available(L.feed_stream(session, landed(source)), checkpoint, correcting_writer(out.bars))
    return corrected_bars(spark, out.bars)


def stream_tick_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick and quarantine tables filled from the feed stream, resumed after each slice."""
    out, source, slices = _replay(spark, data_dir, "stream_tick_ingest")
    checkpoint = os.path.join(out.root, "checkpoint")
    session = L.stream_session(spark)
    for part in slices:
        land(part, source)
        decoded = decode_feed(L.feed_stream(session, landed(source)))
        L.run_available(decoded, checkpoint, L.ingest_writer(out.ticks, out.quarantine))
    return L.read_batches(spark, out.ticks, L.TICK_SCHEMA + ", batch bigint")


def stream_instrument_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running tick count, volume and last price per series from the feed stream."""
    out, source, slices = _replay(spark, data_dir, "stream_instrument_totals")
    checkpoint = os.path.join(out.root, "checkpoint")
    session = L.stream_session(spark)

    def run():
        ticks = L.live_ticks(L.feed_stream(session, landed(source)))
        L.run_available(L.instrument_totals(ticks), checkpoint, L.batch_writer(out.store), output_mode="update")

    _run_slices(slices, source, run)
    return L.latest_totals(spark, out.store)


def stream_catalog_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks kept when their routing key is listed in the catalog read at stream start."""
    out, source, slices = _replay(spark, data_dir, "stream_catalog_subscribe")
    checkpoint = os.path.join(out.root, "checkpoint")
    session = L.stream_session(spark)
    universe = L.catalog_universe(session, table_path(data_dir, "instrument_catalog"))

    def run():
        ticks = L.live_ticks(L.feed_stream(session, landed(source)), universe)
        L.run_available(ticks.select("seq", "exchange", "code", "datetime", "timestamp", "price", "volume"),
                        checkpoint, L.batch_writer(out.ticks))

    _run_slices(slices, source, run)
    return L.read_batches(spark, out.ticks, L.TICK_SCHEMA + ", batch bigint")


def stream_late_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks the live stream drops as late, per interval and minute."""
    out, source, slices = _replay(spark, data_dir, "stream_late_monitor")
    checkpoint = os.path.join(out.root, "checkpoint")
    session = L.stream_session(spark)
    marks = os.path.join(out.root, "watermarks")

    def run():
        ticks = L.live_ticks(L.feed_stream(session, landed(source)))
        L.run_available(ticks, checkpoint, L.late_monitor_writer(out.bars, marks))

    _run_slices(slices, source, run)
    schema = "frequence int, minute timestamp_ntz, late bigint, late_volume bigint, batch bigint"
    if not D.path_exists(spark, out.bars):
        return spark.createDataFrame([], "frequence int, minute timestamp_ntz, late bigint, late_volume bigint")
    found = L.read_batches(spark, out.bars, schema)
    return found.groupBy("frequence", "minute").agg(F.sum("late").alias("late"),
                                                    F.sum("late_volume").cast("bigint").alias("late_volume"))


def live_bar_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job end to end: subscribed stream, five series, stored and published per batch."""
    return live_bars_table(spark, _run_live_job(spark, data_dir, "live_bar_service", 2, catalog=True))


def live_service_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job, stopped twice on the way and started again where it was."""
    return live_bars_table(spark, _run_live_job(spark, data_dir, "live_service_resume", 4, catalog=True, stops=2))
