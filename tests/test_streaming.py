"""Streams over a small recorded feed: stream equals batch, all intervals appear, restarts are exact."""

import json
import os
import tempfile

import pytest

from tests.helpers import assert_bars_equal
from tests.test_bars import F1
from tickbars.operators import bars as B
from tickbars.operators.decode import decode_feed, rejects_of, ticks_of
from tickbars.plans.replay import land, landed, slice_feed
from tickbars.sources import FEED_SCHEMA
from tickbars.streaming import live as L
from tickbars.streaming.corrections import corrected_bars, correcting_writer

# Made up for the test: a broken body, a heartbeat and an impossible date
# between the worked example's ticks.
BAD = ["PING", '{"heartbeat":1}',
       '{"symbol":"rb2010","exchange":"SHFE","datetime":"2020-02-30 09:00:00","last_price":1,"volume":1}']


def _feed_rows(extra_close: bool):
    rows = []
    seq = 0
    for _, exch, code, clock, price, volume in F1:
        seq += 10
        body = {"symbol": code, "exchange": exch, "datetime": f"2020-05-11 {clock}", "last_price": price,
                "volume": volume, "bid_price1": price - 1}
        rows.append((seq, json.dumps(body), code, False, None))
    for i, b in enumerate(BAD):
        rows.append((15 + 10 * i, b, "rb2010", False, None))
    if extra_close:
        body = {"symbol": "rb2010", "exchange": "SHFE", "datetime": "2020-05-11 12:00:00", "last_price": 3431,
                "volume": 1}
        rows.append((1000, json.dumps(body), "rb2010", False, None))
    return rows


def _bars_dict(rows):
    return {(r["exchange"], r["code"], r["frequence"], r["datetime"]): r for r in rows}


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="stream-")


def _land_all(spark, rows, source, slices):
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    return [p for p in slice_feed(feed, slices)], feed


def test_corrected_bars_with_restarts_and_a_repeated_batch_equal_batch(spark, folder):
    parts, feed = _land_all(spark, _feed_rows(False), None, 3)
    table = os.path.join(folder, "bars")
    write = correcting_writer(table)
    write(parts[0], 0)
    # a batch that is cut short is delivered again
    write(parts[1], 1)
    write(parts[1], 1)
    correcting_writer(table)(parts[2], 2)
    expected = _bars_dict(B.build_bars(ticks_of(decode_feed(feed)), (1, 5)).collect())
    assert_bars_equal(corrected_bars(spark, table).collect(), {k: v.asDict() for k, v in expected.items()})


def test_tick_ingest_stream_with_restarts(spark, folder):
    source = os.path.join(folder, "feed")
    parts, feed = _land_all(spark, _feed_rows(True), source, 3)
    ticks_path, quarantine = os.path.join(folder, "ticks"), os.path.join(folder, "quarantine")
    for part in parts:
        land(part, source)
        L.run_available(decode_feed(L.feed_stream(spark, landed(source))), os.path.join(folder, "ck"),
                        L.ingest_writer(ticks_path, quarantine))
    decoded = decode_feed(feed)
    got_ticks = sorted(tuple(r) for r in L.read_batches(spark, ticks_path).collect())
    assert got_ticks == sorted(tuple(r) for r in ticks_of(decoded).collect())
    got_rejects = sorted(tuple(r) for r in L.read_batches(spark, quarantine).collect())
    assert got_rejects == sorted(tuple(r) for r in rejects_of(decoded).collect())


def test_instrument_totals_stream(spark, folder):
    source = os.path.join(folder, "feed")
    parts, feed = _land_all(spark, _feed_rows(False), source, 2)
    table = os.path.join(folder, "totals")
    for part in parts:
        land(part, source)
        ticks = L.live_ticks(L.feed_stream(spark, landed(source)))
        L.run_available(L.instrument_totals(ticks), os.path.join(folder, "ck"), L.batch_writer(table), output_mode="update")
    got = {(r["exchange"], r["code"]): (r["ticks"], r["volume"], r["last_price"])
           for r in L.latest_totals(spark, table).collect()}
    assert got == {("SHFE", "rb2010"): (9, 25, 3430.0), ("DCE", "m2009"): (1, 10, 2750.0)}


def test_registered_streams_equal_batch(spark):
    from tests.conftest import data_dir
    from tickbars.plans import live_queries as LQ
    from tickbars.plans import queries as Q

    folder = data_dir("sf0.001")
    assert sorted(map(tuple, LQ.stream_tick_ingest(spark, folder).collect())) == \
        sorted(map(tuple, Q.tick_decode(spark, folder).collect()))
    assert sorted(map(tuple, LQ.stream_catalog_subscribe(spark, folder).collect())) == \
        sorted(map(tuple, Q.subscribed_ticks(spark, folder).collect()))
    totals = {(r["exchange"], r["code"]): (r["ticks"], r["volume"], r["last_price"])
              for r in LQ.stream_instrument_totals(spark, folder).collect()}
    ticks = Q.tick_decode(spark, folder).collect()
    expected = {}
    for t in sorted(ticks, key=lambda t: t["seq"]):
        n, v, _ = expected.get((t["exchange"], t["code"]), (0, 0, None))
        expected[(t["exchange"], t["code"])] = (n + 1, v + t["volume"], t["price"])
    assert totals == expected
    batch = {(r["exchange"], r["code"], r["frequence"], r["datetime"]): tuple(r[4:10])
             for r in Q.bars_1m(spark, folder).unionByName(Q.bars_5m(spark, folder)).collect()}
    restarted = {(r["exchange"], r["code"], r["frequence"], r["datetime"]): tuple(r[4:10])
                 for r in LQ.stream_bars_restart(spark, folder).collect()}
    assert restarted.keys() == batch.keys()
    assert all(restarted[k][:5] == batch[k][:5] for k in batch)


def test_stream_bars_are_true_bars_sent_once(spark):
    """Spark's watermark moves between batches, so which late ticks count is its own; bars without late ticks are exact."""
    from tests.conftest import data_dir
    from tickbars.plans import live_queries as LQ
    from tickbars.plans import queries as Q

    folder = data_dir("sf0.001")
    got = _bars_dict(LQ.stream_bars(spark, folder).collect())
    rows = Q.late_ticks(spark, folder).groupBy("exchange", "code", "frequence", "datetime").agg({"late": "max"}).collect()
    on_time = {tuple(r)[:4] for r in rows if not r[4]}
    full = _bars_dict(Q.bars_1m(spark, folder).unionByName(Q.bars_5m(spark, folder)).collect())
    exact = [k for k in got if k in on_time]
    assert len(exact) > 0.8 * len(full)
    assert all(tuple(got[k])[4:9] == tuple(full[k])[4:9] for k in exact)


def test_bars_of_all_lengths_come_from_one_pass_over_the_stream(spark, folder):
    source, rows = os.path.join(folder, "feed"), _feed_rows(True)
    land(spark.createDataFrame(rows, FEED_SCHEMA), source)
    bars = L.live_bars(L.live_ticks(L.feed_stream(spark, landed(source))), (1, 5, 7))
    stream = bars.writeStream.foreachBatch(L.batch_writer(os.path.join(folder, "bars"))).trigger(availableNow=True) \
        .option("checkpointLocation", os.path.join(folder, "ck")).start()
    stream.awaitTermination()
    assert sum(p["numInputRows"] for p in stream.recentProgress) == len(rows)
    got = _bars_dict(L.read_batches(spark, os.path.join(folder, "bars"), L.BAR_SCHEMA + ", batch bigint").collect())
    full = _bars_dict(B.build_bars(ticks_of(decode_feed(spark.createDataFrame(rows, FEED_SCHEMA))), (1, 5, 7)).collect())
    last = max(k[3] for k in full if k[2] == 1)
    # the last tick closes every bar that ends before it
    assert_bars_equal(got.values(), {k: v.asDict() for k, v in full.items() if k[3] < last})


def test_a_landed_slice_has_files_for_several_tasks(spark, folder):
    part = spark.range(250_000).coalesce(1)
    land(part, os.path.join(folder, "feed"))
    found = spark.read.parquet(landed(os.path.join(folder, "feed")))
    assert len(found.inputFiles()) == 3
    assert found.distinct().count() == 250_000


def test_late_monitor_counts_what_each_batch_drops(spark, folder):
    """A tick is dropped if its window ended before the largest event time of earlier batches."""
    parts, _ = _land_all(spark, _feed_rows(True), None, 3)
    write = L.late_monitor_writer(os.path.join(folder, "late"), os.path.join(folder, "seen"))
    expected, seen = {}, None
    for i, part in enumerate(parts):
        ticks = L.live_ticks(part)
        write(ticks, i)
        rows = ticks.collect()
        for r in rows:
            for n in (1, 5):
                end = (r["timestamp"] // (n * 60_000) + 1) * n * 60_000
                if seen is not None and end <= seen:
                    key = (n, r["datetime"].replace(second=0, microsecond=0))
                    expected[key] = expected.get(key, 0) + 1
        seen = max([seen or 0, *[r["timestamp"] for r in rows]])
    found = L.read_batches(spark, os.path.join(folder, "late"), "frequence int, minute timestamp_ntz, late bigint, late_volume bigint, batch bigint")
    assert {(r["frequence"], r["minute"]): r["late"] for r in found.collect()} == expected
