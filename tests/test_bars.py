"""Bars checked against the worked example and a plain-Python fold."""

import datetime as dt

import pytest

from tests import brute
from tests.conftest import data_dir
from tests.helpers import assert_bars_equal
from tickbars.operators import bars as B
from tickbars.operators.decode import decode_ticks
from tickbars.sources import read_feed, table_path

TICK_SCHEMA = "seq bigint, exchange string, code string, datetime timestamp_ntz, timestamp bigint, price double, volume bigint"


def ticks_df(spark, rows):
    out = []
    for seq, exch, code, clock, price, volume in rows:
        wall = dt.datetime.strptime("2020-05-11 " + clock, "%Y-%m-%d %H:%M:%S.%f" if "." in clock else "%Y-%m-%d %H:%M:%S")
        delta = wall - dt.datetime(1970, 1, 1) - dt.timedelta(hours=8)
        stamp = (delta.days * 86400 + delta.seconds) * 1000 + delta.microseconds // 1000
        out.append((seq, exch, code, wall, stamp, float(price), volume))
    return spark.createDataFrame(out, TICK_SCHEMA)


F1 = [
    (1, "SHFE", "rb2010", "09:00:00", 3400, 2),
    (2, "SHFE", "rb2010", "09:00:20.500000", 3410, 1),
    (3, "DCE", "m2009", "09:00:30", 2750, 10),
    (4, "SHFE", "rb2010", "09:00:40", 3390, 3),
    (5, "SHFE", "rb2010", "09:00:59.500000", 3405, 4),
    (6, "SHFE", "rb2010", "09:01:00", 3402, 5),
    (7, "SHFE", "rb2010", "09:05:00", 3420, 1),
    (8, "SHFE", "rb2010", "09:09:30", 3415, 2),
    (9, "SHFE", "rb2010", "09:14:59", 3408, 6),
    (10, "SHFE", "rb2010", "09:15:00", 3430, 1),
]

F1_EXPECTED = [
    (1, "m2009", "09:01", 2750, 2750, 2750, 2750, 10, 27500),
    (1, "rb2010", "09:01", 3400, 3410, 3390, 3405, 10, 34000),
    (1, "rb2010", "09:02", 3402, 3402, 3402, 3402, 5, 17010),
    (1, "rb2010", "09:06", 3420, 3420, 3420, 3420, 1, 3420),
    (1, "rb2010", "09:10", 3415, 3415, 3415, 3415, 2, 6830),
    (1, "rb2010", "09:15", 3408, 3408, 3408, 3408, 6, 20448),
    (1, "rb2010", "09:16", 3430, 3430, 3430, 3430, 1, 3430),
    (5, "m2009", "09:05", 2750, 2750, 2750, 2750, 10, 27500),
    (5, "rb2010", "09:05", 3400, 3410, 3390, 3402, 15, 51010),
    (5, "rb2010", "09:10", 3420, 3420, 3415, 3415, 3, 10250),
    (5, "rb2010", "09:15", 3408, 3408, 3408, 3408, 6, 20448),
    (5, "rb2010", "09:20", 3430, 3430, 3430, 3430, 1, 3430),
    (15, "m2009", "09:15", 2750, 2750, 2750, 2750, 10, 27500),
    (15, "rb2010", "09:15", 3402, 3415, 3402, 3408, 24, 81723),
    (15, "rb2010", "09:30", 3430, 3430, 3430, 3430, 1, 3430),
    (30, "m2009", "09:30", 2750, 2750, 2750, 2750, 10, 27500),
    (30, "rb2010", "09:30", 3402, 3430, 3402, 3430, 25, 85153),
    (60, "m2009", "10:00", 2750, 2750, 2750, 2750, 10, 27500),
    (60, "rb2010", "10:00", 3402, 3430, 3402, 3430, 25, 85153),
]
TRUE_ROWS = {
    (15, "rb2010", "09:15"): (3400, 3420, 3390, 3408, 24, 81708),
    (30, "rb2010", "09:30"): (3400, 3430, 3390, 3430, 25, 85138),
    (60, "rb2010", "10:00"): (3400, 3430, 3390, 3430, 25, 85138),
}


def _expected(rows, true=False):
    out = {}
    for f, code, lab, o, h, l, c, v, a in rows:
        if true and (f, code, lab) in TRUE_ROWS:
            o, h, l, c, v, a = TRUE_ROWS[(f, code, lab)]
        exch = "DCE" if code == "m2009" else "SHFE"
        key = (exch, code, f, dt.datetime.strptime("2020-05-11 " + lab, "%Y-%m-%d %H:%M"))
        out[key] = dict(open=o, high=h, low=l, close=c, volume=v, amount=a)
    return out


def test_worked_example_all_intervals(spark):
    rows = B.all_interval_bars(ticks_df(spark, F1), clock_ms=1589158860000).collect()
    assert_bars_equal(rows, _expected(F1_EXPECTED))
    counts = {}
    for r in rows:
        counts[r["frequence"]] = counts.get(r["frequence"], 0) + 1
        assert r["timestamp"] == 1589158860000
    assert counts == {1: 7, 5: 5, 15: 3, 30: 2, 60: 2}


def test_worked_example_true_candles(spark):
    rows = B.multi_interval_bars(ticks_df(spark, F1), (1, 5, 15, 30, 60)).collect()
    assert_bars_equal(rows, _expected(F1_EXPECTED, true=True))


def test_empty_or_bad_lengths_rejected():
    with pytest.raises(ValueError):
        B.check_lengths([])
    with pytest.raises(ValueError):
        B.check_lengths(None)
    with pytest.raises(ValueError):
        B.check_lengths([5, 0])


@pytest.fixture(scope="module")
def feed_ticks(spark):
    path = table_path(data_dir("sf0.01"), "tick_feed")
    return decode_ticks(read_feed(spark, path)).cache(), brute.ticks(path)


def test_bars_match_brute_force(feed_ticks):
    ticks, rows = feed_ticks
    b1 = brute.tick_bars(rows, 1)
    b5 = brute.tick_bars(rows, 5)
    assert_bars_equal(B.build_bars(ticks, (1,)).collect(), b1)
    assert_bars_equal(B.build_bars(ticks, (5,)).collect(), b5)
    expected = dict(b1)
    expected.update(b5)
    for n in (15, 30, 60):
        expected.update(brute.cascade(b5, n))
    assert_bars_equal(B.all_interval_bars(ticks).collect(), expected)


def test_multi_interval_matches_brute_force(feed_ticks):
    ticks, rows = feed_ticks
    expected = {}
    for n in (1, 5, 15, 30, 60, 1440):
        expected.update(brute.tick_bars(rows, n))
    assert_bars_equal(B.multi_interval_bars(ticks, (1, 5, 15, 30, 60, 1440)).collect(), expected)
    expected7 = {}
    for n in (7, 5):
        expected7.update(brute.tick_bars(rows, n))
    assert_bars_equal(B.multi_interval_bars(ticks, (7, 5)).collect(), expected7)


def test_bar_laws(feed_ticks):
    ticks, _ = feed_ticks
    rows = B.all_interval_bars(ticks).collect()
    totals = {}
    for r in rows:
        assert r["low"] <= r["open"] <= r["high"]
        assert r["low"] <= r["close"] <= r["high"]
        key = (r["exchange"], r["code"])
        totals.setdefault(key, {}).setdefault(r["frequence"], 0)
        totals[key][r["frequence"]] += r["volume"]
    for per in totals.values():
        assert len(set(per.values())) == 1


def test_volume_beyond_64_bits_never_gives_a_partial_total(spark):
    most = 2**63 - 1
    ticks = ticks_df(spark, [(1, "X", "a", "09:00:10", 2, most), (2, "X", "a", "09:00:20", 2, 5), (3, "X", "a", "09:06:00", 2, 7)])
    volumes = {(r["frequence"], r["datetime"].minute): r["volume"] for r in B.multi_interval_bars(ticks, (1, 5, 15)).collect()}
    assert volumes == {(1, 1): None, (1, 7): 7, (5, 5): None, (5, 10): 7, (15, 15): None}
    rolled = {(r["frequence"], r["datetime"].minute): (r["volume"], r["amount"]) for r in B.all_interval_bars(ticks).collect() if r["frequence"] >= 5}
    assert rolled[5, 10] == (7, 14.0) and rolled[15, 15] == rolled[30, 30] == (None, None)
