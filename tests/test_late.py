"""The live lateness rule on recorded ticks: worked example and brute force."""

import datetime as dt

from tests import brute
from tests.conftest import data_dir
from tests.helpers import assert_bars_equal
from tests.test_bars import ticks_df
from tickbars.operators import late as L
from tickbars.operators.decode import decode_ticks
from tickbars.operators.ordered import fixed_blocks
from tickbars.sources import read_feed, table_path

F2 = [
    (1, "09:00:30", 100), (2, "09:00:10", 101), (3, "09:01:10", 102), (4, "09:00:50", 90),
    (5, "09:04:59.999000", 103), (6, "09:04:59.999500", 104), (7, "09:05:10", 105),
    (8, "09:05:20", 106), (9, "09:02:00", 80),
]
LATE_1 = {4, 6, 9}
LATE_5 = {6, 9}


def _f2(spark):
    rows = [(seq, "SHFE", "rb2010", clock, price, 1) for seq, clock, price in F2]
    return ticks_df(spark, rows)


def test_worked_example_flags(spark):
    # Tiny blocks so the example crosses several of them.
    flags = L.late_flags(_f2(spark), blocks=fixed_blocks(2)).collect()
    late = {(r["seq"], r["frequence"]) for r in flags if r["late"]}
    assert late == {(s, 1) for s in LATE_1} | {(s, 5) for s in LATE_5}
    first = [r for r in flags if r["seq"] == 1]
    assert all(r["watermark"] is None for r in first)


def test_worked_example_bars(spark):
    rows = L.late_dropped_bars(_f2(spark), blocks=fixed_blocks(3)).collect()
    day = "2020-05-11 "
    expected = {}
    for f, lab, o, h, lo, c, v, a in [
        (1, "09:01", 100, 101, 100, 101, 2, 201), (1, "09:02", 102, 102, 102, 102, 1, 102),
        (1, "09:05", 103, 103, 103, 103, 1, 103), (1, "09:06", 105, 106, 105, 106, 2, 211),
        (5, "09:05", 100, 103, 90, 103, 5, 496), (5, "09:10", 105, 106, 105, 106, 2, 211),
    ]:
        key = ("SHFE", "rb2010", f, dt.datetime.strptime(day + lab, "%Y-%m-%d %H:%M"))
        expected[key] = dict(open=o, high=h, low=lo, close=c, volume=v, amount=a)
    assert_bars_equal(rows, expected)


def test_late_flags_match_brute_force(spark):
    path = table_path(data_dir("sf0.01"), "tick_feed")
    rows = sorted(brute.ticks(path), key=lambda t: t["seq"])
    wm = None
    expected = {}
    for t in rows:
        for n in (1, 5):
            size = n * 60_000_000
            end_ms = (t["instant_us"] - t["instant_us"] % size + size) // 1000
            expected[(t["seq"], n)] = (wm, wm is not None and wm >= end_ms - 1)
        wm = t["timestamp"] if wm is None else max(wm, t["timestamp"])
    ticks = decode_ticks(read_feed(spark, path))
    for blocks in (None, fixed_blocks(5000)):
        got = {(r["seq"], r["frequence"]): (r["watermark"], r["late"])
               for r in L.late_flags(ticks, blocks=blocks).collect()}
        assert got == expected
