"""Analytics checked against plain-Python versions over the sf0.01 tables."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from tests import brute
from tests.conftest import data_dir
from tests.helpers import close
from tickbars.operators import analytics as A
from tickbars.operators import bars as B
from tickbars.operators.decode import decode_feed, ticks_of
from tickbars.operators.ordered import fixed_blocks
from tickbars.operators.ticks import first_copies
from tickbars.sources import read_feed, table_path


@pytest.fixture(scope="module")
def data(spark):
    path = table_path(data_dir("sf0.01"), "tick_feed")
    decoded = decode_feed(read_feed(spark, path)).cache()
    rows = brute.ticks(path)
    return decoded, ticks_of(decoded).cache(), sorted(rows, key=lambda t: t["seq"])


def _series(rows):
    out = defaultdict(list)
    for t in rows:
        out[(t["exchange"], t["code"])].append(t)
    return out


def test_price_spikes_and_out_of_order(data):
    _, ticks, rows = data
    spikes, late = {}, {}
    for s in _series(rows).values():
        prev, mx = None, None
        for t in s:
            if prev is not None and prev > 0 and abs(t["price"] / prev - 1) > 0.05:
                spikes[t["seq"]] = t["price"] / prev - 1
            if mx is not None and t["timestamp"] < mx:
                late[t["seq"]] = mx - t["timestamp"]
            prev = t["price"]
            mx = t["timestamp"] if mx is None else max(mx, t["timestamp"])
    for blocks in (None, fixed_blocks(3000)):
        got = {r["seq"]: r["change"] for r in A.price_spikes(ticks, blocks=blocks).collect()}
        assert set(got) == set(spikes)
        assert all(close(got[k], spikes[k]) for k in got)
        got = {r["seq"]: r["lag_ms"] for r in A.out_of_order(ticks, blocks=blocks).collect()}
        assert got == late


def _bars5(rows):
    return brute.tick_bars(rows, 5)


def test_returns_sma_ewma(data):
    _, ticks, rows = data
    bars5 = B.build_bars(ticks, (5,)).cache()
    per = defaultdict(list)
    for (e, c, _f, lab), b in _bars5(rows).items():
        per[(e, c)].append((lab, b["close"]))
    exp_ret, exp_sma, exp_ewma = {}, {}, {}
    for key, items in per.items():
        items.sort()
        prev = None
        closes = []
        v = None
        for lab, close_ in items:
            r = math.log(close_ / prev) if prev is not None and prev > 0 and close_ > 0 else None
            exp_ret[(*key, lab)] = r
            closes.append(close_)
            window = closes[-20:]
            exp_sma[(*key, lab)] = (sum(window) / len(window), len(window))
            if r is not None:
                v = r * r if v is None else 0.94 * v + 0.06 * r * r
                exp_ewma[(*key, lab)] = math.sqrt(v)
            prev = close_
    got = {(r["exchange"], r["code"], r["datetime"]): r["log_return"] for r in A.returns(bars5).collect()}
    assert set(got) == set(exp_ret)
    assert all(close(got[k], exp_ret[k]) for k in got)
    got = {(r["exchange"], r["code"], r["datetime"]): (r["sma20"], r["n"]) for r in A.moving_average(bars5).collect()}
    assert set(got) == set(exp_sma)
    assert all(close(got[k][0], exp_sma[k][0]) and got[k][1] == exp_sma[k][1] for k in got)
    got = {(r["exchange"], r["code"], r["datetime"]): r["ewma_vol"]
           for r in A.ewma_volatility(A.returns(bars5), block=7).collect()}
    assert set(got) == set(exp_ewma)
    assert all(close(got[k], exp_ewma[k], rel=1e-9, abs_=1e-12) for k in got)


def test_session_summary(data):
    _, ticks, rows = data
    expected = defaultdict(list)
    for t in rows:
        w = t["datetime"]
        tod = w - w.replace(hour=0, minute=0, second=0, microsecond=0)
        h = dt.timedelta
        day = w.replace(hour=0, minute=0, second=0, microsecond=0)
        if h(hours=9) < tod < h(hours=11, minutes=30):
            start = day + h(hours=9)
        elif h(hours=13) < tod < h(hours=15, minutes=15):
            start = day + h(hours=13)
        elif h(hours=21) < tod < h(hours=23, minutes=59, seconds=59):
            start = day + h(hours=21)
        elif h(0) < tod < h(hours=2, minutes=30):
            start = day - h(days=1) + h(hours=21)
        else:
            continue
        expected[(t["exchange"], t["code"], start)].append(t)
    got = {(r["exchange"], r["code"], r["session_start"]): r for r in A.session_summary(ticks).collect()}
    assert set(got) == set(expected)
    for k, ts in expected.items():
        ts.sort(key=lambda t: t["seq"])
        r = got[k]
        assert (r["open"], r["close"], r["ticks"]) == (ts[0]["price"], ts[-1]["price"], len(ts))
        assert r["high"] == max(t["price"] for t in ts) and r["volume"] == sum(t["volume"] for t in ts)


def test_first_copies(data):
    decoded, _, rows = data
    first = {}
    for t in rows:
        first.setdefault(t["value"], t["seq"])
    got = sorted(r["seq"] for r in first_copies(ticks_of(decoded, "value")).collect())
    assert got == sorted(first.values())


def test_price_snapshots(data):
    _, ticks, rows = data
    expected = {}
    for key, s in _series(rows).items():
        lo = min(t["datetime"] for t in s)
        hi = max(t["datetime"] for t in s)
        h = lo.replace(minute=0, second=0, microsecond=0)
        if h < lo:
            h += dt.timedelta(hours=1)
        while h <= hi:
            best = max((t for t in s if t["datetime"] <= h), key=lambda t: (t["datetime"], t["seq"]))
            expected[(*key, h)] = (best["price"], best["datetime"])
            h += dt.timedelta(hours=1)
    got = {(r["exchange"], r["code"], r["hour"]): (r["price"], r["tick_datetime"])
           for r in A.price_snapshots(ticks).collect()}
    assert got == expected


def test_gap_filled_and_correlation_laws(data):
    _, ticks, _ = data
    bars1 = B.build_bars(ticks, (1,))
    filled = A.gap_filled(bars1).cache()
    n_bars = bars1.count()
    assert filled.where("not filled").count() == n_bars
    assert filled.where("filled and volume <> 0").count() == 0
    assert filled.where("filled and (open <> close or high <> low)").count() == 0
    corr = A.return_correlation(A.returns(B.build_bars(ticks, (5,))), 30).collect()
    assert corr and all(-1.0 <= r["corr"] <= 1.0 and r["n"] >= 30 for r in corr)
    assert all((r["exchange_a"], r["code_a"]) < (r["exchange_b"], r["code_b"]) for r in corr)


def test_return_correlation_matches_pairwise_numpy(data):
    import numpy as np

    _, ticks, _ = data
    rets = A.returns(B.build_bars(ticks, (5,))).cache()
    rows = [r for r in rets.collect()
            if r["exchange"] is not None and r["code"] is not None and r["log_return"] is not None]
    series = defaultdict(dict)
    for r in rows:
        series[(r["exchange"], r["code"])][r["datetime"]] = r["log_return"]
    keys = sorted(series)
    expected = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            shared = sorted(set(series[a]) & set(series[b]))
            if len(shared) < 30:
                continue
            x = np.array([series[a][t] for t in shared])
            y = np.array([series[b][t] for t in shared])
            if np.var(x) <= 0 or np.var(y) <= 0:
                continue
            expected[(*a, *b)] = (len(shared), float(np.corrcoef(x, y)[0, 1]))
    got = {(r["exchange_a"], r["code_a"], r["exchange_b"], r["code_b"]): (r["n"], r["corr"])
           for r in A.return_correlation(rets, 30).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 1e-9 for k in got)
