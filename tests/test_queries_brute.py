"""Named queries over the sf0.01 tables against plain-Python versions of their definitions."""

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.conftest import data_dir
from tests.helpers import close
from tickbars.plans import queries as Q
from tickbars.sources import table_path

UTC8 = dt.timezone(dt.timedelta(hours=8))


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def decoded(folder):
    return brute.decode(table_path(folder, "tick_feed"))


@pytest.fixture(scope="module")
def ticks(decoded):
    return sorted((d for d in decoded if d["reason"] is None), key=lambda t: t["seq"])


@pytest.fixture(scope="module")
def universe(folder):
    codes = set()
    for r in brute.read_rows(table_path(folder, "instrument_catalog")):
        parts = r["key"].split("_")
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) == 2:
            codes.add(parts[1])
    return codes


def test_symbol_anomalies(spark, folder, ticks, universe):
    counts = Counter(t["code"] for t in ticks if t["code"] is not None and t["code"] not in universe)
    expected = {}
    for code, n in counts.items():
        folded = unicodedata.normalize("NFKC", code).strip().lower().replace("_", "")
        if folded in universe:
            expected[code] = (folded, n)
    got = {r["code"]: (r["listed_code"], r["ticks"]) for r in Q.symbol_anomalies(spark, folder).collect()}
    assert got == expected


def test_listing_activity_and_unlisted(spark, folder, decoded, ticks, universe):
    per = defaultdict(list)
    for t in ticks:
        per[t["routing_key"]].append(t)
    got = {r["code"]: r for r in Q.listing_activity(spark, folder).collect()}
    assert set(got) == universe
    for code in universe:
        ts = per.get(code, [])
        r = got[code]
        assert r["ticks"] == len(ts) and r["volume"] == sum(t["volume"] for t in ts)
        assert r["first_datetime"] == (min(t["datetime"] for t in ts) if ts else None)
    feed = brute.read_rows(table_path(folder, "tick_feed"))
    reasons = {d["seq"]: d["reason"] for d in decoded}
    exp = defaultdict(lambda: [0, 0])
    for r in feed:
        if r["routing_key"] not in universe:
            exp[r["routing_key"]][0] += 1
            exp[r["routing_key"]][1] += reasons[r["seq"]] is None
    got = {r["routing_key"]: [r["messages"], r["decodable"]] for r in Q.unlisted_ticks(spark, folder).collect()}
    assert got == dict(exp)


def test_subscribed_ticks(spark, folder, ticks, universe):
    expected = sorted(t["seq"] for t in ticks if t["routing_key"] in universe)
    assert sorted(r["seq"] for r in Q.subscribed_ticks(spark, folder).collect()) == expected


def test_redelivered_and_silences(spark, folder):
    feed = brute.read_rows(table_path(folder, "tick_feed"))
    groups = defaultdict(list)
    for r in feed:
        groups[r["value"]].append(r)
    expected = {}
    for rs in groups.values():
        if len(rs) > 1:
            rs.sort(key=lambda r: r["seq"])
            expected[rs[0]["seq"]] = (rs[-1]["seq"], len(rs), sum(bool(r["redelivered"]) for r in rs))
    got = {r["first_seq"]: (r["last_seq"], r["copies"], r["flagged"]) for r in Q.redelivered(spark, folder).collect()}
    assert got == expected
    instants = sorted({r["received_at"] for r in feed})
    exp_gaps = {a: (b - a).total_seconds() for a, b in zip(instants, instants[1:]) if (b - a).total_seconds() > 60}
    got = {r["silence_start"].astimezone(dt.timezone.utc) if r["silence_start"].tzinfo else r["silence_start"]: r["seconds"]
           for r in Q.feed_silences(spark, folder).collect()}
    assert len(got) == len(exp_gaps)
    assert sorted(round(v, 6) for v in got.values()) == sorted(round(v, 6) for v in exp_gaps.values())


def test_decode_error_summary(spark, folder, decoded):
    exp = Counter()
    for d in decoded:
        if d["reason"] is not None:
            wall = d["received_at"].astimezone(UTC8).replace(tzinfo=None)
            exp[(wall.replace(minute=0, second=0, microsecond=0), d["reason"])] += 1
    got = {(r["hour"], r["reason"]): r["messages"] for r in Q.decode_error_summary(spark, folder).collect()}
    assert got == dict(exp)


def _day_label(t):
    end = t["instant_us"] - t["instant_us"] % (1440 * 60_000_000) + 1440 * 60_000_000
    return brute.label(end)


def test_quantiles_and_heavy_hitters(spark, folder, ticks):
    groups = defaultdict(list)
    for t in ticks:
        groups[(t["exchange"], t["code"], _day_label(t))].append(t["price"])
    got = {(r["exchange"], r["code"], r["datetime"]): r for r in Q.price_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, prices in groups.items():
        prices.sort()
        n = len(prices)
        r = got[k]
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            # Repeated prices share the ranks they cover; the band is widened
            # to whole ranks, since for small n it may hold none.
            lo_rank = prices.index(r[col]) + 1
            hi_rank = n - prices[::-1].index(r[col])
            assert hi_rank >= math.floor(q * n - 0.01 * n) and lo_rank <= math.ceil(q * n + 0.01 * n)
    windows = defaultdict(Counter)
    for t in ticks:
        windows[_day_label(t)][(t["exchange"], t["code"])] += 1
    got = {(r["datetime"], r["exchange"], r["code"]): r["ticks_approx"] for r in Q.heavy_hitters_approx(spark, folder).collect()}
    for day, counts in windows.items():
        total = sum(counts.values())
        for key, n in counts.items():
            if n >= 0.01 * total:
                assert abs(got[(day, *key)] - n) <= 0.001 * total
            if n < 0.009 * total:
                assert (day, *key) not in got


def test_realized_volatility_and_rankings(spark, folder, ticks):
    bars1 = brute.tick_bars(ticks, 1)
    per = defaultdict(list)
    for (e, c, _f, lab), b in bars1.items():
        day_end = lab.replace(hour=8, minute=0, second=0, microsecond=0)
        if lab > day_end:
            day_end += dt.timedelta(days=1)
        per[(e, c, day_end)].append((lab, b["close"]))
    expected = {}
    for k, items in per.items():
        items.sort()
        rs = [math.log(b / a) for (_, a), (_, b) in zip(items, items[1:]) if a > 0 and b > 0]
        if rs:
            expected[k] = (len(rs), math.sqrt(sum(r * r for r in rs)))
    got = {(r["exchange"], r["code"], r["datetime"]): (r["n"], r["rv"]) for r in Q.realized_volatility(spark, folder).collect()}
    assert set(got) == set(expected)
    assert all(got[k][0] == expected[k][0] and close(got[k][1], expected[k][1]) for k in got)
    daily = brute.tick_bars(ticks, 1440)
    by_day = defaultdict(list)
    for (e, c, _f, lab), b in daily.items():
        if b["open"] > 0:
            by_day[lab].append((e, c, b["close"] / b["open"] - 1))
    exp_top = {}
    for lab, rows in by_day.items():
        rows.sort(key=lambda x: (-abs(x[2]), x[0] is None, x[0] or "", x[1] is None, x[1] or ""))
        for i, (e, c, ch) in enumerate(rows[:10]):
            exp_top[(lab, i + 1)] = (e, c)
    got = {(r["datetime"], r["rank"]): (r["exchange"], r["code"]) for r in Q.top_movers(spark, folder).collect()}
    assert got == exp_top


def test_late_dropped_bars(spark, folder, ticks):
    wm = None
    kept = {1: [], 5: []}
    for t in ticks:
        for n in (1, 5):
            size = n * 60_000_000
            end_ms = (t["instant_us"] - t["instant_us"] % size + size) // 1000
            if wm is None or wm < end_ms - 1:
                kept[n].append(t)
        wm = t["timestamp"] if wm is None else max(wm, t["timestamp"])
    expected = dict(brute.tick_bars(kept[1], 1))
    expected.update(brute.tick_bars(kept[5], 5))
    from tests.helpers import assert_bars_equal

    assert_bars_equal(Q.bars_late_dropped(spark, folder).collect(), expected)


def _trading_minute(label):
    start = label - dt.timedelta(minutes=1)
    t = start.hour * 60 + start.minute
    return 540 <= t < 690 or 780 <= t < 915 or 1260 <= t < 1440 or 0 <= t < 150


def test_gap_filled(spark, folder, ticks):
    bars1 = brute.tick_bars(ticks, 1)
    per = defaultdict(dict)
    for (e, c, _f, lab), b in bars1.items():
        per[(e, c)][lab] = b
    expected = {}
    for key, bars in per.items():
        labels = sorted(bars)
        prev_close = None
        t, last = labels[0], labels[-1]
        while t <= last:
            if t in bars:
                b = bars[t]
                expected[(*key, t)] = (b["open"], b["close"], b["volume"], False)
                prev_close = b["close"]
            elif _trading_minute(t):
                expected[(*key, t)] = (prev_close, prev_close, 0, True)
            t += dt.timedelta(minutes=1)
    got = {(r["exchange"], r["code"], r["datetime"]): (r["open"], r["close"], r["volume"], r["filled"])
           for r in Q.bars_gap_filled(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(close(got[k][0], expected[k][0]) and got[k][2:] == expected[k][2:] for k in got)


def test_bar_coverage(spark, folder, ticks):
    counts = Counter()
    for (e, c, _f, lab), _b in brute.tick_bars(ticks, 1).items():
        if _trading_minute(lab):
            day_end = lab.replace(hour=8, minute=0, second=0, microsecond=0)
            if lab > day_end:
                day_end += dt.timedelta(days=1)
            counts[(e, c, day_end)] += 1
    got = {(r["exchange"], r["code"], r["datetime"]): (r["bars"], r["trading_minutes"], r["coverage"])
           for r in Q.bar_coverage(spark, folder).collect()}
    assert got.keys() == counts.keys()
    for k, n in counts.items():
        assert got[k][0] == n and got[k][1] == 615 and close(got[k][2], n / 615)


def test_backfill_late_rule(spark, folder, ticks, universe):
    subscribed = [t for t in ticks if t["routing_key"] in universe]
    wm = None
    kept = {1: [], 5: []}
    for t in subscribed:
        for n in (1, 5):
            size = n * 60_000_000
            end_ms = (t["instant_us"] - t["instant_us"] % size + size) // 1000
            if wm is None or wm < end_ms - 1:
                kept[n].append(t)
        wm = t["timestamp"] if wm is None else max(wm, t["timestamp"])
    expected = dict(brute.tick_bars(kept[1], 1))
    b5 = brute.tick_bars(kept[5], 5)
    expected.update(b5)
    for n in (15, 30, 60):
        expected.update(brute.cascade(b5, n))
    from tests.helpers import assert_bars_equal

    assert_bars_equal(Q.backfill_bars_late_rule(spark, folder).collect(), expected)


def test_catalog_info_decode(spark, folder):
    import json

    def text(obj, k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    expected = {}
    for r in brute.read_rows(table_path(folder, "instrument_catalog")):
        try:
            obj = json.loads(r["info"])
        except (ValueError, TypeError):
            obj = None
        if not isinstance(obj, dict):
            expected[r["key"]] = (None,) * 7
            continue
        mult = obj.get("multiplier")
        mult = mult if isinstance(mult, int) and not isinstance(mult, bool) and -2**31 <= mult < 2**31 else None
        tick = obj.get("price_tick")
        tick = float(tick) if isinstance(tick, (int, float)) and not isinstance(tick, bool) else None
        exp = text(obj, "expire_date")
        try:
            exp = dt.date.fromisoformat(exp) if exp and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", exp) else None
        except ValueError:
            exp = None
        expected[r["key"]] = (text(obj, "name"), text(obj, "venue"), text(obj, "product"), mult, tick, exp,
                              text(obj, "status"))
    got = {r["key"]: tuple(r[1:]) for r in Q.catalog_info_decode(spark, folder).collect()}
    assert got == expected


def test_simple_groupings(spark, folder, ticks):
    keys = Counter((t["exchange"], t["code"]) for t in ticks)
    got = {(r["exchange"], r["code"]): (r["series_key"], r["ticks"]) for r in Q.instrument_keys(spark, folder).collect()}
    assert got == {k: (None if None in k else f"{k[0]}_{k[1]}", n) for k, n in keys.items()}
    rate = defaultdict(lambda: [0, 0])
    for t in ticks:
        m = t["datetime"].replace(second=0, microsecond=0)
        rate[(t["exchange"], m)][0] += 1
        rate[(t["exchange"], m)][1] += t["volume"]
    got = {(r["exchange"], r["minute"]): [r["ticks"], r["volume"]] for r in Q.tick_rate_per_minute(spark, folder).collect()}
    assert got == dict(rate)
    hours = defaultdict(set)
    for t in ticks:
        if t["exchange"] is not None and t["code"] is not None:
            hours[t["datetime"].replace(minute=0, second=0, microsecond=0)].add((t["exchange"], t["code"]))
    got = {r["hour"]: r["series_approx"] for r in Q.instrument_count_approx(spark, folder).collect()}
    assert got.keys() == hours.keys()
    assert all(abs(got[h] - len(s)) <= max(0.05 * len(s), 0.5) for h, s in hours.items())


def test_most_active(spark, folder, ticks):
    hourly = brute.tick_bars(ticks, 60)
    by_label = defaultdict(list)
    for (e, c, _f, lab), b in hourly.items():
        by_label[lab].append((e, c, b["volume"]))
    expected = {}
    for lab, rows in by_label.items():
        rows.sort(key=lambda x: (-x[2], x[0] is None, x[0] or "", x[1] is None, x[1] or ""))
        for i, (e, c, v) in enumerate(rows[:5]):
            expected[(lab, i + 1)] = (e, c, v)
    got = {(r["datetime"], r["rank"]): (r["exchange"], r["code"], r["volume"]) for r in Q.most_active(spark, folder).collect()}
    assert got == expected


def test_vwap_profile_and_latency(spark, folder, ticks):
    bars1 = brute.tick_bars(ticks, 1)
    got = {(r["exchange"], r["code"], r["datetime"]): (r["volume"], r["vwap"]) for r in Q.vwap_bars(spark, folder).collect()}
    assert got.keys() == {(e, c, lab) for (e, c, _f, lab) in bars1}
    for (e, c, _f, lab), b in bars1.items():
        v, w = got[(e, c, lab)]
        assert v == b["volume"]
        assert (w is None) if b["volume"] == 0 else close(w, b["amount"] / b["volume"])
    prof = defaultdict(lambda: [0, 0])
    for t in ticks:
        prof[(t["exchange"], t["code"], _day_label(t), t["price"])][0] += t["volume"]
        prof[(t["exchange"], t["code"], _day_label(t), t["price"])][1] += 1
    got = {(r["exchange"], r["code"], r["datetime"], r["price"]): [r["volume"], r["ticks"]]
           for r in Q.volume_profile(spark, folder).collect()}
    assert got == dict(prof)
    lat = defaultdict(list)
    for t in ticks:
        received_ms = (t["received_at"] - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
        lat[(t["exchange"], t["datetime"].replace(minute=0, second=0, microsecond=0))].append(received_ms - t["timestamp"])
    got = {(r["exchange"], r["hour"]): r for r in Q.feed_latency_quantiles(spark, folder).collect()}
    assert got.keys() == lat.keys()
    for k, values in lat.items():
        values.sort()
        n = len(values)
        assert got[k]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo_rank = values.index(got[k][col]) + 1
            hi_rank = n - values[::-1].index(got[k][col])
            assert hi_rank >= math.floor(q * n - 0.01 * n) and lo_rank <= math.ceil(q * n + 0.01 * n)


def test_spreads_rollups_and_cascade_differences(spark, folder, ticks):
    bars1 = brute.tick_bars(ticks, 1)
    by = defaultdict(dict)
    for (e, c, _f, lab), b in bars1.items():
        if e is None or c is None:
            continue
        m = re.match(r"^([^\W\d_]+)\D*\d", c)
        if m:
            by[(e, m.group(1), lab)][c] = b["close"]
    expected = {}
    for (e, p, lab), closes in by.items():
        codes = sorted(closes)
        for i, near in enumerate(codes):
            for far in codes[i + 1:]:
                expected[(e, near, far, lab)] = closes[near] - closes[far]
    got = {(r["exchange"], r["near_code"], r["far_code"], r["datetime"]): r["spread"]
           for r in Q.calendar_spreads(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(close(got[k], expected[k]) for k in got)

    # Roll-up from finished one-minute bars: earliest/latest bar by label.
    rolled = {}
    for n in (5, 15, 30, 60):
        groups = defaultdict(list)
        for (e, c, _f, lab), b in bars1.items():
            end_us = (lab - brute.EPOCH) // dt.timedelta(microseconds=1) - brute.OFFSET_US
            start = end_us - 60_000_000
            size = n * 60_000_000
            groups[(e, c, n, brute.label(start - start % size + size))].append((lab, b))
        for k, items in groups.items():
            items.sort(key=lambda x: x[0])
            rolled[k] = dict(open=items[0][1]["open"], close=items[-1][1]["close"],
                             high=max(b["high"] for _, b in items), low=min(b["low"] for _, b in items),
                             volume=sum(b["volume"] for _, b in items), amount=sum(b["amount"] for _, b in items))
    from tests.helpers import assert_bars_equal

    assert_bars_equal(Q.bars_from_1m(spark, folder).collect(), rolled)

    b5 = brute.tick_bars(ticks, 5)
    differs = {}
    for n in (15, 30, 60):
        cas = brute.cascade(b5, n)
        tru = brute.tick_bars(ticks, n)
        for k, c in cas.items():
            t = tru[k]
            differs[k] = (c["open"] != t["open"] or c["high"] != t["high"] or c["low"] != t["low"]
                          or abs(c["amount"] - t["amount"]) > 1e-9 * max(abs(c["amount"]), abs(t["amount"])))
    got = {(r["exchange"], r["code"], r["frequence"], r["datetime"]): r["differs"]
           for r in Q.true_vs_cascade_candles(spark, folder).collect()}
    assert got == differs


def _five_series(rows):
    bars = dict(brute.tick_bars(rows, 1))
    b5 = brute.tick_bars(rows, 5)
    bars.update(b5)
    for n in (15, 30, 60):
        bars.update(brute.cascade(b5, n))
    return bars


def _in_session(w):
    t = w - w.replace(hour=0, minute=0, second=0, microsecond=0)
    h = dt.timedelta
    return (h(hours=9) < t < h(hours=11, minutes=30) or h(hours=13) < t < h(hours=15, minutes=15)
            or h(hours=21) < t < h(hours=23, minutes=59, seconds=59) or h(0) < t < h(hours=2, minutes=30))


def test_trading_hours_and_deduplicated_series(spark, folder, ticks):
    from tests.helpers import assert_bars_equal

    assert_bars_equal(Q.bars_trading_hours(spark, folder).collect(),
                      _five_series([t for t in ticks if _in_session(t["datetime"])]))
    first = {}
    for t in ticks:
        first.setdefault(t["value"], t)
    assert_bars_equal(Q.bars_deduplicated(spark, folder).collect(), _five_series(list(first.values())))


def test_time_normalize_and_late_summary(spark, folder, decoded, ticks):
    expected = {d["seq"]: (d["wall"], d["instant_us"], d["timestamp"])
                for d in decoded if d["reason"] != "not_json" and d.get("wall") is not None}
    got = {r["seq"]: (r["datetime"], r["instant_us"], r["timestamp"]) for r in Q.tick_time_normalize(spark, folder).collect()}
    assert got == expected
    wm = None
    summary = defaultdict(lambda: [0, 0])
    for t in ticks:
        for n in (1, 5):
            size = n * 60_000_000
            end_ms = (t["instant_us"] - t["instant_us"] % size + size) // 1000
            if wm is not None and wm >= end_ms - 1:
                key = (n, t["datetime"].replace(minute=0, second=0, microsecond=0))
                summary[key][0] += 1
                summary[key][1] += t["volume"]
        wm = t["timestamp"] if wm is None else max(wm, t["timestamp"])
    got = {(r["frequence"], r["hour"]): [r["late"], r["late_volume"]] for r in Q.late_tick_summary_query(spark, folder).collect()}
    assert got == dict(summary)


def test_backfill_and_ingest(spark, folder, decoded, ticks, universe):
    from tests.helpers import assert_bars_equal

    assert_bars_equal(Q.backfill_bars(spark, folder).collect(),
                      _five_series([t for t in ticks if t["routing_key"] in universe]))
    got = {r["seq"]: (r["exchange"], r["code"], r["datetime"], r["timestamp"], r["volume"])
           for r in Q.tick_ingest(spark, folder).collect()}
    assert got == {t["seq"]: (t["exchange"], t["code"], t["datetime"], t["timestamp"], t["volume"]) for t in ticks}
