"""Reports, strict ingest, file formats and the store's migration against plain Python."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.brute import decode, read_rows, tick_bars, ticks
from tests.conftest import data_dir
from tests.helpers import close
from tickbars.functions.calendar import TradingCalendar
from tickbars.operators import reports as R
from tickbars.operators import store as S
from tickbars.plans import jobs as J
from tickbars.plans import queries as Q
from tickbars.sources import CATALOG_SCHEMA, FEED_SCHEMA, formats

SAMPLES = ("sf0.001", "odd")
DAY = 1440


def feed_of(name):
    return os.path.join(data_dir(name), "tick_feed.parquet")


def agree(rows, expected: dict, keys: int):
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    assert len(got) == len(rows)
    assert got.keys() == expected.keys(), list(got.keys() ^ expected.keys())[:5]
    for key, values in expected.items():
        assert all(close(a, b) for a, b in zip(got[key], values, strict=True)), (key, got[key], values)


def catalog(name):
    out = {}
    for r in read_rows(os.path.join(data_dir(name), "instrument_catalog.parquet")):
        try:
            info = json.loads(r["info"])
        except (ValueError, TypeError):
            info = None
        info = info if isinstance(info, dict) else {}
        product, multiplier = info.get("product"), info.get("multiplier")
        out[r["key"]] = (product if isinstance(product, str) else None, multiplier if type(multiplier) is int else None)
    return out


def entry(known, exchange, code):
    return known.get(f"{exchange}_{code}", (None, None)) if exchange is not None and code is not None else (None, None)


@pytest.mark.parametrize("name", SAMPLES)
def test_turnover(spark, name):
    known, expected = catalog(name), defaultdict(lambda: [0, 0, 0.0, 0])
    for (exchange, code, _, day), bar in tick_bars(ticks(feed_of(name)), DAY).items():
        product, multiplier = entry(known, exchange, code)
        for key in ((day, "product", exchange, product), (day, "venue", exchange, None), (day, "market", None, None)):
            total = expected[key]
            total[0] += 1
            total[1] += bar["volume"]
            total[2] += bar["amount"] * (multiplier or 0)
            total[3] += multiplier is None
    agree(Q.turnover_report(spark, data_dir(name)).collect(), expected, 4)


@pytest.mark.parametrize("name", SAMPLES)
def test_main_contracts(spark, name):
    known, rows = catalog(name), ticks(feed_of(name))
    best = {}
    for (exchange, code, _, day), bar in tick_bars(rows, DAY).items():
        if product := entry(known, exchange, code)[0]:
            best[exchange, product, day] = min(best.get((exchange, product, day), (1, "")), (-bar["volume"], code))
    expected = {}
    for (exchange, code, _, at), bar in tick_bars(rows, 5).items():
        day = (at - dt.timedelta(minutes=5) - dt.timedelta(hours=8)).replace(hour=8, minute=0) + dt.timedelta(days=1)
        product = entry(known, exchange, code)[0]
        if product and best[exchange, product, day][1] == code:
            expected[exchange, product, at] = (code, *(bar[m] for m in R.MEASURES))
    agree(Q.main_contract_bars(spark, data_dir(name)).collect(), expected, 3)


@pytest.mark.parametrize("name", SAMPLES)
def test_bars_by_trading_day(spark, name):
    groups = defaultdict(list)
    for t in sorted(ticks(feed_of(name)), key=lambda t: t["seq"]):
        day = json.loads(t["value"]).get("trading_day")
        try:
            day = dt.datetime.strptime(day, "%Y%m%d").date() if isinstance(day, str) and re.fullmatch("[0-9]{8}", day) else None
        except ValueError:
            day = None
        groups[t["exchange"], t["code"], day].append(t)
    expected = {}
    for key, group in groups.items():
        prices = [t["price"] for t in group]
        expected[key] = (prices[0], max(prices), min(prices), prices[-1], sum(t["volume"] for t in group), sum(t["price"] * t["volume"] for t in group))
    agree(Q.bars_by_trading_day(spark, data_dir(name)).collect(), expected, 3)


def late_counts(rows, delays):
    bars, seen = defaultdict(list), None
    for t in sorted(rows, key=lambda t: t["seq"]):
        for n in (1, 5):
            end = (t["instant_us"] // (n * 60_000_000) + 1) * n * 60_000
            bars[n, t["exchange"], t["code"], end].append((-1 if seen is None else seen - end + 1, t["volume"]))
        seen = max(seen or t["timestamp"], t["timestamp"])
    for n in (1, 5):
        for d in delays:
            late = [[(past >= 1000 * d, v) for past, v in bar] for key, bar in bars.items() if key[0] == n]
            counts = [sum(is_late for is_late, _ in bar) for bar in late]
            yield (n, d), (sum(counts), sum(v for bar in late for is_late, v in bar if is_late), sum(0 < c < len(bar) for c, bar in zip(counts, late)), sum(c == len(bar) for c, bar in zip(counts, late)))


@pytest.mark.parametrize("name", SAMPLES)
def test_watermark_delay_costs(spark, name):
    found = Q.watermark_delay_costs(spark, data_dir(name)).collect()
    agree(found, dict(late_counts(ticks(feed_of(name)), R.DELAYS)), 2)
    empty = R.watermark_delay_costs(Q.tick_decode(spark, data_dir(name)).limit(0), delays=[3]).collect()
    assert sorted(map(tuple, empty)) == [(1, 3, 0, 0, 0, 0), (5, 3, 0, 0, 0, 0)]


@pytest.mark.parametrize("name", SAMPLES)
def test_store_gaps(spark, name):
    def trading(at):
        minute = at.hour * 60 + at.minute
        return at.second == 0 and minute % 5 == 0 and any(lo <= minute < hi for lo, hi in ((540, 690), (780, 915), (1260, 1440), (0, 150)))

    step, series = dt.timedelta(minutes=5), defaultdict(set)
    for r in read_rows(os.path.join(data_dir(name), "bar_store.parquet")):
        at = stored_label(r["datetime"])
        if r["frequence"] == 5 and at and trading(at - step):
            series[r["exchange"], r["code"]].add(at)
    expected = {}
    for (exchange, code), labels in series.items():
        labels = sorted(labels)
        for a, b in zip(labels, labels[1:]):
            missing = [t for i in range(1, (b - a) // step) if trading((t := a + i * step) - step)]
            if missing:
                expected[exchange, code, missing[0]] = (missing[-1], len(missing))
    found = Q.bar_store_gaps(spark, data_dir(name)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)


def stored_label(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text and re.fullmatch(S.LABEL_PATTERN[1:-2], text) else None
    except ValueError:
        return None


def test_calendar_numbers_every_trading_window_once(spark):
    calendar = TradingCalendar(15)
    starts = spark.range(0, 4 * 24 * 60).selectExpr("timestampadd(MINUTE, id, TIMESTAMP_NTZ'1969-12-30 00:00:00') AS at")
    found = starts.select("at", calendar.number("at").alias("n")).where("n is not null").select("at", "n", calendar.label(F.col("n")).alias("back")).orderBy("at").collect()
    numbers = [r["n"] for r in found]
    assert numbers == list(range(numbers[0], numbers[0] + len(numbers))) and all(r["at"] == r["back"] for r in found)
    with pytest.raises(ValueError):
        TradingCalendar(7).windows_a_day()


@pytest.mark.parametrize("name", SAMPLES)
def test_corrections_turn_live_bars_into_right_ones(spark, name):
    folder = data_dir(name)
    changes = Q.live_bar_corrections(spark, folder)
    right, live = Q.backfill_bars(spark, folder), Q.backfill_bars_late_rule(spark, folder)
    as_dict = lambda rows: {tuple(r[k] for k in ("exchange", "code", "frequence", "datetime")): tuple(r[m] for m in R.MEASURES) for r in rows}
    right_rows, live_rows = as_dict(right.collect()), as_dict(live.collect())
    same = lambda a, b: a[:5] == b[:5] and abs(a[5] - b[5]) <= 1e-9 * max(abs(a[5]), abs(b[5]))
    expected = Counter("missing" if k not in live_rows else "changed" for k, v in right_rows.items() if k not in live_rows or not same(v, live_rows[k]))
    assert Counter(r["status"] for r in changes.collect()) == expected and expected["missing"] and expected["changed"]
    applied = R.apply_changes(live, changes).collect()
    assert len(applied) == len(right_rows)
    assert all(same(v, right_rows[k]) for k, v in as_dict(applied).items())


@pytest.mark.parametrize("name", SAMPLES)
def test_crossover_backtest(spark, name):
    series = defaultdict(list)
    for (exchange, code, _, at), bar in sorted(tick_bars(ticks(feed_of(name)), 5).items(), key=lambda b: b[0][3]):
        if bar["close"] > 0:
            series[exchange, code].append(bar["close"])
    expected = {}
    for key, closes in series.items():
        held = trades = 0
        profit = best = fall = 0.0
        for i in range(len(closes) - 1):
            a, b = sum(closes[max(0, i - 4):i + 1]) / 5, sum(closes[max(0, i - 19):i + 1]) / 20
            signal = 0 if i < 19 or abs(a - b) <= 1e-9 * max(a, b) else 1 if a > b else -1
            trades += signal != held
            held = signal
            profit += signal * (closes[i + 1] - closes[i])
            best = max(best, profit)
            fall = max(fall, best - profit)
        expected[key] = (len(closes), trades, profit, fall)
    agree(Q.crossover_backtest(spark, data_dir(name)).collect(), expected, 2)


def test_strict_ingest_names_the_first_bad_message_and_keeps_the_table(spark, tmp_path):
    body = json.dumps({"symbol": "ab2405", "exchange": "X", "datetime": "2024-03-11 09:00:00", "last_price": 1, "volume": 1})
    feed = lambda rows, name: spark.createDataFrame([(i, v, "", False, None) for i, v in rows], FEED_SCHEMA).repartition(3).write.parquet(str(tmp_path / name))
    feed([(5, body), (6, body)], "good")
    feed([(9, "PING"), (7, body), (8, '{"a":1}'), (12, "")], "bad")
    table = str(tmp_path / "ticks")
    assert [r["seq"] for r in J.tick_ingest_strict(spark, str(tmp_path / "good"), table).orderBy("seq").collect()] == [5, 6]
    with pytest.raises(J.BadMessage) as failure:
        J.tick_ingest_strict(spark, str(tmp_path / "bad"), table)
    assert (failure.value.seq, failure.value.value, failure.value.reason) == (8, '{"a":1}', "bad_datetime")
    assert sorted(r["seq"] for r in spark.read.parquet(table).collect()) == [5, 6]


@pytest.mark.parametrize("name", SAMPLES)
def test_strict_query_returns_the_first_reject(spark, name):
    first = min((d for d in decode(feed_of(name)) if d["reason"]), key=lambda d: d["seq"])
    assert [tuple(r) for r in Q.tick_ingest_strict(spark, data_dir(name)).collect()] == [(first["seq"], first["value"], first["reason"])]


# Texts that a text file easily loses, made up for this test.
HARD_TEXTS = [None, "", " ", "  a b ", "a,b", 'say "x"', '"', "\\", "\\n", "\\\\n", "a\nb\r\nc\\", "\r", "é漢😀", "null", "NaN", "#x", "\\N", "'", '""', "\t", "\\\n", 'a\\"b,"c\\']


@pytest.mark.parametrize("fmt", formats.FORMATS)
def test_formats_lose_nothing(spark, tmp_path, fmt):
    numbers = [0.1, 1 / 3, 5e-324, -0.0, 1.7976931348623157e308, None]
    rows = [(i, t, u, numbers[i % 6], dt.datetime(2024, 3, 10, 2, 30, 0, i * 7), i % 2) for i, t in enumerate(HARD_TEXTS) for u in HARD_TEXTS[:4]]
    table = spark.createDataFrame(rows, "i long, t string, u string, d double, n timestamp_ntz, p int").selectExpr("*", "timestamp_micros(1710000000123456 + i) AS z")
    formats.writer(table, fmt).partitionBy("p").save(str(tmp_path / fmt))
    expected = sorted(map(repr, table.collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    got = formats.read(spark, str(tmp_path / fmt), fmt, table.schema).select(*table.columns).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert sorted(map(repr, got)) == expected


@pytest.mark.parametrize("source, sink", [("json", "csv"), ("csv", "json"), ("orc", "orc")])
def test_backfill_from_and_to_other_formats(spark, tmp_path, source, sink):
    body = lambda code, at, price: json.dumps({"symbol": code, "exchange": None if code is None else " X,", "datetime": f"2024-03-11 {at}", "last_price": price, "volume": 3}, indent=1)
    rows = [(1, body("ab", "09:00:01", 0.1), "ab", False, None), (2, body("", "09:00:02", 1 / 3), "ab", False, None), (3, body(None, "09:07:02", 7), "ab", True, None), (4, 'bad "\\\n,', "ab", False, None)]
    names = {}
    for fmt in (source, "parquet"):
        names[fmt] = str(tmp_path / f"feed-{fmt}"), str(tmp_path / f"catalog-{fmt}"), J.Outputs(str(tmp_path / f"out-{fmt}"))
        formats.writer(spark.createDataFrame(rows, FEED_SCHEMA), fmt).save(names[fmt][0])
        formats.writer(spark.createDataFrame([("X_ab", "")], CATALOG_SCHEMA), fmt).save(names[fmt][1])
    columns = ["exchange", "code", "frequence", "datetime", *R.MEASURES]
    expected = J.backfill_bars(spark, *names["parquet"]).select(*columns).collect()
    for _ in range(2):  # a rerun replaces its own rows
        got = J.backfill_bars(spark, *names[source], source, sink).select(*columns).collect()
        assert sorted(map(repr, got)) == sorted(map(repr, expected)) and len(got) == 15
    rejected = spark.read.parquet(names[source][2].quarantine).collect()
    assert [(r["seq"], r["value"]) for r in rejected] == [(4, 'bad "\\\n,')]


@pytest.mark.parametrize("name", SAMPLES)
def test_store_migration(spark, name, tmp_path):
    path = os.path.join(data_dir(name), "bar_store.parquet")
    broken = defaultdict(set)
    for r in Q.bar_store_check(spark, data_dir(name)).collect():
        broken[r["doc_id"]].add(r["rule"])
    expected, rejected = {}, set()
    for r in read_rows(path):
        if r["doc_id"] in broken or r["datetime"] is None or r["frequence"] is None:
            rejected.add(r["doc_id"])
            continue
        key = (r["exchange"], r["code"], r["frequence"], stored_label(r["datetime"]))
        expected[key] = max(expected.get(key, ((-1, ""), None)), ((r["timestamp"], r["doc_id"]), tuple(r[m] for m in (*R.MEASURES, "timestamp"))), key=lambda x: x[0])
    out = J.Outputs(str(tmp_path))
    for _ in range(2):
        rows = J.migrate_bar_store(spark, path, out).collect()
        assert len(rows) == len(expected)
        assert {tuple(r)[:4]: tuple(r[m] for m in (*R.MEASURES, "timestamp")) for r in rows} == {k: v[1] for k, v in expected.items()}
        assert {r["doc_id"] for r in spark.read.parquet(out.quarantine).collect()} == rejected
