"""Bar-store queries over the sf0.01 and odd stores against plain-Python versions."""

import datetime as dt
import re

import pytest

from tests import brute
from tests.conftest import data_dir
from tests.helpers import close
from tickbars.plans import queries as Q
from tickbars.sources import table_path

LABEL = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _label(text):
    if text is None or not LABEL.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _dedupe(rows):
    best = {}
    for r in rows:
        k = (r["exchange"], r["code"], r["frequence"], r["datetime"])
        rank = (r["timestamp"] is not None, r["timestamp"] or 0, r["doc_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [v[1] for v in best.values()]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_cascade_from_store(spark, name):
    folder = data_dir(name)
    docs = _dedupe(brute.read_rows(table_path(folder, "bar_store")))
    points = []
    for r in docs:
        wall = _label(r["datetime"])
        if r["frequence"] != 5 or r["close"] is None or r["volume"] is None or wall is None:
            continue
        delta = wall - brute.EPOCH
        end_us = (delta.days * 86400 + delta.seconds) * 1_000_000 - brute.OFFSET_US
        points.append((r["exchange"], r["code"], end_us, end_us - 1000, r["close"], r["volume"]))
    expected = {}
    for n in (15, 30, 60):
        expected.update(brute.fold(points, n))
    got = {(r["exchange"], r["code"], r["frequence"], r["datetime"]): r
           for r in Q.bars_cascade_from_store(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        for m in ("open", "high", "low", "close", "volume", "amount"):
            assert close(got[k][m], e[m]), (k, m)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_store_check(spark, name):
    folder = data_dir(name)
    expected = set()
    for r in brute.read_rows(table_path(folder, "bar_store")):
        d = r["doc_id"]
        lo, hi, o, c, f = r["low"], r["high"], r["open"], r["close"], r["frequence"]
        if lo is not None and hi is not None:
            if lo > hi:
                expected.add((d, "low_above_high"))
            if o is not None and (o < lo or o > hi):
                expected.add((d, "open_out"))
            if c is not None and (c < lo or c > hi):
                expected.add((d, "close_out"))
        if r["volume"] is not None and r["volume"] < 0:
            expected.add((d, "negative_volume"))
        if r["amount"] is None:
            expected.add((d, "missing_amount"))
        if r["timestamp"] is None:
            expected.add((d, "missing_timestamp"))
        wall = _label(r["datetime"])
        if r["datetime"] is not None and wall is None:
            expected.add((d, "bad_datetime"))
        if f is not None and (f <= 0 or (wall is not None and (
                (wall - brute.EPOCH - dt.timedelta(hours=8)) % dt.timedelta(minutes=f) != dt.timedelta(0)))):
            expected.add((d, "unaligned"))
        if f is not None and r["collection"] != f"real_min{f}":
            expected.add((d, "collection_mismatch"))
        if r["code"] in (None, "null") or r["exchange"] in (None, "null"):
            expected.add((d, "null_text"))
    got = {(r["doc_id"], r["rule"]) for r in Q.bar_store_check(spark, folder).collect()}
    assert got == expected


def _rebuilt(folder):
    rows = brute.decode(table_path(folder, "tick_feed"))
    codes = set()
    for r in brute.read_rows(table_path(folder, "instrument_catalog")):
        parts = r["key"].split("_")
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) == 2:
            codes.add(parts[1])
    ticks = [t for t in rows if t["reason"] is None and t["routing_key"] in codes]
    bars = dict(brute.tick_bars(ticks, 1))
    b5 = brute.tick_bars(ticks, 5)
    bars.update(b5)
    for n in (15, 30, 60):
        bars.update(brute.cascade(b5, n))
    return {(e, c, f, lab.strftime("%Y-%m-%d %H:%M:%S")): b for (e, c, f, lab), b in bars.items()}


def test_audit_and_upsert(spark):
    folder = data_dir("sf0.01")
    rebuilt = _rebuilt(folder)
    stored = {(r["exchange"], r["code"], r["frequence"], r["datetime"]): r
              for r in _dedupe(brute.read_rows(table_path(folder, "bar_store")))}
    audit = {(r["exchange"], r["code"], r["frequence"], r["datetime"]): r
             for r in Q.bar_store_audit(spark, folder).collect()}
    assert set(audit) == set(stored) & set(rebuilt)
    for k, r in audit.items():
        s, b = stored[k], rebuilt[k]
        same = all(s[m] is not None and s[m] == b[m] for m in ("open", "high", "low", "close", "volume")) and (
            s["amount"] is not None and abs(s["amount"] - b["amount"]) <= 1e-9 * max(abs(s["amount"]), abs(b["amount"])))
        assert r["status"] == ("match" if same else "mismatch"), k
    merged = {(r["exchange"], r["code"], r["frequence"], r["datetime"]): r
              for r in Q.bar_store_upsert(spark, folder).collect()}
    assert set(merged) == set(stored) | set(rebuilt)
    for k, r in merged.items():
        assert r["source"] == ("new" if k in rebuilt else "stored")
        if k not in rebuilt:
            assert r["close"] == stored[k]["close"] and r["timestamp"] == stored[k]["timestamp"]
