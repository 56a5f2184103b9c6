"""Plain-Python versions of the job's rules, used to check the Spark plans.

They read the same Parquet tables with pyarrow and loop over rows, so they
are slow and only meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?")
PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
EPOCH = dt.datetime(1970, 1, 1)
OFFSET_US = 8 * 3600 * 1_000_000
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
_MISSING = object()


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def _text(x):
    if x is None or x is _MISSING:
        return None
    if isinstance(x, str):
        return x
    return json.dumps(x)


def _stamp(x):
    if not isinstance(x, str) or not STAMP.fullmatch(x):
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in x else "%Y-%m-%d %H:%M:%S"
    try:
        return dt.datetime.strptime(x, fmt)
    except ValueError:
        return None


def _price(x):
    if x is _MISSING or x is None or (isinstance(x, str) and x in ("", "null")):
        return 0.0, True
    if isinstance(x, bool):
        return None, False
    if isinstance(x, (int, float)):
        v = float(x) if not (isinstance(x, int) and abs(x) > 1e308) else math.inf
        return v, math.isfinite(v)
    if isinstance(x, str) and PLAIN.fullmatch(x):
        v = float(x)
        return v, math.isfinite(v)
    return None, False


def _volume(x):
    if x is _MISSING or x is None or (isinstance(x, str) and x in ("", "null")):
        return 0, True
    if isinstance(x, bool):
        return None, False
    if isinstance(x, int):
        return x, LONG_MIN <= x <= LONG_MAX
    if isinstance(x, float):
        if not math.isfinite(x):
            return None, False
        v = int(x)
        return v, LONG_MIN <= v <= LONG_MAX
    if isinstance(x, str) and PLAIN.fullmatch(x):
        try:
            v = int(Decimal(x))
        except InvalidOperation:
            return None, False
        return v, LONG_MIN <= v <= LONG_MAX
    return None, False


def decode_row(row: dict) -> dict:
    """Tick fields and reason of one feed row."""
    out = {"seq": row["seq"], "value": row["value"], "reason": None,
           "routing_key": row.get("routing_key"), "received_at": row.get("received_at")}
    try:
        obj = json.loads(row["value"])
    except (ValueError, TypeError):
        obj = None
    if not isinstance(obj, dict):
        out["reason"] = "not_json"
        return out
    wall = _stamp(obj.get("datetime", _MISSING))
    price, price_ok = _price(obj.get("last_price", _MISSING))
    volume, volume_ok = _volume(obj.get("volume", _MISSING))
    if wall is None:
        out["reason"] = "bad_datetime"
    elif not price_ok:
        out["reason"] = "bad_price"
    elif not volume_ok:
        out["reason"] = "bad_volume"
    out["wall"] = wall
    if wall is not None:
        delta = wall - EPOCH
        wall_us = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
        out["instant_us"] = wall_us - OFFSET_US
        out["timestamp"] = out["instant_us"] // 1000
    out.update(
        exchange=_text(obj.get("exchange", _MISSING)),
        code=_text(obj.get("symbol", _MISSING)),
        datetime=wall,
        price=price,
        volume=volume,
        routing_key=row.get("routing_key"),
        received_at=row.get("received_at"),
    )
    return out


def decode(path: str) -> list[dict]:
    return [decode_row(r) for r in read_rows(path)]


def ticks(path: str) -> list[dict]:
    return [d for d in decode(path) if d["reason"] is None]


def label(end_us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=end_us + OFFSET_US)


def fold(points, length_min: int):
    """points: (exchange, code, order, t_us, price, volume) -> bars keyed by label."""
    size = length_min * 60_000_000
    groups = defaultdict(list)
    for p in points:
        end = p[3] - (p[3] % size) + size
        groups[(p[0], p[1], end)].append(p)
    out = {}
    for (e, c, end), ps in groups.items():
        ps.sort(key=lambda p: p[2])
        prices = [p[4] for p in ps]
        out[(e, c, length_min, label(end))] = dict(
            open=prices[0], close=prices[-1], high=max(prices), low=min(prices),
            volume=sum(p[5] for p in ps), amount=sum(p[4] * p[5] for p in ps),
        )
    return out


def tick_bars(tick_rows, length_min: int):
    pts = [(t["exchange"], t["code"], t["seq"], t["instant_us"], t["price"], t["volume"]) for t in tick_rows]
    return fold(pts, length_min)


def cascade(bars5: dict, length_min: int):
    pts = []
    for (e, c, _f, lab), b in bars5.items():
        delta = lab - EPOCH
        end_us = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds - OFFSET_US
        pts.append((e, c, end_us, end_us - 1000, b["close"], b["volume"]))
    return fold(pts, length_min)
