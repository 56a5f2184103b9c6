"""Decoding checked against a plain-Python decoder, plus hand-made cases."""

import pytest

from tests import brute
from tests.conftest import data_dir
from tests.helpers import close
from tickbars.operators.decode import decode_ticks, normalize_time, tick_rejects
from tickbars.sources import FEED_SCHEMA, read_feed, table_path


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, name):
    path = table_path(data_dir(name), "tick_feed")
    expected = {d["seq"]: d for d in brute.decode(path)}
    feed = read_feed(spark, path)
    ticks = {r["seq"]: r.asDict() for r in decode_ticks(feed).collect()}
    rejects = {r["seq"]: r.asDict() for r in tick_rejects(feed).collect()}
    assert not set(ticks) & set(rejects)
    assert set(ticks) | set(rejects) == set(expected)
    for seq, r in rejects.items():
        assert expected[seq]["reason"] == r["reason"], (seq, r)
        assert expected[seq]["value"] == r["value"]
    for seq, t in ticks.items():
        e = expected[seq]
        assert e["reason"] is None, (seq, e["reason"], e["value"][:200])
        for col in ("exchange", "code", "datetime", "timestamp", "volume"):
            assert t[col] == e[col], (seq, col, t[col], e[col])
        assert close(t["price"], e["price"]), (seq, t["price"], e["price"])


def _feed(spark, bodies):
    rows = [(i + 1, b, "rb2010", False, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


BASE = '{"symbol": "rb2010", "exchange": "SHFE", "datetime": "2020-05-11 09:00:00", "last_price": 3400.0, "volume": 2}'


def _with(**changes):
    import json

    body = json.loads(BASE)
    for k, v in changes.items():
        if v is KeyError:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def test_decoding_cases(spark):
    bodies = [
        BASE,
        _with(datetime="2020-05-11 09:00:00.500999"),
        _with(extra=1),
        _with(last_price="3400.5"),
        _with(volume=2.9),
        _with(last_price=KeyError),
        _with(volume=None),
        _with(symbol="rb_2010"),
        _with(symbol=KeyError),
        _with(datetime="2020-05-11 09:00:00."),
        _with(datetime="2020-05-11 09:00:00.500"),
        _with(datetime="2020-05-11 09:00:00.5000000"),
        _with(datetime=KeyError),
        _with(last_price="abc"),
        "not json",
        _with(datetime="2020-02-30 09:00:00"),
        _with(datetime="2020-05-11 24:00:00"),
        BASE.replace("3400.0", "NaN"),
        BASE.replace("3400.0", "-Infinity"),
        _with(volume="1e99"),
        _with(volume="12a"),
        _with(volume=""),
        _with(last_price="null"),
        _with(volume=-7.9),
        BASE + " trailing",
        "",
        '{"heartbeat":1}',
    ]
    feed = _feed(spark, bodies)
    ticks = {r["seq"]: r for r in decode_ticks(feed).collect()}
    rejects = {r["seq"]: r["reason"] for r in tick_rejects(feed).collect()}
    assert ticks[1]["timestamp"] == 1589158800000
    assert ticks[2]["timestamp"] == 1589158800500
    assert ticks[3]["price"] == 3400.0
    assert ticks[4]["price"] == 3400.5
    assert ticks[5]["volume"] == 2
    assert ticks[6]["price"] == 0.0
    assert ticks[7]["volume"] == 0
    assert ticks[8]["code"] == "rb_2010"
    assert ticks[9]["code"] is None
    for seq in (10, 11, 12, 13, 16, 17):
        assert rejects[seq] == "bad_datetime", seq
    assert rejects[14] == "bad_price"
    assert rejects[15] == "not_json"
    assert rejects[18] == "bad_price"
    assert rejects[19] == "bad_price"
    assert rejects[20] == "bad_volume"
    assert rejects[21] == "bad_volume"
    assert ticks[22]["volume"] == 0
    assert ticks[23]["price"] == 0.0
    assert ticks[24]["volume"] == -7
    assert rejects[25] == "not_json"
    assert rejects[26] == "not_json"
    assert rejects[27] == "bad_datetime"


def test_time_normalize_ignores_session_zone(spark):
    feed = _feed(spark, [_with(datetime="2024-03-11 09:00:00.123456"), _with(last_price="abc")])
    rows = {r["seq"]: r for r in normalize_time(feed).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["instant_us"] == 1710118800123456
    assert rows[1]["timestamp"] == 1710118800123
