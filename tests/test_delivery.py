"""Delivery: channels, documents, messages and the two sinks."""

import json
import os
import tempfile

import pytest

from tests.test_bars import F1, ticks_df
from tickbars.operators import bars as B
from tickbars.operators import delivery as D
from tickbars.plans import jobs as J

CLOCK = 1589158860000


@pytest.fixture(scope="module")
def f1_bars(spark):
    return B.all_interval_bars(ticks_df(spark, F1), clock_ms=CLOCK).cache()


def test_message_of_first_bar(f1_bars):
    msgs = D.to_messages(f1_bars.where("frequence = 1 and code = 'rb2010'")).collect()
    first = [m for m in msgs if '"datetime":"2020-05-11T09:01:00"' in m["value"]][0]
    assert first["topic"] == "real_min1"
    assert first["key"] == "rb2010"
    body = json.loads(first["value"])
    assert list(body) == ["amount", "close", "code", "datetime", "exchange", "frequence", "high", "low",
                          "open", "timestamp", "volume"]
    assert body == {"amount": 34000.0, "close": 3405.0, "code": "rb2010", "datetime": "2020-05-11T09:01:00",
                    "exchange": "SHFE", "frequence": 1, "high": 3410.0, "low": 3390.0, "open": 3400.0,
                    "timestamp": CLOCK, "volume": 10}
    assert " " not in first["value"]


def test_documents_and_routing(f1_bars, spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    docs = D.to_documents(f1_bars).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert any(d["datetime"] == "2020-05-11 09:01:00" and d["code"] == "rb2010" and d["frequence"] == 1 for d in docs)
    counts = {}
    for r in D.route(f1_bars).collect():
        counts[r["destination"]] = counts.get(r["destination"], 0) + 1
        assert r["feeds_cascade"] == (r["frequence"] == 5)
    assert counts == {"real_min1": 7, "real_min5": 5, "real_min15": 3, "real_min30": 2, "real_min60": 2}


def test_null_code_message_has_no_key_field(spark):
    ticks = ticks_df(spark, [(1, "SHFE", None, "09:00:00", 10, 1)])
    msg = D.to_messages(B.build_bars(ticks, (1,), clock_ms=CLOCK)).collect()[0]
    assert msg["key"] is None
    assert "code" not in json.loads(msg["value"])


def test_table_sink_rerun_replaces_rows(f1_bars, spark):
    out = J.Outputs(tempfile.mkdtemp(prefix="sink-"))
    first = J.bar_table_sink(f1_bars, out).collect()
    assert len(first) == 19
    other = B.all_interval_bars(ticks_df(spark, [(1, "DCE", "a2009", "10:30:00", 5, 1)]), clock_ms=CLOCK)
    J.bar_table_sink(other, out)
    again = J.bar_table_sink(f1_bars, out).collect()
    keys = [(r["exchange"], r["code"], r["frequence"], r["datetime"]) for r in again]
    assert len(keys) == len(set(keys)) == 19 + 5
    assert sorted(map(tuple, first)) == sorted(tuple(r) for r in again if r["code"] != "a2009")
    parts = sorted(p for p in os.listdir(out.bars) if p.startswith("frequence="))
    assert parts == ["frequence=1", "frequence=15", "frequence=30", "frequence=5", "frequence=60"]


class FailingPublisher:
    """Made up for the test: refuses every message for one topic."""

    def send(self, topic, key, value):
        if topic == "real_min30":
            raise OSError("broker refused the message")

    def close(self):
        pass


def test_message_sink_fails_or_logs(f1_bars):
    with pytest.raises(Exception):
        D.publish(D.to_messages(f1_bars), FailingPublisher).collect()
    counts = D.publish(D.to_messages(f1_bars), FailingPublisher, log_only=True).groupBy().sum().first()
    assert counts[0] == 17 and counts[1] == 2


def test_message_sink_holds_each_bar(f1_bars, spark):
    out = J.Outputs("file://" + tempfile.mkdtemp(prefix="msgsink-"))
    held = J.bar_message_sink(f1_bars, out).collect()
    expected = D.to_messages(f1_bars).collect()
    assert sorted(map(tuple, held)) == sorted(map(tuple, expected))


def test_merge_finishes_what_an_interrupted_one_had_staged(spark, monkeypatch):
    """A run that dies while it swaps the merged partitions in loses no row of the table."""
    out = J.Outputs(tempfile.mkdtemp(prefix="swap-"))
    bars = lambda price, minute: B.build_bars(ticks_df(spark, [(1, "DCE", "a2009", f"10:{minute}:00", price, 1)]), (1,), clock_ms=CLOCK)
    J.bar_table_sink(bars(5, 30), out)
    real = D.delete_own

    def die(spark_, path):
        # what a crash in the middle of the swap leaves: the partition gone, the staged content whole
        real(spark_, os.path.join(out.bars, "frequence=1"))
        raise KeyboardInterrupt

    monkeypatch.setattr(D, "delete_own", die)
    with pytest.raises(KeyboardInterrupt):
        J.bar_table_sink(bars(6, 31), out)
    monkeypatch.setattr(D, "delete_own", real)
    rows = J.bar_table_sink(bars(7, 32), out).collect()
    assert sorted((r["datetime"][-5:], r["close"]) for r in rows) == [("31:00", 5.0), ("32:00", 6.0), ("33:00", 7.0)]
    # the left-over is not swapped in again
    assert len(J.bar_table_sink(bars(8, 32), out).collect()) == 3


def test_bar_delivery_stores_and_sends_the_same_bars(spark):
    from tests.conftest import data_dir
    from tickbars.plans import queries as Q

    folder = data_dir("sf0.001")
    out = J.Outputs(tempfile.mkdtemp(prefix="delivery-"))
    stored = J.bar_delivery(spark, os.path.join(folder, "tick_feed.parquet"), os.path.join(folder, "instrument_catalog.parquet"), out)
    key = lambda r: (r["exchange"], r["code"], r["frequence"], str(r["datetime"])[:19], r["open"], r["close"], r["volume"])
    expected = sorted(map(key, Q.backfill_bars(spark, folder).collect()), key=str)
    assert sorted(map(key, stored.collect()), key=str) == expected
    sent = [json.loads(m["value"]) for m in D.read_folder_messages(spark, out.messages).collect()]
    assert sorted(((m.get("exchange"), m.get("code"), m["frequence"], m["datetime"].replace("T", " ")) for m in sent), key=str) == \
        sorted((e[:4] for e in expected), key=str)
