"""Odd message bodies, tiny prices and huge volumes; every message here is made up."""

import pytest

from tickbars.functions.keys import product_of_code
from tickbars.operators import bars as B
from tickbars.operators.analytics import return_correlation
from tickbars.operators.decode import decode_feed, decode_ticks
from tests.conftest import data_dir
from tickbars.plans import queries as Q

GOOD = '{"symbol":"kx2405","exchange":"SQX","datetime":"2024-03-11 09:00:01","last_price":12.5,"volume":3}'


def feed(spark, *bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "seq long, value string")


@pytest.mark.parametrize("tail", ["}", ' {"a":1}', ',{"b":2}', " x }", "]", ","])
def test_only_one_whole_object_is_a_message(spark, tail):
    rows = decode_feed(feed(spark, GOOD, GOOD + tail, f" {GOOD}\r\n", f"[{GOOD}]")).orderBy("seq").collect()
    assert [r["reason"] for r in rows] == [None, "not_json", None, "not_json"]


def test_values_end_where_they_should(spark):
    stamp = GOOD.replace("09:00:01", "09:00:01\\n")
    price = GOOD.replace("12.5", '"12.5\\n"')
    assert [r["reason"] for r in decode_feed(feed(spark, stamp, price)).orderBy("seq").collect()] == ["bad_datetime", "bad_price"]


@pytest.mark.parametrize("text,volume", [("5.9999999999999999999999", 5), ('"5.9999999999999999999999"', 5), ("-5.9", -5), ('".5"', 0), ("1e3", 1000), ('"+7."', 7)])
def test_volumes_are_cut_not_rounded(spark, text, volume):
    assert decode_ticks(feed(spark, GOOD.replace('"volume":3', f'"volume":{text}'))).collect()[0]["volume"] == volume


def test_amount_of_tiny_prices_and_huge_volumes(spark):
    tiny = GOOD.replace("12.5", "0.0000004").replace('"volume":3', '"volume":1000000')
    other = lambda price, volume: GOOD.replace("kx2405", "kx2406").replace("12.5", price).replace('"volume":3', f'"volume":{volume}')
    ticks = decode_ticks(feed(spark, tiny, other("1", 2**63 - 1), other("1e17", 10**16)))
    bars = {r["code"]: r for r in B.all_interval_bars(ticks).where("frequence = 1").collect()}
    assert bars["kx2405"]["amount"] == pytest.approx(0.4)
    assert bars["kx2406"]["volume"] is None and bars["kx2406"]["amount"] == pytest.approx(1e33)


def test_product_is_what_stands_before_the_first_digit(spark):
    codes = spark.createDataFrame([("kx2405",), ("kx_2405",), ("2405",), ("kx",), ("_kx2405",)], "code string")
    assert [r[0] for r in codes.select(product_of_code("code")).collect()] == ["kx", "kx", None, None, None]


def test_correlation_does_not_depend_on_the_block_size(spark):
    rets = Q.bar_returns(spark, data_dir("sf0.001")).cache()
    key = lambda rows: {(r["exchange_a"], r["code_a"], r["exchange_b"], r["code_b"]): (r["n"], round(r["corr"], 9)) for r in rows}
    whole = key(return_correlation(rets, min_pairs=5).collect())
    assert whole and key(return_correlation(rets, min_pairs=5, block_series=9).collect()) == whole


def test_a_bad_message_can_end_the_job(spark):
    assert decode_ticks(feed(spark, GOOD), on_error="fail").count() == 1
    assert decode_ticks(feed(spark, GOOD, "{}")).count() == 1
    with pytest.raises(Exception, match="message 1 is no tick: bad_datetime"):
        decode_ticks(feed(spark, GOOD, "{}"), on_error="fail").collect()
