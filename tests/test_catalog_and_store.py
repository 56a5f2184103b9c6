"""Catalog and bar-store queries against their reference SQL and worked examples."""

import duckdb
import pytest

from tests.conftest import data_dir
from tickbars.operators import store as S
from tickbars.operators import universe as U
from tickbars.plans import queries as Q
from tickbars.sources import FEED_SCHEMA, table_path
from tickbars.sources.tables import FEED_SCAN_SQL

CASES = [
    (Q.tick_feed_scan, FEED_SCAN_SQL),
    (Q.instrument_catalog_scan, U.CATALOG_KEYS_SQL),
    (Q.instrument_universe, U.UNIVERSE_SQL),
    (Q.catalog_rejects, U.CATALOG_REJECTS_SQL),
    (Q.venue_code_conflicts, U.VENUE_CODE_CONFLICTS_SQL),
    (Q.bar_store_dedupe, S.DEDUPE_SQL),
]


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("tick_feed", "instrument_catalog", "bar_store"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.execute(sql).fetchall()


def _norm(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, name, query, sql):
    folder = data_dir(name)
    got = sorted((_norm(r) for r in query(spark, folder).collect()), key=repr)
    expected = sorted((_norm(r) for r in _duck(folder, sql)), key=repr)
    assert got == expected


def test_catalog_worked_example(spark):
    keys = ["SHFE_rb2010", "DCE_rb2010", "SHFE_cu_", "_ag", "SHFE_", "m2009", "DCE_m_2009", "A__b"]
    catalog = spark.createDataFrame([(k, "{}") for k in keys], "key string, info string")
    assert sorted(r["code"] for r in U.universe(catalog).collect()) == ["ag", "cu", "rb2010"]
    rejects = {r["key"]: r["parts"] for r in U.catalog_rejects(catalog).collect()}
    assert rejects == {"SHFE_": 1, "m2009": 1, "DCE_m_2009": 3, "A__b": 3}
    conflicts = U.venue_code_conflicts(catalog).collect()
    assert [(r["code"], r["keys"], r["key_list"]) for r in conflicts] == [("rb2010", 2, ["DCE_rb2010", "SHFE_rb2010"])]
    feed = spark.createDataFrame(
        [(i, '{"symbol":"%s","exchange":"X","datetime":"2020-05-11 09:00:00","last_price":1,"volume":1}' % c, c,
          False, None) for i, c in enumerate(["rb2010", "m2009", "ag", "rb2010"])], FEED_SCHEMA)
    from tickbars.operators.decode import decode_feed, ticks_of

    subscribed = U.subscribe(ticks_of(decode_feed(feed), "routing_key"), U.universe(catalog))
    assert sorted(r["seq"] for r in subscribed.collect()) == [0, 2, 3]
    empty = catalog.where("false")
    assert U.subscribe(ticks_of(decode_feed(feed), "routing_key"), U.universe(empty)).count() == 0


def test_store_check_rules(spark):
    schema = ("doc_id string, collection string, datetime string, timestamp bigint, code string, exchange string, "
              "open double, high double, low double, close double, amount double, volume bigint, frequence int")
    rows = [
        ("a", "real_min5", "2024-03-04 09:05:00", 1, "kx2405", "SQX", 1.0, 2.0, 1.0, 2.0, 3.0, 1, 5),
        ("b", "real_min5", "2024-03-04 09:06:00", None, "null", "SQX", 3.0, 2.0, 2.5, 5.0, None, -1, 5),
        ("c", "real_min1", "2024-02-30 09:06:00", 1, "kx2405", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 5),
        ("d", "real_min15", None, 1, "kx2405", "SQX", None, 1.0, 1.0, None, 1.0, None, 15),
    ]
    got = {(r["doc_id"], r["rule"]) for r in S.check(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        ("b", "low_above_high"), ("b", "open_out"), ("b", "close_out"), ("b", "negative_volume"),
        ("b", "missing_amount"), ("b", "missing_timestamp"), ("b", "unaligned"), ("b", "null_text"),
        ("c", "bad_datetime"), ("c", "collection_mismatch"), ("c", "null_text"),
    }
