"""Results do not depend on the Spark session time zone."""

import pytest

from tests.conftest import data_dir
from tickbars.plans import queries as Q

QUERIES = [Q.tick_decode, Q.bars_all_intervals, Q.bars_daily, Q.tick_rate_per_minute, Q.decode_error_summary,
           Q.session_summary, Q.bar_documents, Q.late_tick_summary_query, Q.price_snapshots]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_in_any_session_zone(spark, query):
    folder = data_dir("sf0.001")
    seen = []
    for zone in ("UTC", "Asia/Kathmandu", "America/St_Johns"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = query(spark, folder)
        cols = [c for c in df.columns if c != "timestamp" or query is Q.tick_decode]
        seen.append(sorted((tuple(r) for r in df.select(*cols).collect()), key=repr))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert seen[0] == seen[1] == seen[2]
