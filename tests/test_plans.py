"""Physical plans: one scan for all bar series, no Python in the bar path, size-checked broadcast."""

from tests.conftest import data_dir
from tickbars.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_interval_bars_scan_once_without_python(spark):
    plan = _plan(Q.bars_all_intervals(spark, data_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_subscription_broadcasts_the_universe(spark):
    plan = _plan(Q.subscribed_ticks(spark, data_dir("sf0.01")))
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


def test_feed_scan_reads_only_needed_columns(spark):
    df = Q.bars_5m(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan


def test_dedupe_shuffles_body_digests_not_bodies(spark):
    plan = _plan(Q.tick_dedupe(spark, data_dir("sf0.01")))
    assert "sha2(" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("value" not in line for line in exchanges)
    assert "partial_min_by" in plan
