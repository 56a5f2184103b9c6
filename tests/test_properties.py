"""Properties of the bar fold on generated ticks (Hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickbars.operators import bars as B

TICK_SCHEMA = "seq bigint, exchange string, code string, datetime timestamp_ntz, timestamp bigint, price double, volume bigint"
BASE = dt.datetime(2024, 3, 11, 9, 0)

tick = st.tuples(
    st.sampled_from([("SQX", "kx2405"), ("SQX", "kx2406"), ("NQX", "kx2405"), (None, "kx2405"), ("SQX", None)]),
    st.integers(min_value=0, max_value=3 * 3600 * 1000),
    st.floats(min_value=0.0, max_value=1e5, allow_nan=False).map(lambda x: round(x, 2)),
    st.integers(min_value=-5, max_value=10_000),
)


def _df(spark, ticks, parts):
    rows = []
    for seq, ((exch, code), offset_ms, price, volume) in enumerate(ticks):
        wall = BASE + dt.timedelta(milliseconds=offset_ms)
        stamp = int((wall - dt.datetime(1970, 1, 1) - dt.timedelta(hours=8)).total_seconds() * 1000)
        rows.append((seq * 3 + 1, exch, code, wall, stamp, price, volume))
    return spark.createDataFrame(rows, TICK_SCHEMA).repartition(parts)


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(tick, min_size=1, max_size=60), st.integers(min_value=1, max_value=5))
def test_fold_laws(spark, ticks, parts):
    one = {tuple(r[:4]): tuple(r[4:10]) for r in B.all_interval_bars(_df(spark, ticks, 1), clock_ms=0).collect()}
    many = {tuple(r[:4]): tuple(r[4:10]) for r in B.all_interval_bars(_df(spark, ticks, parts), clock_ms=0).collect()}
    assert one == many
    totals = {}
    for (exch, code, freq, _), (o, h, lo, c, v, a) in one.items():
        assert lo <= o <= h and lo <= c <= h
        totals.setdefault((exch, code), {}).setdefault(freq, 0)
        totals[(exch, code)][freq] += v
    for per in totals.values():
        assert len(set(per.values())) == 1
    true = {tuple(r[:4]): tuple(r[4:10]) for r in
            B.multi_interval_bars(_df(spark, ticks, parts), (5, 15, 30, 60), clock_ms=0).collect()}
    # A cascaded bar's range lies inside the true candle's and its volume is
    # the same; its close matches only when ticks arrive in time order.
    for key, (o, h, lo, c, v, a) in one.items():
        if key[2] in (15, 30, 60):
            t = true[key]
            assert t[2] <= lo and h <= t[1] and v == t[4]
