import math


def close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def bars_by_key(rows):
    return {(r["exchange"], r["code"], r["frequence"], r["datetime"]): r for r in rows}


def assert_bars_equal(spark_rows, expected: dict, measures=("open", "high", "low", "close", "volume", "amount")):
    got = bars_by_key([r.asDict() for r in spark_rows])
    assert len(got) == len(spark_rows), "duplicate bar keys"
    assert set(got) == set(expected), (sorted(set(got) ^ set(expected), key=str)[:10])
    for key, exp in expected.items():
        row = got[key]
        for m in measures:
            assert close(row[m], exp[m]), (key, m, row[m], exp[m])
