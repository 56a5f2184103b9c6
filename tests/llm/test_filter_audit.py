"""The filter audit against filters applied one after another in plain Python."""

import re
from itertools import permutations

import numpy as np
import pytest

from tests.llm.texts import DOCUMENTS, prose
from tickbars.llm import filter_audit as A

LABELS = "doc_id long, quality int, toxic int"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(rows):
    """Part, id and failed filters of each row."""
    out = []
    for id_, text, _, source, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        same = [i for i, t, *_ in rows if (t or "") == text and i is not None and id_ is not None and i < id_]
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": re.search("[#$%&*|]", text) is not None, "E": bool(same)}
        out.append((source or "", id_, {f for f, failed in tests.items() if failed}))
    return out


def plain_audit(rows, good, toxic):
    judged = failures(rows)
    expected = {}
    for part in {p for p, _, _ in judged}:
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [(i, f) for p, i, f in judged if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                out = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removals[name] += len(out)
                expected[part, "".join(order), step] = [
                    len(left), len(out), sum(name in f for _, f in gone), sum(f == {name} for p, _, f in judged if p == part),
                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)]
                gone += out
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(removals[order[step - 1]])
    return expected


def test_every_order_equals_filters_applied_in_turn(spark):
    texts = [None, "", " ", "short text", prose(1, 60), prose(1, 60), prose(1, 60), prose(2, 80), prose(2, 80) + " #", "SHOUT " * 60, "a b " * 40, "é 漢 " + prose(3, 55), "x" * 20000]
    rows = [(i, t, "en", ["a", None, "b"][i % 3], 0) for i, t in enumerate(texts * 2)] + [(None, prose(1, 60), "en", "a", 0), (4, prose(1, 60), "en", "a", 0)]
    labels = [(0, 1, 0), (4, 0, 1), (4, 1, 0), (5, 1, 1), (17, 1, 0), (17, None, None), (99, 1, 1)]
    documents = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 AS mask", "2 AS part", "3 AS key")
    got = {(r["part"], r["filter_order"], r["step"]): [r[m] for m in MEASURES] for r in A.audit_filters(documents, spark.createDataFrame(labels, LABELS)).collect()}
    assert got == plain_audit(rows, {0, 4, 5, 17, 99}, {4, 5, 99})


def test_empty_tables(spark):
    assert A.audit_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).collect() == []


@pytest.mark.parametrize("rows", [1, 3000, 1 << 40])
def test_sketch_clears_single_keys_and_never_a_repeated_one(spark, monkeypatch, rows):
    """Also where the sketch is much too small for its keys: it then clears fewer."""
    monkeypatch.setattr(A, "BLOCK_CELLS", 1 << 12)
    monkeypatch.setattr(A, "MAX_CELLS", 1 << 16)
    rng = np.random.default_rng(5)
    single, twice = rng.integers(-2**63, 2**63, 3000), rng.integers(-2**63, 2**63, 500)
    keys = spark.createDataFrame([(int(k),) for k in [*single, *twice, *twice]], "key long").repartition(5)
    left = [r["key"] for r in keys.where(A.may_repeat(A.RepeatSketch(rows), keys)).collect()]
    assert sorted(k for k in left if k in set(twice.tolist())) == sorted([*twice.tolist()] * 2)
    assert len(left) < 1000 + 500
