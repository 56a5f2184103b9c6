"""Near duplicates against a comparison of all pairs."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, prose
from tickbars.llm import similarity
from tickbars.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    ws = WORD.findall((text or "").translate(LOWER))
    return {tuple(ws[i:i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set()


def components(rows):
    """doc_id -> (set size, smallest linked id), comparing all pairs that share a shingle."""
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for k, (_, s) in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(k)
    for a, b in {(a, b) for h in holders.values() for a in h for b in h if a < b}:
        (i, s), (j, t) = sets[a], sets[b]
        if 100 * len(s & t) >= 75 * len(s | t):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def got(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.near_duplicates(df).collect()}


def test_components_equal_all_pairs(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    odd = documents(spark, [None, "", " \n", "one two", "One TWO", "one two three", prose(1, 5), prose(1, 4), "x" * 9000]).withColumn("doc_id", -1 - F.col("doc_id"))
    df = df.unionByName(odd)
    assert got(df) == components([(r["doc_id"], r["text"]) for r in df.collect()])


@pytest.mark.parametrize("cells", [similarity.COUNT_CELLS, 64])
def test_chains_copies_and_shared_passages(spark, monkeypatch, cells):
    monkeypatch.setattr(similarity, "COUNT_CELLS", cells)
    rng, texts, passage = np.random.default_rng(4), [], prose(77, 60)
    for family in range(6):
        words = prose(100 + family, 120).split()
        for _ in range(25):
            # each text differs a little from the one before it, so a family is a chain
            words = [w if rng.random() > 0.012 else f"new{rng.integers(1000)}" for w in words]
            texts.append(" ".join(words))
    texts += [prose(500 + i, int(rng.integers(5, 90))) + " " + passage for i in range(80)] + [texts[0]] * 40
    df = documents(spark, texts)
    assert got(df) == components(list(enumerate(texts)))


def test_texts_that_share_a_passage_are_told_apart_by_their_prefixes(spark, monkeypatch):
    passages = [prose(900 + i, 60) for i in range(20)]
    texts = [f"{prose(1000 + i, 180)} {passages[i % 20]}" for i in range(60)] + [prose(1000, 180) + " " + passages[0] + " again"]
    compared, verified = [], similarity.verified

    def counted(pairs, *tables):
        compared.append(pairs.distinct().count())
        return verified(pairs, *tables)

    monkeypatch.setattr(similarity, "verified", counted)
    assert got(documents(spark, texts)) == components(list(enumerate(texts)))
    assert sum(compared) < 20


def test_rows_without_id_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    rows = [(None, prose(1, 50)), (1, prose(1, 50)), (5, prose(1, 50)), (5, prose(2, 50)), (7, prose(2, 50)), (7, prose(2, 50))]
    found = sorted(map(tuple, similarity.near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert [(r[0], r[2]) for r in found] == [(1, 1), (5, 1), (5, 5), (7, 5), (7, 5), (None, None)]
    assert similarity.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_connected_components_of_a_long_path(spark):
    order = np.random.default_rng(3).permutation(200).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901)], "a long, b long")
    labels = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert labels == {i: 0 for i in range(200)} | {900: 900, 901: 900}
