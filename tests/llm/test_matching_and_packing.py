"""Benchmark passages against a scan of all windows; packing against its own rules."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import documents, prose
from tickbars.llm import benchmark_matches as bm
from tickbars.llm import packing

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def overlap(texts, items, size=10):
    windows = defaultdict(set)
    for item, text in items:
        ws = WORD.findall((text or "").translate(LOWER))
        for i in range(max(1, len(ws) - size + 1)) if ws else []:
            windows[tuple(ws[i:i + size])].add(str(item))
    lengths = {len(w) for w in windows}
    for doc, text in texts:
        ws, hit, found = WORD.findall((text or "").translate(LOWER)), set(), set()
        for n in lengths:
            for i in range(len(ws) - n + 1):
                if items_of := windows.get(tuple(ws[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= items_of
        yield doc, (len(ws), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())


@pytest.mark.parametrize("block,segment", [(bm.BLOCK_WORDS, bm.SEGMENT_WORDS), (300, 2000)])
def test_passages_equal_a_scan(spark, sf001, tmp_path, monkeypatch, block, segment):
    monkeypatch.setattr(bm, "BLOCK_WORDS", block)
    items = spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))
    extra = spark.createDataFrame([(900, "river stone"), (901, None), (902, " ."), (903, "É-漢字"), (904, prose(4, 30)), (904, prose(4, 30))], items.schema)
    odd = documents(spark, [None, "", "River, STONE river stone", "é 漢字", "É 漢字!", prose(4, 30), prose(5, 9) + " " + prose(4, 30) + " river"]).selectExpr("-1 - doc_id AS doc_id", "text", "lang", "source", "n_chars")
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(300).unionByName(odd)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items.unionByName(extra).write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r["doc_id"]: tuple(r)[1:5] for r in bm.benchmark_overlap(spark, str(tmp_path)).collect()}
    stored = spark.read.parquet(str(tmp_path / "documents.parquet")).collect()
    assert got == dict(overlap([(r["doc_id"], r["text"]) for r in stored], [tuple(r) for r in items.unionByName(extra).collect()]))


def test_near_passages(spark):
    items = spark.createDataFrame([(1, "salt window quiet engine")], "item_id long, text string")
    texts = ["salt window quiet engine", "engine of quiet salt window", "salt a b c d e f window quiet engine", "salt salt window quiet"]
    found = {r["doc_id"]: [(s["start"], s["end"], s["exact"]) for s in r["spans"]] for r in bm.find_passages(documents(spark, texts), items, slack=2).collect()}
    assert found == {0: [(0, 4, True)], 1: [(0, 5, False)], 2: [], 3: []}


def test_altered_passages_are_reported(spark, sf001, tmp_path):
    """A word put into every ten, or two swapped, hides no passage."""
    words = [f"w{i}" for i in range(60)]
    put_in = " ".join(w + " other" * (i % 10 == 9) for i, w in enumerate(words))
    swapped = " ".join(words[i + (i % 10 == 4) - (i % 10 == 5)] for i in range(60))
    documents(spark, [" ".join(words), put_in, swapped, " ".join(words[::7])]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(words))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r["doc_id"]: r for r in bm.benchmark_overlap(spark, str(tmp_path)).collect()}
    assert [got[i]["n_hit"] for i in (0, 3)] == [60, 0] and [bool(got[i]["near_matches"]) for i in range(4)] == [False, True, True, False]
    left = corpus_pipeline.drop_benchmark_leaks(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
    assert [r["doc_id"] for r in left.collect()] == [3]


def test_near_stretches_equal_a_scan():
    rng = np.random.default_rng(6)
    for _ in range(200):
        text, window = rng.integers(0, 5, 60), rng.integers(0, 5, 4)
        postings = {t: np.flatnonzero(text == t).astype(np.int32) for t in range(5)}
        if any(not len(postings[t]) for t in window.tolist()):
            continue
        holds = lambda s, e: not Counter(window.tolist()) - Counter(text[s:e].tolist())
        shortest = [(s, e) for e in range(1, 61) for s in range(max(0, e - 6), e) if holds(s, e) and not holds(s + 1, e) and text[e - 1] in window]
        assert bm.near_spans(list(enumerate(window.tolist())), postings, 2) == shortest


def test_no_items(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_words"] for r in bm.find_passages(documents(spark, ["a b", None]), none).orderBy("doc_id").collect()] == [2, 0]
    assert bm.find_passages(documents(spark, []), none).count() == 0


def test_packing_keeps_its_rules(spark, sf001):
    odd = documents(spark, [None, "", "x" * 100_000, "same", "same", "same"], source=None).selectExpr("-1 - doc_id AS doc_id", "text", "lang", "source", "n_chars")
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).unionByName(odd)
    rows = {r["doc_id"]: r for r in docs.collect()}
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs).collect():
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        bins[r["bin"]].append(r)
    assert set(pieces) == {i for i, r in rows.items() if r["text"]}
    for doc, parts in pieces.items():
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == len(rows[doc]["text"])
    for held in bins.values():
        at = 0
        for r in sorted(held, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        sources = [rows[r["doc_id"]]["source"] for r in held if rows[r["doc_id"]]["source"]]
        texts = [rows[r["doc_id"]]["text"] for r in held]
        assert at <= packing.SEQUENCE_CHARS and len(set(sources)) == len(sources) and len(set(texts)) == len(texts)
    assert packing.pack(documents(spark, [])).count() == 0


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    texts = [prose(1, 100) + f" end{i}" for i in range(12)] + [" \n"] * 3
    docs = documents(spark, texts).withColumn("source", F.concat(F.lit("s"), "doc_id"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    bins = [r["bin"] for r in packing.packed_documents(spark, str(tmp_path)).collect()]
    assert len(bins) == 15 and len(set(bins)) == 12
    assert max(Counter(bins).values()) == 2


def test_the_tightest_compatible_bin_is_taken():
    pieces = [(60, "a", "1"), (50, "b", "2"), (40, "a", "3"), (40, "c", "2"), (10, "d", "4")]
    # 40 of source a does not fit beside a; 40 of cluster 2 not beside cluster 2
    assert packing.best_fit(pieces, 100) == [0, 1, 1, 0, 1]


def test_near_copies_equal_all_pairs():
    base, other = prose(1, 80).split(), prose(2, 80).split()
    near = [" ".join(base[:i] + [f"x{i}"] + base[i + 1:]) for i in (5, 30, 60)]
    # each differs from the next by a little and from the first by much
    chain = [" ".join(other[6 * i:] + [f"new{j}" for j in range(6 * i)]) for i in range(5)]
    texts = [*near, "short", "short", " ", " ", "\n", prose(3, 30), *chain, " ".join(base), prose(1, 160), "a b c d e", "A B C D E"]
    hashes = packing.WordHashes()
    sets = [set(packing.shingles(t, hashes).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if (a and 100 * len(a & b) >= 75 * len(a | b)) or (not a and texts[i] == texts[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    found = packing.near_copies(texts)
    assert [[a == b for b in found] for a in found] == [[a == b for b in group] for a in group]
    assert packing.near_copies([" "]) == ["blank  "]
