"""Passages of test items inside training documents, found through a positional inverted index.

Documents are indexed in segments, each a bounded stretch of text that one task
holds: for every term that the test items use, the sorted positions at which the
segment has it.  The index is a table in shared storage.  Test windows are filed
under their rarest term, so a segment only meets those whose rarest term it has.
That term's positions, moved back by its place in the window, are the possible
starts, and the next rarer terms' positions, moved likewise, are intersected with
them until none or the matches are left.

Segments are searched apart, so a passage that most documents share costs each
segment its own matches and gathers nowhere.  Test items are taken in blocks of
bounded size against the whole index of that block's terms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.tables import read_table
from tickbars.plans.workspace import discard, stored, written_once

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 10
#: Other words that a near passage may have among a window's: one put in, and one more where a swap crosses the window's edge.
SLACK = 2
BLOCK_WORDS = 2_000_000
SEGMENT_WORDS = 1_000_000

INDEX = "segment long, term int, positions array<int>, rows array<long>"
FOUND = "row long, n_words long, spans array<struct<start: int, end: int, item: string, exact: boolean>>"


def words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return WORD.findall((text or "").encode().lower())


class TestWindows:
    """Distinct windows of a block of items as tuples of term numbers, and the items that hold each."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int):
        self.terms: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            numbers = [self.terms.setdefault(w, len(self.terms)) for w in text]
            for i in range(max(1, len(numbers) - size + 1)):
                self.items[tuple(numbers[i:i + size])].add(item)


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items that have words, in blocks of about ``BLOCK_WORDS`` words."""
    block, size = [], 0
    for r in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        if r[0] is not None and (found := words(r[1])):
            block.append((r[0], found))
            size += len(found)
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    if block:
        yield block


def positional_index(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Postings of ``terms`` over rows of ``row, text``.

    Each segment also has a row without a term: the first position of each of its
    documents, the end of the last, and the documents' row numbers.  One position
    is left free between documents, so no phrase runs from one into the next.
    """
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def postings(rows: list[int], found: list[np.ndarray]) -> pd.DataFrame:
        starts = np.cumsum([0, *(len(f) + 1 for f in found)])
        numbers = np.full(starts[-1], -1, np.int32)
        for start, f in zip(starts, found):
            numbers[start:start + len(f)] = f
        order = np.argsort(numbers, kind="stable")
        order = order[np.searchsorted(numbers[order], 0):].astype(np.int32)
        present, first = np.unique(numbers[order], return_index=True)
        return pd.DataFrame({
            "segment": rows[0], "term": [-1, *present.tolist()],
            "positions": [starts.astype(np.int32), *np.split(order, first[1:])][: len(present) + 1], "rows": [np.array(rows), *repeat(None, len(present))]})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, rows, found, size = shared.value.get, [], [], 0
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                ws = words(text)
                rows.append(row)
                found.append(np.fromiter(map(number, ws, repeat(-1)), np.int32, len(ws)))
                size += len(ws) + 1
                if size >= SEGMENT_WORDS:
                    yield postings(rows, found)
                    rows, found, size = [], [], 0
        if rows:
            yield postings(rows, found)

    return documents.mapInPandas(index, INDEX)


def phrase_starts(window: list[tuple[int, int]], postings: dict[int, np.ndarray]) -> np.ndarray:
    """Where a window stands word for word; ``window`` lists (place, term) from the rarest term on."""
    place, term = window[0]
    starts = postings[term] - place
    for place, term in window[1:]:
        if not len(starts):
            break
        at = postings[term]
        found = np.searchsorted(at, starts + place)
        starts = starts[at[np.minimum(found, len(at) - 1)] == starts + place]
    return starts


def near_spans(window: list[tuple[int, int]], postings: dict[int, np.ndarray], slack: int) -> list[tuple[int, int]]:
    """Shortest stretches of at most ``slack`` words more than the window that hold all its words in any order."""
    needed = Counter(term for _, term in window)
    reach = len(window) + slack
    # places of the rarest term that have enough of every other one within reach
    around = postings[window[0][1]].astype(np.int64)
    for term, n in needed.items():
        at = postings[term]
        last = np.searchsorted(at, around - reach + 1) + n - 1
        around = around[(last < len(at)) & (at[np.minimum(last, len(at) - 1)] < around + reach)]
        if not len(around):
            return []
    ends = np.unique(around[:, None] + np.arange(reach))
    starts, is_term = ends, np.zeros(len(ends), bool)
    for term, n in needed.items():
        at = postings[term]
        last = np.searchsorted(at, ends, "right") - 1
        is_term |= at[np.maximum(last, 0)] == ends
        # where there are too few before the end, the stretch is out of reach
        starts = np.minimum(starts, np.where(last >= n - 1, at[np.maximum(last - n + 1, 0)], -reach))
    fits = is_term & (ends - starts < reach)
    return list(zip(starts[fits].tolist(), (ends[fits] + 1).tolist()))


def search(index: DataFrame, tests: TestWindows, slack: int | None) -> DataFrame:
    """``row, n_words, spans`` for every indexed document."""
    frequency = {r["term"]: r["n"] for r in index.where("term >= 0").groupBy("term").agg(F.sum(F.size("positions")).alias("n")).collect()}
    windows: dict[int, list] = defaultdict(list)
    for w, items in tests.items.items():
        if all(t in frequency for t in w):
            rarest_first = sorted(enumerate(w), key=lambda x: (frequency[x[1]], x))
            windows[rarest_first[0][1]].append((rarest_first, sorted(items)))
    shared = index.sparkSession.sparkContext.broadcast(dict(windows))

    def matches(segment: pd.DataFrame) -> pd.DataFrame:
        postings = {t: p for t, p in zip(segment["term"], segment["positions"]) if t >= 0}
        head = segment[segment["term"] < 0].iloc[0]
        starts, rows = head["positions"], head["rows"]
        spans: dict[int, list] = defaultdict(list)
        for window, items in chain.from_iterable(shared.value.get(term, ()) for term in postings):
            if any(t not in postings for _, t in window):
                continue
            near = None if slack is None else near_spans(window, postings, slack)
            if near == []:
                continue
            exact = {(s, s + len(window)) for s in phrase_starts(window, postings).tolist()}
            found = [(*span, True) for span in sorted(exact)] + [(*span, False) for span in near or [] if span not in exact]
            for start, end, same in found:
                document = int(np.searchsorted(starts, start, "right")) - 1
                if end < starts[document + 1]:
                    offset = int(starts[document])
                    spans[document] += [(start - offset, end - offset, item, same) for item in items]
        return pd.DataFrame({"row": rows, "n_words": np.diff(starts) - 1, "spans": [
            [dict(zip(("start", "end", "item", "exact"), s)) for s in sorted(spans.get(i, []))] for i in range(len(rows))]})

    return index.groupBy("segment").applyInPandas(matches, FOUND)


def find_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW, slack: int | None = None,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``row, id_col, n_words, spans`` for every document row.

    A span is ``start, end`` (words, end exclusive), ``item`` and ``exact``: a
    stretch that equals a window of ``window`` consecutive words of the item, or the
    whole item if it is shorter.  With ``slack``, stretches that hold a window's words
    in any order and at most so many others are returned too, with ``exact`` false.
    Null texts have no words; items without words or id match nothing.  Repeated rows
    are searched one by one; other columns are left out.
    """
    # the row numbers are written down, as each block of items reads the documents again
    texts = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")), "numbered-texts")
    blocks = []
    for block in item_blocks(items, item_col, item_text_col):
        blocks.append(searched(texts, TestWindows(block, window), slack))
    if not blocks:
        blocks.append(searched(texts, TestWindows([], window), slack))
    found = blocks[0]
    if len(blocks) > 1:
        for more in blocks[1:]:
            found = found.unionByName(more)
        found = found.groupBy("row").agg(F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    result = stored(texts.select("row", F.col("id").alias(id_col)).join(found, "row"), "passages")
    discard(texts, *blocks)
    return result


def searched(texts: DataFrame, tests: TestWindows, slack: int | None) -> DataFrame:
    """``search`` over an index of ``texts`` that lasts as long as the search."""
    with written_once(positional_index(texts.select("row", "text"), tests.terms), "positional-index") as index:
        return stored(search(index, tests, slack), "block-passages")


def covered_words(spans: Column) -> Column:
    """Words inside any of the spans, which are in order of their start."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    step = lambda s, x: F.struct((s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["end"]), F.lit(0))).alias("n"), F.greatest(x["end"], s["end"]).alias("end"))
    return F.aggregate(spans, start, step)["n"]


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark passages, and whose.

    These columns count exact passages; ``near_matches`` has the stretches that hold
    a passage's words in another order or with others among them.
    """
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), slack=SLACK)
    exact = F.filter("spans", lambda s: s["exact"])
    near = F.transform(F.filter("spans", lambda s: ~s["exact"]), lambda s: s.dropFields("exact"))
    items = F.array_sort(F.array_distinct(F.transform(exact, lambda s: s["item"])))
    hit = covered_words(exact)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), near.alias("near_matches"))
