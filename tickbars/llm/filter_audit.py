"""What each text filter removes, alone and behind others, in every order of application.

Five filters are audited, named by letter:

A  fewer than 50 words
B  fewer than 65 distinct words per 100
C  more than 5 capitals A-Z per 100 characters
D  one of the characters ``#$%&*|``
E  the same text as a row with a smaller id

A to D need one row alone.  E compares the whole table: a counting Bloom sketch
of all texts first clears those that stand there once for certain, and only the
texts that may be repeated are shuffled, to find the smallest id of each.

The five outcomes of a row make a mask.  Rows are counted by mask, and every
figure of every order follows from these counts by addition, so no order is ever
applied to the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.tables import read_table
from tickbars.plans.workspace import stored

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

#: The sketch has at least this many cells a row until it reaches ``MAX_CELLS``; beyond, it clears fewer texts.
CELLS_PER_ROW = 16
MIN_CELLS, MAX_CELLS = 1 << 16, 1 << 30
BLOCK_CELLS = 1 << 22
BUFFERED_KEYS = 1 << 20
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def failed_alone(text: str) -> int:
    """Mask of the filters A to D that ``text`` fails."""
    raw = text.encode()
    words = raw.split()  # bytes are split at ASCII white space only
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * capitals > 5 * len(text)) << 2 | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3)


class RepeatSketch:
    """A counting Bloom sketch whose counters stop at two, which is all that tells a repeated key from a single one."""

    def __init__(self, rows: int):
        wanted = min(MAX_CELLS, max(MIN_CELLS, CELLS_PER_ROW * rows))
        self.bits = (wanted - 1).bit_length()
        self.hashes = min(len(MULTIPLIERS), max(1, (1 << self.bits) // max(rows, 1)))

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """The cells of each key, one row per hash."""
        return (keys.astype(np.int64).view(np.uint64)[None] * MULTIPLIERS[:self.hashes, None]) >> np.uint64(64 - self.bits)

    def repeated_cells(self, keys: DataFrame) -> np.ndarray:
        """Bitmap of the cells that count two or more over all rows of ``key``.

        Tasks send their own counts on, cut into blocks of cells; each block is
        added up in one place.
        """
        width = min(BLOCK_CELLS, 1 << self.bits)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            waiting, size = [], 0
            for batch in batches:
                waiting.append(batch["key"].to_numpy())
                size += len(batch)
                if size >= BUFFERED_KEYS:
                    yield self._in_blocks(np.concatenate(waiting), width)
                    waiting, size = [], 0
            if size:
                yield self._in_blocks(np.concatenate(waiting), width)

        def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals: dict[int, np.ndarray] = {}
            for part in parts:
                for block, sent in zip(part["block"], part["cells"]):
                    total = totals.setdefault(block, np.zeros(width, np.uint8))
                    sent = np.frombuffer(sent, np.uint32)
                    total[sent >> 1] = np.minimum(total[sent >> 1] + 1 + (sent & 1), 2)
            if totals:
                yield pd.DataFrame({"block": list(totals), "cells": [np.packbits(t > 1, bitorder="little").tobytes() for t in totals.values()]})

        blocks = (1 << self.bits) // width
        bitmap = np.zeros((blocks, width // 8), np.uint8)
        schema = "block int, cells binary"
        for r in keys.select("key").mapInPandas(count, schema).repartition(blocks, "block").mapInPandas(add, schema).toLocalIterator():
            bitmap[r["block"]] = np.frombuffer(r["cells"], np.uint8)
        return bitmap.ravel()

    def _in_blocks(self, keys: np.ndarray, width: int) -> pd.DataFrame:
        """Each block's cells, doubled, plus one where the cell was counted more than once."""
        cells, n = np.unique(self.cells(keys), return_counts=True)
        block = (cells // np.uint64(width)).astype(np.int64)
        sent = ((cells % np.uint64(width)) * np.uint64(2) + (n > 1)).astype(np.uint32)
        present, first = np.unique(block, return_index=True)
        return pd.DataFrame({"block": present, "cells": [c.tobytes() for c in np.split(sent, first[1:])]})


def may_repeat(sketch: RepeatSketch, keys: DataFrame) -> Column:
    """Column that is false only where the row's ``key`` stands once in ``keys``."""
    shared = keys.sparkSession.sparkContext.broadcast(sketch.repeated_cells(keys))

    @F.pandas_udf("boolean")
    def look_up(keys: pd.Series) -> pd.Series:
        cells = sketch.cells(keys.to_numpy())
        return pd.Series(((shared.value[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1).all(0))

    return look_up("key")


def failed_filters(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_col: str = "source") -> DataFrame:
    """``id, part, mask`` for every row; bit i of the mask is set if the i-th filter would remove the row.

    A null text is an empty one and a null group the empty string.  Repeated ids are
    judged one by one, and a row is no copy of one with its own id.  A row without
    an id is never a later copy, nor does it make another row one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("key"))

    # the id may be of any type and null, so it passes by the worker unchanged
    alone = F.pandas_udf(lambda texts: pd.Series([failed_alone(t) for t in texts], dtype="int32"), "int")
    checked = stored(texts.select("id", "part", "key", alone("text").alias("mask")), "filter-outcomes")
    again = may_repeat(RepeatSketch(checked.count()), checked)
    first = texts.where(again).groupBy("text").agg(F.min("id").alias("id")).select("id", F.xxhash64("text").alias("key"), F.lit(True).alias("first"))
    copy = F.col("again") & F.col("id").isNotNull() & F.col("first").isNull()
    return checked.withColumn("again", again).join(first, ["id", "key"], "left").select("id", "part", F.when(copy, F.col("mask").bitwiseOR(COPY)).otherwise(F.col("mask")).alias("mask"))


def audit_filters(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_col: str = "source") -> DataFrame:
    """``part, filter_order, step`` and what the filter at that step does to the rows of the part.

    ``kept`` pass this step and all before; ``removed`` are taken out here;
    ``redundant`` fail this filter but were removed earlier; ``unique_fails`` fail no
    other filter; ``good_lost`` and ``toxic_lost`` are those removed here that
    ``labels`` calls of good quality or toxic; ``shapley`` adds up the filter's
    removals over all orders.  An id with several labels has any of them.  An empty
    table has no parts.  Nulls and repeated rows: see ``failed_filters``.
    """
    labelled = labels.groupBy(F.col(id_col).alias("id")).agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counts = failed_filters(documents, id_col, text_col, group_col).join(labelled, "id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
    chosen = lambda condition: sum((F.when(condition(F.instr("filter_order", f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))
    steps = steps.withColumns({"own": chosen(lambda at: at == F.col("step")), "before": chosen(lambda at: at < F.col("step"))})
    own, earlier = (lambda m: m["mask"].bitwiseAND(F.col("own")) != 0), (lambda m: m["mask"].bitwiseAND(F.col("before")) != 0)
    total = lambda which, value: F.aggregate(F.filter("masks", which), F.lit(0).cast("long"), lambda s, m: s + value(m))
    rows = lambda m: m["n"]
    here = lambda m: own(m) & ~earlier(m)
    # a filter comes first among the k that a row fails in one of k orders
    share = lambda m: (m["n"] * len(list(permutations(FILTERS))) / F.bit_count(m["mask"])).cast("long")
    return steps.select(
        "part", "filter_order", "step", total(lambda m: ~own(m) & ~earlier(m), rows).alias("kept"), total(here, rows).alias("removed"),
        total(lambda m: own(m) & earlier(m), rows).alias("redundant"), total(lambda m: m["mask"] == F.col("own"), rows).alias("unique_fails"),
        total(here, lambda m: m["good"]).alias("good_lost"), total(here, lambda m: m["toxic"]).alias("toxic_lost"), total(own, share).alias("shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter takes from each source's documents, in every order."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
