"""Running values along arrival order without a single-task window.

A window partitioned only by instrument (or not partitioned at all) puts a
whole series -- or the whole feed -- in one task; with one instrument
carrying a large share of the feed that task would not finish.  These
helpers cut the order column into *blocks* of bounded size and combine two
small steps:

1. within each ``(group, block)``: an ordinary window, bounded by the block;
2. across blocks: a summary row per ``(group, block)`` (its maximum, last
   value or row count), scanned per group in block order to give what every
   block inherits from the blocks before it.

The summary has one row per group and about a million rows, so the across-block
scan is small; it is joined back on ``(group, block)``.  Results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class Blocks:
    """Equal-width cut of an integer order column: ``block = floor((x - origin) / width)``."""

    origin: int
    width: int

    def of(self, col: Column) -> Column:
        x = col - F.lit(self.origin)
        return ((x - F.pmod(x, F.lit(self.width))) / F.lit(self.width)).cast("bigint")


def plan_blocks(df: DataFrame, order: str, rows_per_block: int = ROWS_PER_BLOCK) -> Blocks:
    """Choose block width from the order column's range and row count.

    Runs one small aggregate (min, max, count of one column, which Parquet
    can answer from its statistics when ``df`` is a plain scan).
    """
    row = df.agg(F.min(order), F.max(order), F.count(order)).first()
    lo, hi, n = row[0], row[1], row[2]
    if not n:
        return Blocks(0, 1)
    blocks = max(1, math.ceil(n / rows_per_block))
    width = max(1, math.ceil((hi - lo + 1) / blocks))
    return Blocks(int(lo), int(width))


def fixed_blocks(width: int, origin: int = 0) -> Blocks:
    """Blocks of a fixed width, e.g. one day of epoch microseconds."""
    return Blocks(origin, width)


def _key_cond(left: DataFrame, right: DataFrame, by: Sequence[str]) -> list[Column]:
    return [left[c].eqNullSafe(right[f"_k_{c}"]) for c in by] + [left["_blk"] == right["_k_blk"]]


def _attach(df: DataFrame, carry: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    right = carry.select(*[F.col(c).alias(f"_k_{c}") for c in by], F.col("_blk").alias("_k_blk"), *cols)
    joined = df.join(right, _key_cond(df, right, by), "left")
    return joined.drop(*[f"_k_{c}" for c in by], "_k_blk")


def with_prior_max(df: DataFrame, value: str, out: str, by: Sequence[str] = (),
                   order: str = "seq", blocks: Blocks | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same group with a lower ``order``.

    Null for a group's first row.  ``by`` columns compare nulls as equal.
    """
    blocks = blocks or plan_blocks(df, order)
    d = df.withColumn("_blk", blocks.of(F.col(order)))
    summary = d.groupBy(*by, "_blk").agg(F.max(value).alias("_bmax"))
    w_blocks = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*by, "_blk", F.max("_bmax").over(w_blocks).alias("_carry"))
    d = _attach(d, carry, by, ["_carry"])
    w_in = Window.partitionBy(*by, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return d.withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(w_in))).drop("_blk", "_carry")


def with_previous(df: DataFrame, values: Sequence[str], prefix: str, by: Sequence[str] = (),
                  order: str = "seq", blocks: Blocks | None = None) -> DataFrame:
    """Add ``prefix + v`` for each ``v``: its value on the previous row of the group by ``order``.

    ``order`` must be unique within a group.  Null on a group's first row.
    """
    blocks = blocks or plan_blocks(df, order)
    d = df.withColumn("_blk", blocks.of(F.col(order)))
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order))
    summary = d.groupBy(*by, "_blk").agg(last.alias("_last"))
    w_blocks = Window.partitionBy(*by).orderBy("_blk")
    carry = summary.select(*by, "_blk", F.lag("_last").over(w_blocks).alias("_carry"))
    d = _attach(d, carry, by, ["_carry"])
    w_in = Window.partitionBy(*by, "_blk").orderBy(order)
    first_in_block = F.row_number().over(w_in) == 1
    for v in values:
        d = d.withColumn(prefix + v, F.when(first_in_block, F.col("_carry")[v]).otherwise(F.lag(v).over(w_in)))
    return d.drop("_blk", "_carry")


def with_position(df: DataFrame, out: str, by: Sequence[str] = (), order: str = "seq",
                  blocks: Blocks | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its group by ``order`` (unique)."""
    blocks = blocks or plan_blocks(df, order)
    d = df.withColumn("_blk", blocks.of(F.col(order)))
    summary = d.groupBy(*by, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    w_blocks = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*by, "_blk", F.coalesce(F.sum("_n").over(w_blocks), F.lit(0)).alias("_carry"))
    d = _attach(d, carry, by, ["_carry"])
    w_in = Window.partitionBy(*by, "_blk").orderBy(order)
    return d.withColumn(out, (F.col("_carry") + F.row_number().over(w_in)).cast("bigint")).drop("_blk", "_carry")


def trailing_mean(df: DataFrame, value: str, out: str, count_out: str, n: int,
                  by: Sequence[str] = (), position: str = "_pos") -> DataFrame:
    """Mean of ``value`` over each row and up to ``n - 1`` rows before it in its group.

    ``position`` is a 1-based row position within the group (see ``with_position``).
    Rows are bucketed by ``(position - 1) div n``; every row is also copied
    into the next bucket, so each bucket's window sees the ``n - 1`` rows
    before it and every partition holds at most ``2 n`` rows.
    """
    bucket = ((F.col(position) - 1) / n).cast("bigint")
    own = df.withColumn("_bucket", bucket).withColumn("_own", F.lit(True))
    ahead = df.withColumn("_bucket", bucket + 1).withColumn("_own", F.lit(False))
    both = own.unionByName(ahead)
    w = Window.partitionBy(*by, "_bucket").orderBy(position).rowsBetween(-(n - 1), 0)
    return (
        both.withColumn(out, F.avg(value).over(w))
        .withColumn(count_out, F.count(value).over(w).cast("int"))
        .where(F.col("_own"))
        .drop("_bucket", "_own")
    )
