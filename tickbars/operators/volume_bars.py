"""Bars of equal traded volume instead of equal time.

Where a bar starts depends on all ticks of its series before it, so a series is
cut into blocks of arrival order (see ``operators.ordered``).  Each block is
summarised once as a rule: from the volume that an open bar brings in to the
number of bars that end in the block and the volume of the bar it leaves open.  The
rules are applied in order, which reads one small row a block, and then every
block numbers its own ticks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.measures import fold_measures
from tickbars.functions.times import label_of_end_us, wall_us
from tickbars.operators import bars as B
from tickbars.operators.ordered import Blocks, plan_blocks

VOLUME = 100
LONG_MAX = (1 << 63) - 1


def _long(x: int) -> int:
    return max(-LONG_MAX, min(LONG_MAX, x))


def block_rule(volumes: list[int], size: int, never_negative: bool) -> tuple[int, list[int], list[int], list[int]]:
    """``total, reached, ended, left``: what a block of ticks does to the bar that is open before it.

    That bar ends at the first tick where the block's own volume has ``reached`` what
    the bar lacks.  From there on, ``ended`` bars end in the block, that one included,
    and the last one is left open with the volume ``left``.
    """
    sums, total = [], 0
    for v in volumes:
        total += v
        sums.append(total)
    # ticks that reach more volume than all ticks between them and the current one, the nearest last
    heights: list[int] = []
    rules: list[tuple[int, int]] = []
    for reached in reversed(sums):
        # a bar that starts after this tick ends where ``size`` more has been traded
        k = bisect_right(heights, -reached - size) - 1
        rule = (1, total - reached) if k < 0 else (rules[k][0] + 1, rules[k][1])
        while heights and -heights[-1] <= reached:
            heights.pop()
            rules.pop()
        heights.append(-reached)
        rules.append(rule)
    steps = [(-h, *rule) for h, rule in zip(reversed(heights), reversed(rules))]
    if never_negative:  # no bar lacks more than ``size``
        steps = steps[:bisect_left([s[0] for s in steps], size) + 1]
    return _long(total), [_long(s[0]) for s in steps], [s[1] for s in steps], [_long(s[2]) for s in steps]


def volume_bars(ticks: DataFrame, size: int = VOLUME, blocks: Blocks | None = None) -> DataFrame:
    """Bars that each take a series' ticks, in arrival order, until their volume is at least ``size``.

    The tick that reaches ``size`` belongs to its bar whole.  ``datetime`` is the wall
    clock of a bar's last tick; ``complete`` is false for a last bar below ``size``.
    ``ticks`` are read twice.
    """
    if size <= 0:
        raise ValueError("the volume of a bar must be positive")
    blocks = blocks or plan_blocks(ticks, "seq")
    never_negative = not ticks.where("volume < 0").limit(1).count()
    # times as numbers, since pandas cannot hold every year
    d = ticks.select(*B.SERIES, blocks.of(F.col("seq")).alias("block"), "seq", wall_us("datetime").alias("wall"), "price", "volume")

    def summarise(block: pd.DataFrame) -> pd.DataFrame:
        rule = block_rule(block.sort_values("seq")["volume"].tolist(), size, never_negative)
        return block[[*B.SERIES, "block"]].head(1).assign(**{name: [value] for name, value in zip(("total", "reached", "ended", "left"), rule)})

    def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The open bar's number and volume before each block; a series' blocks come one after another."""
        series, number, volume = None, 1, 0
        for batch in batches:
            before = []
            for r in batch.itertuples(index=False):
                if r.series != series:
                    series, number, volume = r.series, 1, 0
                before.append((number, _long(volume)))
                k = bisect_left(r.reached, size - volume)
                if k < len(r.reached):
                    number, volume = number + int(r.ended[k]), int(r.left[k])
                else:
                    volume += r.total
            yield batch[["series", "block"]].assign(number=[n for n, _ in before], open_volume=[v for _, v in before])

    def assign(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("seq")
        number, volume = int(block["number"].iat[0]), int(block["open_volume"].iat[0])
        numbers = []
        for v in block["volume"].tolist():
            numbers.append(number)
            volume += v
            if volume >= size:
                number, volume = number + 1, 0
        return block[[*B.SERIES, "seq", "wall", "price", "volume"]].assign(bar_no=numbers)

    series = F.to_json(F.struct(*B.SERIES)).alias("series")
    rules = d.select(*B.SERIES, "block", "seq", "volume").groupBy(*B.SERIES, "block").applyInPandas(
        summarise, "exchange string, code string, block long, total long, reached array<long>, ended array<long>, left array<long>")
    before = rules.select(series, "block", "total", "reached", "ended", "left").repartition("series").sortWithinPartitions("series", "block").mapInPandas(
        carry, "series string, block long, number long, open_volume long")
    numbered = d.withColumn("series", series).join(before, ["series", "block"]).groupBy("series", "block").applyInPandas(
        assign, "exchange string, code string, seq long, wall long, price double, volume long, bar_no long")
    state = numbered.groupBy(*B.SERIES, "bar_no").agg(*fold_measures("price", "seq"), F.max_by("wall", "seq").alias("wall"), F.count(F.lit(1)).alias("ticks"))
    return state.select(
        *B.SERIES, "bar_no", label_of_end_us(F.col("wall"), 0).alias("datetime"), "open", "high", "low", "close",
        F.col("volume").cast("bigint").alias("volume"), B.amount_of_state().alias("amount"), "ticks",
        F.coalesce(F.col("volume") >= size, F.lit(True)).alias("complete"))
