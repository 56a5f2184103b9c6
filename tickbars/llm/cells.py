"""Counts over a fixed number of cells, summed over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BLOCKS = 64


def cell_counts(df: DataFrame, cells: int, cells_of: Callable[[Iterator[pd.DataFrame]], Iterator[np.ndarray]]) -> np.ndarray:
    """How often ``cells_of`` names each of ``cells`` cells (a multiple of 64) over all rows of ``df``.

    Each task sums its own rows; the tasks' sums meet in 64 blocks.  What reaches
    the driver is the fixed number of cells, whatever the size of ``df``.
    """
    width = cells // BLOCKS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(cells, np.int64)
        for found in cells_of(batches):
            if len(found) * 8 > cells:
                sums += np.bincount(found, minlength=cells)
            else:
                cell, n = np.unique(found, return_counts=True)
                sums[cell] += n
        if sums.any():
            small = sums.astype(np.min_scalar_type(sums.max()))
            yield pd.DataFrame({"block": range(BLOCKS), "width": small.itemsize, "sums": [s.tobytes() for s in np.split(small, BLOCKS)]})

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for part in parts:
            for block, size, sums in zip(part["block"], part["width"], part["sums"]):
                total[block] = total.get(block, 0) + np.frombuffer(sums, f"u{size}").astype(np.int64)
        if total:
            yield pd.DataFrame({"block": list(total), "width": 8, "sums": [s.tobytes() for s in total.values()]})

    schema = "block int, width int, sums binary"
    out = np.zeros((BLOCKS, width), np.int64)
    for r in df.mapInPandas(count, schema).repartition(BLOCKS, "block").mapInPandas(add, schema).toLocalIterator():
        out[r["block"]] = np.frombuffer(r["sums"], np.int64)
    return out.ravel()
