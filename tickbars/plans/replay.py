"""Replay a recorded feed as a live source: its rows as a sequence of files.

A file-stream source picks up new files as they land, so writing a
recorded feed into a watched folder in seq-ordered slices reproduces live
arrival for backtests and restart drills.  Rows are copied unchanged.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from tickbars.sources.storage import move_own

#: Most messages in one file of a slice.  A small file is read by one task, so a slice needs several for all cores to share it.
FILE_ROWS = 100_000


def slice_feed(feed: DataFrame, slices: int) -> list[DataFrame]:
    """Cut a feed into ``slices`` consecutive seq ranges (bounds from approximate quantiles)."""
    if slices <= 1:
        return [feed]
    probs = [i / slices for i in range(1, slices)]
    bounds = sorted(set(feed.approxQuantile("seq", probs, 0.001)))
    parts, lo = [], None
    for b in bounds:
        cond = feed["seq"] <= b if lo is None else (feed["seq"] > lo) & (feed["seq"] <= b)
        parts.append(feed.where(cond))
        lo = b
    parts.append(feed if lo is None else feed.where(feed["seq"] > lo))
    return parts


def land(part: DataFrame, folder: str) -> None:
    """Put one slice into the watched folder, in a folder of its own that appears with all its files at once.

    A stream that read some files of a slice before the others would get messages out of order.
    """
    name = uuid.uuid4().hex
    written = os.path.join(f"{folder}-landing", name)
    part.write.option("maxRecordsPerFile", FILE_ROWS).parquet(written)
    move_own(part.sparkSession, written, os.path.join(folder, name))


def landed(folder: str) -> str:
    """The path pattern of all slices in the watched folder."""
    return os.path.join(folder, "*")
