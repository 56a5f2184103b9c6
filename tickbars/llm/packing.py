"""Best-fit packing of documents into training sequences, with conflicts.

Two pieces conflict if they share a source or a duplicate cluster; a sequence
never holds both.  Documents are dealt at random into shares of a few thousand,
and each share is packed by one task call, so a source or cluster that holds most
documents is spread like any other.  Near duplicates are looked for inside each
share, as only pieces of one share can meet; links by way of other shares do not
count.

Within a share, pieces are placed from the largest down.  The open bins are kept in
order of the room left; the search starts at the first bin with enough room and
goes on to the next wider one until the bin's bitmaps show neither the piece's
source nor its cluster.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.llm.similarity import THRESHOLD, WordHashes, shingles
from tickbars.llm.tables import read_table

SEQUENCE_CHARS = 16_384
#: A share holds about this many documents, or fewer if they are long.
SHARE_DOCUMENTS, SHARE_CHARS = 4096, 1 << 25


def best_fit(pieces: Iterable[tuple[int, str, str]], capacity: int) -> list[int]:
    """Bin number of each (size, source, cluster); no size exceeds ``capacity``."""
    pieces = list(pieces)
    bit: dict[tuple[str, str], int] = {}
    bits = [(1 << bit.setdefault(("source", s), len(bit))) | (1 << bit.setdefault(("cluster", c), len(bit))) for _, s, c in pieces]
    held: list[int] = []
    room: list[tuple[int, int]] = []
    placed = [0] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i][0], i)):
        size = pieces[i][0]
        at = bisect_left(room, (size, -1))
        while at < len(room) and held[room[at][1]] & bits[i]:
            at += 1
        if at < len(room):
            left, number = room.pop(at)
            held[number] |= bits[i]
        else:
            left, number = capacity, len(held)
            held.append(bits[i])
        placed[i] = number
        if left > size:
            insort(room, (left - size, number))
    return placed


def near_copies(texts: list[str]) -> list[str]:
    """A cluster for each text: those that links of near duplicates join, among these texts.

    Every text's overlap with all others is counted exactly, over the shingles that
    two texts at least have.  Texts without words are near nothing but equal ones.
    """
    hashes = WordHashes()
    sets = [shingles(t, hashes) for t in texts]
    sizes = np.array([len(s) for s in sets])
    names = [f"text {i}" if n else f"blank {texts[i]}" for i, n in enumerate(sizes)]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, carriers = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = carriers[shingle] > 1
    owner, shingle = owner[common], shingle[common]
    by_shingle = np.argsort(shingle, kind="stable")
    carried, first = owner[by_shingle], np.searchsorted(shingle[by_shingle], np.arange(len(carriers) + 1))
    own = np.searchsorted(owner, np.arange(len(sets) + 1))
    free = np.ones(len(sets), bool)
    for start in np.unique(owner):
        waiting = [start] if free[start] else []
        free[start] = False
        while waiting:
            i = waiting.pop()
            both = np.bincount(np.concatenate([carried[first[s]:first[s + 1]] for s in shingle[own[i]:own[i + 1]]]), minlength=len(sets))
            linked = np.flatnonzero(free & (100 * both >= THRESHOLD * (sizes + sizes[i] - both)))
            free[linked] = False
            waiting += linked.tolist()
            for j in linked:
                names[j] = names[start]
    return names


def pack(documents: DataFrame, cluster: str | None = None, capacity: int = SEQUENCE_CHARS, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id_col, start, length, bin, offset``: where each piece of each text stands.

    ``start`` and ``length`` are code points of the text, ``offset`` those in the
    sequence ``bin``.  A text longer than ``capacity`` is cut into full sequences and
    a rest.  ``cluster`` names a column of duplicate clusters; without it, near
    duplicates of one share are a cluster, as only they could meet.  Null and empty
    texts take no room and have no row.  A null source or cluster conflicts with
    nothing.  Repeated rows are copies of one text.
    """
    row = F.monotonically_increasing_id()
    text = F.col(text_col)
    own = F.concat(F.lit("row "), row.cast("string"))
    labelled = lambda column: F.coalesce(F.concat(F.lit("is "), F.col(column).cast("string")), own)
    sized = documents.select(
        F.col(id_col).alias("id"), row.alias("row"), F.length(text).alias("size"), labelled(source_col).alias("source"),
        labelled(cluster).alias("cluster") if cluster else text.alias("cluster")).where("size > 0")
    whole = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shares = max(1, -(-whole[0] // SHARE_DOCUMENTS), -(-whole[1] // SHARE_CHARS))
    dealt = sized.withColumn("share", F.pmod(F.xxhash64("row"), F.lit(shares)))

    def place(share: pd.DataFrame) -> pd.DataFrame:
        share = share.sort_values("row")
        clusters = share["cluster"] if cluster else near_copies(share["cluster"].tolist())
        pieces = [(id_, start, min(capacity, size - start), source, group)
                  for id_, size, source, group in zip(share["id"], share["size"], share["source"], clusters)
                  for start in range(0, size, capacity)]
        bins = best_fit([(n, s, c) for _, _, n, s, c in pieces], capacity)
        filled: dict[int, int] = {}
        rows = []
        for (id_, start, n, _, _), number in zip(pieces, bins):
            rows.append((id_, start, n, f"{share['share'].iloc[0]}-{number}", filled.get(number, 0)))
            filled[number] = filled.get(number, 0) + n
        return pd.DataFrame(rows, columns=["id", "start", "length", "bin", "offset"]).astype({"id": share["id"].dtype})

    schema = T.StructType([T.StructField("id", documents.schema[id_col].dataType)]).add("start", "integer").add("length", "integer").add("bin", "string").add("offset", "integer")
    return dealt.groupBy("share").applyInPandas(place, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and place of every document's text."""
    return pack(read_table(spark, data_dir, "documents"))
