"""Near duplicates: an exact Jaccard join on five-word shingles by grouped prefixes.

Every document's shingle set is put in one global order, common shingles last,
and two sets can only reach the threshold if their prefixes, about a quarter of
each, share a shingle.  Documents with the same prefix and size form one group,
and only groups are compared:

1. each shared prefix shingle links its groups to a few of them, its pivots,
   and each group's members to its first; these pairs are verified, which already
   connects sets of copies with as many pairs as members;
2. groups that are not wholly in one component yet are paired through the
   shingles they share.  All that two sets have in common stands, in the global
   order, from their first common shingle on; only if both have enough left from
   there are they expanded to their members and verified.  For the smaller set
   that first shingle is among its first seventh, so texts that share a common
   passage but differ elsewhere do not meet.

Pairs inside one component need no check, as the result is the components, so a
group of copies never turns into all of its pairs and no link is lost.

Common shingles are told from rare ones by a table of counts of fixed size, in
which several shingles may share a cell.  That affects only how well the order
works, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.llm.cells import cell_counts
from tickbars.llm.components import connected_components
from tickbars.llm.tables import read_table
from tickbars.plans.workspace import discard, stored

SHINGLE_WORDS = 5
#: Jaccard threshold in percent.
THRESHOLD = 75
COUNT_CELLS = 1 << 22
CACHED_WORDS = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Each picks two pivots among the groups that share a shingle: the one whose key is farthest from it bit by
#: bit, and the farthest among the most central ones, which share the largest part of their prefixes.
PIVOTS = [(k * int(MIX) + 2**63) % 2**64 - 2**63 for k in range(6)]


class WordHashes(dict):
    """64-bit hashes of words, kept for the words seen last."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def word_runs(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashes of all five-word runs in order, or of the whole text if it has fewer words."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(word))
    runs = np.full(len(word) - size + 1, size, np.uint64)
    for k in range(size):
        runs = (runs ^ word[k:k + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return runs


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The text's shingle set: sorted and distinct."""
    runs = np.sort(word_runs(text, hashes))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])] if len(runs) else runs


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many of all texts' word runs fall into each of ``COUNT_CELLS`` cells."""

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        hashes = WordHashes()
        for batch in batches:
            found = [word_runs(t, hashes) for t in batch["text"]]
            if found:
                yield (np.concatenate(found) & np.uint64(COUNT_CELLS - 1)).astype(np.int64)

    return cell_counts(texts.select("text"), COUNT_CELLS, cells)


def commonness(counts: np.ndarray) -> np.ndarray:
    """Order class of each cell: 0 for what chance fills, then one more for every doubling."""
    usual = counts.mean() + 4 * np.sqrt(counts.mean()) + 4
    return np.clip(np.ceil(np.log2(np.maximum(counts / usual, 1))), 0, 31).astype(np.uint64)


def prefix_length(n: int) -> int:
    """Shingles of a set of ``n`` of which one at least is shared with any set similar enough."""
    return n - -(-THRESHOLD * n // 100) + 1


def prefixes(texts: DataFrame) -> DataFrame:
    """``id, n, set_key, prefix_key, prefix`` for rows of ``id, text`` that have words."""
    shared = texts.sparkSession.sparkContext.broadcast(commonness(shingle_counts(texts)).astype(np.uint8))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, classes = WordHashes(), shared.value
        for batch in batches:
            rows = []
            for id_, text in zip(batch["id"], batch["text"]):
                found = shingles(text, hashes)
                if n := len(found):
                    order = classes[(found & np.uint64(COUNT_CELLS - 1)).astype(np.int64)].astype(np.uint64)
                    ordered = np.sort((order << np.uint64(58)) | (found >> np.uint64(6)))
                    prefix = ordered[:prefix_length(n)].view(np.int64)
                    rows.append((id_, n, set_key(found), xxhash.xxh3_64_intdigest(prefix.tobytes(), n) - 2**63, prefix))
            if rows:
                yield pd.DataFrame(rows, columns=["id", "n", "set_key", "prefix_key", "prefix"])

    return texts.mapInPandas(cut, T.StructType([texts.schema["id"]]).add("n", "long").add("set_key", "long").add("prefix_key", "long").add("prefix", T.ArrayType(T.LongType())))


def set_key(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= THRESHOLD * (len(a) + len(b) - both)


def verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of set keys whose sets are similar, by their shingles anew from the texts."""
    pairs = stored(pairs.distinct(), "candidate-pairs")
    needed = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    carriers = sets.groupBy("set_key").agg(F.min("id").alias("id")).join(needed, "set_key")
    # an id may stand on several rows; the key picks the right text again below
    found = texts.join(carriers, "id").select("set_key", "text").dropDuplicates(["set_key", "text"])

    @F.pandas_udf("boolean")
    def check(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        known = lru_cache(256)(lambda text: shingles(text, hashes))

        def same(a: int, b: int, left: str, right: str) -> bool:
            x, y = known(left), known(right)
            return set_key(x) == a and set_key(y) == b and similar(x, y)

        for columns in parts:
            yield pd.Series([same(*row) for row in zip(*columns)], dtype=bool)

    left = found.select(F.col("set_key").alias("a"), F.col("text").alias("left"))
    right = found.select(F.col("set_key").alias("b"), F.col("text").alias("right"))
    links = stored(pairs.join(left, "a").join(right, "b").where(check("a", "b", "left", "right")).select("a", "b"), "links-found")
    discard(pairs)
    return links


def may_be_similar(n: Column, m: Column) -> Column:
    return 100 * F.least(n, m) >= THRESHOLD * F.greatest(n, m)


def least_overlap(n: Column, m: Column) -> Column:
    """Shingles that similar sets of ``n`` and ``m`` have in common at least."""
    return F.ceil(F.lit(THRESHOLD) * (n + m) / (100 + THRESHOLD))


def overlap_within_reach(shared: Column, n: Column, m: Column) -> Column:
    """Whether sets of ``n`` and ``m`` shingles can be similar if their prefixes share ``shared``.

    All common shingles up to the end of the prefix that ends first are among the
    shared ones, and what follows a prefix is all that can be added to them.
    """
    rest = F.ceil(F.lit(THRESHOLD) * F.greatest(n, m) / 100) - 1
    return (100 + THRESHOLD) * (shared + rest) >= THRESHOLD * (n + m)


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row.

    Two texts are linked if 100 times the size of the intersection of their shingle
    sets is at least 75 times that of the union; ``component_id`` is the smallest id
    that links lead to.  Texts without words and rows without an id are linked with
    nothing; the latter have a null component.  Repeated rows have equal results;
    other columns are left out.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prefixed = stored(prefixes(texts), "shingle-prefixes")
    sets = stored(prefixed.drop("prefix"), "text-sets")
    named = sets.where("id is not null")
    members = stored(named.groupBy("set_key", "prefix_key", "n").agg(F.min("id").alias("id")), "shingle-sets")
    first = members.groupBy("prefix_key").agg(F.min(F.struct("id", "set_key")).alias("first"), F.first("n").alias("n"))
    groups = first.select("prefix_key", "n", "first.id", F.col("first.set_key").alias("set_key"))
    # one row of each group brings its prefix along
    carried = prefixed.select("id", "set_key", "prefix").join(groups, ["id", "set_key"]).dropDuplicates(["id", "set_key"])
    by_shingle = Window.partitionBy("shingle")
    shared = stored(
        carried.select(F.posexplode("prefix").alias("place", "shingle"), F.col("prefix_key").alias("grp"), F.size("prefix").alias("length"))
        .withColumns({"low": F.min("grp").over(by_shingle), "high": F.max("grp").over(by_shingle)}).where("low < high").drop("low", "high"), "shared-shingles")
    discard(prefixed)

    heads = groups.select(F.col("prefix_key").alias("grp"), "set_key", "n")
    named_as = lambda x: heads.select(F.col("grp").alias(f"g{x}"), F.col("set_key").alias(x), F.col("n").alias(f"n{x}"))
    central = shared.withColumn("central", F.floor(16 * F.count("*").over(Window.partitionBy("grp")) / F.col("length")))
    far = lambda p: F.col("grp").bitwiseXOR(F.lit(p)).alias("key")
    chosen = [F.max(F.struct(*rank, far(p))).over(by_shingle)["key"].bitwiseXOR(F.lit(p)) for p in PIVOTS for rank in ([], ["central"])]
    pivots = central.select("shingle", F.col("grp").alias("ga"), F.array_distinct(F.array(*chosen)).alias("pivots"))
    # what these pairs share is counted on some of their shingles only; step 2 takes the pairs that this leaves out
    stars = pivots.select("ga", F.explode("pivots").alias("gb")).where("ga <> gb").groupBy("ga", "gb").agg(F.count("*").alias("shared")) \
        .join(named_as("a"), "ga").join(named_as("b"), "gb").where(may_be_similar(F.col("na"), F.col("nb")) & overlap_within_reach(F.col("shared"), F.col("na"), F.col("nb"))) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    inside = members.join(groups.select("prefix_key", F.col("set_key").alias("head")), "prefix_key").where("set_key <> head").select(F.least("set_key", "head").alias("a"), F.greatest("set_key", "head").alias("b"))
    links = verified(stars.union(inside), named, texts)

    labels = stored(members.join(connected_components(links).withColumnRenamed("node", "set_key"), "set_key", "left")
                    .select("set_key", "prefix_key", "n", F.coalesce("component", "set_key").alias("component")), "first-components")
    spread = labels.groupBy(F.col("prefix_key").alias("grp"), "n").agg(F.min("component").alias("c0"), F.max("component").alias("c1"))
    open_postings = shared.join(spread, "grp") \
        .withColumns({"low": F.min("c0").over(by_shingle), "high": F.max("c1").over(by_shingle)}).where("low < high").drop("low", "high")
    larger = open_postings.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("place", "grp", "n", "c0", "c1")])
    smaller = open_postings.where(F.col("n") - F.col("place") >= least_overlap(F.col("n"), F.col("n")))
    apart = F.least("c0", "c0_b") < F.greatest("c1", "c1_b")
    in_order = (F.col("n") < F.col("n_b")) | ((F.col("n") == F.col("n_b")) & (F.col("grp") < F.col("grp_b")))
    enough = F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b")) >= least_overlap(F.col("n"), F.col("n_b"))
    group_pairs = smaller.join(larger, "shingle").where(apart & in_order & enough & may_be_similar(F.col("n"), F.col("n_b"))).select("grp", "grp_b", "n", "n_b").distinct()
    # counting what the prefixes share rules out most pairs before their texts are read
    held = shared.groupBy("grp").agg(F.collect_list("shingle").alias("held"))
    in_both = F.size(F.array_intersect("held", "held_b")).cast("long")
    group_pairs = group_pairs.join(held, "grp").join(held.toDF("grp_b", "held_b"), "grp_b") \
        .where(overlap_within_reach(in_both, F.col("n"), F.col("n_b"))).select("grp", "grp_b")
    mixed = spread.where("c0 < c1").select("grp", F.col("grp").alias("grp_b"))
    member = lambda group, key, component: labels.select(F.col("prefix_key").alias(group), F.col("set_key").alias(key), F.col("component").alias(component))
    rest = group_pairs.union(mixed).join(member("grp", "a", "ca"), "grp").join(member("grp_b", "b", "cb"), "grp_b").where("ca <> cb") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = links.unionByName(verified(rest, named, texts))
    discard(shared, labels)

    components = members.select("set_key", "id").join(connected_components(links).withColumnRenamed("node", "set_key"), "set_key", "left") \
        .select("set_key", "id", F.coalesce("component", "set_key").alias("component"))
    smallest = components.groupBy("component").agg(F.min("id").alias("component_id"))
    by_set = components.join(smallest, "component").select("set_key", "component_id")
    found = sets.select("id", "n", "set_key").join(by_set, "set_key", "left").select("id", "n", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
    wordless = texts.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select("id", F.lit(0).cast("long").alias("n"), F.col("id").alias("component_id"))
    result = stored(found.unionByName(wordless).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id"), "near-duplicates")
    discard(sets, members)
    return result


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
