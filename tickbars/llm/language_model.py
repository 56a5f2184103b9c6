"""A hierarchical Pitman-Yor language model over words.

Every word that occurs in the training texts has a restaurant of its own, in
which the words that follow it are served; the end of a text stands before its
first word.  All these restaurants share one parent, the root, whose customers
are their tables.  A root customer who would open a new table is a word that
training never saw.

Tables are seated by Gibbs sampling.  A sweep takes all customers of a word in a
restaurant from their tables and seats them anew by the Chinese restaurant rule,
given all other tables.  A word that
came once after another has one table whatever happens, so only pairs seen more
often are seated.  Predictive probabilities are linear in the numbers of tables,
so their average over the sweeps after a burn-in follows from the mean numbers.

Vocabulary, pairs and tables grow with the corpus and stay in Spark.  The
logarithm of a word's probability after another is that of opening a table there
and being served by the root, which has a part for each of both words, plus a
gain if the pair was seen in training.  So a text's score is a sum over its words
and its seen pairs.  Frequent words and pairs are summed where texts are read;
only the others meet their values in a shuffle, so no key is shared by many texts.
Most pairs are seen once.  What such a pair of frequent words gains follows from
its two words, so it is added where texts are read too, and no table lists it.

Pairs are shuffled as arrays, one for each share of all keys, which takes a
fraction of the disk and time of a row for each.  While they are seated they stay
in blocks.  Before each sweep a block sends the tables of its words to the shares
that add them up, and gets the totals of the same words back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.tables import read_table
from tickbars.plans.workspace import discard, stored

#: The token after a text's last word; no word is empty.
END = b""

STRENGTH = 1.0
BURN_IN, SAMPLES = 2, 4
#: Most words and pairs of words that are sent to every task.
FREQUENT_WORDS = 131_072
FREQUENT_PAIRS = 1 << 21
#: Customers of a pair that are seated at once.
ONE_DRAW = 256
BUFFERED_WORDS = 1_000_000
BUFFERED_TOKENS = 2_000_000
BUFFERED_PAIRS = 500_000
ROWS_AT_ONCE = 50_000
TEXTS_AT_ONCE = 1024
#: Training tokens for each share of the pairs, and the fewest shares.
TOKENS_A_SHARE, LEAST_SHARES = 1_000_000, 12
#: Tables of words: a share's totals where ``block`` is -1, else what a block has or asks for.
WORD_TABLES = "share int, block long, code binary, opened binary, ordered binary"
#: What is known of a text as a whole; its identifier has the type it came with.
TEXT_COLUMNS = {"row": pa.int64(), "id": pa.null(), "held_out": pa.bool_(), "n": pa.int64(), "n_known": pa.int64(), "log_c": pa.float64(), "log_p": pa.float64()}


def tokens(text: str | None) -> list[bytes]:
    """Lower-case words (A-Z only) between ASCII white space, which is what bytes are lowered and split by, and the end."""
    return [*(text or "").encode().lower().split(), END]


@cache
def seatings(discount: float) -> np.ndarray:
    """Logarithm of the weight of all ways to seat ``[customers]`` at ``[tables]``, without that of the tables themselves."""
    ways = np.full((ONE_DRAW + 1, ONE_DRAW + 1), -np.inf)
    ways[1, 1] = 0
    for n in range(1, ONE_DRAW):
        t = np.arange(1, n + 1)
        ways[n + 1, 1:n + 1] = ways[n, 1:n + 1] + np.log(n - discount * t)
        ways[n + 1, 1:n + 2] = np.logaddexp(ways[n + 1, 1:n + 2], ways[n, :n + 1])
    return ways


def seated(rng: np.random.Generator, customers: np.ndarray, opening: Callable[[np.ndarray, np.ndarray], np.ndarray], discount: float) -> np.ndarray:
    """Tables that each pair's ``customers`` take when they are seated anew.

    ``opening`` gives the weight of a new table, from the places of some pairs and
    their tables so far.  Up to ``ONE_DRAW`` customers are seated by one draw from the
    exact distribution of their tables; later ones enter in growing groups.
    """
    inside = np.minimum(customers, ONE_DRAW)
    tables = np.ones(len(customers), np.int64)
    for n in np.unique(inside[inside > 1]).tolist():
        at = np.flatnonzero(inside == n)
        weight = np.zeros((len(at), n))
        np.cumsum(np.log(opening(at[:, None], np.arange(1, n))), axis=1, out=weight[:, 1:])
        tables[at] += np.argmax(weight + seatings(discount)[n, 1:n + 1] + rng.gumbel(size=weight.shape), axis=1)
    waiting = np.flatnonzero(inside < customers)
    while len(waiting):
        n, t = inside[waiting], tables[waiting]
        group = np.minimum(n // 4, customers[waiting] - n)
        weight = opening(waiting, t)
        tables[waiting] += rng.binomial(group, weight / (weight + n - discount * t))
        inside[waiting] += group
        waiting = waiting[inside[waiting] < customers[waiting]]
    return tables


def best_discount(once: int, twice: int) -> float:
    """The discount that predicts best how many words came once and twice."""
    return min(0.95, max(0.1, (once + 0.5) / (once + 2 * twice + 1)))


def codes(found: list[bytes], frequent: dict[bytes, int]) -> np.ndarray:
    """A number for each word: its place among the ``frequent`` ones, or else a negative hash."""
    out = np.fromiter(map(frequent.get, found, repeat(-1)), np.int64, len(found))
    for i in np.flatnonzero(out < 0).tolist():
        out[i] = (xxhash.xxh64_intdigest(found[i], 42) | 1 << 63) - (1 << 64)
    return out


def text_tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The ``tokens`` of all texts, one text after the other, and how many each text has."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # what follows the last space is the end
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")))
    return words.flatten().dictionary_encode(), pc.list_value_length(words).to_numpy().astype(np.int64)


def text_codes(texts: pa.Array, frequent: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The same with codes for the tokens."""
    found, sizes = text_tokens(texts)
    return codes(found.dictionary.cast(pa.binary()).to_pylist(), frequent)[found.indices.to_numpy()], sizes


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One number for each pair of codes."""
    b = before.view(np.uint64)
    return ((b << np.uint64(29)) | (b >> np.uint64(35))).view(np.int64) ^ words


def words_before(words: np.ndarray) -> np.ndarray:
    """The code before each code of whole texts; the end, which closes each text, also stands before its first word."""
    return np.roll(words, 1)


def word_keys(words: np.ndarray) -> np.ndarray:
    """A number for each code that no pair of words has: no word's code is -1."""
    return pair_keys(words, np.int64(-1))


def word_key_column(word: Column) -> Column:
    """The same number in Spark."""
    return F.bitwise_not(F.shiftleft(word, 29).bitwiseOR(F.shiftrightunsigned(word, 35)))


def shares_of(keys: np.ndarray, shares: int) -> np.ndarray:
    share = ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(shares)
    return share.astype(np.uint16 if shares < 1 << 16 else np.uint32)


def in_shares(shares: int, keys: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """``columns`` as the bytes of one array for each share of the ``keys``, with the number of the ``share``."""
    share = shares_of(keys, shares)
    order = np.argsort(share, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(share, minlength=shares))])

    def cut(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), shares, [None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(values[order])])

    return {"share": pa.array(np.arange(shares), pa.int32())} | {name: cut(values) for name, values in columns.items()}


def with_nulls(schema: pa.Schema, columns: dict[str, pa.Array]) -> pa.Table:
    """A table of ``schema``, null where ``columns`` has no such column."""
    rows = len(next(iter(columns.values())))
    return pa.table([columns.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)


def joined(table: pa.Table, column: str, kind: type = np.int64) -> np.ndarray:
    """All arrays of a column, one after the other."""
    return np.frombuffer(b"".join(table[column].drop_null().to_pylist()), kind)


def places(listed: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key belongs in a sorted array; keys in order are found several times as fast."""
    order, at = np.argsort(keys), np.empty(len(keys), np.int64)
    at[order] = np.searchsorted(listed, keys[order])
    return at


def array_rows(arrays: DataFrame, **kinds: type) -> DataFrame:
    """A row for each place of the arrays in the columns that ``kinds`` names."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = pa.Table.from_batches([batch.slice(i, 1)])
                yield from pa.table({c: joined(one, c, kind) for c, kind in kinds.items()}).to_batches(max_chunksize=ROWS_AT_ONCE)

    return arrays.select(*kinds).mapInArrow(rows, ", ".join(f"{c} {'long' if kind is np.int64 else 'double'}" for c, kind in kinds.items()))


def buffered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches put together until they have so many ``rows``."""
    parts, size = [], 0
    for batch in batches:
        parts.append(batch)
        size += len(batch)
        if size >= rows:
            yield pa.Table.from_batches(parts)
            parts, size = [], 0
    if size:
        yield pa.Table.from_batches(parts)


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, c`` over rows of ``text, held_out``: every word of the texts, counted in those not held out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def total() -> Iterator[pa.RecordBatch]:
            summed = pa.concat_tables(parts).group_by("word").aggregate([("c", "sum")])
            yield from pa.table({"word": summed["word"], "c": summed["c_sum"]}).to_batches(max_chunksize=ROWS_AT_ONCE)

        parts, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch.slice(start, TEXTS_AT_ONCE)
                found, sizes = text_tokens(texts["text"])
                learned = np.repeat(~texts["held_out"].to_numpy(zero_copy_only=False), sizes)
                parts.append(pa.table({"word": found.dictionary, "c": np.bincount(found.indices.to_numpy(), learned, len(found.dictionary)).astype(np.int64)}))
                size += len(found.dictionary)
                if size > BUFFERED_WORDS:
                    yield from total()
                    parts, size = [], 0
        if parts:
            yield from total()

    return documents.select("text", "held_out").mapInArrow(count, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


def often_enough(words: DataFrame, wanted: int) -> DataFrame:
    """The rows of ``word, c`` that can be among the ``wanted`` most frequent ones.

    Without this, each task that looks for them would send as many as are wanted.
    """
    least, size = 0, 0
    for row in words.groupBy("c").count().orderBy(F.desc("c")).toArrow().to_pylist():
        least, size = row["c"], size + row["count"]
        if size >= wanted:
            break
    return words.where(F.col("c") >= least)


def pair_counts(texts: DataFrame, frequent: Broadcast, shares: int) -> DataFrame:
    """How often each word follows each other one in ``texts``: arrays ``before, word, c``, and how many pairs came ``once`` and ``twice``."""

    def summed(before: np.ndarray, words: np.ndarray, c: np.ndarray | None = None) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        keys = pair_keys(before, words)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        c = np.diff(first, append=len(keys)) if c is None else np.add.reduceat(c[order], first) if len(first) else c
        return keys[first], {"before": before[order[first]], "word": words[order[first]], "c": c}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def part() -> pa.RecordBatch:
            words = np.concatenate(parts)
            keys, columns = summed(words_before(words), words)
            return pa.RecordBatch.from_pydict(in_shares(shares, keys, **columns))

        parts, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                parts.append(text_codes(batch["text"].slice(start, TEXTS_AT_ONCE), frequent.value)[0])
                size += len(parts[-1])
                if size > BUFFERED_TOKENS:
                    yield part()
                    parts, size = [], 0
        if parts:
            yield part()

    def total(share: pa.Table) -> pa.Table:
        columns = summed(*[joined(share, column) for column in ("before", "word", "c")])[1]
        cuts = range(0, len(columns["c"]), BUFFERED_PAIRS)
        counts = [columns["c"][i:i + BUFFERED_PAIRS] for i in cuts]
        return pa.table({name: pa.array([values[i:i + BUFFERED_PAIRS].tobytes() for i in cuts], pa.binary()) for name, values in columns.items()} | {
            name: pa.array([int((c == n).sum()) for c in counts], pa.int64()) for name, n in (("once", 1), ("twice", 2))})

    lists = texts.select("text").mapInArrow(count, "share int, before binary, word binary, c binary")
    return lists.groupBy("share").applyInArrow(total, "before binary, word binary, c binary, once long, twice long")


def word_shares(words: DataFrame, shares: int) -> DataFrame:
    """Rows of ``code, opened, ordered`` as ``WORD_TABLES``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in buffered(batches, BUFFERED_PAIRS):
            yield sent(-1, shares, *(part[c].to_numpy() for c in ("code", "opened", "ordered")))

    return words.select("code", "opened", "ordered").mapInArrow(pack, WORD_TABLES)


def sent(block: int, shares: int, code: np.ndarray, opened: np.ndarray, ordered: np.ndarray) -> pa.RecordBatch:
    parts = in_shares(shares, code, code=code, opened=opened, ordered=ordered)
    return pa.RecordBatch.from_pydict({"share": parts.pop("share"), "block": pa.array(np.full(shares, block))} | parts)


def word_rows(tables: DataFrame) -> DataFrame:
    """``code, opened, ordered`` of every word: its tables in its own restaurant, and those that serve it in all others."""

    return array_rows(tables.where("block = -1"), code=np.int64, opened=np.float64, ordered=np.float64)


def pair_arrays(pairs: DataFrame) -> DataFrame:
    """Rows of ``before, word, c`` and perhaps ``mean`` as arrays; arrays stay as they are."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in buffered(batches, BUFFERED_PAIRS):
            yield pa.RecordBatch.from_pydict({c: [part[c].to_numpy().tobytes()] for c in part.column_names})

    return pairs if dict(pairs.dtypes)["c"] == "binary" else pairs.mapInArrow(pack, ", ".join(f"{c} binary" for c in pairs.columns))


def chosen(batches: Iterator[pa.RecordBatch], choose: Callable[..., np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The pairs of ``pair_arrays`` for which ``choose(before, word, c)`` is true; one that was seen once has one table."""
    for batch in batches:
        for i in range(len(batch)):
            one = pa.Table.from_batches([batch.slice(i, 1)])
            before, word, c = (joined(one, column) for column in ("before", "word", "c"))
            mean = joined(one, "mean", np.float64) if "mean" in one.column_names else (c == 1).astype(np.float64)
            at = np.flatnonzero(choose(before, word, c))
            yield pa.RecordBatch.from_pydict({"before": before[at], "word": word[at], "c": c[at], "mean": mean[at]})


def pair_blocks(arrays: DataFrame, shares: int, choose: Callable[..., np.ndarray]) -> DataFrame:
    """The ``chosen`` pairs as blocks of arrays, in which places in ``code`` stand for the words."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, part in enumerate(buffered(chosen(batches, choose), BUFFERED_PAIRS)):
            code, at = np.unique(np.concatenate([part["before"].to_numpy(), part["word"].to_numpy()]), return_inverse=True)
            # in the order in which the shares will answer
            order = np.argsort(shares_of(code, shares), kind="stable")
            place = np.empty(len(code), np.int32)
            place[order] = np.arange(len(code))
            columns = {"code": code[order], "before": place[at[:len(part)]], "word": place[at[len(part):]], "c": part["c"].to_numpy(),
                       "tables": np.ones(len(part), np.int64), "mean": part["mean"].to_numpy()}
            yield pa.RecordBatch.from_pydict({"block": [TaskContext.get().partitionId() << 32 | i]} | {name: [c.tobytes()] for name, c in columns.items()})

    return arrays.mapInArrow(pack, "block long, code binary, before binary, word binary, c binary, tables binary, mean binary")


def block_tables(blocks: DataFrame, shares: int, column: str | None, kind: type = np.int64) -> DataFrame:
    """``WORD_TABLES`` of each block: its own numbers of tables from ``column``, or zeros to ask only."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                code = np.frombuffer(row["code"], np.int64)
                tables = column and np.frombuffer(row[column], kind)
                yield sent(row["block"], shares, code, *(np.bincount(np.frombuffer(row[c], np.int32), tables, len(code)) if column else np.zeros(len(code)) for c in ("before", "word")))

    return blocks.select("block", "code", "before", "word", *[column] * bool(column)).mapInArrow(ask, WORD_TABLES)


def total_tables(tables: DataFrame) -> DataFrame:
    """The totals of each share's words, and the same totals for each block in the order in which it named the words."""

    def answer(asked: pa.Table) -> pa.Table:
        code, at = np.unique(joined(asked, "code"), return_inverse=True)
        opened, ordered = (np.bincount(at, joined(asked, c, np.float64), len(code)) for c in ("opened", "ordered"))
        ends = np.cumsum(pc.binary_length(asked["code"]).to_numpy() // 8)
        rows = [(-1, code.tobytes(), opened.tobytes(), ordered.tobytes())]
        for block, places in zip(asked["block"].to_pylist(), np.split(at, ends[:-1])):
            if block >= 0:
                rows.append((block, None, opened[places].tobytes(), ordered[places].tobytes()))
        columns = dict(zip(("block", "code", "opened", "ordered"), map(list, zip(*rows))))
        return pa.table({"share": pa.array([asked["share"][0].as_py()] * len(rows), pa.int32())} | columns)

    return tables.groupBy("share").applyInArrow(answer, WORD_TABLES)


def with_totals(blocks: DataFrame, totals: DataFrame, use: Callable[..., pa.Table], schema: str) -> DataFrame:
    """``use(block, opened, ordered)`` for each block, with the totals of the word before and of the word of each pair."""

    def meet(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("share")
        return use(block, *(joined(answers, total, np.float64)[joined(block, side, np.int32)] for total, side in (("opened", "before"), ("ordered", "word"))))

    return blocks.groupBy("block").cogroup(totals.where("block >= 0").groupBy("block")).applyInArrow(meet, schema)


@dataclass(frozen=True)
class Root:
    """The root restaurant: its customers, how many words they order, and its discount."""

    customers: float
    words: int
    discount: float

    @classmethod
    def of(cls, by_word: DataFrame) -> Root:
        ordered = F.col("ordered")
        r = by_word.agg(F.coalesce(F.sum(ordered), F.lit(0.0)), F.count_if(ordered > 0), F.count_if(F.round(ordered) == 1), F.count_if(F.round(ordered) == 2)).collect()[0]
        return cls(r[0], r[1], best_discount(r[2], r[3]))

    def probability(self, ordered: Column) -> Column:
        return (ordered - self.discount) / (self.customers + STRENGTH)

    @property
    def unknown(self) -> float:
        return (STRENGTH + self.discount * self.words) / (self.customers + STRENGTH)


def seat_pairs(pairs: DataFrame, discount: float, shares: int = LEAST_SHARES, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mean tables of the pairs seen more than once (``before, word, c, mean``), and ``word_rows`` of all pairs.

    Both are stored tables.  ``pairs`` holds ``before, word, c``, as rows or ``pair_arrays``.
    """
    pairs = pair_arrays(pairs)

    def ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in buffered(chosen(batches, lambda before, word, c: c == 1), 2 * BUFFERED_PAIRS):
            sides = [part[c].to_numpy() for c in ("before", "word")]
            code, at = np.unique(np.concatenate(sides), return_inverse=True)
            yield sent(-1, shares, code, *(np.bincount(side, minlength=len(code)).astype(np.float64) for side in np.split(at, 2)))

    single = stored(total_tables(pairs.mapInArrow(ones, WORD_TABLES)), "single-tables")
    blocks = stored(pair_blocks(pairs, shares, lambda before, word, c: c > 1), "seated-pairs")

    for sweep in range(BURN_IN + SAMPLES):
        totals = stored(total_tables(single.unionByName(block_tables(blocks, shares, "tables"))), "word-tables")
        root = Root.of(word_rows(totals))
        share = 1 / SAMPLES if sweep >= BURN_IN else 0.0

        def seat(block: pa.Table, opened: np.ndarray, ordered: np.ndarray, sweep: int = sweep, share: float = share, root: Root = root) -> pa.Table:
            rng = np.random.default_rng([seed, sweep, block["block"][0].as_py()])
            own = joined(block, "tables")
            opened, ordered, others = opened - own, ordered - own, root.customers - own

            def opening(at: np.ndarray, tables: np.ndarray) -> np.ndarray:
                parent = (ordered[at] + tables - root.discount) / (others[at] + tables + STRENGTH)
                return (STRENGTH + discount * (opened[at] + tables)) * parent

            tables = seated(rng, joined(block, "c"), opening, discount)
            mean = joined(block, "mean", np.float64) + share * tables
            return block.drop(["tables", "mean"]).append_column("tables", pa.array([tables.tobytes()])).append_column("mean", pa.array([mean.tobytes()]))

        following = stored(with_totals(blocks, totals, seat, blocks.schema), "seated-pairs")
        discard(totals, blocks)
        blocks = following

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = pa.Table.from_batches([batch.slice(i, 1)])
                code = joined(block, "code")
                yield pa.RecordBatch.from_pydict({c: code[joined(block, c, np.int32)] for c in ("before", "word")} | {"c": joined(block, "c"), "mean": joined(block, "mean", np.float64)})

    # written in two steps, as a task with two Python steps needs the memory of both
    totals = stored(total_tables(single.unionByName(block_tables(blocks, shares, "mean", np.float64))), "word-tables")
    by_word = stored(word_rows(totals), "word-tables")
    seated_pairs = stored(blocks.mapInArrow(rows, "before long, word long, c long, mean double"), "seated-pairs")
    discard(single, totals, blocks)
    return seated_pairs, by_word


def score_texts(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    The model learns from the rows where ``held_out`` is false; null counts as held
    out.  ``score`` is its log10 probability of the whole text with its end, and
    ``base_score`` that of single word counts with 0.1 added to each.  Both take all
    words that training never saw as one unknown word.  A null text is an empty one:
    its end is its only token.  Repeated rows are scored one by one, and each is
    learned from; other columns are left out.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    words = stored(word_counts(texts), "word-counts")
    totals = words.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count_if(F.col("c") > 0).alias("v")).collect()[0]
    n, v = totals["n"], totals["v"]
    shares = max(LEAST_SHARES, n // TOKENS_A_SHARE)
    top = often_enough(words, FREQUENT_WORDS).orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).select("word").toArrow()["word"]
    frequent = context.broadcast({w: i for i, w in enumerate(top.cast(pa.binary()).to_pylist())})

    pairs = stored(pair_counts(texts.where(~F.col("held_out")), frequent, shares), "pair-counts")
    seen = pairs.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("once", "twice")]).collect()[0]
    discount = best_discount(*seen)
    seated_pairs, by_word = seat_pairs(pairs.select("before", "word", "c"), discount, shares)
    root = Root.of(by_word)

    served = F.when(F.col("c") > 0, root.probability(F.col("ordered"))).otherwise(root.unknown)
    opened = (STRENGTH + discount * F.coalesce("opened", F.lit(0.0))) / (STRENGTH + F.col("c"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"code": codes(batch["word"].cast(pa.binary()).to_pylist(), frequent.value), "c": batch["c"]})

    vocabulary = stored(words.mapInArrow(coded, "code long, c long").join(by_word, "code", "left").select(
        "code", "c", (F.log10(served) + F.log10(opened)).alias("log_p"), "opened", "ordered"), "vocabulary")

    def gained(block: pa.Table, opened: np.ndarray, ordered: np.ndarray) -> pa.Table:
        """What each pair gains beyond a pair of the same words that was seen once, if both are frequent."""
        code, c = joined(block, "code"), joined(block, "c")
        before, word = (code[joined(block, side, np.int32)] for side in ("before", "word"))
        place = (STRENGTH + discount * opened) * (ordered - root.discount) / (root.customers + STRENGTH)
        gain = np.log10(1 + (c - discount * joined(block, "mean", np.float64)) / place) - np.where((before < 0) | (word < 0), 0, np.log10(1 + (1 - discount) / place))
        return pa.table({"key": pair_keys(before, word), "c": c, "gain": gain.astype(np.float32)})

    single = pair_blocks(pairs.select("before", "word", "c"), shares, lambda before, word, c: (c == 1) & ((before < 0) | (word < 0)))
    blocks = stored(single.unionByName(pair_blocks(pair_arrays(seated_pairs), shares, lambda before, word, c: c > 1)), "pair-blocks")
    totals = total_tables(word_shares(by_word, shares).unionByName(block_tables(blocks, shares, None)))
    gains = stored(with_totals(blocks, totals, gained, "key long, c long, gain float"), "pair-gains")
    discard(words, pairs, seated_pairs, by_word, blocks)
    # pairs by the binary digits of their counts: as many of the most frequent as fit
    sizes, least, fitting = dict(gains.groupBy(F.length(F.bin("c"))).count().collect()), 1 << 62, 0
    for digits in sorted(sizes, reverse=True):
        fitting += sizes[digits]
        if fitting > FREQUENT_PAIRS:
            break
        least = 1 << digits - 1
    often = gains.where(F.col("c") >= least).select("key", "gain").toArrow().sort_by("key")
    known_words = vocabulary.where("code >= 0").orderBy("code").drop("code").toArrow().to_pandas().fillna(0.0)
    trained = (known_words["c"] > 0).to_numpy()
    # one more entry, which the number -1 picks, for words that meet their values later
    entry = lambda column: np.append(column, 0)
    shared = context.broadcast((
        entry(trained), entry(np.where(trained, np.log10(known_words["c"] + 0.1), -1.0)), entry(known_words["log_p"]),
        entry((1 - discount) / (STRENGTH + discount * known_words["opened"])),
        entry(np.where(trained, (root.customers + STRENGTH) / np.where(trained, known_words["ordered"] - root.discount, 1), 0)),
        np.append(often["key"].to_numpy(), np.iinfo(np.int64).max), np.append(often["gain"].to_numpy(), np.float32(0))))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text a row with what can be summed at once, and lists of the keys of its other words and pairs.

        ``once`` is what a pair of a held-out text gains if training saw it once, and -1 for all other keys.
        """
        known, log_c, log_p, opening, serving, often, gain = shared.value
        for whole in batches:
            schema = pa.schema([("share", pa.int32()), *((c, whole[c].type if c in whole.schema.names else t) for c, t in TEXT_COLUMNS.items()),
                                ("key", pa.binary()), ("once", pa.binary()), ("text", pa.binary())])
            for start in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                words, sizes = text_codes(batch["text"], frequent.value)
                rows, before = batch["row"].to_numpy(), words_before(words)
                owner = np.repeat(np.arange(len(batch)), sizes)
                held = batch["held_out"].to_numpy(zero_copy_only=False)[owner]
                keys, place = pair_keys(before, words), np.maximum(words, -1)
                at = places(often, keys)
                hit = often[at] == keys
                once = np.log10(1 + opening[np.maximum(before, -1)] * serving[place])
                score = log_p[place] + np.where(hit, gain[at], 0) + np.where(hit | ~held, once, 0)
                summed = lambda values: np.bincount(owner, values, len(batch))
                yield from with_nulls(schema, {"share": pa.array(rows % shares, pa.int32()), "row": batch["row"], "id": batch["id"], "held_out": batch["held_out"], "n": pa.array(sizes),
                                    "n_known": pa.array(summed(known[place]).astype(np.int64)), "log_c": pa.array(summed(log_c[place])), "log_p": pa.array(summed(score))}).to_batches()
                later, seldom = np.flatnonzero(~hit), np.flatnonzero(words < 0)
                keys = np.concatenate([keys[later], word_keys(words[seldom])])
                once = np.concatenate([np.where(held, once, -1)[later], np.full(len(seldom), -1.0)]).astype(np.float32)
                yield from with_nulls(schema, in_shares(shares, keys, key=keys, once=once, text=rows[owner[np.concatenate([later, seldom])]])).to_batches()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in buffered(batches, BUFFERED_PAIRS):
            columns = {name: part[name].to_numpy() for name in ("key", "c", "gain")}
            yield pa.RecordBatch.from_pydict(in_shares(shares, columns["key"], **columns))

    def meet(parts: pa.Table, values: pa.Table) -> pa.Table:
        """The rows of texts as they are, and one for each text with what the keys of this share add to it."""
        order = np.argsort(joined(values, "key"))
        listed_keys, c, gain = (np.append(joined(values, column, kind)[order], kind(none)) for column, kind, none in (("key", np.int64, np.iinfo(np.int64).max), ("c", np.int64, -1), ("gain", np.float32, 0)))
        keys, once = joined(parts, "key"), joined(parts, "once", np.float32)
        at = places(listed_keys, keys)
        hit = listed_keys[at] == keys
        score, c = gain[at] * hit, np.where(hit, c[at], -1)
        held, trained = np.flatnonzero(once >= 0), np.append(np.sort(keys[once < 0]), np.iinfo(np.int64).max)
        score[held] += once[held] * (hit[held] | (trained[places(trained, keys[held])] == keys[held]))
        rows, owner = np.unique(joined(parts, "text"), return_inverse=True)
        summed = lambda values: np.bincount(owner, values, len(rows))
        whole = parts.filter(pc.is_valid(parts["row"])).select(list(TEXT_COLUMNS))
        return pa.concat_tables([whole, with_nulls(whole.schema, {
            "row": pa.array(rows), "n": pa.array(np.zeros(len(rows), np.int64)), "n_known": pa.array(summed(c > 0).astype(np.int64)),
            "log_c": pa.array(summed(np.where(c >= 0, np.log10(np.maximum(c, 0) + 0.1), 0))), "log_p": pa.array(summed(score))})])

    text_columns = f"row long, id {texts.schema['id'].dataType.simpleString()}, held_out boolean, n long, n_known long, log_c double, log_p double"
    # row numbers hold within this one plan only, so texts and their parts travel together
    parts = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(split, f"share int, {text_columns}, key binary, once binary, text binary")
    values = gains.where(F.col("c") < least).select("key", F.lit(-1).cast("long").alias("c"), "gain").unionByName(
        vocabulary.where("code < 0").select(word_key_column(F.col("code")).alias("key"), "c", F.col("log_p").cast("float").alias("gain")))
    values = values.mapInArrow(listed, "share int, key binary, c binary, gain binary")
    sums = parts.groupBy("share").cogroup(values.groupBy("share")).applyInArrow(meet, text_columns).groupBy("row").agg(
        F.first("id", ignorenulls=True).alias("id"), F.max("held_out").alias("held_out"), *[F.sum(c).alias(c) for c in ("n", "n_known", "log_c", "log_p")])
    smoothing = float(np.log10(n + 0.1 * (v + 1)))
    scores = stored(sums.select(
        F.col("id").alias(id_col), "held_out", F.col("n").alias("n_tokens"), "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_c") - F.col("n") * smoothing).alias("base_score"), F.col("log_p").alias("score")), "text-scores")
    discard(gains, vocabulary)
    frequent.destroy()
    shared.destroy()
    return scores


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model that a tenth of them, chosen by checksum, is held out from."""
    documents = read_table(spark, data_dir, "documents")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
